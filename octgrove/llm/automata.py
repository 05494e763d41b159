"""Compile regular expressions into a single minimal DFA over bytes.

Patterns may use literals, character classes, escapes, ``.``, groups, ``|``, greedy quantifiers and
a leading ``(?i)``. They match UTF-8 bytes, so character classes and case folding are ASCII-only.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text separator.
BARRIER = 0xFF

_ATOM = r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\."
_REPEAT = r"\{\d+(?:,\d*)?\}|[*+?]"
_LEXEME = re.compile(rf"{_ATOM}|{_REPEAT}|\(\?:|.", re.DOTALL)
_UNSUPPORTED = re.compile(rf"{_REPEAT}|[$^]|\\[1-9AbBZ]|[^\x00-\x7f]")
_SHORT_REPEATS = {"*": "{0,}", "+": "{1,}", "?": "{0,1}"}

_LANE_BYTES = 512


class Automaton(NamedTuple):
    """A DFA with start state 0, where ``transitions[state, classes[byte]]`` is the next state."""

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    """Whether each state is an accepting state for each pattern."""

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively from the start state, in lockstep. If
        the previous lane ended in another state, a lane is rerun until the two runs converge.
        """
        n_lanes = len(data) // _LANE_BYTES + 1
        n_classes = self.transitions.shape[1]
        symbols = self.classes[np.pad(data, (0, n_lanes * _LANE_BYTES - len(data)))]
        speculative = np.empty((_LANE_BYTES, n_lanes), self.transitions.dtype)
        current = np.zeros(n_lanes, self.transitions.dtype)
        for step, column in enumerate(
            np.ascontiguousarray(symbols.reshape(n_lanes, -1).T)
        ):
            current = speculative[step] = self.transitions.take(
                current * n_classes + column
            )

        states = speculative.T.ravel()
        state_view, symbol_view, transition_view = map(
            memoryview, (states, symbols, self.transitions)
        )
        for start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for offset in range(start, start + _LANE_BYTES):
                state = transition_view[state_view[offset - 1], symbol_view[offset]]
                if state == state_view[offset]:
                    break
                state_view[offset] = state
        return states[: len(data)]


def compile_patterns(patterns: Sequence[str], backwards: bool = False) -> Automaton:
    """Compile patterns into a DFA that accepts at every position where a match ends.

    With ``backwards``, the DFA instead reads from the end of a match and accepts at its start.
    """
    nfa = _GlushkovAutomaton()
    fragments = [nfa.add(pattern) for pattern in patterns]
    follows = nfa.follows
    if backwards:
        fragments = [
            _Fragment(fragment.lasts, fragment.firsts, False) for fragment in fragments
        ]
        follows = nfa.precedes()
    class_masks, classes = np.unique(
        np.array(nfa.bytes_of).T, axis=0, return_inverse=True
    )
    positions_by_class = [
        frozenset(np.flatnonzero(mask).tolist()) for mask in class_masks
    ]
    firsts = frozenset().union(*(fragment.firsts for fragment in fragments))

    # Subset construction: a state is the set of positions just matched; None is the start state.
    states = [None]
    state_ids = {None: 0}
    transitions = []
    for state in states:
        initial = firsts if state is None or not backwards else frozenset()
        reachable = initial.union(*(follows[position] for position in state or ()))
        targets = [reachable & positions for positions in positions_by_class]
        for target in targets:
            if state_ids.setdefault(target, len(states)) == len(states):
                states.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        [bool(state and state & fragment.lasts) for fragment in fragments]
        for state in states
    ]
    return _minimise_dfa(
        Automaton(classes.astype(np.uint8), np.array(transitions), np.array(accepts))
    )


def _minimise_dfa(automaton: Automaton) -> Automaton:
    """Merge equivalent states using Moore's partition refinement."""
    signatures, n_blocks = automaton.accepts, 0
    while True:
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_blocks:
            break
        signatures = np.column_stack([blocks, blocks[automaton.transitions]])
        n_blocks = len(representatives)
    retained_states = np.sort(representatives)
    state_ids = np.searchsorted(retained_states, representatives[blocks]).astype(
        np.int32
    )
    transitions = state_ids[automaton.transitions[retained_states]]
    return Automaton(automaton.classes, transitions, automaton.accepts[retained_states])


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    firsts: frozenset[int] = frozenset()
    lasts: frozenset[int] = frozenset()
    optional: bool = True


class _GlushkovAutomaton:
    """A Glushkov NFA with one position and follow set per byte class in the patterns."""

    def __init__(self) -> None:
        self.bytes_of: list[list[bool]] = []
        self.follows: dict[int, set[int]] = defaultdict(set)
        # Parser state: the current pattern's lexemes and flags, and the cursor position.
        self._lexemes = [""]
        self._flags = re.NOFLAG
        self._at = 0

    def add(self, pattern: str) -> _Fragment:
        self._flags = re.IGNORECASE if pattern.startswith("(?i)") else re.NOFLAG
        self._lexemes, self._at = [
            *_LEXEME.findall(pattern.removeprefix("(?i)")),
            "",
        ], 0
        fragment = self._choice()
        if self._lexemes[self._at] or fragment.optional:
            raise ValueError(
                f"{pattern!r} has a stray bracket or matches the empty text"
            )
        return fragment

    def precedes(self) -> dict[int, set[int]]:
        predecessors = defaultdict(set)
        for position, successors in self.follows.items():
            for successor in successors:
                predecessors[successor].add(position)
        return predecessors

    def _take(self) -> str:
        self._at += 1
        return self._lexemes[self._at - 1]

    def _choice(self) -> _Fragment:
        fragment = _Fragment()
        while self._lexemes[self._at] not in ("|", ")", ""):
            fragment = self._joined(fragment, self._repeated())
        if self._lexemes[self._at] != "|":
            return fragment
        self._take()
        return _Fragment(
            *(left | right for left, right in zip(fragment, self._choice()))
        )

    def _repeated(self) -> _Fragment:
        start, copies = self._at, [self._atom()]
        if not re.fullmatch(_REPEAT, self._lexemes[self._at]):
            return copies[0]
        quantifier = self._lexemes[self._at]
        bounds = _SHORT_REPEATS.get(quantifier, quantifier)[1:-1].split(",")
        min_repeats = int(bounds[0])
        n_copies = int(bounds[-1] or max(1, int(bounds[0])))
        while len(copies) < n_copies:
            self._at = start
            copies.append(self._atom())
        self._take()
        if not bounds[-1]:
            self._joined(copies[-1], copies[-1])
        fragment = _Fragment()
        for index in reversed(range(n_copies)):
            fragment = self._joined(copies[index], fragment)
            fragment = fragment._replace(
                optional=fragment.optional or index >= min_repeats
            )
        return fragment

    def _atom(self) -> _Fragment:
        lexeme = self._take()
        if lexeme in ("(", "(?:"):
            fragment = self._choice()
            if self._take() != ")":
                raise ValueError("a bracket in a pattern is never closed")
            return fragment
        if _UNSUPPORTED.fullmatch(lexeme):
            raise ValueError(f"{lexeme!r} is not supported here in a pattern")
        atom = re.compile(lexeme.encode(), self._flags)
        self.bytes_of.append(
            [n != BARRIER and bool(atom.match(bytes([n]))) for n in range(256)]
        )
        position = frozenset([len(self.bytes_of) - 1])
        return _Fragment(position, position, False)

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in left.lasts:
            self.follows[position] |= right.firsts
        return _Fragment(
            left.firsts | right.firsts if left.optional else left.firsts,
            left.lasts | right.lasts if right.optional else right.lasts,
            left.optional and right.optional,
        )
