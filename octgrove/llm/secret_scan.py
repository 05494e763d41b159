"""Detect credentials in text with one combined deterministic finite automaton (DFA).

A single forward pass over the bytes finds the match end positions for all rules. Each rule's
reverse DFA then scans backward from only those few positions to find the match starts.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from octgrove.llm.automata import BARRIER, Automaton, compile_patterns
from octgrove.llm.words import apply_text_udf, to_struct_array, utf8_bytes


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    Candidates are the leftmost-longest, non-overlapping matches of ``pattern``. Those that do not
    also fully match ``confirm`` are then dropped. Put minimum lengths in ``confirm``, since counted
    repetition multiplies the number of DFA states.
    """

    kind: str
    pattern: str
    confirm: str = "(?s).*"


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]+",
        _ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]{12,}",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", ".{18,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Documented formats for private keys, JWTs, passwords in URLs and common service tokens.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN ([A-Z]+ )?PRIVATE KEY( BLOCK)?-----"),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", ".{40,}"),
    SecretRule("url_password", r"://[\w.%-]+:[\w.%!$*+-]+@"),
    SecretRule("github_token", "gh[opsur]_[A-Za-z0-9]+", ".{40,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]+", ".{20,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def secret_spans(rules: Sequence[SecretRule] = DEFAULT_RULES) -> Column:
    """Return the secrets in the ``text`` column as an array of ``kind, start, end`` structs.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by rule order. Spans from different rules may overlap. Null text yields no spans.
    """
    return apply_text_udf(
        _Scanner.of(rules).scan, "array<struct<kind: string, start: long, end: long>>"
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id, secrets`` for each row. See ``secret_spans`` for the span format."""
    return docs.select("doc_id", secret_spans(rules).alias("secrets"))


@dataclass(frozen=True)
class _Scanner:
    rules: Sequence[SecretRule]
    forward: Automaton
    backward: Sequence[Automaton]

    @classmethod
    def of(cls, rules: Sequence[SecretRule]) -> "_Scanner":
        reverse_dfas = [
            compile_patterns([rule.pattern], backwards=True) for rule in rules
        ]
        return cls(
            rules, compile_patterns([rule.pattern for rule in rules]), reverse_dfas
        )

    def scan(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(texts)
        data = np.insert(data, offsets[1:], BARRIER)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3)
        starts, rule_indices, ends = matches.T
        text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        spans = to_struct_array(
            kind=pa.array([rule.kind for rule in self.rules]).take(rule_indices),
            start=to_char_offsets(starts) - to_char_offsets(text_starts),
            end=to_char_offsets(ends) - to_char_offsets(text_starts),
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_index, end)`` for each confirmed match, using byte offsets."""
        states = self.forward.run(data)
        hits = np.flatnonzero(self.forward.accepts.any(axis=1).take(states))
        for rule_index, (rule, reverse_dfa) in enumerate(
            zip(self.rules, self.backward)
        ):
            ends = hits[self.forward.accepts[states[hits], rule_index]] + 1
            confirm_regex = re.compile(rule.confirm.encode())
            prev_end = 0
            for start, end in reversed(
                _find_longest_matches(reverse_dfa, data, ends.tolist())
            ):
                if start >= prev_end:
                    prev_end = end
                    if confirm_regex.fullmatch(data[start:end].tobytes()):
                        yield start, rule_index, end


def _find_longest_matches(
    reverse_dfa: Automaton, data: np.ndarray, ends: list[int]
) -> list[tuple[int, int]]:
    """Return ``(start, end)`` of the longest match at each start, from right to left.

    Scans that reach the same state at the same byte are merged, which keeps the runtime linear.
    """
    byte_classes = reverse_dfa.classes.tolist()
    transitions = reverse_dfa.transitions.tolist()
    accepts = reverse_dfa.accepts[:, 0].tolist()
    is_live = [
        accepts[state] or set(row) != {state} for state, row in enumerate(transitions)
    ]
    matches, active_states, data_view, pos = [], {}, memoryview(data), 0
    while ends or (active_states and pos):
        if not active_states or (ends and ends[-1] == pos):
            pos = ends.pop()
            active_states.setdefault(0, pos)
        pos -= 1
        symbol = byte_classes[data_view[pos]]
        next_states = {}
        for state, end in active_states.items():
            if is_live[target := transitions[state][symbol]]:
                next_states.setdefault(target, end)
        active_states = next_states
        if max_end := next(
            (end for state, end in active_states.items() if accepts[state]), None
        ):
            matches.append((pos, max_end))
    return matches
