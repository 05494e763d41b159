"""Infer a union-free regular expression from the pages of one site (Crescenzi et al., 2001).

A wrapper is initialised from the first page and aligned with each subsequent page. Mismatches
generalise it: terms present on only one side become optional, recurring terms become a repeated
group, and texts at the same position share a slot. Each slot records its texts from every page.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from octgrove.llm.html.tokens import HEADINGS, Token, classify_caption

TEXT, GROUP = "#text", "#group"

# These tags are general-purpose containers, so their match key also includes their first child.
_GENERIC_TAGS = frozenset(["center", "div", "section", "table", "td", "tr"])
# An ad caption or a non-heading caption only classifies elements with at most this many characters.
_BOX_CHARS = 300


class PageText(NamedTuple):
    """A text token with its page index and position in that page."""

    page: int
    position: int
    text: str
    link_chars: int


@dataclass(eq=False)
class Term:
    """A wrapper tree node: an element with child terms, a text slot, or a repeated group."""

    label: str
    key: str = ""
    """Match key: terms in a sequence match if their keys are equal."""
    terms: list["Term"] = field(default_factory=list)
    fills: list[PageText] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    def members(self) -> list["Term"]:
        return self.terms if self.label == GROUP else [self]

    def slots(
        self, ancestors: tuple["Term", ...] = ()
    ) -> Iterator[tuple[tuple["Term", ...], "Term"]]:
        """Yield ``(ancestors, slot)`` for every text slot below this term."""
        for term in self.terms:
            if term.label == TEXT:
                yield ancestors, term
            else:
                yield from term.slots(
                    ancestors if term.label == GROUP else (*ancestors, term)
                )

    def __str__(self) -> str:
        body = "".join(map(str, self.terms))
        if self.label not in (GROUP, ""):
            body = TEXT if self.label == TEXT else f"<{self.label}>{body}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def infer_wrapper(pages: Iterable[list[Token]]) -> Term:
    """Infer a wrapper that matches all pages. Its ``fills`` refer to pages by zero-based index."""
    wrapper = None
    for page_index, tokens in enumerate(pages):
        page_wrapper = _build_page_wrapper(page_index, tokens)
        wrapper = (
            page_wrapper if wrapper is None else _merge_terms(wrapper, page_wrapper)
        )
    return wrapper or Term("")


def _build_page_wrapper(page_index: int, tokens: list[Token]) -> Term:
    """Build the wrapper of a single page, ignoring elements that contain no text."""
    stack = [Term("")]
    for position, token in enumerate(tokens):
        if isinstance(token, str):
            stack.append(Term(token, token))
        elif token is not None:
            stack[-1].terms.append(
                Term(TEXT, TEXT, [], [PageText(page_index, position, *token)])
            )
        elif (element := stack.pop()).terms:
            if element.tag in ("div", "section") and (
                category := _classify_by_caption(element)
            ):
                element.label = element.key = f"{element.label} {category}"
            if element.tag in _GENERIC_TAGS:
                first_child = element.terms[0]
                is_link = any(
                    2 * fill.link_chars > len(fill.text) for fill in first_child.fills
                )
                element.key += f">{'a' if is_link else first_child.key}"
            element.terms = _fold_repeats(element.terms)
            stack[-1].terms.append(element)
    return Term("", terms=_fold_repeats(stack[0].terms))


def _classify_by_caption(element: Term) -> str | None:
    """Return an element's boilerplate category based on its leading caption, or None."""
    first_child = element.terms[0]
    fills = first_child.fills or first_child.terms[0].fills
    category = (
        classify_caption(fills[0].text)
        if fills and first_child.tag not in _GENERIC_TAGS
        else None
    )
    if category and (category == "advert" or first_child.tag not in HEADINGS):
        n_chars = sum(
            len(fill.text) for _, slot in element.slots() for fill in slot.fills
        )
        return category if n_chars <= _BOX_CHARS else None
    return category


def _merge_terms(base: Term, other: Term) -> Term:
    """Generalise ``base`` to also match ``other``, in place unless the result is a group."""
    optional = base.optional or other.optional
    if GROUP in (base.label, other.label):
        base = _make_repeated_group([*base.members(), *other.members()])
    else:
        base.terms = (
            _align_sequences(base.terms, other.terms)
            if base.terms or other.terms
            else []
        )
        base.fills += other.fills
        base.repeated |= other.repeated
    base.optional = optional
    return base


def _align_sequences(base: list[Term], other: list[Term]) -> list[Term]:
    """Align two sequences by key, looking ahead on a mismatch and making skipped terms optional."""
    index_by_key = {
        member.key: index
        for index, term in enumerate(base)
        for member in term.members()
    }
    merged, cursor = [], 0
    for term in other:
        candidates = (index_by_key.get(member.key, -1) for member in term.members())
        match_index = min(
            (index for index in candidates if index >= cursor), default=None
        )
        if match_index is None:
            merged += _make_optional([term])
        else:
            merged += [
                *_make_optional(base[cursor:match_index]),
                _merge_terms(base[match_index], term),
            ]
            cursor = match_index + 1
    return _fold_repeats(merged + _make_optional(base[cursor:]))


def _fold_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each span between two matching terms into a repeated term, so keys are unique."""
    if len(terms) < 2:
        return terms
    folded, index_by_key = [], {}
    for term in terms:
        start = min(
            index_by_key.get(member.key, len(folded)) for member in term.members()
        )
        if start == len(folded) - 1:
            optional = folded[-1].optional and term.optional
            term = _merge_terms(folded[-1], term)
            term.optional, term.repeated = optional, True
        elif start < len(folded):
            term = _make_repeated_group(
                [
                    member
                    for item in [*folded[start:], term]
                    for member in item.members()
                ]
            )
        folded[start:] = [term]
        index_by_key.update((member.key, start) for member in term.members())
    return folded


def _make_repeated_group(terms: list[Term]) -> Term:
    """Build a repeated group of optional terms, merging terms that have the same key."""
    members = {}
    for term in terms:
        members[term.key] = (
            _merge_terms(members[term.key], term) if term.key in members else term
        )
    return Term(GROUP, terms=_make_optional(list(members.values())), repeated=True)


def _make_optional(terms: list[Term]) -> list[Term]:
    for term in terms:
        term.optional = True
    return terms
