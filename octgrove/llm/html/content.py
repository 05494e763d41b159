"""Classify the text slots of a wrapper as article content or boilerplate.

Classification uses all pages of the wrapper: constant text is template text, and text that is
mostly links is navigation. Element names resolve the cases that cross-page variation cannot, such
as ads and reader comments, and are the only signal for a host with a single page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from octgrove.llm.html.tokens import FLOW_TAGS, BOILERPLATE_NAMES, HEADINGS
from octgrove.llm.html.wrappers import PageText, Term

# A text is template text if it appears in this fraction of the distinct pages that use its slot.
_TEMPLATE_FRACTION = 0.8
# Minimum number of distinct pages needed to drop a plain article paragraph as template text.
_NOTICE_PAGES = 8
# A slot is navigation if links make up more than this fraction of its text.
_LINK_DENSITY_THRESHOLD = 0.6
# Fraction of the content an element needs to count as the article, with and without other signals.
_SIGNIFICANT_FRACTION = 0.2
_MAIN_CONTENT_FRACTION = 0.6
_ARTICLE_NAMES = frozenset(["article", "entry", "main", "post", "story"])
_LEAD_NAMES = frozenset(["abstract", "intro", "lead", "lede", "standfirst"])


@dataclass(frozen=True, eq=False)
class _Slot:
    around: tuple[Term, ...]
    fills: Sequence[PageText]
    n_different: int
    template: frozenset[str]
    weight: float
    """Average characters per page, excluding template text and links."""
    is_navigation: bool
    is_running: bool
    """Whether the slot holds multi-paragraph body text, rather than a field of repeated records."""

    @classmethod
    def of(
        cls,
        ancestors: tuple[Term, ...],
        fills: Sequence[PageText],
        distinct_pages: set[int],
    ) -> "_Slot":
        page_texts = {
            (fill.page, fill.text) for fill in fills if fill.page in distinct_pages
        }
        n_distinct = len({page for page, _ in page_texts})
        min_count = max(2, _TEMPLATE_FRACTION * n_distinct)
        counts = Counter(text for _, text in page_texts)
        template = frozenset(text for text, n in counts.items() if n >= min_count)
        content_chars = sum(
            len(fill.text) - fill.link_chars
            for fill in fills
            if fill.text not in template
        )
        link_density = sum(fill.link_chars for fill in fills) / sum(
            len(fill.text) for fill in fills
        )
        n_pages = len({fill.page for fill in fills})
        weight = max(0, content_chars) / n_pages
        is_running = (
            weight > 0 and len(fills) > n_pages and not any(map(_is_record, ancestors))
        )
        return cls(
            ancestors,
            fills,
            n_distinct,
            template,
            weight,
            link_density > _LINK_DENSITY_THRESHOLD,
            is_running,
        )

    @property
    def tag(self) -> str:
        return self.around[-1].tag if self.around else ""

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1" and not self.template

    @property
    def is_lead(self) -> bool:
        return any(
            _LEAD_NAMES.intersection(element.label.split()) for element in self.around
        )


def extract_articles(wrapper: Term, n_pages: int) -> list[str]:
    """Return the article text of each page of the wrapper, with blank lines between blocks."""
    distinct_pages = _deduplicate_pages(wrapper)
    blocks_by_page = defaultdict(list)
    for ancestors, term in wrapper.slots():
        slot = _Slot.of(ancestors, term.fills, distinct_pages)
        for fill in term.fills:
            blocks_by_page[fill.page].append((fill.position, fill.text, slot))

    texts, selection_cache = [], {}
    for page in range(n_pages):
        page_slots = tuple(dict.fromkeys(slot for _, _, slot in blocks_by_page[page]))
        if page_slots not in selection_cache:
            selection_cache[page_slots] = _select_article_slots(page_slots)
        selected = selection_cache[page_slots]
        sorted_blocks = (
            (text, slot)
            for _, text, slot in sorted(blocks_by_page[page])
            if slot in selected
        )
        texts.append(
            "\n\n".join(
                text for text, slot in sorted_blocks if text not in selected[slot]
            )
        )
    return texts


def _deduplicate_pages(wrapper: Term) -> set[int]:
    """Return one page index per set of pages that differ only in boilerplate.

    This prevents the content of duplicate pages from being mistaken for template text.
    """
    texts_by_page = defaultdict(list)
    for ancestors, term in wrapper.slots():
        if not any(map(_boilerplate_names, ancestors)):
            for fill in term.fills:
                texts_by_page[fill.page].append(fill.text)
    return set({tuple(texts): page for page, texts in texts_by_page.items()}.values())


def _select_article_slots(slots: Sequence[_Slot]) -> dict[_Slot, frozenset[str]]:
    """Select a page's article slots and map each to the template texts to exclude from it."""
    containers = _find_article_containers(slots)
    if not _total_weight(content_slots := _filter_content_slots(slots, containers)):
        content_slots = _filter_content_slots(
            slots, containers | _find_mislabelled_containers(slots)
        )
    region, depth = _find_main_region(content_slots)
    region_weight = _total_weight(region)

    def get_excluded_texts(slot: _Slot) -> frozenset[str]:
        is_plain = len(slot.around) > depth > 0 and slot.around[
            -1
        ].label in FLOW_TAGS | {"td"}
        # A few articles may share a paragraph by chance, and near-duplicates share most paragraphs.
        is_notice = (
            slot.n_different >= _NOTICE_PAGES
            and sum(map(len, slot.template)) < region_weight
        )
        drop_template = region_weight and (
            not is_plain or (slot.tag == "p" and is_notice)
        )
        return slot.template if drop_template else frozenset()

    return {slot: get_excluded_texts(slot) for slot in region if region_weight or depth}


def _filter_content_slots(slots: Sequence[_Slot], containers: set[Term]) -> list[_Slot]:
    return [
        slot
        for slot in slots
        if not _is_boilerplate(slot, containers)
        and (not slot.is_navigation or slot.is_headline)
    ]


def _find_main_region(slots: list[_Slot]) -> tuple[list[_Slot], int]:
    """Descend to the element that contains the article and return its slots and depth.

    If that element has no ``h1``, a headline and lead found outside it are included.
    """
    intro_slots, depth = [], 0
    while branch := _find_article_branch(slots, depth):
        for slot in slots:
            if slot.is_headline and slot not in branch:
                intro_slots = [slot]
            elif intro_slots and slot.is_lead and slot not in branch:
                intro_slots.append(slot)
        slots, depth = branch, depth + 1
        if slots[0].around[depth - 1].tag == "article":
            break
    has_h1 = any(slot.tag == "h1" for slot in slots)
    return slots if has_h1 else intro_slots + slots, depth


def _find_article_branch(slots: list[_Slot], depth: int) -> list[_Slot]:
    """Return the slots of the element at ``depth`` that contains the article, or an empty list."""
    slots_by_element = defaultdict(list)
    for slot in slots:
        if len(slot.around) > depth and slot.around[depth].tag not in FLOW_TAGS:
            slots_by_element[slot.around[depth]].append(slot)
    total_weight = _total_weight(slots)
    all_branches = list(slots_by_element.values())

    def filter_by_tags(branches: list[list[_Slot]], *tags: str) -> list[list[_Slot]]:
        return [
            branch
            for branch in branches
            if any(
                element.tag in tags
                for slot in branch
                for element in slot.around[depth:]
            )
        ]

    large_branches = [
        branch
        for branch in all_branches
        if _total_weight(branch) >= _SIGNIFICANT_FRACTION * total_weight
    ]
    body_branches = [
        branch for branch in large_branches if any(slot.is_running for slot in branch)
    ]
    # Candidates are ordered from the strongest signal to the weakest.
    candidate_tiers = [
        filter_by_tags(filter_by_tags(all_branches, "article", "main"), "h1"),
        [
            branch
            for branch in body_branches
            if any(slot.is_headline for slot in branch)
        ],
        filter_by_tags(all_branches, "main")
        + filter_by_tags(large_branches, "article"),
    ]
    child_slots = (slot for slot in slots if len(slot.around) == depth + 1)
    if not any(slot.tag == "p" and slot.weight for slot in child_slots):
        candidate_tiers.append(body_branches if len(body_branches) == 1 else [])
        candidate_tiers.append(
            [
                branch
                for branch in all_branches
                if _total_weight(branch) > _MAIN_CONTENT_FRACTION * total_weight
            ]
        )
    return max(next(filter(None, candidate_tiers), []), key=_total_weight, default=[])


def _find_article_containers(slots: Sequence[_Slot]) -> set[Term]:
    """Find the elements enclosing the article, which are not boilerplate regardless of name."""
    containers = set()
    for slot in slots:
        tags = [element.tag for element in slot.around]
        if "main" in tags:
            containers.update(slot.around[: tags.index("main") + 1])
        for element in slot.around if slot.is_headline else ():
            body_slots = (
                other
                for other in slots
                if element in other.around and other is not slot
            )
            if element.tag == "article" or 2 * _total_weight(
                body_slots
            ) > _total_weight(slots):
                containers.add(element)
    return containers


def _find_mislabelled_containers(slots: Sequence[_Slot]) -> set[Term]:
    """Find divs and forms that enclose an element with a heading and an article-like name.

    Some sites wrap whole pages in a form, or in a div named "content-sidebar-wrap".
    """
    containers = set()
    content_names = _ARTICLE_NAMES | {"content"}
    for ancestors in (slot.around for slot in slots if slot.tag in HEADINGS):
        for depth, element in enumerate(ancestors):
            if content_names.intersection(
                element.label.split()
            ) and not _boilerplate_names(element):
                containers.update(
                    ancestor
                    for ancestor in ancestors[:depth]
                    if ancestor.tag == "form"
                    or content_names.intersection(ancestor.label.split()[1:])
                )
    return containers


def _is_boilerplate(slot: _Slot, containers: set[Term]) -> bool:
    elements = [element for element in slot.around if element not in containers]
    matched_names = set().union(*map(_boilerplate_names, elements))
    if slot.tag in HEADINGS and matched_names == {"header"}:
        # An article header contains the headline, whereas a site header only has the site name.
        in_article = any(
            _ARTICLE_NAMES.intersection(ancestor.label.split())
            for ancestor in slot.around
        )
        headline_varies = (
            slot.is_headline and len({fill.text for fill in slot.fills}) > 1
        )
        return not (in_article or headline_varies)
    # Treat an article nested in another article as a reader comment.
    nested_articles = [element for element in slot.around if element.tag == "article"][
        1:
    ]
    return bool(matched_names) or not containers.issuperset(nested_articles)


def _is_record(element: Term) -> bool:
    """Check for a repeated multi-field record, such as a comment, that is not an article section."""
    fields = [member for term in element.terms for member in term.members()]
    is_section = element.tag in ("article", "section") or fields[0].tag == "h2"
    return element.repeated and len(fields) > 1 and not is_section


def _boilerplate_names(element: Term) -> frozenset[str]:
    return BOILERPLATE_NAMES.intersection(element.label.split())


def _total_weight(slots: Iterable[_Slot]) -> float:
    return sum(slot.weight for slot in slots)
