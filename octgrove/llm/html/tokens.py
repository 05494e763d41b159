"""Tokenize HTML, even if malformed, into a well-nested stream of block-level tokens."""

import html
import re

# A label opens an element and None closes it. A text token is a (text, link character count) pair.
Token = str | None | tuple[str, int]

# Flow tags contain body text; layout tags arrange other blocks.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary th ul".split()
)
LAYOUT_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table td tr""".split()
)

# Tag names, and words in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside audio banner
    breadcrumb breadcrumbs button comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion foot footer form gdpr header hidden iframe
    label masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search select share sharing sidebar signup social
    sponsor sponsored subscribe svg toolbar topbar video widget""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(audio|button|canvas|iframe|object|select|svg|video)(?=[\s>])(?:(?!</?\2).)*+</\2\s*>
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Matches a generated name such as "x7ad3f", a word, or a number short enough to be in a template.
_NAME_WORD = re.compile(
    r"(?<![^\W_])[^\W_]*\d[A-Za-z][^\W_]*|[A-Z]+(?![a-z])|[A-Z]?[a-z]+|(?<!\d)\d\d?(?!\d)"
)
# Class names such as "has-sidebar" or "menu-open" describe page state, not an element's role.
_STATE_NAME = re.compile(
    r"(?<!\S)((has|with|no|is|tag|category)[-_]\S*|\S*[-_](open|closed|enabled|disabled)(?!\S))"
)
# Common boilerplate captions, with one named group per category.
_CAPTION_PATTERN = re.compile(
    r"""[\W\d]*+(?:
      (?P<advert>ads?|advert|advertisements?|sponsored(?:\ content|\ links)?)
    | (?P<comments>(?:reader\ )?comments|replies|leave\ a\ (?:comment|reply))
    | (?P<related>related\ (?:articles|posts|stories)|you\ (?:may|might)\ also\ like)
    )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Inline elements whose attributes can mark them as boilerplate.
_NAMED_INLINE_TAGS = frozenset(["a", "ins", "small", "span"])
_INLINE_BOILERPLATE_NAMES = BOILERPLATE_NAMES - {"header", "related", "search"}
_LABEL_ATTRIBUTE = re.compile(
    r"\s(aria|class|hidden|id|itemprop|role|style)", re.IGNORECASE
)
_ANCHOR = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)

# Open elements that are implicitly closed by a block-level start tag.
_CLOSED_BY_ANY_TAG = HEADINGS | {"p"}
_CLOSED_BY_TAG = {
    "li": _CLOSED_BY_ANY_TAG | {"li"},
    "dt": _CLOSED_BY_ANY_TAG | {"dt", "dd"},
    "dd": _CLOSED_BY_ANY_TAG | {"dt", "dd"},
    "td": _CLOSED_BY_ANY_TAG | {"td", "th"},
    "th": _CLOSED_BY_ANY_TAG | {"td", "th"},
    "tr": _CLOSED_BY_ANY_TAG | {"td", "th", "tr"},
}
# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 100


def tokenize(page: str) -> list[Token]:
    """Tokenize a page into block elements and texts.

    Inline markup is stripped, character references are decoded and whitespace is collapsed.
    Scripts, styles, comments, form controls, embedded media and the title are dropped. A single
    ``<br>`` becomes a space; two in a row end the text token.
    """
    stream, offset = _TokenStream(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            stream.text(page[offset : match.start()])
        offset = match.end()
        *_, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            stream.end(tag.lower())
        elif tag:
            stream.start(tag.lower(), attributes)
    stream.text(page[offset:])
    stream.close_down_to(0)
    return stream.tokens


def classify_caption(caption: str) -> str | None:
    """Return the boilerplate category of a caption such as "3 Comments", or None."""
    match = _CAPTION_PATTERN.fullmatch(caption)
    return match and match.lastgroup


def build_label(tag: str, attributes: str) -> str:
    """Build a space-separated label from the tag and the identifying words in its attributes."""
    words = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        # Skip heading ids, which are generated from the heading text.
        if name in ("class", "itemprop", "role") or (
            name == "id" and tag not in HEADINGS
        ):
            words.update(map(str.lower, _NAME_WORD.findall(_STATE_NAME.sub("", value))))
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            words.add("hidden")
        elif name == "aria-hidden" and value == "true" and tag in LAYOUT_TAGS:
            words.add("hidden")
        elif name == "aria-label" and (category := classify_caption(value)):
            words.add(category)
    return " ".join([tag, *sorted(words)])


class _TokenStream:
    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self._open: list[str] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        self._muted_by: list[str] = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in FLOW_TAGS or tag in LAYOUT_TAGS:
            depth = min(len(self._open), _MAX_DEPTH)
            tags_to_close = _CLOSED_BY_TAG.get(tag, _CLOSED_BY_ANY_TAG)
            while depth and self._open[depth - 1] in tags_to_close:
                depth -= 1
            self.close_down_to(depth)
            self._open.append(tag)
            self.tokens.append(build_label(tag, attributes) if attributes else tag)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif self._mutes(tag, attributes):
            self._muted_by.append(tag)
        elif tag == "a":
            is_heading_anchor = not HEADINGS.isdisjoint(
                self._open[-1:]
            ) and _ANCHOR.search(attributes)
            self._in_link = "href" in attributes.lower() and not is_heading_anchor

    def end(self, tag: str) -> None:
        if tag in self._open:
            self.close_down_to(len(self._open) - 1 - self._open[::-1].index(tag))
            self._in_link = False
        elif tag in self._muted_by[-1:]:
            self._muted_by.pop()
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_text()

    def text(self, raw_text: str) -> None:
        if not self._muted_by:
            text = html.unescape(raw_text)
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0
            self._after_break = self._after_break and text.isspace()

    def close_down_to(self, depth: int) -> None:
        self._end_text()
        self.tokens += [None] * (len(self._open) - depth)
        del self._open[depth:]

    def _mutes(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element's text should be suppressed as boilerplate.

        Nested elements with the same tag are tracked too, in order to find the matching end tag.
        """
        if attributes.endswith("/"):
            return False
        if self._muted_by:
            return tag == self._muted_by[0]
        # In code blocks, class names such as "comment" are only for syntax highlighting.
        if (
            tag in _NAMED_INLINE_TAGS
            and _LABEL_ATTRIBUTE.search(attributes)
            and "pre" not in self._open
        ):
            return not _INLINE_BOILERPLATE_NAMES.isdisjoint(
                build_label(tag, attributes).split()
            )
        return tag in BOILERPLATE_NAMES

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.tokens.append((text, self._link_chars))
        self._parts, self._link_chars = [], 0
        self._muted_by, self._after_break = [], False
