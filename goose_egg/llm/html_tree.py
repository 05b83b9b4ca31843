"""A lenient, linear-time parser that converts HTML into flat lists of elements and text runs.

It implements the parts of the HTML standard that determine which element a piece of text belongs to: void and
raw-text elements, implied end tags, and unmatched end tags. Parsing is iterative, so there is no limit on
nesting depth.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which end the current text block and start a new one.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Void elements have no content. Raw-text elements have content that is neither markup nor visible page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Document-level tags are skipped, so text attaches to the root even if they are misplaced or missing.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Start tag -> (tags it implicitly closes, scope boundary tags). Elements outside the boundary stay open.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Matches a comment, a start or end tag, or a declaration. Truncated markup matches to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
# Truncate numeric entities: int() rejects thousands of digits, and eight already exceed the Unicode range.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An HTML element with unparsed ``attributes``. ``parent`` is an element index; the root is its own parent."""

    tag: str
    attributes: str
    parent: int


class TextRun(NamedTuple):
    """Decoded text between two tags, in the element at index ``owner``. Runs with the same ``block`` form one line."""

    text: str
    owner: int
    block: int
    is_link: bool


class HtmlTree:
    """A parsed page, with ``elements`` and ``runs`` in document order so that parents precede their children."""

    def __init__(self, html: str):
        self.elements = [Element("body", "", 0)]
        self.runs: list[TextRun] = []
        self._block = 0
        self._open = [0]
        self._open_blocks = [0]
        self._open_by_tag = defaultdict(list)
        self._read(html.removeprefix("\N{BYTE ORDER MARK}"))

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            if tag in BLOCK_TAGS:
                self._block += 1
            if tag == "br":
                self._add_text(" ")
            elif closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            decoded = (
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            open_anchors = self._open_by_tag["a"]
            is_link = (
                bool(open_anchors)
                and "href" in self.elements[open_anchors[-1]].attributes.lower()
            )
            self.runs.append(TextRun(decoded, self._open[-1], self._block, is_link))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close(self._innermost("p"))
        if tag in _IMPLIED_END_TAGS:
            sibling_idx, boundary_idx = (
                self._innermost(*tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            if sibling_idx > boundary_idx:
                self._close(sibling_idx)
        elif tag == "a":
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        element_idx = len(self.elements)
        self.elements.append(Element(tag, attributes, self._open[-1]))
        self._open.append(element_idx)
        self._open_by_tag[tag].append(element_idx)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element_idx)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Heading end tags close any heading; inline ones cannot close a block other than ``p``."""
        element_idx = (
            self._innermost(*HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._innermost(tag)
        )
        block_idx = self._open_blocks[-1]
        if self.elements[block_idx].tag == "p":
            block_idx = self._open_blocks[-2]
        if tag in BLOCK_TAGS or element_idx > block_idx:
            self._close(element_idx)

    def _innermost(self, *tags: str) -> int:
        """Return the index of the innermost open element with one of ``tags``, or the root if there is none."""
        return max(
            (stack[-1] for tag in tags if (stack := self._open_by_tag[tag])), default=0
        )

    def _close(self, element_idx: int) -> None:
        """Close an open element and all of its open descendants. The root is never closed."""
        while element_idx and self._open[-1] >= element_idx:
            tag = self.elements[self._open.pop()].tag
            self._open_by_tag[tag].pop()
            if tag in BLOCK_TAGS:
                self._open_blocks.pop()
