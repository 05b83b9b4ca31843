"""Extraction of raw text fields from the HTML of a game page.

This is the only Python code that runs per page; :mod:`goose_egg.sources.pages` interprets the extracted text.
Pages are not well-formed XML, which rules out Spark's XPath functions. The parser does not infer omitted
tags: an element ends at its own end tag, at an ancestor's end tag, or at the end of the page.
"""

import re
from collections import defaultdict
from html import unescape

# Tag and class of the page elements that hold each value.
TEAM_SELECTOR = ("h2", "ScoreCell__TeamName")
RECORD_SELECTOR = ("div", "Gamestrip__Record")
SCORE_SELECTOR = ("div", "Gamestrip__Score")
# The exact class attribute of the line-score table.
LINESCORE_CLASS = "Table Table--align-center"

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script[\s/>].*?(?:</script\s*>|\Z)
           | style[\s/>].*?(?:</style\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>
           | [!?/a-z][^>]*+>?  # a declaration, or a tag that was cut off
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's integer conversion limit.
        return text


class _Element:
    """An HTML element: its raw attribute string and the index range of the text nodes that it spans."""

    __slots__ = ("attributes", "start", "end")

    def __init__(self, attributes: str, start: int, end: int):
        self.attributes = attributes
        self.start = start
        self.end = end

    def class_text(self) -> str:
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(self.attributes):
            if name.lower() == "class":
                return _unescape_html("".join(value_groups))
        return ""


class _Page:
    """A parsed page: its text nodes, and its elements indexed by tag in document order."""

    def __init__(self, html: str):
        tokens = _MARKUP_PATTERN.split(html)
        self.texts = tokens[::4]
        self.elements = defaultdict(list)
        open_tags = []
        open_elements = []
        page_end = len(self.texts)
        for index, (closing_slash, tag, attributes) in enumerate(
            zip(tokens[1::4], tokens[2::4], tokens[3::4]), start=1
        ):
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                if tag in reversed(open_tags):
                    open_elements.pop().end = index
                    while open_tags.pop() != tag:
                        open_elements.pop().end = index
            elif attributes.endswith("/") or tag in _VOID_TAGS:
                self.elements[tag].append(_Element(attributes, index, index))
            else:
                open_tags.append(tag)
                open_elements.append(_Element(attributes, index, page_end))
                self.elements[tag].append(open_elements[-1])

    def inside(self, parent: _Element, tag: str) -> list[_Element]:
        return [
            element
            for element in self.elements[tag]
            if parent.start < element.start < parent.end
        ]

    def with_class(self, tag: str, name: str) -> list[_Element]:
        candidates = (
            element
            for element in self.elements[tag]
            if name in _unescape_html(element.attributes)
        )
        return [
            element for element in candidates if name in element.class_text().split()
        ]

    def texts_of(self, elements: list[_Element]) -> list[str]:
        return [
            "".join(map(_unescape_html, self.texts[element.start : element.end]))
            for element in elements
        ]


def scan_page(html: str | None) -> dict:
    """Extract the raw text fields of a page, without stripping whitespace.

    ``teams``, ``records`` and ``scores`` hold the first two matches each. ``headers`` is the header row
    of the line score and ``rows`` its first two body rows. Both are empty if the page has no
    line score, and None if the line score is missing its header row or its body.
    """
    page = _Page(html or "")
    headers, rows = _extract_linescore(page)
    return {
        "teams": page.texts_of(page.with_class(*TEAM_SELECTOR)[:2]),
        "records": page.texts_of(page.with_class(*RECORD_SELECTOR)[:2]),
        "scores": page.texts_of(page.with_class(*SCORE_SELECTOR)[:2]),
        "headers": headers,
        "rows": rows,
    }


def _extract_linescore(page: _Page) -> tuple[list[str] | None, list[list[str]] | None]:
    table = next(
        (
            table
            for table in page.elements["table"]
            if table.class_text() == LINESCORE_CLASS
        ),
        None,
    )
    if table is None:
        return [], []
    theads = page.inside(table, "thead")
    tbodies = page.inside(table, "tbody")
    header_rows = page.inside(theads[0], "tr") if theads else []
    if not header_rows or not tbodies:
        return None, None
    rows = [
        page.texts_of(page.inside(row, "td"))
        for row in page.inside(tbodies[0], "tr")[:2]
    ]
    return page.texts_of(page.inside(header_rows[0], "th")), rows
