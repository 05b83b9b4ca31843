"""Extract the main text of web pages by scoring their DOM elements.

1. Remove *boilerplate*: menus, headers, footers, sidebars, notices, ads, forms and user comments, detected
   by tag, role, class or id, or by a heading such as "3 comments". A match on a name such as "side-effects"
   is ignored when the element's context shows that it belongs to the article.
2. Score each remaining paragraph by length and comma count, and propagate the score to its ancestors:
   in full to its container, then decaying with each level. Propagation stops at an entry in an article listing.
3. Discount each container's score by its link density (the fraction of its text inside links).
4. Select the top-scoring container, plus siblings that score nearly as well or continue its text.
   Link lists inside them are treated as menus and dropped.

Pages are processed independently, in a single scan with no shuffle.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, struct

from goose_egg.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, TextRun, HtmlTree
from goose_egg.llm.text import map_texts

# Tags, roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_AD_AND_COMMENT_WORDS = frozenset(
    "ad ads adsense adslot advert anzeige comentarios comment comments disqus kommentare promo publicidad publicite "
    "replies sponsor werbung".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | frozenset(
    "banner breadcrumb consent cookie copyright disclaimer foot footer fusszeile gdpr header kopfzeile login masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination paywall popup recommended related "
    "reply respond seitenleiste share sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
# Keywords distinctive enough to match as substrings, e.g. in "sitefooter".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ar|at)|cookie|footer|navbar|navigation|newsletter|sidebar|sponsor"
)
# Keywords that indicate content, and keywords that mark a class as a state or topic, e.g. "has-sidebar".
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_STATE_WORDS = frozenset(
    "category closed enabled format has no open status tag topic with without".split()
)
# Headings that start a boilerplate section.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|kommentare?|commentaires?|comentarios?)(?: ?\(\d+\))?:?"
    r"|\d+ responses?|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
# Legal notice phrases. Only applied to short paragraphs outside the top-scoring container.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|\b(?:we|site) uses? cookies", re.IGNORECASE
)
_MAX_NOTICE_CHARS = 300
# At least this many sibling articles indicate a listing of teasers or messages.
_MIN_LISTING_ARTICLES = 3
# Text-level blocks. They propagate their scores but are not candidate containers.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption p pre summary".split()
)
_TEXT_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "dl figure hgroup li ol table tbody tfoot thead tr ul".split()
)
_LIST_AND_TABLE_PART_TAGS = frozenset("li tbody td tfoot th thead tr".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",،、，"

# Element kinds, derived from markup. _SUSPECT means that only the class or id suggests boilerplate.
_PLAIN, _UNREAD, _FURNITURE, _SUSPECT, _CONTENT, _LISTED, _ARTICLE, _MAIN = range(8)

_EXTRACTION_TYPE = pa.struct(
    {"blocks": pa.list_(pa.string()), "container": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters for paragraph scoring and score propagation.

    A paragraph scores one point, plus one per comma, scaled down if it is shorter than ``paragraph_chars``.
    It gains another point per ``chars_per_point`` characters. The score is propagated to its containers with
    the weights in ``ancestor_shares``, nearest first. A container's score is multiplied by ``content_weight``
    if its class or id indicates content, and by ``landmark_weight`` if it is marked up as the article or main
    element, or has the page title above its own paragraphs. A sibling is included if it reaches
    ``sibling_share`` of the top container's points. Text above ``max_link_density`` is treated as a menu.
    """

    paragraph_chars: int = 25
    chars_per_point: int = 100
    ancestor_shares: Sequence[float] = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
    content_weight: float = 1.5
    landmark_weight: float = 3
    sibling_share: float = 0.2
    max_link_density: float = 0.5

    def points(self, text: str) -> float:
        """Return the score of a single paragraph."""
        comma_count = sum(map(text.count, _COMMAS))
        return (
            min(len(text) / self.paragraph_chars, 1) * (1 + comma_count)
            + len(text) / self.chars_per_point
        )


def extract_main_text(
    pages_df: DataFrame,
    keep_cols: Sequence[str] = ("page_id", "url"),
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Extract the article from the ``html`` column of each row. Return ``keep_cols`` plus these columns:

    - ``blocks``: headings, paragraphs, list items and table cells in document order. Character references are
      decoded, and all whitespace, including line breaks, is collapsed to single spaces and trimmed;
    - ``text``: the blocks joined with newlines;
    - ``container`` and ``score``: the tag and score of the top-scoring container. Ties go to the first.

    Null, empty or boilerplate-only HTML yields no blocks, empty text, a null container and a score of 0.
    Text without markup yields one block. There is no limit on page length or nesting depth, and truncated pages
    yield whatever content is present. Duplicate rows and rows with a null id each produce an output row.
    Other input columns are ignored regardless of name, and an empty input returns an empty DataFrame.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    _Page(HtmlTree(html), scoring).article()
                    for html in batch.to_pylist()
                ],
                _EXTRACTION_TYPE,
            )

    article_col = map_texts(
        col("html"),
        extract_batches,
        "blocks array<string>, container string, score double",
    )
    articles_df = pages_df.select(
        struct(*keep_cols).alias("page"), article_col.alias("article")
    )
    return articles_df.select(
        "page.*", array_join("article.blocks", "\n").alias("text"), "article.*"
    )


class _Paragraph(NamedTuple):
    """A block of text. ``holder`` is the index of its innermost enclosing block element."""

    text: str
    holder: int
    link_chars: int


class _Page:
    """A page's non-boilerplate paragraphs, with statistics aggregated over each element's subtree."""

    def __init__(self, tree: HtmlTree, scoring: ScoringConfig):
        self._elements = tree.elements
        self._scoring = scoring
        self._holders = self._nearest(lambda idx, tag: tag in BLOCK_TAGS)
        self._containers = self._nearest(
            lambda idx, tag: tag in BLOCK_TAGS and tag not in _TEXT_BLOCK_TAGS
        )
        prose_runs = (
            run for run in tree.runs if not run.is_link and not self._is_heading(run)
        )
        self._prose_chars = self._totals(
            (run.owner, len(run.text.strip())) for run in prose_runs
        )
        self._titles = self._totals(
            (idx, element.tag == "h1") for idx, element in enumerate(tree.elements)
        )
        self._kinds = self._kinds_in_context(tree)
        self._paragraphs = self._without_headed_furniture(
            self._read_paragraphs(tree, self._find_furniture(tree))
        )
        self._titled = {
            self._containers[para.holder]
            for para in self._paragraphs
            if self._is_title(para)
        }
        self._own_points = [
            (para.holder, scoring.points(para.text)) for para in self._paragraphs
        ]
        self._points = self._totals(self._own_points)
        self._direct_points = [0.0] * len(self._elements)
        for block_idx, points in self._own_points:
            self._direct_points[self._containers[block_idx]] += points
        self._peaks, self._text_holders = self._peak_points(), {
            para.holder for para in self._paragraphs
        }
        self._chars = self._totals(
            (para.holder, len(para.text)) for para in self._paragraphs
        )
        self._link_chars = self._totals(
            (para.holder, para.link_chars) for para in self._paragraphs
        )
        notices = (
            para
            for para in self._paragraphs
            if len(para.text) <= _MAX_NOTICE_CHARS and _NOTICE_PATTERN.search(para.text)
        )
        self._notice_chars = self._totals(
            (para.holder, len(para.text)) for para in notices
        )

    def article(self) -> tuple[list[str], str | None, float]:
        """Return the text blocks of the top-scoring container and its selected siblings, plus its tag and score."""
        scores = self._scores()
        best_idx = max(range(len(scores)), key=scores.__getitem__)
        is_selected = self._kept_elements(self._whole_of(best_idx))
        blocks = [
            para.text
            for para in self._paragraphs
            if is_selected[para.holder] and not self._is_loose_menu(para)
        ]
        return (
            (blocks, self._elements[best_idx].tag, scores[best_idx])
            if blocks and scores[best_idx]
            else ([], None, 0.0)
        )

    def _kinds_in_context(self, tree: HtmlTree) -> list[int]:
        """Classify each element, using context to resolve suspected boilerplate and detect article listings."""
        elements = self._elements
        kinds = [_classify_element(element) for element in self._elements]
        exempt = (
            _find_mid_sentence_elements(tree.runs)
            | self._named_after_heading(tree, kinds)
            | self._column_layouts(kinds)
        )
        article_counts = Counter(
            element.parent for element, kind in zip(elements, kinds) if kind == _ARTICLE
        )
        for idx, (element, kind) in enumerate(zip(elements, kinds)):
            if (
                kind == _SUSPECT
                and element.tag == "article"
                and 2 * self._prose_chars[idx] > self._prose_chars[0]
            ):
                kinds[idx] = _ARTICLE
            elif kind == _SUSPECT:
                kinds[idx] = _PLAIN if idx in exempt else _FURNITURE
            elif (
                kind == _ARTICLE
                and article_counts[element.parent] >= _MIN_LISTING_ARTICLES
                and not self._titles[idx]
            ):
                kinds[idx] = _LISTED
        return kinds

    def _named_after_heading(self, tree: HtmlTree, kinds: list[int]) -> set[int]:
        """Find article sections whose id matches their multi-word heading, such as "Side effects"."""
        nearest_article = self._nearest(
            lambda idx, tag: kinds[idx] in (_CONTENT, _ARTICLE, _MAIN)
        )
        sections = set()
        for run in filter(self._is_heading, tree.runs):
            section_idx = self._containers[run.owner]
            words = _tokenize_name(run.text)
            if (
                nearest_article[section_idx]
                and len(words) > 1
                and not _BOILERPLATE_WORDS.issuperset(words)
            ):
                if words == _tokenize_name(
                    _parse_attributes(self._elements[section_idx]).get("id", "")
                ):
                    sections.add(section_idx)
        return sections

    def _column_layouts(self, kinds: list[int]) -> set[int]:
        """Find sidebar-named layout wrappers that contain a sidebar, a content element and most of the page's text."""
        is_sidebar = [
            tag == "aside" or "sidebar" in attributes.lower()
            for tag, attributes, _ in self._elements
        ]
        sidebar_counts = self._totals(enumerate(is_sidebar))
        char_counts = self._prose_chars
        nearest_sidebar = self._nearest(lambda idx, tag: is_sidebar[idx])
        content_wrappers = {
            nearest_sidebar[idx]
            for idx, kind in enumerate(kinds)
            if kind in (_CONTENT, _ARTICLE)
        }
        return {
            idx
            for idx in content_wrappers
            if sidebar_counts[idx] > 1 and 2 * char_counts[idx] > char_counts[0]
        }

    def _find_furniture(self, tree: HtmlTree) -> list[bool]:
        """Return a mask of the elements that are boilerplate or nested inside it.

        A form, an unclosed tag or a class such as "sidebar-left" can wrap the article. Such a wrapper is exempt if
        it contains the main element, or a title and most of the text. An article's own header keeps only its headings.
        """
        elements = self._elements
        kinds = self._kinds
        char_counts = self._prose_chars
        title_counts = self._titles
        main_counts = self._totals(
            (idx, kind == _MAIN) for idx, kind in enumerate(kinds)
        )
        nearest_article = self._nearest(
            lambda idx, tag: kinds[idx] in (_CONTENT, _ARTICLE, _MAIN)
        )
        boilerplate_mask = [False] * len(elements)
        header_mask = [False] * len(elements)
        for idx, (tag, attributes, parent) in enumerate(elements):
            boilerplate_mask[idx], header_mask[idx] = (
                boilerplate_mask[parent],
                header_mask[parent] and tag not in HEADING_TAGS,
            )
            if kinds[idx] == _UNREAD:
                boilerplate_mask[idx] = True
            elif kinds[idx] == _FURNITURE and not main_counts[idx]:
                is_header = tag == "header" or "head" in attributes.lower()
                if title_counts[idx] and not is_header:
                    is_wrapper = 2 * char_counts[idx] > char_counts[0]
                else:
                    is_wrapper = 0 < char_counts[idx] == char_counts[0] and (
                        tag == "form" or title_counts[idx]
                    )
                if is_header and nearest_article[idx]:
                    header_mask[idx] = True
                elif not is_wrapper:
                    boilerplate_mask[idx] = True
        return [
            is_boilerplate or is_header
            for is_boilerplate, is_header in zip(boilerplate_mask, header_mask)
        ]

    def _read_paragraphs(
        self, tree: HtmlTree, boilerplate_mask: list[bool]
    ) -> list[_Paragraph]:
        paragraphs = []
        for _, block_runs in groupby(
            (run for run in tree.runs if not boilerplate_mask[run.owner]),
            attrgetter("block"),
        ):
            runs = list(block_runs)
            if text := " ".join("".join(run.text for run in runs).split()):
                link_chars = len(
                    " ".join(
                        word for run in runs if run.is_link for word in run.text.split()
                    )
                )
                paragraphs.append(
                    _Paragraph(
                        text, self._holders[runs[0].owner], min(link_chars, len(text))
                    )
                )
        return paragraphs

    def _without_headed_furniture(
        self, paragraphs: list[_Paragraph]
    ) -> list[_Paragraph]:
        """Drop sections that start with a boilerplate heading such as "3 comments".

        A section runs to the end of its container, or to the next heading of the same or a higher level.
        """
        subtree_sizes = self._totals((idx, 1) for idx in range(len(self._elements)))
        content_paragraphs = []
        skip_range, heading_tag = range(0), ""
        for paragraph in paragraphs:
            tag = self._elements[paragraph.holder].tag
            if paragraph.holder in skip_range and not (
                tag in HEADING_TAGS and tag <= heading_tag
            ):
                continue
            if (
                tag in HEADING_TAGS
                and tag != "h1"
                and _BOILERPLATE_HEADING_PATTERN.fullmatch(paragraph.text)
            ):
                container_idx = self._containers[paragraph.holder]
                skip_range = range(
                    container_idx, container_idx + subtree_sizes[container_idx]
                )
                heading_tag = tag
            else:
                skip_range = range(0)
                content_paragraphs.append(paragraph)
        return content_paragraphs

    def _scores(self) -> list[float]:
        scoring = self._scoring
        scores = [0.0] * len(self._elements)
        for block_idx, points in self._own_points:
            container_idx = self._containers[block_idx]
            for share in scoring.ancestor_shares:
                scores[container_idx] += points * share
                if not container_idx or self._kinds[container_idx] == _LISTED:
                    break
                container_idx = self._containers[self._elements[container_idx].parent]
        weights = {
            _CONTENT: scoring.content_weight,
            _ARTICLE: scoring.landmark_weight,
            _MAIN: scoring.landmark_weight,
        }
        titled_containers = {
            idx
            for idx in self._titled
            if idx and self._direct_points[idx] == self._peaks[idx]
        }
        kinds = (
            _ARTICLE if idx in titled_containers else kind
            for idx, kind in enumerate(self._kinds)
        )
        return [
            score and score * weights.get(kind, 1) * (1 - self._link_density(idx))
            for idx, (score, kind) in enumerate(zip(scores, kinds))
        ]

    def _peak_points(self) -> list[float]:
        """For each element, return the highest score any container in its subtree gets from its own paragraphs."""
        max_points = list(self._direct_points)
        for idx in range(len(max_points) - 1, 0, -1):
            parent = self._elements[idx].parent
            max_points[parent] = max(max_points[parent], max_points[idx])
        return max_points

    def _whole_of(self, best_idx: int) -> int:
        """Expand the top container to its enclosing article, or else to the outermost ancestor with the same text."""
        article_idx = self._nearest(lambda idx, tag: self._kinds[idx] == _ARTICLE)[
            best_idx
        ]
        if article_idx:
            return article_idx
        while (
            best_idx
            and self._kinds[best_idx] != _MAIN
            and self._chars[self._elements[best_idx].parent] == self._chars[best_idx]
        ):
            best_idx = self._elements[best_idx].parent
        return best_idx

    def _kept_elements(self, best_idx: int) -> list[bool]:
        """Return a mask of the elements in ``best_idx`` or its qualifying siblings and cousins, excluding link lists."""
        is_selected = [False] * len(self._elements)
        best_parent = self._elements[best_idx].parent
        for idx, (tag, _, parent) in enumerate(self._elements):
            if idx == best_idx:
                is_selected[idx] = True
            elif best_idx and idx and parent == best_parent:
                is_selected[idx] = self._belongs_with(idx, best_idx)
            elif is_selected[parent]:
                is_group = (
                    tag in BLOCK_TAGS
                    and tag not in _PROSE_TAGS
                    and tag not in _LIST_AND_TABLE_PART_TAGS
                )
                is_selected[idx] = (
                    not is_group
                    or self._link_density(idx) <= self._scoring.max_link_density
                )
            elif self._is_cousin(idx, best_idx):
                is_selected[idx] = self._is_strong(idx, best_idx)
        return is_selected

    def _is_cousin(self, idx: int, best_idx: int) -> bool:
        """Check whether an element has the same markup as ``best_idx`` and is in another row of the same grid."""
        candidate = self._elements[idx]
        best = self._elements[best_idx]
        has_same_markup = bool(best.attributes) and (
            candidate.tag,
            candidate.attributes,
        ) == (best.tag, best.attributes)
        return (
            has_same_markup
            and self._elements[candidate.parent] == self._elements[best.parent]
        )

    def _is_strong(self, idx: int, best_idx: int) -> bool:
        """Check whether an element scores nearly as well as ``best_idx``.

        An element whose points are spread over many containers is treated as a discussion thread and rejected.
        """
        threshold = max(
            self._scoring.sibling_share * self._points[best_idx], self._points[idx] / 2
        )
        return (
            not self._is_notice(idx)
            and self._peaks[idx] * (1 - self._link_density(idx)) >= threshold
        )

    def _belongs_with(self, sibling_idx: int, best_idx: int) -> bool:
        """Check whether a sibling continues the main text. Sections under the same title qualify at any length.

        Explicit article markup defines where the text ends, so only siblings with the same markup can extend it.
        """
        element = self._elements[sibling_idx]
        link_density = self._link_density(sibling_idx)
        if (
            not self._chars[sibling_idx]
            or link_density > self._scoring.max_link_density
            or self._is_notice(sibling_idx)
        ):
            return False
        meets_threshold = self._is_strong(sibling_idx, best_idx)
        has_same_markup = element == self._elements[best_idx]
        if self._kinds[best_idx] in (_ARTICLE, _MAIN):
            return (
                meets_threshold
                and has_same_markup
                or element.tag == "h1"
                and bool(element.parent)
            )
        if (
            element.tag == self._elements[best_idx].tag == "section"
            and element.parent in self._titled
        ):
            if 2 * self._peaks[sibling_idx] >= self._points[sibling_idx]:
                return True
        is_paragraph = element.parent and best_idx in self._text_holders
        if (
            element.tag in _TEXT_BLOCK_TAGS
            or has_same_markup
            and (element.attributes or is_paragraph)
        ):
            return True
        return meets_threshold and (
            self._kinds[best_idx] != _CONTENT or self._kinds[sibling_idx] != _PLAIN
        )

    def _is_loose_menu(self, paragraph: _Paragraph) -> bool:
        """Check whether a paragraph is mostly links placed directly in a container, such as "Home | About"."""
        tag = self._elements[paragraph.holder].tag
        is_bare_text = (
            tag not in _TEXT_BLOCK_TAGS and tag not in _LIST_AND_TABLE_PART_TAGS
        )
        return (
            is_bare_text
            and paragraph.link_chars
            > self._scoring.max_link_density * len(paragraph.text)
        )

    def _is_heading(self, run: TextRun) -> bool:
        return self._elements[self._holders[run.owner]].tag in HEADING_TAGS

    def _is_title(self, paragraph: _Paragraph) -> bool:
        return self._elements[paragraph.holder].tag == "h1"

    def _is_notice(self, idx: int) -> bool:
        return 2 * self._notice_chars[idx] > self._chars[idx]

    def _link_density(self, idx: int) -> float:
        return self._link_chars[idx] / (self._chars[idx] or 1)

    def _nearest(self, predicate: Callable[[int, str], bool]) -> list[int]:
        """For each element, return the nearest ancestor-or-self matching ``predicate(idx, tag)``, or else the root."""
        nearest = [0] * len(self._elements)
        for idx, (tag, _, parent) in enumerate(self._elements):
            nearest[idx] = idx if predicate(idx, tag) else nearest[parent]
        return nearest

    def _totals(self, indexed_values: Iterable[tuple[int, float]]) -> list:
        """Sum (element index, value) pairs over each element's subtree, including the element itself."""
        totals = [0] * len(self._elements)
        for idx, value in indexed_values:
            totals[idx] += value
        for idx in range(len(totals) - 1, 0, -1):
            totals[self._elements[idx].parent] += totals[idx]
        return totals


def _find_mid_sentence_elements(runs: Sequence[TextRun]) -> set[int]:
    """Return the indices of inline elements that appear in the middle of a sentence."""
    return {
        run.owner
        for prev_run, run, next_run in zip(runs, runs[1:], runs[2:])
        if (prev_run.block, prev_run.owner) == (next_run.block, next_run.owner)
        and run.owner != prev_run.owner
        if prev_run.text.rstrip()[-1:].isalpha() and next_run.text.strip()
    }


def _parse_attributes(element: Element) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(element.attributes)
    }


def _tokenize_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]


def _classify_element(element: Element) -> int:
    tag = element.tag
    if tag in _IGNORED_TAGS:
        return _UNREAD
    attrs = _parse_attributes(element)
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return _UNREAD
    role = attrs.get("role", "").lower()
    if "main" in (tag, role):
        return _MAIN
    # Skip heading ids, which mirror the heading text ("related-work"), and "comment" spans from syntax highlighting.
    keywords = set()
    for (
        name
    ) in f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}".split():
        tokens = _tokenize_name(name)
        if _STATE_WORDS.isdisjoint(tokens) and not (
            tag == "span" and "comment" in tokens
        ):
            keywords.update(tokens, _BOILERPLATE_STEM_PATTERN.findall(name.lower()))
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _AD_AND_COMMENT_WORDS
    ):
        return _FURNITURE
    if keywords & _BOILERPLATE_WORDS:
        return _SUSPECT
    if "article" in (tag, role):
        return _ARTICLE
    return (
        _CONTENT
        if keywords & _CONTENT_WORDS or attrs.get("itemprop") == "articleBody"
        else _PLAIN
    )
