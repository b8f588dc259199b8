"""Extract the main text from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Group parser events into lines, one per block, without building a DOM tree.
2. Compute each line's text-to-tag ratio. Link text and text that the page marks as boilerplate count as markup.
   Text outside the article or main element is downweighted, or ignored if the title is inside that element.
3. Apply Gaussian smoothing to the ratios and split them into two clusters at the optimal threshold.
4. Select the content region: the innermost container of all lines in the high-density cluster. This retains its
   headings and short paragraphs, which are never dense themselves, and the prose of neighbouring sections.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.llm.tasks import Columns, sanitise_text, with_computed_columns

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article div main section td".split())
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
OTHER_BLOCK_TAGS = frozenset(
    "address body br caption center dd details dl dt fieldset figcaption figure hr li ol summary table th tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | PROSE_TAGS | BOILERPLATE_TAGS | OTHER_BLOCK_TAGS
# Maps a start tag to the open siblings it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)

SMOOTHING_LINES = 1.0
MAX_LINK_DENSITY = 0.5
OUTSIDE_MAIN_WEIGHT = 0.5

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate numeric references: eight digits already exceed the Unicode range, and thousands crash the parser.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``. Requires no shuffle and supports streaming.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed
    leniently, and long or deeply nested pages are not truncated. Each input row produces one output row,
    including duplicates. Existing ``text`` and ``n_chars`` columns are overwritten; all others pass through.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [extract_page_text(page_html) for page_html in html_batch.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_computed_columns(
        pages, sanitise_text(html), extract_batch, "text string, n_chars bigint"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    parser = _LineParser()
    parser.read(html)
    lines = parser.lines
    line_weights = _compute_line_weights(lines)
    weighted_lengths = (
        np.array([line.size - line.linked for line in lines]) * line_weights
    )
    if not weighted_lengths.any():
        return ""
    raw_ratios = weighted_lengths / np.array([max(line.tags, 1) for line in lines])
    smoothed_ratios = smooth(raw_ratios)
    threshold = min(
        two_means_threshold(smoothed_ratios),
        smoothed_ratios[weighted_lengths > 0].max(),
    )
    is_dense = (smoothed_ratios >= threshold) & (weighted_lengths > 0)
    # Smoothing also raises the ratio of a label next to a long paragraph, which should not expand the region.
    is_prose = np.array([line.block.tag in PROSE_TAGS for line in lines])
    is_dense &= is_prose | (raw_ratios >= min(threshold, raw_ratios[is_dense].max()))
    content_mask = _select_content_lines(lines, is_dense, line_weights > 0, is_prose)
    return "\n".join(
        line.text for line, is_content in zip(lines, content_mask) if is_content
    )


def smooth(values: np.ndarray, sigma: float = SMOOTHING_LINES) -> np.ndarray:
    """Gaussian moving averages, renormalised at both ends."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster for the split that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_counts = np.arange(1, len(sorted_values))
    centred_cumsum = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(centred_cumsum**2 / (lower_counts * lower_counts[::-1]))
    ]


@dataclass(eq=False)
class _Element:
    """An HTML element, numbered in pre-order so that its descendants span ``number + 1`` to ``last``."""

    tag: str
    number: int
    parent: "_Element | None" = field(default=None, repr=False)
    last: int = 0
    unshown: bool = False
    # Boilerplate depth: the number of elements marked as boilerplate among this one and its ancestors.
    furniture: int = 0
    in_main: bool = False
    article: "_Element | None" = field(default=None, repr=False)


@dataclass
class _Line:
    text: str
    size: int
    linked: int
    tags: int
    block: _Element

    def is_navigation(self) -> bool:
        return (
            self.linked > MAX_LINK_DENSITY * self.size
            and self.block.tag not in PROSE_TAGS
        )


class _LineParser(HTMLParser):
    """Converts parser events into lines, tracking open elements on a stack."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.elements = [_Element("", 0)]
        self._open = self.elements[:]
        self._blocks = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._tags = 0

    def read(self, html: str) -> None:
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        self.close()
        self._end_line()
        for element in self._open:
            element.last = len(self.elements)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unshown:
            self._end_line()
        if tag in BLOCK_TAGS and tag != "br":
            while (
                sibling_tag := self._blocks[-1].tag
            ) == "p" or sibling_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(sibling_tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            element = self._describe(tag, dict(attrs))
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self._blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        innermost = self._open[-1]
        if not innermost.unshown and innermost.furniture == self._blocks[-1].furniture:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._linked += sum(map(len, data.split()))

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        markers = {tag} & BOILERPLATE_TAGS
        is_hidden = parent.unshown or tag in NON_CONTENT_TAGS
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            markers |= BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _WORD_PATTERN.findall(attribute_text))
            )
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            )
        if parent.article:
            # An article's header contains its title, so it is not boilerplate.
            markers -= {"header"}
        in_main = parent.in_main or tag == "main" or attributes.get("role") == "main"
        element = _Element(
            tag,
            len(self.elements),
            parent,
            0,
            is_hidden,
            parent.furniture + bool(markers),
            in_main,
        )
        element.article = parent.article or (element if tag == "article" else None)
        return element

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            element.last = len(self.elements) - 1
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                if not element.unshown:
                    self._end_line()
                self._blocks.pop()
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if words := "".join(self._parts).split():
            self.lines.append(
                _Line(
                    " ".join(words),
                    sum(map(len, words)),
                    self._linked,
                    self._tags,
                    self._blocks[-1],
                )
            )
            self._tags = 0
        self._parts, self._linked = [], 0


def _compute_line_weights(lines: list[_Line]) -> np.ndarray:
    """Compute line weights: zero for boilerplate, and reduced outside the article or main element if one exists.

    If that element contains all the page's ``h1`` headings, it is treated as the main content regardless of
    length, and lines outside it get zero weight.

    Some sites wrap the whole page in a form, or in a class such as "has-sidebar". Boilerplate markers that
    enclose the main element, or an article with an ``h1``, are therefore ignored.
    """
    main_blocks = [
        line.block
        for line in lines
        if line.block.in_main or (line.block.article and line.block.tag == "h1")
    ]
    wrapper_depth = min((block.furniture for block in main_blocks), default=0)
    is_eligible = np.array(
        [line.block.furniture <= wrapper_depth for line in lines], bool
    )
    has_text = np.array([line.size > line.linked for line in lines], bool)
    is_title = np.array([line.block.tag == "h1" for line in lines], bool) & has_text
    weights = is_eligible.astype(float)
    for region_flags in (
        [line.block.in_main for line in lines],
        [line.block.article is not None for line in lines],
    ):
        in_region = np.array(region_flags, bool)
        has_weight = weights > 0
        if (in_region & has_weight & has_text).any():
            titles_in_region = in_region[is_title & has_weight]
            weights[~in_region] *= (
                0
                if len(titles_in_region) and titles_in_region.all()
                else OUTSIDE_MAIN_WEIGHT
            )
    return weights


def _select_content_lines(
    lines: list[_Line],
    is_dense: np.ndarray,
    is_eligible: np.ndarray,
    is_prose: np.ndarray,
) -> np.ndarray:
    """Select eligible lines from the first dense line's container through the last's, plus adjacent prose."""
    block_numbers = np.array([line.block.number for line in lines])

    def is_within(element: _Element) -> np.ndarray:
        return (element.number <= block_numbers) & (block_numbers <= element.last)

    first, last = np.flatnonzero(is_dense)[[0, -1]]
    region = _find_enclosing_container(lines, first, last)
    for container in (
        region,
        _find_enclosing_container(lines, first, first),
        _find_enclosing_container(lines, last, last),
    ):
        if container.parent:
            is_dense = is_dense | is_within(container)
    if region.tag != "article":
        is_eligible = is_eligible & ~np.array([line.is_navigation() for line in lines])
        # A section, or a container inside the main element, holds only part of the content.
        while region.tag == "section" or (region.parent and region.parent.in_main):
            region = region.parent
    return _expand_selection(is_dense, is_eligible & is_within(region), is_prose)


def _find_enclosing_container(lines: list[_Line], first: int, last: int) -> _Element:
    """Return the innermost container of lines ``first`` to ``last``, or its enclosing article if it has one.

    A generic container with a single line is treated as a paragraph and skipped. Falls back to the page root.
    """
    block_numbers = [line.block.number for line in lines[first : last + 1]]
    min_number = min(block_numbers)
    max_number = max(block_numbers)
    neighbours = [
        lines[i].block.number for i in (first - 1, first + 1) if 0 <= i < len(lines)
    ]
    element = lines[first].block
    while element.parent:
        if (
            element.tag in CONTAINER_TAGS
            and element.number <= min_number
            and max_number <= element.last
        ):
            has_multiple_lines = any(
                element.number <= number <= element.last for number in neighbours
            )
            if element.article or element.tag == "main" or has_multiple_lines:
                return element.article or element
        element = element.parent
    return element


def _expand_selection(
    is_selected: np.ndarray, is_eligible: np.ndarray, is_prose: np.ndarray
) -> np.ndarray:
    """Return a mask of eligible lines from the first selected line to the last, extended over adjacent prose."""
    first, last = np.flatnonzero(is_selected)[[0, -1]]
    can_extend = is_eligible & is_prose
    while first > 0 and can_extend[first - 1]:
        first -= 1
    while last + 1 < len(is_selected) and can_extend[last + 1]:
        last += 1
    indices = np.arange(len(is_selected))
    return is_eligible & (first <= indices) & (indices <= last)
