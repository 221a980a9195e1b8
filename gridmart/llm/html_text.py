"""Extract the main text of web pages using line-block text density.

Markup is stripped into lines: one per text block, plus blank lines for the layout between blocks.
Text lengths are summed over a sliding window of lines. A content region is a range in which that
sum reaches a threshold (a *surge*), bounded by the points on either side where it drops to zero.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.corpus import text_or_empty

BLOCK_LINES = 3
SURGE_THRESHOLD_CHARS = 80
_MENU_LINK_DENSITY = 0.6
# Minimum score, relative to the best region, for a region in another part of the layout.
_MAJOR_SHARE = 0.4

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    | <\Z""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML elements grouped by their role in a page.
_LAYOUT = set("article aside body div footer form header main nav section td".split())
_PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BLOCK_TAGS = (
    _LAYOUT
    | _PROSE_TAGS
    | set(_IMPLIED_END_TAGS)
    | set(
        "address br caption center details dl fieldset figcaption figure hr ol summary table ul".split()
    )
)
# Higher-priority tags are more likely to contain the article. Priority weights a region's score.
_CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}
_PRIORITY_WEIGHTS = np.array([1, 2, 2.5])
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select svg template".split()
)
# Keywords in class names, ids and roles that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)


class _ElementContext(NamedTuple):
    """An open element and its inherited state. `depth` is its nesting depth in layout elements,
    and `body` and `cell` are the depths of the body and the nearest enclosing table cell.
    """

    tag: str = ""
    chrome: bool = False
    link: bool = False
    prose: bool = False
    focus: int = 0
    depth: int = 0
    body: int = 0
    cell: int = 0


class _Block(NamedTuple):
    """A text block, with the number of blank lines (`gap`) produced by the preceding markup.

    `shared` is the depth of the lowest common ancestor of this block and the previous one.
    """

    gap: int
    shared: int
    context: _ElementContext
    text: str


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each row's `html` with its main `text`, and add the text length as `n_chars`.

    Character references are decoded and whitespace is collapsed to single spaces. Null, empty and
    article-less pages yield an empty string, and truncated pages yield the available text. There
    is no page length limit. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through, nulls included, except any named
    `text` or `n_chars`. No shuffle is required.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(extract_main_blocks(page.as_py())) for page in html], pa.string()
        )

    with_text = pages.withColumn("text", extract_text_udf(text_or_empty("html"))).drop(
        "html"
    )
    return with_text.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_blocks(html: str) -> list[str]:
    """Return the article's text blocks in document order."""
    blocks = list(_strip_markup(html))
    regions = _find_dense_block_ranges(blocks)
    if not regions:
        return []
    priorities = np.array([blocks[region.start].context.focus for region in regions])
    scores = _PRIORITY_WEIGHTS[priorities] * [
        sum(len(b.text) for b in blocks[region]) for region in regions
    ]
    # Build one candidate per priority, including untagged text, and compare their total scores.
    candidates = []
    for priority in np.unique(priorities):
        mask = priorities == priority
        if not priority:
            best_idx = (scores * mask).argmax()
            is_major = scores >= _MAJOR_SHARE * scores[best_idx]
            eligible = np.flatnonzero(
                mask & (is_major | _same_parent_mask(blocks, regions, best_idx))
            )
            mask[: eligible[0]] = mask[eligible[-1] + 1 :] = False
        candidates.append(mask)
    totals = np.array(candidates) @ scores
    selected = np.array(candidates)[totals >= _MAJOR_SHARE * totals.max()].any(axis=0)
    return [
        block.text for region in compress(regions, selected) for block in blocks[region]
    ]


def _find_dense_block_ranges(blocks: list[_Block]) -> list[slice]:
    """Return a slice of `blocks` for each dense region, splitting where tag priority changes.

    The longest block in the highest-priority content tag always counts as reaching the threshold,
    so even a very short article is a candidate.
    """
    top_block = max(
        blocks, key=lambda block: (block.context.focus, len(block.text)), default=None
    )
    lengths, line_indices, priority = [], [], 0
    for block in blocks:
        gap = (
            min(block.gap, BLOCK_LINES)
            if block.context.focus == priority
            else BLOCK_LINES
        )
        priority = block.context.focus
        min_length = SURGE_THRESHOLD_CHARS if priority and block is top_block else 0
        lengths += [0] * gap + [max(len(block.text), min_length)]
        line_indices.append(len(lengths) - 1)
    return [
        slice(*bounds)
        for bounds in np.searchsorted(line_indices, find_dense_line_ranges(lengths))
    ]


def _same_parent_mask(
    blocks: list[_Block], regions: list[slice], best_idx: int
) -> np.ndarray:
    """Return a mask of the regions that share the best region's parent, ignoring wrapper elements.

    Other table cells count as separate columns, and the body does not count as the parent of
    regions nested deeper than the best one.
    """

    def get_depth(region: slice) -> int:
        inner_depths = shared_depths[region.start + 1 : region.stop]
        return inner_depths.min(initial=blocks[region.start].context.depth)

    shared_depths = np.array([*(block.shared for block in blocks), 0])
    best = regions[best_idx]
    best_depth = get_depth(best)
    body_depth = blocks[best.start].context.body
    parent_depth = min(
        best_depth - 1, max(shared_depths[best.start], shared_depths[best.stop])
    )
    cell_depth = min(block.context.cell for block in blocks[best])
    ancestor_depths = np.concatenate(
        [
            np.minimum.accumulate(shared_depths[best.start : 0 : -1])[::-1],
            np.full(best.stop - best.start, best_depth),
            np.minimum.accumulate(shared_depths[best.stop :]),
        ]
    )[[region.start for region in regions]]
    is_shallow = np.array(list(map(get_depth, regions))) <= best_depth
    return (ancestor_depths >= max(parent_depth, cell_depth)) & (
        (ancestor_depths > body_depth) | is_shallow
    )


def find_dense_line_ranges(lengths: list[int]) -> list[tuple[int, int]]:
    """Return the [start, end) line ranges that reach the threshold, bounded by zero window sums.

    If no window reaches the threshold, the page's highest window sum is used instead.
    """
    if not any(lengths):
        return []
    sums = np.convolve(lengths, np.ones(BLOCK_LINES, int))
    peaks = np.flatnonzero(sums >= min(SURGE_THRESHOLD_CHARS, sums.max()))
    bounds = np.array([-1, *np.flatnonzero(sums == 0), len(sums)])
    return [
        (bounds[i - 1] + 1, bounds[i]) for i in np.unique(bounds.searchsorted(peaks))
    ]


def _strip_markup(html: str) -> Iterator[_Block]:
    """Yield text blocks, splitting on block-level tags because minified pages have no newlines."""
    elements = _OpenElementStack()
    parts = []
    link_chars = 0
    position = 0
    for match in chain(_MARKUP_PATTERN.finditer(html), [None]):
        context = elements.innermost
        text = html[position : match.start() if match else None]
        if text and not context.chrome:
            parts.append(unescape(text))
            link_chars += context.link * len(parts[-1].strip())
        tag = (match["tag"] or "").lower() if match else "body"
        if tag in _BLOCK_TAGS:
            line = " ".join("".join(parts).split())
            is_link_dense = link_chars > _MENU_LINK_DENSITY * len(line)
            if line and (not is_link_dense or context.focus and context.prose):
                yield _Block(*elements.take_gap(), context, line)
            parts, link_chars = [], 0
        if not match:
            return
        if match["slash"]:
            elements.close(tag)
        elif tag:
            elements.open(tag, match["rest"])
        position = match.end()


class _OpenElementStack:
    """A stack of the currently open elements that handles HTML's optional end tags."""

    def __init__(self):
        self._stack = [_ElementContext()]
        self._counts = Counter()
        self._last_text = self._shared = self.innermost

    @property
    def innermost(self) -> _ElementContext:
        return self._stack[-1]

    def take_gap(self) -> tuple[int, int]:
        """Record a text block and return its gap from the previous one and their shared depth.

        The gap has one blank line per layout element that contains only one of the two blocks,
        plus one if either is prose. An ad between two paragraphs therefore adds nothing. Layout
        inside an article is also ignored.
        """
        previous = self._last_text
        ancestor = self._shared
        current = self.innermost
        self._last_text = self._shared = current
        if ancestor.focus == _CONTENT_TAG_PRIORITY["article"]:
            return 0, ancestor.depth
        gap = (
            previous.depth
            + current.depth
            - 2 * ancestor.depth
            + (previous.prose or current.prose)
        )
        return gap, ancestor.depth

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        if tag in _BLOCK_TAGS:
            self.close("p")
        while self.innermost.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self.innermost.tag)
        parent = self.innermost
        is_boilerplate = tag not in ("html", "body", "main") and (
            parent.chrome or _is_boilerplate(tag, attributes, parent.focus)
        )
        child = _ElementContext(
            tag=tag,
            chrome=is_boilerplate,
            link=parent.link or tag == "a" and "href" in attributes.lower(),
            prose=parent.prose or tag in _PROSE_TAGS,
            focus=max(parent.focus, _CONTENT_TAG_PRIORITY.get(tag, 0)),
            depth=parent.depth + (tag in _LAYOUT),
            body=parent.depth + 1 if tag == "body" else parent.body,
            cell=parent.depth + 1 if tag == "td" else parent.cell,
        )
        self._stack.append(child)
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        remaining = self._counts[tag] - 1
        while self._counts[tag] > max(remaining, 0):
            closed = self._stack.pop()
            self._counts[closed.tag] -= 1
            if closed is self._shared:
                self._shared = self.innermost


def _is_boilerplate(tag: str, attributes: str, priority: int) -> bool:
    """Return True if the tag or its attributes mark the element as hidden or boilerplate."""
    if tag in _BOILERPLATE_TAGS or tag == "header" and not priority:
        return True
    if not attributes:
        return False
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    words = {
        word
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
        for word in re.findall("[a-z]+", name)
    }
    return bool(words & _BOILERPLATE_KEYWORDS) or "header" in words and not priority
