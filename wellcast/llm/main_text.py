"""Main text extraction from web pages using line-block text density (Chen, 2010).

After markup is stripped, a page is a sequence of lines with blanks at container boundaries. The text
length in a sliding window of lines rises sharply where an article starts and drops to zero where it
ends; the region in between is kept. Menus and elements marked as ads, footers or other boilerplate are
removed along with the markup, since a long notice could otherwise outscore a short article.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from wellcast.llm.corpus import text_or_empty
from wellcast.llm.html_lines import HEADING_TAGS, Element, Line, strip_markup

# Tag names, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Names containing these words, such as "has-sidebar" or "comments-open", may describe page state, not boilerplate.
_STATE_WORDS = frozenset(
    "category closed disabled enabled has layout no open tag with without".split()
)
# Comment section headings and ad labels in English, German, Spanish and French.
_COMMENTS_HEADING = re.compile(
    r"""(\d+\ )? ((reader|user)s?\ )? (comments?|kommentare?|comentarios?|commentaires?) (\ ?\(\d+\))? :?
    | \d+\ (repl(y|ies)|responses?) | leave\ a\ (comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)
_ADVERT_LABEL = re.compile(
    "advertisement|sponsored|anzeige|publicidad|publicité", re.IGNORECASE
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTAINER_TAGS = frozenset("article center div main td".split())
_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}

_MENU_LINK_DENSITY = 0.7
# Score multiplier, applied once if a region has a headline and once if it starts inside an article element.
_BONUS_PER_SIGN = 3


def extract_main_text(
    pages: DataFrame, window_lines: int = 3, threshold_chars: int = 80
) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Null, empty and boilerplate-only pages produce an empty string. Ties resolve to the earlier
    region. All rows are preserved. Existing columns with either name are overwritten.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")

    @arrow_udf("string")
    def extract(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text(page.as_py(), window_lines, threshold_chars)
                for page in html_pages
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract(text_or_empty("html"))).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(page: str, window_lines: int = 3, threshold_chars: int = 80) -> str:
    """Extract the main text from a single HTML page."""
    lines, elements = strip_markup(page.removeprefix("\N{BYTE ORDER MARK}"))
    article_depth = _count_covering_spans(filter(_is_article, elements), len(lines))
    boilerplate_depth = _count_covering_spans(
        [
            *_find_boilerplate_elements(lines, elements, article_depth),
            *_find_boilerplate_by_text(lines, elements),
        ],
        len(lines),
    )
    content_mask = [
        not depth and not _is_menu(line)
        for line, depth in zip(lines, boilerplate_depth)
    ]
    containers = _find_containers(elements, content_mask, article_depth)

    # Each layout entry is a line index, or None for a blank line.
    boundaries, layout = {
        boundary
        for container in containers
        for boundary in (container.start, container.stop)
    }, []
    for index in range(len(lines)):
        layout += [None] * (window_lines if index in boundaries else 0) + [
            index
        ] * content_mask[index]
    lengths = [
        0 if index is None else _count_non_link_chars(lines[index]) for index in layout
    ]
    dense_regions = set(find_dense_regions(lengths, window_lines, threshold_chars))
    # Regions inside an article element are candidates regardless of length.
    regions = [
        range(layout[start], layout[stop - 1] + 1)
        for start, stop in find_dense_regions(lengths, window_lines, 1)
        if (start, stop) in dense_regions or article_depth[layout[start]]
    ]
    if not regions:
        return ""

    def score_region(region: range) -> tuple[bool, int]:
        region_lines = [
            lines[index]
            for index in _with_headline(region, lines, content_mask)
            if content_mask[index]
        ]
        signals = (
            any(line.tag == "h1" for line in region_lines),
            article_depth[region.start] > 0,
        )
        return all(signals), sum(
            map(_count_non_link_chars, region_lines)
        ) * _BONUS_PER_SIGN ** sum(signals)

    selected = _select_article_regions(
        max(regions, key=score_region), regions, containers, lines
    )
    coverage = _count_covering_spans(selected, len(lines))
    coverage[_with_headline(selected[0], lines, content_mask).start] = 1
    return "\n\n".join(
        line.text
        for line, is_selected, is_content in zip(lines, coverage, content_mask)
        if is_selected and is_content
    )


def find_dense_regions(
    lengths: Sequence[int], window_lines: int, threshold_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and stop line indices of each text-dense region.

    A region is a run of non-empty windows in which at least one window sum reaches ``threshold_chars``,
    or the page's maximum if that is lower. It ends at the next empty window.
    """
    prefix_sums = [0, *accumulate(lengths)]
    window_sums = [
        prefix_sums[min(start + window_lines, len(lengths))] - prefix_sums[start]
        for start in range(len(lengths))
    ]
    threshold = max(1, min(threshold_chars, max(window_sums, default=0)))
    for _, run in groupby(
        range(len(window_sums)), key=lambda start: window_sums[start] > 0
    ):
        starts = list(run)
        if any(window_sums[start] >= threshold for start in starts):
            yield next(start for start in starts if lengths[start]), starts[-1] + 1


def _count_non_link_chars(line: Line) -> int:
    return max(1, len(line.text) - line.link_chars)


def _is_menu(line: Line) -> bool:
    return line.tag not in _PROSE_TAGS and line.link_chars >= _MENU_LINK_DENSITY * len(
        line.text.replace(" | ", "")
    )


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _count_covering_spans(spans: Iterable[Element | range], n_lines: int) -> list[int]:
    """Count the spans that cover each line."""
    deltas = [0] * (n_lines + 1)
    for span in spans:
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return list(accumulate(deltas))


def _find_boilerplate_elements(
    lines: Sequence[Line], elements: Sequence[Element], article_depth: Sequence[int]
) -> Iterator[Element]:
    """Yield elements marked as boilerplate, excluding article headers and page wrappers.

    A wrapper contains most of the text and either has a headline, has only state markers, or is a form with menus.
    """
    char_sums = [
        0,
        *accumulate(
            0 if line.tag in HEADING_TAGS else _count_non_link_chars(line)
            for line in lines
        ),
    ]
    headline_sums = [0, *accumulate(line.tag == "h1" for line in lines)]
    menu_sums = [0, *accumulate(map(_is_menu, lines))]
    for element in elements:
        markers, state_markers = _get_boilerplate_markers(
            element, article_depth[element.start] > 0
        )
        if not (markers or state_markers) or element.tag in ("html", "body", "main"):
            continue
        n_chars, n_headlines, n_menus = (
            sums[element.stop] - sums[element.start]
            for sums in (char_sums, headline_sums, menu_sums)
        )
        is_wrapper_candidate = (
            n_headlines or not markers or (markers == {"form"} and n_menus)
        )
        if not (is_wrapper_candidate and 2 * n_chars > char_sums[-1]):
            yield element


def _get_boilerplate_markers(
    element: Element, is_in_article: bool
) -> tuple[set[str], set[str]]:
    """Return an element's boilerplate markers and those that may only describe state (ignored on articles)."""
    markers = ({element.tag} & _BOILERPLATE_TAGS) | (
        {element.attributes.get("role")} & _BOILERPLATE_ROLES
    )
    state_markers = set()
    for (
        name
    ) in f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        (state_markers if words & _STATE_WORDS else markers).update(
            words & _BOILERPLATE_WORDS
        )
        is_in_article |= bool(words & _ARTICLE_WORDS)
    return markers - {"header"} if is_in_article else markers, (
        set() if _is_article(element) else state_markers
    )


def _find_boilerplate_by_text(
    lines: Sequence[Line], elements: Sequence[Element]
) -> Iterator[range]:
    """Yield boilerplate ranges detected by text: ad labels, and comment sections from heading to section end."""
    headings = []
    for index, line in enumerate(lines):
        if line.tag != "h1" and _ADVERT_LABEL.fullmatch(line.text):
            yield range(index, index + 1)
        elif (
            line.tag != "h1"
            and line.tag in HEADING_TAGS
            and _COMMENTS_HEADING.fullmatch(line.text)
        ):
            headings.append(range(index, index + 1))
    containers = [element for element in elements if element.stop - element.start > 1]
    for heading, container in _find_innermost_containers(headings, containers).items():
        following, heading_tag = (
            range(heading.stop, container.stop if container else len(lines)),
            lines[heading.start].tag,
        )
        section_starts = (
            index
            for index in following
            if lines[index].tag in HEADING_TAGS and lines[index].tag <= heading_tag
        )
        yield range(heading.start, next(section_starts, following.stop))


def _find_containers(
    elements: Sequence[Element],
    content_mask: Sequence[bool],
    article_depth: Sequence[int],
) -> list[Element]:
    """Return the elements to delimit with blank lines: outermost articles and multi-line containers outside them."""
    prefix_sums = [0, *accumulate(content_mask)]
    return [
        element
        for element in elements
        if (element.tag in _CONTAINER_TAGS or _is_article(element))
        and article_depth[element.start] == _is_article(element)
        and prefix_sums[element.stop] - prefix_sums[element.start]
        >= (1 if _is_article(element) else 2)
    ]


def _with_headline(
    region: range, lines: Sequence[Line], content_mask: Sequence[bool]
) -> range:
    """Extend a region to include the headline directly above it.

    A headline is too short to reach the density threshold alone, and often sits outside the body's container.
    """
    previous_index = next(
        (index for index in range(region.start - 1, -1, -1) if content_mask[index]),
        None,
    )
    is_headline = (
        previous_index is not None
        and lines[previous_index].tag == "h1"
        and lines[region.start].tag != "h1"
    )
    return range(previous_index, region.stop) if is_headline else region


def _select_article_regions(
    best_region: range,
    regions: Sequence[range],
    containers: Sequence[Element],
    lines: Sequence[Line],
) -> list[range]:
    """Return the best region and its continuations, in page order.

    An article can continue in the same container after an embedded block, in containers of the same
    class, and in sections that have their own headings and share a container with the headline.
    """
    parents = _find_innermost_containers(regions, containers)
    best_parent = parents[best_region]
    siblings = (
        [region for region in regions if parents[region] is best_parent]
        if best_parent
        else [best_region]
    )
    selected = [range(siblings[0].start, siblings[-1].stop)]
    if best_parent and best_parent.attributes.get("class"):
        selected += [
            region
            for region, parent in parents.items()
            if parent
            and (parent.tag, parent.attributes)
            == (best_parent.tag, best_parent.attributes)
        ]
    headline_containers = [
        container
        for container in containers
        if container.start <= best_region.start < container.stop
        and lines[container.start].tag == "h1"
    ]
    if headline_containers:
        following = [
            region
            for region in regions
            if best_region.start < region.start < headline_containers[-1].stop
        ]
        sections = takewhile(
            lambda region: lines[region.start].tag in HEADING_TAGS
            or parents[region] is headline_containers[-1],
            following,
        )
        selected += [range(headline_containers[-1].start, best_region.stop), *sections]
    return sorted(selected, key=lambda region: region.start)


def _find_innermost_containers(
    regions: Sequence[range], containers: Sequence[Element]
) -> dict[range, Element | None]:
    parents = {}
    stack = []
    pending = deque(containers)
    for region in regions:
        while pending and pending[0].start <= region.start:
            stack.append(pending.popleft())
        while stack and stack[-1].stop <= region.start:
            stack.pop()
        parents[region] = stack[-1] if stack else None
    return parents
