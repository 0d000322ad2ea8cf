"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and little link text. Each element gets a density score that
measures this, and a density sum over its children. The container with the largest sum is the core
of the article, and the minimum density on its path to the body is the threshold. Traversing from
the body down, each subtree that meets the threshold has its highest-sum container marked as content.

The article is assumed to be contiguous, from its headline through the marked subtrees. Headings,
short lists and tables in that range are kept regardless of density, while low-density link
containers are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kith.llm.html_elements import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    MAIN_CONTENT_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
)
from kith.llm.html_tree import parse_page
from kith.llm.tasks import sliced_udf

# Link densities above which a block is a menu, and a low-density container is boilerplate.
MENU_LINK_DENSITY = 0.8
SPARSE_LINK_DENSITY = 0.25

_BODY_TEXT_TAGS = PARAGRAPH_TAGS - HEADING_TAGS
_TEXT_BLOCK_TAGS = PARAGRAPH_TAGS | {"li", "tr", "blockquote"}


def composite_density(element: Element, body: Element) -> float:
    """Return characters per tag, penalized by the element's proportion of link text and link tags.

    The logarithm base tends to 1 on pages with few links, so it is clamped to a minimum of e.
    """
    num_chars = element.characters
    num_tags = max(element.tags, 1)
    if not num_chars:
        return 0.0
    weighted_link_chars = (
        num_chars
        / max(num_chars - element.link_characters, 1)
        * element.link_characters
    )
    expected_link_chars = body.link_characters / body.characters * num_chars
    log_base = max(math.log(weighted_link_chars + expected_link_chars + math.e), math.e)
    inverse_link_ratio = (
        num_chars / max(element.link_characters, 1) * num_tags / max(element.links, 1)
    )
    return num_chars / num_tags * math.log(inverse_link_ratio, log_base)


class PageDensities:
    """Per-element ``density`` and density ``sums``, with the page's densest container and threshold."""

    def __init__(self, body: Element):
        self.body, self.order = body, list(body.subtree())
        self.density = {
            element: composite_density(element, body) for element in self.order
        }
        self.sums = {element: self._density_sum(element) for element in self.order}
        self._best: dict[Element, Element | None] = {}
        for element in reversed(self.order):
            candidates = [element] * (element.tag in CONTAINER_TAGS) + [
                self._best[c] for c in element.elements()
            ]
            self._best[element] = max(
                filter(None, candidates), key=self.sums.get, default=None
            )
        self.densest = self._best[body]
        self.threshold = min(map(self.density.get, self.densest.path_to_body()))

    def _density_sum(self, element: Element) -> float:
        """Sum the child densities, treating the element's direct text as one additional child."""
        children = element.elements()
        direct_text = Element("p", element)
        direct_text.characters = element.characters - sum(
            child.characters for child in children
        )
        direct_text.link_characters = direct_text.characters * element.is_link()
        return composite_density(direct_text, self.body) + sum(
            map(self.density.get, children)
        )

    def is_dense(self, element: Element) -> bool:
        return self.density[element] >= self.threshold

    def marked(self) -> set[Element]:
        """For each dense block with only dense ancestors, return its highest-sum container, or else itself."""
        marked_elements, stack = set(), [self.body]
        while stack:
            element = stack.pop()
            if element.tag in BLOCK_TAGS:
                marked_elements.add(self._best[element] or element)
            stack += filter(self.is_dense, element.elements())
        return marked_elements


def _link_density(element: Element) -> float:
    """Return the fraction of text in links, ignoring the non-link text of direct child headings."""
    headings = (child for child in element.elements() if child.tag in HEADING_TAGS)
    non_heading_chars = element.characters - sum(
        h.characters - h.link_characters for h in headings
    )
    return element.link_characters / max(non_heading_chars, 1)


class _Article:
    """The range of a page spanned by its marked subtrees, and the rules for excluding blocks from it."""

    def __init__(self, page: PageDensities):
        self._page = page
        self._start = {element: position for position, element in enumerate(page.order)}
        path = page.densest.path_to_body()
        content_roots = (
            element for element in reversed(path) if element.role in MAIN_CONTENT_TAGS
        )
        self._bound = min(
            content_roots, key=lambda e: e.role != "article", default=page.body
        )
        self._spine = set(path)
        self._strays = self._find_strays()
        marked_elements = [e for e in page.marked() if self._holds(self._bound, e)]
        self._parts = self._running_text(marked_elements)
        headline = self._headline(min(self._parts, key=self._start.get))
        headline_ancestors = set(headline.path_to_body())
        common_ancestor = next(
            element for element in path if element in headline_ancestors
        )
        self._frame = common_ancestor if self._bound is page.body else self._bound
        self._spine |= headline_ancestors
        self._parts += [
            headline,
            *(e for e in marked_elements if self._holds(self._frame, e)),
        ]
        self._parts += [self._bound] * (self._bound.role == "article")
        self._marked_until = max(map(self._stop, self._parts))

    def _stop(self, element: Element) -> int:
        return self._start[element] + element.tags + 1

    def _holds(self, outer: Element, inner: Element) -> bool:
        return self._start[outer] <= self._start[inner] < self._stop(outer)

    def _find_strays(self) -> set[Element]:
        """Return the subtrees of possible boilerplate and articles that don't contain the densest container."""
        unrelated: set[Element] = set()
        for element in self._page.order:
            is_candidate = element.is_doubtful or element.role == "article"
            if element.parent in unrelated or (
                is_candidate and element not in self._spine
            ):
                unrelated.add(element)
        return unrelated

    def _running_text(self, marked_elements: list[Element]) -> list[Element]:
        """Return the densest container and the marked body text containers from its headline onward."""
        densest = self._page.densest
        headlines = (
            e
            for e in reversed(self._page.order[: self._stop(densest)])
            if e.tag == "h1"
        )
        start = self._start[next(headlines, self._page.body)]
        containers = (
            e
            for e in marked_elements
            if e.tag in CONTAINER_TAGS and e.holds & _BODY_TEXT_TAGS
        )
        candidates = (e for e in containers if e not in self._strays)
        return [
            densest,
            *(e for e in candidates if self._start[e] >= start or "h1" in e.holds),
        ]

    def _headline(self, first_part: Element) -> Element:
        """Return the highest-level heading that introduces ``first_part``. An h1 in a separate
        container may be the site name, so it is used only as a fallback."""
        ancestors = set(first_part.path_to_body())
        content_root = self._bound
        blocks = (
            e for e in first_part.subtree() if e.tag in PARAGRAPH_TAGS and e.characters
        )
        preceding_headings = [
            e
            for e in self._page.order[: self._start[first_part]]
            if e.tag in HEADING_TAGS
        ]
        is_bounded = content_root is not self._page.body
        article_headings = [
            e
            for e in preceding_headings
            if (self._holds(content_root, e) if is_bounded else e.parent in ancestors)
        ]
        article_headings += [
            block for block in [next(blocks, first_part)] if block.tag in HEADING_TAGS
        ]
        candidates = (
            article_headings or [e for e in preceding_headings if e.tag == "h1"][-1:]
        )
        return min(candidates, key=lambda heading: heading.tag, default=first_part)

    def _is_left_out(self, block: Element) -> bool:
        if block.tag not in BLOCK_TAGS or block in self._spine:
            return False
        link_density = _link_density(block)
        is_sparse = not self._page.is_dense(block)
        if (
            link_density > MENU_LINK_DENSITY
            and block.links > 1
            and block.tag not in PARAGRAPH_TAGS
        ):
            return True
        if block in self._strays and not self._holds(self._frame, block):
            return True
        is_likely_boilerplate = (
            link_density > SPARSE_LINK_DENSITY or not block.holds & _TEXT_BLOCK_TAGS
        )
        if block.is_doubtful:
            return link_density > SPARSE_LINK_DENSITY or (
                is_sparse and is_likely_boilerplate
            )
        if (
            block.tag != "div"
            or not is_sparse
            or self._holds(self._page.densest, block)
        ):
            return False
        if self._start[block] < self._marked_until:
            is_prose = "p" in block.holds and "li" not in block.holds
            return (
                link_density > SPARSE_LINK_DENSITY and block.links > 1 and not is_prose
            )
        return is_likely_boilerplate or self._frame is self._page.body

    def lines(self) -> Iterator[tuple[str, bool]]:
        """Yield the text between consecutive block boundaries, and whether it ends a heading."""
        start = min(map(self._start.get, self._parts))
        stop = max(self._marked_until, self._stop(self._frame))
        end_candidates = (
            e for e in [*self._parts, self._frame] if self._stop(e) == stop
        )
        last_element = min(end_candidates, key=self._start.get)
        has_started = False
        stack: list[tuple[Element | str, bool]] = [(self._page.body, False)]
        fragments: list[str] = []
        while True:
            node, is_end_tag = stack.pop()
            if isinstance(node, str):
                fragments += [node] * has_started
                continue
            if node.tag in BLOCK_TAGS or node is last_element:
                yield " ".join(
                    "".join(fragments).split()
                ), is_end_tag and node.tag in HEADING_TAGS
                fragments.clear()
            has_started |= self._start[node] >= start
            if is_end_tag and node is last_element:
                return
            if not is_end_tag:
                children = [] if self._is_left_out(node) else node.children
                stack += [
                    (node, True),
                    *((child, False) for child in reversed(children)),
                ]
                last_element = (
                    node
                    if not children and self._holds(node, last_element)
                    else last_element
                )


def html_to_main_text(html: str | None) -> str:
    """Return the main text of one page, one line per block. Trailing headings are dropped."""
    lines = [
        line
        for line in _Article(PageDensities(parse_page(html or ""))).lines()
        if line[0]
    ]
    end = max(
        (n for n, (_, is_heading) in enumerate(lines, 1) if not is_heading),
        default=None,
    )
    return "\n".join(text for text, _ in lines[:end])


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    raw_pages = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        [html_to_main_text(page.decode(errors="replace")) for page in raw_pages],
        pa.string(),
    )


def main_text_column(html: Column | str) -> Column:
    """Apply ``html_to_main_text`` to a column of HTML pages."""
    return sliced_udf(_extract_main_text_batch, "string")(html)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined by newlines. There is no limit on page length or nesting depth.

    Null, empty and boilerplate-only pages produce empty text. The density threshold is inclusive,
    and ties between density sums go to the first element. Duplicate rows and null ids or URLs are
    preserved, other columns are ignored, and empty input produces no rows. No shuffle is
    performed.
    """
    text_df = pages.select("page_id", "url", main_text_column("html").alias("text"))
    return text_df.selectExpr("*", "bigint(length(text)) AS n_chars")
