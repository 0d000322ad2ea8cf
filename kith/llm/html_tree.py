"""Parse a web page into a tree of its visible elements, removing boilerplate and user comments."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

from kith.llm.html_elements import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    MAIN_CONTENT_TAGS,
    HEADING_TAGS,
    Element,
    name_set,
)
from kith.llm.html_furniture import (
    NON_CONTENT_TAGS,
    find_comment_elements,
    is_boilerplate,
    progress_after,
)

_VOID_TAGS = name_set(
    "area base br col embed hr img input link meta param source track wbr"
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(
        BLOCK_TAGS - {"br"}, (HEADING_TAGS | {"p"}, BLOCK_TAGS | NON_CONTENT_TAGS)
    ),
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, name_set("ul ol menu table")),
    **dict.fromkeys(("dt", "dd"), (name_set("dt dd"), name_set("dl table"))),
    **dict.fromkeys(("td", "th"), (name_set("td th"), {"table"})),
    "tr": ({"tr"}, {"table"}),
}


class _TreeBuilder(HTMLParser):
    """Build the element tree. Open elements are indexed by tag, so lookups are O(1) at any depth."""

    def __init__(self) -> None:
        super().__init__()
        self._open = [Element("body", None)]
        self._depths: defaultdict[str, list[int]] = defaultdict(lambda: [0])
        self._progress = self._compositions = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        self._depths[tag].append(len(self._open))
        self._open.append(Element(tag, self._open[-1], dict(attrs), self._progress))
        self._compositions += self._open[-1].role in MAIN_CONTENT_TAGS
        if tag in _VOID_TAGS:
            self._close_from(len(self._open) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._end(
            {tag},
            () if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS else CONTAINER_TAGS,
        )

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a bogus comment, like browsers. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def body(self) -> Element:
        self.close()
        self._close_from(1)
        return _finalize_element(self._open[0])

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self._depths[tag][-1] for tag in tags), default=0)

    def _end(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._open) - 1 or self._innermost(boundary_tags) <= depth
        ):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = _finalize_element(self._open.pop())
            parent = self._open[-1]
            self._depths[element.tag].pop()
            self._compositions -= element.role in MAIN_CONTENT_TAGS
            # In code blocks, class names such as "comment" mark syntax highlighting, not boilerplate.
            is_code_span = element.tag == "span" and self._innermost(("pre", "code"))
            if is_code_span or not is_boilerplate(element, self._compositions > 0):
                parent.children.append(element)
                self._progress = progress_after(element, self._progress)
            else:
                parent.children += [Element("br", parent)] * (element.tag in BLOCK_TAGS)
                self._progress = element.progress


def _finalize_element(element: Element) -> Element:
    if len(children := element.elements()) > 1 and (
        comments := find_comment_elements(children)
    ):
        replacements = {comment: Element("br", element) for comment in comments}
        element.children = [
            replacements.get(child, child) for child in element.children
        ]
    element.add_up()
    return element


def parse_page(html: str) -> Element:
    """Return the page's body element. Missing end tags are inferred and unmatched ones ignored."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.body()
