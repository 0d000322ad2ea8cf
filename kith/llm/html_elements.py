"""HTML element tree nodes, with the counts used to compute text density."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field


def name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by structural role.
HEADING_TAGS = name_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | name_set("p pre address dt caption figcaption summary")
CONTAINER_TAGS = name_set("body main article section div td form center")
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | name_set(
        "blockquote ul ol li dl dd table tr th figure details fieldset hgroup br hr"
    )
    | name_set("header footer nav aside menu dialog")
)
MAIN_CONTENT_TAGS = name_set("article main")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with subtree totals, which are computed when the element is closed.

    ``holds`` contains the block tags and markers of the element and its descendants.
    ``progress`` records how much of the article had been parsed when the element was opened.
    """

    tag: str
    parent: Element | None
    attributes: dict[str, str | None] = field(default_factory=dict)
    progress: int = 0
    children: list[Element | str] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)
    characters: int = 0
    tags: int = 0
    link_characters: int = 0
    links: int = 0
    is_doubtful: bool = False

    @property
    def role(self) -> str:
        """The ARIA role if it is ``article`` or ``main``, otherwise the tag name."""
        aria_role = self.attributes.get("role")
        return aria_role if aria_role in MAIN_CONTENT_TAGS else self.tag

    def add_up(self) -> None:
        """Aggregate the subtree totals from the children, which must already be closed."""
        for child in self.children:
            if isinstance(child, str):
                self.characters += len(child.strip())
            else:
                self.characters += child.characters
                self.tags += child.tags + 1
                self.link_characters += child.link_characters
                self.links += child.links + child.is_link()
                self.holds |= child.holds
        if self.is_link():
            self.link_characters = self.characters
        if self.characters and self.role in BLOCK_TAGS:
            self.holds.add(self.role)

    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes

    def elements(self) -> list[Element]:
        return [child for child in self.children if isinstance(child, Element)]

    def subtree(self) -> Iterator[Element]:
        """Yield this element and its descendants (``self.tags`` of them) in document order."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += reversed(element.elements())

    def path_to_body(self) -> list[Element]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def text(self) -> str:
        stack, fragments = [self], []
        while stack:
            if isinstance(node := stack.pop(), str):
                fragments.append(node)
            else:
                stack += reversed(node.children)
        return " ".join("".join(fragments).split())
