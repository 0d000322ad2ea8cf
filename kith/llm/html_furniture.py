"""Detect boilerplate in a web page from its markup.

Text density cannot distinguish an advert or a user comment from a paragraph, so tags and ARIA roles
are checked first. A class or id is conclusive only if it unambiguously names boilerplate, as in
``cookie-bar``. A single keyword in a longer name, as in ``related-work``, only flags the element as
possible boilerplate and leaves the decision to text density.
"""

from __future__ import annotations

import re
from collections import defaultdict
from enum import IntEnum

from kith.llm.html_elements import (
    CONTAINER_TAGS,
    MAIN_CONTENT_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    name_set,
)

# Tags and ARIA roles that are never part of an article.
NON_CONTENT_TAGS = name_set(
    "title script style noscript template svg canvas iframe object audio video "
    "select textarea button nav aside footer menu dialog"
)
_BOILERPLATE_ROLES = name_set(
    "navigation menu menubar banner contentinfo complementary search alert dialog alertdialog "
    "comment"
)

# Keywords in class names and ids that indicate text boilerplate, link boilerplate, articles, or
# only layout and position.
_TEXT_BOILERPLATE_KEYWORDS = name_set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner masthead "
    "footer copyright sidebar aside newsletter subscribe signup notice cookie cookies consent "
    "popup modal dialog comment comments commentlist reply replies kommentar kommentare "
    "commentaire commentaires comentario comentarios"
)
_LINK_BOILERPLATE_KEYWORDS = name_set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination widget related share social"
)
_ARTICLE_KEYWORDS = name_set("article entry post story")
_LAYOUT_KEYWORDS = _ARTICLE_KEYWORDS | name_set(
    "area bar block body bottom box col column container content form header inline inner item "
    "left list main outer page panel primary reader right secondary section site slot text thread "
    "title top unit user wrap wrapper"
)
_BOILERPLATE_KEYWORDS = _TEXT_BOILERPLATE_KEYWORDS | _LINK_BOILERPLATE_KEYWORDS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# Comment section headings in the most common languages on the web.
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\d\W]*((reader|user)s?'? )?"
    r"(comments?|replies|responses|leave a (reply|comment)|(leser)?kommentare?r?|commentaires?|"
    r"coment[aá]rios?|comment[io]|reacties?|komentarze|yorumlar|"
    r"комментарии|评论|コメント|댓글)[\d\W]*",
    re.IGNORECASE,
)

# Tags and class or id keywords that mark a post's author or timestamp.
_AUTHOR_MARKERS = name_set("time author username avatar")
_BYLINE_PATTERN = re.compile(r"(\S+ ){0,7}\S*[^\s.!?]")

SIGNED, MARGIN = "a signature", "a margin"


class ArticleProgress(IntEnum):
    """How much of the article precedes an element."""

    NOTHING, HEADLINE, TEXT, ITS_BOX, ITS_COMPOSITION = range(5)


def progress_after(element: Element, progress: int) -> int:
    """Return the article progress after ``element`` is closed. A new h1 resets it to ``HEADLINE``."""
    if {"h1", "p"} <= element.holds and element.tag in CONTAINER_TAGS:
        return max(
            progress, ArticleProgress.ITS_BOX + (element.role in MAIN_CONTENT_TAGS)
        )
    if element.tag == "p" and progress:
        return max(progress, ArticleProgress.TEXT)
    return ArticleProgress.HEADLINE if element.tag == "h1" else progress


def _tokenize_class_and_id(element: Element) -> list[set[str]]:
    """Return a token set for each class name, and for the id unless it is just a heading anchor."""
    names = (element.attributes.get("class") or "").split()
    if element_id := element.attributes.get("id"):
        heading = next(
            (e for e in (element, *element.elements()[:1]) if e.tag in HEADING_TAGS),
            None,
        )
        heading_text = heading.text().lower() if heading else ""
        if re.sub(
            r"[-_]", " ", element_id.lower()
        ) != heading_text or _COMMENT_HEADING_PATTERN.fullmatch(heading_text):
            names.append(element_id)
    return [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    ]


def is_boilerplate(element: Element, in_main_content: bool) -> bool:
    """Return whether to drop a closed element. Also records class and id hints on a kept element."""
    attributes, tag = element.attributes, element.tag
    if tag in ("nav", "aside", "footer"):
        element.parent.holds.add(MARGIN)
    if (
        tag in NON_CONTENT_TAGS
        or "hidden" in attributes
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    if _DISPLAY_NONE_PATTERN.search(attributes.get("style") or ""):
        return True
    token_sets = _tokenize_class_and_id(element)
    all_tokens = set().union(*token_sets)
    if tag in _AUTHOR_MARKERS or all_tokens & _AUTHOR_MARKERS:
        element.holds.add(SIGNED)
    unambiguous_sets = [
        tokens
        for tokens in token_sets
        if tokens - _LAYOUT_KEYWORDS <= _BOILERPLATE_KEYWORDS
    ]
    if tag == "header" or (
        tag in CONTAINER_TAGS and any("header" in tokens for tokens in unambiguous_sets)
    ):
        if not (
            in_main_content
            or all_tokens.union(*_tokenize_class_and_id(element.parent))
            & _ARTICLE_KEYWORDS
        ):
            return True
    element.is_doubtful = not all_tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
    is_page_wrapper = MARGIN in element.holds and (
        tag == "form" or {"content", "sidebar"} <= all_tokens
    )
    has_headline = "h1" in element.holds and (in_main_content or "p" in element.holds)
    if is_page_wrapper or has_headline or "main" in element.holds:
        return False
    if "sidebar" in all_tokens:
        element.parent.holds.add(MARGIN)
    sets_to_check = (
        token_sets
        if element.progress == ArticleProgress.ITS_COMPOSITION
        else unambiguous_sets
    )
    return tag == "form" or any(
        tokens & _TEXT_BOILERPLATE_KEYWORDS for tokens in sets_to_check
    )


def _has_byline(post: Element) -> bool:
    """Return whether ``post`` starts or ends with a short phrase that is not a sentence or heading."""
    nodes = [post]
    while (
        len(nodes) == 1
        and isinstance(nodes[0], Element)
        and nodes[0].tag not in PARAGRAPH_TAGS
    ):
        children = nodes[0].children
        nodes = [
            c for c in children if (c.strip() if isinstance(c, str) else c.characters)
        ]
    candidates = (
        node
        for node in (nodes[0], nodes[-1])
        if isinstance(node, Element) and len(nodes) > 1
    )
    return any(
        node.holds <= {"div", "p", SIGNED} and _BYLINE_PATTERN.fullmatch(node.text())
        for node in candidates
    )


def _is_user_comment(box: Element) -> bool:
    """Return whether ``box`` looks like a user comment. Less evidence is needed as the article progresses."""
    if box.holds & {"h1", "h2"}:
        return False
    if box.progress == ArticleProgress.ITS_COMPOSITION or box.role == "article":
        return True
    return (
        box.progress == ArticleProgress.ITS_BOX or SIGNED in box.holds
    ) and _has_byline(box)


def _find_comment_threads(children: list[Element]) -> list[Element]:
    """Find siblings after the article's start that share a tag and first class and are all comments."""
    groups = defaultdict(list)
    for child in children:
        is_block_list_item = child.tag == "li" and not child.holds.isdisjoint(
            ("p", "div")
        )
        follows_article_text = (
            child.characters and child.progress >= ArticleProgress.TEXT
        )
        if follows_article_text and (
            child.role in ("div", "article") or is_block_list_item
        ):
            groups[
                child.tag, *(child.attributes.get("class") or "").split()[:1]
            ].append(child)
    threads = (
        group
        for group in groups.values()
        if len(group) > 1 and all(map(_is_user_comment, group))
    )
    return [comment for thread in threads for comment in thread]


def _find_comment_section(children: list[Element]) -> list[Element]:
    """Return a comments heading and the elements under it, unless they are mostly body text."""
    section: list[Element] = []
    for child in children:
        if child.tag in HEADING_TAGS and _COMMENT_HEADING_PATTERN.fullmatch(
            child.text()
        ):
            section.append(child)
        elif section and child.tag in HEADING_TAGS and child.tag <= section[0].tag:
            break
        elif section:
            section.append(child)
    body_text_chars = sum(
        child.characters for child in section if child.tag in ("p", "pre")
    )
    has_little_body_text = 2 * body_text_chars < sum(
        child.characters for child in section
    )
    return section if has_little_body_text and section[0].tag != "h1" else []


def find_comment_elements(children: list[Element]) -> set[Element]:
    """Return the child elements that are user comments."""
    return {*_find_comment_threads(children), *_find_comment_section(children)}
