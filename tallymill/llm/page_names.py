"""Classify HTML elements as content or boilerplate from their tag, classes, id and role."""

import functools
import re
from enum import IntEnum
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LANDMARK_TAGS = {"article", "main"}

# Keywords found in classes, ids and roles, grouped by what they indicate.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "reply"}
BOILERPLATE_WORDS = {
    "ad",
    "ads",
    "adsbygoogle",
    "adsense",
    "advert",
    "advertisement",
    "adverts",
    "breadcrumb",
    "breadcrumbs",
    "contentinfo",
    "cookie",
    "cookies",
    "gdpr",
    "masthead",
    "newsletter",
    "pager",
    "pagination",
    "popup",
    "promo",
    "signup",
    "sponsor",
    "sponsored",
    "subscribe",
}
# These indicate boilerplate, but can also start a topic name, as in "social-impact".
AMBIGUOUS_WORDS = {
    "advertising",
    "alert",
    "banner",
    "complementary",
    "consent",
    "dialog",
    "navigation",
    "notice",
    "related",
    "share",
    "sharing",
    "social",
}
# These indicate boilerplate, or a wrapper around both it and the article, as in "content-sidebar-wrap".
LAYOUT_WORDS = {"footer", "menu", "modal", "nav", "sidebar", "toolbar", "widget"}
POST_WORDS = {"article", "entry", "post", "story"}
CONTENT_WORDS = POST_WORDS | {
    "abstract",
    "blog",
    "body",
    "content",
    "intro",
    "lead",
    "summary",
    "text",
}
# These only describe an element's position or shape.
SITE_WORDS = {"global", "main", "site", "top"}
WRAPPER_WORDS = {
    "area",
    "bar",
    "block",
    "box",
    "list",
    "slot",
    "unit",
    "wrap",
    "wrapper",
}
FILLER_WORDS = (
    SITE_WORDS
    | WRAPPER_WORDS
    | {
        "articles",
        "bottom",
        "button",
        "buttons",
        "col",
        "column",
        "container",
        "follow",
        "form",
        "icons",
        "inline",
        "inner",
        "item",
        "items",
        "left",
        "link",
        "links",
        "outer",
        "page",
        "panel",
        "posts",
        "primary",
        "right",
        "secondary",
        "section",
        "side",
        "stories",
        "this",
        "tools",
    }
)
# Classes such as "has-sidebar" and "tag-cookies" describe the article, as does "comments-open" on an article.
MODIFIER_WORDS = {"category", "has", "layout", "no", "tag", "with", "without"}
STATE_WORDS = {"closed", "disabled", "enabled", "open"}

_MARKER_WORDS = (
    COMMENT_WORDS | BOILERPLATE_WORDS | AMBIGUOUS_WORDS | LAYOUT_WORDS | {"header"}
)
# Keywords may be concatenated, as in "topnav" or "commentlist".
_COMPOUND_WORD_PATTERN = re.compile(
    "({})?({})({})?".format(
        *map(
            "|".join,
            map(sorted, (SITE_WORDS | {"page", "side"}, _MARKER_WORDS, WRAPPER_WORDS)),
        )
    )
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class BoilerplateHint(IntEnum):
    """Evidence that an element is not part of the article, ordered from weakest to strongest."""

    NONE = 0
    TOPIC = 1
    HEADER = 2
    LAYOUT = 3
    FURNITURE = 4
    COMMENTS = 5
    HIDDEN = 6


_TAG_HINTS = {
    "header": BoilerplateHint.HEADER,
    "form": BoilerplateHint.LAYOUT,
} | dict.fromkeys(
    ["aside", "dialog", "footer", "menu", "nav"], BoilerplateHint.FURNITURE
)


class Name(NamedTuple):
    """An element's path segment and classification.

    ``step`` is the path segment: the tag and all its classes, sorted and with numbers normalized.
    ``doubt`` is the boilerplate hint. ``slug`` holds the words of the id when the id is the only
    source of that hint and may just repeat a heading.
    """

    step: str
    doubt: BoilerplateHint = BoilerplateHint.NONE
    is_post: bool = False
    is_story: bool = False
    slug: tuple[str, ...] = ()


def parse_element_name(tag: str, attributes: str) -> Name:
    attrs = (
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    name = _build_element_name(
        tag, attrs.get("class", ""), attrs.get("id", ""), attrs.get("role", "")
    )
    style = attrs.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    if hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return name._replace(doubt=BoilerplateHint.HIDDEN)
    return name


def split_words(text: str) -> tuple[str, ...]:
    words = (word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", text))
    parts_per_word = (
        match.groups() if (match := _COMPOUND_WORD_PATTERN.fullmatch(word)) else [word]
        for word in words
    )
    return tuple(part for parts in parts_per_word for part in parts if part)


@functools.lru_cache(maxsize=4_096)
def _build_element_name(tag: str, classes: str, element_id: str, role: str) -> Name:
    normalized_names = sorted(
        {
            re.sub(r"[\d>]+", "0", name)
            for name in (classes or element_id).lower().split()
        }
    )
    label_words = [split_words(label) for label in f"{classes} {role}".split()]
    # Ignore the id of a heading, anchor or code span, since it usually repeats the element's text.
    id_words = (
        () if tag in HEADING_TAGS or tag in ("a", "span") else split_words(element_id)
    )
    marker_free_labels = [
        set(words)
        for words in (*label_words, id_words)
        if _MARKER_WORDS.isdisjoint(words)
    ]
    is_post = (
        tag in LANDMARK_TAGS
        or role in LANDMARK_TAGS
        or any(words and words <= POST_WORDS for words in marker_free_labels)
    )
    is_story = is_post or any(words & CONTENT_WORDS for words in marker_free_labels)

    hint = max(
        [
            _TAG_HINTS.get(tag, BoilerplateHint.NONE),
            *(_classify_words(words, is_story) for words in label_words),
        ]
    )
    id_hint = _classify_words(id_words, is_story)
    may_be_slug = (
        not hint
        and id_hint < BoilerplateHint.COMMENTS
        and set(id_words) - _MARKER_WORDS - FILLER_WORDS - CONTENT_WORDS
    )
    return Name(
        ".".join([tag, *normalized_names]),
        max(hint, id_hint),
        is_post,
        is_story,
        id_words if may_be_slug else (),
    )


def _classify_words(words: tuple[str, ...], is_story: bool) -> BoilerplateHint:
    markers = _MARKER_WORDS.intersection(words)
    other_words = set(words) - markers - FILLER_WORDS
    if (
        not markers
        or other_words & MODIFIER_WORDS
        or is_story
        and other_words & STATE_WORDS
    ):
        return BoilerplateHint.NONE
    if markers & COMMENT_WORDS:
        return BoilerplateHint.COMMENTS
    if markers == {"header"} and SITE_WORDS.isdisjoint(words):
        return BoilerplateHint.HEADER
    if markers <= AMBIGUOUS_WORDS and words[-1] in other_words - CONTENT_WORDS:
        return BoilerplateHint.TOPIC
    return (
        BoilerplateHint.LAYOUT
        if markers <= LAYOUT_WORDS and other_words
        else BoilerplateHint.FURNITURE
    )
