"""Single-pass HTML parser that tolerates malformed markup and produces nested boxes and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from tallymill.llm.page_names import (
    HEADING_TAGS,
    BoilerplateHint,
    Name,
    parse_element_name,
)

# HTML tags grouped by structural role.
CONTAINER_TAGS = {"article", "center", "div", "form", "main", "section", "td"}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | {
        "address",
        "aside",
        "blockquote",
        "caption",
        "dd",
        "details",
        "dialog",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "header",
        "hgroup",
        "li",
        "menu",
        "nav",
        "ol",
        "p",
        "pre",
        "summary",
        "table",
        "tbody",
        "tfoot",
        "th",
        "thead",
        "tr",
        "ul",
    }
)
CONTROL_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "video",
}
RAW_TEXT_TAGS = {
    "iframe",
    "noframes",
    "noscript",
    "script",
    "style",
    "template",
    "textarea",
    "title",
}
EMPTY_TAGS = {
    "area",
    "base",
    "body",
    "col",
    "embed",
    "head",
    "html",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
# Open elements that each start tag implicitly closes. Any block-level start tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) (?:>|\Z)  # a tag
           | !--.*?(?:-->|\Z)                                                          # a comment
           | [!?/][^>]*(?:>|\Z) )                                                      # a declaration
    """,
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
# A trailing slash in an unquoted URL, as in <a href=/news/>, does not make the tag self-closing.
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Box:
    """An element that contains text blocks. ``start`` is the number of blocks that precede it on the page."""

    tag: str
    parent: "Box | None"
    name: Name
    start: int


class Block(NamedTuple):
    """A block of text. ``is_prose`` is true unless it consists entirely of links."""

    box: Box
    text: str
    is_prose: bool


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    ``aside`` is the enclosing inline control or boilerplate element, if any, such as an ad's span.
    """

    tag: str
    box: Box
    aside: Box | None = None
    linked: bool = False


class Page:
    """A parsed page. ``boxes`` is in pre-order, starting with the body; ``blocks`` is in document order."""

    def __init__(self, markup: str):
        self.boxes = [Box("body", None, Name("body"), 0)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("body", self.boxes[0])]
        self._open_tags: Counter[str] = Counter()
        # Text after a block boundary inside an aside is hidden only if the aside is eventually closed.
        self._interrupted: set[Box | None] = set()
        self._pieces: list[str] = []
        self._owner = self.boxes[0]
        self._has_prose = False
        self._read(markup)

    def _read(self, markup: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(markup, position):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups()
            tag = tag and tag.lower()
            if not tag or tag in EMPTY_TAGS:
                continue
            if tag in ("br", "hr", "p") or tag in BLOCK_TAGS and not is_end_tag:
                self._end_block()
                self._interrupted.add(self._open[-1].aside)
            is_self_closing = attributes.endswith("/") and _SELF_CLOSING_PATTERN.search(
                attributes
            )
            if is_end_tag:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not is_self_closing:
                position = _END_TAG_PATTERNS[tag].search(markup, position).end()
            elif tag in BLOCK_TAGS:
                self._open_box(tag, attributes)
            elif tag not in ("br", "hr") and not is_self_closing:
                self._open_text_markup(tag, attributes)
        self._add_text(markup[position:])
        self._end_block()

    def _open_text_markup(self, tag: str, attributes: str) -> None:
        if tag == "a":
            # Links cannot nest, so close any link that is still open.
            self._close(tag)
        _, box, aside, in_link = self._open[-1]
        # Classes inside code, such as "comment", are syntax highlighting rather than boilerplate hints.
        min_hint = (
            BoilerplateHint.HIDDEN
            if self._open_tags["pre"] or self._open_tags["code"]
            else BoilerplateHint.LAYOUT
        )
        if (
            tag in CONTROL_TAGS
            or attributes
            and parse_element_name(tag, attributes).doubt >= min_hint
        ):
            aside = self._add_box(tag, Name(tag))
        self._push(
            _OpenElement(
                tag, box, aside, in_link or tag == "a" and "href" in attributes.lower()
            )
        )

    def _open_box(self, tag: str, attributes: str) -> None:
        while (
            unclosed_tag := self._open[-1].box.tag
        ) == "p" or unclosed_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(unclosed_tag)
        self._interrupted.add(self._open[-1].aside)
        self._push(
            _OpenElement(
                tag,
                self._add_box(tag, parse_element_name(tag, attributes)),
                None,
                self._open[-1].linked,
            )
        )

    def _add_box(self, tag: str, name: Name) -> Box:
        self.boxes.append(
            Box(tag, self._open[-1].aside or self._open[-1].box, name, len(self.blocks))
        )
        return self.boxes[-1]

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline tags such as ``<b>`` never close a block element."""
        while self._open_tags[tag] and (
            tag in BLOCK_TAGS
            or tag in CONTROL_TAGS
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed_tag, _, aside, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            ends_aside = aside and aside is not self._open[-1].aside
            if closed_tag in BLOCK_TAGS or ends_aside and aside in self._interrupted:
                self._end_block()
            if closed_tag == tag:
                if ends_aside:
                    aside.name = Name(tag, BoilerplateHint.HIDDEN)
                return

    def _add_text(self, text: str) -> None:
        _, box, aside, in_link = self._open[-1]
        if aside is None or aside in self._interrupted:
            self._pieces.append(
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._owner = aside or box
            self._has_prose = (
                self._has_prose or not in_link and bool(text.strip(" \t\r\n|·•/"))
            )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(self._owner, text, self._has_prose))
            self._pieces, self._has_prose = [], False
