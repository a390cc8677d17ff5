"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# Separators between a text node and the previous one, in increasing order of precedence.
BREAKS = ("", " ", "\n")
NO_BREAK, SPACE, NEW_BLOCK = range(3)

# Elements that start a new block. Other tags are treated as inline formatting.
BLOCK_TAGS = (
    *(
        "address",
        "article",
        "aside",
        "blockquote",
        "caption",
        "center",
        "dd",
        "details",
        "dialog",
    ),
    *(
        "div",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "h1",
        "h2",
        "h3",
    ),
    *(
        "h4",
        "h5",
        "h6",
        "header",
        "hgroup",
        "li",
        "main",
        "menu",
        "nav",
        "ol",
        "p",
        "pre",
    ),
    *("section", "summary", "table", "td", "th", "tr", "ul"),
)
_BLOCKS = frozenset(BLOCK_TAGS)
_VOID_TAGS = frozenset(
    {"area", "base", "col", "embed", "img", "input", "link", "meta", "source", "wbr"}
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# End-tag patterns for elements whose content is skipped because it is not readable page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe svg select button".split()
}

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as has-sidebar or category-social do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|category|tag)-\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """An element node or a text node.

    A text node holds a whole block, or a fragment of one split by an inline element that has its
    own node. ``names`` holds an element's class, id and role. ``opens_with`` is the index in
    ``BREAKS`` of the separator that precedes a text node.
    """

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    opens_with: int = NO_BREAK


@dataclass(slots=True)
class _OpenElement:
    tag: str
    names: str
    is_hidden: bool


def parse_html(html: str, set_apart: Callable[[str], object]) -> list[Node]:
    """Return the root, the elements that contain text, and their text nodes, in document order.

    An inline element gets its own node if ``set_apart(names)`` is truthy. This does not end the
    enclosing block.
    """
    builder = _TreeBuilder(set_apart)
    unclosed_tags = set()
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/") and tag not in unclosed_tags:
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(html, pos):
                pos = end_match.start()
            elif tag in ("script", "style"):
                pos = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    """Builds the node list lazily: an open element is only added once text is found inside it."""

    def __init__(self, set_apart: Callable[[str], object]) -> None:
        self.set_apart = set_apart
        self.nodes = [Node(-1, 0, "body")]
        self.open = [_OpenElement("body", "", False)]
        self.open_tags = Counter()
        self.path = [0]
        self.pieces = []
        self.link_chars = 0
        self.link_depth = 0
        self.inner_tags = Counter()
        self.pending_break = NEW_BLOCK

    def add_text(self, raw: str) -> None:
        if not self.open[-1].is_hidden:
            self.pieces.append(_decode_entities(raw))
            self.link_chars += len(self.pieces[-1].strip()) if self.link_depth else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag and tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            names, is_hidden = (
                _parse_attributes(attributes) if attributes else ("", False)
            )
            if tag in _BLOCKS:
                while self.open[-1].tag == "p" or self.open[
                    -1
                ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._pop()
            if tag in _BLOCKS or is_hidden or (names and self.set_apart(names)):
                self._push(
                    _OpenElement(tag, names, is_hidden or self.open[-1].is_hidden)
                )
            elif self.open_tags[tag]:
                self.inner_tags[tag] += 1
            if tag == "a":
                self.link_depth = len(self.open)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if self.inner_tags[tag]:
            self.inner_tags[tag] -= 1
        elif self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        self._end_text()
        self.pending_break = NEW_BLOCK

    def _end_text(self) -> None:
        raw = "".join(self.pieces)
        break_type = max(self.pending_break, SPACE if raw[:1].isspace() else NO_BREAK)
        if text := " ".join(raw.split()):
            for element in self.open[len(self.path) :]:
                self.nodes.append(
                    Node(self.path[-1], len(self.path), element.tag, element.names)
                )
                self.path.append(len(self.nodes) - 1)
            parent_and_depth = self.path[-1], len(self.path)
            self.nodes.append(
                Node(*parent_and_depth, TEXT, "", text, self.link_chars, break_type)
            )
            break_type = SPACE if raw[-1].isspace() else NO_BREAK
        self.pieces, self.link_chars, self.pending_break = [], 0, break_type

    def _pass_edge(self, element: _OpenElement) -> None:
        if element.is_hidden:
            return
        if element.tag in _BLOCKS:
            self.end_block()
        else:
            self._end_text()

    def _push(self, element: _OpenElement) -> None:
        self._pass_edge(element)
        self.open.append(element)
        self.open_tags[element.tag] += 1

    def _pop(self) -> str:
        self._pass_edge(self.open[-1])
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        del self.path[len(self.open) :]
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag


def _decode_entities(raw: str) -> str:
    """Decode character references, replacing oversized numeric references with U+FFFD."""
    if "&#" in raw:
        raw = re.sub(r"&#[1-9]\d{7,};?", "\ufffd", re.sub(r"&#0+(?=\d)", "&#", raw))
    return unescape(raw)


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's names (class, id, role and itemprop) and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _MODIFIER_CLASS.sub("", names), is_hidden
