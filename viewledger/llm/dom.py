"""Parse possibly malformed HTML into a tree of block elements with text nodes as leaves."""

import html
import re
from collections import Counter
from dataclasses import dataclass

from viewledger.llm.page_parts import is_ad_or_notice

TEXT_TAG = "#text"

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?![^\s/>])(?:[^>]*/>|.*?(?:</\1[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>? | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Tag categories: inline, void (no content), non-text (content is not prose) and page-level.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_PAGE_LEVEL_TAGS = frozenset(("html", "head", "body"))

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}


@dataclass(slots=True)
class Node:
    """An element or text node. ``names`` holds the class, id and role attribute values."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    silent: bool = False


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order, root first. Never raises on malformed input.

    Text nodes have character references decoded and whitespace collapsed to single spaces.
    Scripts, styles, comments, controls and hidden elements produce no text. Unmatched end tags are
    ignored, unclosed elements are closed with their parent, and truncated tags are dropped. Inline
    elements merge into the surrounding text unless their class, id or role suggests an ad or notice.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag and closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    """Incremental tree builder that tracks the stack of open elements and buffers pending text."""

    def __init__(self):
        self.nodes = [Node("body", parent=-1, depth=0)]
        self._open, self._open_tags = [0], Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self.nodes[self._open[-1]].silent:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            self._run.append(text)
            self._link_chars += len(text) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _PAGE_LEVEL_TAGS and tag not in ("img", "wbr"):
            names, hidden = _parse_attributes(attributes) if attributes else ("", False)
            skip_text = (
                hidden or tag in _NON_TEXT_TAGS or self.nodes[self._open[-1]].silent
            )
            # An inline element inside an open one with the same tag needs a node to match its end tag.
            if tag in _INLINE_TAGS and not (
                skip_text or self._open_tags[tag] or is_ad_or_notice(names)
            ):
                return
            if not skip_text:
                self.end_run()
            if not skip_text and tag not in _INLINE_TAGS:
                while (
                    self._innermost() == "p"
                    or self._innermost() in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    self._pop()
            self._add(tag, names=names, silent=skip_text)
            if tag not in _VOID_TAGS and not (skip_text and attributes.endswith("/")):
                self._open.append(len(self.nodes) - 1)
                self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._pop() != tag:
                continue
        elif tag in ("p", "br"):
            self.add_text(" ")

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(
                    TEXT_TAG, text=text, link_chars=min(self._link_chars, len(text))
                )
            self._run, self._link_chars = [], 0

    def _innermost(self) -> str:
        return self.nodes[self._open[-1]].tag

    def _add(self, tag: str, **fields) -> None:
        self.nodes.append(Node(tag, self._open[-1], len(self._open), **fields))

    def _pop(self) -> str:
        node = self.nodes[self._open[-1]]
        if not node.silent:
            self.end_run()
            self._in_link = False
        self._open.pop()
        self._open_tags[node.tag] -= 1
        return node.tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-separated class, id and role values, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    return names, "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
