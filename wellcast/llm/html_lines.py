"""Strip HTML markup, producing one line per text block along with its enclosing element.

Lines are based on HTML elements rather than source line breaks, so minified pages work too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noframes|noembed"
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Each alternative matches to the end of the input if unterminated, which avoids rescanning the same characters.
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]) (?:[^<>]*/> | .*?(?:</(?P=raw)\s*>|\Z))
        | (?P<slash>/?)(?P<name>[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
        | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class Line:
    """A block of text with its enclosing tag and the number of characters inside links."""

    text: str
    tag: str
    link_chars: int


@dataclass
class Element:
    """An HTML element spanning ``lines[start:stop]``. ``block`` is the nearest block-level tag, including its own."""

    tag: str
    attributes: dict[str, str]
    block: str
    hidden: bool
    start: int
    stop: int = 0


def strip_markup(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its block elements, parents before children. Accepts malformed HTML."""
    parser, position = _LineParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            parser.close(markup["name"].lower())
        elif markup["name"]:
            parser.open(markup["name"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.finish()
    return parser.lines, parser.blocks


class _LineParser:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._open = [Element("", {}, "body", False, 0)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].hidden:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._pieces.append(text)
            self._link_chars += (
                len(" ".join(text.split())) if self._open_tags["a"] else 0
            )
            self._after_break &= text.isspace()

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            # A single <br> is treated as whitespace; a second consecutive one ends the paragraph.
            if self._after_break:
                self._end_line()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self.close("p")
            if self._open[-1].block in _CLOSED_BY_SIBLING.get(tag, ()):
                self.close(self._open[-1].block)
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and raw_attributes.endswith("/")):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self._open[-1]
        hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
        )
        hidden |= bool(_HIDING_STYLE.search(attributes.get("style", "")))
        block = tag if tag in _BLOCK_TAGS else parent.block
        self._open.append(
            Element(tag, attributes, block, hidden or parent.hidden, len(self.lines))
        )
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.blocks.append(self._open[-1])

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> None:
        self._end_line()
        while len(self._open) > 1:
            self._pop()

    def _pop(self) -> str:
        element = self._open.pop()
        element.stop = len(self.lines)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._open[-1].block, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0
