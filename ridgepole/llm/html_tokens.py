"""A lenient HTML parser that builds a tree of block elements and text.

Missing end tags are inferred, inline markup is flattened into the text, and non-visible content
is skipped. Any string can be parsed, in a single pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# HTML tag categories: block elements, inline form controls, void elements, and the open elements
# that each start tag implicitly closes.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_FORM_CONTROL_TAGS = frozenset("button label select option".split())
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}
# Names that mark an element as hidden or as an ad, even if it is an inline element.
_HIDDEN_OR_AD_NAMES = frozenset(
    "hidden sr-only ad ads advert advertisement adsbygoogle".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|template|svg|iframe|object|video|audio|canvas)"
    rf"(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class TextBlock:
    """A block of text with its index in the page and its number of link text characters."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element, with its classes, id and role as ``names``."""

    tag: str
    names: tuple[str, ...] = ()
    children: list[Element | TextBlock] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page into a tree of the block elements that contain text, and return its root."""
    builder = _TreeBuilder()
    for text, is_end, tag, attributes in _tokenize(html):
        if text:
            builder.add_text(text)
        if is_end:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    return builder.finish()


def _tokenize(html: str) -> Iterator[tuple[str, str, str, str]]:
    position = 0
    for markup in _MARKUP.finditer(html):
        _, is_end, tag, attributes = markup.groups("")
        yield html[position : markup.start()], is_end, tag.lower(), attributes
        position = markup.end()
    yield html[position:], "", "", ""


@lru_cache(maxsize=4096)
def _parse_element_names(attributes: str) -> tuple[str, ...]:
    """Extract class, id, role and itemprop names, adding ``hidden`` for hidden elements.

    Digits are dropped because they vary between pages of the same template.
    """
    attributes = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    parsed = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(
        parsed.get(attr, "") for attr in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in parsed or _HIDDEN_STYLE.search(parsed.get("style", ""))
    return tuple(
        sorted({*re.findall(r"[a-z][a-z_-]*", names), *["hidden"] * bool(is_hidden)})
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element("body")]
        self._open_tags = dict.fromkeys(BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._blocks = self._link_chars = 0
        self._in_link = self._after_break = False
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if self._muted:
            return
        text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
        self._pieces.append(text)
        self._link_chars += len(text.strip()) if self._in_link else 0
        self._after_break = self._after_break and text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open.append(Element(tag, _parse_element_names(attributes)))
            self._open_tags[tag] += 1
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._in_link = self._in_link or tag == "a" and "href" in attributes.lower()
            skip_text = tag in _FORM_CONTROL_TAGS or not _HIDDEN_OR_AD_NAMES.isdisjoint(
                _parse_element_names(attributes)
            )
            if skip_text or tag in self._muted[-1:]:
                self._muted.append(tag)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass
                self._in_link = False
        elif tag in self._muted:
            while self._muted.pop() != tag:
                pass
        self._in_link = self._in_link and tag != "a"

    def finish(self) -> Element:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.children:
            self._open[-1].children.append(element)
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = TextBlock(self._blocks, text, min(self._link_chars, len(text)))
            self._open[-1].children.append(block)
            self._blocks += 1
        self._pieces, self._muted, self._link_chars, self._after_break = (
            [],
            [],
            0,
            False,
        )
