"""Parse a web page into an element tree with a hash of every subtree. Tolerates malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

BLOCK_BREAK = None

# Standard HTML element names, grouped by parsing and layout behavior.
_RAW_TEXT_TAGS = "script style title textarea noscript template iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}
          (?:(?<=/)>|.*?(?:</(?P=raw)\s*+>|\Z))
        | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose subtree spans the page's ``pieces[start:stop]``.

    ``digest`` hashes the subtree's tags and text, and is empty if it has no text. Attributes are
    excluded, since a template's links and classes often vary from page to page. ``slot`` hashes
    the tags and classes of the block elements on the path from the root to this element.
    """

    tag: str
    attributes: dict[str, str]
    is_block: bool
    start: int
    stop: int = 0
    digest: bytes = b""
    slot: bytes = b""
    block_depth: int = 0
    content: list[bytes] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.stop <= self.stop


class Page:
    """A page's ``elements`` and decoded text ``pieces``, with `BLOCK_BREAK` between blocks."""

    def __init__(self, html: str):
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [Element("", {}, True, 0)]
        self._n_open = Counter()
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["slash"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._begin(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._close_from(1)

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            self.pieces.append(text := unescape(raw_text))
            if stripped := text.strip():
                self._open[-1].content.append(stripped.encode())

    def _begin(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            tags_to_close = (
                {"p", *_IMPLIED_END_TAGS.get(tag, ())} if tag != "br" else ()
            )
            while self._open[self._open[-1].block_depth].tag in tags_to_close:
                self._close_from(self._open[-1].block_depth)
            self.pieces.append(BLOCK_BREAK)
        if tag not in _VOID_TAGS and (
            is_block or not raw_attributes.endswith("/") or tag == "a"
        ):
            parent = self._open[-1]
            matches = _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
            attributes = {
                name: "".join(value_groups) for name, *value_groups in matches
            }
            element = Element(tag, attributes, is_block, len(self.pieces))
            element.slot, element.block_depth = parent.slot, parent.block_depth
            if is_block:
                element.slot = _hash(
                    parent.slot, tag.encode(), attributes.get("class", "").encode()
                )
                element.block_depth = len(self._open)
            self.elements.append(element)
            self._open.append(element)
            self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_from(depth)
        elif tag in _BLOCK_TAGS:
            self.pieces.append(BLOCK_BREAK)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            element.stop = len(self.pieces)
            if element.is_block:
                self.pieces.append(BLOCK_BREAK)
            if element.content:
                element.digest = _hash(element.tag.encode(), *element.content)
                self._open[-1].content.append(element.digest)


def _hash(*parts: bytes) -> bytes:
    return blake2b(b"\0".join(parts), digest_size=8).digest()
