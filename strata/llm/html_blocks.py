"""Web pages as sequences of text blocks, each with the tags around it."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

#: Elements that begin and end a block of text; all others run on within one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html ins legend li main menu nav ol optgroup option p pre search section "
    "select summary table tbody td textarea tfoot th thead tr ul".split()
)
#: Elements without text for readers.
SILENT_TAGS = frozenset("head iframe math noembed noframes noscript object script style svg template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the named ones begins, unless an element of the third set lies between.
CLOSED_BY = [
    (frozenset({"p"}), BLOCK_TAGS - frozenset({"button", "ins", "option", "optgroup", "select"}), frozenset({"button", "td", "th", "caption"})),
    (frozenset({"li"}), frozenset({"li"}), frozenset({"ul", "ol", "menu", "dir"})),
    (frozenset({"dt", "dd"}), frozenset({"dt", "dd"}), frozenset({"dl"})),
    (frozenset({"option"}), frozenset({"option", "optgroup"}), frozenset({"select"})),
    (frozenset({"td", "th"}), frozenset({"td", "th", "tr", "tbody", "tfoot"}), frozenset({"table"})),
    (frozenset({"tr"}), frozenset({"tr", "tbody", "tfoot"}), frozenset({"table"})),
]
#: Kinds of path items; items that share a number aren't told apart.
PATH_ITEMS = 16_384
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def path_item(text: str) -> int:
    """The number of a tag or of a part of a class, id or role."""
    return crc32(text.encode("utf-8", "surrogatepass")) % PATH_ITEMS


class Block(NamedTuple):
    """Text of a block, the items on its path, and how many of its characters are link text."""

    text: str
    path: list[int]
    linked: int


class _Element:
    __slots__ = ("items", "tag")

    def __init__(self, tag: str, items: list[int]) -> None:
        self.tag, self.items = tag, items


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[_Element] = []
        self.tags: Counter = Counter()
        self.path: Counter = Counter()
        self.text: list[str] = []
        self.linked = self.silent = 0

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                own = next((e.tag for e in reversed(self.open) if e.tag in BLOCK_TAGS), "body")
                self.found.append(Block(text, [*self.path, path_item(f"in {own}")], self.linked))
            self.text, self.linked = [], 0

    def pop(self) -> str:
        element = self.open.pop()
        self.tags[element.tag] -= 1
        self.silent -= element.tag in SILENT_TAGS
        for item in element.items:
            self.path[item] -= 1
            if not self.path[item]:
                del self.path[item]
        return element.tag

    def close_until(self, ends: frozenset[str], barrier: frozenset[str]) -> None:
        """Close elements up to the innermost of ``ends``, if no element of ``barrier`` lies further in."""
        if any(self.tags[tag] for tag in ends):
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place].tag in ends:
                    while len(self.open) > place:
                        self.pop()
                    return
                if self.open[place].tag in barrier:
                    return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            for ends, starts, barrier in CLOSED_BY:
                if tag in starts:
                    self.close_until(ends, barrier)
        elif tag == "br":
            self.text.append("\n")
        if tag in VOID_TAGS:
            return
        named = [value for name, value in attributes if value and name in ("class", "id", "role")]
        items = {path_item(f"<{tag}"), *(path_item(part.lower()) for value in named for part in NAME_PARTS.findall(value))}
        if tag in ("html", "body"):
            # All blocks have these, so they say nothing about one.
            items.clear()
        self.open.append(_Element(tag, list(items)))
        self.tags[tag] += 1
        self.silent += tag in SILENT_TAGS
        self.path.update(items)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        # Browsers take no notice of the slash.
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.tags[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        self.text.append(data)
        if self.tags["a"]:
            self.linked += len(data.strip())


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single.

    Broken pages are read as far as their tags allow: open elements end with the page. NULL has no blocks.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found
