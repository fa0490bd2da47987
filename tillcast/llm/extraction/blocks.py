"""Parse a web page into a sequence of leaf text blocks, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

from tillcast.llm.extraction.names import INLINE_BOILERPLATE_NAMES

# HTML tags grouped by rendering behaviour. Any other tag, including unknown ones, starts a new block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_IGNORED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object select svg template video".split()
)
_CLOSED_BY_SIBLING = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                           # a comment
           | [!?][^>]*+>?                                               # a declaration
           | (/?) ([a-zA-Z][^\s/>]*+)                                   # a tag
             ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?   # and its attributes
        )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with several thousand digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass(slots=True)
class Element:
    """An HTML element and the range of blocks it contains.

    `parent` and `box` (the nearest block-level ancestor or self) are element indices. `names` holds the tag in angle
    brackets and the tokens of its class, id, itemprop and role. `inset` is the index of the outermost enclosing inline
    element whose names indicate boilerplate, or 0 if there is none.
    """

    tag: str
    names: tuple[str, ...]
    parent: int
    box: int
    depth: int
    hidden: bool
    start: int
    end: int
    inset: int = 0


class Block(NamedTuple):
    """A run of text between block boundaries, with its enclosing element and link density.

    Inline boilerplate forms a separate block on the same `line`. The indexed raw fragments in `pieces` allow a line to
    be reconstructed from its blocks.
    """

    text: str
    element: int
    link_share: float
    line: int
    pieces: list[tuple[int, str]]


def joined_lines(blocks: Iterable[Block]) -> str:
    """Join the given blocks into newline-separated text, restoring fragment order within each line."""
    lines = (
        list(line_blocks) for _, line_blocks in groupby(blocks, attrgetter("line"))
    )
    return "\n".join(
        (
            _collapse_whitespace(
                sorted(piece for block in line for piece in block.pieces)
            )
            if line[1:]
            else line[0].text
        )
        for line in lines
    )


class Page:
    """An HTML page parsed in linear time into its `title`, `elements` and non-empty `blocks`, even if malformed.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments and other non-rendered
    content produce no text. A line break ends the current block.
    """

    def __init__(self, html: str) -> None:
        self.title = ""
        self.elements = [Element("", (), 0, 0, 0, False, 0, 0)]
        self.blocks: list[Block] = []
        self._current = 0
        self._open = Counter[str]()
        self._pieces = []

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_tag = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I).search(
                    html, position
                )
                if tag == "title":
                    self.title = self.title or " ".join(
                        _unescape_html(html[position : end_tag.start()]).split()
                    )
                position = end_tag.end()
            elif tag:
                self._start(tag, markup[3])
        self._add_text(html[position:])
        self._end_block()
        while self._current:
            self._pop()
        self.elements[0].end = len(self.blocks)

    def holds_headline(self, element: Element) -> bool:
        """Return whether the element contains any `<h1>` text."""
        return (
            self._headlines_before[element.end] > self._headlines_before[element.start]
        )

    def prose_share(self, element: Element) -> float:
        """Return the fraction of the page's non-link text contained in the element."""
        return (self._prose_before[element.end] - self._prose_before[element.start]) / (
            self._prose_before[-1] + 1
        )

    @cached_property
    def _prose_before(self) -> list[float]:
        return [
            0,
            *accumulate(
                len(block.text) * (1 - block.link_share) for block in self.blocks
            ),
        ]

    @cached_property
    def _headlines_before(self) -> list[int]:
        return [
            0,
            *accumulate(
                self.elements[self.elements[block.element].box].tag == "h1"
                for block in self.blocks
            ),
        ]

    def _add_text(self, text: str) -> None:
        if text and not self.elements[self._current].hidden:
            self._pieces.append(
                (_unescape_html(text), self._current, self._open["a"] > 0)
            )

    def _start(self, tag: str, attributes: str) -> None:
        names, hidden = [f"<{tag}>"], tag in _IGNORED_TAGS
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
            if (name := name.lower()) in _NAMING_ATTRIBUTES:
                names += map(str.lower, _NAME_PART_PATTERN.findall(value))
            hidden |= name == "hidden" or (
                name == "style" and "display:none" in value.lower().replace(" ", "")
            )

        is_inline = tag in _INLINE_TAGS or tag in _IGNORED_TAGS
        if not is_inline and not any(map(self._open.get, _IGNORED_TAGS)):
            self._end_block()
            implicitly_closed = ["p", *_CLOSED_BY_SIBLING.get(tag, "").split()]
            while (
                block_tag := self.elements[self.elements[self._current].box].tag
            ) in implicitly_closed:
                self._close(block_tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        parent = self.elements[self._current]
        index = len(self.elements)
        start = len(self.blocks)
        box, depth = (
            (parent.box, parent.depth) if is_inline else (index, parent.depth + 1)
        )
        inset = (
            (parent.inset or index * bool(INLINE_BOILERPLATE_NAMES.intersection(names)))
            if is_inline
            else 0
        )
        hidden |= parent.hidden
        self.elements.append(
            Element(
                tag,
                tuple(names),
                self._current,
                box,
                depth,
                hidden,
                start,
                start,
                inset,
            )
        )
        self._current = index
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_index = self._current if self._open[tag] else 0
        while target_index and self.elements[target_index].tag != tag:
            target_index = self.elements[target_index].parent
        if tag not in _INLINE_TAGS and not self.elements[target_index].hidden:
            self._end_block()
        while target_index and self._current >= target_index:
            self._pop()

    def _pop(self) -> None:
        element = self.elements[self._current]
        element.end, self._current = len(self.blocks), element.parent
        self._open[element.tag] -= 1

    def _end_block(self) -> None:
        line = len(self.blocks)
        by_inset = defaultdict(list)
        for index, (raw, element, in_link) in enumerate(self._pieces):
            by_inset[self.elements[element].inset].append(
                (index, raw, element, in_link)
            )
        self._pieces = []
        for pieces in by_inset.values():
            if non_blank := [piece[1:] for piece in pieces if piece[1].strip()]:
                link_density = sum(
                    len(raw) for raw, _, in_link in non_blank if in_link
                ) / sum(len(raw) for raw, _, _ in non_blank)
                outermost = min(element for _, element, _ in non_blank)
                indexed = [piece[:2] for piece in pieces]
                self.blocks.append(
                    Block(
                        _collapse_whitespace(indexed),
                        outermost,
                        link_density,
                        line,
                        indexed,
                    )
                )


def _unescape_html(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _collapse_whitespace(pieces: Iterable[tuple[int, str]]) -> str:
    return " ".join("".join(raw for _, raw in pieces).split())
