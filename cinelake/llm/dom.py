"""A light tree of a page's block elements, with their text and what it looks like."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Quotes hold a value together only where it begins; elsewhere they are plain characters.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)>|<[!?/][^>]*>", re.DOTALL
)
_TOKEN = re.compile(r"[a-z]+")
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Elements without markup inside; without their closing tag they go on to the end of the page.
_RAW = frozenset("script style noscript textarea title iframe".split())
#: Elements left out with all their markup.
_LEFT_OUT = frozenset("template select svg object button".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i img input ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr br meta link del picture source video audio".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these names first, up to the nearest container.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    depth: int
    tokens: tuple[str, ...] = ()
    children: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)  # place on the page, text
    link_chars: int = 0
    inputs: int = 0


def _ends(page: str, tag: str) -> dict[int, int]:
    """Where each element of this name ends, by where it starts; those never closed are missing."""
    ends, opened = {}, []
    for match in re.finditer(rf"<(/?){tag}\b[^>]*>", page, re.IGNORECASE):
        if not match[1]:
            opened.append(match.start())
        elif opened:
            ends[opened.pop()] = match.end()
    return ends


def parse(page: str | None) -> list[Node]:
    """The block elements of a page in order, the root first; broken markup is read as browsers do.

    Scripts, styles and other elements without running text are left out. If a button or the
    like is never closed, only the text up to the next tag is. A block is the
    text between two edges of block elements, with references decoded and white space
    turned into single spaces.
    """
    page = page or ""
    nodes, at, text, linked, place = [Node("#root", -1, 0)], 0, [], 0, 0
    end = position = 0
    closed: dict[str, dict[int, int]] = {}

    def flush() -> None:
        nonlocal place
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            nodes[at].blocks.append((place, words))
            place += 1

    while match := _MARKUP.search(page, position):
        if match.start() > end:
            piece = page[end : match.start()]
            piece = html.unescape(piece) if "&" in piece else piece
            text.append(piece)
            if linked:
                nodes[at].link_chars += len(piece)
        position = end = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag in _RAW:
            if not closing and not attributes.endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, end)
                position = end = close.end() if close else len(page)
            text.append(" ")
        elif tag in _LEFT_OUT:
            if not closing and not attributes.endswith("/"):
                if tag not in closed:
                    closed[tag] = _ends(page, tag)
                next_tag = page.find("<", end)
                position = end = closed[tag].get(match.start(), next_tag if next_tag >= 0 else len(page))
            text.append(" ")
        elif tag in _INLINE:
            linked = (not closing) if tag == "a" else linked
            nodes[at].inputs += tag == "input"
            if tag == "br":
                text.append(" ")
        elif closing:
            up = at
            while up > 0 and nodes[up].tag != tag:
                up = nodes[up].parent
            if up > 0:
                flush()
                at = nodes[up].parent
        else:
            flush()
            linked = 0
            ends = _CLOSES.get(tag, {"p"})
            while at > 0 and (nodes[at].tag in ends or nodes[at].tag[:1] == "h" and nodes[at].tag[1:].isdigit()):
                at = nodes[at].parent
            if tag not in _VOID:
                names = " ".join(_NAMED.findall(attributes)).lower() if attributes else ""
                nodes.append(Node(tag, at, nodes[at].depth + 1, tuple(_TOKEN.findall(names))))
                nodes[at].children.append(len(nodes) - 1)
                at = len(nodes) - 1
    text.append(html.unescape(page[end:]))
    flush()
    return nodes
