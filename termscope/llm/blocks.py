"""Text blocks of an HTML page, in page order, with the elements around them."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# No alternative gives characters back, so a page is read in linear time. What is never closed reaches to the end.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|title|select|svg|noscript|iframe)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|</?([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:[\"'][^>]*+)?)(>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|[^<]++|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
# Elements that don't part text, and elements without content.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A start tag of these ends an open element of its own kind that its container still holds.
_SIBLINGS = {"li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
             "th": {"tr", "table"}, "option": {"select"}}
# A paragraph inside these isn't ended by what starts outside them.
_HOLD = frozenset("article section div td li blockquote body".split())

# Elements deeper than this are left out of the paths; their text stays.
DEPTH = 100


class Block(NamedTuple):
    path: tuple[str, ...]  # elements around it as tags, .classes and #ids' words, outermost first
    text: str              # references decoded, white space runs as one space
    linked: float          # share of the characters inside links


def blocks_of(page: str) -> list[Block]:
    """The page's blocks with text. Text in scripts, styles, comments and the like is left out."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    paths: dict[tuple[str, ...], tuple[str, ...]] = {}  # blocks with equal paths share one
    path: tuple[str, ...] | None = None  # that of the open elements, once it is needed
    links = linked = deeper = 0

    def finish() -> None:
        nonlocal linked, path
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            if path is None:
                path = tuple(name for _, names in stack for name in names)
                path = paths.setdefault(path, path)
            out.append(Block(path, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(tag: str, within: frozenset[str] | set[str] = frozenset()) -> None:
        nonlocal path
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] == tag:
                del stack[k:]
                path = None
                return
            if stack[k][0] in within:
                return

    for found in _TOKEN.finditer(page):
        token, tag = found[0], found[2]
        if tag is None or not found[4]:
            if token[0] != "<" or token == "<" or tag:
                parts.append(token)
                linked += len(token) * (links > 0)
            continue
        tag, ends = tag.lower(), token[1] == "/"
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = max(0, links - 1) if ends else links + 1
            continue
        finish()
        links = 0
        if ends:
            if deeper and tag != "p":
                deeper -= 1
            else:
                close(tag)
            continue
        close("p", _HOLD)
        if tag in _SIBLINGS:
            close(tag, _SIBLINGS[tag])
        if tag in VOID:
            continue
        if len(stack) >= DEPTH:
            deeper += tag != "p"
        else:
            path = None
            names = " ".join("".join(m) for m in _NAMES.findall(found[3])).lower()
            stack.append((tag, (tag, *(f".{n}" for n in re.split(r"[^a-z]+", names) if n)) if names else (tag,)))
    finish()
    return out
