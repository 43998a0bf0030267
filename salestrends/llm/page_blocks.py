"""Leaf blocks of a web page: runs of text that no block element interrupts, with their ancestors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Comments; elements whose content is no text of the page; tags; declarations; a tag that the page's end cuts off.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?/].*?(?:>|\Z)"
    r"|<[a-z].*\Z",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary table"
    " tbody td tfoot th thead tr ul".split()
)
# Elements that a following one of their kind ends.
ENDED_BY = {
    "p": BLOCKS - {"button"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"},
}


class Block(NamedTuple):
    """``path`` holds the ancestors' tags (``<nav>``) and the words of their names (``sidebar``), outermost first."""

    path: tuple[str, ...]
    text: str
    linked: int


def name_words(attributes: str) -> list[str]:
    """Words of an element's class, id and role, in lower case and without a plural's ``s``."""
    if "=" not in attributes:
        return []
    names = " ".join(value for found in NAMES.findall(attributes) for value in found)
    return [word.lower().removesuffix("s") for word in NAME_WORDS.findall(names)]


def page_blocks(html: str) -> Iterator[Block]:
    """The blocks of a page that hold any text, in page order, white space in them turned into single spaces."""
    open_elements: list[tuple[str, int]] = []
    path: list[str] = []
    parts: list[str] = []
    at, linked, links = 0, 0, 0

    def block() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            yield Block(tuple(path), text, linked)
        parts.clear()
        linked = 0

    for found in MARKUP.finditer(html):
        if found.start() > at:
            text = unescape(html[at : found.start()])
            parts.append(text)
            linked += len(text) if links else 0
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if found[2] else 1
        elif tag in BLOCKS:
            yield from block()
            if found[2]:
                ended = next((n for n in reversed(range(len(open_elements))) if open_elements[n][0] == tag), None)
            else:
                ended = len(open_elements)
                while ended and tag in ENDED_BY.get(open_elements[ended - 1][0], ()):
                    ended -= 1
            if ended is not None and ended < len(open_elements):
                del path[open_elements[ended][1] :]
                del open_elements[ended:]
            if not found[2] and tag != "hr":
                open_elements.append((tag, len(path)))
                path += [f"<{tag}>", *name_words(found[4])]
    if at < len(html):
        parts.append(unescape(html[at:]))
    yield from block()
