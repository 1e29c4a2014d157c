"""Leaf blocks of HTML pages: runs of text between block-level tags, with their tag paths."""

from __future__ import annotations

import re
from html import unescape

# Elements whose content is never text of the page.
UNSEEN = "script|style|noscript|template|svg|iframe|object|canvas|select|textarea"
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr math mi mn mo ms mtext mrow msub msup msubsup mfrac msqrt mroot semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these kinds when it starts another one.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>|<({UNSEEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


def leaf_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """(tag path, text) of every block with text, in page order.

    The path has the open elements' names and the words of their class, id and
    role.  Character references are decoded and white space is one space.
    Unclosed and stray tags are tolerated the way browsers do.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, int]] = []  # open elements, and how many names were open before
    names: list[str] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()

    def close() -> None:
        if parts:
            text = "".join(parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                found.append((path, text))
            parts.clear()

    def add(text: str) -> None:
        nonlocal path
        if text and (parts or not text.isspace()):
            if not parts:
                path = tuple(names)
            parts.append(text)

    at = 0
    for tag in _TAG.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        ends, name, rest = (tag[2], tag[3], tag[4]) if tag[3] else (tag[5], tag[6], tag[7])
        if not name:
            continue
        name = name.lower()
        if name == "br":
            add(" ")
            continue
        if name not in INLINE:
            close()
        if name in VOID:
            continue
        if ends or name in SIBLINGS:
            wanted = (name,) if ends else SIBLINGS[name]
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in wanted:
                    del names[stack[k][1] :], stack[k:]
                    break
                if stack[k][0] in ("table", "ul", "ol", "article", "div", "section") and not ends:
                    break
        if not ends and not rest.endswith("/"):
            words = _WORDS.findall(" ".join("".join(m) for m in _NAMES.findall(rest)).lower()) if "=" in rest else ()
            stack.append((name, len(names)))
            names += (f"<{name}>", *words)
    add(html[at:])
    close()
    return found
