"""Blocks of text of an HTML page, with the path of tags that leads to each."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Elements whose content is never text of the page: to the end of the page if never closed, ...
RAW = "title|script|style|iframe|textarea"
# ... or only if they are closed.
UNSEEN = "noscript|template|svg|object|canvas|select"
# Elements that can stand in a head.
IN_HEAD = "base|basefont|bgsound|link|meta|noframes|noscript|script|style|template|title"
# What a tag holds after its name. A quoted value may contain the sign that ends a tag.
REST = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>=]+|=)*+"""
PARTS = re.compile(
    r"<!--.*?(?:-->|$)"
    # A head goes to its end tag. That is optional: if anything else starts first,
    # only the start tag is skipped, and what the head holds is unseen by itself.
    rf"|<head(?=[\s/>]){REST}>(?:(?:[^<]|<(?!/head\b|(?!(?:{IN_HEAD})\b)[a-z]))*+</head\s*>)?"
    # One that closes itself is empty.
    rf"|<(?P<raw>{RAW})\b{REST}(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|$))"
    rf"|<(?P<unseen>{UNSEEN})\b{REST}(?:(?<=/)>|>.*?</(?P=unseen)\s*>)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>{REST})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an equal one closes when its end tag is missing.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


def page_blocks(page: str | None) -> list[Block]:
    """The page's blocks in order: references decoded, white space single, none empty."""
    blocks: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple(token for tag, tokens in path if tag not in INLINE
                                      for token in tokens.split()), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    page = page or ""
    for part in PARTS.finditer(page):
        said = page[at:part.start()]
        at = part.end()
        parts.append(said)
        if any(tag == "a" for tag, _ in path):
            linked += len(said)
        tag = (part["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if not part["end"]:
                path.append((tag, tag))
            elif (tag, tag) in path:
                del path[len(path) - 1 - path[::-1].index((tag, tag))]
        else:
            flush()
            open_tags = [t for t, _ in path]
            if part["end"] or tag in SELF_CLOSING and tag in open_tags[-3:]:
                if tag in open_tags:
                    del path[len(path) - 1 - open_tags[::-1].index(tag):]
            if not part["end"] and tag not in VOID and not part["rest"].endswith("/"):
                names = " ".join("".join(n) for n in NAMES.findall(part["rest"]))
                path.append((tag, f"{tag} " + " ".join(f".{w}" for w in re.findall(r"[a-z]+", names.lower()))))
    parts.append(page[at:])
    flush()
    return blocks
