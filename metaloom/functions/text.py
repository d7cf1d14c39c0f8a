"""Text expressions: white space, blank checks, description cleaning, name joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C to U+001F. Java's (?U)\s covers the former.
WS_CLASS = r"\s\x{1c}-\x{1f}"
_NON_BLANK = r"(?U)[^" + WS_CLASS + r"]"
_EDGE_WS = r"(?U)^[" + WS_CLASS + r"]+|[" + WS_CLASS + r"]+$"

DESCRIPTION_MAX_CHARS = 100_000


def is_blank(c: Column) -> Column:
    """True when ``c`` is null, empty, or made only of white space."""
    return ~F.coalesce(c, F.lit("")).rlike(_NON_BLANK)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware); null stays null."""
    return F.regexp_replace(c, _EDGE_WS, "")


def clean_description(c: Column, max_chars: int = DESCRIPTION_MAX_CHARS) -> Column:
    """Cut to ``max_chars`` characters, delete tags, collapse white space runs.

    The order matters: the cut comes first, so a tag split by the cut stays
    partly visible. No trimming and no entity decoding; ``<>`` is not a tag.
    """
    cut = F.substring(c, 1, max_chars)
    untagged = F.regexp_replace(cut, r"<[^>]+>", "")
    return F.regexp_replace(untagged, r"(?U)\s+", " ")


def join_name_parts(*parts: Column) -> Column:
    """Join non-null parts with one space and strip the ends; null if all are null."""
    any_part = parts[0].isNotNull()
    for p in parts[1:]:
        any_part = any_part | p.isNotNull()
    return F.when(any_part, strip_ws(F.concat_ws(" ", *parts)))


def split_list(c: Column, sep: str = ",") -> Column:
    """Split a separated list, strip each item and drop empty items.

    Null input gives null; an input without usable items gives an empty array.
    """
    items = F.transform(F.split(c, sep), strip_ws)
    return F.filter(items, lambda x: x != F.lit(""))
