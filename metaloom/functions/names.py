"""Qualified names: path identities of catalog entities.

A qualified name joins the connection's qualified name and the entity's name
parts with ``/``. Parts are kept verbatim and never skipped: if any part is
null the name is null, so two distinct rows can never collide on a name (which
``concat_ws`` would allow by dropping null parts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qualified_name(conn: str | Column, *parts: Column | str) -> Column:
    """``conn/part1/part2/...``; null when any part is null."""
    pieces: list[Column] = [conn if isinstance(conn, Column) else F.lit(conn)]
    for part in parts:
        pieces.append(F.lit("/"))
        pieces.append(F.col(part) if isinstance(part, str) else part)
    return F.concat(*pieces)
