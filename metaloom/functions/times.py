"""Time expressions that do not depend on the session time zone.

Source systems hand over instants as ISO 8601 text (with ``Z``, an offset, or
fractional seconds) or as epoch milliseconds in text. Entities carry epoch
milliseconds; messages carry ``YYYY-MM-DDTHH:MM:SSZ`` in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000

# ISO 8601 date-time with a zone designator; fraction optional.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
DIGITS = r"^\d+$"

def iso_to_millis(c: Column) -> Column:
    """Epoch ms of zoned ISO 8601 text; null for anything else."""
    parsed = F.try_to_timestamp(F.when(c.rlike(ISO_INSTANT), c))
    return F.unix_millis(parsed)


def iso_to_timestamp(c: Column) -> Column:
    """Instant of zoned ISO 8601 text; null for anything else."""
    return F.try_to_timestamp(F.when(c.rlike(ISO_INSTANT), c))


def text_to_millis(c: Column) -> Column:
    """Epoch ms from zoned ISO text or from text of digits only; else null."""
    return F.coalesce(F.when(c.rlike(DIGITS), c.try_cast("bigint")), iso_to_millis(c))


def millis_to_iso(ms: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` in UTC for epoch ms, whatever the session zone."""
    seconds = F.floor(ms / F.lit(1000))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_literal_millis(value: str) -> int:
    """Epoch ms of an ISO 8601 argument such as ``2024-02-01T00:00:00Z``."""
    text = value.strip().replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=_dt.timezone.utc)
    return int(parsed.timestamp() * 1000)


def date_literal_millis(value: str) -> int:
    """Epoch ms of midnight UTC of a ``YYYY-MM-DD`` argument."""
    day = _dt.date.fromisoformat(value.strip()[:10])
    return int(_dt.datetime(day.year, day.month, day.day,
                            tzinfo=_dt.timezone.utc).timestamp() * 1000)


def millis_literal_iso(ms: int) -> str:
    return _dt.datetime.fromtimestamp(ms / 1000, _dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
