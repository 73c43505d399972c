"""Time helpers that do not depend on the session time zone.

Every timestamp in the warehouse is a ``TIMESTAMP_NTZ`` holding UTC. Text with
an explicit offset is shifted to UTC with interval arithmetic instead of a
zone-aware cast, so results are the same whatever ``spark.sql.session.timeZone``
the caller's session has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels: the watermark of an empty table and the end date of an open version.
WATERMARK_FLOOR = _dt.datetime(1900, 1, 1, 0, 0, 0)
FAR_FUTURE_DATE = _dt.date(9999, 12, 31)

# ISO 8601: a date, or a date and time with any number of fractional digits and an optional offset.
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_OFFSET = r"[Zz]|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO = rf"^\s*({_DATE}(?:[Tt ]{_TIME})?)((?<=:\d\d|\.\d{{1,20}}) ?(?:{_OFFSET}))?\s*$"


def parse_iso_utc(text: Column) -> Column:
    """ISO 8601 text to a UTC ``TIMESTAMP_NTZ``; NULL when it cannot be read.

    Accepts a date, or a date and time separated by ``T`` or a blank, with an
    optional ``Z``, ``±HH``, ``±HHMM`` or ``±HH:MM`` offset. Text without an
    offset is already UTC; a zone name is not readable. Microseconds are kept.
    """
    local = F.regexp_extract(text, _ISO, 1).try_cast("timestamp_ntz")
    offset = F.regexp_replace(F.regexp_extract(text, _ISO, 2), r"[Zz :]", "")
    minutes = F.coalesce(F.substring(offset, 2, 2).try_cast("int"), F.lit(0)) * 60 + F.coalesce(
        F.substring(offset, 4, 2).try_cast("int"), F.lit(0))
    signed = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    return F.when(text.rlike(_ISO), local - F.make_dt_interval(F.lit(0), F.lit(0), signed, F.lit(0)))


def ntz_literal(value: _dt.datetime | _dt.date | str | Column) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a naive datetime or ISO text.

    The value goes through its ISO text, so neither the Python process's nor
    the session's time zone can shift it.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
