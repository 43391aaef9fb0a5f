"""Parsing of zone-less ISO event times.

Event times arrive as text: a date, then ``T`` or a space, then
``HH:mm:ss`` with an optional fraction, read as UTC.  Anything else (empty
text, words, a bare epoch number, month 13, a date without a time) is not a
time and becomes NULL.  The shape check runs first, so the lenient string
cast never accepts forms such as a bare date or a zone suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# DuckDB form of the same parse, used by the DuckDB SQL of the queries.
ISO_LOCAL_SQL = (
    "(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?') "
    "THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """Timestamp of an ISO local date-time string, NULL when it is not one."""
    col = _col(c)
    return F.when(col.rlike(ISO_LOCAL_PATTERN), col.try_cast("timestamp"))


def event_time_column(df, name: str = "event_timestamp") -> Column:
    """The event time of ``df[name]`` as a timestamp.

    Bronze written by the stream path already holds a timestamp, while file
    landings hold text; both are accepted.
    """
    if dict(df.dtypes).get(name) in ("timestamp", "timestamp_ntz"):
        return F.col(name).cast("timestamp")
    return parse_event_time(name)


def event_date_of(c) -> Column:
    """Calendar date (UTC) of an ISO local date-time string, NULL when unparsable."""
    return F.to_date(parse_event_time(c))


def time_sql(x: str) -> str:
    """DuckDB expression parsing column ``x`` the same way."""
    return ISO_LOCAL_SQL.format(x=x)
