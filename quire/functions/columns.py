"""Column expressions shared by the jobs.

All of these are built-in Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation. Day and bucket arithmetic is done on
microseconds since the epoch, which makes it independent of the session zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col_of(ts))


def from_micros(us: str | Column) -> Column:
    return F.timestamp_micros(col_of(us))


def floor_div(value: str | Column, divisor: int) -> Column:
    """Exact integer floor division of a long column, correct for negatives."""
    v = col_of(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("long")


def day_number(ts: str | Column) -> Column:
    """UTC day index (days since 1970-01-01) of a timestamp."""
    return floor_div(micros(ts), MICROS_PER_DAY)


def utc_midnight(ts: str | Column) -> Column:
    """The UTC midnight at or before ``ts``."""
    return from_micros(day_number(ts) * F.lit(MICROS_PER_DAY))


def instant_micros(value: str | datetime) -> int:
    """Microseconds since the epoch of a UTC date-time given as text or datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_literal(value: str | datetime) -> Column:
    """A UTC timestamp literal that does not depend on the session zone."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def age_bucket(age: str | Column) -> Column:
    """Ten-year age bucket: below 0 is -1, [0, 10] is 0, (10, 20] is 1, ...,
    (90, 100] is 9, and above 100 or unknown is 10."""
    a = col_of(age)
    return (
        F.when(a.isNull() | (a > 100), F.lit(10))
        .when(a < 0, F.lit(-1))
        .when(a <= 10, F.lit(0))
        .otherwise(F.ceil(a / 10) - 1)
        .cast("long")
    )


def strip_list_wrapper(c: str | Column) -> Column:
    """Unwrap a one-element list literal such as ``['Fiction']``."""
    v = col_of(c)
    wrapped = v.startswith("['") & v.endswith("']") & (F.length(v) >= 4)
    return F.when(wrapped, v.substr(F.lit(3), F.length(v) - 4)).otherwise(v)


def year_to_timestamp(year: str | Column) -> Column:
    """Noon UTC on 1 January of the year; NULL for unknown or non-positive years."""
    y = col_of(year)
    return F.when(
        y >= 1,
        F.make_timestamp(y, F.lit(1), F.lit(1), F.lit(12), F.lit(0), F.lit(0), F.lit("UTC")),
    )


WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def whole_number(text: str | Column) -> Column:
    """Text read as a 64-bit whole number; anything else (``'x'``, ``'7.5'``, empty) is NULL."""
    t = col_of(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("long"))


def trimmed_whole_number(text: str | Column) -> Column:
    """Like :func:`whole_number` after removing surrounding white space."""
    return whole_number(F.regexp_replace(col_of(text), r"^\s+|\s+$", ""))


STREAM_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_utc_time(text: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as a UTC instant; invalid text gives NULL."""
    t = col_of(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(t.rlike(STREAM_TIME_PATTERN), parsed)


def rating_summary_json(rating: str | Column, author: str | Column, category: str | Column) -> Column:
    """Compact JSON of rating (number), book_author and category, in that order,
    with NULL fields left out and non-ASCII text kept as is."""
    return F.to_json(
        F.struct(
            col_of(rating).cast("long").alias("rating"),
            col_of(author).alias("book_author"),
            col_of(category).alias("category"),
        ),
        {"ignoreNullFields": "true"},
    )


def seeded_uniform_timestamp(seed: int, start: str, end: str, *cols: str | Column) -> Column:
    """A timestamp drawn uniformly from ``[start, end)`` at microsecond precision.

    The draw is a 64-bit hash of the seed and the row's own values, so it does
    not depend on partitioning or row order, and equal rows draw equal times.
    """
    lo = instant_micros(start)
    span = instant_micros(end) - lo
    h = F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])
    return from_micros(F.lit(lo) + F.pmod(h, F.lit(span)))


def truncate_to_millis(ts: str | Column) -> Column:
    """Timestamp truncated to millisecond precision (for millisecond sinks)."""
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(1000)))
