"""Scalar Column expressions used by the metrics and the period resolver.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and apply to whole tables; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_flag(col: Column | str, field: str = "isMainBranch") -> Column:
    """True when the JSON object's top-level ``field``, read as text, is 'true'.

    The JSON boolean true and the string "true" both read as 'true'. Invalid
    or truncated JSON, a missing field and NULL give false. The whole document
    is parsed, so a field before a truncation does not count.
    """
    parsed = F.from_json(_col(col), f"`{field}` STRING").getField(field)
    return F.coalesce(parsed == F.lit("true"), F.lit(False))


def url_base(col: Column | str) -> Column:
    """Text before the first '#'; the whole text when it has none."""
    return F.substring_index(_col(col), "#", 1)


def non_blank(col: Column | str) -> Column:
    """Not NULL and not empty after trimming space characters (U+0020)."""
    c = _col(col)
    return F.coalesce(F.trim(c) != F.lit(""), F.lit(False))


def to_identifier(col: Column | str) -> Column:
    """Table-name suffix of a slug: lower case, '-' turned into '_'."""
    return F.translate(F.lower(_col(col)), "-", "_")


# The seven accepted layouts of a caller-given time, tried in this order:
# (pattern that the whole text must match, Spark datetime pattern).
_TIME_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$", "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", "yyyy-MM-dd HH:mm"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}$", "yyyy-MM-dd HH"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}$", "yyyy-MM"),
    (r"^\d{4}$", "yyyy"),
)


def parse_time(col: Column | str) -> Column:
    """Parse text by the seven layouts; NULL when none matches exactly.

    Fields must be zero-padded to their exact width, impossible calendar
    dates are rejected, and missing parts are the start of the period. The
    result is a wall-clock timestamp without zone.
    """
    c = _col(col)
    branches = [
        F.when(c.rlike(regex), F.try_to_timestamp(c, F.lit(pattern)))
        for regex, pattern in _TIME_LAYOUTS
    ]
    return F.coalesce(*branches).cast("timestamp_ntz")


def period_start(col: Column | str, unit: str) -> Column:
    """Start date of the day, Monday week, month, quarter or year."""
    d = F.to_date(_col(col))
    if unit == "day":
        return d
    if unit == "week":
        return F.to_date(F.date_trunc("week", d))
    if unit == "month":
        return F.trunc(d, "month")
    if unit == "quarter":
        return F.trunc(d, "quarter")
    if unit == "year":
        return F.trunc(d, "year")
    raise ValueError(f"unknown period unit {unit!r}")


def next_day_start(col: Column | str) -> Column:
    return F.date_add(F.to_date(_col(col)), 1).cast("timestamp_ntz")


def prev_day_start(col: Column | str) -> Column:
    return F.date_sub(F.to_date(_col(col)), 1).cast("timestamp_ntz")


def to_ymdhms(col: Column | str) -> Column:
    """``YYYY-MM-DD HH:MI:SS``; fractions of a second are dropped."""
    return F.date_format(_col(col), "yyyy-MM-dd HH:mm:ss")


def to_ymd(col: Column | str, quoted: bool = True) -> Column:
    text = F.date_format(_col(col), "yyyy-MM-dd")
    return F.concat(F.lit("'"), text, F.lit("'")) if quoted else text


def shift_months(col: Column | str, n: int | Column) -> Column:
    """Move a date by whole months keeping its day number.

    Days beyond the end of the target month roll into the next month, so
    2024-05-31 minus three months is 2024-03-02 (not the clamped 02-29).
    """
    d = F.to_date(_col(col))
    months = n if isinstance(n, Column) else F.lit(n)
    return F.date_add(F.add_months(F.trunc(d, "month"), months), F.dayofmonth(d) - 1)


def previous_window(lo: Column | str, hi: Column | str) -> tuple[Column, Column]:
    """The window of equally many days that ends where [lo, hi) starts."""
    lo_c, hi_c = _col(lo), _col(hi)
    return F.date_sub(lo_c, F.datediff(hi_c, lo_c)), lo_c


def wall_clock(value: dt.datetime | dt.date) -> Column:
    """A timestamp literal without zone, the same whatever the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(value: dt.date | Column | str) -> Column:
    """Midnight of a date as a timestamp without zone."""
    c = F.lit(value) if isinstance(value, dt.date) else _col(value)
    return c.cast("date").cast("timestamp_ntz")


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_col(col), F.lit(0).cast("bigint"))


def to_float8(col: Column | str) -> Column:
    return _col(col).cast("double")


def percent_of_total(n: Column | str, total: Column | str) -> Column:
    """``100 * (n / total)`` in double precision; NULL for a zero total."""
    n_c, t_c = _col(n), _col(total)
    return F.when(t_c != 0, F.lit(100.0) * (n_c.cast("double") / t_c.cast("double")))


def percent_change(n: Column | str, prev: Column | str) -> Column:
    """100 without a previous count, NULL for a zero one, else the change."""
    n_c, p_c = _col(n), _col(prev)
    return (
        F.when(p_c.isNull(), F.lit(100.0))
        .when(p_c != 0, F.lit(100.0) * ((n_c - p_c).cast("double") / p_c.cast("double")))
    )
