"""Named reporting periods resolved to half-open date windows.

A period code and the clock it is resolved against are columns, so one call
resolves a whole table of requests (or backfills many run days) in a single
projection. The result is a struct ``(date_from, date_to)``; unknown codes
give NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricboard.functions.columns import parse_time, shift_months

# Period codes: the current ones, then their previous-period forms.
CURRENT_CODES = ("7d", "30d", "q", "ty", "y", "2y", "a")
PREVIOUS_CODES = ("7dp", "30dp", "qp", "typ", "yp", "2yp")
ALL_CODES = CURRENT_CODES + PREVIOUS_CODES
CUSTOM_CODE = "c"

# Families whose rolling form can be switched on, and the codes they cover.
FAMILIES = {
    "week": ("7d", "7dp"),
    "month": ("30d", "30dp"),
    "quarter": ("q", "qp"),
    "year": ("y", "yp"),
    "year2": ("2y", "2yp"),
}

ALL_TIME = (dt.date(1970, 1, 1), dt.date(2100, 1, 1))


def _window(lo: Column, hi: Column) -> Column:
    return F.struct(lo.cast("date").alias("date_from"), hi.cast("date").alias("date_to"))


def _rolling(daily: Column | None, family: str) -> Column:
    if daily is None:
        return F.lit(False)
    return F.coalesce(F.array_contains(daily, F.lit(family)), F.lit(False))


def resolve_window(code: Column, as_of: Column, daily: Column | None = None,
                   custom_from: Column | None = None, custom_to: Column | None = None) -> Column:
    """Resolve ``code`` at the calendar date of ``as_of``.

    ``daily`` is an array of family names (week, month, quarter, year, year2)
    whose rolling form is on. Code ``c`` takes the caller's bound texts,
    parsed by the seven layouts and cut to days; a missing or invalid bound
    gives NULL.
    """
    d = F.to_date(as_of)
    monday = F.to_date(F.date_trunc("week", d))
    month = F.trunc(d, "month")
    quarter = F.trunc(d, "quarter")
    jan1 = F.trunc(d, "year")
    even_jan1 = F.make_date(F.year(d) - F.pmod(F.year(d), F.lit(2)), F.lit(1), F.lit(1))

    week_r, month_r = _rolling(daily, "week"), _rolling(daily, "month")
    quarter_r, year_r, year2_r = (_rolling(daily, "quarter"), _rolling(daily, "year"),
                                  _rolling(daily, "year2"))

    def pick(rolling: Column, aligned: Column, rolled: Column) -> Column:
        return F.when(rolling, rolled).otherwise(aligned)

    q3 = shift_months(d, -3)
    y12 = shift_months(d, -12)
    y24 = shift_months(d, -24)
    windows = {
        "7d": pick(week_r, _window(F.date_sub(monday, 7), monday),
                   _window(F.date_sub(d, 7), d)),
        "7dp": pick(week_r, _window(F.date_sub(monday, 14), F.date_sub(monday, 7)),
                    _window(F.date_sub(d, 14), F.date_sub(d, 7))),
        "30d": pick(month_r, _window(F.add_months(month, -1), month),
                    _window(F.date_sub(d, 30), d)),
        "30dp": pick(month_r, _window(F.add_months(month, -2), F.add_months(month, -1)),
                     _window(F.date_sub(d, 60), F.date_sub(d, 30))),
        "q": pick(quarter_r, _window(shift_months(quarter, -3), quarter),
                  _window(q3, d)),
        "qp": pick(quarter_r, _window(shift_months(quarter, -6), shift_months(quarter, -3)),
                   _window(shift_months(q3, -3), q3)),
        "ty": _window(jan1, d),
        "typ": _window(F.date_sub(jan1, F.datediff(d, jan1)), jan1),
        "y": pick(year_r, _window(F.add_months(jan1, -12), jan1), _window(y12, d)),
        "yp": pick(year_r, _window(F.add_months(jan1, -24), F.add_months(jan1, -12)),
                   _window(shift_months(y12, -12), y12)),
        "2y": pick(year2_r, _window(F.add_months(even_jan1, -24), even_jan1),
                   _window(y24, d)),
        "2yp": pick(year2_r, _window(F.add_months(even_jan1, -48), F.add_months(even_jan1, -24)),
                    _window(shift_months(y24, -24), y24)),
        "a": _window(F.lit(ALL_TIME[0]), F.lit(ALL_TIME[1])),
    }
    expr = None
    for name, window in windows.items():
        expr = (F.when(code == F.lit(name), window) if expr is None
                else expr.when(code == F.lit(name), window))
    if custom_from is not None and custom_to is not None:
        lo, hi = F.to_date(parse_time(custom_from)), F.to_date(parse_time(custom_to))
        expr = expr.when((code == F.lit(CUSTOM_CODE)) & lo.isNotNull() & hi.isNotNull(),
                         _window(lo, hi))
    return expr


def expand_selector(selector: Column) -> Column:
    """Period codes of a selector: ``all``, ``all-current`` or a comma list.

    List items are trimmed of spaces; empty items are dropped and repeats
    kept once, in first-seen order. Codes are otherwise kept as written.
    """
    listed = F.array_distinct(
        F.filter(F.transform(F.split(selector, ","), lambda x: F.trim(x)),
                 lambda x: x != F.lit(""))
    )
    return (
        F.when(selector == F.lit("all"), F.array(*[F.lit(c) for c in ALL_CODES]))
        .when(selector == F.lit("all-current"), F.array(*[F.lit(c) for c in CURRENT_CODES]))
        .otherwise(listed)
    )
