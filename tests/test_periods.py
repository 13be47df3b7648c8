"""Period resolution against reference SQL and hand-worked calendar cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricboard.catalog import periods as P
from metricboard.catalog import rows as R
from metricboard.functions.periods import ALL_CODES, resolve_window
from tests.conftest import assert_same_rows

SQL = P.periods_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_period_report_matches_sql(spark, location, duck, name):
    module = R if name == "parse_time" else P
    df = getattr(module, name)(spark, location)
    assert_same_rows(df, duck.execute(SQL[name]).fetchall())


# Expected windows at 2024-05-31 (a Friday in a leap year): aligned, rolling.
CALENDAR = {
    "7d": (("2024-05-20", "2024-05-27"), ("2024-05-24", "2024-05-31")),
    "7dp": (("2024-05-13", "2024-05-20"), ("2024-05-17", "2024-05-24")),
    "30d": (("2024-04-01", "2024-05-01"), ("2024-05-01", "2024-05-31")),
    "30dp": (("2024-03-01", "2024-04-01"), ("2024-04-01", "2024-05-01")),
    "q": (("2024-01-01", "2024-04-01"), ("2024-03-02", "2024-05-31")),
    "qp": (("2023-10-01", "2024-01-01"), ("2023-12-02", "2024-03-02")),
    "ty": (("2024-01-01", "2024-05-31"), ("2024-01-01", "2024-05-31")),
    "typ": (("2023-08-03", "2024-01-01"), ("2023-08-03", "2024-01-01")),
    "y": (("2023-01-01", "2024-01-01"), ("2023-05-31", "2024-05-31")),
    "yp": (("2022-01-01", "2023-01-01"), ("2022-05-31", "2023-05-31")),
    "2y": (("2022-01-01", "2024-01-01"), ("2022-05-31", "2024-05-31")),
    "2yp": (("2020-01-01", "2022-01-01"), ("2020-05-31", "2022-05-31")),
    "a": (("1970-01-01", "2100-01-01"), ("1970-01-01", "2100-01-01")),
}


def _resolve(spark, code, as_of, daily):
    df = spark.createDataFrame([(code, as_of, daily)],
                               "code string, as_of timestamp_ntz, daily array<string>")
    w = resolve_window(F.col("code"), F.col("as_of"), F.col("daily"))
    r = df.select(w.date_from.alias("f"), w.date_to.alias("t")).collect()[0]
    return (str(r.f), str(r.t))


@pytest.mark.parametrize("code", ALL_CODES)
def test_calendar_cases(spark, code):
    as_of = dt.datetime(2024, 5, 31, 13, 5)
    everything = ["week", "month", "quarter", "year", "year2"]
    assert _resolve(spark, code, as_of, []) == CALENDAR[code][0]
    assert _resolve(spark, code, as_of, everything) == CALENDAR[code][1]


def test_odd_days(spark):
    assert _resolve(spark, "2y", dt.datetime(2023, 11, 15), []) == ("2020-01-01", "2022-01-01")
    assert _resolve(spark, "y", dt.datetime(2024, 2, 29), ["year"])[0] == "2023-03-01"
    assert _resolve(spark, "7d", dt.datetime(2024, 1, 21), []) == ("2024-01-08", "2024-01-15")
    assert _resolve(spark, "7d", dt.datetime(2024, 1, 22), []) == ("2024-01-15", "2024-01-22")
    assert _resolve(spark, "ty", dt.datetime(2024, 1, 1), []) == ("2024-01-01", "2024-01-01")
    assert _resolve(spark, "ap", dt.datetime(2024, 1, 1), []) == ("None", "None")
