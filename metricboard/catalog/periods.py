"""Period resolution reports over the table of requested resolutions.

Every request row carries a code, the clock to resolve it against and the
families whose rolling form is on; a report resolves the whole table in one
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.functions.columns import day_start, parse_time, wall_clock
from metricboard.functions.periods import ALL_CODES, expand_selector, resolve_window
from metricboard.sources.tables import read_table


def _resolved(spark: SparkSession, location: str, codes: tuple[str, ...]) -> DataFrame:
    req = read_table(spark, location, "range_requests").where(F.col("time_range").isin(list(codes)))
    w = resolve_window(F.col("time_range"), F.col("as_of"), F.col("daily"))
    return req.select("request_id", "time_range", w.date_from.alias("date_from"),
                      w.date_to.alias("date_to"))


def range_week(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _resolved(spark, location, ("7d", "7dp"))


def range_month(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _resolved(spark, location, ("30d", "30dp"))


def range_quarter(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _resolved(spark, location, ("q", "qp"))


def range_year_to_date(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _resolved(spark, location, ("ty", "typ"))


def range_year(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _resolved(spark, location, ("y", "yp"))


def range_two_years(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _resolved(spark, location, ("2y", "2yp"))


def range_all_time(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _resolved(spark, location, ("a",))


def range_custom(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Custom bounds parsed by the seven layouts; both must parse."""
    req = read_table(spark, location, "range_requests").where(F.col("time_range") == F.lit("c"))
    lo = F.to_date(parse_time(F.col("date_from")))
    hi = F.to_date(parse_time(F.col("date_to")))
    ok = lo.isNotNull() & hi.isNotNull()
    return req.select("request_id", F.when(ok, lo).alias("date_from"),
                      F.when(ok, hi).alias("date_to"), ok.alias("ok"))


def range_sets(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
               override: str | None = None) -> DataFrame:
    """Each job's time-range selector expanded to period codes."""
    jobs = read_table(spark, location, "metric_jobs")
    selector = F.lit(override) if override else F.col("time_ranges")
    return jobs.select("job_name", F.posexplode(expand_selector(selector)).alias("_i", "time_range")
                       ).select("job_name", "time_range")


def standard_windows(spark: SparkSession, as_of) -> list[tuple[str, object, object]]:
    """The thirteen standard codes resolved (aligned) at ``as_of``."""
    codes = spark.createDataFrame([(c,) for c in ALL_CODES], "time_range string")
    w = resolve_window(F.col("time_range"), wall_clock(as_of))
    rows = codes.select("time_range", w.date_from.alias("f"), w.date_to.alias("t")).collect()
    return [(r.time_range, r.f, r.t) for r in rows]


def tag_windows(df: DataFrame, windows: list[tuple[str, object, object]],
                ts: str = "timestamp") -> DataFrame:
    """One row per input row and window that holds its timestamp.

    The windows are a short literal list, so this is a projection and an
    explode (no join): each row is tested against every window in generated
    code.
    """
    t = F.col(ts)
    tags = F.array(*[
        F.when((t >= day_start(f)) & (t < day_start(to)),
               F.struct(F.lit(code).alias("time_range"), F.lit(f).alias("date_from"),
                        F.lit(to).alias("date_to")))
        for code, f, to in windows
    ])
    out = df.withColumn("_w", F.explode(F.filter(tags, lambda x: x.isNotNull())))
    return out.select(*df.columns, "_w.time_range", "_w.date_from", "_w.date_to")


def range_join_windows(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    acts = read_table(spark, location, "activities").select("id", "timestamp").distinct()
    return tag_windows(acts, standard_windows(spark, d.as_of)).select(
        "id", "time_range", "date_from", "date_to")


# Reference SQL (DuckDB dialect). S(x, n) moves a date by whole months,
# rolling surplus days into the next month.
def _shift(x: str, n: str) -> str:
    return (f"CAST(date_trunc('month', {x}) + INTERVAL ({n}) MONTH "
            f"+ (day({x}) - 1) * INTERVAL 1 DAY AS DATE)")


def _duck_windows() -> dict[str, tuple[str, str, str]]:
    """Per code: (rolling family flag, aligned (from, to), rolling (from, to)) as SQL."""
    d = "CAST(as_of AS DATE)"
    mon = f"CAST(date_trunc('week', {d}) AS DATE)"
    b = f"CAST(date_trunc('month', {d}) AS DATE)"
    q = f"CAST(date_trunc('quarter', {d}) AS DATE)"
    j = f"CAST(date_trunc('year', {d}) AS DATE)"
    e = f"make_date(year({d}) - year({d}) % 2, 1, 1)"

    def add_m(x, n):
        return f"CAST({x} + INTERVAL ({n}) MONTH AS DATE)"

    def days(x, n):
        return f"CAST({x} - INTERVAL ({n}) DAY AS DATE)"

    q3, y12, y24 = _shift(d, "-3"), _shift(d, "-12"), _shift(d, "-24")
    return {
        "7d": ("week", (days(mon, 7), mon), (days(d, 7), d)),
        "7dp": ("week", (days(mon, 14), days(mon, 7)), (days(d, 14), days(d, 7))),
        "30d": ("month", (add_m(b, -1), b), (days(d, 30), d)),
        "30dp": ("month", (add_m(b, -2), add_m(b, -1)), (days(d, 60), days(d, 30))),
        "q": ("quarter", (_shift(q, "-3"), q), (q3, d)),
        "qp": ("quarter", (_shift(q, "-6"), _shift(q, "-3")), (_shift(q3, "-3"), q3)),
        "ty": (None, (j, d), None),
        "typ": (None, (f"CAST({j} - ({d} - {j}) * INTERVAL 1 DAY AS DATE)", j), None),
        "y": ("year", (add_m(j, -12), j), (y12, d)),
        "yp": ("year", (add_m(j, -24), add_m(j, -12)), (_shift(y12, "-12"), y12)),
        "2y": ("year2", (add_m(e, -24), e), (y24, d)),
        "2yp": ("year2", (add_m(e, -48), add_m(e, -24)), (_shift(y24, "-24"), y24)),
        "a": (None, ("DATE '1970-01-01'", "DATE '2100-01-01'"), None),
    }


def _duck_bound(i: int) -> str:
    parts = []
    for code, (family, aligned, rolling) in _duck_windows().items():
        if family is None:
            parts.append(f"WHEN time_range = '{code}' THEN {aligned[i]}")
        else:
            flag = f"coalesce(list_contains(daily, '{family}'), false)"
            parts.append(f"WHEN time_range = '{code}' THEN CASE WHEN {flag} THEN {rolling[i]} "
                         f"ELSE {aligned[i]} END")
    return "CASE " + " ".join(parts) + " END"


def duck_parse_time(col: str) -> str:
    """SQL of the seven-layout parser (DuckDB dialect)."""
    frac = (f"coalesce(CAST(rpad(substr(regexp_extract({col}, '\\.(\\d+)', 1), 1, 6), 6, '0') "
            f"AS BIGINT), 0) * INTERVAL 1 MICROSECOND")
    full = f"try_strptime(replace(substr({col}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')"
    return (
        "CASE "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z') "
        f"THEN {full} + {frac} "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
        f"THEN {full} + {frac} "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}') "
        f"THEN try_strptime({col} || '-01', '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}') "
        f"THEN try_strptime({col} || '-01-01', '%Y-%m-%d') END"
    )


RANGE_CODES = {
    "range_week": ("7d", "7dp"), "range_month": ("30d", "30dp"), "range_quarter": ("q", "qp"),
    "range_year_to_date": ("ty", "typ"), "range_year": ("y", "yp"),
    "range_two_years": ("2y", "2yp"), "range_all_time": ("a",),
}

RESOLVED_SQL = ("SELECT request_id, time_range, {lo} AS date_from, {hi} AS date_to "
                "FROM range_requests WHERE time_range IN ({codes})")
CUSTOM_SQL = ("WITH p AS (SELECT request_id, CAST({pf} AS DATE) AS f, CAST({pt} AS DATE) AS t "
              "FROM range_requests WHERE time_range = 'c') SELECT request_id, "
              "CASE WHEN f IS NOT NULL AND t IS NOT NULL THEN f END AS date_from, "
              "CASE WHEN f IS NOT NULL AND t IS NOT NULL THEN t END AS date_to, "
              "(f IS NOT NULL AND t IS NOT NULL) AS ok FROM p")
PARSE_TIME_SQL = ("SELECT request_id, {pf} AS from_ts, {pt} AS to_ts FROM range_requests "
                  "WHERE date_from IS NOT NULL OR date_to IS NOT NULL")
RANGE_SETS_SQL = (
    "WITH x AS (SELECT job_name, CASE WHEN time_ranges = 'all' THEN [{all_codes}] "
    "WHEN time_ranges = 'all-current' THEN [{current_codes}] "
    "ELSE list_filter(list_transform(string_split(time_ranges, ','), lambda s: trim(s, ' ')), "
    "lambda s: s <> '') END AS codes FROM metric_jobs) "
    "SELECT DISTINCT job_name, unnest(codes) AS time_range FROM x")


def standard_windows_sql(d: ReportDefaults) -> str:
    """The thirteen standard codes with their aligned windows, as rows."""
    windows = " UNION ALL ".join(
        f"SELECT '{code}' AS time_range, {a[0]} AS date_from, {a[1]} AS date_to"
        for code, (_, a, _r) in _duck_windows().items())
    return windows.replace("as_of", repr(str(d.as_of)) + "::TIMESTAMP")


def periods_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    from metricboard.functions.periods import CURRENT_CODES
    lo, hi = _duck_bound(0), _duck_bound(1)
    out = {
        name: RESOLVED_SQL.format(lo=lo, hi=hi, codes=", ".join(f"'{c}'" for c in codes))
        for name, codes in RANGE_CODES.items()
    }
    pf, pt = duck_parse_time("date_from"), duck_parse_time("date_to")
    out["range_custom"] = CUSTOM_SQL.format(pf=pf, pt=pt)
    out["parse_time"] = PARSE_TIME_SQL.format(pf=pf, pt=pt)
    out["range_sets"] = RANGE_SETS_SQL.format(
        all_codes=", ".join(f"'{c}'" for c in ALL_CODES),
        current_codes=", ".join(f"'{c}'" for c in CURRENT_CODES))
    out["range_join_windows"] = (
        f"WITH w AS ({standard_windows_sql(d)}) "
        "SELECT DISTINCT a.id, w.time_range, w.date_from, w.date_to FROM activities a JOIN w "
        "ON a.timestamp >= CAST(w.date_from AS TIMESTAMP) AND a.timestamp < CAST(w.date_to AS TIMESTAMP)")
    return out
