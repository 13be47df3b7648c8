"""Row-level reports against their reference SQL."""

import pytest

from metricboard.catalog import rows as R
from tests.conftest import assert_same_rows

SQL = R.rows_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_row_report_matches_sql(spark, location, duck, name):
    df = getattr(R, name)(spark, location)
    assert_same_rows(df, duck.execute(SQL[name]).fetchall())


def test_scan_rejects_a_drifted_source(spark, tmp_path):
    import pytest as _pytest
    from metricboard.sources.tables import SchemaMismatch, read_table
    # Made-up table whose memberid is stored as a number.
    spark.createDataFrame([(1, 2)], "id int, memberid int").write.parquet(
        str(tmp_path / "mv_members.parquet"))
    with _pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "mv_members")
