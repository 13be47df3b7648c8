"""Per-project measures against their reference SQL."""

import pytest

from metricboard.catalog import counts as K
from tests.conftest import assert_same_rows

SQL = K.counts_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_count_report_matches_sql(spark, location, duck, name):
    df = getattr(K, name)(spark, location)
    assert_same_rows(df, duck.execute(SQL[name]).fetchall())
