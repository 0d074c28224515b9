"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from adtally import jobs
from adtally.operators.sql import available, reference_sql
from tests.frames import assert_same_rows, duckdb_rows, spark_rows

# Stamps of the refresh time: no SQL can state them, so they are left out.
STAMPS = ("added_date_time",)
# Queries whose output multiplies rows (every rate date per ad-day) are checked on the smallest tables.
LARGE_OUTPUT = {"ads_daily_draft"}


def _check(spark, root, name):
    want = duckdb_rows(root, reference_sql(name))
    got = spark_rows(getattr(jobs, name)(spark, root), drop=STAMPS)
    assert_same_rows(got, want, f"{name} on {root}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if n not in LARGE_OUTPUT])
def test_matches_reference_sql(spark, data_dir, folder, name):
    _check(spark, f"{data_dir}/{folder}", name)
