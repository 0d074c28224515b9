"""Wall-clock results do not depend on the session time zone."""

import pytest

from adtally import jobs
from adtally.schemas import ADS_COLUMNS
from tests.brute_polls import Archive
from tests.frames import assert_same_rows, duckdb_rows, spark_rows
from adtally.operators.sql import reference_sql


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_merge_and_scope_in_another_zone(new_york, sf_small):
    want = Archive(sf_small)
    want.apply_all()
    assert_same_rows(spark_rows(jobs.apply_landed_polls(new_york, sf_small).select(*ADS_COLUMNS)),
                     [tuple(r[c] for c in ADS_COLUMNS) for r in want.ads.values()], "merge")
    for name in ("captured_since", "flatten_ads", "ads_delivery", "ads_daily_agg"):
        assert_same_rows(spark_rows(getattr(jobs, name)(new_york, sf_small)),
                         duckdb_rows(sf_small, reference_sql(name)), name)
