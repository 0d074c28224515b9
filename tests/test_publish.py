"""Publishing and comparing states of the ads without shuffling more than needed."""

import datetime as dt

from pyspark.sql import functions as F

from adtally.operators.publish import supersede_ads
from adtally.plans.repair import differing_ads
from adtally.schemas import ADS


def _ads(spark, *rows):
    """Ads with an id, body, capture time and batch; all else is NULL."""
    blank = dict.fromkeys(ADS.names)
    return spark.createDataFrame([tuple((blank | {"id": i, "creative_body": body, "capture_date_time": at, "batch_id": batch}).values())
                                  for i, body, at, batch in rows], ADS)


def test_states_are_compared_in_full_only_where_they_differ(spark):
    at = dt.datetime(2019, 11, 1, 12, 0, 0, 1)
    before = _ads(spark, (1, "a", at, 1), (2, None, at, 1), (3, "c", at, 1), (4, "d", at, 1))
    after = _ads(spark, (1, "a", at, 1), (2, "", at, 1), (3, "c", at.replace(microsecond=2), 1), (5, "e", at, 2))
    got = differing_ads(before, after, 7)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") == 2
    assert sorted((r.ad_id, r.effect, r.changed) for r in got.collect()) == [
        (2, "changed", ["creative_body"]), (3, "changed", ["capture_date_time"]), (4, "removed", []), (5, "added", [])]


def test_exported_rows_are_shuffled_once(spark):
    at = dt.datetime(2019, 11, 1)
    published = _ads(spark, (1, "a", at, 1), (2, "b", at, 5))
    delta = _ads(spark, (1, "new", at, 2), (2, "old", at, 4), (3, "c", at, 2), (3, "d", at, 3))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = supersede_ads(published, delta)
        plan = merged._jdf.queryExecution().executedPlan().toString().splitlines()
        rows = sorted((r.id, r.creative_body) for r in merged.select("id", F.col("creative_body")).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == [(1, "new"), (2, "b"), (3, "d")]
    joined = next(i for i, x in enumerate(plan) if "LeftAnti" in x)
    assert "Aggregate" in next(x for x in plan[joined + 1:] if "Exchange" in x or "Aggregate" in x)
