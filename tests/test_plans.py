"""Plan shape of the core fact, and the duplicate-id gate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.operators import checks, daily
from tests import golden


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_fact_has_no_nested_loop_or_python(spark, sf_small):
    from adtally.sources.tables import Tables
    t = Tables(spark, sf_small)
    plan = _plan(daily.ads_daily(t.ads, t.affiliations, t.exchange_rates, refreshed_at=dt.datetime(2019, 12, 6)))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Generate explode" in plan


def test_draft_expands_days_last_and_in_all_tasks(spark, sf_tiny):
    from adtally.sources.tables import Tables
    t = Tables(spark, sf_tiny)
    plan = _plan(daily.ads_daily_draft(t.ads, t.affiliations, t.exchange_rates, t.ad_demographics))
    # From the last step to the first: days, measures with each rate, rows dealt to all tasks.
    assert plan.index("Generate explode") < plan.index("gbp_value") < plan.index("RoundRobinPartitioning(8)")


def test_scan_prunes_columns(spark, sf_small):
    from adtally.operators.funders import large_funders
    from adtally.sources.tables import Tables
    plan = _plan(large_funders(Tables(spark, sf_small).ads))
    assert "ReadSchema: struct<funding_entity:string,spend_upper:bigint>" in plan


def test_gate_reports_every_repeated_id(spark):
    ids = spark.range(30).union(spark.range(25))
    with pytest.raises(checks.DuplicateIdsError) as err:
        checks.assert_unique_ids(ids)
    assert err.value.count == 25
    assert sorted(r["id"] for r in err.value.duplicates.collect()) == list(range(25))


def test_creative_rollup_sorts_only_rows_dealt_to_tasks(spark, monkeypatch):
    """Ad-days are grouped where one shuffle dealt them, in more tasks as they grow."""
    from adtally.operators import rollups
    ads, aff, rates = golden.frames(spark)
    fact = daily.ads_daily(ads, aff, rates, golden.AS_OF, dt.datetime(2019, 11, 10))
    monkeypatch.setattr(rollups, "TASK_ROWS", 5)
    top = rollups.top_ads(fact, ads)
    plan = _plan(top)
    assert "hashpartitioning(creative_key" in plan and ", 3), REPARTITION_BY_NUM" in plan
    assert "hashpartitioning(delivery_day" not in plan
    assert top.count() == 6


def test_creative_of_many_ads_is_dealt_to_many_tasks(spark, monkeypatch):
    """Ad-days of one creative and month don't gather in a task, and the rollup stays the same."""
    from adtally.operators import rollups
    monkeypatch.setattr(rollups, "TASK_ROWS", 100)
    ads = spark.range(40).selectExpr("id", "'vote' AS creative_body", "'a' AS creative_link_caption", "'b' AS creative_link_description",
                                     "'c' AS creative_link_title", "concat('u', id) AS snapshot_url")
    fact = ads.selectExpr("id AS ad_id", "explode(sequence(DATE'2019-11-01', DATE'2019-11-30')) AS delivery_day", "'f' AS funding_entity",
                          "'p' AS affiliation_party", "'s' AS affiliation_brexit", "'1' AS page_id", "'page' AS page_name",
                          *(f"1000D AS {m}" for m in daily.MEASURES))
    dealt = []
    grouped = rollups.top_ads_from_fact
    monkeypatch.setattr(rollups, "top_ads_from_fact", lambda days, *rest: dealt.append(days) or grouped(days, *rest))
    top = rollups.top_ads(fact, ads).collect()
    assert len(top) == 30 and all(r.instances == 40 and r.spend_gbp_mid == 40000 for r in top)
    rows = [r["count"] for r in dealt[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 1200 and max(rows) <= 600


def test_ad_days_meet_their_ads_in_tasks_of_bounded_size(spark, monkeypatch):
    """Both joins of the creative rollup get more tasks as the ad-days grow."""
    from adtally.operators import rollups
    ads, aff, rates = golden.frames(spark)
    fact = daily.ads_daily(ads, aff, rates, golden.AS_OF, dt.datetime(2019, 11, 10))
    monkeypatch.setattr(rollups, "TASK_ROWS", 5)
    plan = rollups.top_ads(fact, ads)._jdf.queryExecution().optimizedPlan().toString()
    for key in ("ad_id", "_rep"):
        assert len([x for x in plan.splitlines() if "RepartitionByExpression [" + key in x and x.endswith(", 3")]) == 2
