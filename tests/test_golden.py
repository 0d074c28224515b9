"""The daily fact and its rollups on the hand-checked eleven-ad archive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.operators import daily, delivery, rollups
from tests import golden

NOW = dt.datetime(2019, 11, 10, 6, 0)


@pytest.fixture(scope="module")
def inputs(spark):
    return golden.frames(spark)


@pytest.fixture(scope="module")
def fact(inputs):
    ads, aff, rates = inputs
    return daily.ads_daily(ads, aff, rates, golden.AS_OF, NOW).cache()


def test_calendar(inputs):
    days = [r.day for r in delivery.day_calendar(inputs[0]).orderBy("day").collect()]
    assert days[0] == dt.date(2019, 8, 23) and days[-1] == dt.date(2019, 11, 7)
    assert len(days) == (dt.date(2019, 11, 7) - dt.date(2019, 8, 23)).days + 1


def test_delivery(inputs):
    rows = {r.ad_id: r for r in delivery.ads_delivery(inputs[0], golden.AS_OF).collect()}
    assert rows[3].delivery_end == dt.date(2019, 11, 10) and rows[3].days_running == 6
    assert rows[3].currently_running is True
    assert rows[7].delivery_end == dt.date(2019, 11, 3) and rows[7].days_running == 2
    assert rows[9].days_running == -1
    assert rows[11].delivery_end is None and rows[11].days_running is None


def test_daily_rows(fact):
    per_ad = {r.ad_id: r["n"] for r in fact.groupBy("ad_id").agg(F.count("*").alias("n")).collect()}
    assert per_ad == {1: 4, 2: 2, 3: 3, 5: 1, 7: 2, 8: 2}
    assert fact.count() == 14
    total = fact.agg(F.sum("spend_gbp_mid")).first()[0]
    assert total == pytest.approx(10423.55)
    mids = {r.ad_id: r.spend_gbp_mid for r in fact.collect()}
    assert mids[1] == pytest.approx(2374.875)
    assert mids[2] == pytest.approx(149.9)
    assert mids[3] == pytest.approx(50.0)
    assert mids[7] == pytest.approx(74.75)
    assert mids[8] == pytest.approx(112.375)


def test_labels_collapse(fact):
    labels = {(r.affiliation_party, r.affiliation_brexit) for r in fact.filter("ad_id = 1").collect()}
    assert labels == {("labour", "remain")}
    anon = fact.filter("ad_id = 5").first()
    assert anon.affiliation_party is None and anon.funding_entity is None


def test_bounds_ordered(fact):
    bad = fact.filter((F.col("spend_gbp_lower") > F.col("spend_gbp_mid"))
                      | (F.col("spend_gbp_mid") > F.col("spend_gbp_upper")))
    assert bad.count() == 0


def test_agg_and_top(fact, inputs):
    agg = rollups.ads_daily_agg(fact)
    assert agg.count() == 10
    assert agg.agg(F.sum("spend_gbp_mid")).first()[0] == pytest.approx(10423.55)
    top = {(r.delivery_day, r.instances): r for r in rollups.top_ads(fact, inputs[0]).collect()}
    assert len(top) == 6
    together = top[(dt.date(2019, 11, 1), 2)]
    assert together.spend_gbp_mid == pytest.approx(2524.775) and together.page_id == "10"
    assert top[(dt.date(2019, 11, 2), 1)].spend_gbp_mid == pytest.approx(2374.875)
    assert top[(dt.date(2019, 8, 25), 1)].spend_gbp_mid == pytest.approx(112.375)


def test_branches_partition_the_fact(inputs, fact):
    ads, aff, rates = inputs
    parts = [daily.ads_daily_branch(r, ads, aff, rates, golden.AS_OF, NOW).count()
             for r in ("foreign", "base", "anonymous")]
    assert parts == [2, 11, 1]
    assert sum(parts) == fact.count()


def test_unclipped_gbp_ad_sums_to_lifetime(fact):
    total = fact.filter("ad_id = 1").agg(F.sum("spend_gbp_mid")).first()[0]
    assert total == pytest.approx((9000 + 9999) / 2)


def test_no_stop_time_gives_empty_calendar(inputs):
    ads, aff, rates = inputs
    open_ended = ads.withColumn("delivery_stop_time", F.lit(None).cast("timestamp_ntz"))
    assert delivery.day_calendar(open_ended).count() == 0
    assert daily.ads_daily(open_ended, aff, rates, golden.AS_OF, NOW).count() == 0
    assert delivery.expand_days(open_ended, golden.AS_OF).count() == 0


def test_fact_without_broadcasts_is_the_same(inputs, fact):
    ads, aff, rates = inputs
    shuffled = daily.ads_daily(ads, aff, rates, golden.AS_OF, NOW,
                               golden_settings(rate_broadcast_max_rows=0, funder_broadcast_max_rows=0))
    cols = [c for c in fact.columns if c != "added_date_time"]
    assert sorted(map(tuple, shuffled.select(*cols).collect())) == sorted(map(tuple, fact.select(*cols).collect()))


def golden_settings(**changes):
    from adtally.settings import DEFAULTS
    return DEFAULTS.with_(**changes)
