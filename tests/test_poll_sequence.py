"""A hand-worked sequence of four active-only polls (all rows made up for the test)."""

import datetime as dt
import json

import pytest

from adtally import jobs
from adtally.plans.ledger import record_polls
from adtally.plans.publishing import publish_each_poll
from adtally.schemas import (
    AD_DEMOGRAPHICS, AD_KEYWORDS, AD_PAGES, AD_REGIONS, ADS, ADS_COLUMNS, AFFILIATION_SHEETS, AFFILIATIONS,
    EXCHANGE_RATES, POLLS, RATE_FETCHES, SEARCH_TERMS,
)
from adtally.sources.store import BrokenDeclaration, VersionedStore
from adtally.sources.tables import Tables
from tests.brute_polls import Archive as Sequential
from tests.frames import assert_same_rows, spark_rows

T = dt.datetime
STARTS = {1: T(2019, 10, 1, 6), 2: T(2019, 10, 5, 6), 3: T(2019, 10, 9, 6), 4: T(2019, 10, 13, 6)}


def _ad(ad_id, spend=100, stop="2019-12-01T00:00:00+0000", regions=True, title="t"):
    ad = {
        "ad_snapshot_url": f"https://adarchive.example/render_ad/?id={ad_id}&access_token=x",
        "ad_creation_time": "2019-09-01T10:00:00+0100",
        "ad_delivery_start_time": "2019-09-02T10:00:00+0100",
        "ad_delivery_stop_time": stop,
        "ad_creative_body": f"body {ad_id}", "ad_creative_link_title": title,
        "currency": "GBP", "page_id": "1", "page_name": "p", "funding_entity": "F",
        "publisher_platforms": ["feed", None, *(["video"] if spend == 700 else [])],
        "spend": {"lower_bound": str(spend), "upper_bound": str(spend + 99)},
        "impressions": {"lower_bound": "0", "upper_bound": "999"},
        "demographic_distribution": [{"age": "18-24", "gender": "male", "percentage": "1"}],
    }
    if regions:
        ad["region_distribution"] = [{"region": "Wales", "percentage": "0.5"}, {"region": "England", "percentage": "0.5"}]
    return ad


def _pages():
    pages = []

    def page(poll, term, term_no, ads=None, error=None):
        body = {"error": {"message": error, "type": "x", "code": 4}} if error else {"data": ads}
        pages.append((len(pages) + 1, poll, term, term_no, 0, STARTS[poll] + dt.timedelta(minutes=len(pages)),
                      json.dumps(body)))

    page(1, "vote", 0, [_ad(10), _ad(20)])
    page(1, "poll", 1, [_ad(10), _ad(30)])
    page(2, "vote", 0, [_ad(10, stop="2019-11-01T00:00:00+0000"), _ad(20, spend=500, regions=False)])
    page(3, "vote", 0, [_ad(30), _ad(20, spend=700)])
    page(3, "poll", 1, [_ad(20, spend=500, regions=False)])
    page(4, "vote", 0, error="rate limited")
    return pages


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("polls")
    tables = {
        "ads": ([], ADS), "ad_regions": ([], AD_REGIONS), "ad_demographics": ([], AD_DEMOGRAPHICS),
        "ad_keywords": ([], AD_KEYWORDS), "ad_pages": (_pages(), AD_PAGES),
        "polls": ([(p, s, s + dt.timedelta(hours=1), True) for p, s in STARTS.items()], POLLS),
        "search_terms": ([("vote", T(2019, 1, 1)), ("poll", T(2019, 1, 1))], SEARCH_TERMS),
        "exchange_rates": ([], EXCHANGE_RATES), "funding_entity_affiliations": ([], AFFILIATIONS),
        "rate_fetches": ([], RATE_FETCHES),
        # The second upload has an unknown party.
        "affiliation_sheets": ([(n, n, 1, STARTS[n], f"spend,funder,party,stance\n1,F,{party},leave\n")
                                for n, party in ((1, "labour"), (2, "unheard of"))], AFFILIATION_SHEETS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_sequence(spark, root):
    ads = {r.id: r for r in jobs.apply_landed_polls(spark, root).collect()}
    x, y, z = ads[10], ads[20], ads[30]
    # X: a stop-time-only change is not stored; unseen in poll 3, so it ended then.
    assert x.delivery_stop_time == T(2019, 12, 1) and x.active is False
    assert x.became_inactive == STARTS[3] and x.batch_id == 3
    # Y: changed in poll 2, then changed and changed back in poll 3: written from its last sighting.
    assert y.spend_lower == 500 and y.active is True and y.batch_id == 3
    assert y.capture_date_time == STARTS[3] + dt.timedelta(minutes=4)
    # Z: ended in poll 2, seen again in poll 3, keeps its end stamp. Poll 4 (error only) changes nothing.
    assert z.active is True and z.became_inactive == STARTS[2] and z.batch_id == 3
    want = Sequential(root)
    want.apply_all()
    assert_same_rows(spark_rows(jobs.apply_landed_polls(spark, root).select(*ADS_COLUMNS)),
                     [tuple(r[c] for c in ADS_COLUMNS) for r in want.ads.values()], "sequence")


def test_sequence_keywords(spark, root):
    pairs = {(r.ad_id, r.keyword, r.batch_id) for r in jobs.accumulate_keywords(spark, root).collect()}
    assert pairs == {(10, "vote", 1), (10, "poll", 1), (20, "vote", 1), (30, "poll", 1),
                     (30, "vote", 3), (20, "poll", 3)}


def test_next_poll_id(spark, root):
    from adtally.operators.polls import next_poll_id
    from adtally.sources.tables import Tables
    t = Tables(spark, root)
    assert next_poll_id(t.polls) == 5
    assert next_poll_id(t.polls.limit(0)) == 1


def test_publications_start_from_the_mark(spark, root, tmp_path):
    t = Tables(spark, root)
    want = {(0, None, None, 0, 0, 0), (1, None, 1, 3, 0, 3), (2, 1, 2, 3, 3, 3), (3, 2, 3, 3, 3, 3), (4, 3, 3, 0, 0, 3)}
    for _ in range(2):  # the second run finds nothing to publish
        store = publish_each_poll(spark, t.ad_pages, t.polls, root, str(tmp_path))
        assert set(map(tuple, store.read("publications").collect())) == want
    assert_same_rows(spark_rows(store.read("published_ads")), spark_rows(jobs.apply_landed_polls(spark, root).select(*ADS_COLUMNS)), "copy")


def test_ledger_grows_once(spark, root, tmp_path):
    t = Tables(spark, root)
    store = VersionedStore(spark, str(tmp_path))
    assert record_polls(store, t.ad_pages.filter("batch_id < 3"), t.polls) == [1, 2]
    assert record_polls(store, t.ad_pages, t.polls) == [3, 4]
    assert record_polls(store, t.ad_pages, t.polls) == [] and store.versions() == [0, 1]
    assert sorted(r.id for r in store.read("polls").collect()) == [1, 2, 3, 4]
    log = sorted(map(tuple, store.read("sighting_log").collect()))
    assert log == [(1, 10), (1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 20), (3, 20), (3, 30)]


def test_undeclared_tables_stay_unpublished(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    good = "1L AS ad_id, DATE'2019-01-01' AS delivery_start, DATE'2019-01-01' AS delivery_end, true AS currently_running, 1L AS days_running"
    store.publish(snapshots={"ads_delivery": spark.sql(f"SELECT {good}, 1L AS batch_id")})
    for bad in ("1 AS batch_id", "1L AS batch", "1L AS batch_id, 2 AS more"):
        with pytest.raises(BrokenDeclaration, match="batch|more"):
            store.publish(snapshots={"ads_delivery": spark.sql(f"SELECT {good}, {bad}")})
    with pytest.raises(BrokenDeclaration, match="required columns: ad_id"):
        store.publish(snapshots={"ads_delivery": spark.sql(f"SELECT {good}, 1L AS batch_id").selectExpr(
            "nullif(ad_id, 1L) AS ad_id", "delivery_start", "delivery_end", "currently_running", "days_running", "batch_id")})
    assert store.versions() == [0] and store.read("ads_delivery").count() == 1


def test_nothing_new_has_landed(spark, root, tmp_path):
    merged = jobs.apply_landed_polls(spark, root)
    merged.write.parquet(f"{tmp_path}/ads.parquet")
    t = Tables(spark, root)
    for name in ("ad_pages", "ad_regions", "ad_demographics"):
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    later = t.ad_pages.filter("batch_id <= 3")
    later.write.mode("overwrite").parquet(f"{tmp_path}/ad_pages.parquet")
    assert jobs.detect_changes(spark, str(tmp_path)).count() == 0
    assert_same_rows(spark_rows(jobs.upsert_ads(spark, str(tmp_path))), spark_rows(merged), "no new poll")
