"""Poll merge operators against the sequential statement in brute_polls."""

import pytest

from pyspark.sql import functions as F

from adtally import jobs
from adtally.operators import polls
from adtally.schemas import ADS_COLUMNS
from adtally.session import checkpointed
from adtally.sources.tables import Tables
from tests.brute_polls import Archive
from tests.frames import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _first_poll(spark, root):
    return jobs.first_landed_poll(Tables(spark, root))


def _last_poll(spark, root):
    return jobs.latest_landed_poll(Tables(spark, root))


def test_detect_changes(spark, root):
    statuses, _ = Archive(root).classify(_first_poll(spark, root))
    want = [(lid, pos, ad, st) for (lid, pos), (ad, st) in statuses.items()]
    assert_same_rows(spark_rows(jobs.detect_changes(spark, root)), want, "detect_changes")


def test_upsert_ads(spark, root):
    a = Archive(root)
    a.upsert(_first_poll(spark, root))
    want = [tuple(r[c] for c in ADS_COLUMNS) for r in a.ads.values()]
    assert_same_rows(spark_rows(jobs.upsert_ads(spark, root)), want, "upsert_ads")


def test_replace_shares(spark, root):
    a = Archive(root)
    a.upsert(_first_poll(spark, root))
    want = [(r["ad_id"], r["region"], r["percentage"], r["batch_id"]) for r in a.regions]
    assert_same_rows(spark_rows(jobs.replace_region_shares(spark, root)), want, "regions")
    want = [(r["ad_id"], r["age"], r["gender"], r["percentage"], r["batch_id"]) for r in a.demographics]
    assert_same_rows(spark_rows(jobs.replace_demographic_shares(spark, root)), want, "demographics")


def test_sweep_liveness(spark, root):
    a = Archive(root)
    a.sweep(_last_poll(spark, root))
    want = [tuple(r[c] for c in ADS_COLUMNS) for r in a.ads.values()]
    assert_same_rows(spark_rows(jobs.sweep_liveness(spark, root)), want, "sweep_liveness")


def test_merge_leaves_stored_texts_in_place(spark, data_dir):
    """Neither classifying sightings nor merging them shuffles the texts of stored ads."""
    t = Tables(spark, f"{data_dir}/sf0.001")
    sightings = checkpointed(polls.poll_sightings(t.ad_pages, 22))
    surv = checkpointed(polls.survivors(polls.classify_sightings(sightings, t.ads, t.ad_regions, t.ad_demographics)))
    facts = F.broadcast(checkpointed(polls.poll_facts(sightings, surv)))
    plan = polls.merge_ads(t.ads, surv, facts, [])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    compared = polls.compared_sightings(sightings, t.ads, t.ad_regions, t.ad_demographics, digests=True)
    assert compared.schema["_v"].dataType.names == ["_digest", "regions", "demographics"]


def test_apply_landed_polls(spark, root):
    a = Archive(root)
    a.apply_all()
    want = [tuple(r[c] for c in ADS_COLUMNS) for r in a.ads.values()]
    assert_same_rows(spark_rows(jobs.apply_landed_polls(spark, root)), want, "apply_landed_polls")
