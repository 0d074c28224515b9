"""Runnable jobs: each takes a Spark session and the folder holding the stored
tables (``<root>/<table>.parquet``) and returns the job's result DataFrame.

Jobs use the report defaults of ``adtally.settings``; the operators they
call take every rule as a parameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import affiliations as aff_ops
from adtally.operators import (
    audiences, checks, coverage, daily, delivery, funders, late, lookups, networks, polls, previews, publish, rollups,
    topics, words,
)
from adtally.operators import rates as rate_ops
from adtally.operators import suggest
from adtally.plans import export, ledger, marts, merge, publishing, refresh, repair, revisions
from adtally.plans import labels as label_plans
from adtally.plans import rates as rate_plans
from adtally.session import checkpointed, fresh_folder
from adtally.schemas import REPORT_TABLES
from adtally.settings import DEFAULTS
from adtally.sources import pages
from adtally.sources import rates as rate_sources
from adtally.sources.store import VersionedStore
from adtally.sources.tables import Tables
from adtally.streaming import ingest, watch


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _daily(t: Tables, gate: bool = True) -> DataFrame:
    if gate:
        checks.assert_unique_ids(t.ads)
    return daily.ads_daily(t.ads, t.affiliations, t.exchange_rates, DEFAULTS.as_of, _now())


# Funders and labels

def large_funders(spark: SparkSession, root: str) -> DataFrame:
    return funders.large_funders(Tables(spark, root).ads)


def collapse_affiliations(spark: SparkSession, root: str) -> DataFrame:
    return aff_ops.collapse_affiliations(Tables(spark, root).affiliations)


def distinct_affiliations(spark: SparkSession, root: str) -> DataFrame:
    return aff_ops.distinct_affiliations(Tables(spark, root).affiliations)


def named_affiliations(spark: SparkSession, root: str) -> DataFrame:
    return aff_ops.named_affiliations(Tables(spark, root).affiliations)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return aff_ops.check_domains(Tables(spark, root).affiliations)


def with_affiliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aff_ops.with_affiliation(t.ads, t.affiliations)


def count_large_funders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return funders.count_large_funders(t.ads, t.affiliations)


def count_large_affiliated(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return funders.count_large_affiliated(t.ads, t.affiliations)


def unlabelled_big_spenders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return funders.unlabelled_big_spenders(t.ads, t.affiliations)


# Integrity checks

def id_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    return checks.id_multiplicity(Tables(spark, root).ads)


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_ids(Tables(spark, root).ads)


def check_required(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.check_required({name: getattr(t, name) for name in checks.REQUIRED})


def check_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.check_references(t.ads, t.ad_regions, t.ad_demographics)


def validate_staging(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.validate_staging(t.ads, t.ad_regions, t.ad_demographics, t.affiliations)


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.high_water_marks(t.polls, t.ads)


# Delivery and the daily fact

def day_calendar(spark: SparkSession, root: str) -> DataFrame:
    return delivery.day_calendar(Tables(spark, root).ads)


def ads_delivery(spark: SparkSession, root: str) -> DataFrame:
    return delivery.ads_delivery(Tables(spark, root).ads, DEFAULTS.as_of)


def route_ads(spark: SparkSession, root: str) -> DataFrame:
    return delivery.route_ads(Tables(spark, root).ads)


def expand_days(spark: SparkSession, root: str) -> DataFrame:
    return delivery.expand_days(Tables(spark, root).ads, DEFAULTS.as_of)


def ads_daily(spark: SparkSession, root: str) -> DataFrame:
    return _daily(Tables(spark, root))


def _branch(spark: SparkSession, root: str, route: str) -> DataFrame:
    t = Tables(spark, root)
    checks.assert_unique_ids(t.ads)
    return daily.ads_daily_branch(route, t.ads, t.affiliations, t.exchange_rates, DEFAULTS.as_of, _now())


def ads_daily_foreign(spark: SparkSession, root: str) -> DataFrame:
    return _branch(spark, root, "foreign")


def ads_daily_base(spark: SparkSession, root: str) -> DataFrame:
    return _branch(spark, root, "base")


def ads_daily_anonymous(spark: SparkSession, root: str) -> DataFrame:
    return _branch(spark, root, "anonymous")


def missing_rate_days(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily.missing_rate_days(t.ads, t.exchange_rates, DEFAULTS.as_of)


def ads_daily_strict(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily.ads_daily_strict(t.ads, t.affiliations, t.exchange_rates, DEFAULTS.as_of,
                                  refreshed_at=_now())


def ads_daily_with_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily.ads_daily_with_demographics(t.ads, t.affiliations, t.exchange_rates,
                                             t.ad_demographics, DEFAULTS.as_of)


def ads_daily_draft(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily.ads_daily_draft(t.ads, t.affiliations, t.exchange_rates, t.ad_demographics,
                                 DEFAULTS.as_of)


# Rollups of the daily fact

def ads_daily_agg(spark: SparkSession, root: str) -> DataFrame:
    return rollups.ads_daily_agg(_daily(Tables(spark, root)))


def top_ads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    checks.assert_unique_ids(t.ads)
    carry = {"creative_key": rollups.creative_key(), "snapshot_url": F.col("snapshot_url")}
    fact = daily.daily_fact(t.ads, t.affiliations, t.exchange_rates, DEFAULTS.as_of, _now(), carry=carry)
    return rollups.top_ads_from_fact(fact, t.ads)


def _fact_with(t: Tables, per_ad: DataFrame, column: str) -> DataFrame:
    """The daily fact with a per-ad array column attached before the day expansion,
    so a rollup over it needs no join of ad-days."""
    checks.assert_unique_ids(t.ads)
    return daily.daily_fact(t.ads, t.affiliations, t.exchange_rates, DEFAULTS.as_of, _now(),
                            attach=per_ad.select("id", column))


def regional_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    shares = rollups.share_lists(t.ad_regions, ["region", "percentage"], "_regions")
    return rollups.regional_daily_spend_from_fact(_fact_with(t, shares, "_regions"))


def demographic_profile_by_party(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    shares = rollups.share_lists(t.ad_demographics, ["age", "gender", "percentage"], "_demographics")
    return rollups.demographic_profile_from_fact(_fact_with(t, shares, "_demographics"))


def party_cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    return rollups.party_cumulative_spend(_daily(Tables(spark, root)))


def keyword_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rollups.keyword_daily_spend_from_fact(_fact_with(t, rollups.keyword_lists(t.ad_keywords), "_keywords"))


def funder_lifetime_spend(spark: SparkSession, root: str) -> DataFrame:
    return rollups.funder_lifetime_spend(_daily(Tables(spark, root)))


def page_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return rollups.page_daily_spend(_daily(Tables(spark, root)))


def daily_running_ads(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_running_ads(Tables(spark, root).ads, DEFAULTS.as_of)


def creative_reuse(spark: SparkSession, root: str) -> DataFrame:
    return rollups.creative_reuse(Tables(spark, root).ads)


# Lookups and previews

def with_any_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lookups.with_any_rate(t.ads, t.exchange_rates)


def with_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lookups.with_demographics(t.ads, t.ad_demographics, DEFAULTS.as_of)


def with_creative(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    checks.assert_unique_ids(t.ads)
    return lookups.with_creative(t.ads, t.affiliations, t.exchange_rates, DEFAULTS.as_of)


def captured_since(spark: SparkSession, root: str) -> DataFrame:
    return lookups.captured_since(Tables(spark, root).ads)


def select_ads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lookups.select_ads(t.ads, t.search_terms)


def preview_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return previews.preview_daily(t.ads, t.exchange_rates, DEFAULTS.as_of)


def preview_affiliated(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return previews.preview_affiliated(t.ads, t.exchange_rates, t.affiliations, DEFAULTS.as_of)


def preview_demographic(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return previews.preview_demographic(t.ads, t.exchange_rates, t.affiliations, t.ad_demographics,
                                        DEFAULTS.as_of)


# Landed pages and poll merges

def first_landed_poll(t: Tables) -> int:
    """The first poll with landed pages above the stored state: the next one to merge.

    Where nothing new has landed it is the number that the next poll takes, which has no pages yet.
    """
    mark = t.ads.agg(F.coalesce(F.max("batch_id"), F.lit(0))).scalar()
    newer = t.ad_pages.filter(F.col("batch_id") > mark).agg(F.min("batch_id"))
    return int(newer.select(F.coalesce(F.col("min(batch_id)"), mark + 1)).first()[0])


def latest_landed_poll(t: Tables) -> int:
    """The newest poll with landed pages, 0 without any."""
    return int(t.ad_pages.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0])


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written as a new version of table ``name`` and read back."""
    store = VersionedStore(spark, fresh_folder(spark, name))
    store.publish(snapshots={name: df})
    return store.read(name)


def read_ad_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.read_ad_pages(Tables(spark, root).ad_pages)


def audit_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.audit_pages(Tables(spark, root).ad_pages)


def flatten_ads(spark: SparkSession, root: str) -> DataFrame:
    return pages.flatten_ads(Tables(spark, root).ad_pages)


def unparsable_sightings(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "unparsable_sightings", pages.unparsable_sightings(Tables(spark, root).ad_pages))


def region_shares(spark: SparkSession, root: str) -> DataFrame:
    return pages.region_shares(Tables(spark, root).ad_pages)


def demographic_shares(spark: SparkSession, root: str) -> DataFrame:
    return pages.demographic_shares(Tables(spark, root).ad_pages)


def _classified(t: Tables, poll: int | None = None) -> DataFrame:
    poll = first_landed_poll(t) if poll is None else poll
    sightings = polls.poll_sightings(t.ad_pages, poll)
    return polls.classify_sightings(sightings, t.ads, t.ad_regions, t.ad_demographics)


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    poll = first_landed_poll(t)
    return polls.detect_changes(polls.poll_sightings(t.ad_pages, poll), t.ads, t.ad_regions, t.ad_demographics)


def upsert_ads(spark: SparkSession, root: str, poll: int | None = None) -> DataFrame:
    """The ads after one poll, by default the next one to merge, written as a new version."""
    t = Tables(spark, root)
    return _published(spark, "ads", polls.upsert_ads(t.ads, polls.survivors(_classified(t, poll))))


def replace_region_shares(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return polls.replace_region_shares(t.ad_regions, polls.survivors(_classified(t)))


def replace_demographic_shares(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return polls.replace_demographic_shares(t.ad_demographics, polls.survivors(_classified(t)))


def supersede_ads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    delta = polls.written_rows(polls.survivors(_classified(t)))
    return _published(spark, "published_ads", publish.supersede_ads(t.ads, delta))


def seen_ads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return polls.seen_ads(t.ads, polls.poll_sightings(t.ad_pages, latest_landed_poll(t), keep_shares=False))


def unseen_ads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return polls.unseen_ads(t.ads, polls.poll_sightings(t.ad_pages, latest_landed_poll(t), keep_shares=False))


def sweep_liveness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    poll = latest_landed_poll(t)
    sightings = polls.poll_sightings(t.ad_pages, poll, keep_shares=False)
    may_sweep, start = polls.sweep_condition(t.ad_pages, t.polls, poll)
    return polls.sweep_liveness(t.ads, sightings, poll, may_sweep, start)


def new_keywords(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return polls.new_keywords(polls.poll_sightings(t.ad_pages, keep_shares=False), t.ad_keywords)


def accumulate_keywords(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return polls.accumulate_keywords(t.ad_keywords, polls.poll_sightings(t.ad_pages, keep_shares=False))


def batch_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The sighting log of all landed polls, from a ledger that gets both tables in one version."""
    t = Tables(spark, root)
    store = VersionedStore(spark, fresh_folder(spark, "ledger"))
    ledger.record_polls(store, t.ad_pages, t.polls)
    return store.read("sighting_log")


def poll_churn(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return polls.poll_churn(t.ad_pages, t.ads)


def apply_landed_polls(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = merge.open_archive(spark, root, fresh_folder(spark, "archive"))
    return merge.apply_landed_polls(spark, t.ad_pages, t.polls, store).ads


# Rates, labels, exports and report refreshes

def read_rates(spark: SparkSession, root: str) -> DataFrame:
    return rate_sources.read_rates(Tables(spark, root).rate_fetches).drop("end_at")


def load_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _published(spark, "exchange_rates", rate_plans.load_exchange_rates(t.rate_fetches, t.exchange_rates))


def rate_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rate_ops.rate_revisions(t.exchange_rates, rate_sources.read_rates(t.rate_fetches))


def load_affiliation_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The labels after the latest upload; they and any rejected rows are published together."""
    t = Tables(spark, root)
    store = VersionedStore(spark, fresh_folder(spark, "labels"))
    load = label_plans.load_affiliation_sheet(spark, t.affiliation_sheets, t.affiliations, _now())
    upload = t.affiliation_sheets.agg(F.max("upload_no")).scalar()
    store.publish(snapshots={"funding_entity_affiliations": load.labels},
                  appends={"rejected_labels": load.rejected.withColumn("upload_no", upload)})
    return store.read("funding_entity_affiliations")


def export_funder_worksheet(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return export.export_funder_worksheet(spark, t.ads, t.affiliations, fresh_folder(spark, "worksheet"))


def export_ads_delta(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    last_batch = 20
    folder = fresh_folder(spark, "ads-export")
    delta, published = export.export_ads_delta(spark, t.ads, t.ads.filter(t.ads.batch_id <= last_batch), last_batch, f"{folder}/parts")
    mark = delta.agg(F.max("batch_id")).first()[0] or last_batch
    VersionedStore(spark, f"{folder}/published").publish(snapshots={"published_ads": published}, meta={"published_mark": mark})
    return delta


def pending_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return publish.pending_rows(t.ads, t.ad_keywords, t.ad_regions, t.ad_demographics, 20)


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = VersionedStore(spark, fresh_folder(spark, "marts"))
    return marts.build_marts(spark, t.ads, t.affiliations, t.exchange_rates, store, _now(), DEFAULTS.as_of)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.daily_refresh(spark, root, fresh_folder(spark, "daily-refresh"), _now(), DEFAULTS.as_of)


def stream_poll_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    state = fresh_folder(spark, "poll-stream")
    # A glob, so that a single landed file can be a stream source too.
    pages_glob = f"{root.rstrip('/')}/ad_pages.parque[t]"
    store = ingest.stream_poll_ingest(spark, pages_glob, root, state,
                                      f"{state}/_checkpoint", t.polls, t.walk_closings)
    return merge.Archive.read(store).ads


def suggest_funder_affiliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return suggest.suggest_funder_affiliation(t.ads, t.affiliations, transcripts=t.ad_transcripts)


def label_suggestion_accuracy(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return suggest.label_suggestion_accuracy(t.ads, t.affiliations, t.ad_transcripts)


def ad_topics_and_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return topics.ad_topics_and_sentiment(t.ads, t.ad_transcripts)


def funder_name_variants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return funders.funder_name_variants(t.ads, t.affiliations)


def party_daily_share(spark: SparkSession, root: str) -> DataFrame:
    return rollups.party_daily_share(_daily(Tables(spark, root)))


def with_known_affiliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aff_ops.with_known_affiliation(t.ads, t.affiliations)


def spend_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.spend_coverage(t.ads, t.exchange_rates, DEFAULTS.as_of)


def party_key_words(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return words.party_key_words(t.ads, t.ad_transcripts, t.affiliations)


def late_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late.late_pages(t.ad_pages, t.page_landings, t.walk_closings)


def repair_late_polls(spark: SparkSession, root: str) -> DataFrame:
    """The ads that merging each poll again with its late pages added, removed or changed."""
    t = Tables(spark, root)
    return repair.repair_late_polls(spark, t.ad_pages, t.page_landings, t.walk_closings, t.polls, root,
                                    fresh_folder(spark, "repairs")).read("poll_repairs")


def publish_each_poll(spark: SparkSession, root: str) -> DataFrame:
    """The log of publications: the stored ads, then what each landed poll changed."""
    t = Tables(spark, root)
    return publishing.publish_each_poll(spark, t.ad_pages, t.polls, root, fresh_folder(spark, "publications")).read("publications")


def catch_up_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.catch_up_refresh(spark, root, fresh_folder(spark, "catch-up"))


def ad_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each ad: the stored one, then one for each landed poll that wrote it."""
    t = Tables(spark, root)
    store = merge.open_archive(spark, root, fresh_folder(spark, "history"))
    merge.keep_history(store)
    merge.apply_landed_polls(spark, t.ad_pages, t.polls, store)
    return polls.version_history(store.read("ad_versions"))


def report_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The declared columns of the report tables, with the NULLs that each has in the tables just built."""
    t = Tables(spark, root)
    store = VersionedStore(spark, fresh_folder(spark, "marts"))
    marts.build_marts(spark, t.ads, t.affiliations, t.exchange_rates, store, _now(), DEFAULTS.as_of)
    return checks.declared_columns({name: store.read(name) for name in REPORT_TABLES}, REPORT_TABLES)


def party_platform_spend(spark: SparkSession, root: str, platforms: list[str] | None = None) -> DataFrame:
    """Spend and impressions by party and platform, over the ads after all landed polls."""
    t = Tables(spark, root)
    store = merge.open_archive(spark, root, fresh_folder(spark, "archive"))
    ads = merge.apply_landed_polls(spark, t.ad_pages, t.polls, store).ads
    fact = daily.ads_daily(ads, t.affiliations, t.exchange_rates, DEFAULTS.as_of, _now())
    return rollups.party_platform_spend(fact, store.read("ad_platforms"), platforms)


def audience_targeting(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audiences.audience_targeting(_daily(t), t.ad_demographics)


def funder_networks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return networks.funder_networks(t.ads, t.affiliations)


def rising_words(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return words.rising_words(_daily(t), t.ads, t.ad_transcripts)


def spend_between_polls(spark: SparkSession, root: str) -> DataFrame:
    """What each landed poll added to the parties' lifetime spend; all polls are compared in one pass."""
    t = Tables(spark, root)
    stored = t.ads.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    sightings = checkpointed(polls.poll_sightings(t.ad_pages.filter(F.col("batch_id") > stored)))
    compared = polls.compared_sightings(sightings, t.ads, t.ad_regions, t.ad_demographics)
    return polls.spend_between_polls(compared, t.affiliations)


def party_spend_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Party spend per day as reported after each landed poll, beside the report before."""
    t = Tables(spark, root)
    return revisions.party_spend_revisions(spark, t.ad_pages, t.polls, t.affiliations, t.exchange_rates, root,
                                           fresh_folder(spark, "revisions"))


def new_large_funders(spark: SparkSession, root: str) -> DataFrame:
    """Funders that passed the spend threshold with a landed poll, from the stream of pages."""
    t = Tables(spark, root)
    state = fresh_folder(spark, "large-funders")
    sink = watch.LargeFunderWatch(spark, root, state, t.polls, t.walk_closings, t.affiliations)
    return watch.new_large_funders(sink, f"{root.rstrip('/')}/ad_pages.parque[t]", f"{state}/_checkpoint")
