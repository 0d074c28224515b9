"""How each poll restates the party spend already reported for past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.daily import ads_daily
from adtally.operators.rollups import party_cumulative_spend
from adtally.plans.merge import Archive, apply_poll, open_archive, pending_polls
from adtally.sources.store import VersionedStore


def compare_reports(reports: DataFrame, polls: list[int]) -> DataFrame:
    """Each report's figures beside those of the report before it, where either has the party and day.

    ``polls`` are the polls of the reports in order, the first one without a predecessor.
    """
    following = reports.sparkSession.createDataFrame(list(zip(polls, polls[1:])), "batch_id long, next long")
    none, keys = F.lit(None).cast("double"), ["affiliation_party", "delivery_day"]
    both = reports.select("batch_id", *keys, F.col("daily_mid").alias("now"), none.alias("before")).union(
        reports.join(F.broadcast(following), "batch_id").select("next", *keys, none, "daily_mid"))
    # A report has one figure a party and day, so each maximum is over one value at most.
    return both.groupBy("batch_id", "affiliation_party", "delivery_day").agg(
        F.max("now").alias("spend_gbp_mid"), F.max("before").alias("previous_mid"))


def party_spend_revisions(spark: SparkSession, pages: DataFrame, polls: DataFrame, aff: DataFrame, rates: DataFrame,
                          source_root: str, store_root: str) -> DataFrame:
    """Party spend per day as reported after each landed poll, beside the report before.

    The first report is of the stored ads. Reports are kept with the poll they belong to, so a run
    that stopped goes on with the next one.
    """
    archive = open_archive(spark, source_root, f"{store_root}/archive")
    kept = VersionedStore(spark, f"{store_root}/reports")

    def report() -> None:
        state, done = Archive.read(archive), kept.manifest()["meta"].get("reported", [])
        if state.applied_poll in done:
            return
        fetched = pages.filter(F.col("batch_id") == state.applied_poll).agg(F.max("fetched_at"))
        as_of = (fetched if done else state.ads.agg(F.max("capture_date_time"))).first()[0]
        if as_of is None:  # no ads yet
            rows = kept.read("party_spend_reports").limit(0)
        else:
            rows = party_cumulative_spend(ads_daily(state.ads, aff, rates, as_of.date(), as_of)).select(
                F.lit(state.applied_poll).cast("long").alias("batch_id"), "affiliation_party", "delivery_day", "daily_mid")
        kept.publish(appends={"party_spend_reports": rows}, meta={"reported": [*done, state.applied_poll]})

    report()
    for poll in pending_polls(pages, Archive.read(archive).applied_poll):
        apply_poll(archive, pages, polls, poll)
        report()
    return compare_reports(kept.read("party_spend_reports"), kept.manifest()["meta"]["reported"])
