"""Merging polls again after pages of theirs landed late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import functions as AF
from adtally.operators.late import timed_pages
from adtally.operators.sizing import broadcast_if_small
from adtally.plans.merge import BROADCAST_ADS, Archive, apply_polls, merge_again, open_archive, pending_polls
from adtally.schemas import AD_PAGES, ADS_COLUMNS
from adtally.session import checkpointed
from adtally.sources.pages import BROADCAST_LANDINGS
from adtally.sources.store import VersionedStore


def differing_ads(before: DataFrame, after: DataFrame, poll: int) -> DataFrame:
    """One row per ad that only one of two states has, or whose row differs, with the columns that do.

    The states are compared by a hash of each row, and only rows that differ are compared in full.
    """
    hashed = lambda ads, name: ads.select("id", AF.digest(ADS_COLUMNS).alias(name))
    other = hashed(before, "a").join(hashed(after, "b"), "id", "full").filter(~F.col("a").eqNullSafe(F.col("b"))).select("id")
    other = broadcast_if_small(checkpointed(other), BROADCAST_ADS)
    pack = lambda ads, name: ads.join(other, "id", "left_semi").select("id", F.struct(*ADS_COLUMNS).alias(name))
    both = pack(before, "a").join(pack(after, "b"), "id", "full").filter(~F.col("a").eqNullSafe(F.col("b")))
    effect = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").otherwise("changed")
    differ = F.array_compact(F.array(*(F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(ADS_COLUMNS))))
    return both.select(F.lit(poll).cast("long").alias("batch_id"), F.col("id").alias("ad_id"), effect.alias("effect"),
                       F.when(effect == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changed"))


def repair_late_polls(spark: SparkSession, pages: DataFrame, landings: DataFrame, closings: DataFrame, polls: DataFrame,
                      source_root: str, store_root: str) -> VersionedStore:
    """Merge every landed poll with all its pages, and store which ads that repaired (``poll_repairs``).

    A poll with late pages is first merged without them, as it was at the time, then taken back and
    merged again. Later polls follow on the repaired state.
    """
    archive = open_archive(spark, source_root, f"{store_root}/archive")
    timed = timed_pages(pages, landings, closings)
    # Page bodies aren't shuffled while few pages are late.
    late = broadcast_if_small(checkpointed(timed.filter("late").select("landing_id")), BROADCAST_LANDINGS)
    late_polls = {r[0] for r in timed.filter("late").select("batch_id").distinct().collect()}
    in_time = pages.join(late, "landing_id", "left_anti").select(*AD_PAGES.names)
    repairs = VersionedStore(spark, f"{store_root}/repairs")
    for poll in pending_polls(pages, Archive.read(archive).applied_poll):
        if poll in late_polls:
            short = Archive.read(archive).ads
            if not in_time.filter(F.col("batch_id") == poll).isEmpty():
                apply_polls(archive, in_time, polls, [poll])
                short = Archive.read(archive).ads
                merge_again(archive, poll)
            apply_polls(archive, pages, polls, [poll])
            repairs.publish(appends={"poll_repairs": differing_ads(short, Archive.read(archive).ads, poll)})
        else:
            apply_polls(archive, pages, polls, [poll])
    return repairs
