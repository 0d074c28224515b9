"""Pages that landed after their poll was merged, and what was missed with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally import functions as AF
from adtally.schemas import PAGE_BODY


def merge_times(closings: DataFrame) -> DataFrame:
    """Per poll, when all its page walks had closed and it was merged (``merged_at``)."""
    return closings.groupBy("batch_id").agg(F.max("closed_at").alias("merged_at"))


def timed_pages(pages: DataFrame, landings: DataFrame, closings: DataFrame) -> DataFrame:
    """Pages with ``landed_at``, ``merged_at`` and whether they were ``late``; those without either time are left out."""
    return (
        pages.join(landings.select("landing_id", "landed_at"), "landing_id")
        .join(F.broadcast(merge_times(closings)), "batch_id")  # one row a poll
        .withColumn("late", F.col("landed_at") > F.col("merged_at"))
    )


def late_pages(pages: DataFrame, landings: DataFrame, closings: DataFrame) -> DataFrame:
    """One row per late page: whether a copy had landed in time, its sightings, and its ads that no page in time holds."""
    timed = timed_pages(pages, landings, closings)
    ids = F.transform("page.data", lambda ad: AF.ad_id(ad["ad_snapshot_url"]))
    late = timed.filter("late").withColumn("page", F.from_json("body", PAGE_BODY)).select(
        "landing_id", "batch_id", "term", "page_no", "landed_at", "merged_at",
        F.coalesce(F.size("page.data"), F.lit(0)).cast("long").alias("sightings"),
        F.array_compact(F.array_distinct(F.coalesce(ids, F.array().cast("array<bigint>")))).alias("ids"))
    in_time = timed.filter("NOT late")
    copies = in_time.select("batch_id", "term", "page_no").distinct().withColumn("_copy", F.lit(True))
    # Only ids on late pages are looked for among the pages in time.
    wanted = late.select("landing_id", "batch_id", F.explode("ids").alias("ad_id"))
    known = in_time.join(late.select("batch_id").distinct(), "batch_id", "left_semi").select(
        "batch_id", F.explode(F.transform(F.from_json("body", PAGE_BODY)["data"], lambda ad: AF.ad_id(ad["ad_snapshot_url"]))).alias("ad_id"))
    missed = wanted.join(known, ["batch_id", "ad_id"], "left_anti").groupBy("landing_id").agg(F.count(F.lit(1)).alias("missed_ads"))
    return (
        late.join(copies, ["batch_id", "term", "page_no"], "left").join(missed, "landing_id", "left")
        .select("landing_id", "batch_id", "term", "page_no", "landed_at", "merged_at",
                F.coalesce("_copy", F.lit(False)).alias("repeated"), "sightings",
                F.coalesce("missed_ads", F.lit(0)).cast("long").alias("missed_ads"))
    )
