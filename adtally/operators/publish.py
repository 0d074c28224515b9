"""Publishing the archive: supersede older copies, find rows not yet published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.sizing import broadcast_if_small
from adtally.schemas import ADS_COLUMNS


def supersede_ads(published: DataFrame, delta: DataFrame, max_broadcast: int = 1_000_000) -> DataFrame:
    """Published ads merged with a delta so each id keeps only its newest row.

    The greatest batch id wins; on a tie the delta row wins. Only the delta is grouped; published
    rows, unique by id, are streamed past its ids, which are broadcast if they are few.
    """
    newest = F.max_by(F.struct(*ADS_COLUMNS), F.coalesce("batch_id", F.lit(-1))).alias("row")
    # The grouped id stays a column of its own, so that the join below needs no second shuffle.
    fresh = delta.groupBy("id").agg(newest).select(*("id" if c == "id" else f"row.{c}" for c in ADS_COLUMNS))
    batches = delta.groupBy("id").agg(F.max(F.coalesce("batch_id", F.lit(-1))).alias("_delta"))
    ids = broadcast_if_small(batches, max_broadcast)
    met = published.select(*ADS_COLUMNS).join(ids, "id", "left")
    newer = F.coalesce(F.col("batch_id") > F.col("_delta"), F.lit(False))
    kept = met.filter(F.col("_delta").isNull() | newer).select(*ADS_COLUMNS)
    outdated = met.filter(F.col("_delta").isNotNull() & newer).select("id")
    return kept.unionByName(fresh.join(outdated, "id", "left_anti"))


def pending_rows(ads: DataFrame, keywords: DataFrame, regions: DataFrame, demographics: DataFrame,
                 last_batch: int = 20) -> DataFrame:
    """Rows of the ad tables written after ``last_batch`` (NULL batch is not pending)."""
    parts = [
        ads.select(F.lit("ads").alias("table_name"), F.col("id").alias("ad_id"), "batch_id"),
        keywords.select(F.lit("ad_keywords").alias("table_name"), "ad_id", "batch_id"),
        regions.select(F.lit("ad_regions").alias("table_name"), "ad_id", "batch_id"),
        demographics.select(F.lit("ad_demographics").alias("table_name"), "ad_id", "batch_id"),
    ]
    return reduce(DataFrame.unionByName, parts).filter(F.col("batch_id") > F.lit(last_batch))
