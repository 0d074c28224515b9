"""Landed response pages of the ad archive, turned into sightings.

A page is one JSON response of a poll's walk through one search term. Pages
can land twice; only the first landing of a (poll, term, page number)
counts. A sighting is one ad object on a counted page, and its arrival order
within a poll is (term order, page number, position on the page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally import functions as AF
from adtally.operators.sizing import broadcast_if_small
from adtally.schemas import AD_PAGES, PAGE_BODY

PAGE_COLUMNS = ["landing_id", "batch_id", "term", "term_no", "page_no", "fetched_at"]
ORDER_COLUMNS = ["term_no", "page_no", "position"]
#: Up to so many landing ids go to every executor (under 100 MB).
BROADCAST_LANDINGS = 2_000_000


def counted_pages(pages: DataFrame) -> DataFrame:
    """The first landing (smallest ``landing_id``) of each (poll, term, page number).

    Later landings are found from the narrow columns alone and left out by their
    ``landing_id``, so page bodies aren't shuffled while such landings are few.
    """
    key = ["batch_id", "term", "page_no"]
    repeated = pages.groupBy(*key).agg(F.min("landing_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = pages.select(*key, "landing_id").join(repeated, key).where("landing_id > first").select("landing_id")
    return (pages.join(broadcast_if_small(later, BROADCAST_LANDINGS), "landing_id", "left_anti")
            .select(*(f.name for f in AD_PAGES.fields)))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Counted pages with the body parsed by the fixed page schema into ``page``."""
    return counted_pages(pages).withColumn("page", F.from_json("body", PAGE_BODY)).drop("body")


def raw_sightings(pages: DataFrame) -> DataFrame:
    """One row per ad object of every counted page: page columns, ``position`` and ``ad``.

    Error pages and pages without data give no rows.
    """
    return parsed_pages(pages).select(
        *PAGE_COLUMNS, F.posexplode("page.data").alias("position", "ad"))


def read_ad_pages(pages: DataFrame) -> DataFrame:
    """One row per sighting, with its page, position and snapshot URL as landed."""
    return raw_sightings(pages).select(
        "landing_id", "batch_id", "term", "term_no", "page_no", "position", "fetched_at",
        F.col("ad.ad_snapshot_url").alias("ad_snapshot_url"),
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Per poll and term: pages, ads, any error message and whether the walk completed.

    A walk is complete when it has no error page and its last counted page
    has data and no link to a next page.
    """
    p = parsed_pages(pages).select(
        "batch_id", "term", "term_no", "page_no",
        F.col("page.error").isNotNull().alias("is_error"),
        F.col("page.error.message").alias("message"),
        F.coalesce(F.size("page.data"), F.lit(0)).alias("n_ads"),
        (F.col("page.data").isNotNull() & F.col("page.paging.next").isNull()).alias("ends_walk"),
    )
    return p.groupBy("batch_id", "term").agg(
        F.min("term_no").alias("term_no"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("n_ads").cast("long").alias("ads"),
        F.max(F.when(F.col("is_error"), F.col("message"))).alias("error_message"),
        (~F.bool_or("is_error") & F.max_by("ends_walk", "page_no")).alias("complete"),
    )


def _times(ad: str):
    return {
        "creation_time": AF.wall_clock(F.col(f"{ad}.ad_creation_time")),
        "delivery_start_time": AF.wall_clock(F.col(f"{ad}.ad_delivery_start_time")),
        "delivery_stop_time": AF.wall_clock(F.col(f"{ad}.ad_delivery_stop_time")),
    }


def with_ad_id(sightings: DataFrame) -> DataFrame:
    """Raw sightings with ``id`` parsed from the snapshot URL (NULL when it has none)."""
    return sightings.withColumn("id", AF.ad_id(F.col("ad.ad_snapshot_url")))


FLAT_COLUMNS = [
    "landing_id", "batch_id", "term", "term_no", "page_no", "position", "fetched_at", "id",
    "creation_time", "creative_body", "creative_link_caption", "creative_link_description",
    "creative_link_title", "delivery_start_time", "delivery_stop_time", "currency", "snapshot_url",
    "page_id", "page_name", "funding_entity", "spend_lower", "spend_upper",
    "impressions_lower", "impressions_upper",
]


def flatten_sightings(raw: DataFrame, keep_shares: bool = False) -> DataFrame:
    """Typed ad rows from sightings with an id; optionally keeps the share lists.

    Creative fields lose their ``ad_`` prefix, times are wall-clock with the
    offset cut off, bounds are integers, and the URL is canonical.
    """
    t = _times("ad")
    flat = with_ad_id(raw).filter(F.col("id").isNotNull()).select(
        *PAGE_COLUMNS, "position", "id",
        t["creation_time"].alias("creation_time"),
        F.col("ad.ad_creative_body").alias("creative_body"),
        F.col("ad.ad_creative_link_caption").alias("creative_link_caption"),
        F.col("ad.ad_creative_link_description").alias("creative_link_description"),
        F.col("ad.ad_creative_link_title").alias("creative_link_title"),
        t["delivery_start_time"].alias("delivery_start_time"),
        t["delivery_stop_time"].alias("delivery_stop_time"),
        F.col("ad.currency").alias("currency"),
        AF.canonical_url(F.col("id")).alias("snapshot_url"),
        F.col("ad.page_id").alias("page_id"),
        F.col("ad.page_name").alias("page_name"),
        F.col("ad.funding_entity").alias("funding_entity"),
        F.col("ad.spend.lower_bound").try_cast("long").alias("spend_lower"),
        F.col("ad.spend.upper_bound").try_cast("long").alias("spend_upper"),
        F.col("ad.impressions.lower_bound").try_cast("long").alias("impressions_lower"),
        F.col("ad.impressions.upper_bound").try_cast("long").alias("impressions_upper"),
        F.col("ad.publisher_platforms").alias("publisher_platforms"),
        F.col("ad.region_distribution").alias("region_distribution"),
        F.col("ad.demographic_distribution").alias("demographic_distribution"),
    )
    if not keep_shares:
        flat = flat.drop("publisher_platforms", "region_distribution", "demographic_distribution")
    return flat


def flatten_ads(pages: DataFrame) -> DataFrame:
    """One typed ad row per sighting whose snapshot URL yields an id."""
    return flatten_sightings(raw_sightings(pages)).select(*FLAT_COLUMNS)


def unparsable_sightings(pages: DataFrame) -> DataFrame:
    """Sightings whose URL yields no id (or is absent): the quarantine list."""
    return with_ad_id(raw_sightings(pages)).filter(F.col("id").isNull()).select(
        "landing_id", "batch_id", "term", "page_no", "position",
        F.col("ad.ad_snapshot_url").alias("ad_snapshot_url"),
    )


def region_shares(pages: DataFrame) -> DataFrame:
    """One row per region entry of every sighting with an id; percentages as fractions."""
    s = with_ad_id(raw_sightings(pages)).filter(F.col("id").isNotNull())
    return s.select("landing_id", "position", F.col("id").alias("ad_id"),
                    F.inline("ad.region_distribution")).select(
        "landing_id", "position", "ad_id", "region",
        F.col("percentage").try_cast("double").alias("percentage"))


def demographic_shares(pages: DataFrame) -> DataFrame:
    """One row per age band and gender entry of every sighting with an id."""
    s = with_ad_id(raw_sightings(pages)).filter(F.col("id").isNotNull())
    return s.select("landing_id", "position", F.col("id").alias("ad_id"),
                    F.inline("ad.demographic_distribution")).select(
        "landing_id", "position", "ad_id", "age", "gender",
        F.col("percentage").try_cast("double").alias("percentage"))
