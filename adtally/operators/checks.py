"""Integrity checks on the staged tables, and the duplicate-id gate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.operators.affiliations import domain_violation


class DuplicateIdsError(RuntimeError):
    """Raised when the ads table holds an id more than once; a refresh must not go on."""

    def __init__(self, count: int, duplicates: DataFrame):
        super().__init__(f"ads has {count} repeated ids; the error's ``duplicates`` lists them all")
        self.count = count
        self.duplicates = duplicates


def id_multiplicity(ads: DataFrame) -> DataFrame:
    """Histogram of rows per id: ``num`` rows per id occurs for ``ads`` ids."""
    return (
        ads.groupBy("id").agg(F.count(F.lit(1)).alias("num"))
        .groupBy("num").agg(F.count(F.lit(1)).alias("ads"))
    )


def duplicate_ids(ads: DataFrame) -> DataFrame:
    """Ids on more than one row, with their row count."""
    return (
        ads.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def assert_unique_ids(ads: DataFrame) -> None:
    """Fail when any id occurs twice; the error holds their number and a frame of all of them."""
    repeated = duplicate_ids(ads)
    if count := repeated.count():
        raise DuplicateIdsError(count, repeated)


REQUIRED = {
    "ads": ["id", "capture_date_time"],
    "ad_keywords": ["ad_id", "keyword"],
    "ad_regions": ["ad_id", "region", "percentage"],
    "ad_demographics": ["ad_id", "age", "gender", "percentage"],
    "exchange_rates": ["currency", "rate_date", "gbp_value"],
}


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of each table's required columns, one row per column (zeros included).

    One pass per table: all its columns are counted in a single aggregate.
    """
    parts = []
    for name, columns in REQUIRED.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("nulls")) for c in columns
        ])).alias("r")).select("r.*")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)


def _orphans(name: str, shares: DataFrame, ads: DataFrame) -> DataFrame:
    ids = ads.select(F.col("id").alias("ad_id"))
    return (
        shares.filter(F.col("ad_id").isNotNull())
        .groupBy("ad_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(ids, "ad_id", "left_anti")
        .select(F.lit(name).alias("table_name"), "ad_id", "rows")
    )


def check_references(ads: DataFrame, regions: DataFrame, demographics: DataFrame) -> DataFrame:
    """Share rows pointing at ads the archive does not hold; keyword rows are exempt on purpose."""
    return _orphans("ad_regions", regions, ads).unionByName(
        _orphans("ad_demographics", demographics, ads))


def validate_staging(ads: DataFrame, regions: DataFrame, demographics: DataFrame,
                     aff: DataFrame) -> DataFrame:
    """Every integrity violation of the staged tables, one row each.

    Checks: repeated ad ids, missing required fields, share rows of unknown
    ads and labels outside the allowed lists.
    """
    dup = duplicate_ids(ads).select(
        F.lit("duplicate_id").alias("check"), F.lit("ads").alias("table_name"),
        F.col("id").alias("ref_id"), F.col("copies").cast("string").alias("detail"))

    def missing(name: str, df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
        return df.select(
            F.col(id_col).alias("ref_id"),
            F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])).alias("detail"),
        ).filter(F.col("detail").isNotNull()).select(
            F.lit("missing_required").alias("check"), F.lit(name).alias("table_name"), "ref_id", "detail")

    miss = reduce(DataFrame.unionByName, [
        missing("ads", ads, "id", ["id", "capture_date_time"]),
        missing("ad_regions", regions, "ad_id", ["ad_id", "region", "percentage"]),
        missing("ad_demographics", demographics, "ad_id", ["ad_id", "age", "gender", "percentage"]),
    ])
    orphans = check_references(ads, regions, demographics).select(
        F.lit("orphan_share").alias("check"), "table_name", F.col("ad_id").alias("ref_id"),
        F.lit(None).cast("string").alias("detail"))
    bad_party, bad_stance = domain_violation()
    labels = aff.select(
        F.explode(F.array(
            F.when(bad_party, F.struct(F.lit("bad_party").alias("check"), F.col("affiliation_party").alias("detail"))),
            F.when(bad_stance, F.struct(F.lit("bad_stance").alias("check"), F.col("affiliation_brexit").alias("detail"))),
        )).alias("v")
    ).filter(F.col("v").isNotNull()).select(
        "v.check", F.lit("funding_entity_affiliations").alias("table_name"),
        F.lit(None).cast("long").alias("ref_id"), "v.detail")
    return reduce(DataFrame.unionByName, [dup, miss, orphans, labels])


def high_water_marks(polls: DataFrame, ads: DataFrame) -> DataFrame:
    """Latest poll (0 when none), latest stored batch, earliest start and latest stop dates."""
    latest_poll = polls.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("v")).scalar()
    return ads.agg(
        F.max("batch_id").alias("latest_ads_batch"),
        F.min(F.to_date("delivery_start_time")).alias("earliest_start"),
        F.max(F.to_date("delivery_stop_time")).alias("latest_stop"),
    ).select(latest_poll.alias("latest_poll"), "latest_ads_batch", "earliest_start", "latest_stop")


def declared_columns(tables: dict[str, DataFrame], declared: dict[str, T.StructType]) -> DataFrame:
    """One row per column of the declared tables: its type, whether it is required, and its NULLs (one pass a table)."""
    parts = []
    for name, schema in declared.items():
        column = lambda f: F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                                    F.lit(f.dataType.simpleString()).alias("column_type"), F.lit(not f.nullable).alias("required"),
                                    F.count_if(F.col(f.name).isNull()).alias("nulls"))
        parts.append(tables[name].agg(F.array(*map(column, schema)).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)
