"""Exports: the funder labelling worksheet and the published ads delta."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.operators.funders import funder_worksheet
from adtally.operators.publish import supersede_ads
from adtally.schemas import ADS, ADS_COLUMNS
from adtally.sources.csv import load_csv, write_csv_parts, write_single_csv

WORKSHEET = T.StructType([
    T.StructField("spend", T.LongType()), T.StructField("funding_entity", T.StringType()),
    T.StructField("affiliation_party", T.StringType()), T.StructField("affiliation_brexit", T.StringType()),
])


def export_funder_worksheet(spark: SparkSession, ads: DataFrame, aff: DataFrame, path: str) -> DataFrame:
    """Write the worksheet as one CSV file with a header, smallest spend first; returns it read back."""
    write_single_csv(funder_worksheet(ads, aff), path, ["spend", "funding_entity"])
    return load_csv(spark, path, WORKSHEET)


def export_ads_delta(spark: SparkSession, ads: DataFrame, published: DataFrame, last_batch: int,
                     path: str, max_rows: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Publish ads written after ``last_batch`` as CSV parts and supersede older published copies.

    Returns the delta read back from the parts (with the fixed schema) and
    the new published table. An empty delta still writes an empty export.
    """
    delta = ads.filter(F.col("batch_id") > F.lit(last_batch)).select(*ADS_COLUMNS)
    write_csv_parts(delta, path, max_rows)
    loaded = load_csv(spark, path, ADS)
    return loaded, supersede_ads(published, loaded)
