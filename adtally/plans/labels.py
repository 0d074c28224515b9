"""Replace the funder label dimension from the latest uploaded sheet, all or nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adtally import functions as AF
from adtally.operators.affiliations import check_domains
from adtally.session import fresh_folder
from adtally.sources.sheets import latest_upload, parse_sheet_files


@dataclass
class LabelLoad:
    """Outcome of a label upload: the dimension to use and the rows that blocked it."""

    accepted: bool
    labels: DataFrame
    rejected: DataFrame


def load_affiliation_sheet(spark: SparkSession, sheets: DataFrame, stored: DataFrame,
                           loaded_at: dt.datetime, landing: str | None = None) -> LabelLoad:
    """Parse the latest upload and validate every party and stance before anything is written.

    Any label outside the allowed lists rejects the whole upload; the stored
    dimension is then kept as it is, as it is when there is no upload at all. Accepted rows keep repeats and are
    stamped with ``loaded_at``.
    """
    files = latest_upload(sheets)
    if files.limit(1).count() == 0:
        # Nothing was uploaded: keep the stored dimension.
        kept = stored.select("funding_entity", "affiliation_party", "affiliation_brexit", "date_added")
        return LabelLoad(False, kept, kept.limit(0).drop("date_added"))
    landing = landing or fresh_folder(spark, "label-sheets")
    rows = parse_sheet_files(spark, files, landing).cache()
    rejected = check_domains(rows)
    accepted = rejected.limit(1).count() == 0
    if accepted:
        labels = rows.withColumn("date_added", AF.wall_time(loaded_at))
    else:
        labels = stored.select("funding_entity", "affiliation_party", "affiliation_brexit", "date_added")
    return LabelLoad(accepted, labels, rejected)
