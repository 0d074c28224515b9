"""Funder label dimension: collapse, de-duplicate, validate and attach labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.settings import PARTIES, STANCES

LABELS = ["funding_entity", "affiliation_party", "affiliation_brexit"]


def collapse_affiliations(aff: DataFrame) -> DataFrame:
    """One row per funder: the greatest party and the greatest stance, taken independently.

    The pair may come from different label rows; NULL funders form one group.
    """
    return aff.groupBy("funding_entity").agg(
        F.max("affiliation_party").alias("affiliation_party"),
        F.max("affiliation_brexit").alias("affiliation_brexit"),
    )


def distinct_affiliations(aff: DataFrame) -> DataFrame:
    """Distinct (funder, party, stance) triples; conflicting labels stay separate rows."""
    return aff.select(*LABELS).distinct()


def named_affiliations(aff: DataFrame) -> DataFrame:
    """Label rows with a funder, ready to publish, without the load stamp."""
    return aff.filter(F.col("funding_entity").isNotNull()).select(*LABELS)


def domain_violation(party: str = "affiliation_party", stance: str = "affiliation_brexit"):
    """True where a non-NULL party or stance lies outside the allowed lists (case-sensitive)."""
    bad_party = F.col(party).isNotNull() & ~F.col(party).isin(*PARTIES)
    bad_stance = F.col(stance).isNotNull() & ~F.col(stance).isin(*STANCES)
    return bad_party, bad_stance


def check_domains(aff: DataFrame) -> DataFrame:
    """Label rows whose party or stance is outside the allowed lists; NULL passes."""
    bad_party, bad_stance = domain_violation()
    return aff.filter(bad_party | bad_stance).select(*LABELS)


def with_affiliation(ads: DataFrame, aff: DataFrame) -> DataFrame:
    """Each ad with every raw label row of its funder; unlabelled ads keep NULL labels."""
    labels = aff.filter(F.col("funding_entity").isNotNull()).select(*LABELS)
    return ads.join(labels, "funding_entity", "left").select("id", *LABELS)


def with_known_affiliation(ads: DataFrame, aff: DataFrame) -> DataFrame:
    """Left join to label rows that carry a party or a stance; removes no ad."""
    labels = aff.filter(
        F.col("funding_entity").isNotNull()
        & (F.col("affiliation_party").isNotNull() | F.col("affiliation_brexit").isNotNull())
    ).select(*LABELS)
    return ads.join(labels, "funding_entity", "left").select("id", *LABELS)
