"""Funder-level aggregates: spend thresholds and the labelling worksheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.affiliations import LABELS, collapse_affiliations
from adtally.settings import DEFAULTS


def funder_spend(ads: DataFrame) -> DataFrame:
    """Summed upper spend and ad count per funder (NULL funder one group), currencies mixed.

    Partial aggregation runs before the shuffle, so a funder holding a large
    share of all ads costs one row per map task, not one row per ad.
    """
    return ads.groupBy("funding_entity").agg(
        F.sum("spend_upper").alias("total_spend_upper"),
        F.count(F.lit(1)).alias("ads"),
    )


def large_funders(ads: DataFrame, min_spend: int = DEFAULTS.large_funder_min_spend) -> DataFrame:
    """Named funders whose summed upper spend is strictly above ``min_spend``."""
    return (
        funder_spend(ads)
        .filter(F.col("funding_entity").isNotNull() & (F.col("total_spend_upper") > min_spend))
        .select("funding_entity", "total_spend_upper")
    )


def newly_large_funders(before: DataFrame, after: DataFrame, known: DataFrame, aff: DataFrame,
                        min_spend: int = DEFAULTS.large_funder_min_spend) -> DataFrame:
    """Funders large in the ads ``after`` a poll that ``known`` doesn't list, with their spend ``before`` it and labels."""
    fresh = (
        funder_spend(after).filter(F.col("funding_entity").isNotNull() & (F.col("total_spend_upper") > min_spend))
        .join(known.select("funding_entity"), "funding_entity", "left_anti")
    )
    earlier = funder_spend(before).select("funding_entity", F.col("total_spend_upper").alias("spend_upper_before"))
    return (
        fresh.join(earlier, "funding_entity", "left").join(collapse_affiliations(aff), "funding_entity", "left")
        .select("funding_entity", "ads", F.col("total_spend_upper").alias("spend_upper"), "spend_upper_before",
                "affiliation_party", "affiliation_brexit")
    )


def funder_dimension(ads: DataFrame, aff: DataFrame,
                     min_spend: int = DEFAULTS.large_funder_min_spend) -> DataFrame:
    """Large funders with their collapsed labels: the dimension the daily fact joins to.

    It has one row per large funder, so it is at most as large as the set of
    funders. Adaptive execution broadcasts it when its measured size allows
    and otherwise falls back to a skew-aware sort-merge join.
    """
    labels = collapse_affiliations(aff).filter(F.col("funding_entity").isNotNull())
    return large_funders(ads, min_spend).select("funding_entity").join(labels, "funding_entity", "left")


def _count_inflated_above(ads: DataFrame, label_rows: DataFrame, min_spend: int,
                          require_label: bool = False) -> DataFrame:
    """Funder groups whose spend, counted once per matching label row, is above ``min_spend``.

    Joining every ad to k label rows and summing equals k times the funder's
    own sum (once when k is 0), so spend is aggregated per funder first (a
    partial aggregation, whatever a funder's share of ads) and only then
    joined to the label counts. The NULL funder matches no label row.
    """
    counts = (
        label_rows.filter(F.col("funding_entity").isNotNull())
        .groupBy("funding_entity").agg(F.count(F.lit(1)).alias("_k"))
    )
    how = "inner" if require_label else "left"
    return (
        funder_spend(ads).join(counts, "funding_entity", how)
        .filter(F.col("total_spend_upper") * F.coalesce(F.col("_k"), F.lit(1)) > min_spend)
        .agg(F.count(F.lit(1)).alias("large_funders"))
    )


def count_large_funders(ads: DataFrame, aff: DataFrame,
                        min_spend: int = DEFAULTS.large_funder_min_spend) -> DataFrame:
    """Number of funder groups above the threshold after a left join to raw label rows.

    A funder with k label rows counts its spend k times; the NULL funder is a group.
    """
    return _count_inflated_above(ads, aff, min_spend)


def count_large_affiliated(ads: DataFrame, aff: DataFrame, strict: bool = False,
                           min_spend: int = DEFAULTS.large_funder_min_spend) -> DataFrame:
    """As count_large_funders, joining only label rows with a party or stance.

    With ``strict`` False the label test sits in the join and removes no
    funder; with ``strict`` True only funders having such a row count.
    """
    known = aff.filter(F.col("affiliation_party").isNotNull() | F.col("affiliation_brexit").isNotNull())
    return _count_inflated_above(ads, known, min_spend, require_label=strict)


def unlabelled_big_spenders(ads: DataFrame, aff: DataFrame,
                            min_spend: int = DEFAULTS.unlabelled_min_spend) -> DataFrame:
    """Named funders above ``min_spend`` with no label row carrying a party or stance."""
    known = aff.filter(
        F.col("funding_entity").isNotNull()
        & (F.col("affiliation_party").isNotNull() | F.col("affiliation_brexit").isNotNull())
    ).select("funding_entity")
    return (
        funder_spend(ads)
        .filter(F.col("funding_entity").isNotNull() & (F.col("total_spend_upper") > min_spend))
        .join(known, "funding_entity", "left_anti")
        .select("funding_entity", "total_spend_upper", "ads")
    )


def funder_worksheet(ads: DataFrame, aff: DataFrame) -> DataFrame:
    """Lifetime upper spend per funder with its current labels, smallest first.

    Labels are collapsed first, so repeated label rows never multiply spend.
    The NULL funder is one row, with NULL labels.
    """
    labels = collapse_affiliations(aff).filter(F.col("funding_entity").isNotNull())
    return (
        funder_spend(ads)
        .join(labels, "funding_entity", "left")
        .select(F.col("total_spend_upper").alias("spend"), *LABELS)
        .orderBy(F.asc_nulls_first("spend"), F.asc_nulls_first("funding_entity"))
    )


# Prefix that some ads put before the funder's name.
PAID_FOR_PREFIX = "paid for by "


def canonical_funder(name) -> "F.Column":
    """A funder name with case, repeated or surrounding spaces and a "Paid for by" prefix removed."""
    squeezed = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.regexp_replace(squeezed, "^" + PAID_FOR_PREFIX, "")


def funder_name_variants(ads: DataFrame, aff: DataFrame) -> DataFrame:
    """Funders written in more than one way, with their ads, spend and label coverage.

    Spellings that normalise to the same name (see ``canonical_funder``)
    form one group. ``labelled_spellings`` counts the spellings that have a
    label row with a party or stance; ``parties`` lists the distinct parties
    found across them, so conflicting labels show up.
    """
    per_spelling = ads.filter(F.col("funding_entity").isNotNull()).groupBy("funding_entity").agg(
        F.count(F.lit(1)).alias("ads"), F.sum("spend_upper").alias("spend"))
    labels = aff.filter(
        F.col("funding_entity").isNotNull()
        & (F.col("affiliation_party").isNotNull() | F.col("affiliation_brexit").isNotNull())
    ).groupBy("funding_entity").agg(F.collect_set("affiliation_party").alias("_parties"))
    return (
        per_spelling.join(labels, "funding_entity", "left")
        .groupBy(canonical_funder(F.col("funding_entity")).alias("canonical_name"))
        .agg(
            F.array_sort(F.collect_list("funding_entity")).alias("spellings"),
            F.sum("ads").alias("ads"),
            F.sum("spend").alias("total_spend_upper"),
            F.count_if(F.col("_parties").isNotNull()).alias("labelled_spellings"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                F.coalesce("_parties", F.array().cast("array<string>")))))).alias("parties"),
        )
        .filter(F.size("spellings") > 1)
    )
