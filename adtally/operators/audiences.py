"""How alike the audiences of a funder's ads are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.rollups import current_shares
from adtally.operators.sizing import broadcast_if_small
from adtally.settings import DEFAULTS


def audience_targeting(daily: DataFrame, demographics: DataFrame,
                       max_broadcast: int = DEFAULTS.funder_broadcast_max_rows) -> DataFrame:
    """Per funder, how far the age and gender mix of each ad overlaps with that of all its ads.

    Ads weigh as much as their impressions. ``overlap`` is 1 if all ads reach the same mix and
    less the more they differ. Ads without impressions or shares are left out.
    """
    ads = daily.groupBy("ad_id", "funding_entity", "affiliation_party").agg(
        F.sum("impressions_mid").alias("weight")).filter("weight != 0")
    pairs = current_shares(demographics).groupBy("ad_id", "age", "gender").agg(F.sum("percentage").alias("share"))
    mixes = pairs.groupBy("ad_id").agg(
        F.sum("share").alias("whole"), F.collect_list(F.struct("age", "gender", "share")).alias("mix")).filter("whole != 0")
    reached = ads.join(mixes, "ad_id")
    funders = reached.groupBy(F.col("funding_entity").alias("funder")).agg(
        F.max("affiliation_party").alias("affiliation_party"), F.count(F.lit(1)).alias("ads"),
        F.sum("weight").alias("impressions_mid"))
    people = reached.select("funding_entity", "weight", "whole", F.inline("mix")).select(
        "funding_entity", "age", "gender", "weight",
        (F.col("weight") * F.coalesce("share", F.lit(0.0)) / F.col("whole")).alias("people"))
    same = lambda *names: [F.col(a).eqNullSafe(F.col(b)) for a, b in names]
    # One row per funder, age and gender; the funder's own mix, as a share of its weight.
    overall = (
        people.groupBy(F.col("funding_entity").alias("of"), F.col("age").alias("of_age"), F.col("gender").alias("of_gender"))
        .agg(F.sum("people").alias("all_people"))
        .join(funders.select("funder", "impressions_mid"), same(("of", "funder")))
        .select("of", "of_age", "of_gender", (F.col("all_people") / F.col("impressions_mid")).alias("of_share"))
    )
    common = (
        people.join(broadcast_if_small(overall, max_broadcast),
                    same(("funding_entity", "of"), ("age", "of_age"), ("gender", "of_gender")))
        .groupBy("funding_entity").agg(F.sum(F.least("people", F.col("weight") * F.col("of_share"))).alias("common"))
    )
    return funders.join(common, same(("funder", "funding_entity"))).select(
        "funding_entity", "affiliation_party", "ads", "impressions_mid",
        (F.col("common") / F.col("impressions_mid")).alias("overlap"))
