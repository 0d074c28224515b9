"""Ten-row previews of converted daily values, ordered by their full key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.daily import rates_by_day, with_delivery
from adtally.operators.delivery import calendar_bounds, explode_days
from adtally.operators.sizing import broadcast_if_small
from adtally.settings import DEFAULTS

PREVIEW_COLUMNS = [
    "ad_id", "day", "days_running", "delivery_start", "delivery_end", "currency", "gbp_value",
    "spend_lower", "impressions_lower", "spend_per_day", "impressions_per_day",
]


def _candidates(ads: DataFrame, rates: DataFrame, as_of: dt.date, started_after: dt.date,
                scope_filter=None) -> DataFrame:
    first, last = calendar_bounds(ads)
    scope = ads if scope_filter is None else ads.filter(scope_filter)
    scope = with_delivery(scope, as_of).filter(F.col("delivery_start") > F.lit(started_after))
    days = explode_days(scope.withColumnRenamed("id", "ad_id"), first, last)
    keyed = broadcast_if_small(rates_by_day(rates).withColumnRenamed("rate_date", "day"),
                               DEFAULTS.rate_broadcast_max_rows)
    return days.join(keyed, ["currency", "day"], "inner").withColumn(
        "spend_per_day", F.col("spend_lower") / F.col("gbp_value") / F.col("days_running")
    ).withColumn("impressions_per_day", F.col("impressions_lower") / F.col("days_running"))


def preview_daily(ads: DataFrame, rates: DataFrame, as_of: dt.date = DEFAULTS.as_of,
                  n: int = 10) -> DataFrame:
    """First ``n`` converted ad-days by (ad, day) for ads starting after 2019-11-01."""
    cands = _candidates(ads, rates, as_of, dt.date(2019, 11, 1))
    return cands.select(*PREVIEW_COLUMNS).orderBy("ad_id", "day").limit(n)


def _affiliated(ads: DataFrame, rates: DataFrame, aff: DataFrame, as_of: dt.date,
                currency: str | None = None) -> DataFrame:
    named = F.col("funding_entity").isNotNull() & (F.col("spend_lower") > 0)
    if currency is not None:
        named = named & (F.col("currency") == currency)
    labels = aff.filter(F.col("funding_entity").isNotNull()).select(
        "funding_entity", "affiliation_party", "affiliation_brexit")
    return _candidates(ads, rates, as_of, dt.date(2019, 6, 1), named).join(labels, "funding_entity", "left")


def preview_affiliated(ads: DataFrame, rates: DataFrame, aff: DataFrame,
                       as_of: dt.date = DEFAULTS.as_of, n: int = 10) -> DataFrame:
    """First ``n`` labelled ad-days of named funders with positive lower spend."""
    cols = [*PREVIEW_COLUMNS, "funding_entity", "affiliation_party", "affiliation_brexit"]
    return (
        _affiliated(ads, rates, aff, as_of).select(*cols)
        .orderBy(*[F.asc_nulls_first(c) for c in ["ad_id", "day", "affiliation_party", "affiliation_brexit"]])
        .limit(n)
    )


def preview_demographic(ads: DataFrame, rates: DataFrame, aff: DataFrame, demographics: DataFrame,
                        as_of: dt.date = DEFAULTS.as_of, n: int = 10) -> DataFrame:
    """First ``n`` GBP ad-days split by the ad's age and gender shares."""
    shares = demographics.select("ad_id", "age", "gender", "percentage")
    joined = _affiliated(ads, rates, aff, as_of, "GBP").join(shares, "ad_id", "inner")
    order = ["ad_id", "day", "affiliation_party", "affiliation_brexit", "age", "gender", "percentage"]
    return (
        joined.withColumn("spend_per_day", F.col("spend_per_day") * F.col("percentage"))
        .withColumn("impressions_per_day", F.col("impressions_per_day") * F.col("percentage"))
        .orderBy(*[F.asc_nulls_first(c) for c in order])
        .select(*PREVIEW_COLUMNS, "funding_entity", "affiliation_party", "affiliation_brexit", "age", "gender")
        .limit(n)
    )
