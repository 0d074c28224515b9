"""Fact-to-dimension lookups and scoped reads of the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally import functions as AF
from adtally.operators.daily import daily_fact
from adtally.operators.delivery import ads_delivery, calendar_bounds, explode_days
from adtally.operators.sizing import broadcast_if_small
from adtally.schemas import CREATIVE_COLUMNS
from adtally.settings import DEFAULTS


def with_any_rate(ads: DataFrame, rates: DataFrame) -> DataFrame:
    """Ads joined to every rate row of their currency, whatever its date.

    Rows multiply by the number of rate dates of the currency.
    """
    # One rate row per currency and day: small, so broadcast after a size check
    # (the base currency is a hot key for a shuffle join).
    side = broadcast_if_small(rates, DEFAULTS.rate_broadcast_max_rows)
    return ads.select("id", "currency", "spend_lower").join(side, "currency", "inner").select(
        "id", "currency", "rate_date", "gbp_value",
        (F.col("spend_lower").cast("double") / F.col("gbp_value")).alias("spend_lower_gbp"),
    )


def with_demographics(ads: DataFrame, demographics: DataFrame,
                      as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Delivered ad-days joined to every stored age and gender row of the ad."""
    first, last = calendar_bounds(ads)
    # Shares join ads, not ad-days: far fewer rows are shuffled.
    shared = ads_delivery(ads, as_of).join(demographics.select("ad_id", "age", "gender", "percentage"), "ad_id")
    return explode_days(shared, first, last).select("ad_id", "day", "age", "gender", "percentage")


def with_creative(ads: DataFrame, aff: DataFrame, rates: DataFrame, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Daily fact rows with the ad's creative texts and snapshot URL, which come along from the ad's own row."""
    texts = [*CREATIVE_COLUMNS, "snapshot_url"]
    fact = daily_fact(ads, aff, rates, as_of, carry={c: F.col(c) for c in texts})
    return fact.select("ad_id", "delivery_day", "spend_gbp_mid", *texts)


def captured_since(ads: DataFrame, since: dt.datetime = dt.datetime(2019, 11, 20)) -> DataFrame:
    """Ads written strictly after ``since``: the scope of an incremental refresh."""
    return ads.filter(F.col("capture_date_time") > AF.wall_time(since))


def select_ads(ads: DataFrame, terms: DataFrame, status: str = "ACTIVE",
               max_broadcast_terms: int = 500) -> DataFrame:
    """Ads whose creative body contains a search term, case-insensitively, once per ad and term.

    The term list is configuration and normally small: after a count check
    it is broadcast and each ad is matched against every term inside its own
    task, with no shuffle of ads. Beyond ``max_broadcast_terms`` the match
    becomes an equi-join: for each distinct term length, every substring of
    that length of the body is joined to the terms of that length, which is
    exact and shuffles on the substring.
    """
    if status not in ("ACTIVE", "ALL"):
        raise ValueError(f"status must be ACTIVE or ALL, not {status!r}")
    scope = ads.filter(F.col("creative_body").isNotNull() & (F.col("creative_body") != ""))
    if status == "ACTIVE":
        scope = scope.filter(~F.col("active").eqNullSafe(F.lit(False)))
    bodies = scope.select("id", F.lower("creative_body").alias("_body"))
    distinct_terms = terms.filter(F.col("term").isNotNull()).select("term").distinct()
    keyed = distinct_terms.select("term", F.lower("term").alias("_key"), F.length(F.lower("term")).alias("_len"))
    if keyed.count() <= max_broadcast_terms:
        return (
            bodies.join(F.broadcast(keyed), F.col("_body").contains(F.col("_key")), "inner")
            .select("id", "term")
        )
    lengths = sorted(r[0] for r in keyed.select("_len").distinct().collect() if r[0])
    # Every body contains an empty term, which has no substring to join on.
    parts = [bodies.join(F.broadcast(keyed.filter(F.col("_len") == 0)), F.lit(True), "inner").select("id", "term")]
    for n in lengths:
        windows = F.expr(f"transform(sequence(1, greatest(length(_body) - {n} + 1, 0)), i -> substring(_body, i, {n}))")
        grams = bodies.select("id", F.explode(windows).alias("_key")).filter(F.length("_key") == n)
        parts.append(grams.join(keyed.filter(F.col("_len") == n), "_key", "inner").select("id", "term"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.distinct()
