"""Report rollups over the daily fact: dashboard marts and analyses.

All rollups aggregate with partial (map-side) aggregation before their
shuffle; the anonymous funder and the busiest days are hot keys, and
partial aggregation reduces each to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.daily import MEASURES
from adtally.schemas import CREATIVE_COLUMNS
from adtally.settings import DEFAULTS

#: Ad-days that one task groups by creative, a few hundred bytes each.
TASK_ROWS = 250_000
#: Days of a creative that are dealt to the same task, unless very many ads use it.
SPAN_DAYS = 31
AGG_KEYS = ["delivery_day", "funding_entity", "affiliation_party", "affiliation_brexit"]


def _sums(columns=MEASURES):
    return [F.sum(c).alias(c) for c in columns]


def ads_daily_agg(daily: DataFrame) -> DataFrame:
    """The six measures summed by day, funder, party and stance; NULL keys form groups."""
    return daily.groupBy(*AGG_KEYS).agg(*_sums())


def creative_key(columns=CREATIVE_COLUMNS):
    """A fixed-width key that is equal exactly when the creative texts are equal.

    JSON keeps NULL (field left out) apart from an empty string, and the hash
    keeps long texts out of the shuffle.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def top_ads(daily: DataFrame, ads: DataFrame, min_mid: float = DEFAULTS.creative_min_mid) -> DataFrame:
    """Identical creatives of a funder rolled up per day, kept when the day's mid spend is above ``min_mid``.

    For a daily fact already written: each ad-day is joined to its ad's
    creative hash and snapshot URL. ``top_ads_from_fact`` does the same
    rollup on a fact that carries those columns.

    Ad-days are dealt to tasks of about ``TASK_ROWS`` rows before they are joined and grouped, as both
    sort them in memory. A creative's days of one span stay together: they differ in little but the
    day, so the shuffle compresses them well. The more ads use a creative, the shorter its spans,
    down to one day, so that none of them outgrows a task.
    """
    creatives = ads.select(
        F.col("id").alias("ad_id"), creative_key().alias("creative_key"),
        F.col("snapshot_url"),
    )
    common = creatives.groupBy("creative_key").agg(F.count("*").alias("n")).filter(F.col("n") * SPAN_DAYS > TASK_ROWS)
    spans = common.select("creative_key", F.greatest(F.lit(1), F.floor(F.lit(TASK_ROWS) / F.col("n"))).alias("_days"))
    # At most one row for every TASK_ROWS days that all ads could run in a span.
    creatives = (creatives.join(F.broadcast(spans), "creative_key", "left")
                 .withColumn("_days", F.coalesce("_days", F.lit(SPAN_DAYS))))
    facts = daily.select("ad_id", *AGG_KEYS, "page_id", "page_name", *MEASURES)
    tasks = 1 + daily.count() // TASK_ROWS
    span = F.floor(F.datediff("delivery_day", F.lit("1970-01-01").cast("date")) / F.col("_days"))
    dealt = (facts.repartition(tasks, "ad_id").join(creatives.repartition(tasks, "ad_id"), "ad_id")
             .withColumn("_span", span).repartition(tasks, "creative_key", "_span"))
    return top_ads_from_fact(dealt, ads, min_mid, ["_span"], tasks)


def top_ads_from_fact(facts: DataFrame, ads: DataFrame, min_mid: float = DEFAULTS.creative_min_mid,
                      dealt_by: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """The creative rollup over ad-days that carry ``creative_key`` and ``snapshot_url``.

    The shuffle carries a 64-character hash of the four texts instead of the
    texts, after partial aggregation; the texts of surviving groups are
    fetched afterwards from one representative ad. Page fields are
    independent minimums. ``dealt_by`` names columns that follow from the day and that the
    ad-days are partitioned by, so that grouping needs no second shuffle. ``tasks`` is the number of
    tasks that the texts are fetched in, by default Spark's choice.
    """
    groups = (
        facts
        .groupBy(*AGG_KEYS, "creative_key", *(dealt_by or []))
        .agg(
            *_sums(),
            F.min("snapshot_url").alias("snapshot_url"),
            F.min("page_id").alias("page_id"),
            F.min("page_name").alias("page_name"),
            F.count(F.lit(1)).alias("instances"),
            F.min("ad_id").alias("_rep"),
        )
        .filter(F.col("spend_gbp_mid") > min_mid)
    )
    texts = ads.select(F.col("id").alias("_rep"), *CREATIVE_COLUMNS)
    if tasks is not None:
        groups, texts = groups.repartition(tasks, "_rep"), texts.repartition(tasks, "_rep")
    return groups.join(texts, "_rep", "inner").select(
        *AGG_KEYS, *CREATIVE_COLUMNS, *MEASURES, "snapshot_url", "page_id", "page_name", "instances",
    )


def current_shares(shares: DataFrame) -> DataFrame:
    """An ad's share rows carrying the greatest batch id among that ad's rows.

    One window per ad id (a handful of rows each), so one shuffle and no self-join.
    """
    latest = F.max("batch_id").over(Window.partitionBy("ad_id"))
    return shares.withColumn("_latest", latest).filter(
        F.col("batch_id").eqNullSafe(F.col("_latest"))).drop("_latest")


def _weighted_sum(measure: str):
    return F.sum(F.col(measure) * F.col("percentage")).alias(measure)


def share_lists(shares: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Per ad, its current share rows as one array column ``name`` (one row per ad)."""
    return current_shares(shares).groupBy(F.col("ad_id").alias("id")).agg(
        F.collect_list(F.struct(*fields)).alias(name))


def keyword_lists(keywords: DataFrame, name: str = "_keywords") -> DataFrame:
    """Per ad, its distinct keywords as one array column ``name`` (one row per ad)."""
    return keywords.groupBy(F.col("ad_id").alias("id")).agg(F.collect_set("keyword").alias(name))


def _spread(facts: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Ad-days carrying a share array, spread over its entries and summed by ``keys``."""
    return (
        facts.select(*[k for k in keys if k not in ("region", "age", "gender")],
                     "spend_gbp_mid", "impressions_mid", F.inline(column))
        .groupBy(*keys)
        .agg(_weighted_sum("spend_gbp_mid"), _weighted_sum("impressions_mid"))
    )


def regional_daily_spend_from_fact(facts: DataFrame) -> DataFrame:
    """Regional rollup over ad-days that carry ``_regions`` (the ad's current region shares)."""
    return _spread(facts, "_regions", ["delivery_day", "region", "affiliation_party"])


def demographic_profile_from_fact(facts: DataFrame) -> DataFrame:
    """Demographic rollup over ad-days that carry ``_demographics``."""
    return _spread(facts, "_demographics", ["affiliation_party", "age", "gender"])


def keyword_daily_spend_from_fact(facts: DataFrame) -> DataFrame:
    """Keyword rollup over ad-days that carry ``_keywords`` (the ad's distinct keywords)."""
    return (
        facts.select("ad_id", "delivery_day", "spend_gbp_mid", "impressions_mid",
                     F.explode("_keywords").alias("keyword"))
        .groupBy("delivery_day", "keyword")
        .agg(F.sum("spend_gbp_mid").alias("spend_gbp_mid"),
             F.sum("impressions_mid").alias("impressions_mid"),
             F.count(F.lit(1)).alias("ads"))
    )


def regional_daily_spend(daily: DataFrame, regions: DataFrame) -> DataFrame:
    """Mid spend and impressions by day, region and party over each ad's current region shares."""
    shares = current_shares(regions).select("ad_id", "region", "percentage")
    return (
        daily.select("ad_id", "delivery_day", "affiliation_party", "spend_gbp_mid", "impressions_mid")
        .join(shares, "ad_id", "inner")
        .groupBy("delivery_day", "region", "affiliation_party")
        .agg(_weighted_sum("spend_gbp_mid"), _weighted_sum("impressions_mid"))
    )


def demographic_profile_by_party(daily: DataFrame, demographics: DataFrame) -> DataFrame:
    """Whole-period mid spend and impressions per party, age band and gender."""
    shares = current_shares(demographics).select("ad_id", "age", "gender", "percentage")
    return (
        daily.select("ad_id", "affiliation_party", "spend_gbp_mid", "impressions_mid")
        .join(shares, "ad_id", "inner")
        .groupBy("affiliation_party", "age", "gender")
        .agg(_weighted_sum("spend_gbp_mid"), _weighted_sum("impressions_mid"))
    )


def party_cumulative_spend(daily: DataFrame) -> DataFrame:
    """Each party's daily mid spend and its running total to date.

    The running total is a window over one party's days; there are only a
    handful of parties, but each holds one row per day, so a partition is
    tiny however many ads there are.
    """
    per_day = daily.groupBy("affiliation_party", "delivery_day").agg(
        F.coalesce(F.sum("spend_gbp_mid"), F.lit(0.0)).alias("daily_mid"),
        F.count(F.lit(1)).alias("ads"),
    )
    to_date = (
        Window.partitionBy("affiliation_party").orderBy("delivery_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.select(
        "affiliation_party", "delivery_day", "daily_mid",
        F.sum("daily_mid").over(to_date).alias("cumulative_mid"), "ads",
    )


def keyword_daily_spend(daily: DataFrame, keywords: DataFrame) -> DataFrame:
    """Daily mid spend, impressions and ad count per search term the ads were found under."""
    terms = keywords.select("ad_id", "keyword").distinct()
    return (
        daily.select("ad_id", "delivery_day", "spend_gbp_mid", "impressions_mid")
        .join(terms, "ad_id", "inner")
        .groupBy("delivery_day", "keyword")
        .agg(F.sum("spend_gbp_mid").alias("spend_gbp_mid"),
             F.sum("impressions_mid").alias("impressions_mid"),
             F.count_distinct("ad_id").alias("ads"))
    )


def funder_lifetime_spend(daily: DataFrame) -> DataFrame:
    """Per reported funder: labels, ads, first and last day and summed GBP spend."""
    return daily.groupBy("funding_entity").agg(
        F.max("affiliation_party").alias("affiliation_party"),
        F.max("affiliation_brexit").alias("affiliation_brexit"),
        F.count_distinct("ad_id").alias("ads"),
        F.min("delivery_day").alias("first_day"),
        F.max("delivery_day").alias("last_day"),
        F.sum("spend_gbp_lower").alias("spend_gbp_lower"),
        F.sum("spend_gbp_mid").alias("spend_gbp_mid"),
        F.sum("spend_gbp_upper").alias("spend_gbp_upper"),
    )


def page_daily_spend(daily: DataFrame) -> DataFrame:
    """Daily mid spend, impressions and ad count per advertiser page."""
    return daily.groupBy("delivery_day", "page_id").agg(
        F.min("page_name").alias("page_name"),
        F.sum("spend_gbp_mid").alias("spend_gbp_mid"),
        F.sum("impressions_mid").alias("impressions_mid"),
        F.count(F.lit(1)).alias("ads"),
    )


def daily_running_ads(ads: DataFrame, as_of=DEFAULTS.as_of) -> DataFrame:
    """Ads delivering on each calendar day up to ``as_of``, and how many had no funder.

    Counts come from the linear day expansion of all ads (no routing or
    cutoff); days with no ad still appear, with zero.
    """
    from adtally.operators.daily import with_delivery
    from adtally.operators.delivery import calendar_bounds, day_calendar, explode_days

    first, last = calendar_bounds(ads)
    intervals = with_delivery(ads, as_of).select(
        F.col("id").alias("ad_id"), "delivery_start", "delivery_end",
        F.col("funding_entity").isNull().alias("_anon"))
    counts = (
        explode_days(intervals, first, F.least(last, F.lit(as_of)))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("running_ads"), F.count_if("_anon").alias("anonymous_ads"))
    )
    days = day_calendar(ads).filter(F.col("day") <= F.lit(as_of))
    return days.join(counts, "day", "left").select(
        "day",
        F.coalesce("running_ads", F.lit(0)).cast("long").alias("running_ads"),
        F.coalesce("anonymous_ads", F.lit(0)).cast("long").alias("anonymous_ads"),
    )


def creative_reuse(ads: DataFrame) -> DataFrame:
    """Creatives run by two or more ads, with their funders and summed upper spend.

    Groups on a hash of the four texts, then fetches the texts of the
    surviving groups from one representative ad.
    """
    groups = (
        ads.select("id", "funding_entity", "spend_upper", "delivery_start_time",
                   creative_key().alias("creative_key"))
        .groupBy("creative_key")
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.count_distinct("funding_entity").alias("funders"),
            F.count_if(F.col("funding_entity").isNull()).alias("anonymous_ads"),
            F.sum("spend_upper").alias("total_spend_upper"),
            F.min("delivery_start_time").alias("first_start"),
            F.min("id").alias("_rep"),
        )
        .filter(F.col("ads") >= 2)
    )
    texts = ads.select(F.col("id").alias("_rep"), *CREATIVE_COLUMNS)
    return groups.join(texts, "_rep", "inner").select(
        *CREATIVE_COLUMNS, "ads", "funders", "anonymous_ads", "total_spend_upper", "first_start",
    )


def party_daily_share(daily: DataFrame) -> DataFrame:
    """Each party's mid spend per day and its share of that day's total (NULL party a group).

    Pre-aggregated to one row per (day, party) before the per-day window, so
    a window partition holds a handful of rows however many ads ran.
    """
    per_party = daily.groupBy("delivery_day", "affiliation_party").agg(
        F.coalesce(F.sum("spend_gbp_mid"), F.lit(0.0)).alias("spend_gbp_mid"),
        F.count(F.lit(1)).alias("ads"),
    )
    day_total = F.sum("spend_gbp_mid").over(Window.partitionBy("delivery_day"))
    return per_party.select(
        "delivery_day", "affiliation_party", "spend_gbp_mid",
        F.when(day_total > 0, F.col("spend_gbp_mid") / day_total).alias("share_of_day"), "ads",
    )


def party_platform_spend(daily: DataFrame, platforms: DataFrame, chosen: list[str] | None = None) -> DataFrame:
    """Estimated spend and impressions per party and publisher platform, for all platforms or the chosen ones.

    ``platforms`` has one row per ad and platform. An ad counts in full under each of its
    platforms, and under NULL if none is known. Ad-days are summed per ad before the join.
    """
    per_ad = daily.groupBy("ad_id", "affiliation_party").agg(
        F.sum("spend_gbp_mid").alias("spend"), F.sum("impressions_mid").alias("impressions"))
    if chosen is None:
        placed = per_ad.join(platforms.select("ad_id", "platform"), "ad_id", "left")
    else:
        placed = per_ad.join(platforms.filter(F.col("platform").isin(chosen)).select("ad_id", "platform"), "ad_id")
    return placed.groupBy("affiliation_party", "platform").agg(
        F.count(F.lit(1)).alias("ads"), F.sum("spend").alias("spend_gbp_mid"), F.sum("impressions").alias("impressions_mid"))
