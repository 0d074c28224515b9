"""The daily fact: lifetime bounds spread evenly over delivery days, in GBP.

An ad's reported days are its delivery interval clipped to the calendar and
to the days after the cutoff. Each day gets an even share of the ad's
lifetime bounds (the divisor is the whole interval, so clipped or unrated
days are not redistributed); spend is converted at that day's rate.

Plan shape: the funder threshold and labels are joined to ads *before* the
day expansion, the expansion is a linear ``explode(sequence(...))`` with the
calendar bounds inlined as literals, and the day's rate is looked up in the
same pass from a broadcast of the (size-checked) rate table, keyed only for
foreign ad-days. Anonymous ads never enter the funder join, so the NULL
funder (a hot key) is never shuffled on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import functions as AF
from adtally.operators.affiliations import collapse_affiliations, distinct_affiliations
from adtally.operators.delivery import calendar_bounds, explode_days, route_column
from adtally.operators.funders import large_funders
from adtally.operators.sizing import broadcast_if_small
from adtally.settings import DEFAULTS, Settings

MEASURES = [
    "spend_gbp_lower", "spend_gbp_upper", "spend_gbp_mid",
    "impressions_lower", "impressions_upper", "impressions_mid",
]
DAILY_COLUMNS = [
    "ad_id", "delivery_day", "funding_entity", "affiliation_party", "affiliation_brexit",
    "page_id", "page_name", *MEASURES, "added_date_time", "batch_id",
]


def rates_by_day(rates: DataFrame) -> DataFrame:
    """One rate per currency and day; stored copies collapse to one row."""
    return rates.groupBy("currency", "rate_date").agg(F.max("gbp_value").alias("gbp_value"))


def with_day_rate(days: DataFrame, rates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Ad-days with ``gbp_value``: the day's rate for foreign ad-days (those without one
    are dropped), 1 for the others.

    The rate table has one row per currency and day, so it stays small; its
    row count is checked and, under ``settings.rate_broadcast_max_rows``, it
    is broadcast and joined in the same pass, keyed only for foreign rows so
    GBP ad-days never meet a hot key. Beyond the bound only the foreign
    ad-days are joined, by a shuffle on (currency, day).
    """
    keyed = rates_by_day(rates).select(
        F.col("currency").alias("_rate_currency"), F.col("rate_date").alias("_rate_day"), "gbp_value")
    foreign = F.col("route") == "foreign"
    if keyed.count() <= settings.rate_broadcast_max_rows:
        joined = days.join(
            F.broadcast(keyed),
            (F.when(foreign, F.col("currency")) == F.col("_rate_currency"))
            & (F.col("delivery_day") == F.col("_rate_day")),
            "left",
        )
        return (
            joined.filter(~foreign | F.col("_rate_currency").isNotNull())
            .withColumn("gbp_value", F.when(foreign, F.col("gbp_value")).otherwise(F.lit(1.0)))
            .drop("_rate_currency", "_rate_day")
        )
    rated = days.filter(foreign).join(
        keyed, (F.col("currency") == F.col("_rate_currency")) & (F.col("delivery_day") == F.col("_rate_day")),
        "inner").drop("_rate_currency", "_rate_day")
    return days.filter(~foreign).withColumn("gbp_value", F.lit(1.0)).unionByName(rated)


def reported_first_day(first: Column, cutoff: dt.date) -> Column:
    """First reported day: the later of the calendar start and the day after the cutoff."""
    return F.when(first.isNotNull(), F.greatest(first, F.lit(cutoff + dt.timedelta(days=1))))


def with_delivery(ads: DataFrame, as_of: dt.date) -> DataFrame:
    """Ad rows with their delivery interval and length, computed in place (no join)."""
    start = AF.to_day("delivery_start_time")
    end = AF.effective_end("delivery_stop_time", "active", "became_inactive", as_of)
    return (
        ads.withColumn("delivery_start", start)
        .withColumn("delivery_end", end)
        .withColumn("days_running", AF.inclusive_days("delivery_start", "delivery_end"))
    )


def measures(rate: Column, days: Column, fill: bool = True, share: Column | None = None) -> list[Column]:
    """The six daily measures of an ad-day.

    Bounds are filled first (a missing bound takes the other's value) unless
    ``fill`` is off; spend is divided by the rate, optionally weighted by a
    share, then divided by the interval length.
    """
    sl, su = F.col("spend_lower"), F.col("spend_upper")
    il, iu = F.col("impressions_lower"), F.col("impressions_upper")
    if fill:
        sl, su = AF.fill_bounds(sl, su)
        il, iu = AF.fill_bounds(il, iu)
    spend = {"lower": sl, "upper": su, "mid": AF.midpoint(sl, su)}
    reach = {"lower": il, "upper": iu, "mid": AF.midpoint(il, iu)}
    out = []
    for name, value in spend.items():
        v = AF.to_base(value, rate)
        if share is not None:
            v = AF.weighted(v, share)
        out.append(AF.per_day(v, days).alias(f"spend_gbp_{name}"))
    for name, value in reach.items():
        v = value.cast("double")
        if share is not None:
            v = AF.weighted(v, share)
        out.append(AF.per_day(v, days).alias(f"impressions_{name}"))
    return out


def routed_ads(ads: DataFrame, aff: DataFrame | None, settings: Settings = DEFAULTS,
               labels: str | None = "collapsed", since: dt.datetime | None = None) -> DataFrame:
    """Ads that reach the daily fact, with ``route`` and label columns.

    Large named funders (threshold over all ads) keep their GBP ads as
    ``base`` and other non-NULL currencies as ``foreign``; GBP ads without a
    funder are ``anonymous``. The funder dimension's row count is checked:
    under ``settings.funder_broadcast_max_rows`` it is broadcast and ads are
    read once; beyond it named and anonymous ads are routed separately. ``labels`` picks collapsed labels (one row per
    ad), raw label rows or distinct label rows (k rows per ad), or None for
    no labels.
    """
    base = settings.base_currency
    scope = ads if since is None else ads.filter(F.col("capture_date_time") > AF.wall_time(since))
    large = large_funders(ads, settings.large_funder_min_spend).select("funding_entity")
    if labels is None:
        dim = ads.sparkSession.createDataFrame(
            [], "funding_entity string, affiliation_party string, affiliation_brexit string")
    elif labels == "collapsed":
        dim = collapse_affiliations(aff).filter(F.col("funding_entity").isNotNull())
    elif labels == "raw":
        dim = aff.filter(F.col("funding_entity").isNotNull()).select(
            "funding_entity", "affiliation_party", "affiliation_brexit")
    elif labels == "distinct":
        dim = distinct_affiliations(aff).filter(F.col("funding_entity").isNotNull())
    else:
        raise ValueError(f"unknown label mode {labels!r}")
    dim = large.join(dim, "funding_entity", "left").withColumn("_large", F.lit(True))
    if dim.count() <= settings.funder_broadcast_max_rows:
        # One pass over ads: a broadcast hash join has no trouble with NULL or hot funders.
        joined = scope.join(F.broadcast(dim), "funding_entity", "left")
        route = route_column(F.coalesce(F.col("_large"), F.lit(False)), F.col("funding_entity"),
                             F.col("currency"), base)
        return joined.withColumn("route", route).filter(F.col("route") != "dropped").drop("_large")
    named = (
        scope.filter(F.col("funding_entity").isNotNull() & F.col("currency").isNotNull())
        .join(dim.drop("_large"), "funding_entity", "inner")
        .withColumn("route", F.when(F.col("currency") == base, "base").otherwise("foreign"))
    )
    anonymous = (
        scope.filter(F.col("funding_entity").isNull() & (F.col("currency") == base))
        .withColumn("affiliation_party", F.lit(None).cast("string"))
        .withColumn("affiliation_brexit", F.lit(None).cast("string"))
        .withColumn("route", F.lit("anonymous"))
    )
    return named.unionByName(anonymous)


def daily_fact(ads: DataFrame, aff: DataFrame, rates: DataFrame,
               as_of: dt.date = DEFAULTS.as_of, refreshed_at: dt.datetime | None = None,
               settings: Settings = DEFAULTS, fill: bool = True, labels: str = "collapsed",
               since: dt.datetime | None = None, carry: dict[str, Column] | None = None,
               attach: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """The daily fact with its ``route`` column (see the module docstring).

    ``carry`` adds per-ad columns (name to expression over the ads row) to
    every ad-day, so a rollup needing them does not join the fact back to
    ads. ``attach`` is a frame with one row per ad id and extra columns; it
    is joined to the routed ads before the day expansion, so the join is per
    ad, not per ad-day. ``only`` (column ``ad_id``) restricts the fact to some
    ads before the expansion; funder totals and the calendar still cover all.
    """
    first, last = calendar_bounds(ads)
    first = reported_first_day(first, settings.cutoff)
    carried = ads if not carry else ads.withColumns(carry)
    routed = with_delivery(routed_ads(carried, aff, settings, labels, since), as_of)
    if only is not None:
        routed = routed.join(only.withColumnRenamed("ad_id", "id"), "id", "left_semi")
    if attach is not None:
        routed = routed.join(attach, "id", "left")
    days = explode_days(routed.withColumnRenamed("id", "ad_id"), first, last, day="delivery_day")
    rated = with_day_rate(days, rates, settings)
    stamp = AF.wall_time(refreshed_at) if refreshed_at else F.localtimestamp()
    return rated.select(
        "ad_id", "delivery_day", "funding_entity", "affiliation_party", "affiliation_brexit",
        "page_id", "page_name",
        *measures(F.col("gbp_value"), F.col("days_running"), fill=fill),
        stamp.alias("added_date_time"), "batch_id", "route", *(carry or {}).keys(),
        *([c for c in attach.columns if c != "id"] if attach is not None else []),
    )


def ads_daily(ads: DataFrame, aff: DataFrame, rates: DataFrame,
              as_of: dt.date = DEFAULTS.as_of, refreshed_at: dt.datetime | None = None,
              settings: Settings = DEFAULTS) -> DataFrame:
    """The core fact: one row per reported ad and day with six prorated measures."""
    return daily_fact(ads, aff, rates, as_of, refreshed_at, settings).select(*DAILY_COLUMNS)


def ads_daily_branch(route: str, ads: DataFrame, aff: DataFrame, rates: DataFrame,
                     as_of: dt.date = DEFAULTS.as_of, refreshed_at: dt.datetime | None = None,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """Rows of the daily fact for one route: ``foreign``, ``base`` or ``anonymous``.

    The three branches are disjoint and their bag union is ``ads_daily``.
    """
    fact = daily_fact(ads, aff, rates, as_of, refreshed_at, settings)
    return fact.filter(F.col("route") == route).select(*DAILY_COLUMNS)


def ads_daily_strict(ads: DataFrame, aff: DataFrame, rates: DataFrame,
                     as_of: dt.date = DEFAULTS.as_of, labels: str = "raw",
                     since: dt.datetime | None = dt.datetime(2019, 1, 1),
                     refreshed_at: dt.datetime | None = None,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """The daily fact without bound filling, with raw or distinct label rows and a capture scope."""
    fact = daily_fact(ads, aff, rates, as_of, refreshed_at, settings, fill=False,
                      labels=labels, since=since)
    return fact.select(*DAILY_COLUMNS)


def missing_rate_days(ads: DataFrame, rates: DataFrame, as_of: dt.date = DEFAULTS.as_of,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """Foreign ad-days lost for want of a rate, per currency, with the mid spend they carry."""
    first, last = calendar_bounds(ads)
    first = reported_first_day(first, settings.cutoff)
    foreign = routed_ads(ads, None, settings, labels=None).filter(F.col("route") == "foreign")
    days = explode_days(with_delivery(foreign, as_of).withColumnRenamed("id", "ad_id"),
                        first, last, day="delivery_day")
    have = rates_by_day(rates).select("currency", F.col("rate_date").alias("delivery_day"))
    lost = days.join(have, ["currency", "delivery_day"], "left_anti")
    sl, su = AF.fill_bounds("spend_lower", "spend_upper")
    return lost.groupBy("currency").agg(
        F.count(F.lit(1)).alias("dropped_days"),
        F.count_distinct("ad_id").alias("ads_affected"),
        F.sum(AF.per_day(AF.midpoint(sl, su), F.col("days_running"))).alias("lost_spend_mid"),
    )


def _demographic_days(ads: DataFrame, aff: DataFrame, rates: DataFrame, demographics: DataFrame,
                      as_of: dt.date, settings: Settings, since: dt.datetime | None,
                      cutoff: bool, any_rate_date: bool) -> DataFrame:
    base = settings.base_currency
    first, last = calendar_bounds(ads)
    scope = ads.filter(F.col("currency").isNotNull())
    if since is not None:
        scope = scope.filter(F.col("capture_date_time") > AF.wall_time(since))
    labels = aff.filter(F.col("funding_entity").isNotNull()).select(
        "funding_entity", "affiliation_party", "affiliation_brexit")
    scope = with_delivery(scope, as_of).withColumnRenamed("id", "ad_id")
    if cutoff:
        cut = F.lit(settings.cutoff)
        scope = scope.filter(F.col("delivery_end") > cut)
        first = F.when(first.isNotNull(), F.greatest(first, F.lit(settings.cutoff + dt.timedelta(days=1))))
    # Labels and shares join ads, not ad-days: far fewer rows are shuffled.
    shares = demographics.select("ad_id", "age", "gender", "percentage")
    labelled = scope.join(broadcast_if_small(labels, settings.funder_broadcast_max_rows), "funding_entity", "left")
    shared = labelled.join(shares, "ad_id")
    columns = ["ad_id", "delivery_day", "funding_entity", "affiliation_party", "affiliation_brexit", "page_id", "page_name"]
    split = measures(F.col("gbp_value"), F.col("days_running"), fill=False, share=F.col("percentage"))
    stamp = F.localtimestamp().alias("added_date_time")
    if any_rate_date:
        # A row's measures are the same on all its days, so they are computed before the days are expanded. Few
        # bytes become very many rows here, so the rows are dealt to all tasks first, whatever their size.
        tasks = int(ads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        any_rate = broadcast_if_small(rates.select("currency", "gbp_value"), settings.rate_broadcast_max_rows)
        rated = shared.repartition(tasks).join(any_rate, "currency").select(
            *(c for c in columns if c != "delivery_day"), *split, "age", "gender", "delivery_start", "delivery_end")
        return explode_days(rated, first, last, day="delivery_day").select(*columns, *MEASURES, "age", "gender", stamp)
    days = explode_days(shared, first, last, day="delivery_day")
    routed = days.withColumn("route", F.when(F.col("currency") != base, "foreign").otherwise("base"))
    return with_day_rate(routed, rates, settings).select(*columns, *split, "age", "gender", stamp)


def ads_daily_with_demographics(ads: DataFrame, aff: DataFrame, rates: DataFrame,
                                demographics: DataFrame, as_of: dt.date = DEFAULTS.as_of,
                                since: dt.datetime | None = dt.datetime(2019, 1, 1),
                                settings: Settings = DEFAULTS) -> DataFrame:
    """Daily measures split by age band and gender, with raw labels and no funder threshold.

    Every stored share row of the ad counts (stale and repeated rows too);
    bounds are not filled; foreign ads need a rate on the day.
    """
    return _demographic_days(ads, aff, rates, demographics, as_of, settings, since,
                             cutoff=True, any_rate_date=False)


def ads_daily_draft(ads: DataFrame, aff: DataFrame, rates: DataFrame, demographics: DataFrame,
                    as_of: dt.date = DEFAULTS.as_of, settings: Settings = DEFAULTS) -> DataFrame:
    """First draft of the demographic mart: rates joined on currency alone, no cutoff.

    Each ad-day repeats once per rate row of its currency (GBP included).
    """
    return _demographic_days(ads, aff, rates, demographics, as_of, settings, None,
                             cutoff=False, any_rate_date=True)
