"""How much of the ads' lifetime spend the daily report holds, and where the rest goes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally import functions as AF
from adtally.operators.daily import rates_by_day, reported_first_day, with_delivery
from adtally.operators.delivery import calendar_bounds, with_route
from adtally.operators.sizing import broadcast_if_small
from adtally.settings import DEFAULTS, Settings


def running_rated_days(rates: DataFrame, first: Column, last: Column) -> DataFrame:
    """Per currency, an array with the number of rated days from ``first`` up to each day until ``last``."""
    rated = rates_by_day(rates).select("currency", F.col("rate_date").alias("day"), F.lit(1).alias("rated"))
    grid = rated.select("currency").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    upto = Window.partitionBy("currency").orderBy("day")
    counted = grid.join(rated, ["currency", "day"], "left").withColumn("n", F.count("rated").over(upto))
    days = F.array_sort(F.collect_list(F.struct("day", "n")))
    return counted.groupBy("currency").agg(F.transform(days, lambda d: d["n"]).alias("running"))


def _days(start: Column, end: Column) -> Column:
    return F.greatest(F.lit(0), F.datediff(end, start) + 1)


def spend_coverage(ads: DataFrame, rates: DataFrame, as_of: dt.date = DEFAULTS.as_of,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Per currency and reason: ads, days and lifetime mid spend that are reported, or lost.

    Ads outside the daily fact go whole to ``no_currency``, ``anonymous_foreign``, ``small_funder``
    or ``no_interval``. The others' days split into ``before_cutoff``, ``outside_calendar``,
    ``no_rate`` and ``reported``. Each group of days is a difference of dates or of running counts
    of rated days, so no ad is expanded to its days.
    """
    first, last = calendar_bounds(ads)
    first = reported_first_day(first, settings.cutoff)
    has_calendar = first <= last
    routed = with_delivery(with_route(ads, settings), as_of)
    start, end, days = F.col("delivery_start"), F.col("delivery_end"), F.col("days_running")
    whole = (
        F.when((F.col("route") == "dropped") & F.col("currency").isNull(), "no_currency")
        .when((F.col("route") == "dropped") & F.col("funding_entity").isNull(), "anonymous_foreign")
        .when(F.col("route") == "dropped", "small_funder")
        .when(days.isNull() | (days < 1), "no_interval")
    )
    running = running_rated_days(rates, F.when(has_calendar, first), F.when(has_calendar, last))
    joined = routed.withColumn("_rated_in", F.when(F.col("route") == "foreign", F.col("currency"))).join(
        broadcast_if_small(running.withColumnRenamed("currency", "_rated_in"), settings.rate_broadcast_max_rows),
        "_rated_in", "left")
    low, high = F.greatest(start, first), F.least(end, last)
    upto = lambda day: F.coalesce(F.get("running", F.datediff(day, first)), F.lit(0))
    before = _days(start, F.least(end, F.lit(settings.cutoff)))
    inside = F.when(has_calendar, _days(low, high)).otherwise(0)
    rated = F.when(F.col("route") != "foreign", inside).when(inside > 0, upto(high) - upto(F.date_sub(low, 1))).otherwise(0)
    parts = {"before_cutoff": before, "outside_calendar": days - before - inside, "no_rate": inside - rated, "reported": rated}
    split = F.filter(F.array(*(F.struct(F.lit(name).alias("reason"), n.cast("long").alias("days"))
                               for name, n in parts.items())), lambda x: x["days"] > 0)
    lower, upper = AF.fill_bounds("spend_lower", "spend_upper")
    mid = AF.midpoint(lower, upper)
    gone = F.array(F.struct(whole.alias("reason"), F.lit(0).cast("long").alias("days")))
    shares = joined.select("currency", "days_running", whole.isNotNull().alias("_whole"), mid.alias("_mid"),
                           F.inline(F.when(whole.isNotNull(), gone).otherwise(split)))
    part = F.when(F.col("_whole"), F.col("_mid")).otherwise(F.col("_mid") * F.col("days") / F.col("days_running"))
    return shares.groupBy("currency", "reason").agg(
        F.count(F.lit(1)).alias("ads"), F.sum("days").alias("ad_days"), F.sum(part).alias("spend_mid"))
