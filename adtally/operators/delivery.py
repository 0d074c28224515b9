"""Delivery intervals, the reporting calendar, routing and day expansion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import functions as AF
from adtally.operators.funders import large_funders
from adtally.operators.sizing import broadcast_if_small
from adtally.settings import DEFAULTS, Settings


def calendar_bounds(ads: DataFrame) -> tuple[Column, Column]:
    """First and last calendar day, as date literals.

    The calendar runs from the earliest start date up to the day before the
    latest stop date; ads without a stop are ignored for the end. An archive
    with no stop at all gives NULL bounds, that is an empty calendar. The
    bounds are one aggregate over two columns, computed once and inlined,
    so no calendar table is joined and the scan is not repeated per use.
    """
    row = ads.agg(
        F.min(AF.to_day("delivery_start_time")).alias("lo"),
        F.date_sub(F.max(AF.to_day("delivery_stop_time")), 1).alias("last"),
    ).first()
    return F.lit(row["lo"]).cast("date"), F.lit(row["last"]).cast("date")


def day_calendar(ads: DataFrame) -> DataFrame:
    """Every date from the earliest ad start up to, not including, the latest ad stop."""
    bounds = ads.agg(
        F.min(AF.to_day("delivery_start_time")).alias("lo"),
        F.date_sub(F.max(AF.to_day("delivery_stop_time")), 1).alias("last"),
    ).filter(F.col("lo") <= F.col("last"))
    return bounds.select(F.explode(F.sequence("lo", "last")).alias("day"))


def ads_delivery(ads: DataFrame, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Start, effective end, running flag and inclusive length of every ad."""
    start = AF.to_day("delivery_start_time")
    end = AF.effective_end("delivery_stop_time", "active", "became_inactive", as_of)
    return ads.select(
        F.col("id").alias("ad_id"),
        start.alias("delivery_start"),
        end.alias("delivery_end"),
        AF.currently_running("delivery_stop_time", "active", as_of).alias("currently_running"),
        AF.inclusive_days(start, end).alias("days_running"),
        "batch_id",
    )


def route_column(is_large: Column, funder: Column, currency: Column,
                 base: str = DEFAULTS.base_currency) -> Column:
    """Route of an ad in the daily fact: base, foreign, anonymous or dropped."""
    return (
        F.when(is_large & (currency == base), "base")
        .when(is_large & currency.isNotNull() & (currency != base), "foreign")
        .when(funder.isNull() & (currency == base), "anonymous")
        .otherwise("dropped")
    )


def with_route(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Ads with ``route``: large funders by currency, anonymous GBP ads, the rest dropped."""
    large = broadcast_if_small(
        large_funders(ads, settings.large_funder_min_spend).select("funding_entity", F.lit(True).alias("is_large")),
        settings.funder_broadcast_max_rows)
    named = ads.filter(F.col("funding_entity").isNotNull()).join(large, "funding_entity", "left")
    anonymous = ads.filter(F.col("funding_entity").isNull()).withColumn("is_large", F.lit(False))
    routed = named.unionByName(anonymous)
    is_large = F.coalesce(F.col("is_large"), F.lit(False))
    route = route_column(is_large, F.col("funding_entity"), F.col("currency"), settings.base_currency)
    return routed.withColumn("route", route).drop("is_large")


def route_ads(ads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Route of every ad (see ``with_route``)."""
    return with_route(ads.select("id", "funding_entity", "currency", "spend_upper"), settings).select(
        F.col("id").alias("ad_id"), "route")


def explode_days(intervals: DataFrame, first: Column | None, last: Column | None,
                 start: str = "delivery_start", end: str = "delivery_end",
                 day: str = "day") -> DataFrame:
    """One row per interval and day from ``start`` to ``end``, both inclusive.

    Days are clipped to ``[first, last]`` before expansion, so the output is
    linear in the rows produced (no nested-loop range join). NULL ends,
    reversed intervals and NULL clip bounds give no rows; ``sequence`` would
    otherwise count down or fall back to the unclipped bound.
    """
    s, e = F.col(start), F.col(end)
    lo, hi = s, e
    ok = s.isNotNull() & e.isNotNull() & (s <= e)
    if first is not None:
        ok = ok & first.isNotNull()
        lo = F.greatest(s, first)
    if last is not None:
        ok = ok & last.isNotNull()
        hi = F.least(e, last)
    clipped = intervals.filter(ok).withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
    return clipped.withColumn(day, F.explode(F.sequence("_lo", "_hi"))).drop("_lo", "_hi")


def expand_days(ads: DataFrame, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Range join of delivery intervals to the calendar: one row per ad and delivered day."""
    first, last = calendar_bounds(ads)
    return explode_days(ads_delivery(ads, as_of), first, last).select("ad_id", "day")
