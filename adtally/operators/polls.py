"""Merging one poll into the stored archive.

A poll's sightings are classified against the stored ad (or the previous
sighting of the same ad in that poll), changed ads are rewritten whole
from their surviving sighting, their share rows are swapped, new
(ad, term) pairs are added, and an active-only poll that completed without
errors then sweeps liveness: seen ads are live, unseen live ones end.

All of it is keyed on the ad id: one window over the poll's sightings and
the matching stored rows, then anti-joins and unions against the stored
tables. No step gathers a poll or an ad list on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally import functions as AF
from adtally.operators.affiliations import collapse_affiliations
from adtally.schemas import ADS_COLUMNS, COMPARED_COLUMNS
from adtally.sources.pages import (
    ORDER_COLUMNS, PAGE_COLUMNS, flatten_sightings, parsed_pages, raw_sightings,
)

_REGION = "struct<region:string,percentage:double>"
_DEMOGRAPHIC = "struct<age:string,gender:string,percentage:double>"


def poll_sightings(pages: DataFrame, poll: int | None = None, keep_shares: bool = True) -> DataFrame:
    """Typed sightings with an id, optionally of one poll (the filter reaches the scan)."""
    if poll is not None:
        pages = pages.filter(F.col("batch_id") == F.lit(poll))
    return flatten_sightings(raw_sightings(pages), keep_shares=keep_shares)


def _region_list(arr: Column) -> Column:
    items = F.transform(F.coalesce(arr, F.array()), lambda x: F.struct(
        x["region"].alias("region"), x["percentage"].try_cast("double").alias("percentage")))
    return F.array_sort(items.cast(f"array<{_REGION}>"))


def _demographic_list(arr: Column) -> Column:
    items = F.transform(F.coalesce(arr, F.array()), lambda x: F.struct(
        x["age"].alias("age"), x["gender"].alias("gender"),
        x["percentage"].try_cast("double").alias("percentage")))
    return F.array_sort(items.cast(f"array<{_DEMOGRAPHIC}>"))


def _current_list(shares: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Per ad, the entries of its greatest share batch id, in one aggregation (no self-join)."""
    rows = F.collect_list(F.struct(F.col("batch_id"), *[F.col(f) for f in fields]))
    latest = F.max("batch_id")
    agg = shares.groupBy("ad_id").agg(rows.alias("_rows"), latest.alias("_latest"))
    keep = F.filter("_rows", lambda r: r["batch_id"].eqNullSafe(F.col("_latest")))
    return agg.select("ad_id", F.transform(keep, lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias(name))


def stored_share_lists(ids: DataFrame, regions: DataFrame, demographics: DataFrame) -> DataFrame:
    """Current region and demographic share lists of the given ad ids."""
    reg = _current_list(regions.join(ids, "ad_id", "left_semi"), ["region", "percentage"], "_r")
    dem = _current_list(demographics.join(ids, "ad_id", "left_semi"), ["age", "gender", "percentage"], "_d")
    return reg.join(dem, "ad_id", "full")


def compared_sightings(sightings: DataFrame, ads: DataFrame, regions: DataFrame, demographics: DataFrame,
                       compared: list[str] = COMPARED_COLUMNS, ids: DataFrame | None = None,
                       digests: bool = False) -> DataFrame:
    """Sightings of one or more polls with ``status`` (new, changed or unchanged) and compared
    values ``_v``, beside the matching stored rows (``_stored``, as of poll -1).

    Each sighting is compared with the previous sighting of its id in
    arrival order (poll, term, page, position), the first one with the
    stored row (none: new). Values compare as typed, NULL equal to NULL;
    share lists compare as sorted multisets, a missing list equal to an
    empty one. Times are not compared.

    Sightings of several consecutive polls can be classified at once: a
    poll's write leaves the stored values equal to the ad's last sighting,
    and liveness sweeps never touch compared values, so comparing with the
    previous sighting across polls gives the statuses a poll-by-poll merge
    would give.

    ``ids`` has the sighted ``ad_id`` once each, where the caller has them at hand. With ``digests``,
    ``_v`` holds a hash of the ``compared`` columns in their place, so stored texts aren't shuffled.
    """
    if ids is None:
        ids = sightings.select(F.col("id").alias("ad_id")).distinct()
    values = [AF.digest(compared).alias("_digest")] if digests else [F.col(c) for c in compared]
    stored = ads.select("id", F.struct(*values).alias("_own")).join(ids.withColumnRenamed("ad_id", "id"), "id", "left_semi")
    shares = stored_share_lists(ids, regions, demographics)
    stored_rows = (
        stored.join(shares.withColumnRenamed("ad_id", "id"), "id", "left")
        .select(
            "id", F.lit(-1).cast("long").alias("batch_id"),
            F.lit(-1).alias("term_no"), F.lit(-1).alias("page_no"), F.lit(-1).alias("position"),
            F.lit(True).alias("_stored"),
            F.struct("_own.*",
                     F.array_sort(F.coalesce(F.col("_r"), F.array().cast(f"array<{_REGION}>"))).alias("regions"),
                     F.array_sort(F.coalesce(F.col("_d"), F.array().cast(f"array<{_DEMOGRAPHIC}>"))).alias("demographics"),
                     ).alias("_v"),
        )
    )
    seen = sightings.withColumn("_stored", F.lit(False)).withColumn(
        "_v", F.struct(*values,
                       _region_list(F.col("region_distribution")).alias("regions"),
                       _demographic_list(F.col("demographic_distribution")).alias("demographics")))
    both = seen.unionByName(stored_rows, allowMissingColumns=True)
    order = Window.partitionBy("id").orderBy("batch_id", *ORDER_COLUMNS)
    prev = F.lag("_v").over(order)
    status = (
        F.when(prev.isNull(), "new")
        .when(prev.eqNullSafe(F.col("_v")), "unchanged")
        .otherwise("changed")
    )
    return both.withColumn("status", status)


def classify_sightings(sightings: DataFrame, ads: DataFrame, regions: DataFrame, demographics: DataFrame,
                       compared: list[str] = COMPARED_COLUMNS, ids: DataFrame | None = None) -> DataFrame:
    """Sightings with their ``status`` alone (see ``compared_sightings``)."""
    both = compared_sightings(sightings, ads, regions, demographics, compared, ids, digests=True)
    return both.filter(~F.col("_stored")).drop("_stored", "_v")


def first_versions(ads: DataFrame) -> DataFrame:
    """Version 1 of each stored ad."""
    return ads.select(F.col("id").alias("ad_id"), F.lit(1).alias("version"), F.col("batch_id").alias("from_batch"),
                      "funding_entity", "spend_lower", "spend_upper", "impressions_lower", "impressions_upper",
                      F.array().cast("array<string>").alias("changed"))


def poll_writes(compared: DataFrame) -> DataFrame:
    """The values ``v`` that each poll writes for an ad, and those ``before`` it (NULL for a new ad)."""
    written = compared.filter(F.col("_stored") | F.col("status").isin("new", "changed"))
    per_poll = written.groupBy("id", "batch_id").agg(F.max_by("_v", F.struct(*ORDER_COLUMNS)).alias("v"))
    before = F.lag("v").over(Window.partitionBy("id").orderBy("batch_id"))
    return per_poll.withColumn("before", before).filter(F.col("batch_id") >= 0)


def spend_between_polls(compared: DataFrame, aff: DataFrame) -> DataFrame:
    """Per poll, currency and party, the lifetime mid spend of new ads and the growth of known ones.

    A known ad counts if its spend differs from that before the poll, in the same currency.
    Growth is negative where bounds were corrected downwards.
    """
    mid = lambda v: AF.midpoint(*AF.fill_bounds(F.col(f"{v}.spend_lower"), F.col(f"{v}.spend_upper")))
    writes = poll_writes(compared).select(
        "batch_id", F.col("v.currency").alias("currency"), F.col("v.funding_entity").alias("funding_entity"),
        F.col("before").isNull().alias("new"), mid("v").alias("spend"), (mid("v") - mid("before")).alias("growth"),
        (F.col("v.currency") == F.col("before.currency")).alias("comparable"))
    # Summed per funder first, so that labels join few rows and a large funder is no hot key.
    known = F.col("comparable") & (F.col("growth") != 0)
    funders = writes.filter(F.col("new") | known).groupBy("batch_id", "currency", "funding_entity").agg(
        F.count_if("new").alias("new_ads"), F.sum(F.when(F.col("new"), F.col("spend"))).alias("new_spend"),
        F.count_if(~F.col("new")).alias("changed_ads"), F.sum(F.when(~F.col("new"), F.col("growth"))).alias("growth"))
    party = collapse_affiliations(aff).select("funding_entity", "affiliation_party")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return funders.join(party, "funding_entity", "left").groupBy("batch_id", "currency", "affiliation_party").agg(
        F.sum("new_ads").alias("new_ads"), total("new_spend").alias("new_spend_mid"),
        F.sum("changed_ads").alias("changed_ads"), total("growth").alias("growth_mid"))


def new_versions(compared: DataFrame, versions: DataFrame) -> DataFrame:
    """A version for each ad and poll that writes it, numbered on from ``versions``.

    ``changed`` names what differs from the previous version, in binary order.
    """
    names = sorted([*COMPARED_COLUMNS, "regions", "demographics"])
    differ = F.array_compact(F.array(*(F.when(~F.col(f"v.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in names)))
    fresh = (
        poll_writes(compared)
        .withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differ))
        .withColumn("n", F.row_number().over(Window.partitionBy("id").orderBy("batch_id")))
    )
    known = versions.join(fresh.select(F.col("id").alias("ad_id")), "ad_id", "left_semi").groupBy(
        F.col("ad_id").alias("id")).agg(F.max("version").alias("known"))
    return fresh.join(known, "id", "left").select(
        F.col("id").alias("ad_id"), (F.coalesce("known", F.lit(0)) + F.col("n")).cast("int").alias("version"),
        F.col("batch_id").alias("from_batch"),
        *(F.col(f"v.{c}").alias(c) for c in ("funding_entity", "spend_lower", "spend_upper", "impressions_lower", "impressions_upper")),
        "changed")


def version_history(versions: DataFrame) -> DataFrame:
    """Versions with ``to_batch``: the poll that wrote the next one, NULL for the latest."""
    until = F.lead("from_batch").over(Window.partitionBy("ad_id").orderBy("version"))
    return versions.withColumn("to_batch", until).select("ad_id", "version", "from_batch", "to_batch", *versions.columns[3:])


def detect_changes(sightings: DataFrame, ads: DataFrame, regions: DataFrame,
                   demographics: DataFrame) -> DataFrame:
    """Status of each sighting of one poll: landing, position, ad id and status."""
    return classify_sightings(sightings, ads, regions, demographics).select(
        "landing_id", "position", F.col("id").alias("ad_id"), "status")


def survivors(classified: DataFrame) -> DataFrame:
    """Per rewritten ad, its last new or changed sighting (which need not be its last sighting).

    Its ``batch_id`` is the poll that writes it.
    """
    written = classified.filter(F.col("status").isin("new", "changed"))
    cols = [c for c in written.columns if c not in ("id", "status")]
    pick = F.max_by(F.struct(*cols), F.struct("batch_id", *ORDER_COLUMNS)).alias("s")
    return written.groupBy("id").agg(pick).select("id", "s.*")


def written_rows(surv: DataFrame, poll: int | None = None) -> DataFrame:
    """The ads rows written for the survivors: capture time from the page, poll stamped, liveness reset."""
    stamp = F.col("batch_id") if poll is None else F.lit(poll)
    return surv.select(
        *[c for c in ADS_COLUMNS if c not in ("capture_date_time", "batch_id", "active", "became_inactive")],
        F.col("fetched_at").alias("capture_date_time"),
        stamp.cast("long").alias("batch_id"),
        F.lit(None).cast("boolean").alias("active"),
        F.lit(None).cast("timestamp_ntz").alias("became_inactive"),
    ).select(*ADS_COLUMNS)


def upsert_ads(ads: DataFrame, surv: DataFrame, poll: int | None = None) -> DataFrame:
    """The ads table with every survivor's row replacing (or adding) its id; others unchanged."""
    rewritten = surv.select("id")
    return ads.join(rewritten, "id", "left_anti").select(*ADS_COLUMNS).unionByName(written_rows(surv, poll))


def replace_region_shares(regions: DataFrame, surv: DataFrame, poll: int | None = None,
                          rewritten: DataFrame | None = None) -> DataFrame:
    """Region rows with every rewritten ad's rows swapped for its survivor's entries.

    ``rewritten`` has the survivors' ``ad_id``, where the caller has them at hand.
    """
    kept = regions.join(surv.select(F.col("id").alias("ad_id")) if rewritten is None else rewritten, "ad_id", "left_anti")
    stamp = F.col("batch_id") if poll is None else F.lit(poll)
    fresh = surv.select(F.col("id").alias("ad_id"), stamp.cast("long").alias("batch_id"),
                        F.inline("region_distribution")).select(
        "ad_id", "region", F.col("percentage").try_cast("double").alias("percentage"), "batch_id")
    return kept.select("ad_id", "region", "percentage", "batch_id").unionByName(fresh)


def replace_demographic_shares(demographics: DataFrame, surv: DataFrame, poll: int | None = None,
                               rewritten: DataFrame | None = None) -> DataFrame:
    """Age and gender rows with every rewritten ad's rows swapped for its survivor's entries.

    ``rewritten`` has the survivors' ``ad_id``, where the caller has them at hand.
    """
    kept = demographics.join(surv.select(F.col("id").alias("ad_id")) if rewritten is None else rewritten, "ad_id", "left_anti")
    stamp = F.col("batch_id") if poll is None else F.lit(poll)
    fresh = surv.select(F.col("id").alias("ad_id"), stamp.cast("long").alias("batch_id"),
                        F.inline("demographic_distribution")).select(
        "ad_id", "age", "gender", F.col("percentage").try_cast("double").alias("percentage"), "batch_id")
    return kept.select("ad_id", "age", "gender", "percentage", "batch_id").unionByName(fresh)


def seen_ads(ads: DataFrame, sightings: DataFrame) -> DataFrame:
    """Stored ads with at least one sighting in the given sightings, once each."""
    return ads.select("id").join(sightings.select("id"), "id", "left_semi")


def unseen_ads(ads: DataFrame, sightings: DataFrame) -> DataFrame:
    """Stored live or unswept ads with no sighting: the candidates for deactivation."""
    live = ads.filter(~F.col("active").eqNullSafe(F.lit(False))).select("id")
    return live.join(sightings.select("id"), "id", "left_anti")


def sweep_condition(pages: DataFrame, polls: DataFrame, poll: int) -> tuple[Column, Column]:
    """Whether poll ``poll`` may sweep liveness, and its start time, as scalar subqueries.

    It may sweep when it asked for live ads only and none of its counted
    pages is an error page (an error ends a walk early, so absence from it
    says nothing).
    """
    row = polls.filter(F.col("id") == F.lit(poll))
    active_only = row.agg(F.bool_and("active_only")).scalar()
    start = row.agg(F.max("start_time")).scalar()
    return F.coalesce(active_only & (poll_errors(pages, poll) == 0), F.lit(False)), start


def poll_errors(pages: DataFrame, poll: int) -> Column:
    """Number of counted error pages of a poll, as a scalar subquery."""
    return (
        parsed_pages(pages.filter(F.col("batch_id") == F.lit(poll)))
        .agg(F.count_if(F.col("page.error").isNotNull())).scalar()
    )


def sweep_decision(pages: DataFrame, polls: DataFrame, poll: int) -> tuple[Column, Column]:
    """The sweep condition evaluated once, as literals, for a step that uses it many times."""
    row = polls.filter(F.col("id") == F.lit(poll)).agg(
        F.bool_and("active_only").alias("active_only"), F.max("start_time").alias("start"),
    ).select("active_only", "start", poll_errors(pages, poll).alias("errors")).first()
    ok = bool(row["active_only"]) and row["errors"] == 0
    return F.lit(ok), AF.wall_time(row["start"])


def sweep_liveness(ads: DataFrame, sightings: DataFrame, poll: int, may_sweep: Column,
                   start_time: Column) -> DataFrame:
    """Mark seen ads live and unseen live ones ended at the poll's start, stamping the poll.

    Ads already ended and unseen stay exactly as stored. When the poll may
    not sweep, every row is returned unchanged.
    """
    seen = sightings.select("id").distinct().withColumn("_seen", F.lit(True))
    joined = ads.join(seen, "id", "left")
    is_seen = F.coalesce(F.col("_seen"), F.lit(False))
    live = ~F.col("active").eqNullSafe(F.lit(False))
    touched = may_sweep & (is_seen | live)
    p = F.lit(poll).cast("long")
    return joined.select(
        *[c for c in ADS_COLUMNS if c not in ("batch_id", "active", "became_inactive")],
        F.when(touched, p).otherwise(F.col("batch_id")).alias("batch_id"),
        F.when(touched, is_seen).otherwise(F.col("active")).alias("active"),
        F.when(touched & ~is_seen, start_time).otherwise(F.col("became_inactive")).alias("became_inactive"),
    ).select(*ADS_COLUMNS)


def _fold_sweeps(ads: DataFrame, sweeps: list[tuple[int, object]]) -> DataFrame:
    """Fold the sweeps over rows carrying ``_seen`` (the polls each ad was sighted in)."""
    if not sweeps:
        return ads.select(*ADS_COLUMNS)
    steps = F.array(*[F.struct(F.lit(q).cast("long").alias("poll"),
                               AF.wall_time(start).alias("start")) for q, start in sweeps])
    init = F.struct(F.col("active").alias("active"), F.col("became_inactive").alias("off"),
                    F.col("batch_id").alias("batch"))
    first_batch = F.col("batch_id")
    seen_polls = F.coalesce(F.col("_seen"), F.array().cast("array<bigint>"))

    def step(acc, s):
        applies = first_batch.isNull() | (s["poll"] >= first_batch)
        is_seen = F.array_contains(seen_polls, s["poll"])
        live = ~acc["active"].eqNullSafe(F.lit(False))
        return (
            F.when(applies & is_seen, F.struct(F.lit(True).alias("active"), acc["off"].alias("off"),
                                               s["poll"].alias("batch")))
            .when(applies & live, F.struct(F.lit(False).alias("active"), s["start"].alias("off"),
                                           s["poll"].alias("batch")))
            .otherwise(acc)
        )

    folded = ads.withColumn("_f", F.aggregate(steps, init, step))
    return folded.select(
        *[c for c in ADS_COLUMNS if c not in ("batch_id", "active", "became_inactive")],
        F.col("_f.batch").alias("batch_id"), F.col("_f.active").alias("active"),
        F.col("_f.off").alias("became_inactive"),
    ).select(*ADS_COLUMNS)


def poll_facts(sightings: DataFrame, surv: DataFrame) -> DataFrame:
    """Per sighted ad, the polls that sighted it (``_seen``) and whether one rewrote it (``_written``)."""
    seen = sightings.groupBy("id").agg(F.collect_set("batch_id").alias("_seen"))
    written = surv.select("id", F.lit(True).alias("_written"))
    return seen.join(written, "id", "left").withColumn("_written", F.coalesce("_written", F.lit(False)))


def merge_ads(ads: DataFrame, surv: DataFrame, facts: DataFrame, sweeps: list[tuple[int, object]]) -> DataFrame:
    """The ads table after the upsert and the liveness sweeps of one or more polls.

    Stored rows only meet the narrow ``facts`` (see ``poll_facts``), so a caller can broadcast
    those and leave the stored texts where they are. Written rows come from the survivors.
    Sweeps then fold per row in poll order: a sweep only acts on
    an ad whose batch id is not above its poll, so an ad written by a later
    poll ignores the earlier sweeps, and no ad-by-poll rows are formed.
    """
    kept = ads.join(facts, "id", "left").filter(~F.coalesce("_written", F.lit(False))).select(*ADS_COLUMNS, "_seen")
    written = written_rows(surv).join(facts.select("id", "_seen"), "id").select(*ADS_COLUMNS, "_seen")
    return _fold_sweeps(kept.unionByName(written), sweeps)


def sweep_plan(pages: DataFrame, polls: DataFrame, poll_ids: list[int]) -> list[tuple[int, object]]:
    """(poll, start time) of the given polls that may sweep: active-only and without error pages.

    One small aggregate over the polls' pages; the result has one row per poll.
    """
    errors = (
        parsed_pages(pages.filter(F.col("batch_id").isin(poll_ids)))
        .groupBy("batch_id").agg(F.count_if(F.col("page.error").isNotNull()).alias("errors"))
    )
    rows = (
        polls.filter(F.col("id").isin(poll_ids))
        .groupBy("id").agg(F.bool_and("active_only").alias("active_only"), F.max("start_time").alias("start"))
        .join(errors.withColumnRenamed("batch_id", "id"), "id", "left")
        .collect()
    )
    ok = {int(r["id"]): r["start"] for r in rows if r["active_only"] and not r["errors"]}
    return [(q, ok[q]) for q in sorted(poll_ids) if q in ok]


def new_keywords(sightings: DataFrame, keywords: DataFrame) -> DataFrame:
    """Sighted (ad, term) pairs absent from the keyword table, with their first poll."""
    pairs = sightings.groupBy(F.col("id").alias("ad_id"), F.col("term").alias("keyword")).agg(
        F.min("batch_id").alias("batch_id"))
    return pairs.join(keywords.select("ad_id", "keyword"), ["ad_id", "keyword"], "left_anti")


def new_platforms(sightings: DataFrame, stored: DataFrame) -> DataFrame:
    """(ad, platform) pairs of the sightings that ``stored`` doesn't hold yet, with their first poll."""
    pairs = sightings.select(F.col("id").alias("ad_id"), "batch_id", F.explode("publisher_platforms").alias("platform"))
    first = pairs.filter(F.col("platform").isNotNull()).groupBy("ad_id", "platform").agg(F.min("batch_id").alias("batch_id"))
    return first.join(stored.select("ad_id", "platform"), ["ad_id", "platform"], "left_anti")


def accumulate_keywords(keywords: DataFrame, sightings: DataFrame) -> DataFrame:
    """The keyword table plus every newly sighted pair; nothing is removed or updated."""
    return keywords.select("ad_id", "keyword", "batch_id").unionByName(new_keywords(sightings, keywords))


def sighting_log(sightings: DataFrame) -> DataFrame:
    """One (poll, ad id) row per sighting with an id, repeats kept."""
    return sightings.select("batch_id", F.col("id").alias("ad_id"))


def next_poll_id(polls: DataFrame) -> int:
    """The number a new poll takes: one above the greatest in the ledger (1 for an empty ledger)."""
    return int(polls.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]) + 1


def poll_ledger(pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Ledger rows (id, start, end, active-only) of the polls that have landed pages."""
    landed = pages.select(F.col("batch_id").alias("id")).distinct()
    return polls.join(landed, "id", "left_semi")


def poll_churn(pages: DataFrame, ads: DataFrame) -> DataFrame:
    """Per landed poll: ids sighted, ids new to the archive, live ads it missed, error pages.

    Missed live ads are the live total minus the sighted live ones, so no
    poll-by-ad product is formed.
    """
    parsed = parsed_pages(pages)
    polls = parsed.groupBy("batch_id").agg(
        F.count_if(F.col("page.error").isNotNull()).alias("errors"))
    sighted = (
        flatten_sightings(parsed.select(*PAGE_COLUMNS, F.posexplode("page.data").alias("position", "ad")))
        .select("batch_id", "id").distinct()
    )
    live = ads.filter(~F.col("active").eqNullSafe(F.lit(False))).select("id", F.lit(True).alias("_live"))
    live_total = live.agg(F.count(F.lit(1))).scalar()
    stored_ids = ads.select("id").distinct().withColumn("_stored", F.lit(True))
    first_seen = sighted.groupBy("id").agg(F.min("batch_id").alias("_first"))
    per = (
        sighted.join(live, "id", "left").join(stored_ids, "id", "left").join(first_seen, "id", "inner")
        .groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("sighted"),
            F.count_if(F.col("_stored").isNull() & (F.col("_first") == F.col("batch_id"))).alias("new_ads"),
            F.count_if(F.col("_live").isNotNull()).alias("_sighted_live"),
        )
    )
    return polls.join(per, "batch_id", "left").select(
        "batch_id",
        F.coalesce("sighted", F.lit(0)).cast("long").alias("sighted"),
        F.coalesce("new_ads", F.lit(0)).cast("long").alias("new_ads"),
        (live_total - F.coalesce("_sighted_live", F.lit(0))).cast("long").alias("missing_live"),
        F.col("errors").cast("long").alias("errors"),
    )

