"""Words of the ads: which of them set a party's funders apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.affiliations import collapse_affiliations


def ad_words(ads: DataFrame, transcripts: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of each ad with ``word``, once for each distinct word of its body and transcript.

    A word is a longest run of Unicode letters in the lower-cased text.
    """
    heard = ads.join(transcripts.select(F.col("ad_id").alias("id"), "transcript"), "id", "left")
    text = F.lower(F.concat_ws(" ", "creative_body", "transcript"))
    return heard.select(*keep, F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))


def party_key_words(ads: DataFrame, transcripts: DataFrame, aff: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words per party that the greatest share of its funders use beyond all other parties' share.

    Shares of a party are compared as whole numbers over one denominator, so ties are exact and
    go to the smaller word.
    """
    named = ads.filter(F.col("funding_entity").isNotNull())
    party = (
        collapse_affiliations(aff).filter(F.col("affiliation_party").isNotNull())
        .join(named.select("funding_entity"), "funding_entity", "left_semi").select("funding_entity", "affiliation_party")
    )
    total = party.agg(F.count(F.lit(1))).scalar()
    sizes = party.groupBy("affiliation_party").agg(F.count(F.lit(1)).alias("n")).withColumn("others", total - F.col("n"))
    used = ad_words(named.select("id", "funding_entity", "creative_body"), transcripts, ["funding_entity"]).distinct()
    counts = used.join(party, "funding_entity").groupBy("word", "affiliation_party").agg(F.count(F.lit(1)).alias("funders"))
    elsewhere = F.sum("funders").over(Window.partitionBy("word")) - F.col("funders")
    lead = F.col("funders") * F.greatest("others", F.lit(1)) - F.col("elsewhere") * F.col("n")
    scored = (
        counts.withColumn("elsewhere", elsewhere).join(sizes, "affiliation_party")
        .withColumn("lead", lead).filter(F.col("lead") > 0)
    )
    best = Window.partitionBy("affiliation_party").orderBy(F.desc("lead"), "word")
    party_share = F.col("funders") / F.col("n")
    other_share = F.when(F.col("others") > 0, F.col("elsewhere") / F.greatest("others", F.lit(1))).otherwise(0.0)
    return (
        scored.withColumn("word_rank", F.row_number().over(best)).filter(F.col("word_rank") <= k)
        .select("affiliation_party", "word_rank", "word", "funders", party_share.alias("party_share"),
                other_share.alias("other_share"), (party_share - other_share).alias("score"))
    )


def rising_words(daily: DataFrame, ads: DataFrame, transcripts: DataFrame, k: int = 20) -> DataFrame:
    """Per week, the ``k`` words whose share of all ad spend rose most over the week before.

    Weeks start on Monday. A word's share is that of the ads that have it, however often. Weeks
    without spend, and those after one, have no rows. Spend is summed exactly, and rises that agree
    to twelve decimals are ties, which go to the smaller word.
    """
    week = F.date_trunc("week", "delivery_day").cast("date").alias("week_start")
    spent = daily.groupBy("ad_id", week).agg(F.sum(F.col("spend_gbp_mid").cast("decimal(28,15)")).alias("spend"))
    totals = spent.groupBy("week_start").agg(F.sum("spend").alias("total")).filter("total > 0")
    heard = transcripts.groupBy("ad_id").agg(F.concat_ws(" ", F.collect_list("transcript")).alias("transcript"))
    used = ad_words(ads.select("id", "creative_body"), heard, ["id"]).withColumnRenamed("id", "ad_id")
    # One row per week: as few as the weeks the reports cover.
    shares = (
        spent.join(used, "ad_id").groupBy("week_start", "word").agg(F.count(F.lit(1)).alias("ads"), F.sum("spend").alias("spend"))
        .join(F.broadcast(totals), "week_start")
        .select("week_start", "word", "ads", (F.coalesce("spend", F.lit(0)).cast("double") / F.col("total").cast("double")).alias("share"))
    )
    earlier = Window.partitionBy("word").orderBy("week_start")
    last_week = F.date_sub("week_start", 7)
    previous = F.when(F.lag("week_start").over(earlier) == last_week, F.lag("share").over(earlier)).otherwise(0.0)
    rises = (
        shares.withColumn("previous_share", previous).withColumn("rise", F.col("share") - F.col("previous_share"))
        .withColumn("rounded", F.round("rise", 12)).filter("rounded > 0")
        .join(F.broadcast(totals.select(F.date_add("week_start", 7).alias("week_start"))), "week_start", "left_semi")
    )
    best = Window.partitionBy("week_start").orderBy(F.desc("rounded"), "word")
    return rises.withColumn("word_rank", F.row_number().over(best)).filter(F.col("word_rank") <= k).select(
        "week_start", "word_rank", "word", "ads", "share", "previous_share", "rise")
