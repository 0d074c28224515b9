"""Suggest party and stance labels for large funders nobody has labelled yet.

A naive Bayes over the words that a funder uses: in its name, its ads' texts and page names, and
in what is heard in its video ads. A word counts once for each funder, so a funder with many ads
doesn't drown the others, and words that no class stands out by hardly count. A funder's own label is taken out of the counts that judge it, so the
same step suggests labels for new funders and tells how right it would have been on known ones.

Everything is a Spark aggregation or equi-join. The word table has a count for each class of the
fixed lists, so no funder-by-class join is formed. What a word says depends on the word and on the
label taken out, so it is worked out once for each such pair and not for each funder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.affiliations import collapse_affiliations
from adtally.operators.funders import funder_spend
from adtally.session import checkpointed
from adtally.settings import DEFAULTS, PARTIES, STANCES

TEXT_COLUMNS = ["funding_entity", "creative_body", "creative_link_caption", "creative_link_description",
                "creative_link_title", "page_name"]
#: How many funders' worth of the general use of a word is mixed into each class.
SMOOTHING = 2.0
#: A word counts in full if some class's use of it is so many standard errors away from that of all
#: funders; below, its weight falls with the sixth power, so that thousands of common words don't outvote a telling one.
DISTINCT = 3.0


def funder_words(ads: DataFrame, transcripts: DataFrame | None = None, min_length: int = 3) -> DataFrame:
    """(funder, word): the distinct words of a named funder's ads."""
    named = ads.filter(F.col("funding_entity").isNotNull()).select("id", *TEXT_COLUMNS)
    texts = [named.select("funding_entity", F.concat_ws(" ", *TEXT_COLUMNS).alias("text"))]
    if transcripts is not None:
        heard = transcripts.select(F.col("ad_id").alias("id"), F.col("transcript").alias("text"))
        texts.append(named.select("id", "funding_entity").join(heard, "id").select("funding_entity", "text"))
    words = [t.select("funding_entity", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")) for t in texts]
    both = words[0] if len(words) == 1 else words[0].unionByName(words[1])
    return both.filter(F.length("word") >= min_length).distinct()


def most_likely(words: DataFrame, labels: DataFrame, candidates: DataFrame, classes: tuple[str, ...],
                label: str, name: str) -> DataFrame:
    """The most likely class (``name``) of each candidate funder and how sure that is, judged by other funders alone.

    ``labels`` holds (funding_entity, ``label``) of known funders. Candidates without a
    word that tells classes apart are left out: there is nothing to judge them by.
    """
    train = labels.filter(F.col(label).isin(*classes)).select("funding_entity", F.col(label).alias("own"))
    train = train.join(words, "funding_entity", "left_semi")
    sizes = dict(map(tuple, train.groupBy("own").count().collect()))  # one row a class
    table = words.join(train, "funding_entity").groupBy("word").agg(
        *(F.count_if(F.col("own") == c).alias(f"n{i}") for i, c in enumerate(classes)))
    # The label to take out: one that a user of the word has, or none (NULL) for funders without one.
    owners = F.array_compact(F.array(*(F.when(F.col(f"n{i}") > 0, F.lit(c)) for i, c in enumerate(classes))))
    table = table.select("*", F.explode(F.array_append(owners, F.lit(None).cast("string"))).alias("own"))
    own = [F.coalesce((F.col("own") == c).cast("int"), F.lit(0)) for c in classes]
    others = [F.col(f"n{i}") - own[i] for i in range(len(classes))]
    known = F.lit(sum(sizes.values())) - F.coalesce(F.col("own").isNotNull().cast("int"), F.lit(0))
    usual = sum(others, F.lit(0)) / F.greatest(known, F.lit(1))
    size = [F.lit(sizes.get(c, 0)) - own[i] for i, c in enumerate(classes)]
    gain = [F.log((n + SMOOTHING * usual) / (d + SMOOTHING) / usual) for n, d in zip(others, size)]
    error = [(n - d * usual) / F.sqrt(d * usual * (1 - usual) + 1e-9) for n, d in zip(others, size)]
    weight = F.least(F.lit(1.0), F.pow(F.greatest(*map(F.abs, error)) / DISTINCT, F.lit(6)))
    telling = (table.filter(sum(others, F.lit(0)) > 0).withColumn("weight", weight).filter(F.col("weight") > 0.01)
               .select("word", F.coalesce("own", F.lit("")).alias("without"), *((F.col("weight") * g).alias(f"g{i}") for i, g in enumerate(gain))))
    asked = words.join(candidates.select("funding_entity").join(train, "funding_entity", "left"), "funding_entity")
    scores = (
        asked.withColumn("without", F.coalesce("own", F.lit(""))).join(telling, ["word", "without"])
        .groupBy("funding_entity", "own").agg(*(F.sum(f"g{i}").alias(f"s{i}") for i in range(len(classes))))
    )
    total = F.array(*(F.struct((F.col(f"s{i}") + F.log(F.lit(sizes.get(c, 0)) - own[i] + 0.5)).alias("score"),
                               F.lit(c).alias("class")) for i, c in enumerate(classes)))
    best = scores.select("funding_entity", total.alias("all")).withColumn("best", F.array_max("all"))
    odds = F.aggregate("all", F.lit(0.0), lambda acc, x: acc + F.exp(x["score"] - F.col("best.score")))
    return best.select("funding_entity", F.col("best.class").alias(name), (1 / odds).alias(f"{name}_confidence"))


def unlabelled_large_funders(ads: DataFrame, aff: DataFrame,
                             min_spend: int = DEFAULTS.large_funder_min_spend) -> DataFrame:
    """Large named funders with no party and no stance label."""
    known = collapse_affiliations(aff).filter(
        F.col("affiliation_party").isNotNull() | F.col("affiliation_brexit").isNotNull()).select("funding_entity")
    return (
        funder_spend(ads)
        .filter(F.col("funding_entity").isNotNull() & (F.col("total_spend_upper") > min_spend))
        .join(known, "funding_entity", "left_anti")
    )


def suggest_funder_affiliation(ads: DataFrame, aff: DataFrame, candidates: DataFrame | None = None,
                               min_spend: int = DEFAULTS.large_funder_min_spend,
                               transcripts: DataFrame | None = None) -> DataFrame:
    """Suggested party and stance, with how sure they are, for each candidate funder; NULL without evidence.

    Candidates default to the large funders without any label. Training
    uses every named funder's collapsed labels.
    """
    words = checkpointed(funder_words(ads, transcripts))  # read several times for each label
    labels = collapse_affiliations(aff).filter(F.col("funding_entity").isNotNull())
    cands = candidates if candidates is not None else unlabelled_large_funders(ads, aff, min_spend)
    party = most_likely(words, labels, cands, PARTIES, "affiliation_party", "suggested_party")
    stance = most_likely(words, labels, cands, STANCES, "affiliation_brexit", "suggested_stance")
    return (
        cands.select("funding_entity", "total_spend_upper", "ads")
        .join(party, "funding_entity", "left")
        .join(stance, "funding_entity", "left")
    )


def label_suggestion_accuracy(ads: DataFrame, aff: DataFrame, transcripts: DataFrame | None = None) -> DataFrame:
    """How often the suggestion is right on known funders, per class and over all (class NULL).

    ``majority_accuracy`` is what always suggesting the most frequent class would reach.
    """
    labels = collapse_affiliations(aff).join(ads.select("funding_entity"), "funding_entity", "left_semi")
    # Only known funders teach and are judged. Their words are read several times for each label.
    words = checkpointed(funder_words(ads.join(labels.select("funding_entity"), "funding_entity", "left_semi"), transcripts))
    parts = []
    for label, column, classes in (("party", "affiliation_party", PARTIES), ("stance", "affiliation_brexit", STANCES)):
        judged = labels.filter(F.col(column).isNotNull()).select("funding_entity", column)
        got = judged.join(most_likely(words, labels, judged, classes, column, "guess"), "funding_entity", "left")
        counts = got.groupBy(column).agg(F.count(F.lit(1)).alias("funders"), F.count("guess").alias("suggested"),
                                         F.count_if(F.col("guess") == F.col(column)).alias("correct"))
        # The rest is on one row a class.
        most = counts.agg(F.min(F.struct(-F.col("funders"), F.col(column)))[column]).scalar()
        majority = F.when(F.col(column) == most, F.col("funders")).otherwise(0)
        summed = counts.withColumn("majority", majority).rollup(column).agg(
            *(F.sum(c).alias(c) for c in ("funders", "suggested", "correct", "majority"))).filter(F.col("funders").isNotNull())
        parts.append(summed.select(
            F.lit(label).alias("label"), F.col(column).alias("class"), "funders", "suggested", "correct",
            (F.col("correct") / F.col("funders")).alias("accuracy"), (F.col("majority") / F.col("funders")).alias("majority_accuracy")))
    return parts[0].unionByName(parts[1])
