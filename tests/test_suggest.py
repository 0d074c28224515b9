"""Funder label suggestion recovers labels from words on held-out funders."""

import datetime as dt

from pyspark.sql import functions as F

from adtally.operators.suggest import label_suggestion_accuracy, suggest_funder_affiliation
from adtally.schemas import AD_TRANSCRIPTS, ADS, AFFILIATIONS

# Made-up vocabularies: each party's ads use mostly its own words.
WORDS = {
    "green": "climate rivers solar wildlife",
    "labour": "wages unions nurses housing",
    "conservative": "business taxes police borders",
}


def _frames(spark):
    ads, labels = [], []
    n = 0
    for party, vocab in WORDS.items():
        for f in range(10):
            funder = f"{party} funder {f}"
            labels.append((funder, party, "remain" if party != "conservative" else "leave", dt.datetime(2019, 1, 1)))
            for a in range(4):
                n += 1
                text = f"{vocab} vote today {'again' * (a % 2)}"
                ads.append((n, None, text, None, None, None, None, None, "GBP", None, "1", "page",
                            funder, 0, 20000, 0, 10, dt.datetime(2019, 11, 1), 21, True, None))
    return spark.createDataFrame(ads, ADS), spark.createDataFrame(labels, AFFILIATIONS)


def test_held_out_accuracy(spark):
    ads, aff = _frames(spark)
    held = aff.filter(F.col("funding_entity").endswith("funder 9") | F.col("funding_entity").endswith("funder 8"))
    train = aff.join(held.select("funding_entity"), "funding_entity", "left_anti")
    cands = ads.groupBy("funding_entity").agg(F.sum("spend_upper").alias("total_spend_upper"),
                                              F.count("*").alias("ads")).join(held.select("funding_entity"), "funding_entity")
    got = suggest_funder_affiliation(ads, train, cands).join(held, "funding_entity").collect()
    assert len(got) == 6
    assert all(r.suggested_party == r.affiliation_party for r in got)
    assert all(r.suggested_stance == r.affiliation_brexit for r in got)
    assert all(0.5 < r.suggested_party_confidence <= 1.0 for r in got)


def test_default_candidates_are_unlabelled_large_funders(spark):
    ads, aff = _frames(spark)
    unlabelled = aff.filter(~F.col("funding_entity").endswith("funder 0"))
    got = suggest_funder_affiliation(ads, unlabelled).collect()
    assert sorted(r.funding_entity for r in got) == sorted(f"{p} funder 0" for p in WORDS)


def test_accuracy_on_known_funders(spark):
    ads, aff = _frames(spark)
    # One more party, with a single funder: nobody else can speak for it.
    extra = spark.createDataFrame([("conservative funder 0", "snp", None, None)], AFFILIATIONS)
    got = {(r.label, r["class"]): r for r in label_suggestion_accuracy(ads, aff.unionByName(extra)).collect()}
    assert set(got) == {("party", c) for c in ("green", "labour", "conservative", "snp", None)} | {
        ("stance", c) for c in ("leave", "remain", None)}
    total = got["party", None]
    assert (total.funders, total.correct) == (30, 29) and got["party", "snp"].correct == 0
    assert total.majority_accuracy == 1 / 3 and got["party", "green"].majority_accuracy == 1.0  # ties go to the smaller name
    assert got["stance", None].correct == 30


def test_texts_are_split_into_words_once(spark):
    ads, aff = _frames(spark)
    plan = label_suggestion_accuracy(ads, aff)._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan


def test_transcripts_speak_where_texts_are_silent(spark):
    ads, aff = _frames(spark)
    heard = ads.select(F.col("id").alias("ad_id"), F.upper("creative_body").alias("transcript"))
    silent = ads.withColumn("creative_body", F.lit("vote today"))
    # The made-up funder names hold the party; they are replaced by numbers.
    number = F.crc32("funding_entity").cast("string")
    silent, aff = silent.withColumn("funding_entity", number), aff.withColumn("funding_entity", number)
    total = lambda frame: {r.label: r for r in frame.filter("class IS NULL").collect()}["party"]
    assert total(label_suggestion_accuracy(silent, aff, heard)).correct == 30
    without = total(label_suggestion_accuracy(silent, aff))
    assert without.suggested == 0 and without.accuracy == 0  # no evidence, no suggestion
