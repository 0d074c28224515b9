"""License scans by diagonal voting, with DataFrame functions only.

Every rolling run of three words of a document is hashed and joined to the positions of the
same run in license texts. Matches of one copied passage lie on one diagonal (document
position minus template position); an inserted or missing word moves the rest to a
neighbouring one. Diagonals are counted, neighbours merged, and a span stands if enough of the
template was found in a stretch of about the template's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose every place counts, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Openings of well-known license notices, and their labels. Of one-line notices only the words
#: that name the license, as those around them vary.
NOTICES = (
    ("mit", "mit license"),
    ("mit", "mit licensed"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)


def words_of(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def _grams(words: Column, short: list[str]) -> Column:
    """(position, hash) of each run of three words, and of each two that start like a short phrase."""

    def longer(word: Column, i: Column) -> Column:
        third = F.get(words, i + 2)
        return F.when(third.isNotNull(), F.xxhash64(word, F.get(words, i + 1), third))

    def shorter(word: Column, i: Column) -> Column:
        return F.when(word.isin(short) & F.get(words, i + 1).isNotNull(), F.xxhash64(word, F.get(words, i + 1)))

    both = [F.transform(words, longer)]
    if short:
        both.append(F.when(F.arrays_overlap(words, F.array(*map(F.lit, short))), F.transform(words, shorter)))
    return F.concat(*(F.coalesce(x, F.array().cast("array<bigint>")) for x in both))


def _templates(docs: DataFrame, phrases: dict[str, str], notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """One row for each gram of each template; a few hundred rows, set by the parameters."""
    rows = [(label, text.split(), True) for text, label in phrases.items()]
    rows += [(label, text.split(), False) for label, text in notices]
    if any(len(words) < 2 for _, words, _ in rows):
        raise ValueError("a phrase or notice needs two words at least")
    grams = [(label, n, phrase, at, words[at:at + GRAM], max(1, len(words) - GRAM + 1), len(words))
             for n, (label, words, phrase) in enumerate(rows) for at in range(max(1, len(words) - GRAM + 1))]
    table = docs.sparkSession.createDataFrame(
        grams, "label string, template int, phrase boolean, at int, gram array<string>, n_grams int, n_words int")
    hashed = F.when(F.size("gram") == 2, F.xxhash64(F.get("gram", F.lit(0)), F.get("gram", F.lit(1)))).otherwise(
        F.xxhash64(*(F.get("gram", F.lit(i)) for i in range(GRAM))))
    return table.withColumn("hash", hashed).drop("gram")


def license_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES,
                  least_cover: float = 0.7, drift: int = 3) -> DataFrame:
    """Verified spans: ``doc`` (id and hash of the text), ``label``, ``phrase``, first and last
    word, and ``cover``, the share of the template that was found.

    Each place of a phrase is a span. Rows equal in id and text are one document here.
    """
    short = sorted({p.split()[0] for p in phrases if len(p.split()) == 2}
                   | {t.split()[0] for _, t in notices if len(t.split()) == 2})
    words = docs.select(document_key(id_column, text_column).alias("doc"), words_of(F.col(text_column)).alias("words"))
    grams = words.select("doc", F.size("words").alias("size"), F.posexplode(_grams(F.col("words"), short)).alias("pos", "hash"))
    found = (grams.where(F.col("hash").isNotNull())
             .join(F.broadcast(_templates(docs, phrases, notices)), "hash")
             .withColumn("pos", F.col("pos") % F.col("size")).distinct())
    diagonals = (found.groupBy("doc", "label", "template", "phrase", "n_grams", "n_words", (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last")))
    along = Window.partitionBy("doc", "template").orderBy("diagonal")
    whole = F.col("phrase") | (F.col("n_grams") == 1)  # one run has no rest that could have moved
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(whole, 0).otherwise(drift)
    merged = (diagonals.withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
              .groupBy("doc", "label", "template", "phrase", "n_grams", "n_words", "run")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    cover = F.least(F.lit(1.0), F.col("votes") / F.col("n_grams"))
    width = F.col("last") - F.col("first") + F.least(F.col("n_words"), F.lit(GRAM))
    return (merged.where((cover >= least_cover) & (width <= 1.5 * F.col("n_words") + drift))
            .select("doc", "label", "phrase", F.col("first").cast("long"),
                    (F.col("first") + width - 1).cast("long").alias("last"), cover.alias("cover")))


def document_key(id_column: str, text_column: str) -> Column:
    """Tells documents apart by id and text, where an id is missing or occurs twice."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))


def license_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """One row for each document: its words, the places of base phrases, all labels and a score.

    The score is the best cover of any template, 0 without one. NULL and empty texts have no
    words. ``settings`` are those of ``license_spans``.
    """
    place = F.when(F.col("phrase"), F.col("first"))
    spans = license_spans(docs, id_column, text_column, **settings).groupBy("doc").agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base"), F.collect_set("label").alias("all"),
        F.max("cover").alias("score"))
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return (docs.select(F.col(id_column), document_key(id_column, text_column).alias("_doc"),
                        F.size(words_of(F.col(text_column))).cast("long").alias("n_words"))
            .join(spans, F.col("_doc").eqNullSafe(F.col("doc")), "left")
            .select(id_column, "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    joined("base").alias("base_labels"), joined("all").alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
