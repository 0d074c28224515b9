"""Line dedup: repeated runs of lines, found with a suffix array over line ids.

Suffixes (a document's lines from some line on) are ranked by their first line, then by their
first two, four and so on: each rank joins that of the suffix so many lines later, and sorting
the pairs numbers them anew. Suffixes that nothing else equals drop out. Ranking stops at the
depth that a run needs to reach the least number of words, however long the documents are.

Suffixes that share their first lines lie together in the array. Such an interval, at the depth
at which a run has enough words, is one repeated passage: its first copy stays and the lines of
later ones are deleted. Longer repeated runs are the union of such passages.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.storage import stored

LINES = "array<struct<line:int,hash:long,runs:array<struct<start:int,size:int>>>>"


def _runs(words: list[int], least: int) -> list[list[tuple[int, int]]]:
    """For each line, the shortest runs with enough words that start or that end there."""
    runs: list[list[tuple[int, int]]] = [[] for _ in words]
    end = total = 0
    for start, n in enumerate(words):
        while total < least and end < len(words):
            total += words[end]
            end += 1
        if total < least:
            break
        runs[start].append((start, end - start))
        total -= n
    start, total = 0, 0
    for last, n in enumerate(words):
        total += n
        while total - words[start] >= least:
            total -= words[start]
            start += 1
        if total >= least and (start, last + 1 - start) not in runs[start]:
            runs[start].append((start, last + 1 - start))
    return runs


def _lines(text: Column, least_words: int) -> Column:
    """The lines that have a word, numbered from 0, compared without surrounding blanks."""

    @F.pandas_udf(LINES)
    def lines(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found = [x for line in (text or "").encode().split(b"\n") if (x := line.strip())]
            runs = _runs([len(x.split()) for x in found], least_words)
            out.append([{"line": i, "hash": xxhash.xxh3_64_intdigest(x) - (1 << 63),
                         "runs": [{"start": a, "size": n} for a, n in runs[i]]} for i, x in enumerate(found)])
        return pd.Series(out, dtype=object)

    return lines(text)


def _ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Suffixes whose keys are shared, with the keys' place in sorted order as their ``rank``."""
    shared = suffixes.groupBy(*keys).count().where("count > 1").select(*keys)
    ranks = stored(shared.orderBy(*keys).withColumn("place", F.monotonically_increasing_id()), "ranks")
    return stored(suffixes.join(ranks, list(keys)).select("doc", "line", F.col("place").alias("rank")), "suffixes")


def _later(suffixes: DataFrame, lines: Column | int, name: str) -> DataFrame:
    """Each suffix's rank, held by the suffix so many lines earlier."""
    return suffixes.select("doc", (F.col("line") - lines).alias("line"), F.col("rank").alias(name))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 50) -> DataFrame:
    """Later copies of repeated runs: ``doc`` (id and hash of the text), ``start`` and ``size``.

    Lines count from 0 without blank ones. The first copy is that of the smallest id, then of
    the smallest line. Where a run overlaps its own first copy, only the rest is a later copy.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    lines = stored(docs.select(key.alias("doc"), F.explode(_lines(F.col(text_column), least_words)).alias("x"))
                   .select("doc", "x.*"), "lines")
    runs = lines.select("doc", F.explode("runs").alias("run")).select("doc", F.col("run.start").alias("line"), F.col("run.size").alias("size"))
    suffixes, depth, found = _ranked(lines, "hash"), 1, None
    while depth <= least_words and not suffixes.isEmpty():
        # Two overlapping halves of this depth cover a run of up to twice as many lines.
        here = runs.where((F.col("size") >= depth) & (F.col("size") < 2 * depth)).join(suffixes, ["doc", "line"])
        halves = (here.withColumn("at", F.col("line") + F.col("size") - depth)
                  .join(suffixes.select("doc", F.col("line").alias("at"), F.col("rank").alias("second")), ["doc", "at"])
                  .select("doc", F.col("line").alias("start"), "size", F.lit(depth).alias("depth"), "rank", "second"))
        found = halves if found is None else found.union(halves)
        suffixes = _ranked(suffixes.join(_later(suffixes, depth, "second"), ["doc", "line"]), "rank", "second") \
            if 2 * depth <= least_words else suffixes.limit(0)
        depth *= 2
    if found is None:
        return runs.select("doc", F.col("line").alias("start"), "size").limit(0)
    interval = ["size", "depth", "rank", "second"]
    found = stored(found, "runs")
    first = found.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    kept_until = F.when(F.col("first.doc") == F.col("doc"), F.col("first.start") + F.col("size")).otherwise(0)
    start = F.greatest("start", kept_until)
    return (found.join(first, interval).where(F.struct("doc", "start") > F.col("first"))
            .select("doc", start.alias("start"), (F.col("start") + F.col("size") - start).alias("size"))
            .where("size > 0"))


def _without(text: str, runs) -> tuple[str, int]:
    """The text without the lines of ``runs`` and the blank lines after them, and their number."""
    gone = {i for run in runs for i in range(run["start"], run["start"] + run["size"])}
    out, number, deleted = [], -1, False
    for line in text.split("\n"):
        if line.encode().strip():
            number += 1
            deleted = number in gone
        if not deleted:
            out.append(line)
    return "\n".join(out), len(gone)


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           least_words: int = 50, count_column: str = "n_deleted_lines") -> DataFrame:
    """``docs`` without later copies of runs of lines that have ``least_words`` words or more.

    Adds the number of deleted lines as ``count_column``. A text that was a copy throughout is
    left empty. NULL texts stay NULL. Rows equal in id and text are one document and come out
    alike.
    """

    @F.pandas_udf("text string, n int")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, r) if t and r is not None else (t, 0) for t, r in zip(texts, runs)], columns=["text", "n"])

    copies = (repeated_runs(docs, id_column, text_column, least_words).distinct()
              .groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("runs")))
    row = F.col("row")  # all columns of docs in one, so none can clash with those added here
    same = row[id_column].eqNullSafe(F.col("doc.id")) & (F.xxhash64(row[text_column]) == F.col("doc.text"))
    return (docs.select(F.struct("*").alias("row")).join(copies, same, "left").withColumn("cut", cut(row[text_column], "runs"))
            .select(*((F.col("cut.text") if c == text_column else row[c]).alias(c) for c in docs.columns),
                    F.col("cut.n").alias(count_column)))
