"""Hard negatives: rows of other labels that score close below an anchor's own best matches.

Vectors are kept in blocks with summaries: for each of 1, 4 and 16 segments, its mean and its
deviation from it. The products of two vectors' means, plus or minus those of their deviations,
bound their inner product. A search closes pairs whose bounds can't reach what is asked, first
by the coarse summaries, then by finer ones, and scores only the rest exactly.

Anchors go to the blocks in parts of bounded size, so vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.storage import stored

SEGMENTS = (1, 4, 16)
BLOCK_ROWS = 4096
#: Anchors that go to the tasks at once.
PART_ROWS = 20_000
#: Pairs whose bounds are held at once.
TILE = 1 << 20
BLOCK = "n int, dim int, ids binary, labels binary, vectors binary, means binary, deviations binary"


def summarise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of every vector's segments, coarse ones first.

    Both are scaled, so that plain products of them add up to the bounds.
    """
    means, deviations = [], []
    for segments in SEGMENTS:
        for part in np.array_split(vectors.astype(float), min(segments, vectors.shape[1]), axis=1):
            mean = part.mean(axis=1)
            means.append(mean * np.sqrt(part.shape[1]))
            deviations.append(np.linalg.norm(part - mean[:, None], axis=1))
    return np.stack(means, axis=1), np.stack(deviations, axis=1)


@dataclass
class Summarised:
    """Vectors with ids, labels and summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def read(cls, row) -> Summarised:
        table = lambda data, kind: np.frombuffer(data, kind).reshape(row.n, -1)
        return cls(np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64), table(row.vectors, np.int64),
                   table(row.means, float), table(row.deviations, float))

    def rows(self, some) -> Summarised:
        return Summarised(*(x[some] for x in (self.ids, self.labels, self.vectors, self.means, self.deviations)))


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a whole vector, as ``id``, ``label`` and ``vector``."""
    name, label, vector = vectors.columns[:3]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~x.cast("double").isin(float("inf"), float("-inf"), float("nan")))
    return (vectors.where(F.col(label).isNotNull() & F.col(name).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(name).alias("id"), F.xxhash64(F.col(label).cast("string")).alias("label"),
                    F.col(vector).cast("array<bigint>").alias("vector")))


def summary_blocks(usable: DataFrame) -> DataFrame:
    """The vectors packed into blocks as they lie, those of equal dimension together."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple]] = {}

        def block(dim: int) -> pd.DataFrame:
            ids, labels, vectors = zip(*held.pop(dim))
            matrix = np.stack(vectors).astype(np.int64)
            arrays = np.array(ids, np.int64), np.array(labels, np.int64), matrix, *summarise(matrix)
            return pd.DataFrame([(len(ids), dim, *(x.tobytes() for x in arrays))], columns=[c.split()[0] for c in BLOCK.split(", ")])

        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                held.setdefault(len(row[2]), []).append(row)
                if len(held[len(row[2])]) == BLOCK_ROWS:
                    yield block(len(row[2]))
        for dim in list(held):
            yield block(dim)

    return usable.mapInPandas(pack, BLOCK)


class BestInBands:
    """The best few scores of each anchor in each of its bands, ties to smaller ids.

    ``low`` and ``high`` bound the scores of each anchor's bands, both included. Candidates have
    the anchor's label, or any other one.
    """

    def __init__(self, anchors: Summarised, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.anchors, self.low, self.high, self.same_label, self.k = anchors, low, high, same_label, k
        self.best = pd.DataFrame({c: np.empty(0, np.int64) for c in ("slot", "id", "score")})
        self.least = low.copy()  # what a score must reach to count, as far as is known

    def meet(self, block: Summarised) -> None:
        step = max(1, TILE // max(1, len(self.anchors.ids)))
        for at in range(0, len(block.ids), step):
            self._meet(block.rows(slice(at, at + step)))

    def _meet(self, rows: Summarised) -> None:
        anchors = self.anchors
        least, most = self.least.min(axis=1), self.high.max(axis=1)
        open_ = (rows.labels[:, None] == anchors.labels) == self.same_label
        open_ &= rows.ids[:, None] != anchors.ids
        at = 0
        for segments in SEGMENTS:
            some = np.flatnonzero(open_.any(axis=1))
            here = slice(at, at + min(segments, rows.vectors.shape[1]))
            middle = rows.means[some, here] @ anchors.means[:, here].T
            spread = rows.deviations[some, here] @ anchors.deviations[:, here].T
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding must not close a pair
            open_[some] &= (middle + spread >= least) & (middle - spread <= most)
            at = here.stop
        some = np.flatnonzero(open_.any(axis=1))
        row, anchor = np.nonzero(open_[some])
        scores = _products(rows.vectors[some], anchors.vectors)[row, anchor]
        found = [self.best]
        for band in range(self.low.shape[1]):
            fits = (scores >= self.least[anchor, band]) & (scores <= self.high[anchor, band])
            found.append(pd.DataFrame({"slot": anchor[fits] * self.low.shape[1] + band, "id": rows.ids[some][row[fits]],
                                       "score": scores[fits]}))
        if sum(map(len, found[1:])):
            self._keep(pd.concat(found))

    def _keep(self, found: pd.DataFrame) -> None:
        found = found.sort_values(["slot", "score", "id"], ascending=[True, False, True]).drop_duplicates(["slot", "id"])
        place = found.groupby("slot").cumcount()
        self.best = found[place < self.k]
        last = found[place == self.k - 1]
        np.maximum.at(self.least.reshape(-1), last["slot"].to_numpy(), last["score"].to_numpy())


def _products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products: floating point is quicker, where it has digits enough."""
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * rows.shape[1]
    if largest < 2**53:
        return (rows.astype(float) @ anchors.T.astype(float)).astype(np.int64)
    return rows @ anchors.T


def _search(blocks: DataFrame, anchors: Summarised, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """(``anchor``, ``band``, ``rank``, ``id``, ``score``) of the best candidates; anchors and bands by place."""
    bands = low.shape[1]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestInBands(anchors, low, high, same_label, k)
        for batch in batches:
            for row in batch.itertuples(index=False):
                best.meet(Summarised.read(row))
        yield best.best

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    found = (blocks.where(F.col("dim") == anchors.vectors.shape[1]).mapInPandas(search, "slot long, id long, score long")
             .groupBy("slot", "id").agg(F.max("score").alias("score")))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select((F.col("slot") / bands).cast("int").alias("anchor"), F.pmod("slot", F.lit(bands)).cast("int").alias("band"),
                    "rank", "id", "score"))


def _parts(anchors: DataFrame) -> Iterator[Summarised]:
    """The anchors, one for each id, in parts of about ``PART_ROWS``, each of one dimension."""
    one = stored(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*"), "anchors")
    sizes = one.groupBy(F.size("vector").alias("dim")).count().collect()
    for dim, count in sorted(map(tuple, sizes)):
        parts = -(-count // PART_ROWS)
        for part in range(parts):
            here = one.where((F.size("vector") == dim) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).toPandas()
            if len(here):
                matrix = np.stack(here["vector"]).astype(np.int64)
                yield Summarised(here["id"].to_numpy(), here["label"].to_numpy(), matrix, *summarise(matrix))


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """For each anchor and each of its best matches of its own label, the best rows of other labels
    whose scores are between ``least_percent`` and ``most_percent`` of that match's.

    Both tables have an id, a label and a vector of whole numbers as their first three columns. A
    score is the inner product; higher ones come first, ties by smaller id. An anchor's own id is
    no candidate. Rows with a NULL id or label, or a vector that is NULL, empty or has NULL or
    non-finite components, take no part; vectors meet only those of equal dimension. An id given
    more than once counts once, with its best score; as an anchor, with its smallest vector.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.
    """
    blocks = stored(summary_blocks(_usable(vectors)), "vector-summaries")
    spark, results = vectors.sparkSession, []
    for part in _parts(_usable(anchors)):
        n = len(part.ids)
        widest = np.full((n, 1), np.iinfo(np.int64).max)
        best = _search(blocks, part, -widest, widest, True, positives).toPandas()  # a few rows for each anchor
        score, match = np.zeros((n, positives), np.int64), np.zeros((n, positives), np.int64)
        low, high = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64)  # empty bands
        place = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
        score[place], match[place] = best["score"], best["id"]
        low[place], high[place] = -(-least_percent * score[place] // 100), most_percent * score[place] // 100
        found = _search(blocks, part, low, high, False, negatives)
        names = spark.createDataFrame(pd.DataFrame({
            "anchor": place[0], "band": place[1], "anchor_id": part.ids[place[0]], "positive_id": match[place],
            "positive_score": score[place]}), "anchor int, band int, anchor_id long, positive_id long, positive_score long")
        results.append(stored(found.join(names, ["anchor", "band"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, results) if results else empty
