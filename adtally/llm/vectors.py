"""Nearest vectors by randomly rotated one-bit codes.

A block's vectors are centred, scaled to length one, rotated at random and cut to one bit a
dimension. From the packed bits and two scalars a vector, inner products with a query can be
estimated, with a bound on the error. Only vectors whose lower bound beats the k-th best upper
bound are compared exactly. Blocks of queries meet blocks of vectors in a shuffle join, so no
process ever holds all of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.storage import stored

#: Into so many groups the blocks of vectors are dealt; each group gets one copy of the queries.
GROUPS = 96
QUERIES_AT_ONCE = 64
INDEX = "n int, dim int, ids binary, vectors binary, codes binary, norms binary, fit binary, centre binary"


def _rotation(dim: int, bits: int, seed: int) -> np.ndarray:
    """``dim`` orthonormal rows in ``bits`` dimensions: a random rotation of padded vectors."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dim)))[0].T


def _code(ids: tuple[int, ...], vectors: np.ndarray, bits: int, seed: int) -> tuple:
    """A row of the index: the vectors with their codes, norms, and how well each code fits."""
    rotation = _rotation(vectors.shape[1], bits, seed)
    centre = vectors.mean(axis=0)
    norms = np.linalg.norm(vectors - centre, axis=1)
    units = (vectors - centre) / np.maximum(norms, 1e-300)[:, None] @ rotation
    fit = np.maximum(np.abs(units).sum(axis=1) / np.sqrt(bits), 1e-9)
    arrays = (np.array(ids, np.int64), vectors, np.packbits(units > 0, axis=1), norms, fit, centre)
    return (*vectors.shape, *(x.tobytes() for x in arrays))


class CodedBlock:
    """A row of the index, read for searching."""

    def __init__(self, row, bits: int, seed: int):
        self.ids = np.frombuffer(row.ids, np.int64)
        self.vectors = np.frombuffer(row.vectors).reshape(row.n, row.dim)
        self.codes = np.frombuffer(row.codes, np.uint8).reshape(row.n, -1)
        self.norms, self.fit, self.centre = map(np.frombuffer, (row.norms, row.fit, row.centre))
        self.rotation, self.bits = _rotation(row.dim, bits, seed), bits
        self.signs = np.unpackbits(self.codes, axis=1).astype(np.float32).T * 2 - 1

    def bounds(self, queries: np.ndarray, sure: float) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the squared distances, one row a query; ``sure`` widens the error bound."""
        apart = queries - self.centre
        norms = np.linalg.norm(apart, axis=1)[:, None]
        turned = apart / np.maximum(norms, 1e-300) @ self.rotation
        estimate = norms * (turned.astype(np.float32) @ self.signs) / np.sqrt(self.bits) / self.fit
        error = sure * norms * np.sqrt(np.maximum(0, 1 - self.fit**2)) / self.fit / np.sqrt(self.bits - 1)
        around = self.norms**2 + norms**2
        return around - 2 * self.norms * (estimate + error), around - 2 * self.norms * (estimate - error)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, sure: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and exact distances of the ``k`` nearest others, ties to smaller ids."""
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            for query_id, query, low, high in zip(query_ids[some], queries[some], *self.bounds(queries[some], sure)):
                other = self.ids != query_id
                high = high[other]
                worst = np.partition(high, k - 1)[k - 1] if len(high) > k else np.inf
                at = np.flatnonzero(other & (low <= worst))
                exact = np.sqrt(((self.vectors[at] - query) ** 2).sum(axis=1))
                best = np.lexsort((self.ids[at], exact))[:k]
                yield self.ids[at][best], exact[best]


def _usable(df: DataFrame) -> DataFrame:
    """One (id, vector) for each id; see ``nearest_vectors``."""
    name, vector = df.columns[:2]
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
    return (df.select(F.col(name).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & good).groupBy("id").agg(F.min("vector").alias("vector")))


def _blocks(vectors: DataFrame, rows: int, bits: int, seed: int) -> DataFrame:
    """Coded blocks of at most ``rows`` vectors of one dimension each."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dim: int) -> pd.DataFrame:
            ids, data = zip(*held.pop(dim))
            return pd.DataFrame([_code(ids, np.stack(data), bits, seed)], columns=[x.split()[0] for x in INDEX.split(", ")])

        for batch in batches:
            for name, vector in batch.itertuples(index=False):
                held.setdefault(len(vector), []).append((name, vector))
                if len(held[len(vector)]) == rows:
                    yield block(len(vector))
        for dim in list(held):
            yield block(dim)

    return vectors.mapInPandas(pack, INDEX)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, bits: int = 256, sure: float = 3.0,
                    block_rows: int = 8192, seed: int = 7) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, by Euclidean distance.

    Both have an id and a vector as their first two columns. A query's own id is no candidate.
    Vectors that are NULL, zero or hold NULL or non-finite components take no part; vectors meet
    only those of equal dimension; an id given more than once counts with its smallest vector.
    ``bits`` is a multiple of 8 and no less than the dimension. Columns: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score`` (the exact distance).
    """
    index = stored(_blocks(_usable(vectors), block_rows, bits, seed)
                   .withColumn("block", F.monotonically_increasing_id()), "vector-index")
    slots = min(GROUPS, max(1, index.count()))
    asked = (_blocks(_usable(queries).coalesce(1 + queries.count() // block_rows), block_rows, bits, seed)
             .select("dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                     F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block, ids = CodedBlock(row, bits, seed), np.frombuffer(row.q_ids, np.int64)
                vectors = np.frombuffer(row.q_vectors).reshape(len(ids), row.dim)
                found, scores = zip(*block.nearest(ids, vectors, k, sure))
                yield pd.DataFrame({"query_id": np.repeat(ids, list(map(len, found))), "vec_id": np.concatenate(found),
                                    "score": np.concatenate(scores)})

    dealt = index.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    # Copies of the queries compress so well that they look small enough to broadcast, which would gather them on the driver.
    return (dealt.hint("merge").join(asked, ["dim", "slot"]).mapInPandas(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
