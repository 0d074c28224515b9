"""Best-two-fit packing of documents into token sequences.

Only lengths matter for packing, and there are no more of them than tokens in a sequence. So
the plan is made for the histogram of lengths, which stays that small for any number of
documents: a bin is filled greedily, then its smallest document gives way to two unpacked ones
that fit the gap more tightly, and the bin is repeated while its lengths last. Every document
then finds its place by its rank among documents of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.batches import slices
from adtally.llm.byte_bpe import byte_bpe

RANKED_TOGETHER = 20_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text", end_id: int = 0) -> DataFrame:
    """The token ids of every document, in pieces of at most ``capacity`` ids.

    A document's ids end with ``end_id``; NULL and empty texts have only that. Only longer
    documents are cut, and their first piece takes what full pieces leave over. Columns: the
    document's id, ``piece`` (from 0), ``start`` (its ids before the piece), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers).
    """
    columns = [id_column, "piece", "start", "length", "ids"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_bpe(tokenizer_path)
        for batch in batches:
            names, at = batch.iloc[:, 0], 0
            for texts in slices([t or "" for t in batch.iloc[:, 1]]):
                rows = []
                for name, ids in zip(names[at:at + len(texts)], encoder.encode(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    rows += [(name, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                at += len(texts)
                yield pd.DataFrame(rows, columns=columns)

    # Ids pass as text, as pandas would turn integers beside a NULL into inexact numbers.
    return (docs.select(F.col(id_column).cast("string"), text_column)
            .mapInPandas(pieces, f"`{id_column}` string, piece int, start long, length long, ids binary")
            .withColumn(id_column, F.col(id_column).cast(docs.schema[id_column].dataType)))


def plan_bins(counts: dict[int, int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """The lengths of a bin and how many such bins to fill, until all lengths are used up."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    sizes = np.arange(capacity + 1)
    while left.any():
        bin_, gap, rest = [], capacity, left.copy()
        fits = np.maximum.accumulate(np.where(rest > 0, sizes, 0))
        while size := int(fits[gap]):
            bin_.append(size)
            gap -= size
            rest[size] -= 1
            if not rest[size]:
                fits = np.maximum.accumulate(np.where(rest > 0, sizes, 0))
        if gap:
            room = gap + bin_[-1]
            one = np.flatnonzero(rest[:room])
            two = fits[room - one]
            same = (two == one) & (rest[one] < 2)
            two[same] = fits[one[same] - 1]
            pairs = np.where(two > 0, one + two, 0)
            if len(one) and pairs.max() > bin_[-1]:
                best = int(pairs.argmax())
                bin_[-1:] = sorted((int(one[best]), int(two[best])), reverse=True)
        need = Counter(bin_)
        times = min(int(left[size]) // n for size, n in need.items())
        for size, n in need.items():
            left[size] -= n * times
        yield bin_, times


def _places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length and first rank in one number, first rank, first sequence, offset), sorted."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for bin_, times in plan_bins(counts, capacity):
        offset = 0
        for length in bin_:
            rows.append((length << 40 | used[length], used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T


def assign_sequences(pieces: DataFrame, capacity: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; no gaps within a sequence.

    ``pieces`` is read more than once, so it should be a stored table. Equal lengths may make up
    most rows: they are ranked in blocks by a hash of the piece, and blocks follow each other.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = _places(counts, capacity)
    blocks = sum(counts.values()) // RANKED_TOGETHER + 1
    placed = pieces.withColumn("_block", F.pmod(F.xxhash64(id_column, "piece"), F.lit(blocks)))
    within = Window.partitionBy("length", "_block").orderBy(id_column, "piece")
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("length", "_block").count()
               .select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, first, sequence, offset = places
        at = np.searchsorted(keys, length.to_numpy() << 40 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at], "offset": offset[at]})

    return (placed.withColumn("_rank", F.row_number().over(within) - 1).join(offsets, ["length", "_block"])
            .withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
