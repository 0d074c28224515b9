"""N-gram Jaccard join: near-duplicate documents by their sets of word shingles.

Documents with equal sets are one node. A node's shingles are put in one global order, rarest
first, and two similar nodes must share one among the first fifth (the prefix). Nodes that
share a prefix shingle are candidates unless their sizes, the shingle's positions or their
parities by shingle range rule out the required overlap. The rest are verified on whole sets,
once a pair. Most nodes that share a shingle do so by chance: they are left out as soon as the
shingle's nodes are together, so that what follows grows with the near copies only.

A group of n near copies has up to n² pairs, so most candidates wait. First each node meets a few
neighbours under its shared shingles. What is linked needs no comparison inside, so from then on only
nodes of different components meet: a few under each shingle, then ever more, at last all. Most have
joined a component by the time that many would meet. No link between components can be missed, so they
are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.batches import slices
from adtally.llm.components import components
from adtally.llm.storage import discard, scratch, stored, writing
from adtally.operators.sizing import broadcast_if_small

WORDS = 5
PERCENT = 80
#: Counters for shingles, a byte each. Many shingles share one, so the load that most of them have is taken off.
#: The fewer share one, the better rare shingles are told from those that a few unlike documents have.
BUCKETS = 1 << 24
#: Parts of the counters that are summed apart.
PARTS = 64
#: Steps of a counter for each doubling of its count.
STEPS = 8
SLICE_ROWS = 50_000
#: Nodes next to each other under a shingle that are held against one another at once.
NEIGHBOURS = 4
#: Of so many nodes that a node meets, in random order, it first tries a few that may be similar.
FIRST_MET = 16
FIRST_PARTNERS = 3
#: Of a shingle's nodes, those outside its largest component meet about so many, and so many times more in each round.
REACH = 16
#: Up to so many pairs of hashes go to every executor (under 50 MB).
BROADCAST_ROWS = 1_000_000
#: Ranges of hashes. Of each, a node keeps one bit: whether it has an odd number of shingles there.
RANGES = 1024
#: Odd multipliers, one for each word of a shingle.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                    0x85EBCA77C2B2AE63], dtype=np.uint64)


def shingles_of(text: str | None) -> np.ndarray:
    """Hashes of a text's five-word shingles in order; of all its words together, if fewer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed += hashes[i:len(hashes) - size + 1 + i] * FACTORS[i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= FACTORS[0]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    return np.unique(shingles_of(text))


def _shingle_counts(docs: DataFrame, text_column: str) -> list[bytes]:
    """How much oftener than usual shingles of each hash bucket occur in all documents, as a level.

    The table has a fixed size, so each counter holds more rare shingles as the documents grow. Their
    number hardly differs between counters: what exceeds the median comes from a common shingle. It is
    rounded to a logarithmic level in the tasks. The levels stay compressed on their way through the
    driver: ``_levels`` unpacks them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.uint32)
        for batch in batches:
            for texts in slices(batch.iloc[:, 0].tolist()):
                shingles = np.concatenate([np.empty(0, np.uint64), *map(shingles_of, texts)])
                np.add.at(total, (shingles % np.uint64(BUCKETS)).astype(np.int64), np.uint32(1))
        if total.any():
            yield pd.DataFrame({"part": range(PARTS), "counts": [zstandard.compress(x.tobytes(), 1) for x in np.split(total, PARTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                total[part] = total.get(part, 0) + np.frombuffer(zstandard.decompress(counts), np.uint32).astype(np.int64)
        yield pd.DataFrame({"part": total.keys(), "counts": [zstandard.compress(_rounded(x).tobytes()) for x in total.values()]})

    schema = "part int, counts binary"
    parts = docs.select(text_column).mapInPandas(count, schema).repartition(PARTS, "part")
    with writing(docs.sparkSession):
        return [bytes(counts) for _, counts in sorted(parts.mapInPandas(add, schema).collect())]  # up to 16 MB in all


def _rounded(counts: np.ndarray) -> np.ndarray:
    """What each count has above their median, in ``STEPS`` levels for each doubling."""
    above = np.maximum(counts - int(np.median(counts)), 0)
    return np.minimum(np.rint(STEPS * np.log2(above + 1)), 255).astype(np.uint8)


def _levels(packed: list[bytes]) -> np.ndarray:
    """The level of each counter."""
    return np.frombuffer(b"".join(map(zstandard.decompress, packed)), np.uint8)


def _counts(levels: np.ndarray) -> np.ndarray:
    """About the counts that ``_rounded`` was given, above their median."""
    return np.rint(np.exp2(levels / STEPS)).astype(np.int64) - 1


def _signatures(text: Column, packed: list[bytes]) -> Column:
    """Size, node (a hash of the set), parities by range, and the prefix with its slices."""

    @F.pandas_udf("n long, node long, parities array<long>, prefix array<long>, slices array<int>")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        levels = _levels(packed)
        for texts in batches:
            yield pd.DataFrame([signed(shingle_set(t), levels) for t in texts],
                               columns=["n", "node", "parities", "prefix", "slices"]).astype({"node": "Int64"})

    def signed(shingles: np.ndarray, levels: np.ndarray) -> tuple:
        n = len(shingles)
        if not n:
            return 0, None, [], [], []
        often = levels[(shingles % np.uint64(BUCKETS)).astype(np.int64)]
        first = np.lexsort((shingles, often))[:n - (PERCENT * n + 99) // 100 + 1]
        node = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
        return n, node, _parities(shingles), shingles[first].view(np.int64), (_counts(often[first]) // SLICE_ROWS + 1).astype(np.int32)

    return signature(text)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """A bit for each range of hashes, 64 to a number: whether the set has an odd number of shingles there."""
    counts = np.bincount((shingles % np.uint64(RANGES * BUCKETS) // np.uint64(BUCKETS)).astype(np.int64), minlength=RANGES)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _least_overlap(n: Column, m: Column) -> Column:
    """Common shingles that two sets of these sizes need: union and overlap add up to n + m."""
    return F.ceil(PERCENT * (n + m) / F.lit(100 + PERCENT))


def _sizes_allow(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)


def _may_link(n: Column, at: Column, m: Column, other_at: Column) -> Column:
    """Length and positional filter for two sets that share a shingle at these places.

    At their first common shingle, all others follow in both. So a pair that links passes there.
    """
    return (_sizes_allow(n, m)
            & (F.least(n - at, m - other_at) + 1 >= _least_overlap(n, m)))


def _sets(docs: DataFrame, id_column: str, text_column: str, found: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole shingle sets of the wanted nodes, each from one document."""

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t).tobytes() for t in texts], dtype=object)

    one = stored(found.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("row").alias("row")), "wanted")
    texts = docs.select(_row(id_column, F.xxhash64(text_column)).alias("row"), F.col(text_column).alias("text"))
    return texts.join(broadcast_if_small(one, BROADCAST_ROWS), "row").select("node", shingles("text").alias("shingles"))


def _row(id_column: str, text_hash: Column) -> Column:
    return F.struct(F.col(id_column).alias("id"), text_hash.alias("text"))


def _parities_allow(n: Column, parities: Column, m: Column, other_parities: Column) -> Column:
    """Suffix filter: each range whose parity differs holds a shingle that only one of the sets has."""
    apart = F.aggregate(F.zip_with(parities, other_parities, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return apart <= n + m - 2 * _least_overlap(n, m)


def _verified(likely: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""
    side = lambda df, c: df.select(F.col("node").alias(c), F.col("shingles").alias(f"shingles_{c}"))

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            return 100 * both >= PERCENT * ((len(x) + len(y)) // 8 - both)
        return pd.Series(map(test, a, b), dtype=bool)

    with scratch(sets_of(likely.select(F.explode(F.array("a", "b")).alias("node"))), "shingle-sets") as sets:
        return stored(side(sets, "a").join(broadcast_if_small(likely, BROADCAST_ROWS), "a").join(side(sets, "b"), "b")
                      .where(similar("shingles_a", "shingles_b")).select("a", "b"), "links")


def _between_components(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """The shared shingles that several components have, with each node's component (``root``), the
    shingle's largest one (``main``) and the number of its nodes (``nodes``)."""
    labelled = (shared.select("shingle", "node", "n", "at").join(broadcast_if_small(roots, BROADCAST_ROWS), "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
    main = (labelled.groupBy("shingle", "root").agg(F.count("*").alias("size"))
            .groupBy("shingle").agg(F.max(F.struct("size", "root")).alias("x"), F.count("*").alias("roots"), F.sum("size").alias("nodes"))
            .where("roots > 1").select("shingle", F.col("x.root").alias("main"), "nodes"))
    return stored(labelled.join(main, "shingle"), "shingles-between-components")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every row of ``docs``, with its id and ``text_hash``.

    Two documents link when their shingle sets have a Jaccard similarity of 0.8 or more;
    ``component_id`` is the smallest id that a document reaches by links. NULL, empty and blank
    texts have no shingles and stand alone. Rows with the same id count by their texts.
    """
    packed = _shingle_counts(docs, text_column)
    found = stored(docs.select(F.col(id_column), F.xxhash64(text_column).alias("text_hash"),
                               _signatures(F.col(text_column), packed).alias("s"))
                   .select(id_column, "text_hash", "s.*"), "signatures")
    # Only the first of all documents with the same set goes on. Copies are few or many: where
    # their keys fit a broadcast, the prefixes needn't be shuffled to leave the copies out.
    signed = found.where("n > 0").withColumn("row", _row(id_column, F.col("text_hash")))
    repeated = signed.groupBy("node").agg(F.min("row").alias("one"), F.count("*").alias("rows")).where("rows > 1")
    copies = stored(signed.select("node", "row").join(repeated, "node").where("row != one").select("row"), "copies")
    nodes = (signed.join(broadcast_if_small(copies, BROADCAST_ROWS), "row", "left_anti"))

    entry = F.explode(F.arrays_zip("prefix", "slices", F.sequence(F.lit(1), F.size("prefix")).alias("at")))
    entries = (nodes.select("node", "n", entry.alias("e"))
               .select("node", "n", F.col("e.prefix").alias("shingle"), F.col("e.at").alias("at"),
                       F.col("e.slices").alias("slices"))
               .withColumn("slice", F.pmod(F.xxhash64("node", "shingle"), F.col("slices"))))
    # Very common shingles are dealt to slices, so that none gathers in one task. Each shingle deals
    # anew, so copies apart under one meet under another.
    order = Window.partitionBy("shingle", "slice").orderBy("node")
    this = F.struct("node", "n", "at")
    chained = entries.select("*", F.lag(this).over(order).alias("previous"), F.first(this).over(order).alias("first"),
                             F.lead("node").over(order).alias("next"))
    # Where few nodes share a shingle, those that can't link with any other there go at once.
    together = (chained.where("previous IS NOT NULL OR next IS NOT NULL OR slices > 1")
                .select("*", F.collect_list(this).over(order.rowsBetween(-NEIGHBOURS, NEIGHBOURS)).alias("around"),
                        F.count("*").over(Window.partitionBy("shingle", "slice")).alias("rows")))
    may_link = F.exists("around", lambda other: (F.col("node") != other["node"]) & _may_link(F.col("n"), F.col("at"), other["n"], other["at"]))
    shared = stored(together.where((F.col("slices") > 1) | (F.col("rows") > NEIGHBOURS + 1) | may_link)
                    .select("node", "n", "shingle", "at", "previous", "first"), "shared-shingles")

    # Each node tries a few of those that it meets, in random order; the last step leaves none out.
    near = (shared.where("previous IS NOT NULL").select("node", "n", "at", F.explode(F.array("previous", "first")).alias("other"))
            .where(_may_link(F.col("n"), F.col("at"), F.col("other.n"), F.col("other.at")) & (F.col("node") != F.col("other.node")))
            .groupBy("node").agg(F.array_sort(F.collect_set(F.struct(F.xxhash64("node", "other.node"), "other.node"))).alias("met"))
            .select("node", F.explode(F.slice("met", 1, FIRST_MET)["node"]).alias("o_node")))
    sharing = broadcast_if_small(shared.select("node").distinct(), BROADCAST_ROWS)
    narrow = stored(nodes.select("node", "n", "parities").join(sharing, "node", "left_semi").dropDuplicates(["node"]), "nodes")
    other = narrow.select(*(F.col(c).alias(f"o_{c}") for c in narrow.columns))
    fits = _parities_allow(F.col("n"), F.col("parities"), F.col("o_n"), F.col("o_parities"))
    pair = F.least("node", "o_node").alias("a"), F.greatest("node", "o_node").alias("b")
    likely = (near.join(narrow, "node").join(other, "o_node").where(fits)
              .groupBy("node").agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("node", "o_node"), "o_node"))).alias("met"))
              .select("node", F.explode(F.slice("met", 1, FIRST_PARTNERS)["o_node"]).alias("o_node")))
    tried = stored(likely.select(*pair).distinct(), "tried-pairs")
    sets_of = partial(_sets, docs, id_column, text_column, signed.select("node", "row"))
    links = _verified(tried, sets_of)
    roots = components(links)

    parities = broadcast_if_small(narrow.select("node", "parities"), BROADCAST_ROWS // 4)  # 128 bytes each
    mixed, reach, widest = shared, 1, REACH
    while reach < widest:
        # Components only grow, so a shingle that is left to one of them needs no further look. Nor does
        # one whose nodes have all met.
        wider, mixed = mixed, _between_components(mixed if mixed is shared else mixed.where(F.col("nodes") > reach), roots)
        discard(wider)
        reach, widest = reach * REACH, mixed.agg(F.max("nodes")).first()[0] or 0
        # The nodes of a common shingle are dealt to parts, and those outside its largest component meet each part.
        dealt = mixed.join(parities, "node").withColumn("parts", F.floor(F.least("nodes", F.lit(reach)) / SLICE_ROWS) + 1)
        met = dealt.where(F.pmod(F.xxhash64("node", "shingle"), "nodes") < reach).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        outside = dealt.where("root != main").select("shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                                                     *(F.col(c).alias(f"o_{c}") for c in ("node", "n", "at", "root", "parities")))
        across = stored(met.join(outside, ["shingle", "part"])
                        .where((F.col("root") != F.col("o_root")) & ((F.col("root") == F.col("main")) | (F.col("node") < F.col("o_node")))
                               & _may_link(F.col("n"), F.col("at"), F.col("o_n"), F.col("o_at")) & fits)
                        .select(*pair).distinct().join(tried, ["a", "b"], "left_anti"), "pairs-between-components")
        if across.isEmpty():
            continue
        tried, more = tried.union(across), _verified(across, sets_of)
        if not more.isEmpty():
            links = links.union(more)
            roots = components(links)

    classed = found.select(id_column, "text_hash", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = classed.where("root IS NOT NULL").groupBy("root").agg(F.min(id_column).alias("component_id"))
    return classed.join(smallest, "root", "left").select(
        id_column, "text_hash", F.col("n").alias("n_shingles"), F.coalesce("component_id", id_column).alias("component_id"))
