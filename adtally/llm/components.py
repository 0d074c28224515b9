"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node in ``links`` (columns ``a`` and ``b``, long).

    In each round every node hooks to its smallest neighbour, links are redrawn between the
    nodes hooked to, and loops vanish. Nodes should be hashes: in a random order the links
    shrink by a constant factor, so the rounds grow with the logarithm of the longest chain.
    A node's neighbours are only ever reduced to their minimum, so hubs do no harm.
    """
    labels, links = None, stored(links.select("a", "b").where("a != b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hooked = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
        further = hooked.select(F.col("node").alias("to"), F.col("to").alias("root"))
        parents = stored(hooked.join(further, "to").select("node", "root"), "parents")
        if labels is None:
            labels = parents
        else:
            step = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = stored(labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "labels")
        end = lambda c: parents.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
        links = stored(links.join(end("a"), "a").join(end("b"), "b").where("a_root != b_root")
                       .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
