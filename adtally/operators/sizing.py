"""Broadcasting a join side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(side: DataFrame, max_rows: int) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Beyond the bound the join falls back to Spark's own choice: a shuffle
    join whose skewed partitions adaptive execution splits.
    """
    return F.broadcast(side) if side.count() <= max_rows else side
