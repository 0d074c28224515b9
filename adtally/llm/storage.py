"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.session import fresh_folder

#: While a table is written: shuffle files go as soon as they have served, and Python workers get
#: few texts at once, since their memory grows with a batch.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a compressed table under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor rereads the files instead of recomputing what
    led to them, and values that depend on the partitioning stay fixed. The shuffle files
    behind the table have served their purpose then, so Spark deletes them at once.
    """
    path = fresh_folder(df.sparkSession, purpose)
    out = _written(df, path)
    out.stored_at = path
    return out


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more."""
    _delete(df.sparkSession, df.stored_at)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As ``stored``, for a large table that only the ``with`` block reads: its folder is deleted after it."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    try:
        yield _written(df, path)
    finally:
        _delete(spark, path)


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """The session with the settings of ``WRITING``, which the plans made in the ``with`` block keep."""
    before = {name: spark.conf.get(name, None) for name in WRITING}
    for name, value in WRITING.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with writing(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
