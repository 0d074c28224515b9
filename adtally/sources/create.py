"""Create an empty archive: every stored table with its schema, and the search terms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from adtally.schemas import TABLES


def create_tables(spark: SparkSession, root: str, terms: list[str] = (),
                  added: dt.datetime | None = None) -> None:
    """Write every stored table, empty, as ``<root>/<name>.parquet``; seed ``search_terms``.

    Existing tables are left as they are, so running it twice is harmless.
    """
    store_fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = store_fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for name, schema in TABLES.items():
        path = f"{root.rstrip('/')}/{name}.parquet"
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)):
            continue
        rows = [(t, added) for t in terms] if name == "search_terms" else []
        spark.createDataFrame(rows, schema).write.parquet(path)
