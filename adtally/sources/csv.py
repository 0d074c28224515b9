"""CSV import and export that round-trips text exactly.

Quotes are doubled (never backslash-escaped), white space is kept, quoted
newlines are allowed, an empty string is written quoted and read back as
an empty string while an unquoted empty field is NULL, and wall-clock
timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A field exactly equal to this is read as NULL. It is a control character
# no exported text holds, so that an empty quoted string stays a string.
_NULL_TOKEN = "\u0000"

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "nullValue": _NULL_TOKEN}


def write_csv_parts(df: DataFrame, path: str, max_rows: int = 10_000) -> None:
    """Write ``df`` as CSV parts with a header each and at most ``max_rows`` data rows."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", max_rows).csv(path)


def write_single_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write ``df`` as one CSV file sorted by ``order``, NULL first (for hand-edited sheets)."""
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every part under ``path`` with a fixed schema; a malformed row fails the load."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
