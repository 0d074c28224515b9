"""From raw documents to packed token sequences, in five stages.

``run(spark, folder)`` reads ``<folder>/documents.parquet``. Every stage takes the documents
that its predecessor kept. It is written to the shared folder before the next one starts, so a
lost executor costs no more than a stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.jobs import tokenizer_file
from adtally.llm.line_dedup import without_repeated_lines
from adtally.llm.ngram_join import near_duplicates
from adtally.llm.packing import assign_sequences, token_pieces
from adtally.llm.quality import quality_report
from adtally.llm.secrets import without_secrets
from adtally.llm.storage import stored


def _with_text(docs: DataFrame, text: F.Column) -> DataFrame:
    """``docs`` with new texts, and with their lengths where the table has them."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the word rules and compression bands."""
    return docs.where(quality_report(F.col("text"))["kept"])


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated passages; copies throughout go."""
    deleted = max(docs.columns, key=len) + "_deleted"  # longer than any column's name, so it can't clash
    cut = without_repeated_lines(docs, count_column=deleted)
    left = cut.where((F.col(deleted) == 0) | F.col("text").rlike(r"[^ \t-\r]")).drop(deleted)
    return _with_text(left, F.col("text"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    groups = near_duplicates(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def secret_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return _with_text(docs, without_secrets(F.col("text")))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in pieces, with each piece's place in sequences of 2048 tokens."""
    return assign_sequences(stored(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")), "token-pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicate_removal),
    ("secret scans", secret_masking),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
