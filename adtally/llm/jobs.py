"""One function for each job on stored tables: ``(spark, root) -> DataFrame``.

Tokenizer files come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import alignment, licenses, line_dedup, ngram_join, packing, quality, secrets, sentencepiece_bpe, vectors
from adtally.llm.storage import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    table = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return vectors.nearest_vectors(table.where("vec_id % 100 = 0"), table)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each document: counts by kind, all spans, and a digest of those that
    match a known pattern."""
    found = _table(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda x: x["kind"] != "literal")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in secrets.KINDS),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_sequences(stored(digests, "token-pieces"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, compression and the verdict for each document."""
    report = quality.quality_report(F.col("text")).alias("report")
    return _table(spark, root, "documents").select("doc_id", report).select("doc_id", "report.*")


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = _table(spark, root, "documents").select("doc_id", sentencepiece_bpe.encode(F.col("text"), model).alias("ids"))
    return stored(ids.withColumn("decoded", sentencepiece_bpe.decode(F.col("ids"), model))
                  .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256")), "token-digests")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.license_report(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.near_duplicates(_table(spark, root, "documents")).drop("text_hash")


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without later copies of repeated passages, and how many lines each lost."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in each document."""
    return alignment.alignment_report(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
