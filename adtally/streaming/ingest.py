"""Apply landed polls from a stream of pages, each poll once and in id order.

Pages arrive as a file stream in any order. Every micro-batch is first
landed under the state folder (idempotently, keyed by the micro-batch id),
then every poll that is now complete and follows the last applied one is
merged with ``adtally.plans.merge.apply_poll``. The stream's checkpoint
remembers which files were consumed; the archive store remembers which
polls were applied. A restart therefore neither loses pages nor applies a
poll twice, and after the whole input is consumed the archive equals the
batch merge of the same pages.

A poll is complete when every walk that closed has landed all its pages: each walk's closing rows
say how many pages it fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.plans.merge import Archive, apply_polls, open_archive
from adtally.schemas import AD_PAGES
from adtally.session import work_root
from adtally.sources.store import VersionedStore


def complete_polls(pages: DataFrame, closings: DataFrame, after: int) -> list[int]:
    """Ids of the landed polls above ``after`` that can be applied now, in order.

    A poll waits while any lower landed poll is incomplete. Only page numbers are read, no bodies.
    """
    later = F.col("batch_id") > F.lit(after)
    landed = (pages.filter(later).select("batch_id", "term", "page_no").distinct()
              .groupBy("batch_id", "term").agg(F.count(F.lit(1)).alias("landed")))
    walks = closings.filter(later).groupBy("batch_id", "term").agg(F.sum("pages").alias("fetched"))
    status = landed.join(walks, ["batch_id", "term"], "full").groupBy("batch_id").agg(
        F.bool_and(F.col("landed").eqNullSafe(F.col("fetched"))).alias("ready"))
    ready = []
    for poll, ok in sorted(tuple(r) for r in status.collect()):  # one row a poll
        if not ok:
            break
        ready.append(int(poll))
    return ready


class PollIngest:
    """The foreachBatch sink of the stream: land pages, then apply complete polls."""

    def __init__(self, spark: SparkSession, source_root: str, state_root: str,
                 polls: DataFrame, closings: DataFrame):
        self.spark = spark
        self.landing = f"{state_root.rstrip('/')}/landed_pages"
        self.store = open_archive(spark, source_root, f"{state_root.rstrip('/')}/archive")
        self.polls = polls
        self.closings = closings

    def landed(self) -> DataFrame:
        return self.spark.read.schema(AD_PAGES).option("basePath", self.landing).parquet(self.landing) \
            .select(*[f.name for f in AD_PAGES.fields])

    def apply_ready(self) -> list[int]:
        applied = []
        if not self.store.exists(self.landing):
            return applied
        pages = self.landed()
        mark = Archive.read(self.store).applied_poll
        applied = complete_polls(pages, self.closings, mark)
        apply_polls(self.store, pages, self.polls, applied)
        return applied

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # One folder a poll, so that polls applied earlier aren't read again.
        batch.write.mode("overwrite").partitionBy("batch_id").parquet(f"{self.landing}/micro_batch={batch_id}")
        self.apply_ready()


def consume(sink: PollIngest, pages_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Stream all pages available under ``pages_path`` into ``sink``, from where ``checkpoint`` left off."""
    work_root(sink.spark)
    reader = sink.spark.readStream.schema(AD_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(pages_path).writeStream
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    sink.apply_ready()


def stream_poll_ingest(spark: SparkSession, pages_path: str, source_root: str, state_root: str,
                       checkpoint: str, polls: DataFrame, closings: DataFrame,
                       max_files_per_trigger: int | None = None) -> VersionedStore:
    """Consume all pages available under ``pages_path`` and merge every complete poll.

    Runs the stream with ``availableNow`` and returns the archive store; call
    it again after new pages land (or after a failure) to continue from the
    checkpoint.
    """
    sink = PollIngest(spark, source_root, state_root, polls, closings)
    consume(sink, pages_path, checkpoint, max_files_per_trigger)
    return sink.store
