"""Report funders that pass the spend threshold, as polls arrive.

Polls are merged one at a time. Each version of the archive is then compared with the one before
it, and the funders found are logged in one commit together with that version's number. A run that
stopped between a merge and its report goes on with the report, and nothing is reported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.funders import large_funders, newly_large_funders
from adtally.plans.merge import Archive, apply_poll
from adtally.schemas import LARGE_FUNDER_LOG
from adtally.settings import DEFAULTS
from adtally.sources.store import VersionedStore
from adtally.streaming.ingest import PollIngest, complete_polls, consume


class LargeFunderWatch(PollIngest):
    """The sink of the stream: land pages, merge complete polls, log newly large funders."""

    def __init__(self, spark: SparkSession, source_root: str, state_root: str, polls: DataFrame,
                 closings: DataFrame, aff: DataFrame, min_spend: int = DEFAULTS.large_funder_min_spend):
        super().__init__(spark, source_root, state_root, polls, closings)
        self.log = VersionedStore(spark, f"{state_root.rstrip('/')}/large_funders")
        self.aff, self.min_spend = aff, min_spend

    def report(self) -> None:
        """Log the funders of every archive version that has no report yet."""
        done = self.log.manifest()["meta"].get("archive_version", -1)
        for version in (v for v in self.store.versions() if v > done):
            ads = self.store.read("ads", version)
            if version == 0:
                found = large_funders(ads, self.min_spend).select("funding_entity")
                poll = None
            else:
                found = newly_large_funders(self.store.read("ads", version - 1), ads, self.log.read("large_funder_log"),
                                            self.aff, self.min_spend)
                poll = self.store.manifest(version)["meta"]["applied_poll"]
            rows = found.withColumn("batch_id", F.lit(poll).cast("long"))
            missing = {f.name: F.lit(None).cast(f.dataType) for f in LARGE_FUNDER_LOG if f.name not in rows.columns}
            self.log.publish(appends={"large_funder_log": rows.withColumns(missing).select(*LARGE_FUNDER_LOG.names)},
                             meta={"archive_version": version})

    def apply_ready(self) -> list[int]:
        self.report()
        if not self.store.exists(self.landing):
            return []
        pages = self.landed()
        ready = complete_polls(pages, self.closings, Archive.read(self.store).applied_poll)
        for poll in ready:
            apply_poll(self.store, pages, self.polls, poll)
            self.report()
        return ready


def new_large_funders(watch: LargeFunderWatch, pages_path: str, checkpoint: str) -> DataFrame:
    """Stream the pages under ``pages_path`` through ``watch``; all funders reported so far.

    Call it again after new pages land, or after a failure, with the same state and checkpoint.
    """
    consume(watch, pages_path, checkpoint)
    return watch.log.read("large_funder_log").filter(F.col("batch_id").isNotNull())
