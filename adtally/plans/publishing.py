"""A lasting published copy of the ads, kept in step with the archive poll by poll.

The copy, its mark (the greatest batch id published) and the log of publications change in one
commit, so a run that fails in between leaves the last publication whole, and the next run starts
from its mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.publish import supersede_ads
from adtally.plans.merge import Archive, apply_polls, open_archive, pending_polls
from adtally.schemas import ADS, ADS_COLUMNS
from adtally.sources.csv import load_csv, write_csv_parts
from adtally.sources.store import VersionedStore


def publish_changes(store: VersionedStore, ads: DataFrame, poll: int, max_rows: int = 10_000) -> None:
    """Publish the ads written since the stored mark and log it as the publication after ``poll``.

    The rows are written as CSV parts, read back, and replace published rows of the same id. A new
    publication always gets its log row, even if there was nothing to export.
    """
    spark, last = store.spark, store.manifest()
    mark = last["meta"].get("published_mark")
    version = store.next_version()
    parts = f"{store.root}/export/v={version}"
    write_csv_parts((ads if mark is None else ads.filter(F.col("batch_id") > F.lit(mark))).select(*ADS_COLUMNS), parts, max_rows)
    delta = load_csv(spark, parts, ADS)
    exported, newest = delta.agg(F.count(F.lit(1)), F.max("batch_id")).first()
    published = store.read("published_ads") if last["version"] is not None else spark.createDataFrame([], ADS)
    before = last["meta"].get("published_rows", 0)
    if exported or last["version"] is None:
        copy = {"published_ads": store.stage("published_ads", supersede_ads(published, delta), version)}
        after = spark.read.schema(ADS).parquet(copy["published_ads"]).count()
    else:
        copy, after = {}, before
    now = mark if newest is None else newest
    # Exported rows either replaced a published one or added to the copy.
    row = (poll, mark, now, exported, exported - (after - before), after)
    log = spark.createDataFrame([row], store.schema("publications"))
    store.commit(version, snapshots=copy, appends={"publications": store.stage("publications", log, version)},
                 meta={"published_mark": now, "published_rows": after, "published_poll": poll})


def publish_each_poll(spark: SparkSession, pages: DataFrame, polls: DataFrame, source_root: str,
                      store_root: str) -> VersionedStore:
    """Merge the landed polls one at a time and publish after each; returns the published store.

    The first publication holds the ads as they were before the first landed poll. Where an
    earlier run merged a poll and stopped before publishing it, that is made up for first.
    """
    archive = open_archive(spark, source_root, f"{store_root}/archive")
    store = VersionedStore(spark, f"{store_root}/published")

    def catch_up() -> None:
        state = Archive.read(archive)
        if store.manifest()["meta"].get("published_poll") != state.applied_poll:
            publish_changes(store, state.ads, state.applied_poll)

    catch_up()
    for poll in pending_polls(pages, Archive.read(archive).applied_poll):
        apply_polls(archive, pages, polls, [poll])
        catch_up()
    return store
