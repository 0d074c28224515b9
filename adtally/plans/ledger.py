"""The poll ledger and the sighting log, as append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.polls import poll_sightings, sighting_log
from adtally.sources.store import VersionedStore


def record_polls(store: VersionedStore, pages: DataFrame, polls: DataFrame) -> list[int]:
    """Append a ledger row and all sightings of each landed poll that the ledger lacks; returns those polls.

    Both tables grow in one version, and the log has a folder for each poll. Recording the same
    polls again leaves the store as it is.
    """
    recorded = store.manifest()["meta"].get("recorded_polls", [])
    landed = sorted(int(r[0]) for r in pages.select("batch_id").distinct().collect())
    new = [poll for poll in landed if poll not in recorded]
    if new:
        fresh = pages.filter(F.col("batch_id").isin(new))
        store.publish(appends={"polls": polls.filter(F.col("id").isin(new)),
                               "sighting_log": sighting_log(poll_sightings(fresh, keep_shares=False))},
                      meta={"recorded_polls": sorted({*recorded, *new})})
    return new
