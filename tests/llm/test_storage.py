"""Intermediate tables: what is deleted, and that settings stay as they were."""

import os

from adtally.llm.storage import WRITING, discard, scratch, stored


def _folder(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_scratch_is_deleted_and_stored_stays(spark):
    before = {name: spark.conf.get(name, None) for name in WRITING}
    with scratch(spark.range(5), "test") as table:
        folder = _folder(table)
        kept = stored(table.groupBy("id").count(), "test")
    assert not os.path.exists(folder)
    assert kept.count() == 5
    assert {name: spark.conf.get(name, None) for name in WRITING} == before
    discard(kept)
    assert not os.path.exists(_folder(kept))
