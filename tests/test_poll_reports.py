"""Reports made after each poll, against a sequential merge and plain sums over its ads."""

import copy

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally import jobs
from adtally.operators.sql import reference_sql
from adtally.schemas import TABLES
from adtally.sources.tables import Tables
from adtally.streaming.watch import LargeFunderWatch, new_large_funders
from tests.brute_polls import Archive, rows
from tests.frames import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def history(request, data_dir):
    """The folder, and (poll, ads by id) from before the first landed poll to after the last one."""
    root = f"{data_dir}/{request.param}"
    archive = Archive(root)
    mark = max(r["batch_id"] for r in archive.ads.values() if r["batch_id"] is not None)
    states = [(mark, copy.deepcopy(archive.ads))]
    for poll in sorted({p["batch_id"] for p in archive.pages if (p["batch_id"] or 0) > mark}):
        archive.upsert(poll)
        archive.sweep(poll)
        states.append((poll, copy.deepcopy(archive.ads)))
    return root, states


def _labels(root):
    out = {}
    for r in rows(root, "funding_entity_affiliations"):
        party, stance = out.get(r["funding_entity"], (None, None))
        out[r["funding_entity"]] = (max(filter(None, (party, r["affiliation_party"])), default=None),
                                    max(filter(None, (stance, r["affiliation_brexit"])), default=None))
    return out


def _mid(ad):
    bounds = [ad[c] for c in ("spend_lower", "spend_upper") if ad[c] is not None]
    return sum(bounds) / len(bounds) if bounds else None


def test_spend_between_polls(spark, history):
    root, states = history
    labels, want = _labels(root), {}
    for (_, before), (poll, after) in zip(states, states[1:]):
        for ad_id, ad in after.items():
            old, now = before.get(ad_id), _mid(ad)
            party = labels.get(ad["funding_entity"], (None, None))[0] if ad["funding_entity"] is not None else None
            change = None
            if old is None:
                change = (1, now or 0.0, 0, 0.0)
            elif None not in (now, _mid(old), ad["currency"]) and old["currency"] == ad["currency"] and now != _mid(old):
                change = (0, 0.0, 1, now - _mid(old))
            if change:
                key = (poll, ad["currency"], party)
                want[key] = tuple(a + b for a, b in zip(want.get(key, (0, 0.0, 0, 0.0)), change))
    assert want
    assert_same_rows(spark_rows(jobs.spend_between_polls(spark, root)), [k + v for k, v in want.items()], root)


def _large(ads):
    """(ads, summed upper spend) of each named funder."""
    out = {}
    for ad in ads.values():
        if ad["funding_entity"] is not None:
            n, total = out.get(ad["funding_entity"], (0, None))
            upper = ad["spend_upper"]
            out[ad["funding_entity"]] = (n + 1, total if upper is None else (total or 0) + upper)
    return out


def _newly_large(root, states, min_spend):
    labels, want = _labels(root), []
    known = {f for f, (_, total) in _large(states[0][1]).items() if (total or 0) > min_spend}
    for (_, before), (poll, after) in zip(states, states[1:]):
        earlier = _large(before)
        for funder, (n, total) in _large(after).items():
            if (total or 0) > min_spend and funder not in known:
                known.add(funder)
                want.append((poll, funder, n, total, earlier.get(funder, (0, None))[1], *labels.get(funder, (None, None))))
    return want


def test_new_large_funders(spark, history):
    root, states = history
    assert_same_rows(spark_rows(jobs.new_large_funders(spark, root)), _newly_large(root, states, 10_000), root)


def test_new_large_funders_after_a_stop(spark, sf_small, tmp_path):
    """A run ends after a merge and before its report; the next one makes up for it and repeats nothing."""
    t, feed, state = Tables(spark, sf_small), str(tmp_path / "feed"), str(tmp_path / "state")
    watch = lambda: LargeFunderWatch(spark, sf_small, state, t.polls, t.walk_closings, t.affiliations, min_spend=1000)
    t.ad_pages.filter("batch_id <= 23").write.parquet(f"{feed}/part-1")
    stopped = watch()
    report, polls = stopped.report, []

    def stop():
        polls.append(stopped.store.manifest()["meta"]["applied_poll"])
        if polls[-1] == 22:
            raise InterruptedError
        report()

    stopped.report = stop
    with pytest.raises(Exception):
        new_large_funders(stopped, f"{feed}/*", f"{state}/_checkpoint")
    new_large_funders(watch(), f"{feed}/*", f"{state}/_checkpoint")
    t.ad_pages.filter("batch_id > 23").write.parquet(f"{feed}/part-2")
    got = new_large_funders(watch(), f"{feed}/*", f"{state}/_checkpoint")
    archive = Archive(sf_small)
    states = [(0, copy.deepcopy(archive.ads))]
    for poll in t.ad_pages.filter(F.col("batch_id") > t.ads.agg(F.max("batch_id")).first()[0]).select("batch_id").distinct().toPandas().batch_id.sort_values():
        archive.upsert(poll)
        archive.sweep(poll)
        states.append((poll, copy.deepcopy(archive.ads)))
    want = _newly_large(sf_small, states, 1000)
    assert want
    assert_same_rows(spark_rows(got), want, "after a stop")


def test_party_spend_revisions(spark, history):
    root, states = history
    pages = rows(root, "ad_pages")
    sql, want, before = reference_sql("party_cumulative_spend"), [], {}
    for i, (poll, ads) in enumerate(states):
        times = [p["fetched_at"] for p in pages if p["batch_id"] == poll] if i else [a["capture_date_time"] for a in ads.values()]
        as_of = max(x for x in times if x is not None).date()
        con = duckdb.connect()
        for name in TABLES.keys() - {"ads"}:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
        con.register("ads", pa.Table.from_pylist(list(ads.values()), pq.read_schema(f"{root}/ads.parquet")))
        now = {r[:2]: r[2] for r in con.execute(sql.replace("2019-12-06", str(as_of))).fetchall()}
        want += [(poll, *key, now.get(key), before.get(key)) for key in now.keys() | before.keys()]
        before = now
    assert_same_rows(spark_rows(jobs.party_spend_revisions(spark, root)), want, root)
