"""CSV exports and the label-sheet import round-trip awkward text exactly."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from adtally.plans.export import export_ads_delta, export_funder_worksheet
from adtally.plans.labels import load_affiliation_sheet
from adtally.schemas import ADS, AFFILIATION_SHEETS, AFFILIATIONS
from tests import golden
from tests.frames import assert_same_rows, spark_rows

# Made-up creative texts that stress CSV quoting.
AWKWARD = ['say "hi", then\nleave', "back\\slash", "  padded  ", "", None, "café 🗳️ ünïcode", "a,b,c", "line\r\nbreak"]


def _awkward_ads(spark):
    rows = []
    for i, text in enumerate(AWKWARD):
        r = list(golden.ADS_ROWS[i % len(golden.ADS_ROWS)])
        r[0], r[2], r[5], r[18] = 100 + i, text, AWKWARD[-1 - i], 22
        r[1] = dt.datetime(2019, 11, 1, 10, 11, 12, 345678)
        rows.append(tuple(r))
    return spark.createDataFrame(rows, ADS)


def test_ads_delta_round_trip(spark, tmp_path):
    ads = _awkward_ads(spark)
    published = spark.createDataFrame([], ADS)
    path = str(tmp_path / "export")
    loaded, merged = export_ads_delta(spark, ads, published, 20, path, max_rows=3)
    assert_same_rows(spark_rows(loaded), spark_rows(ads), "round trip")
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) >= 3
    for f in parts:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            assert fh.readline().startswith("id,creation_time,")
    assert merged.count() == len(AWKWARD)


def test_empty_delta_still_writes_an_export(spark, tmp_path):
    ads = _awkward_ads(spark)
    loaded, _ = export_ads_delta(spark, ads, ads, 99, str(tmp_path / "empty"))
    assert loaded.count() == 0 and os.path.isdir(tmp_path / "empty")


def test_supersede_keeps_newest_and_delta_wins_ties(spark, tmp_path):
    ads = _awkward_ads(spark)
    older = ads.withColumn("batch_id", F.lit(21).cast("long")).withColumn("page_name", F.lit("old"))
    same = ads.filter("id = 100").withColumn("page_name", F.lit("published"))
    _, merged = export_ads_delta(spark, ads, older.unionByName(same).filter("id <> 100").unionByName(same),
                                 20, str(tmp_path / "x"))
    names = {r.id: r.page_name for r in merged.collect()}
    assert all(v != "old" and v != "published" for v in names.values())


def test_worksheet_is_one_ordered_file(spark, tmp_path):
    ads, aff, _ = golden.frames(spark)
    path = str(tmp_path / "sheet")
    back = export_funder_worksheet(spark, ads, aff, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    rows = back.collect()
    assert [r.funding_entity for r in rows] == [None, "Beta", "Alpha"]
    assert rows[2].affiliation_party == "labour" and rows[2].affiliation_brexit == "remain"


def _sheets(spark, uploads):
    rows = [(i, u, f, dt.datetime(2019, 11, 1), body) for i, (u, f, body) in enumerate(uploads)]
    return spark.createDataFrame(rows, AFFILIATION_SHEETS)


def test_label_sheet_parses_quotes_crlf_and_blank_lines(spark, tmp_path):
    # Made-up uploads: an older one, then a two-file upload with CRLF, quotes and blank lines.
    body1 = 'spend,funding_entity,affiliation_party,affiliation_brexit\r\n1,"Harbour, ""Quoted"" Union",labour,\r\n\r\n,,green,leave'
    body2 = 'spend,funding_entity,affiliation_party,affiliation_brexit\n5,"Multi\nLine",,remain\n'
    old = 'spend,funding_entity,affiliation_party,affiliation_brexit\n1,Old,snp,leave\n'
    stored = spark.createDataFrame([("Kept", "snp", None, dt.datetime(2019, 1, 1))], AFFILIATIONS)
    load = load_affiliation_sheet(spark, _sheets(spark, [(1, 0, old), (2, 0, body1), (2, 1, body2)]),
                                  stored, dt.datetime(2019, 11, 2), landing=str(tmp_path / "land"))
    assert load.accepted
    got = sorted(((r.funding_entity or ""), r.affiliation_party or "", r.affiliation_brexit or "")
                 for r in load.labels.collect())
    assert got == sorted([('Harbour, "Quoted" Union', "labour", ""), ("", "green", "leave"),
                          ("Multi\nLine", "", "remain")])


def test_label_sheet_with_bad_party_keeps_stored(spark, tmp_path):
    body = 'spend,funding_entity,affiliation_party,affiliation_brexit\n1,A,Labour,leave\n2,B,labour,remain\n'
    stored = spark.createDataFrame([("Kept", "snp", None, dt.datetime(2019, 1, 1))], AFFILIATIONS)
    load = load_affiliation_sheet(spark, _sheets(spark, [(1, 0, body)]), stored,
                                  dt.datetime(2019, 11, 2), landing=str(tmp_path / "land"))
    assert not load.accepted
    assert [r.funding_entity for r in load.labels.collect()] == ["Kept"]
    assert [r.affiliation_party for r in load.rejected.collect()] == ["Labour"]


def test_create_tables_then_merge_nothing(spark, tmp_path):
    from adtally import jobs
    from adtally.sources.create import create_tables
    root = str(tmp_path / "fresh")
    create_tables(spark, root, ["vote", "ballot box"], dt.datetime(2019, 8, 30))
    create_tables(spark, root, ["vote"])
    assert jobs.apply_landed_polls(spark, root).count() == 0
    from adtally.sources.tables import Tables
    assert sorted(r.term for r in Tables(spark, root).search_terms.collect()) == ["ballot box", "vote"]


def test_no_upload_keeps_stored_labels(spark, tmp_path):
    stored = spark.createDataFrame([("Kept", "snp", None, dt.datetime(2019, 1, 1))], AFFILIATIONS)
    load = load_affiliation_sheet(spark, _sheets(spark, []), stored, dt.datetime(2019, 11, 2),
                                  landing=str(tmp_path / "land"))
    assert not load.accepted
    assert [r.funding_entity for r in load.labels.collect()] == ["Kept"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_sheet_matches_python_csv(spark, data_dir, folder, tmp_path):
    import csv
    import io

    import pyarrow.parquet as pq

    from adtally.settings import PARTIES, STANCES
    from adtally.sources.tables import Tables

    root = f"{data_dir}/{folder}"
    sheets = pq.read_table(f"{root}/affiliation_sheets.parquet").to_pylist()
    latest = max(s["upload_no"] for s in sheets)
    rows = []
    for s in sheets:
        if s["upload_no"] != latest:
            continue
        records = list(csv.reader(io.StringIO(s["body"], newline="")))[1:]
        for rec in records:
            if not rec:
                continue
            fields = (rec + [""] * 4)[1:4]
            rows.append(tuple(f if f != "" else None for f in fields))
    bad = [r for r in rows if (r[1] is not None and r[1] not in PARTIES) or (r[2] is not None and r[2] not in STANCES)]
    t = Tables(spark, root)
    load = load_affiliation_sheet(spark, t.affiliation_sheets, t.affiliations, dt.datetime(2019, 12, 1),
                                  landing=str(tmp_path / "land"))
    assert load.accepted == (not bad)
    if load.accepted:
        got = [tuple(r) for r in load.labels.select("funding_entity", "affiliation_party", "affiliation_brexit").collect()]
        assert sorted(got, key=str) == sorted(rows, key=str)
