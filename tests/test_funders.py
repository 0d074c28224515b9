"""Funder counts against a brute-force row-by-row statement."""

import pyarrow.parquet as pq
import pytest

from adtally.operators.funders import count_large_affiliated, count_large_funders
from adtally.sources.tables import Tables


def _brute(root, known_only, strict):
    ads = pq.read_table(f"{root}/ads.parquet").to_pylist()
    aff = pq.read_table(f"{root}/funding_entity_affiliations.parquet").to_pylist()
    labels = [r for r in aff if r["funding_entity"] is not None and (
        not known_only or r["affiliation_party"] is not None or r["affiliation_brexit"] is not None)]
    sums, seen = {}, set()
    for ad in ads:
        f = ad["funding_entity"]
        matches = [r for r in labels if r["funding_entity"] == f] if f is not None else []
        if strict and not matches:
            continue
        seen.add(f)
        for _ in (matches or [None]):
            if ad["spend_upper"] is not None:
                sums[f] = sums.get(f, 0) + ad["spend_upper"]
    return sum(1 for f in seen if sums.get(f) is not None and sums[f] > 10000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = Tables(spark, root)
    assert count_large_funders(t.ads, t.affiliations).first()[0] == _brute(root, False, False)
    assert count_large_affiliated(t.ads, t.affiliations).first()[0] == _brute(root, True, False)
    assert count_large_affiliated(t.ads, t.affiliations, strict=True).first()[0] == _brute(root, True, True)


def test_select_ads_substring_join_equals_broadcast(spark, data_dir):
    from adtally.operators.lookups import select_ads
    t = Tables(spark, f"{data_dir}/sf0.001")
    for status in ("ACTIVE", "ALL"):
        broadcast = sorted(map(tuple, select_ads(t.ads, t.search_terms, status).collect()))
        joined = sorted(map(tuple, select_ads(t.ads, t.search_terms, status, max_broadcast_terms=0).collect()))
        assert broadcast == joined and len(broadcast) > 0


def test_select_ads_empty_and_odd_terms_match_on_both_paths(spark):
    from adtally.operators.lookups import select_ads
    ads = spark.createDataFrame([(1, "Vote X now", True), (2, "", True), (3, None, True), (4, "yes", None)],
                                "id long, creative_body string, active boolean")
    for terms, expected in ((["", "x", "VOTE"], [(1, ""), (1, "VOTE"), (1, "x"), (4, "")]), ([""], [(1, ""), (4, "")]), ([], [])):
        table = spark.createDataFrame([(t,) for t in terms], "term string")
        for bound in (100, -1):
            assert sorted(map(tuple, select_ads(ads, table, max_broadcast_terms=bound).collect())) == expected
