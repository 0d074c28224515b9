"""Helpers to compare query results as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from adtally.schemas import TABLES


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "%.6g" % v if math.isfinite(v) else str(v)))
        else:
            out.append((1, str(v)))
    return out


def rows_equal(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(got: list[tuple], want: list[tuple], what: str = "") -> None:
    """Both lists hold the same rows, in any order; floats may differ by rounding."""
    got = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    want = sorted([tuple(_norm(v) for v in r) for r in want], key=_sort_key)
    assert len(got) == len(want), f"{what}: {len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w)]
    assert not bad, f"{what}: {len(bad)} rows differ, first: {bad[0]}"


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with every stored table under ``root`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df, drop=()) -> list[tuple]:
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()]
