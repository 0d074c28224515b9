"""Reference SQL (DuckDB dialect) stating what each report query returns.

These are plain, literal statements of the rules (a range join to the
calendar, three inserts unioned), kept to test the Spark operators against.
A file may include another with ``{{name}}``, which is replaced by that
file's text.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of the queries that have reference SQL (includes excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
