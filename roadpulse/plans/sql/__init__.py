"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` holds one SELECT over the input tables, registered as
views under their names; ``prelude.sql`` holds the shared common table
expressions.  They are independent statements of the results, used to test the
Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "prelude")


def reference_sql(name: str) -> str:
    """Full statement for query ``name``: the shared CTEs followed by its SELECT."""
    prelude = (_HERE / "prelude.sql").read_text().strip().rstrip(",")
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {prelude}\n{body}"
