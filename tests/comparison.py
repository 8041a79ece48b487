"""Compare a Spark result with a reference result as multisets, floats with a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from roadpulse.sources.schemas import SCHEMAS


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when equal as multisets, else a short description of the first difference."""
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if a is None or b is None:
                if a is not b:
                    return f"{g} != {w}"
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol):
                    return f"{g} != {w}"
            elif a != b:
                return f"{g} != {w}"
    return None
