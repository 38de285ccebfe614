"""Comparing a Spark result with the same query in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from chainlake.plans.reference_sql import reference_sql

TABLES = (
    "eth_blocks", "eth_transactions", "eth_receipts", "eth_logs", "eth_token_transfers", "eth_contracts",
    "eth_tokens", "token_rankings", "rpc_responses", "stage_listing", "run_log", "legacy_blocks",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def run_reference(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("d", str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if v is None:
        return ("",)
    return ("v", str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, label=""):
    assert list(actual_cols) == list(expected_cols), f"{label}: columns {actual_cols} != {expected_cols}"
    assert len(actual_rows) == len(expected_rows), f"{label}: {len(actual_rows)} rows != {len(expected_rows)}"
    a = sorted((tuple(r) for r in actual_rows), key=lambda r: tuple(_norm(v) for v in r))
    e = sorted((tuple(r) for r in expected_rows), key=lambda r: tuple(_norm(v) for v in r))
    for i, (ra, re_) in enumerate(zip(a, e)):
        ok = all(_close(x, y) for x, y in zip(ra, re_))
        assert ok, f"{label}: row {i} differs:\n spark={ra}\n  duck={re_}"


def assert_matches_reference(df, tables_dir: str, name: str):
    rows = [tuple(r) for r in df.collect()]
    cols, expected = run_reference(tables_dir, name)
    assert_same_rows(df.columns, rows, cols, expected, name)
