"""Importing an application's table, and reading raw tables by block range."""

from __future__ import annotations

import json

import pytest
from chainlake.schemas import RAW_SCHEMAS
from chainlake.sources.tables import append_raw, buckets_of, read_raw


def test_only_touched_block_ranges_are_read(spark, scratch):
    path = f"{scratch}/tokens-by-range"
    rows = spark.createDataFrame([(f"a{n}", None, None, None, None, n) for n in (5, 9_999, 10_000, 25_000)], RAW_SCHEMAS["tokens"])
    append_raw(rows, path, "tokens")
    touched = read_raw(spark, path, "tokens", buckets_of([(9_999, 10_001)]))
    assert sorted(r.block_number for r in touched.collect()) == [5, 9_999, 10_000]
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(isnull(block_bucket" in plan and touched.columns == rows.columns
    assert read_raw(spark, path, "tokens").count() == 4


def test_tables_without_ranges_are_read_and_go_on_so(spark, scratch):
    path = f"{scratch}/tokens-whole"
    rows = spark.createDataFrame([("a", None, None, None, None, 20_000)], RAW_SCHEMAS["tokens"])
    rows.write.parquet(path)
    append_raw(rows, path, "tokens")
    assert read_raw(spark, path, "tokens", [7]).count() == 2
