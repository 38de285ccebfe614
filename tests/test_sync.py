"""Incremental sync of a serving copy: merge rule and switching the table to the merged copy."""

from __future__ import annotations

import pytest

from chainlake.sources.sync import merge_incremental, sync_incremental


def test_merge_rule_on_a_worked_case(spark):
    # Made-up rows as (delete key, incremental key).
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, t long")
    source = spark.createDataFrame([("a", 3), ("b", 2), ("c", 2), ("d", 1), ("e", None)], "k string, t long")
    got = sorted(tuple(r) for r in merge_incremental(source, target, "t", "k").collect())
    assert got == [("a", 3), ("b", 2), ("c", 2)]


def test_empty_target_takes_every_row_and_rerun_is_stable(spark, scratch):
    # Delete keys are never null here (as for block hashes): a null key matches no row, so a
    # re-run would keep the old row and add the new one.
    source = spark.createDataFrame([("a", 3), ("b", 2), ("b", 2), ("c", 5), ("z", None)], "k string, t long")
    table = "sync_test_serving"
    first = sorted(map(tuple, sync_incremental(spark, source, table, f"{scratch}/sync-test", "t", "k").collect()), key=str)
    assert first == sorted([("a", 3), ("b", 2), ("b", 2), ("c", 5)], key=str)
    again = sorted(map(tuple, sync_incremental(spark, source, table, f"{scratch}/sync-test", "t", "k").collect()), key=str)
    assert again == first


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_new_rows_are_the_same_in_every_time_zone(spark, zone):
    from chainlake.sources.sync import incremental_rows

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.range(24).selectExpr("id", "make_timestamp_ntz(2020, 1, 1, cast(id as int), 0, 0) as at")
        assert incremental_rows(rows, rows.where("id <= 12"), "at").count() == 12
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
