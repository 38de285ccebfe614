"""Load-progress plans and run-log health against reference SQL and worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from chainlake.plans import progress, run_logs
from tests.compare import assert_matches_reference

JOBS = {
    "high_water_mark": progress.high_water_mark_job,
    "stage_inventory": progress.stage_inventory_job,
    "staged_frontier": progress.staged_frontier_job,
    "resume_range": progress.resume_range_job,
    "find_gaps": progress.find_gaps_job,
    "backfill_chunks": progress.backfill_chunks_job,
    "incremental_chunks": progress.incremental_chunks_job,
    "latest_run": run_logs.latest_run_job,
    "parse_run_logs": run_logs.parse_run_logs_job,
    "run_health": run_logs.run_health_job,
    "alert_report": run_logs.alert_report_job,
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, table_set, name):
    tables_dir = f"{data_root}/{table_set}"
    assert_matches_reference(JOBS[name](spark, tables_dir), tables_dir, name)


def _blocks(spark, numbers):
    return spark.createDataFrame([(n,) for n in numbers], "number bigint")


def test_high_water_mark_empty(spark):
    assert progress.high_water_mark(_blocks(spark, [])).first()["last_block"] == -1
    assert progress.high_water_mark(_blocks(spark, [None, None])).first()["last_block"] == -1


def test_gaps_with_repeats_and_bucket_borders(spark):
    got = progress.find_gaps(_blocks(spark, [3, 4, 7, 7, 8, 10])).collect()
    assert [(r.reload_from, r.reload_to) for r in got] == [(9, 9), (5, 6)]
    # Gaps that straddle bucket borders and buckets with no block at all.
    numbers = [5, 99_998, 100_003, 100_004, 350_000, 350_002]
    got = sorted(tuple(r) for r in progress.missing_ranges(_blocks(spark, numbers)).collect())
    assert got == [(6, 99_997), (99_999, 100_002), (100_005, 349_999), (350_001, 350_001)]


def _listing(spark, entries):
    return spark.createDataFrame([(p,) for p in entries], "path string")


def test_frontier_and_resume_range(spark):
    six = [f"stage://x/{e}/data_blocks_100_199.csv.gz" for e in ("blocks", "transactions", "receipts", "logs", "token_transfers", "contracts")]
    listing = _listing(spark, six + ["stage://x/tokens/data_blocks_0_99.csv.gz"])
    assert progress.staged_frontier(progress.stage_inventory(listing)).first()[0] == 99
    assert progress.staged_frontier(progress.stage_inventory(_listing(spark, six))).first()[0] == -1
    got = progress.resume_range(_blocks(spark, [10, 49]), listing, head=120).collect()
    assert [tuple(r) for r in got] == [(100, 120)]
    assert progress.resume_range(_blocks(spark, [120]), listing, head=120).count() == 0
    got = progress.resume_range(_blocks(spark, [49]), listing, head=120, start=110, end=115).collect()
    assert [tuple(r) for r in got] == [(110, 115)]
    got = progress.resume_range(_blocks(spark, [49]), listing, head=120, start=50, end=90).collect()
    assert [tuple(r) for r in got] == [(100, 120)]


def _log(spark, source, lines):
    return spark.createDataFrame([(source, i + 1, l) for i, l in enumerate(lines)], "source string, line_no bigint, line string")


def _health(spark, lines, as_of=dt.date(2021, 6, 4)):
    latest = run_logs.latest_run(_log(spark, "p", lines))
    parsed = run_logs.parse_run_logs(latest)
    return run_logs.run_health(parsed, as_of).first(), run_logs.alert_report(parsed, latest, as_of).first()


def test_run_statuses(spark):
    # Log lines below are made up for the test.
    start = "r1|2021-06-04 01:00:00,000|INFO|Starting runner at 2021-06-04"
    end = "r1|2021-06-04 02:00:00,000|INFO|Execution of runner took 1:00:00"
    h, _ = _health(spark, ["old|2021-06-03 01:00:00,000|INFO|Starting runner", start, "r1|2021-06-04 01:10:00,000|INFO|working"])
    assert h.status == "unfinished" and h.duration is None and not h.etl_failed
    yesterday = start.replace("2021-06-04 01", "2021-06-03 01")
    h, _ = _health(spark, [yesterday, "r1|2021-06-04 01:10:00,000|INFO|done", end])
    assert h.status == "stale"
    h, a = _health(spark, [start, "r1|2021-06-04 01:10:00,000|INFO|All tasks done", end])
    assert (h.status, h.duration, h.etl_failed) == ("ok", "1:00:00", False)
    assert a.message == ":green_heart: ETL took 1:00:00"
    h, a = _health(spark, [
        start,
        "r1|2021-06-04 01:05:00,000|ERROR|Failed extract: a|b|c",
        "Traceback (most recent call last):",
        "r1|2021-06-04 01:06:00,000|WARNING|Skipped load (parent failed)",
        end,
    ])
    assert h.status == "failed" and h.etl_failed
    assert a.message == "\n".join([
        "<!here> :broken_heart: ETL failed today!!!!!",
        "Failed extract: a|b|c",
        "Skipped load (parent failed)",
    ])
    assert a.logs.split("\n")[2] == "Traceback (most recent call last):"


def test_parse_keeps_extra_pipes_and_drops_non_records(spark):
    lines = ["r|2021-06-04 00:00:00,000|INFO|a|b", "r|2021-06-04 00:00:01,000|INFO", "no fields here", "r|2021-13-40 x|INFO|bad date"]
    got = run_logs.parse_run_logs(_log(spark, "p", lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.message) for r in got] == [(1, "a|b"), (2, "")]
