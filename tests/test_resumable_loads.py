"""Loads that fetch from a node, stop part-way and go on: they end with the same tables as one that never stopped."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import partial
from pathlib import Path

import pytest

from chainlake.functions import evm
from chainlake.plans import ingest
from chainlake.plans.daily import daily_run
from chainlake.plans.fetch import fetch_missing_data
from chainlake.sources.rpc import fetch_payloads

CODE = "0x" + "".join(f"63{s}" for s in evm.ERC20_SELECTORS)


def answer(method, params):
    """A node made up for this test: every third block creates a token and transfers some of it."""
    if method == "eth_getBlockByNumber":
        n = int(params[0], 16)
        tx = {"hash": f"0x{n:064x}", "blockNumber": hex(n), "transactionIndex": "0x0", "value": "0x1", "from": "0x1", "nonce": "0x0"}
        return {"number": hex(n), "hash": f"0xb{n:063x}", "timestamp": hex(1_600_000_000 + n), "transactions": [tx] if n % 3 == 0 else []}
    if method == "eth_getTransactionReceipt":
        n = int(params[0], 16)
        token = f"0x{n:040x}"
        log = {"logIndex": "0x0", "transactionHash": params[0], "blockNumber": hex(n), "address": token, "data": f"0x{7:064x}",
               "topics": [evm.TRANSFER_TOPIC, f"0x{1:064x}", f"0x{2:064x}"]}
        return {"transactionHash": params[0], "blockNumber": hex(n), "contractAddress": token, "status": "0x1", "logs": [log]}
    if method == "eth_getCode":
        return CODE
    return f"0x{18:064x}"


def transport(calls, log_dir, broken_from):
    numbers = [int(json.loads(p)[0], 16) for m, p in calls if m == "eth_getBlockByNumber"]
    if any(n >= broken_from for n in numbers):
        raise ConnectionError("the node is gone")
    Path(log_dir, uuid.uuid4().hex).write_text(json.dumps(calls))
    return [json.dumps({"jsonrpc": "2.0", "id": 1, "result": answer(m, json.loads(p)), "error": None}) for m, p in calls]


def load(spark, root, log_dir, broken_from=10**9, head=59, group_chunks=3):
    """Blocks 0 to ``head`` in chunks of 10."""
    log_dir.mkdir(parents=True, exist_ok=True)
    tables, stage = ingest.RawTables(f"{root}/raw"), f"{root}/stage"
    tables.ensure(spark)
    node = partial(fetch_payloads, transport=partial(transport, log_dir=str(log_dir), broken_from=broken_from), max_workers=2)
    return ingest.incremental_load(
        spark, tables, lambda chunks: fetch_missing_data(chunks, node, f"{root}/ledger"),
        ingest.stage_listing_or_empty(spark, stage), stage, head=head, size=10, group_chunks=group_chunks,
    )


def contents(spark, root):
    tables = ingest.RawTables(f"{root}/raw")
    return {e: sorted(map(str, tables.read(spark, e).collect())) for e in ingest.ENTITIES}


def asked(log_dir):
    return [tuple(call) for f in log_dir.iterdir() for call in json.loads(f.read_text())]


def test_stopped_fetch_goes_on_without_asking_twice(spark, tmp_path):
    whole = load(spark, tmp_path / "whole", tmp_path / "log-whole", group_chunks=6)
    assert sorted(r.number for r in whole.collect()) == list(range(60))
    expected = contents(spark, tmp_path / "whole")
    assert {e: len(rows) for e, rows in expected.items()} == {e: 60 if e == "blocks" else 20 for e in ingest.ENTITIES}

    with pytest.raises(Exception, match="the node is gone"):
        load(spark, tmp_path / "stopped", tmp_path / "log-1", broken_from=30)
    assert len(contents(spark, tmp_path / "stopped")["blocks"]) == 30
    rest = load(spark, tmp_path / "stopped", tmp_path / "log-2")
    assert sorted(r.number for r in rest.collect()) == list(range(30, 60))
    assert contents(spark, tmp_path / "stopped") == expected
    first, second = asked(tmp_path / "log-1"), asked(tmp_path / "log-2")
    answered = [c for c in first + second if c[0] != "eth_getBlockByNumber" or int(json.loads(c[1])[0], 16) < 30]
    assert len(answered) == len(set(answered))


def test_stop_between_tables_is_made_good(spark, tmp_path, monkeypatch):
    load_files = ingest.load_files

    def stops_at_blocks(spark, files, entity, path):
        if entity == "blocks" and files:
            raise RuntimeError("stopped")
        return load_files(spark, files, entity, path)

    with monkeypatch.context() as m:
        m.setattr(ingest, "load_files", stops_at_blocks)
        with pytest.raises(RuntimeError, match="stopped"):
            load(spark, tmp_path / "a", tmp_path / "log-1", head=29)
    assert contents(spark, tmp_path / "a")["blocks"] == []
    rest = load(spark, tmp_path / "a", tmp_path / "log-2", head=29)
    assert sorted(r.number for r in rest.collect()) == list(range(30))
    assert {e: len(rows) for e, rows in contents(spark, tmp_path / "a").items()} == {e: 30 if e == "blocks" else 10 for e in ingest.ENTITIES}
    assert asked(tmp_path / "log-2") == []


def test_daily_run_of_a_chain_without_models(spark, tmp_path):
    """The second run finds the head moved by two blocks and asks for no more than these."""
    lines = [("bsc", i, f"1|2021-06-0{d} 10:00:00,000|INFO|{m}") for i, (d, m) in enumerate([(3, "Starting runner"), (3, "Execution of runner took 0:01:00")])]
    spark.createDataFrame(lines, "source string, line_no long, line string").write.parquet(f"{tmp_path}/lake/run_log.parquet")
    for log, day, head, blocks, status in (("log-1", 3, 9, 10, "ok"), ("log-2", 4, 11, 2, "stale")):
        (tmp_path / log).mkdir()
        node = partial(fetch_payloads, transport=partial(transport, log_dir=str(tmp_path / log), broken_from=10**9), max_workers=2)
        added = daily_run(
            spark, f"{tmp_path}/lake", dt.date(2021, 6, day), head=head, chain="bsc", size=10,
            responses=lambda chunks: fetch_missing_data(chunks, node, f"{tmp_path}/ledger"),
        )
        new = {e: blocks if e == "blocks" else 4 if log == "log-1" else 0 for e in ingest.ENTITIES}
        assert dict(added.collect()) == {f"bsc_{e}": n for e, n in new.items()}
        assert spark.table("viz.run_health").first().status == status
    assert len(asked(tmp_path / "log-2")) == 2
