"""Reloading incomplete blocks, on blocks and responses made up for this test."""

from __future__ import annotations

import json

from chainlake.plans.repair import reload_incomplete_blocks
from chainlake.schemas import ENTITIES, RAW_SCHEMAS
from chainlake.sources.tables import RawTables


def response(i, method, result):
    return (i, method, "[]", "2021-01-01", json.dumps({"result": result}))


def test_blocks_are_replaced_in_all_tables_or_in_none(spark, scratch):
    """Block 1 is whole; 2 lacks a transaction that the node knows; the node has lost a receipt of 3; and it doesn't know 4."""
    rows = {e: [] for e in ENTITIES}
    rows["blocks"] = [{"number": n, "hash": f"h{n}", "transaction_count": c} for n, c in [(1, 1), (2, 2), (2, 2), (3, 2), (4, 5)]]
    rows["transactions"] = [{"hash": f"t{n}", "block_hash": f"h{n}", "block_number": n} for n in (1, 2, 3, 3)]
    rows["receipts"] = [{"transaction_hash": f"t{n}", "block_hash": f"h{n}", "block_number": n} for n in (1, 2, 3)]
    rows["token_transfers"] = [{"transaction_hash": "t2", "log_index": 9, "block_number": 2}]
    frames = {e: spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMAS[e].fieldNames()) for r in rows[e]], RAW_SCHEMAS[e]) for e in ENTITIES}
    tx = lambda name, n: {"hash": name, "blockHash": f"h{n}", "blockNumber": hex(n)}
    found = [
        response(n, "eth_getBlockByNumber", {"number": hex(n), "hash": f"h{n}", "timestamp": "0x1", "transactions": [tx(f"t{n}", n), tx(f"u{n}", n)]}) for n in (1, 2, 3)
    ] + [
        response(10 + i, "eth_getTransactionReceipt", {"transactionHash": h, "blockHash": "h2", "blockNumber": "0x2", "logs": [{"logIndex": hex(i), "transactionHash": h, "blockNumber": "0x2"}]})
        for i, h in enumerate(("t2", "u2"))
    ]
    responses = spark.createDataFrame(found, "request_id long, method string, params string, fetched_at string, payload string")
    target = RawTables(f"{scratch}/repaired")
    report = reload_incomplete_blocks(spark, frames, responses, target).orderBy("number")
    assert [tuple(r) for r in report.collect()] == [(2, True, 1, 2, 2, 2, 0), (3, False, 1, 2, 1, 0, 0), (4, False, 1, 0, 0, 0, 0)]
    left = {e: target.read(spark, e) for e in ENTITIES}
    assert sorted(r.hash for r in left["transactions"].collect()) == ["t1", "t2", "t3", "t3", "u2"]
    again = RawTables(f"{scratch}/repaired-again")
    reload_incomplete_blocks(spark, left, responses, again)
    assert {e: sorted(map(str, again.read(spark, e).collect())) for e in ENTITIES} == {e: sorted(map(str, left[e].collect())) for e in ENTITIES}
