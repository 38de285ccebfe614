"""Fetching what blocks need from a made-up node, and the ledger that remembers its answers."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from functools import partial
from pathlib import Path

from chainlake.functions import evm
from chainlake.plans import decode
from chainlake.plans.fetch import TOKEN_CALLS, fetch_missing_data
from chainlake.sources.rpc import fetch_payloads, land, landed

TOKEN_CODE = "0x" + "".join(f"63{s}" for s in evm.ERC20_SELECTORS)


def answer(method, params):
    """Block n has transactions n and n + 1, of which odd ones come as plain hashes. Each creates a contract; every third is a token."""
    if method == "eth_getBlockByNumber":
        n = int(params[0], 16)
        return {"number": hex(n), "transactions": [{"hash": f"0x{n:064x}"} if n % 2 == 0 else f"0x{n:064x}", f"0x{n + 1:064x}"]} if n % 10 else None
    if method == "eth_getTransactionReceipt":
        return {"transactionHash": params[0], "contractAddress": f"0x{int(params[0], 16):040x}"}
    if method == "eth_getCode":
        return TOKEN_CODE if int(params[0], 16) % 3 == 0 else "0x"
    return f"0x{18:064x}"


def transport(calls, log_dir):
    Path(log_dir, uuid.uuid4().hex).write_text(json.dumps(calls))
    return [json.dumps({"result": answer(m, json.loads(p))}) if "0xd" not in p[:6] else "cut off {" for m, p in calls]


def asked(log_dir):
    return Counter(tuple(call) for f in log_dir.iterdir() for call in json.loads(f.read_text()))


def expected(numbers):
    """Requests that the node answers for these blocks."""
    answered = [n for n in numbers if n % 10 and n != 13]
    hashes = {n + i for n in answered for i in (0, 1)}
    tokens = [h for h in hashes if h % 3 == 0]
    return (
        {("eth_getBlockByNumber", f'["{n:#x}", true]') for n in answered} | {("eth_getTransactionReceipt", f'["0x{h:064x}"]') for h in hashes}
        | {("eth_getCode", f'["0x{h:040x}", "latest"]') for h in hashes}
        | {("eth_call", f'[{{"to": "0x{h:040x}", "data": "{d}"}}, "latest"]') for h in tokens for d in TOKEN_CALLS}
    )


def test_each_answer_leads_to_the_next_requests_and_none_is_repeated(spark, tmp_path):
    def run(log, *ranges):
        (tmp_path / log).mkdir()
        node = partial(fetch_payloads, transport=partial(transport, log_dir=str(tmp_path / log)), max_workers=3, batch_size=7)
        rows = fetch_missing_data(spark.createDataFrame(ranges, "chunk_start long, chunk_end long"), node, str(tmp_path / "ledger")).collect()
        got = {(r.method, r.params) for r in rows}
        assert len(got) == len(rows) == len({r.request_id for r in rows})
        return got, asked(tmp_path / log)

    got, first = run("first", (1, 9), (12, 21))
    assert got == expected([*range(1, 10), *range(12, 22)])
    assert set(first.values()) == {1}
    # Another head and other chunks: only what has no answer yet is asked for.
    got, second = run("second", (5, 30))
    assert got == expected(range(5, 31))
    assert set(second.values()) == {1} and not [r for r in first if r in second and r in got]


def test_fetch_land_and_decode(spark, scratch):
    def node(calls):
        # A made-up in-process node: every block has one transaction and a fixed time.
        numbers = [json.loads(params)[0] for _, params in calls]
        return [
            json.dumps({"jsonrpc": "2.0", "id": 1, "result": {"number": n, "hash": "0x" + n[2:].rjust(64, "a"), "timestamp": "0x60000000", "transactions": [
                {"hash": "0x" + n[2:].rjust(64, "0"), "blockNumber": n, "value": "0x" + "f" * 64}]}}) for n in numbers
        ]

    rows = [("eth_getBlockByNumber", str(n), json.dumps([hex(n), True]), n // 100) for n in range(1000, 1250)]
    requests = spark.createDataFrame(rows, "method string, key string, params string, block_bucket int")
    land(fetch_payloads(requests, node, max_workers=4, batch_size=16), f"{scratch}/ledger")
    responses = landed(spark, f"{scratch}/ledger")
    assert responses.count() == 250
    assert sorted(r.number for r in decode.decode_blocks(responses).collect()) == list(range(1000, 1250))
    assert {r.value for r in decode.decode_transactions(responses).collect()} == {str(2**256 - 1)}


def test_landed_responses_keep_ids_of_their_own(spark, scratch):
    rows = spark.createDataFrame([("m", "1", "[1]", 0, "{}"), ("m", "2", "[2]", 0, "{}")], "method string, key string, params string, block_bucket int, payload string")
    rows = rows.selectExpr("*", "timestamp_ntz'2021-01-01 00:00:00' AS fetched_at")
    land(rows, f"{scratch}/ledger-ids")
    land(rows, f"{scratch}/ledger-ids")
    responses = landed(spark, f"{scratch}/ledger-ids")
    assert responses.count() == 4 and responses.select("request_id").distinct().count() == 4
