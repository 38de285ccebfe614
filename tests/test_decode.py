"""Decoders against a plain-Python decoder of the same responses."""

from __future__ import annotations

import pytest

from chainlake.functions.numeric import hex_to_decimal_text
from chainlake.plans import decode
from tests import brute_decode as bd
from tests.compare import assert_same_rows

SETS = ["sf0.001", "sf0.1", "odd"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("table_set", SETS)
def test_block_transaction_receipt_log_decoders(spark, data_root, table_set):
    d = f"{data_root}/{table_set}"
    responses = bd.load(d, "rpc_responses")
    checks = [
        ("decode_blocks", decode.decode_blocks_job, bd.blocks(responses)),
        ("decode_transactions", decode.decode_transactions_job, bd.transactions(responses)),
        ("decode_receipts", decode.decode_receipts_job, bd.receipts(responses)),
        ("decode_logs", decode.decode_logs_job, bd.logs(responses)),
    ]
    for name, job, expected in checks:
        df = job(spark, d)
        assert_same_rows(df.columns, _rows(df), df.columns, expected, name)


@pytest.mark.parametrize("table_set", SETS)
def test_invalid_responses(spark, data_root, table_set):
    d = f"{data_root}/{table_set}"
    expected = []
    for r in bd.load(d, "rpc_responses"):
        kind, doc = bd.classify(r["payload"])
        if kind != "ok":
            err = doc.get("error") if isinstance(doc, dict) else None
            msg = err.get("message") if isinstance(err, dict) else None
            expected.append((r["request_id"], r["method"], kind, msg))
    df = decode.invalid_responses_job(spark, d)
    assert_same_rows(df.columns, _rows(df), df.columns, expected, "invalid_responses")


@pytest.mark.parametrize("table_set", SETS)
def test_transfers_from_logs(spark, data_root, table_set):
    d = f"{data_root}/{table_set}"
    df = decode.extract_token_transfers_job(spark, d)
    assert_same_rows(df.columns, _rows(df), df.columns, bd.transfers_from_logs(bd.load(d, "eth_logs")), "transfers")


@pytest.mark.parametrize("table_set", SETS)
def test_contract_code_classification(spark, data_root, table_set):
    d = f"{data_root}/{table_set}"
    contracts = bd.load(d, "eth_contracts")
    expected = [(c["address"], c["bytecode"], *bd.flags(bd.selectors(c["bytecode"])), c["block_number"]) for c in contracts]
    df = decode.classify_contract_code_job(spark, d)
    assert_same_rows(df.columns, _rows(df), df.columns, expected, "classify")


@pytest.mark.parametrize("table_set", SETS)
def test_tokens_and_contracts_from_calls(spark, data_root, table_set):
    d = f"{data_root}/{table_set}"
    responses = bd.load(d, "rpc_responses")
    df = decode.decode_tokens_job(spark, d)
    assert_same_rows(df.columns, _rows(df), df.columns, bd.tokens(responses, bd.load(d, "eth_contracts")), "tokens")
    created = {(r["contract_address"], r["block_number"]) for r in bd.load(d, "eth_receipts") if r["contract_address"] is not None}
    df = decode.contract_addresses_job(spark, d)
    assert sorted(_rows(df), key=str) == sorted(created, key=str)
    code = {}
    for r in responses:
        kind, doc = bd.classify(r["payload"])
        if r["method"] == "eth_getCode" and kind == "ok" and isinstance(doc["result"], str):
            addr = __import__("json").loads(r["params"])[0]
            if addr not in code or (r["fetched_at"], r["request_id"]) > code[addr][0]:
                code[addr] = ((r["fetched_at"], r["request_id"]), doc["result"])
    expected = [(a, code[a][1], *bd.flags(bd.selectors(code[a][1])), b) for a, b in created if a in code]
    df = decode.decode_contracts_job(spark, d)
    assert_same_rows(df.columns, _rows(df), df.columns, expected, "decode_contracts")


def test_selector_edge_cases(spark):
    cases = {
        "0x63a9059cbb646318160ddd": ["a9059cbb"],
        "0x6063aabbccdd6311223344": ["11223344"],
        "0x7f" + "63aabbccdd" + "00" * 27 + "6312345678": ["12345678"],
        "0x60016312": [],
        "0x": [],
        "0X63A9059CBB": ["a9059cbb"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "bytecode string")
    got = {r.bytecode: r.function_sighashes for r in decode.classify_code(df).collect()}
    for code, sel in cases.items():
        assert got[code] == ",".join("0x" + s for s in sel), code
        assert bd.selectors(code) == sel


def test_hex_quantities_exact(spark):
    values = [0, 1, 2**64, 10**38, 2**256 - 1, 12345678901234567890123]
    df = spark.createDataFrame([(hex(v),) for v in values], "h string")
    got = [r[0] for r in df.select(hex_to_decimal_text(df.h)).collect()]
    assert got == [str(v) for v in values]


def test_abi_text_cases(spark):
    from chainlake.functions.evm import abi_text

    def dyn(b: bytes) -> str:
        n = len(b)
        pad = b + b"\0" * ((32 - n % 32) % 32)
        return "0x" + (32).to_bytes(32, "big").hex() + n.to_bytes(32, "big").hex() + pad.hex()

    # Made-up call results covering both encodings and the failure cases.
    cases = [dyn("Ünïcode ✓".encode()), "0x" + b"VEX".hex().ljust(64, "0"), "0x", None, "0x" + "00" * 32, dyn(b"\xff\xfe"), "0x1234"]
    df = spark.createDataFrame([(c,) for c in cases], "r string")
    got = [r[0] for r in df.select(abi_text(df.r)).collect()]
    assert got == [bd.abi_text(c) for c in cases]
    assert got[:2] == ["Ünïcode ✓", "VEX"]


def test_odd_block_responses(spark):
    """Made-up responses: transactions listed as hashes, a null error member, an error beside a result, and a cut-off text."""
    payloads = [
        '{"result": {"number": "0x1", "transactions": ["0xa", "0xb"]}}',
        '{"error": null, "result": {"number": "0x2", "transactions": [{"hash": "0xc"}]}}',
        '{"error": {"code": 1}, "result": {"number": "0x3"}}',
        '{"result": {"number": "0x4", "transactions": []',
    ]
    rows = [(i, "eth_getBlockByNumber", "[]", "2021-01-01 00:00:00", p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "request_id bigint, method string, params string, fetched_at string, payload string")
    df = df.withColumn("fetched_at", df.fetched_at.cast("timestamp_ntz"))
    assert {r.number: r.transaction_count for r in decode.decode_blocks(df).collect()} == {1: 2, 2: 1, 3: None}
    assert [r.hash for r in decode.decode_transactions(df).collect()] == ["0xc"]
