"""Audits, owners, usage and exact accounts against plain-Python versions, on the small and odd tables and on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlake.functions.exact import ExactSum, limbs_needed
from chainlake.plans.audit import audit_loaded_blocks
from chainlake.plans.statements import account_statements, native_flows
from chainlake.plans.usage import contract_usage, nft_owners
from chainlake.schemas import ENTITIES, RAW_SCHEMAS
from tests import brute_accounts as brute
from tests.brute_decode import load

JOBS = {
    "audit": (audit_loaded_blocks, ("blocks", "transactions", "receipts", "contracts", "tokens"), brute.audit),
    "owners": (nft_owners, ("token_transfers", "contracts", "blocks"), brute.owners),
    "usage": (contract_usage, ("transactions", "receipts"), brute.usage),
    "statements": (account_statements, ("token_transfers", "blocks", "contracts"), brute.statements),
    "flows": (native_flows, ("transactions", "receipts"), brute.flows),
}


def made_up_rows(seed=1):
    """Few values in every column, so that keys repeat, meet and miss each other in all ways."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    big = "9" * 78
    rows = {e: [] for e in ENTITIES}
    for n in range(12):
        for h in {f"h{n}", pick(f"h{n}", f"g{n}")}:
            rows["blocks"].append({"number": n, "hash": h, "timestamp": dt.datetime(2020, 1 + n // 3, 28), "transaction_count": pick(0, 1, 2, 3, None)})
    for _ in range(150):
        n = rng.randrange(14)
        tx, block = f"t{rng.randrange(40)}", pick(f"h{n}", f"g{n}", None)
        rows["transactions"].append({
            "hash": tx, "block_hash": block, "block_number": n, "transaction_index": 0, "from_address": pick("a", "b", "c"), "to_address": pick("a", "k1", "k2", None),
            "value": pick("0", "5", big, "1e3", None, "007"), "gas_price": pick(Decimal(7), Decimal(10**37), None),
            "input": pick("0x", "0xA9059CBB00", "0xa9059cbb01", "0x12345678", "0x1234567", None),
        })
        rows["receipts"].append({
            "transaction_hash": pick(tx, f"t{rng.randrange(40)}"), "block_hash": block, "block_number": n, "contract_address": pick("k1", "k2", "k3", "k4", None, None),
            "gas_used": pick(21_000, 2**50, None), "status": pick(1, 1, 1, 0, None), "effective_gas_price": pick(Decimal(3), Decimal(10**37), None),
        })
        rows["token_transfers"].append({
            "token_address": pick("k1", "k2", "k4"), "from_address": pick("a", "b", "0x0"), "to_address": pick("a", "b", "0x0"),
            "value": pick("1", "2", big, "0", None, "-4"), "transaction_hash": tx, "log_index": rng.randrange(2), "block_number": n,
        })
    for address, fungible, nft in [("k1", True, False), ("k2", False, True), ("k2", None, None), ("k3", True, True)]:
        rows["contracts"].append({"address": address, "is_erc20": fungible, "is_erc721": nft, "block_number": 1})
    rows["tokens"] = [{"address": "k1", "block_number": 1}] * 2
    return {e: [{f: r.get(f) for f in RAW_SCHEMAS[e].fieldNames()} for r in made + made[:20]] for e, made in rows.items()}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd", None])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_plain_python(spark, data_root, table_set, name):
    job, needed, expected = JOBS[name]
    rows = {e: load(f"{data_root}/{table_set}", f"eth_{e}") for e in ENTITIES} if table_set else made_up_rows()
    frames = (
        spark.read.parquet(f"{data_root}/{table_set}/eth_{e}.parquet") if table_set
        else spark.createDataFrame([tuple(r.values()) for r in rows[e]], RAW_SCHEMAS[e]) for e in needed
    )
    got = [tuple(r) for r in job(*frames).collect()]
    assert set(got) == expected(rows) and len(got) == len(set(got))


def test_exact_sums_of_long_numbers(spark):
    rng = random.Random(2)
    numbers = [("abc"[i % 3], rng.choice([1, -1]), str(rng.randrange(10 ** rng.randrange(1, 200)))) for i in range(300)] + [("d", 1, "5" * 90), ("d", -1, "5" * 90)]
    df = spark.createDataFrame(numbers, "key string, sign int, value string")
    plus = ExactSum("s", limbs_needed(df, F.col("value")))
    limbs = df.select("key", "sign", *plus.of_digits(F.col("value"))).select("key", *((F.col(c) * F.col("sign")).cast("decimal(38,0)").alias(c) for c in plus.columns))
    got = dict(limbs.groupBy("key").agg(*plus.total()).select("key", plus.text()).collect())
    assert got == {k: str(sum(s * int(v) for key, s, v in numbers if key == k)) for k in "abcd"}


def test_exact_products(spark):
    rows = [(str(a), b) for a in (0, 1, 10**18, 10**38 - 1) for b in (0, 1, 10**18 + 7, 2**63 - 1)]
    fee = ExactSum("f", 5)
    df = spark.createDataFrame(rows, "a string, b long")
    got = df.select("a", "b", *fee.of_product(F.col("a"), F.col("b"))).select("a", "b", fee.text()).collect()
    assert [tuple(r) for r in got] == [(a, b, str(int(a) * b)) for a, b in rows]
