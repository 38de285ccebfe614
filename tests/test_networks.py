"""Token flows and shared holders against plain-Python versions, on the small and odd tables and on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from chainlake.plans.networks import MINT, token_overlap, trace_token_flows
from chainlake.schemas import RAW_SCHEMAS
from tests.brute_accounts import distinct, is_whole
from tests.brute_decode import load

COLUMNS = RAW_SCHEMAS["token_transfers"].fieldNames()


def expected_flows(transfers, source):
    """Fewest hops per row: one from the source, else one more than the best earlier row that ends at its sender."""
    rows = {(t["block_number"], t["log_index"], t["token_address"], t["from_address"], t["to_address"]) for t in transfers}
    ways, out = defaultdict(list), {}
    for block, log, token, sender, receiver in sorted(rows):
        before = [n for at, n in ways[token, sender] if at < (block, log)]
        if sender == source or before:
            n = 1 if sender == source else 1 + min(before)
            ways[token, receiver].append(((block, log), n))
            least, first = out.get((token, receiver), (n, block))
            out[token, receiver] = (min(n, least), min(first, block))
    return {(*key, *how) for key, how in out.items()}


def expected_overlap(transfers, contracts):
    nfts = {c["address"] for c in contracts if c["is_erc721"]}
    balances = defaultdict(int)
    for t in distinct(transfers):
        amount = 1 if t["token_address"] in nfts else int(t["value"]) if is_whole(t["value"]) else 0
        balances[t["token_address"], t["to_address"]] += amount
        balances[t["token_address"], t["from_address"]] -= amount
    holders = defaultdict(set)
    for (token, address), balance in balances.items():
        if balance > 0:
            holders[token].add(address)
    shared = {(a, b): len(holders[a] & holders[b]) for a, b in combinations(sorted(holders), 2)}
    return {(a, b, len(holders[a]), len(holders[b]), n, n / (len(holders[a]) + len(holders[b]) - n)) for (a, b), n in shared.items() if n}


def moves(rows):
    """Transfers made up from (token, from, to, value, block, log index)."""
    names = ["token_address", "from_address", "to_address", "value", "block_number", "log_index"]
    return [dict(zip(names, row, strict=True)) | {"transaction_hash": f"t{row[4]}"} for row in rows]


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], RAW_SCHEMAS["token_transfers"])


def same(df, expected):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_given_tables(spark, data_root, table_set):
    transfers, contracts = (load(f"{data_root}/{table_set}", f"eth_{n}") for n in ("token_transfers", "contracts"))
    moved, made = (spark.read.parquet(f"{data_root}/{table_set}/eth_{n}.parquet") for n in ("token_transfers", "contracts"))
    same(trace_token_flows(moved), expected_flows(transfers, MINT))
    same(trace_token_flows(moved, slice_rows=200, span_blocks=50_000), expected_flows(transfers, MINT))
    same(token_overlap(moved, made), expected_overlap(transfers, contracts))
    same(token_overlap(moved, made, side=3), expected_overlap(transfers, contracts))


@pytest.mark.parametrize("slice_rows", [30, 1_000_000])
def test_flows_of_made_up_transfers(spark, slice_rows):
    """Few accounts and moments, so that ways meet, return to the source and tie in time; and one long line of transfers."""
    rng = random.Random(slice_rows)
    rows = [(rng.choice("xy"), f"a{rng.randrange(12)}", f"a{rng.randrange(12)}", None, rng.randrange(40), rng.randrange(2)) for _ in range(150)]
    rows += [("line", f"a{n}", f"a{n + 1}", "1", n // 2, n % 2) for n in range(90 if slice_rows == 30 else 300)]
    rows += [("backwards", f"a{n}", f"a{n + 1}", "1", 50 - n, 0) for n in range(9)]
    made = moves(rows + rows[:30])
    same(trace_token_flows(frame(spark, made), "a0", slice_rows, span_blocks=1), expected_flows(made, "a0"))


def test_overlap_of_made_up_transfers(spark):
    """Values that aren't numbers, amounts of 78 digits that cancel, an NFT, and one account that holds every token."""
    rng = random.Random(3)
    big = "9" * 78
    rows = [(f"k{rng.randrange(20)}", f"a{rng.randrange(9)}", f"a{rng.randrange(9)}", rng.choice(["1", "007", big, "-4", "1e3", None, "0"]), n, 0) for n in range(400)]
    rows += [(f"k{n}", "mint", "exchange", "5", 0, 1) for n in range(20)]
    rows += [("k1", "mint", "b", big, 1, 2), ("k1", "b", "c", big, 2, 2), ("k2", "mint", "b", "1", 1, 3)]
    made = moves(rows + rows[:50])
    contracts = [("k3", True), ("k3", None), ("k4", False)]
    flags = spark.createDataFrame(contracts, "address string, is_erc721 boolean")
    for side in (4, 256):
        same(token_overlap(frame(spark, made), flags, side), expected_overlap(made, [{"address": a, "is_erc721": f} for a, f in contracts]))


def test_one_task_counts_a_pair(spark):
    """Nothing is added up after the pairs are counted, so accounts with many tokens don't fill the memory of every task with pairs."""
    made = moves([(f"k{n}", "mint", f"a{n % 2}", "1", 0, n) for n in range(5)])
    pairs = token_overlap(frame(spark, made), spark.createDataFrame([], "address string, is_erc721 boolean"))
    above = pairs._jdf.queryExecution().optimizedPlan().toString().split("MapInPandas")
    assert len(above) == 2 and "Aggregate" not in above[0]


def test_empty_tables(spark):
    nothing = frame(spark, [])
    assert trace_token_flows(nothing).collect() == []
    assert token_overlap(nothing, spark.createDataFrame([], "address string, is_erc721 boolean")).collect() == []
