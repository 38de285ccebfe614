"""Holders and token summary against plain joins of every row with every other, with repeated contract, token and ranking rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from chainlake.plans.models import token_holders, token_summary
from chainlake.schemas import RAW_SCHEMAS
from tests import brute_holders as brute
from tests.brute_decode import load
from tests.compare import assert_same_rows

RANKING = "list_name string, address string, ranking long"


def made_up_tables(seed):
    """Amounts are small whole numbers, so sums are exact in any order."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    tokens = ["t1", "t2", "t3", "t4", "n1", "n2", "both"]
    rows = {
        "token_transfers": [
            {"token_address": pick(*tokens), "from_address": pick("a", "b", "c", "0x0"), "to_address": pick("a", "b", "c", "d"),
             "value": pick("1", "2", "64", "1e3", None, "x"), "transaction_hash": f"x{i}", "log_index": i, "block_number": i % 5} for i in range(120)
        ],
        "contracts": [{"address": a, "is_erc20": f, "is_erc721": n, "block_number": pick(0, 1, 9)} for a, f, n in [
            ("t1", True, False), ("t2", True, False), ("t2", True, False), ("n1", False, True), ("n2", False, True), ("n2", None, True), ("both", True, True), ("both", False, None)]],
        "tokens": [{"address": a, "symbol": s, "name": n, "decimals": None, "block_number": pick(1, 2, 9)} for a, s, n in [
            ("t1", "T", "One"), ("t3", None, "Three"), ("t3", "T3", None), ("n2", "N", "Two"), ("n2", "N", "Two"), ("both", "B", "Both")]],
        "blocks": [{"number": n, "hash": h, "timestamp": dt.datetime(2020, 1, n + 1)} for n in range(3) for h in (f"h{n}", f"g{n}")],
    }
    rows = {e: [{f: r.get(f) for f in RAW_SCHEMAS[e].fieldNames()} for r in made] for e, made in rows.items()}
    rows["rankings"] = [{"list_name": f"{kind}_top_500", "address": a, "ranking": r} for kind, a, r in [
        ("erc20", "t1", 1), ("erc20", "t1", 7), ("erc20", "t2", 2), ("erc721", "n2", 1), ("erc721", "n2", 1), ("erc721", "t1", None), ("erc20", "T3", 3)]]
    return rows


@pytest.mark.parametrize("source", [1, 2, 3, "sf0.01", "odd"])
def test_models_equal_plain_joins(spark, data_root, source):
    given = ("token_transfers", "contracts", "tokens", "blocks")
    if isinstance(source, str):
        rows = {e: load(f"{data_root}/{source}", f"eth_{e}") for e in given} | {"rankings": load(f"{data_root}/{source}", "token_rankings")}
        frames = {e: spark.read.parquet(f"{data_root}/{source}/{'token_rankings' if e == 'rankings' else f'eth_{e}'}.parquet") for e in rows}
    else:
        rows = made_up_tables(source)
        frames = {e: spark.createDataFrame([tuple(r.values()) for r in made], RANKING if e == "rankings" else RAW_SCHEMAS[e]) for e, made in rows.items()}
    holders = token_holders(frames["token_transfers"], frames["contracts"], frames["tokens"])
    assert_same_rows(holders.columns, holders.collect(), holders.columns, list(brute.holders(rows)), "holders")
    summary = token_summary(holders, frames["tokens"], frames["contracts"], frames["blocks"], frames["rankings"])
    assert_same_rows(summary.columns, summary.collect(), summary.columns, brute.summary(rows), "summary")
