"""Model jobs against their reference SQL on the small and the odd table sets."""

from __future__ import annotations

import pytest

from chainlake.plans import model_jobs as jobs
from chainlake.plans import models
from tests.compare import assert_matches_reference

MODEL_JOBS = {
    "typed_transfers": jobs.typed_transfers_job,
    "transfers_in": jobs.transfers_in_job,
    "transfers_out": jobs.transfers_out_job,
    "token_activity": jobs.token_activity_job,
    "daily_balances": jobs.daily_balances_job,
    "daily_holders": jobs.daily_holders_job,
    "block_details": jobs.block_details_job,
    "api_blocks": jobs.api_blocks_job,
    "enrich_contracts": jobs.enrich_contracts_job,
    "enrich_tokens": jobs.enrich_tokens_job,
    "daily_block_stats": jobs.daily_block_stats_job,
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MODEL_JOBS))
def test_model_matches_reference(spark, data_root, table_set, name):
    tables_dir = f"{data_root}/{table_set}"
    df = MODEL_JOBS[name](spark, tables_dir)
    assert_matches_reference(df, tables_dir, name)


TRANSFER = "token_address string, from_address string, to_address string, value string, transaction_hash string, log_index long, block_number long"
CONTRACT = "address string, bytecode string, function_sighashes string, is_erc20 boolean, is_erc721 boolean, block_number long"
TOKEN = "address string, symbol string, name string, decimals decimal(38,0), total_supply string, block_number long"


def holders(spark, transfers, contracts, tokens, **options):
    """Holders of made-up transfers ``(token, sender, receiver, value)``."""
    moves = spark.createDataFrame([(*t, f"0x{i}", i, 1) for i, t in enumerate(transfers)], TRANSFER)
    kinds = spark.createDataFrame([(a, "0x", "", fungible, not fungible, 1) for a, fungible in contracts], CONTRACT)
    names = spark.createDataFrame([(a, "S", n, None, None, 1) for a, n in tokens], TOKEN)
    return {(r.token_address, r.token_name, r.holder_address): r for r in models.token_holders(moves, kinds, names, **options).collect()}


def test_holders_worked_by_hand(spark):
    """Ten units minted to a, four passed on to b: a holds 6 of 10 and ranks first; the minting side isn't a holder."""
    got = holders(spark, [("t", "0x0", "a", "10"), ("t", "a", "b", "4")], [("t", True)], [("t", "Coin")])
    assert {k: (r.balance, r.token_supply, r.ranking) for k, r in got.items()} == {("t", "Coin", "a"): (6.0, 10.0, 1), ("t", "Coin", "b"): (4.0, 10.0, 2)}
    shares = {k[2]: r.holder_balance_perc for k, r in got.items()}
    assert shares["a"] / shares["b"] == pytest.approx(1.5)


def test_holders_of_an_nft_count_units(spark):
    """Token ids are no amounts: b has received numbers 900 and 7, which is one unit for the direction or two for the transfers."""
    moves = [("n", "0x0", "b", "900"), ("n", "0x0", "b", "7"), ("n", "0x0", "c", "8")]
    for per_transfer, units in ((False, 1.0), (True, 2.0)):
        got = holders(spark, moves, [("n", False)], [("n", "Art")], nft_per_transfer=per_transfer)
        assert {k[2]: (r.balance, r.ranking) for k, r in got.items()} == {"b": (units, 1), "c": (1.0, 2)}


def test_holders_of_an_untitled_token(spark):
    got = holders(spark, [("t", "0x0", "a", "5")], [("t", True)], [])
    assert [(k[0], k[2], r.balance) for k, r in got.items()] == [("t", "a", 5.0)]
