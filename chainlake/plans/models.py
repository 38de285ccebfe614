"""Token analytics models: from raw transfers to holders, summaries and daily series.

Dependency graph (each arrow is a DataFrame passed on)::

    transfers -> typed_transfers -> token_activity
                                 -> daily_balances -> daily_holders (+ calendar)
    transfers -> transfers_in / transfers_out
    transfers -> token_holders -> token_summary
    blocks    -> api_blocks;  legacy blocks -> block_details

Amounts are doubles read from the decimal text of each transfer and are never
scaled by token decimals; NFT transfers carry token ids, which the balance
models replace by unit counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainlake.functions.numeric import percent_used, safe_double
from chainlake.operators.intervals import covered_day_totals
from chainlake.operators.joins import block_times, with_block_time
from chainlake.operators.ranking import number_within_groups

# Default calendar of the daily series: 2,048 days ending 2021-06-04.
CALENDAR_END = _dt.date(2021, 6, 4)
CALENDAR_DAYS = 2048
# Day after the last loaded data; balances stay valid until then.
DEFAULT_AS_OF = _dt.date(2021, 6, 5)

# Ranking list names as stored in token_rankings.
TOP_100 = "top_100"
ERC20_TOP_500 = "erc20_top_500"
ERC721_TOP_500 = "erc721_top_500"

TRANSFER_COLUMNS = ["token_address", "from_address", "to_address", "value", "transaction_hash", "log_index", "block_number"]


# ---------------------------------------------------------------- staging

def typed_transfers(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Raw transfers with their block's time and hash, amount as text and as double."""
    joined = with_block_time(transfers, blocks, "block_number")
    return joined.select(
        "token_address",
        "from_address",
        "to_address",
        "transaction_hash",
        "log_index",
        "block_timestamp",
        "block_number",
        "block_hash",
        F.col("value").alias("value_str"),
        safe_double(F.col("value")).alias("value_double"),
    )


def _side_totals(transfers: DataFrame, address: str, prefix: str) -> DataFrame:
    amount = safe_double(F.col("value"))
    return transfers.groupBy("token_address", F.col(address).alias("holder_address")).agg(
        F.sum(amount).alias(f"{prefix}_value"), F.count(F.lit(1)).alias(f"{prefix}_transactions")
    )


def transfers_in(transfers: DataFrame) -> DataFrame:
    """Lifetime amount and count received per (token, receiving address)."""
    return _side_totals(transfers, "to_address", "in")


def transfers_out(transfers: DataFrame) -> DataFrame:
    """Lifetime amount and count sent per (token, sending address)."""
    return _side_totals(transfers, "from_address", "out")


def holder_flows(transfers: DataFrame) -> DataFrame:
    """Both directions per (token, holder) from one scan of the transfers.

    Each transfer becomes two legs (sender, receiver) that are aggregated
    together, so the transfers table is read and shuffled once. Partial
    aggregation collapses hot accounts before the shuffle.
    Columns: token_address, holder_address, out_sum, out_n, in_sum, in_n.
    """
    amounts = transfers.select("token_address", "from_address", "to_address", safe_double(F.col("value")).alias("_amount"))
    amount = F.col("_amount")
    legs = amounts.select(
        "token_address",
        F.explode(
            F.array(
                F.struct(F.col("from_address").alias("holder"), F.lit(True).alias("out"), amount.alias("amount")),
                F.struct(F.col("to_address").alias("holder"), F.lit(False).alias("out"), amount.alias("amount")),
            )
        ).alias("leg"),
    )
    is_out, is_in = F.col("leg.out"), ~F.col("leg.out")
    return legs.groupBy("token_address", F.col("leg.holder").alias("holder_address")).agg(
        F.sum(F.when(is_out, F.col("leg.amount"))).alias("out_sum"),
        F.count(F.when(is_out, F.lit(1))).alias("out_n"),
        F.sum(F.when(is_in, F.col("leg.amount"))).alias("in_sum"),
        F.count(F.when(is_in, F.lit(1))).alias("in_n"),
    )


# ---------------------------------------------------------------- holders

def contract_kinds(contracts: DataFrame) -> DataFrame:
    """Per contract address: how many contract rows say NFT and how many do not."""
    return contracts.where(F.col("address").isNotNull()).groupBy(F.col("address").alias("_ck_address")).agg(
        F.count(F.when(F.col("is_erc721") == F.lit(True), F.lit(1))).alias("_k_nft"),
        F.count(F.when(F.col("is_erc721").isNull() | (F.col("is_erc721") == F.lit(False)), F.lit(1))).alias("_k_fung"),
    )


def _nonnull_sum(*terms: Column) -> Column:
    """Sum of the non-null terms; null when every term is null (SQL SUM semantics)."""
    any_term = terms[0].isNotNull()
    for t in terms[1:]:
        any_term = any_term | t.isNotNull()
    total = F.coalesce(terms[0], F.lit(0.0))
    for t in terms[1:]:
        total = total + F.coalesce(t, F.lit(0.0))
    return F.when(any_term, total)


def flows_from_totals(ins: DataFrame, outs: DataFrame) -> DataFrame:
    """The columns of ``holder_flows`` from already materialised in and out totals."""
    both = ins.select(
        "token_address", "holder_address", F.lit(None).cast("double").alias("out_sum"), F.lit(0).cast("long").alias("out_n"),
        F.col("in_value").alias("in_sum"), F.col("in_transactions").alias("in_n"),
    ).unionByName(outs.select(
        "token_address", "holder_address", F.col("out_value").alias("out_sum"), F.col("out_transactions").alias("out_n"),
        F.lit(None).cast("double").alias("in_sum"), F.lit(0).cast("long").alias("in_n"),
    ))
    return both.groupBy("token_address", "holder_address").agg(
        F.sum("out_sum").alias("out_sum"), F.sum("out_n").alias("out_n"),
        F.sum("in_sum").alias("in_sum"), F.sum("in_n").alias("in_n"),
    )


def holder_balances(flows: DataFrame, contracts: DataFrame, nft_per_transfer: bool = False) -> DataFrame:
    """Per (token, holder): both flows and the signed balance, before filtering.

    Every contract row of the token is one "meeting" (no row: one fungible
    meeting). In an NFT meeting a direction counts as one unit (or, with
    ``nft_per_transfer``, one unit per transfer); otherwise as its summed
    amount. The per-meeting terms are added with SQL SUM semantics, computed
    in closed form from the number of NFT and fungible meetings so the flows
    are never fanned out.
    """
    # A single row that isn't an NFT's counts like no row, so nearly all contracts stay out of the join.
    kinds = contract_kinds(contracts).where((F.col("_k_nft") > 0) | (F.col("_k_fung") > 1))
    j = flows.join(kinds, flows["token_address"] == kinds["_ck_address"], "left")
    has_rows = F.col("_ck_address").isNotNull()
    k_nft = F.when(has_rows, F.col("_k_nft")).otherwise(F.lit(0)).cast("double")
    k_f = F.when(has_rows, F.col("_k_fung")).otherwise(F.lit(1)).cast("double")
    meetings = F.when(has_rows, F.col("_k_nft") + F.col("_k_fung")).otherwise(F.lit(1)).cast("long")
    has_out, has_in = F.col("out_n") > 0, F.col("in_n") > 0
    unit_out = F.col("out_n").cast("double") if nft_per_transfer else F.lit(1.0)
    unit_in = F.col("in_n").cast("double") if nft_per_transfer else F.lit(1.0)
    out_f = F.when(has_out & (k_f > 0) & F.col("out_sum").isNotNull(), k_f * F.col("out_sum"))
    out_n = F.when(has_out & (k_nft > 0), k_nft * unit_out)
    in_f = F.when(has_in & (k_f > 0) & F.col("in_sum").isNotNull(), k_f * F.col("in_sum"))
    in_n = F.when(has_in & (k_nft > 0), k_nft * unit_in)
    zero_from_other_side_out = F.when(has_in, F.lit(0.0))
    zero_from_other_side_in = F.when(has_out, F.lit(0.0))
    out_tx = meetings * F.col("out_n")
    in_tx = meetings * F.col("in_n")
    return j.select(
        "token_address",
        "holder_address",
        _nonnull_sum(out_f, out_n, zero_from_other_side_out).alias("out_value"),
        out_tx.alias("out_transactions"),
        _nonnull_sum(in_f, in_n, zero_from_other_side_in).alias("in_value"),
        in_tx.alias("in_transactions"),
        (out_tx + in_tx).alias("total_transactions"),
        _nonnull_sum(in_f, in_n, -out_f, -out_n).alias("balance"),
    )


HOLDER_COLUMNS = [
    "token_address", "token_name", "holder_address", "out_value", "out_transactions", "in_value",
    "in_transactions", "total_transactions", "balance", "token_supply", "holder_balance_perc", "ranking",
]


def token_holders(transfers: DataFrame, contracts: DataFrame, tokens: DataFrame, nft_per_transfer: bool = False) -> DataFrame:
    """Current holders from raw transfers (see ``token_holders_from_flows``)."""
    return token_holders_from_flows(holder_flows(transfers), contracts, tokens, nft_per_transfer)


def token_holders_from_flows(flows: DataFrame, contracts: DataFrame, tokens: DataFrame, nft_per_transfer: bool = False) -> DataFrame:
    """Current holders (balance > 0) with the token's name, supply, share and rank.

    Each token row of the address yields one copy of the holder row. Supply is
    the sum of positive balances over the token's copies; the share divides by
    it (a zero supply counts as 1); the rank orders by balance descending, then
    holder address, then token name, and is computed without a per-token task.
    """
    positive = holder_balances(flows, contracts, nft_per_transfer).where(F.col("balance") > 0)
    names = tokens.select(F.col("address").alias("_tk_address"), F.col("name").alias("token_name"))
    named = positive.join(names, positive["token_address"] == names["_tk_address"], "left").drop("_tk_address")
    ranked = number_within_groups(
        named,
        by=["token_address"],
        order=[F.col("balance").desc_nulls_last(), F.col("holder_address").asc_nulls_first(), F.col("token_name").asc_nulls_first()],
        name="ranking",
        totals={"token_supply": "balance"},
    )
    supply = F.col("token_supply")
    return ranked.withColumn(
        "holder_balance_perc", F.col("balance") / F.when(supply == 0, F.lit(1.0)).otherwise(supply)
    ).select(*HOLDER_COLUMNS)


def holder_concentration(holders: DataFrame) -> DataFrame:
    """Per token: holder rows, positive supply, and the share of it held by the top 1, 10 and 100 ranks.

    One aggregate over the holders table (partial sums before the shuffle),
    using the ranks already computed by ``token_holders``.
    """
    b, r = F.col("balance"), F.col("ranking")
    agg = holders.groupBy("token_address").agg(
        F.count(F.lit(1)).alias("holders"),
        F.max("token_supply").alias("token_supply"),
        *[F.sum(F.when(r <= k, b)).alias(f"_top{k}") for k in (1, 10, 100)],
    )
    supply = F.when(F.col("token_supply") == 0, F.lit(1.0)).otherwise(F.col("token_supply"))
    return agg.select(
        "token_address",
        "holders",
        "token_supply",
        *[(F.col(f"_top{k}") / supply).alias(f"top{k}_share") for k in (1, 10, 100)],
    )


# ---------------------------------------------------------------- dimensions with block time

def enrich_contracts(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Raw contracts with the time and hash of their creation block."""
    return with_block_time(contracts, blocks).select(
        "address", "is_erc20", "is_erc721", "block_number", "block_timestamp", "block_hash"
    )


def enrich_tokens(tokens: DataFrame, blocks: DataFrame) -> DataFrame:
    """Raw tokens with the time and hash of their creation block."""
    return with_block_time(tokens, blocks).select(
        "address", "symbol", "name", "decimals", "total_supply", "block_number", "block_timestamp", "block_hash"
    )


def ranking_list(rankings: DataFrame, list_name: str) -> DataFrame:
    """One external ranking list: (address, ranking), rows kept as stored."""
    return rankings.where(F.col("list_name") == F.lit(list_name)).select("address", "ranking")


SUMMARY_KEYS = [
    "symbol", "address", "name", "block_timestamp", "decimals", "is_erc20", "is_erc721",
    "etherscan_erc20_ranking", "etherscan_erc721_ranking",
]


def token_summary(holders: DataFrame, tokens: DataFrame, contracts: DataFrame, blocks: DataFrame, rankings: DataFrame) -> DataFrame:
    """One row per token with a holder: metadata, flags, ranks and holder measures.

    Holder rows are first reduced to one row per token (distinct holders,
    summed balance and transactions); the dimension rows matching the token
    (tokens, contracts, both ranking lists) then multiply the sums, exactly
    as joining every holder row to every dimension row would, without fanning
    out the holder table.
    """
    per_token = holders.where(F.col("balance") > 0).groupBy("token_address").agg(
        F.countDistinct("holder_address").alias("_holders"),
        F.sum("balance").alias("_value"),
        F.sum("total_transactions").alias("_tx"),
    )
    times = block_times(blocks)
    t = tokens.select(F.col("address").alias("_t_address"), "symbol", "name", "decimals", F.col("block_number").alias("_t_block"))
    t = t.join(times, t["_t_block"] == times["_bt_number"], "left").select(
        "_t_address", "symbol", "name", "decimals", F.col("block_timestamp").alias("_t_time")
    )
    c = contracts.select(F.col("address").alias("_c_address"), "is_erc20", "is_erc721", F.col("block_number").alias("_c_block"))
    c = c.join(times, c["_c_block"] == times["_bt_number"], "left").select(
        "_c_address", "is_erc20", "is_erc721", F.col("block_timestamp").alias("_c_time")
    )
    r20 = ranking_list(rankings, ERC20_TOP_500).select(F.col("address").alias("_r20_address"), F.col("ranking").alias("etherscan_erc20_ranking"))
    r721 = ranking_list(rankings, ERC721_TOP_500).select(F.col("address").alias("_r721_address"), F.col("ranking").alias("etherscan_erc721_ranking"))
    j = (
        per_token.join(t, per_token["token_address"] == t["_t_address"], "left")
        .join(c, per_token["token_address"] == c["_c_address"], "left")
        .join(r20, per_token["token_address"] == r20["_r20_address"], "left")
        .join(r721, per_token["token_address"] == r721["_r721_address"], "left")
    )
    return j.groupBy(
        F.coalesce(F.col("symbol"), F.col("token_address")).alias("symbol"),
        F.col("token_address").alias("address"),
        "name",
        F.coalesce(F.col("_t_time"), F.col("_c_time")).alias("block_timestamp"),
        "decimals",
        "is_erc20",
        "is_erc721",
        "etherscan_erc20_ranking",
        "etherscan_erc721_ranking",
    ).agg(
        F.max("_holders").alias("holders"),
        F.sum("_value").alias("holder_value"),
        F.sum("_tx").alias("total_transactions"),
    )


# ---------------------------------------------------------------- activity and daily series

def token_activity(typed: DataFrame) -> DataFrame:
    """Daily transfers, exact distinct senders and receivers, and summed amount per token."""
    return (
        typed.groupBy("token_address", F.to_date("block_timestamp").alias("transfer_dt"))
        .agg(
            F.count(F.lit(1)).alias("n_transfers"),
            F.countDistinct("from_address").alias("unique_senders"),
            F.countDistinct("to_address").alias("unique_recievers"),
            F.sum("value_double").alias("total_value"),
        )
    )


def tracked_tokens(rankings: DataFrame) -> DataFrame:
    """Both ranking lists as (address, nft): 0 for the ERC-20 list, 1 for the ERC-721 list."""
    return ranking_list(rankings, ERC20_TOP_500).select("address", F.lit(0).alias("nft")).unionByName(
        ranking_list(rankings, ERC721_TOP_500).select("address", F.lit(1).alias("nft"))
    )


def daily_balances(
    typed: DataFrame,
    rankings: DataFrame,
    as_of: _dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """End-of-day balance intervals ``[dt, next_dt)`` per holder of a ranked token.

    Every transfer with a block time meets every tracked-list row of its token
    (a token on both lists counts twice). Per (token, holder, day) the sent
    and received amounts form two ledger rows; the running balance includes
    same-day rows, and the last interval ends at ``as_of``. Each (token, holder)
    window holds at most two rows per day, so no window task grows with the
    number of transfers.
    """
    tracked = tracked_tokens(rankings)
    t = typed.where(F.col("block_timestamp").isNotNull()).join(tracked, typed["token_address"] == tracked["address"], "inner")
    amount = F.when(F.col("nft") == 1, F.lit(1.0)).otherwise(F.col("value_double"))
    legs = t.select(
        "token_address",
        F.to_date("block_timestamp").alias("dt"),
        F.explode(
            F.array(
                F.struct(F.col("from_address").alias("holder"), F.lit(-1.0).alias("sign"), amount.alias("amount")),
                F.struct(F.col("to_address").alias("holder"), F.lit(1.0).alias("sign"), amount.alias("amount")),
            )
        ).alias("leg"),
    )
    ledger = legs.groupBy("token_address", F.col("leg.holder").alias("holder_address"), "dt", F.col("leg.sign").alias("sign")).agg(
        F.sum("leg.amount").alias("amount")
    )
    ledger = ledger.select("token_address", "holder_address", "dt", (F.col("sign") * F.col("amount")).alias("value"))
    w = Window.partitionBy("token_address", "holder_address").orderBy("dt")
    return ledger.select(
        "token_address",
        "holder_address",
        "dt",
        F.sum("value").over(w).alias("rolling_balance"),
        F.coalesce(F.lead("dt").over(w), F.lit(as_of)).alias("next_dt"),
    ).distinct()


def tracked_transfers(transfers: DataFrame, tracked: DataFrame) -> DataFrame:
    """Raw transfers of tokens on either ranking list (a semi-join: rows are not multiplied)."""
    return transfers.join(tracked, transfers["token_address"] == tracked["address"], "left_semi")


def date_spine(spark: SparkSession, end: _dt.date = CALENDAR_END, days: int = CALENDAR_DAYS) -> DataFrame:
    """``days`` consecutive calendar days ending on ``end``, ascending."""
    return spark.range(days).select(F.date_sub(F.lit(end), F.col("id").cast("int")).alias("dt")).orderBy("dt")


def daily_holders(balances: DataFrame, end: _dt.date = CALENDAR_END, days: int = CALENDAR_DAYS) -> DataFrame:
    """Holders and held amount per calendar day and token, from positive balance intervals.

    A holder's intervals never overlap, so counting covering intervals counts
    distinct holders.
    """
    positive = balances.where(F.col("rolling_balance") > 0)
    per_day = covered_day_totals(
        positive,
        keys=["token_address"],
        start="dt",
        end_exclusive="next_dt",
        value="rolling_balance",
        member="holder_address",
        calendar_end=end,
        calendar_days=days,
    )
    return per_day.select("dt", "token_address", F.col("n").alias("n_holders"), F.col("total").alias("total_balance"))


def daily_holders_from_calendar(balances: DataFrame, calendar: DataFrame) -> DataFrame:
    """``daily_holders`` over a materialised calendar of consecutive days (column ``dt``)."""
    bounds = calendar.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds is None or bounds["n"] == 0:
        return daily_holders(balances, CALENDAR_END, 0).limit(0)
    if (bounds["hi"] - bounds["lo"]).days + 1 != bounds["n"]:
        raise ValueError("calendar must hold consecutive distinct days")
    return daily_holders(balances, bounds["hi"], bounds["n"])


# ---------------------------------------------------------------- block tables

def block_details(legacy_blocks: DataFrame) -> DataFrame:
    """Legacy block records renamed for analysis, with gas utilisation in percent."""
    return legacy_blocks.select(
        F.col("hash").alias("block_hash"),
        F.col("parenthash").alias("parent_block_hash"),
        F.col("timestamp").alias("block_ts"),
        F.col("createdat").alias("block_created_ts"),
        F.col("updatedat").alias("block_updated_ts"),
        F.col("number").alias("block_number"),
        "nonce",
        F.col("miner").alias("miner_address"),
        "difficulty",
        F.col("totaldifficulty").alias("total_difficulty"),
        F.col("size").alias("block_size"),
        F.col("gaslimit").alias("gas_limit"),
        F.col("blockgasused").alias("block_gas_used"),
        percent_used(F.col("blockgasused"), F.col("gaslimit")).alias("percentage_gas_used"),
    )


def transaction_details(legacy_transactions: DataFrame) -> DataFrame:
    """Legacy transaction records renamed for analysis."""
    return legacy_transactions.select(
        F.col("hash").alias("transaction_hash"),
        F.col("blockhash").alias("block_hash"),
        F.col("blocknumber").alias("block_number"),
        F.col("createdat").alias("transaction_created_ts"),
        F.col("updatedat").alias("transaction_updated_ts"),
        "from_address",
        "to_address",
        F.col("transactionindex").alias("transaction_index"),
        F.col("gasprice").alias("gas_price"),
        F.col("gasused").alias("gas_used"),
        "gas",
        "nonce",
        F.col("value").alias("transaction_value"),
        F.col("status").alias("transaction_status"),
    )


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    """Per calendar day: loaded blocks, transactions, gas used, mean gas utilisation (percent)
    and distinct miners, counting one block per height (the smallest hash)."""
    one = blocks.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.min(F.struct("hash", "timestamp", "transaction_count", "gas_used", "gas_limit", "miner")).alias("b")
    )
    b = F.col
    return (
        one.groupBy(F.to_date("b.timestamp").alias("dt"))
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.sum("b.transaction_count").alias("transactions"),
            F.sum("b.gas_used").alias("gas_used"),
            F.avg(percent_used(b("b.gas_used"), b("b.gas_limit"))).alias("avg_gas_used_pct"),
            F.countDistinct("b.miner").alias("miners"),
        )
        .orderBy("dt")
    )


def api_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks in the node interface's camelCase shape, with two null placeholders."""
    return blocks.select(
        "number",
        "hash",
        F.col("parent_hash").alias("parentHash"),
        "nonce",
        F.col("sha3_uncles").alias("sha3Uncles"),
        F.col("logs_bloom").alias("logsBloom"),
        F.col("transactions_root").alias("transactionsRoot"),
        F.col("state_root").alias("stateRoot"),
        F.col("receipts_root").alias("receiptsRoot"),
        "miner",
        "difficulty",
        F.col("total_difficulty").alias("totalDifficulty"),
        F.col("extra_data").alias("extraData"),
        "size",
        F.col("gas_limit").alias("gasLimit"),
        F.col("gas_used").alias("gasUsed"),
        "timestamp",
        F.lit(None).cast("string").alias("transactions"),
        F.lit(None).cast("string").alias("uncles"),
    )
