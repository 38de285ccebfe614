"""Model jobs over a folder of raw tables: each refreshes its staging or model table.

Every job takes ``(spark, tables_dir)``, reads the raw tables it needs from
``<tables_dir>/<name>.parquet``, computes the model, fully refreshes the
table in its layer and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.plans import models as m
from chainlake.sources.tables import materialize, read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def typed_transfers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    transfers, blocks = _tables(spark, tables_dir, "eth_token_transfers", "eth_blocks")
    return materialize(m.typed_transfers(transfers, blocks), "staging", "typed_transfers")


def transfers_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (transfers,) = _tables(spark, tables_dir, "eth_token_transfers")
    return materialize(m.transfers_in(transfers), "staging", "transfers_in")


def transfers_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (transfers,) = _tables(spark, tables_dir, "eth_token_transfers")
    return materialize(m.transfers_out(transfers), "staging", "transfers_out")


def _holders(spark: SparkSession, tables_dir: str, nft_per_transfer: bool) -> DataFrame:
    transfers, contracts, tokens = _tables(spark, tables_dir, "eth_token_transfers", "eth_contracts", "eth_tokens")
    return m.token_holders(transfers, contracts, tokens, nft_per_transfer=nft_per_transfer)


def token_holders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(_holders(spark, tables_dir, False), "models", "token_holders")


def token_holders_nft_per_transfer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(_holders(spark, tables_dir, True), "models", "token_holders_nft_per_transfer")


def holder_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each token's supply is among its top holders."""
    holders = token_holders_job(spark, tables_dir)
    return materialize(m.holder_concentration(holders), "models", "holder_concentration")


def token_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holders = token_holders_job(spark, tables_dir)
    tokens, contracts, blocks, rankings = _tables(spark, tables_dir, "eth_tokens", "eth_contracts", "eth_blocks", "token_rankings")
    out = materialize(m.token_summary(holders, tokens, contracts, blocks, rankings), "models", "token_summary")
    # The flag alone has three values; the address spreads the sort over many tasks.
    return out.orderBy(F.col("is_erc721").desc_nulls_first(), "address")


def token_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    transfers, blocks = _tables(spark, tables_dir, "eth_token_transfers", "eth_blocks")
    out = materialize(m.token_activity(m.typed_transfers(transfers, blocks)), "models", "token_activity")
    return out.orderBy("token_address", "transfer_dt")


def daily_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    transfers, blocks, rankings = _tables(spark, tables_dir, "eth_token_transfers", "eth_blocks", "token_rankings")
    # Only ranked tokens reach the balances, so drop the others before the block-time join.
    tracked = m.tracked_tokens(rankings)
    typed = m.typed_transfers(m.tracked_transfers(transfers, tracked), blocks)
    return materialize(m.daily_balances(typed, rankings), "staging", "daily_balances")


def daily_holders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    balances = daily_balances_job(spark, tables_dir)
    return materialize(m.daily_holders(balances, m.CALENDAR_END, m.CALENDAR_DAYS), "models", "daily_holders")


def block_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (legacy,) = _tables(spark, tables_dir, "legacy_blocks")
    return materialize(m.block_details(legacy), "staging", "block_details")


def api_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (blocks,) = _tables(spark, tables_dir, "eth_blocks")
    return materialize(m.api_blocks(blocks), "models", "api_blocks")


def enrich_contracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    contracts, blocks = _tables(spark, tables_dir, "eth_contracts", "eth_blocks")
    return m.enrich_contracts(contracts, blocks)


def enrich_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens, blocks = _tables(spark, tables_dir, "eth_tokens", "eth_blocks")
    return m.enrich_tokens(tokens, blocks)


def daily_block_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    (blocks,) = _tables(spark, tables_dir, "eth_blocks")
    out = materialize(m.daily_block_stats(blocks), "models", "daily_block_stats")
    return out.orderBy("dt")
