"""Who owns NFTs, and how contracts are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators.joins import with_block_time
from chainlake.plans.models import TRANSFER_COLUMNS
from chainlake.sources.tables import read_table


def nft_contracts(contracts: DataFrame) -> DataFrame:
    """Distinct addresses of contracts flagged as NFTs, as ``token_address``."""
    return contracts.where("is_erc721").select(F.col("address").alias("token_address")).distinct()


def nft_owners(transfers: DataFrame, contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Current owner of every NFT, with its last transfer and how often it changed hands.

    The last transfer has the greatest block number, then log index, then hash and addresses. It is an ordered maximum, so
    each task reduces its own transfers before they are shuffled, however often an NFT moved. Burnt
    NFTs belong to the zero address. Repeated rows count once; transfers without a token id are left out.
    """
    moves = transfers.where("value is not null").join(nft_contracts(contracts), "token_address", "left_semi").select(*TRANSFER_COLUMNS).distinct()
    last = F.max(F.struct("block_number", "log_index", "transaction_hash", "to_address", "from_address")).alias("last")
    owned = moves.groupBy("token_address", F.col("value").alias("token_id")).agg(last, F.count("*").alias("n_transfers"))
    owned = owned.select("token_address", "token_id", F.col("last.to_address").alias("owner_address"), F.col("last.block_number").alias("last_block"), "n_transfers")
    return with_block_time(owned, blocks, "last_block").select(
        "token_address", "token_id", "owner_address", "last_block", F.col("block_timestamp").alias("last_transfer_ts"), "n_transfers"
    )


def contract_usage(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """How each contract method is used: ``contract_address, selector, calls, callers, failed_calls, gas_used``.

    A call is a transaction to a contract whose input begins with a method selector. Calls and callers are made distinct
    first and counted afterwards, so the calls of one busy contract stay spread over many tasks. Gas is null
    for a method none of whose calls has a receipt with gas. Repeated rows count once.
    """
    method = ["contract_address", "selector"]
    calls = transactions.where(F.col("to_address").isNotNull() & F.col("input").rlike("^0x[0-9a-fA-F]{8}")).select(
        F.col("to_address").alias("contract_address"), F.lower(F.substring("input", 1, 10)).alias("selector"), "hash", "from_address"
    )
    results = receipts.groupBy(F.col("transaction_hash").alias("hash")).agg(F.max("gas_used").alias("gas_used"), F.max((F.col("status") == 0).cast("int")).alias("failed_calls"))
    by_hash = calls.select(*method, "hash").distinct().join(results, "hash", "left").select(*method, F.lit(1).alias("calls"), "failed_calls", "gas_used")
    by_caller = calls.select(*method, "from_address").distinct().select(*method, F.col("from_address").isNotNull().cast("int").alias("callers"))
    return (
        by_hash.unionByName(by_caller, allowMissingColumns=True)
        .groupBy(*method)
        .agg(*(F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in ("calls", "callers", "failed_calls")), F.sum("gas_used").alias("gas_used"))
    )


def nft_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nft_owners(*(read_table(spark, tables_dir, f"eth_{n}") for n in ("token_transfers", "contracts", "blocks")))


def contract_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_usage(read_table(spark, tables_dir, "eth_transactions"), read_table(spark, tables_dir, "eth_receipts"))
