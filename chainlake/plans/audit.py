"""Checking that loaded blocks are complete in all raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.sources.tables import read_table

COUNTS = ("transactions_loaded", "receipts_loaded", "contracts_missing", "tokens_missing")


def audit_loaded_blocks(blocks: DataFrame, transactions: DataFrame, receipts: DataFrame, contracts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Loaded blocks that lack transactions, receipts, contracts or tokens, so that they can be loaded again.

    One row per block hash: ``number, hash, transaction_count``; the distinct transactions and receipts loaded for it; and of the contracts that
    its receipts created, those without a contract row, and those flagged as tokens without a token row. A block without a
    transaction count is incomplete too. Repeated rows in any table don't matter, and a null hash belongs to no block.

    Each table is reduced to its distinct keys and then to one count per block, so no join multiplies rows.
    """
    known = contracts.groupBy("address").agg(F.max(F.coalesce("is_erc20", F.lit(False)) | F.coalesce("is_erc721", F.lit(False))).alias("_token"))
    described = tokens.select("address", F.lit(True).alias("_described")).distinct()
    created = receipts.where("contract_address is not null").select("block_hash", F.col("contract_address").alias("address")).distinct()
    created = created.join(known, "address", "left").join(described, "address", "left")
    facts = [
        transactions.where("hash is not null").select("block_hash", "hash").distinct().select("block_hash", F.lit(1).alias(COUNTS[0])),
        receipts.where("transaction_hash is not null").select("block_hash", "transaction_hash").distinct().select("block_hash", F.lit(1).alias(COUNTS[1])),
        created.select(
            "block_hash",
            F.col("_token").isNull().cast("int").alias(COUNTS[2]),
            (F.coalesce("_token", F.lit(False)) & F.col("_described").isNull()).cast("int").alias(COUNTS[3]),
        ),
    ]
    together = facts[0].unionByName(facts[1], allowMissingColumns=True).unionByName(facts[2], allowMissingColumns=True)
    found = together.groupBy(F.col("block_hash").alias("hash")).agg(*(F.sum(c).alias(c) for c in COUNTS))
    loaded = blocks.where("hash is not null").select("number", "hash", "transaction_count").dropDuplicates(["hash"])
    counted = loaded.join(found, "hash", "left").select("number", "hash", "transaction_count", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS))
    complete = (
        (F.col("transactions_loaded") == F.col("transaction_count"))
        & (F.col("receipts_loaded") == F.col("transaction_count"))
        & (F.col("contracts_missing") + F.col("tokens_missing") == 0)
    )
    return counted.where(~F.coalesce(complete, F.lit(False)))


def audit_loaded_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("blocks", "transactions", "receipts", "contracts", "tokens")
    return audit_loaded_blocks(*(read_table(spark, tables_dir, f"eth_{n}") for n in names))
