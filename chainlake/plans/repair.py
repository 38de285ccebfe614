"""Loading incomplete blocks again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.plans import decode as dec
from chainlake.plans.audit import audit_loaded_blocks
from chainlake.plans.ingest import decoded_blocks
from chainlake.schemas import BLOCK_COLUMN, ENTITIES, RAW_SCHEMAS
from chainlake.session import materialize_in_checkpoint_dir, scratch_dir
from chainlake.sources.tables import RawTables, read_table

REPLACED = ("blocks", "transactions", "receipts", "logs", "token_transfers")


def reload_incomplete_blocks(spark: SparkSession, tables: Mapping[str, DataFrame], responses: DataFrame, target: RawTables) -> DataFrame:
    """Write the raw tables to ``target`` with incomplete blocks replaced by what the node says of them.

    A block is replaced in all tables, if the responses hold it with all its transactions and receipts, or else in none. Contracts and
    tokens that these blocks lacked are added. ``target`` is a new folder, so readers change over to all tables at once.
    Returns one row per incomplete block number: ``number``; ``reloaded``; and the rows that each table then holds of it.
    """
    audited = audit_loaded_blocks(*(tables[e] for e in ("blocks", "transactions", "receipts", "contracts", "tokens")))
    incomplete = materialize_in_checkpoint_dir(audited.select("number").distinct(), "incomplete-blocks")
    with decoded_blocks(responses, dec.winning_blocks(responses).join(incomplete, "number", "left_semi")) as made:
        whole = made["blocks"].select("number", "transaction_count")
        for entity in ("transactions", "receipts"):
            rows = made[entity].groupBy(F.col("block_number").alias("number")).agg(F.count("*").alias(entity))
            whole = whole.join(rows, "number", "left").where(F.coalesce(entity, F.lit(0)) == F.col("transaction_count"))
        reloaded = materialize_in_checkpoint_dir(whole.select("number"), "reloaded-blocks")
        target.ensure(spark)
        for entity in ENTITIES:
            number = reloaded.select(F.col("number").alias(BLOCK_COLUMN[entity]))
            new, old = made[entity].join(number, BLOCK_COLUMN[entity], "left_semi"), tables[entity]
            if entity in REPLACED:
                old = old.join(number, BLOCK_COLUMN[entity], "left_anti")
            else:
                new = new.dropDuplicates(["address"]).join(old, "address", "left_anti")
            names = RAW_SCHEMAS[entity].fieldNames()
            target.append(old.select(*names).unionByName(new.select(*names)), entity)
    report = incomplete.join(reloaded.withColumn("reloaded", F.lit(True)), "number", "left").select("number", F.coalesce("reloaded", F.lit(False)).alias("reloaded"))
    for entity in REPLACED:
        rows = target.read(spark, entity).groupBy(F.col(BLOCK_COLUMN[entity]).alias("number")).agg(F.count("*").alias(entity))
        report = report.join(rows, "number", "left")
    return report.select("number", "reloaded", *(F.coalesce(e, F.lit(0).cast("long")).alias(e) for e in REPLACED))


def reload_incomplete_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {e: read_table(spark, tables_dir, f"eth_{e}") for e in ENTITIES}
    return reload_incomplete_blocks(spark, tables, read_table(spark, tables_dir, "rpc_responses"), RawTables(scratch_dir(spark, "repaired")))
