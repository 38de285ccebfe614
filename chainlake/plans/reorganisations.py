"""Blocks that a chain reorganisation has replaced: finding them, and writing the raw tables without them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.schemas import ENTITIES
from chainlake.session import materialize_in_checkpoint_dir, scratch_dir
from chainlake.sources.tables import RawTables, read_table

LOG_KEY = ["transaction_hash", "log_index", "block_number"]


def competing_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks that share their number with another one, and the blocks right after such a number: ``number, hash, parent_hash, competes``.

    The depths of all others don't matter. Past a stretch of competing blocks the chain goes on through a single block,
    and whatever follows it adds the same length to every line that reaches it.
    """
    distinct = blocks.select("number", "hash", "parent_hash").where("hash is not null and number is not null").dropDuplicates(["hash"])
    taken = distinct.groupBy("number").agg(F.count("*").alias("n")).where("n > 1").select("number")
    taken = materialize_in_checkpoint_dir(taken, "shared-heights")
    near = taken.select("number", F.lit(True).alias("competes")).unionByName(taken.select((F.col("number") + 1).alias("number"), F.lit(False).alias("competes")))
    return distinct.join(near.groupBy("number").agg(F.max("competes").alias("competes")), "number")


def reached_heights(blocks: DataFrame) -> tuple[DataFrame, int]:
    """``number, hash, competes, reach``: the greatest number among a block and its descendants; and the rounds it took.

    Every block points at its parent. In each round it tells the block it points at how high it reaches, and then
    points at where that one points, so a line of n blocks takes about log2(n) rounds.
    """
    parents = blocks.select(F.col("hash").alias("parent_hash"), (F.col("number") + 1).alias("number"), F.lit(True).alias("_known"))
    links = blocks.join(parents, ["parent_hash", "number"], "left")
    links = links.select("number", "hash", "competes", F.when(F.col("_known"), F.col("parent_hash")).alias("up"), F.col("number").alias("reach"))
    rounds = 0
    while True:
        links = materialize_in_checkpoint_dir(links, "lines")
        if links.where("up is not null").isEmpty():
            return links.drop("up"), rounds
        told = links.where("up is not null").groupBy(F.col("up").alias("hash")).agg(F.max("reach").alias("_told"))
        jumps = links.select(F.col("hash").alias("up"), F.col("up").alias("_next"))
        links = links.join(told, "hash", "left").join(jumps, "up", "left")
        links = links.select("number", "hash", "competes", F.col("_next").alias("up"), F.greatest("reach", "_told").alias("reach"))
        rounds += 1


def orphaned_blocks(blocks: DataFrame) -> DataFrame:
    """``number, hash`` of blocks whose longest line of loaded descendants is shorter than that of another block of their number.

    Blocks with equally long lines are undecided and not listed. Repeated rows don't matter.
    """
    reached, _ = reached_heights(competing_blocks(blocks))
    best = F.max("reach").over(Window.partitionBy("number"))
    shorter = reached.where("competes").withColumn("_best", best).where(F.col("reach") < F.col("_best"))
    return materialize_in_checkpoint_dir(shorter.select("number", "hash"), "orphaned")


def orphaned_logs(logs: DataFrame, orphaned: DataFrame) -> DataFrame:
    """Distinct keys of the orphaned blocks' logs that no other block has: ``hash`` of the block and the log's key.

    The same transaction often returns in the block that won, with the same place among the logs; its transfers stay.
    """
    keys = logs.join(orphaned.select(F.col("hash").alias("block_hash")), "block_hash").select(F.col("block_hash").alias("hash"), *LOG_KEY).distinct()
    keys = materialize_in_checkpoint_dir(keys, "orphaned-logs")
    elsewhere = logs.join(keys.select(*LOG_KEY).distinct(), LOG_KEY, "left_semi").select(F.col("block_hash").alias("hash"), *LOG_KEY)
    elsewhere = elsewhere.join(orphaned, "hash", "left_anti").select(*LOG_KEY)
    return materialize_in_checkpoint_dir(keys.join(elsewhere, LOG_KEY, "left_anti"), "orphaned-transfers")


def reorganisation_report(orphaned: DataFrame, lost_logs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per orphaned block with the rows that each table holds of it."""
    report = orphaned
    for entity in ("transactions", "receipts", "logs"):
        rows = tables[entity].join(orphaned.select(F.col("hash").alias("block_hash")), "block_hash", "left_semi")
        report = report.join(rows.groupBy(F.col("block_hash").alias("hash")).agg(F.count("*").alias(entity)), "hash", "left")
    transfers = tables["token_transfers"].join(lost_logs, LOG_KEY).groupBy("hash").agg(F.count("*").alias("token_transfers"))
    counts = ["transactions", "receipts", "logs", "token_transfers"]
    report = report.join(transfers, "hash", "left")
    return report.select("number", "hash", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts))


def without_orphans(orphaned: DataFrame, lost_logs: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without the rows of orphaned blocks. Rows without a block hash stay."""
    kept = {e: tables[e].join(orphaned.select(F.col("hash").alias("block_hash")), "block_hash", "left_anti") for e in ("transactions", "receipts", "logs")}
    kept["blocks"] = tables["blocks"].join(orphaned.select("hash"), "hash", "left_anti")
    kept["token_transfers"] = tables["token_transfers"].join(lost_logs.select(*LOG_KEY).distinct(), LOG_KEY, "left_anti")
    return {e: rows.select(*tables[e].columns) for e, rows in kept.items()}


def resolve_reorganisations(spark: SparkSession, tables: Mapping[str, DataFrame], target: RawTables) -> DataFrame:
    """Write the raw tables without orphaned blocks to ``target``, and report what was left out.

    ``target`` is a new folder that holds all seven tables once this returns, so that readers change over to all
    of them at once; the old tables stay as they are. Returns ``number, hash`` of each orphaned block, and how many ``transactions``, ``receipts``, ``logs``
    and ``token_transfers`` it had, repeated rows included.
    """
    orphaned = orphaned_blocks(tables["blocks"])
    lost_logs = orphaned_logs(tables["logs"], orphaned)
    report = materialize_in_checkpoint_dir(reorganisation_report(orphaned, lost_logs, tables), "reorganisations")
    target.ensure(spark)
    kept = {**tables, **without_orphans(orphaned, lost_logs, tables)}
    for entity in ENTITIES:
        target.append(kept[entity], entity)
    return report


def resolve_reorganisations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {e: read_table(spark, tables_dir, f"eth_{e}") for e in ENTITIES}
    return resolve_reorganisations(spark, tables, RawTables(scratch_dir(spark, "resolved")))
