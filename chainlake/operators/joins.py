"""Joins: block-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_times(blocks: DataFrame) -> DataFrame:
    """One row per block number: the time and hash of the block with the smallest hash.

    A reorganised height can carry several blocks; the smallest hash is the
    deterministic choice. Aggregated map-side, so repeated rows cost nothing.
    """
    best = F.min(F.struct(F.col("hash"), F.col("timestamp"))).alias("b")
    return (
        blocks.where(F.col("number").isNotNull())
        .groupBy("number")
        .agg(best)
        .select(
            F.col("number").alias("_bt_number"),
            F.col("b.timestamp").alias("block_timestamp"),
            F.col("b.hash").alias("block_hash"),
        )
    )


def with_block_time(df: DataFrame, blocks: DataFrame, on: str = "block_number") -> DataFrame:
    """Left join ``df`` to the time and hash of its block (null when the block is not loaded).

    The block dimension grows with the chain, so this is left to the planner:
    a shuffle join on the block number, whose skew is bounded by block size.
    """
    times = block_times(blocks)
    return df.join(times, df[on] == times["_bt_number"], "left").drop("_bt_number")
