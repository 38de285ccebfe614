"""Load progress of a chain: what is loaded, what is staged, what to extract next.

These plans decide the block ranges for the incremental load and the
backfill. Each returns a (small) DataFrame and never collects block numbers
to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators.ranges import missing_ranges, split_into_chunks
from chainlake.schemas import ENTITIES
from chainlake.sources.tables import read_table

INCREMENTAL_CHUNK = 10_000
BACKFILL_CHUNK = 500
# Chain head used when none is given: the last block of the covered history.
DEFAULT_HEAD = 12_999_999

_STAGED_FILE = r"^(?:.*/)?([^/]+)/data_blocks_([0-9]+)_([0-9]+)\.csv\.gz$"


def high_water_mark(blocks: DataFrame) -> DataFrame:
    """One row: the greatest loaded block number, or -1 when there is none."""
    return blocks.agg(F.coalesce(F.max("number"), F.lit(-1).cast("long")).alias("last_block"))


def stage_inventory(listing: DataFrame) -> DataFrame:
    """Staged chunk files per entity with the block range from each file name.

    Only ``<entity>/data_blocks_<start>_<end>.csv.gz`` files of the seven
    entities count; temporary or differently named files are ignored.
    """
    path = F.col("path")
    entity = F.regexp_extract(path, _STAGED_FILE, 1)
    return (
        listing.select("path")
        .where(path.rlike(_STAGED_FILE))
        .distinct()
        .select(
            entity.alias("entity"),
            "path",
            F.regexp_extract(path, _STAGED_FILE, 2).try_cast("long").alias("start_block"),
            F.regexp_extract(path, _STAGED_FILE, 3).try_cast("long").alias("end_block"),
        )
        .where(F.col("entity").isin(*ENTITIES))
    )


def staged_frontier(inventory: DataFrame) -> DataFrame:
    """One row: the smallest over the seven entities of each one's highest staged end block
    (-1 for an entity without staged files)."""
    spark = inventory.sparkSession
    floor = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(e).alias("entity"), F.lit(-1).cast("long").alias("end_block")) for e in ENTITIES]))
    )
    per_entity = (
        inventory.select("entity", "end_block")
        .unionByName(floor)
        .groupBy("entity")
        .agg(F.max("end_block").alias("top"))
    )
    return per_entity.agg(F.min("top").alias("staged_frontier"))


def resume_range(
    blocks: DataFrame,
    listing: DataFrame,
    head: int = DEFAULT_HEAD,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """The block range the next incremental load must extract (no row when up to date).

    Start after the larger of the loaded and the staged frontier; a start
    override may only move it later; the range ends at ``head`` unless an end
    override at or after the start is given.
    """
    progress = high_water_mark(blocks).select(F.col("last_block").alias("v")).unionByName(
        staged_frontier(stage_inventory(listing)).select(F.col("staged_frontier").alias("v"))
    )
    s = F.max("v") + F.lit(1)
    if start is not None:
        s = F.greatest(s, F.lit(start).cast("long"))
    row = progress.agg(s.alias("start_block"))
    e = F.lit(head).cast("long")
    if end is not None:
        e = F.when(F.lit(end).cast("long") >= F.col("start_block"), F.lit(end).cast("long")).otherwise(e)
    return row.select("start_block", e.alias("end_block")).where(F.col("start_block") <= F.col("end_block"))


def find_gaps(blocks: DataFrame) -> DataFrame:
    """Inclusive missing ranges between loaded block numbers, newest first."""
    return missing_ranges(blocks, "number").orderBy(F.col("reload_from").desc())


def backfill_chunks(blocks: DataFrame, size: int = BACKFILL_CHUNK) -> DataFrame:
    """The missing ranges cut into named chunks of at most ``size`` blocks."""
    return split_into_chunks(find_gaps(blocks), "reload_from", "reload_to", size).select(
        "reload_from", "reload_to", "chunk_start", "chunk_end", "chunk_name"
    )


def incremental_chunks(
    blocks: DataFrame,
    listing: DataFrame,
    head: int = DEFAULT_HEAD,
    size: int = INCREMENTAL_CHUNK,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """The resume range cut into named chunks of at most ``size`` blocks."""
    return split_into_chunks(resume_range(blocks, listing, head, start, end), "start_block", "end_block", size).select(
        "chunk_start", "chunk_end", "chunk_name"
    )


# ---------------------------------------------------------------- jobs

def high_water_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_water_mark(read_table(spark, tables_dir, "eth_blocks"))


def stage_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_inventory(read_table(spark, tables_dir, "stage_listing"))


def staged_frontier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_frontier(stage_inventory(read_table(spark, tables_dir, "stage_listing")))


def resume_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_range(read_table(spark, tables_dir, "eth_blocks"), read_table(spark, tables_dir, "stage_listing"))


def find_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_gaps(read_table(spark, tables_dir, "eth_blocks"))


def backfill_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_chunks(read_table(spark, tables_dir, "eth_blocks"))


def incremental_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_chunks(read_table(spark, tables_dir, "eth_blocks"), read_table(spark, tables_dir, "stage_listing"))
