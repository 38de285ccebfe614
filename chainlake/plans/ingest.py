"""Incremental load and gap backfill of the seven raw chain tables.

One run plans chunks of blocks and works through them in groups: it gets the
node's data, decodes the seven entities, lands each as one CSV file per chunk, and appends the
files to the raw tables without duplicating rows already loaded — blocks
last, so the loaded high-water mark only moves once everything else of a
group is in. A stopped run is resumed from the loaded and staged frontier.

All chunks of a group are processed by the same Spark jobs in parallel; the
driver only handles the chunk plan and file metadata.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators.ranges import assign_to_chunks
from chainlake.plans import decode as dec
from chainlake.plans.progress import BACKFILL_CHUNK, DEFAULT_HEAD, INCREMENTAL_CHUNK, backfill_chunks, incremental_chunks
from chainlake.schemas import BLOCK_COLUMN, ENTITIES, RAW_SCHEMAS
from chainlake.session import hadoop_fs, materialize_in_checkpoint_dir, materialized_until_used, scratch_dir
from chainlake.sources.stage import land_chunks, load_files, remove_loaded, staged_files
from chainlake.sources.tables import RawTables

LOADED_BLOCK_COLUMNS = ["number", "hash", "parent_hash", "miner", "gas_limit", "gas_used", "timestamp", "transaction_count"]

T = TypeVar("T")
#: Landed node responses, or a function that gets those for a group of chunks (see ``fetch.fetch_missing_data``).
Responses = DataFrame | Callable[[DataFrame], DataFrame]
#: Chunks that are fetched, staged and loaded together; a run that stops has at most these to do again.
GROUP_CHUNKS = 100


def stage_listing(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Files currently in the landing area (path, modification_time, length); contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv.gz").load(stage_dir)
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length")


def stage_listing_or_empty(spark: SparkSession, stage_dir: str) -> DataFrame:
    """``stage_listing`` of a landing folder that may not exist yet."""
    fs, p = hadoop_fs(spark, stage_dir)
    if not fs.exists(p):
        return spark.createDataFrame([], "path string, modification_time timestamp, length bigint")
    return stage_listing(spark, stage_dir)


@contextmanager
def decoded_blocks(responses: DataFrame, blocks: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """The seven entities of winning block responses (``decode.winning_blocks``), for the length of a ``with`` block.

    The block and receipt responses are parsed once and written to the checkpoint
    folder; every entity is derived from them.
    """
    with materialized_until_used(blocks, "winning-blocks") as blocks:
        transactions = dec.transactions_from_winners(blocks)
        with materialized_until_used(dec.winning_receipts(responses, transactions), "winning-receipts") as found:
            receipts = dec.receipts_from_winners(found)
            logs = dec.logs_from_winners(found)
            contracts = dec.decode_contracts(responses, receipts)
            yield {
                "blocks": dec.blocks_from_winners(blocks),
                "transactions": transactions,
                "receipts": receipts,
                "logs": logs,
                "token_transfers": dec.extract_token_transfers(logs),
                "contracts": contracts,
                "tokens": dec.decode_tokens(responses, contracts),
            }


def blocks_last(job: Callable[[str], T]) -> T:
    """Run ``job`` for all other entities side by side and, once they are done, for blocks; returns what it gives for blocks."""
    others = [entity for entity in ENTITIES if entity != "blocks"]
    with ThreadPoolExecutor(len(others)) as pool:
        list(pool.map(job, others))
    return job("blocks")


def stage_chunks(responses: DataFrame, chunks: DataFrame, stage_dir: str, width: int, mark_empty_chunks: bool) -> None:
    """Land all seven entities of ``chunks``, blocks last.

    With ``mark_empty_chunks`` every entity gets a file for every chunk
    (header-only when the chunk has no rows), so the staged frontier can
    advance past empty chunks. Backfills skip this: their progress is read
    from the blocks table, and most gap chunks have nothing to land.
    """
    blocks = assign_to_chunks(dec.winning_blocks(responses), "number", chunks, width).drop("chunk_start", "chunk_end", "chunk_name")
    with decoded_blocks(responses, blocks) as entities:

        def land(entity: str) -> None:
            with materialized_until_used(entities[entity], entity) as rows:
                land_chunks(rows, stage_dir, entity, width, chunks=chunks, mark_empty=mark_empty_chunks)

        blocks_last(land)


def load_staged(spark: SparkSession, tables: RawTables, stage_dir: str, added: str) -> None:
    """Append all that is staged, blocks last, and only then clear it; block rows appended also go to the folder ``added``.

    A run that stops in between finds its files again and loads them without duplicates.
    """
    files = {entity: staged_files(spark, stage_dir, entity) for entity in ENTITIES}
    if not any(files.values()):
        return
    appended = blocks_last(lambda entity: load_files(spark, files[entity], entity, tables.path(entity)))
    appended.select(*LOADED_BLOCK_COLUMNS).write.mode("append").parquet(added)
    remove_loaded(spark, [f for entity in ENTITIES for f in files[entity]])


def added_blocks(spark: SparkSession, added: str) -> DataFrame:
    """The block rows that a run has appended."""
    none = spark.createDataFrame([], RAW_SCHEMAS["blocks"]).select(*LOADED_BLOCK_COLUMNS)
    fs, folder = hadoop_fs(spark, added)
    return spark.read.schema(none.schema).parquet(added) if fs.exists(folder) else none


def load_chunks(
    spark: SparkSession,
    tables: RawTables,
    responses: Responses,
    chunks: DataFrame,
    stage_dir: str,
    width: int,
    mark_empty_chunks: bool,
    added: str,
    group_chunks: int = GROUP_CHUNKS,
) -> None:
    """Get, stage and load ``chunks`` group by group; a group is complete in every table before the next one starts.

    Responses that have landed already are cheap to go through again, so their chunks form one group.
    """
    starts = [r[0] for r in chunks.select("chunk_start").orderBy("chunk_start").collect()]
    step = group_chunks if callable(responses) else max(len(starts), 1)
    for at in range(0, len(starts), step):
        inside = F.col("chunk_start").between(starts[at], starts[at : at + step][-1])
        group = chunks.where(inside).select("chunk_start", "chunk_end", "chunk_name")
        stage_chunks(responses(group) if callable(responses) else responses, group, stage_dir, width, mark_empty_chunks)
        load_staged(spark, tables, stage_dir, added)


def _first_chunks(chunks: DataFrame, max_chunks: int | None) -> DataFrame:
    if max_chunks is None:
        return chunks
    return chunks.orderBy("chunk_start").limit(max_chunks)


def incremental_load(
    spark: SparkSession,
    tables: RawTables,
    responses: Responses,
    listing: DataFrame,
    stage_dir: str,
    head: int = DEFAULT_HEAD,
    size: int = INCREMENTAL_CHUNK,
    start: int | None = None,
    end: int | None = None,
    max_chunks: int | None = None,
    group_chunks: int = GROUP_CHUNKS,
    mark_empty_chunks: bool = True,
) -> DataFrame:
    """Load every entity for the blocks past the loaded and staged frontier up to ``head``.

    What an earlier run staged but didn't load comes first. Without ``mark_empty_chunks`` only chunks with rows are staged, which
    suits long stretches without any; a run that stops before loading then decodes its last group again.
    """
    blocks = tables.read(spark, "blocks")
    plan = _first_chunks(incremental_chunks(blocks, listing, head, size, start, end), max_chunks)
    plan = materialize_in_checkpoint_dir(plan, "chunk-plan")  # fixed once; every entity uses the same plan
    added = scratch_dir(spark, "added-blocks")
    load_staged(spark, tables, stage_dir, added)
    load_chunks(spark, tables, responses, plan, stage_dir, size, mark_empty_chunks, added, group_chunks)
    return added_blocks(spark, added)


def backfill_gaps(
    spark: SparkSession,
    tables: RawTables,
    responses: Responses,
    stage_dir: str,
    size: int = BACKFILL_CHUNK,
    max_chunks: int | None = None,
    group_chunks: int = GROUP_CHUNKS,
) -> DataFrame:
    """Load every entity for the missing block ranges, in chunks of ``size`` blocks.

    What an earlier run staged but didn't load comes first.
    """
    added = scratch_dir(spark, "added-blocks")
    load_staged(spark, tables, stage_dir, added)
    blocks = tables.read(spark, "blocks")
    plan = _first_chunks(backfill_chunks(blocks, size), max_chunks)
    plan = materialize_in_checkpoint_dir(plan.select("chunk_start", "chunk_end", "chunk_name"), "chunk-plan")
    load_chunks(spark, tables, responses, plan, stage_dir, size, False, added, group_chunks)
    return added_blocks(spark, added)


def load_chain(
    spark: SparkSession,
    tables: RawTables,
    responses: Responses,
    stage_dir: str,
    head: int = DEFAULT_HEAD,
    size: int = INCREMENTAL_CHUNK,
    group_chunks: int = GROUP_CHUNKS,
) -> DataFrame:
    """Bring the raw tables of a chain up to ``head``, from nothing or from where the last run ended.

    Creates absent tables, fills gaps between loaded blocks and then loads new ones in chunks of ``size`` blocks. The stage is the
    chain's own and keeps what a stopped run has left. Returns the rows added: ``table_name, rows_added``.
    """
    tables.ensure(spark)
    before = {e: tables.read(spark, e).count() for e in ENTITIES}
    backfill_gaps(spark, tables, responses, f"{stage_dir}/backfill", group_chunks=group_chunks)
    landing = f"{stage_dir}/incremental"
    listing = stage_listing_or_empty(spark, landing)
    incremental_load(spark, tables, responses, listing, landing, head, size, group_chunks=group_chunks, mark_empty_chunks=False)
    rows = [(f"{tables.chain}_{e}", tables.read(spark, e).count() - before[e]) for e in ENTITIES]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def loaded_ranges(spark: SparkSession, tables: RawTables) -> DataFrame:
    """Rows and block range of each raw table: ``table_name, row_count, first_block, last_block``."""
    block = {e: F.col(BLOCK_COLUMN[e]) for e in ENTITIES}
    return reduce(
        DataFrame.union,
        (
            tables.read(spark, e).agg(F.count("*").alias("row_count"), F.min(block[e]).alias("first_block"), F.max(block[e]).alias("last_block"))
            .select(F.lit(f"{tables.chain}_{e}").alias("table_name"), "row_count", "first_block", "last_block")
            for e in ENTITIES
        ),
    )
