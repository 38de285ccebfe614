"""Streaming jobs over the transfers table read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.schemas import RAW_SCHEMAS
from chainlake.session import hadoop_fs, scratch_dir
from chainlake.sources.tables import read_table
from chainlake.streaming.loaders import file_stream, stream_to_table, stream_token_activity

TRANSFERS_FILE = "eth_token_transfers.parquet"


def _transfers_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table's part files, or the table itself where it is a single file."""
    path = f"{tables_dir}/{TRANSFERS_FILE}"
    fs, location = hadoop_fs(spark, path)
    folder, files = (path, "*.parquet") if fs.getFileStatus(location).isDirectory() else (tables_dir, TRANSFERS_FILE)
    return file_stream(spark, folder, "parquet", RAW_SCHEMAS["token_transfers"], files)


def stream_stage_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load transfer files into a Parquet table; a restart from the checkpoint adds nothing."""
    run = scratch_dir(spark, "stream-load")
    sink, checkpoint = f"{run}/sink", f"{run}/checkpoint"
    stream_to_table(_transfers_stream(spark, tables_dir), sink, checkpoint)
    return stream_to_table(_transfers_stream(spark, tables_dir), sink, checkpoint)


def streaming_token_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the daily activity chart from the transfer stream; restarting adds nothing."""
    run = scratch_dir(spark, "stream-activity")
    blocks = read_table(spark, tables_dir, "eth_blocks")
    args = (blocks, f"{run}/state", f"{run}/result", f"{run}/checkpoint")
    stream_token_activity(spark, _transfers_stream(spark, tables_dir), *args)
    out = stream_token_activity(spark, _transfers_stream(spark, tables_dir), *args)
    return out.orderBy("token_address", "transfer_dt")
