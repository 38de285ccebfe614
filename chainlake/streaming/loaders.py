"""Loading files as they land, each exactly once across restarts.

The file source records every file it has consumed in the checkpoint, and
the Parquet sink commits each micro-batch to its metadata log, so stopping
and restarting (or running again with nothing new) never adds rows twice.
``trigger(availableNow=True)`` processes everything present, in bounded
batches, and then stops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.functions.numeric import safe_double
from chainlake.operators.joins import block_times
from chainlake.sources.stage import CSV_READ_OPTIONS, STAGED_GLOB, staged_columns
from chainlake.schemas import staged_schema
from chainlake.session import hadoop_fs

MAX_FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    folder: str,
    fmt: str,
    schema: T.StructType,
    glob: str,
    options: dict | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Files of ``folder`` matching ``glob`` as a stream, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", glob).option("maxFilesPerTrigger", max_files)
    return reader.options(**(options or {})).load(folder)


def stream_to_table(stream: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Append a stream to a Parquet folder until the available input is processed."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink_path)
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(sink_path)


def staged_stream(spark: SparkSession, stage_dir: str, entity: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Staged CSV chunk files of ``entity`` as a stream of raw-schema rows."""
    raw = file_stream(spark, f"{stage_dir.rstrip('/')}/{entity}", "csv", staged_schema(entity), STAGED_GLOB, CSV_READ_OPTIONS, max_files)
    return raw.select(*staged_columns(entity))


def stream_staged_entity(spark: SparkSession, stage_dir: str, entity: str, sink_path: str, checkpoint: str) -> DataFrame:
    """Load staged CSV chunk files of ``entity`` into a Parquet table, each file once."""
    return stream_to_table(staged_stream(spark, stage_dir, entity), sink_path, checkpoint)


# ---------------------------------------------------------------- daily activity, maintained per batch

def _batch_state(batch: DataFrame, state_dir: str, batch_id: int) -> None:
    """Write one micro-batch's partial aggregates under ``transfer_dt=<day>/batch=<id>``.

    A replayed batch has the same rows and overwrites its own folders, so restarts
    never count a batch twice.
    """
    day = F.to_date("block_timestamp")
    partial = batch.groupBy("token_address", day.alias("transfer_dt")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value_double").alias("s"), F.count("value_double").alias("nv")
    )
    parties = batch.select(
        "token_address",
        day.alias("transfer_dt"),
        F.explode(F.array(
            F.named_struct(F.lit("role"), F.lit("s"), F.lit("address"), F.col("from_address")),
            F.named_struct(F.lit("role"), F.lit("r"), F.lit("address"), F.col("to_address")),
        )).alias("p"),
    ).select("token_address", "transfer_dt", F.col("p.role").alias("role"), F.col("p.address").alias("address"))
    for name, rows in (("counts", partial), ("parties", parties.distinct())):
        (
            rows.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("transfer_dt", "batch")
            .parquet(f"{state_dir}/{name}")
        )


# Read with these schemas, as days without a date or files without a row leave nothing to infer types from.
COUNTS_SCHEMA = "token_address string, n bigint, s double, nv bigint, batch bigint, transfer_dt date"
PARTIES_SCHEMA = "token_address string, role string, address string, batch bigint, transfer_dt date"
ACTIVITY_SCHEMA = (
    "token_address string, transfer_dt date, n_transfers bigint, unique_senders bigint, unique_recievers bigint, total_value double"
)


def activity_from_state(spark: SparkSession, state_dir: str, days: list[dt.date | None]) -> DataFrame:
    """The activity chart of some days from the batches' partial aggregates; only the folders of these days are listed and read."""

    def state(name: str, schema: str) -> DataFrame:
        folders = [f"{state_dir}/{name}/transfer_dt={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days]
        return spark.read.schema(schema).option("basePath", f"{state_dir}/{name}").parquet(*folders)

    counts, parties = state("counts", COUNTS_SCHEMA), state("parties", PARTIES_SCHEMA)
    counts = counts.groupBy("token_address", "transfer_dt").agg(
        F.sum("n").alias("n_transfers"), F.sum("s").alias("_s"), F.sum("nv").alias("_nv")
    )
    parties = parties.groupBy(F.col("token_address").alias("_pt"), F.col("transfer_dt").alias("_pd")).agg(
        F.countDistinct(F.when(F.col("role") == "s", F.col("address"))).alias("unique_senders"),
        F.countDistinct(F.when(F.col("role") == "r", F.col("address"))).alias("unique_recievers"),
    )
    cond = F.col("token_address").eqNullSafe(F.col("_pt")) & F.col("transfer_dt").eqNullSafe(F.col("_pd"))
    j = counts.join(parties, cond, "left")
    return j.select(
        "token_address",
        "transfer_dt",
        F.col("n_transfers").cast("long").alias("n_transfers"),
        F.coalesce(F.col("unique_senders"), F.lit(0)).cast("long").alias("unique_senders"),
        F.coalesce(F.col("unique_recievers"), F.lit(0)).cast("long").alias("unique_recievers"),
        F.when(F.col("_nv") > 0, F.col("_s")).alias("total_value"),
    )


def read_activity(spark: SparkSession, result_path: str) -> DataFrame:
    """The stored chart; empty when no transfer has arrived yet."""
    fs, path = hadoop_fs(spark, result_path)
    if not fs.exists(path):
        return spark.createDataFrame([], ACTIVITY_SCHEMA)
    columns = [part.split()[0] for part in ACTIVITY_SCHEMA.split(", ")]
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(result_path).select(*columns)


def stream_token_activity(
    spark: SparkSession,
    transfers_stream: DataFrame,
    blocks: DataFrame,
    state_dir: str,
    result_path: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the daily token activity chart current as transfer files arrive.

    Each micro-batch gets block times from a stream-static join and writes
    its partial counts and its distinct (token, day, sender/receiver) keys,
    partitioned by day. The result table, also partitioned by day, is then
    rewritten only for the days the batch touched (dynamic partition
    overwrite), recomputed from the state of those days alone. Distinct
    counts stay exact because keys, not their counts, are kept.
    """
    times = block_times(blocks)
    typed = transfers_stream.join(times, transfers_stream["block_number"] == times["_bt_number"], "left").select(
        "token_address", "from_address", "to_address", "block_timestamp", safe_double(F.col("value")).alias("value_double")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _batch_state(batch, state_dir, batch_id)
            days = [r[0] for r in batch.select(F.to_date("block_timestamp")).distinct().collect()]  # calendar days, so few
        finally:
            batch.unpersist()
        if not days:
            return
        (
            activity_from_state(batch.sparkSession, state_dir, days)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("transfer_dt")
            .parquet(result_path)
        )

    query = typed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_activity(spark, result_path)
