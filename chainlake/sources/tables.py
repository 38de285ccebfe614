"""Reading the raw chain tables and writing materialised layers."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.schemas import BLOCK_COLUMN, ENTITIES, RAW_SCHEMAS
from chainlake.session import hadoop_fs, lake_root

# The four layers a deployment keeps: raw extracts, staging, models, dashboard views.
LAYERS = ("logs", "staging", "models", "viz")

#: Raw tables are partitioned by ranges of this many blocks, so that a load reads only the ranges it adds to.
BUCKET_BLOCKS = 10_000
BUCKET = "block_bucket"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps the scan columnar, so filters and projections written
    downstream reach the reader as pushed filters and a pruned read schema.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").drop(BUCKET)


def buckets_of(ranges: Iterable[tuple[int, int]]) -> list[int]:
    """The block ranges of the partitions that inclusive ranges of blocks touch."""
    return sorted({b for first, last in ranges for b in range(first // BUCKET_BLOCKS, last // BUCKET_BLOCKS + 1)})


def read_raw(spark: SparkSession, path: str, entity: str, buckets: list[int] | None = None) -> DataFrame:
    """Rows of a raw table, from the given partitions only if there are any given.

    A table that was written without partitions is read whole.
    """
    rows = spark.read.schema(T.StructType([*RAW_SCHEMAS[entity].fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)
    if buckets is not None:
        rows = rows.where(F.col(BUCKET).isNull() | F.col(BUCKET).isin(buckets))
    return rows.drop(BUCKET)


def append_raw(rows: DataFrame, path: str, entity: str) -> None:
    """Append to a raw table, which is created partitioned by block range; one written without partitions goes on so.

    Rebalancing gives each range few files and still splits a range that is too large for one task.
    """
    rows = rows.select(*RAW_SCHEMAS[entity].fieldNames())
    fs, folder = hadoop_fs(rows.sparkSession, path)
    if fs.exists(folder) and any(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(folder)):
        rows.write.mode("append").parquet(path)
        return
    bucket = F.floor(F.col(BLOCK_COLUMN[entity]) / BUCKET_BLOCKS).cast("int")
    rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """Writable raw tables of one chain: ``<root>/<chain>_<entity>.parquet`` folders, partitioned by block range."""

    root: str
    chain: str = "eth"

    def path(self, entity: str) -> str:
        return f"{self.root.rstrip('/')}/{self.chain}_{entity}.parquet"

    def ensure(self, spark: SparkSession) -> None:
        """Create each absent table with one empty partition; existing tables are untouched."""
        for entity in ENTITIES:
            fs, folder = hadoop_fs(spark, self.path(entity))
            if not fs.exists(folder):
                spark.createDataFrame([], RAW_SCHEMAS[entity]).write.parquet(f"{self.path(entity)}/{BUCKET}=0")

    def read(self, spark: SparkSession, entity: str) -> DataFrame:
        return read_raw(spark, self.path(entity), entity)

    def append(self, rows: DataFrame, entity: str) -> None:
        append_raw(rows, self.path(entity), entity)


def layer_path(spark: SparkSession, layer: str, name: str) -> str:
    return f"{lake_root(spark)}/{layer}/{name}"


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def materialize(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Fully refresh table ``layer.name`` with the rows of ``df``.

    The rows are written as Parquet to a new version folder under the
    table's folder and the catalog entry is then pointed at it, so readers
    of an earlier refresh keep a consistent snapshot and a failed refresh
    leaves the previous version in place. Returns the rows as stored, which
    also cuts the lineage for later consumers. Superseded versions are left
    for the deployment's retention job.
    """
    spark = df.sparkSession
    path = f"{layer_path(spark, layer, name)}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    ensure_layer(spark, layer)
    table = f"{layer}.{name}"
    if spark.catalog.tableExists(table) and spark.table(table).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")  # views on the table never see it missing
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def create_raw_tables(spark: SparkSession, chain: str, layer: str = "logs") -> DataFrame:
    """Create the seven raw tables of ``chain`` in ``layer`` when absent; existing ones are untouched.

    Tables are Parquet folders under the lake root with every column
    nullable and no keys. Returns one row per column: table_name, position,
    column_name, data_type, nullable.
    """
    ensure_layer(spark, layer)
    rows = []
    for entity in sorted(ENTITIES, key=lambda e: list(RAW_SCHEMAS).index(e)):
        name = f"{chain}_{entity}"
        schema = RAW_SCHEMAS[entity]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        path = layer_path(spark, layer, name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({cols}) USING parquet LOCATION '{path}'")
        for pos, f in enumerate(spark.table(f"{layer}.{name}").schema.fields, start=1):
            rows.append((name, pos, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, nullable boolean")
