"""Session-level settings the jobs rely on.

Jobs never pick machine-local folders themselves: checkpoints go to the folder
the cluster names in ``spark.checkpoint.dir`` and materialised tables to the
lake root (``spark.chainlake.lake.dir``, else a folder under the SQL warehouse).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "spark.chainlake.lake.dir"

# Settings the jobs are planned for. AQE re-plans each stage from measured
# sizes: it coalesces small shuffle partitions, splits skewed join partitions
# and turns joins into broadcasts only when the measured side is small.
# ``spark.sql.shuffle.partitions`` should be about shuffle bytes / 200 MB for
# the largest stage (e.g. 20,000 for 100 TB of transfers with ~4 TB shuffled);
# AQE then coalesces it down for small stages.
SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Sides up to this size are broadcast; it is measured in bytes, at planning and again at run time.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply ``SCALE_SETTINGS`` for settings the session has not set itself."""
    for key, value in SCALE_SETTINGS.items():
        if _conf(spark, key) is None:
            spark.conf.set(key, value)


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def lake_root(spark: SparkSession) -> str:
    """Shared folder that holds materialised layers, stages and exports."""
    root = _conf(spark, LAKE_DIR_CONF)
    if root:
        return root.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/chainlake"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the lake root for one run's files."""
    return f"{lake_root(spark)}/_runs/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it only when unset.

    The cluster's ``spark.checkpoint.dir`` wins; without one (local runs) a
    folder under the lake root is used so that checkpoints stay on shared
    storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or f"{lake_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize_in_checkpoint_dir(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Unlike ``Dataset.checkpoint`` (which computes its input twice unless it
    is cached) this is a single columnar pass. The rows read back are exactly
    those written, which is what positional numbering needs, and a lost
    executor re-reads files instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def materialized_until_used(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` written under the checkpoint folder for the length of a ``with`` block, then deleted."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        fs, folder = hadoop_fs(spark, path)
        fs.delete(folder, True)


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (metadata operations only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p
