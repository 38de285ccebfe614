"""Keeping a serving copy of a table current without a transactional table format.

The merged result is written to a new folder and the catalog table is then
pointed at it in one metadata step, so readers see either the old or the new
rows, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def incremental_rows(source: DataFrame, target: DataFrame, incremental_key: str) -> DataFrame:
    """Source rows at or past the target's greatest ``incremental_key`` (all rows when the target is empty)."""
    top = target.agg(F.max(incremental_key)).first()[0]  # a single value
    cond = F.col(incremental_key).isNotNull()
    if top is not None:
        # As text, since a Python datetime would be read in the session's time zone.
        kind = target.schema[incremental_key].dataType
        bound = F.lit(top.isoformat(sep=" ")).cast(kind) if isinstance(kind, TimestampNTZType) else F.lit(top)
        cond = cond & (F.col(incremental_key) >= bound)
    return source.where(cond)


def merge_incremental(source: DataFrame, target: DataFrame, incremental_key: str, delete_key: str) -> DataFrame:
    """Target rows whose ``delete_key`` matches no new row, plus every new row."""
    new = incremental_rows(source, target, incremental_key)
    replaced = new.select(F.col(delete_key).alias("_del")).where(F.col("_del").isNotNull()).distinct()
    kept = target.join(replaced, target[delete_key] == replaced["_del"], "left_anti")
    return kept.unionByName(new)


def sync_incremental(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    base_dir: str,
    incremental_key: str,
    delete_key: str,
) -> DataFrame:
    """Bring catalog table ``table`` up to date from ``source`` and switch it to the merged copy.

    The merged rows go to ``<base_dir>/v-<id>``; then the table's location is
    switched. An absent table is created from every source row.
    """
    new_dir = f"{base_dir.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    if spark.catalog.tableExists(table):
        target = spark.table(table)
    else:
        target = source.limit(0)
    merge_incremental(source, target, incremental_key, delete_key).write.mode("overwrite").parquet(new_dir)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_dir}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{new_dir}'")
    return spark.table(table)
