"""Reading from and writing to application databases over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column,
so no single task pulls the whole table; writes go out in ``batchsize``
batches from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.sources.sync import incremental_rows


def import_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: dict[str, str],
    semi_structured: tuple[str, ...] = (),
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Import the listed columns of ``table`` (see ``listed_columns``)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return listed_columns(reader.load(), columns, semi_structured)


def listed_columns(rows: DataFrame, columns: dict[str, str], semi_structured: tuple[str, ...] = ()) -> DataFrame:
    """The listed columns of an application's table, renamed ``source -> target``.

    Columns named in ``semi_structured`` (target names) hold JSON text and become VARIANT values; text that isn't
    valid JSON becomes null. Numbers beyond 64 bits keep all their digits up to 38, and longer ones are read as doubles.
    """
    parsed = lambda source: F.try_parse_json(F.col(source).cast("string"))
    return rows.select(*((parsed(source) if target in semi_structured else F.col(source)).alias(target) for source, target in columns.items()))


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10_000,
    properties: dict[str, str] | None = None,
    target: DataFrame | None = None,
    incremental_key: str | None = None,
) -> DataFrame:
    """Append ``df`` to a database table in batches; with ``target`` and
    ``incremental_key`` only rows at or past the target's newest key are sent.
    Returns the rows sent."""
    rows = df if target is None or incremental_key is None else incremental_rows(df, target, incremental_key)
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
    return rows
