"""Helpers shared by the corpus operators: words, written intermediates and running totals."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.session import ensure_checkpoint_dir, hadoop_fs

#: Words are the runs between these characters: blank, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Array of the words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there."""
    return df.sparkSession.read.parquet(_write(df, purpose))


@contextmanager
def written_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As ``written``, for the length of a ``with`` block: then the files are deleted."""
    spark = df.sparkSession
    path = _write(df, purpose)
    try:
        yield spark.read.parquet(path)
    finally:
        fs, folder = hadoop_fs(spark, path)
        fs.delete(folder, True)


def _write(df: DataFrame, purpose: str) -> str:
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return path


def with_running_total(df: DataFrame, group: list[str], order: list[str], weight: Column, name: str) -> DataFrame:
    """Add ``name``: the total of ``weight`` over the rows of the group up to and including this one.

    ``order`` should end in a unique column. Rows are dealt out by range and each range is summed
    on its own, then shifted by the totals of the ranges before it, so a group of any size is
    spread over many tasks. Rows that tie in ``order`` take places in no fixed sequence.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_weight", weight).repartitionByRange(ranges, *group, *order)
    dealt = written(dealt.withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*group, "_range")
        .agg(F.sum("_weight").alias("_total"))
        .withColumn("_shift", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .drop("_total")
    )
    inside = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = dealt.withColumn("_local", F.sum("_weight").over(inside))
    return (
        local.join(shifts, [*group, "_range"])
        .withColumn(name, F.col("_local") + F.col("_shift"))
        .drop("_weight", "_range", "_local", "_shift")
    )


def map_groups(df: DataFrame, key: str, columns: list[str], each: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """Rows that ``each`` makes of the groups of ``key``; it gets one array per column, in order of the first.

    For many small groups: a task runs through its sorted rows and holds one group and one Arrow
    batch at a time, where ``applyInPandas`` would set up a frame for every group.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[key].to_numpy()
            edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            last = int(edges[-1]) if len(edges) else 0
            rest = rows.iloc[last:]
            yield made(rows, [0, *edges])
        if rest is not None and len(rest):
            yield made(rest, [0, len(rest)])

    def made(rows: pd.DataFrame, edges: list[int]) -> pd.DataFrame:
        arrays = [rows[c].to_numpy() for c in columns]
        return pd.DataFrame([r for s, e in zip(edges, edges[1:]) for r in each(*(a[s:e] for a in arrays))], columns=names)

    dealt = df.select(key, *columns).repartition(key).sortWithinPartitions(key, columns[0])
    return dealt.mapInPandas(run, schema)
