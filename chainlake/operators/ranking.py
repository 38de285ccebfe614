"""Row numbering within groups that stays parallel when one group is huge.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends each group to a
single task, so one token holding a third of all rows would be sorted by one
core. Here the rows are range-partitioned on (g, k) - the sampler splits a hot
group across many partitions - and each row's number is its position in its
partition plus the number of rows of its group in earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.session import materialize_in_checkpoint_dir, materialized_until_used


def number_within_groups(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    name: str,
    totals: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by`` group following ``order``.

    ``totals`` maps output columns to input columns summed over the whole
    group (e.g. a token's supply), computed from the same per-partition
    statistics, so no extra pass over the rows is needed.
    ``order`` must be a total order within a group (ties among fully equal
    rows are harmless).
    """
    totals = totals or {}
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    # The sampler and the sort read the same written rows instead of computing the input twice.
    # Positions must be identical for the statistics and for the final rows, so these are written too.
    with materialized_until_used(df, "rank-input") as src:
        tagged = materialize_in_checkpoint_dir(
            src.repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys)
            .withColumn("_rk_part", F.spark_partition_id())
            .withColumn("_rk_pos", F.monotonically_increasing_id()),
            "ranked",
        )

    aggs = [F.min("_rk_pos").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n")]
    aggs += [F.sum(src).alias(f"_rk_sum_{out}") for out, src in totals.items()]
    stats = tagged.groupBy("_rk_part", *by).agg(*aggs)
    before = Window.partitionBy(*by).orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = stats.select(
        F.col("_rk_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in by],
        "_rk_first",
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_before"),
        *[F.sum(f"_rk_sum_{out}").over(whole).alias(out) for out in totals],
    )
    cond = F.col("_rk_part") == F.col("_o_part")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = tagged.join(offsets, cond, "inner")
    rank = (F.col("_rk_pos") - F.col("_rk_first") + F.lit(1) + F.col("_rk_before")).cast("int")
    return joined.select(*df.columns, *totals.keys(), rank.alias(name))
