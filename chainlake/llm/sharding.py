"""Sharding by a k-d tree over document metadata, with shards of near equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import with_running_total, written


def position(value: Column) -> Column:
    """A fixed point from 0 to 1 for a category, so that rows of one category lie together; null has its own."""
    return F.pmod(F.xxhash64(F.coalesce(value.cast("string"), F.lit("\0"))), F.lit(1_000_003)) / 1_000_003


def kd_shards(items: DataFrame, n_shards: int, size_col: str, dimensions: list[str], id_col: str) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    A node that stands for k shards is cut along its widest dimension at the point where the
    bytes before it are half of k's share, and again until every node stands for one shard. All nodes
    of a level are cut together from distributed running totals. ``dimensions`` are scaled alike
    (0 to 1) and not null. Rows with equal values are ordered by ``id_col``, so a single value may
    spread over several shards. A row is never cut: shards are equal up to the rows at their edges.
    """
    nodes = items.withColumn("_first", F.lit(0)).withColumn("_k", F.lit(n_shards))
    widest = n_shards
    while widest > 1:
        spans = F.array(*[F.struct((F.max(d) - F.min(d)).alias("span"), F.lit(-i).alias("i")) for i, d in enumerate(dimensions)])
        chosen = nodes.groupBy("_first").agg((-F.array_max(spans)["i"]).alias("_axis"), F.sum(size_col).alias("_bytes"))
        values = nodes.join(chosen, "_first").withColumn("_value", F.get(F.array(*dimensions), F.col("_axis")))
        values = with_running_total(values, ["_first"], ["_value", id_col], F.col(size_col), "_upto")
        left = F.floor(F.col("_k") / 2)
        goes_left = (F.col("_upto") - F.col(size_col) / 2) * F.col("_k") <= F.col("_bytes") * left
        nodes = values.select(
            *items.columns,
            F.when((F.col("_k") == 1) | goes_left, F.col("_first")).otherwise(F.col("_first") + left).cast("int").alias("_first"),
            F.when(F.col("_k") == 1, 1).when(goes_left, left).otherwise(F.col("_k") - left).cast("int").alias("_k"),
        )
        widest = -(-widest // 2)
    placed = with_running_total(nodes, ["_first"], [id_col], F.lit(1), "_slot")
    return placed.select(*items.columns, F.col("_first").alias("shard"), (F.col("_slot") - 1).cast("long").alias("slot"))


def shard_documents(docs: DataFrame, n_shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in one of ``n_shards`` shards by source, language and length.

    A document's size is the UTF-8 bytes of its text (null: none) plus 16 for its record. Returns
    ``id_col, size, text_crc32, shard, slot``. Only these few columns are moved, never the texts.
    """
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long")
    items = docs.select(
        F.col(id_col),
        size.alias("size"),
        F.crc32(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")).alias("text_crc32"),
        position(F.col("source")).alias("_source"),
        position(F.col("lang")).alias("_lang"),
        (F.log2(size) / 40).alias("_length"),
    )
    placed = kd_shards(written(items, "items"), n_shards, "size", ["_source", "_lang", "_length"], id_col)
    return placed.drop("_source", "_lang", "_length")
