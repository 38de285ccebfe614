"""Exact duplicates by a tree of merges over sorted runs of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import SPACES, written


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 8) -> DataFrame:
    """Group documents whose texts are the same but for white space, and choose the one that stays.

    Every input partition forms a run of (digest, best document, copies), sorted by digest and
    with its own copies already merged. Rounds then merge ``fan_in`` neighbouring runs at a time,
    keeping per digest the document with the longest original text, then the smallest id, until
    one run is left. A digest held by a third of all rows is down to one row per run before
    anything is exchanged, and each merge is dealt out by digest. SHA-256 stands for the text.

    Null text counts as empty, and all empty texts are equal. A null id loses every tie. Rows that
    repeat an id count as copies. Returns ``id_col, keep_id, group_size, kept, text_sha256``, one
    row per input row; an empty input gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.regexp_replace(text, SPACES, ""), 256)).alias("digest"),
        F.struct((-F.char_length(text)).alias("rank"), F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id")).alias("best"),
        F.spark_partition_id().alias("run"),
    )
    rows = written(rows, "digests")
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = rows.groupBy("run", "digest").agg(F.min("best").alias("best"), F.count("*").alias("copies"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", "digest")
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        )
    groups = merged.where("copies > 1").select("digest", F.col("best.id").alias("keep_id"), "copies")
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their columns unchanged: one row of each group, even if rows repeat an id or have none."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    judged = exact_duplicates(rows.select(place.alias("place"), F.col(text_col).alias("text")), "place", "text")
    dropped = judged.where("not kept").select(F.col("place.row").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
