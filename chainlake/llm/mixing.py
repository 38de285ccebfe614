"""Mixing sources to target weights with Sainte-Laguë quotas of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.common import count_words, written


def apportion(parties: DataFrame, group: list[str], name: str, weight: str, seats: str) -> DataFrame:
    """Add ``quota``: the seats of each party of its group by the highest quotients weight / (2k + 1).

    ``seats`` is constant within a group. Only the last few seats have to be ranked: with a
    divisor that gives out fewer seats than there are, and one that gives out more, every party's
    quota lies between the two. Equal quotients go to the first name; weight 0 gets no seat.
    """
    everyone = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    total, n = F.sum(weight).over(everyone), F.count("*").over(everyone)
    share = parties.withColumn("_share", F.when(total > 0, F.col(weight) / total).otherwise(0.0)).withColumn("_n", n)
    sure = F.floor(F.col("_share") * F.greatest(F.col(seats) - F.col("_n"), F.lit(0)))
    most = F.floor(F.col("_share") * (F.col(seats) + F.col("_n")) + 1)
    share = share.withColumn("_sure", F.least(sure, F.col(seats))).withColumn("_most", F.when(F.col("_share") > 0, most).otherwise(0))
    left = F.col(seats) - F.sum("_sure").over(everyone)
    open_seats = share.withColumn("_left", left).where("_most > _sure").select(
        *group, name, "_share", "_left", F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_k")
    )
    best = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    place = F.row_number().over(best.orderBy((F.col("_share") / (2 * F.col("_k") + 1)).desc(), F.col(name).asc_nulls_last(), "_k"))
    won = open_seats.withColumn("_place", place).where("_place <= _left").groupBy(*group, name).agg(F.count("*").alias("_won"))
    a, b = share.alias("a"), won.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*group, name]]
    quota = (F.col("_sure") + F.coalesce("_won", F.lit(0))).cast("long").alias("quota")
    return a.join(b, same, "left").select(*[f"a.{c}" for c in parties.columns], quota)


def source_targets(sources: DataFrame, weights: tuple[float, ...], coverage: float, most_repeats: float) -> DataFrame:
    """Add ``target``: words to take from each source (``source``, ``source_size``).

    Sources in code point order, null last, have the given weights in turn and share ``coverage``
    times all words by weight. No target passes ``most_repeats`` times its source; what is cut off
    goes to the others by weight. All targets are then one level times the weight, or the cap.
    """
    everyone = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    s = sources.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most_repeats)))
    s = s.withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    fills = everyone.orderBy("_full_at", F.col("source").asc_nulls_last())
    earlier = fills.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * coverage - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    level = left / (F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0)))
    s = s.withColumn("_level", level)
    reached = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everyone)["_level"]
    target = F.least(F.col("_cap"), F.coalesce(reached * F.col("_weight"), F.col("_cap")))
    return s.withColumn("target", target).drop("_weight", "_cap", "_full_at", "_level")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    coverage: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 16,
    shard_words: int = 1_000_000,
    seed: int = 17,
) -> DataFrame:
    """Words that a mix takes from every document so that sources come in the wished proportions.

    The mix is cut into blocks of ``block_words`` words. Sainte-Laguë's highest quotients give
    each source a whole number of blocks, and again each shard of the source, where a shard is a
    seeded bucket of about ``shard_words`` words, so that a source of any size is spread over
    many tasks. In a shard the documents lie in a seeded order and the quota is taken from the
    front; past the end it starts again, so a document is repeated only after all others of its
    shard were taken.

    Returns one row per document: ``id_col, size, source_size, target, taken, source, copies``.
    ``taken`` counts repeats and is at most ``most_repeats`` times ``size``; ``copies`` is the
    nearest number of whole documents. Null text has no words and is never taken; a null source is
    a source of its own, last in order. Reruns give the same rows; rows that repeat an id may swap.
    """
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, coverage, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    sources = apportion(sources.withColumn("_blocks", blocks), [], "source", "target", "_blocks").drop("_blocks").withColumnRenamed("quota", "source_blocks")
    sources = written(sources.withColumn("shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))), "sources")

    draw = F.xxhash64(F.lit(seed), F.col("id"))
    dealt = _join(sized, sources, ["source"]).withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.col("shards")))
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    shards = written(apportion(shards, ["source"], "shard", "shard_size", "source_blocks").drop("source_blocks"), "quotas")

    line = Window.partitionBy("source", "shard").orderBy(draw, "id").rowsBetween(Window.unboundedPreceding, -1)
    laid = _join(dealt.withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0))), shards, ["source", "shard"])
    amount = F.least(F.col("quota") * block_words, F.col("shard_size") * most_repeats)
    laid = laid.withColumn("rounds", F.when(F.col("shard_size") > 0, F.floor(amount / F.col("shard_size"))).otherwise(0))
    rest: Column = amount - F.col("rounds") * F.col("shard_size") - F.col("start")
    taken = (F.col("rounds") * F.col("size") + F.greatest(F.least(rest, F.col("size")), F.lit(0))).cast("long")
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return laid.withColumn("taken", taken).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "taken", "source", copies.alias("copies")
    )


def _join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which null keys are equal; ``lookup`` has one row per key."""
    a, b = rows.alias("a"), lookup.alias("b")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    return a.join(b, same).select("a.*", *[f"b.{c}" for c in lookup.columns if c not in keys])


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options: object) -> DataFrame:
    """The documents of the mix: each as many times as it is taken, with its columns unchanged."""
    mixed = mix_sources(docs, id_col, text_col, source_col, **options).where("copies > 0")
    times = mixed.groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies"))
    repeated = docs.join(times, F.col(id_col).eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
