from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from chainlake.llm.sharding import shard_documents
from tests.llm.helpers import ODD_TEXTS, documents


def check(docs, rows, n):
    texts = {r.doc_id: (r.text or "").encode() for r in docs}
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(n))
    return [sizes[i] for i in range(n)]


def test_shards_of_given_documents_are_even(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    rows = docs.collect()
    sizes = check(rows, shard_documents(docs).collect(), 40)
    longest = max(len((r.text or "").encode()) for r in rows)
    assert max(sizes) - min(sizes) <= 2 * longest


def test_metadata_stays_together(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 10).alias("text"), F.lit("en").alias("lang"), F.concat(F.lit("s"), F.col("id") % 4).alias("source")
    )
    rows = shard_documents(docs, 4).join(docs, "doc_id").groupBy("shard").agg(F.countDistinct("source").alias("n"), F.count("*").alias("rows")).collect()
    assert all(r.n == 1 and r.rows == 1000 for r in rows)


def test_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, *["t"] * 100], sources=[None, "a"] * 55 + [None], langs=[None] * 111)
    check(docs.collect(), shard_documents(docs, 7).collect(), 7)
    assert shard_documents(docs.limit(0)).collect() == []
