from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainlake.llm.quality import js_distance, keep_sound, quality_report
from tests.llm.helpers import ODD_TEXTS, documents, words


def base(text: str | None) -> tuple:
    w, t = words(text), text or ""
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in t.split("\n") if words(x)]
    counts = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(covered))
    return (*counts, len(w) < 50 or 100 * len(covered) > 50 * len(w))


def assert_base(docs, rows):
    got = {r.doc_id: tuple(r)[1:7] for r in rows}
    assert got == {r.doc_id: base(r.text) for r in docs}
    assert not any(r.kept and r.base_failed for r in rows)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_base_counts_of_given_documents(spark, data_root, table_set):
    docs = spark.read.parquet(f"{data_root}/{table_set}/documents.parquet").dropDuplicates(["doc_id"])
    assert_base(docs.collect(), quality_report(docs).collect())


def test_odd_rows_and_empty_table(spark):
    texts = [*ODD_TEXTS, "a b a b a b a", "x y z x y z", "p q r s p q r", " ".join(["again"] * 500)]
    docs = documents(spark, texts, langs=[None, "en", "xx"] * 5)
    assert_base(docs.collect(), quality_report(docs).collect())
    assert quality_report(docs.limit(0)).collect() == []


def test_distance_of_histograms(spark):
    p, q = [0.5, 0.5, 0.0], [0.25, 0.25, 0.5]
    row = spark.range(1).select(
        js_distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q))).alias("d"),
        js_distance(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))).alias("apart"),
        js_distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, p))).alias("same"),
    ).first()
    mid = [(a + b) / 2 for a, b in zip(p, q)]
    kl = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, mid) if a)
    assert row.d == pytest.approx(math.sqrt((kl(p) + kl(q)) / 2))
    assert (row.apart, row.same) == (1.0, 0.0)


def test_rejects_low_quality_and_keeps_the_rest(spark, data_root):
    """Held-out labels: nearly all good documents of enough length stay, nearly all bad ones go."""
    d = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{d}/labels.parquet")
    rows = quality_report(spark.read.parquet(f"{d}/documents.parquet")).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.99
    assert sum(bad) / max(1, len(bad)) < 0.2


def test_filter_keeps_columns_and_agrees_with_the_report(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("kept", F.lit("mine")).withColumn("n_words", F.lit(1))
    left = keep_sound(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in quality_report(docs).where("kept").collect()}


def test_texts_that_are_not_in_their_language_go(spark, data_root):
    """Texts made up for this test, with ordinary capitals and marks, labelled as English among the given documents."""
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(2, 8)))
    text = lambda make: " ".join(" ".join(make() for _ in range(9)).capitalize() + "," * (i % 2) + "." for i in range(30))
    german = "der die und den von zu das mit sich auf ist im nicht ein eine auch es haus baum wasser straße fenster himmel garten abend morgen kinder".split()
    english = "the of and to a is that it for was on with house tree water street window sky garden evening morning children going home late".split()
    strange = [text(lambda: word("bcdfghklmnprstvwz")), text(lambda: word("абвгдежзиклмнопрст")), text(lambda: word("■★◆●")), text(lambda: rng.choice(german))]
    extra = [(-1 - i, t, "en", "s", len(t)) for i, t in enumerate([text(lambda: rng.choice(english)), *strange])]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = quality_report(docs.unionByName(spark.createDataFrame(extra, docs.schema))).where("doc_id < 0").orderBy(F.desc("doc_id")).collect()
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [True, False, False, False, False]
