from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from chainlake.llm.passages import remove_repeats
from chainlake.llm.suffixes import FMIndex
from tests.llm.helpers import ODD_TEXTS, documents, words


def expected(rows, width=13):
    first, out = {}, set()
    split = {i: words(t) for i, t in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - width + 1):
            first.setdefault(tuple(split[i][k : k + width]), i)
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - width + 1) if first[tuple(w[k : k + width])] < i for j in range(width)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.add((i, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_given_documents(spark, data_root, table_set):
    docs = spark.read.parquet(f"{data_root}/{table_set}/documents.parquet").dropDuplicates(["doc_id"])
    assert {tuple(r) for r in remove_repeats(docs).collect()} == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_shared_passages_and_odd_rows(spark):
    """Made-up texts of few words, with passages of 12 to 40 words in several places, one text twice."""
    rng = random.Random(4)
    vocabulary = ["a", "b", "c", "dé"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 40)]
    texts = []
    for _ in range(60):
        w = [f"u{rng.randrange(99)}" for _ in range(rng.randrange(30))]
        for p in rng.sample(passages, 2):
            w[(k := rng.randrange(len(w) + 1)) : k] = p
        texts.append(" ".join(w))
    texts = [*ODD_TEXTS, *texts, texts[0], "z " * 40, "z " * 20]
    assert {tuple(r) for r in remove_repeats(documents(spark, texts)).collect()} == expected(list(enumerate(texts)))


def test_empty_table(spark):
    assert remove_repeats(documents(spark, []).limit(0)).collect() == []


@pytest.mark.parametrize("shard_words", [100, 1_000_000])
def test_passage_that_most_documents_hold(spark, shard_words):
    """A made-up passage amid words of each document's own; the small shards make its anchors busy."""
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(40))
    own = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(20))
    texts = [f"{own()} {passage if i % 3 else passage[: 60 + i]} {own()}" for i in range(80)]
    got = remove_repeats(documents(spark, texts), shard_words=shard_words).collect()
    assert {tuple(r) for r in got} == expected(list(enumerate(texts)))


def test_repeated_rows_come_out_as_often(spark):
    """A made-up document that is there twice, and one id with two texts, which must not fail."""
    texts = [" ".join(f"w{i}" for i in range(30)), " ".join(f"w{i}" for i in range(5, 50))]
    docs = documents(spark, texts)
    got = sorted(map(tuple, remove_repeats(docs.union(docs)).collect()))
    assert got == sorted([*expected(list(enumerate(texts)))] * 2)
    clashing = docs.union(docs.selectExpr("doc_id", "concat(text, ' x y z') as text", "lang", "source", "n_chars"))
    assert remove_repeats(clashing).count() == 4


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    tokens = np.append(rng.integers(1, 4, 499), 4)
    index = FMIndex(tokens, np.arange(500), 6)
    ends = np.arange(5, 499)
    length, low, high = index.matches(tokens, ends, 6)
    at = lambda e, n: [i for i in range(n - 1, 499) if (tokens[i - n + 1 : i + 1] == tokens[e - n + 1 : e + 1]).all()]
    for e, n, a, b in zip(ends, length, low, high):
        assert n == max(k for k in range(7) if k == 0 or len(at(e, k)) > 1)
        assert sorted(index.labels[a:b] + n - 1) == at(e, n)
    whole = length == 6
    assert index.least(low[whole], high[whole]).tolist() == [at(e, 6)[0] - 5 for e in ends[whole]]
