from __future__ import annotations

from collections import defaultdict
from itertools import count

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlake.llm.mixing import apportion, mix_sources
from tests.llm.helpers import ODD_TEXTS, documents, words


def highest_quotients(weights: list[float], seats: int) -> list[int]:
    won = [0] * len(weights)
    for _ in range(seats if sum(weights) else 0):
        i = max(range(len(weights)), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))
        won[i] += 1
    return won


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=9), st.integers(0, 60))
def test_quotas_are_those_of_the_highest_quotients(spark, weights, seats):
    rows = [(f"p{i}", float(w), seats) for i, w in enumerate(weights)]
    df = spark.createDataFrame(rows, "party string, weight double, seats long")
    got = {r.party: r.quota for r in apportion(df, [], "party", "weight", "seats").collect()}
    assert [got[f"p{i}"] for i in range(len(weights))] == highest_quotients(weights, seats)


def targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Shares by weight; what passes a source's cap is shared again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped: set = set()
    for _ in count():
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = [s for s in names if s not in capped]
        level = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if level[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else level[s] for s in names}
        capped |= over


def check(docs, rows, block_words):
    size = {r.doc_id: len(words(r.text)) for r in docs}
    by_source = defaultdict(int)
    for r in docs:
        by_source[r.source] += size[r.doc_id]
    want, taken = targets(by_source), defaultdict(int)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], by_source[r.source])
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r.size and abs(r.copies * r.size - r.taken) <= r.size / 2
        taken[r.source] += r.taken
    for s in by_source:
        assert abs(taken[s] - want[s]) <= 2 * block_words


def test_given_documents_and_reruns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = mix_sources(docs, shard_words=5_000).collect()
    check(docs.collect(), rows, 16)
    again = mix_sources(docs.repartition(5), shard_words=5_000).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, sources=[None, "b", "a", None, "b", "a", "c", "c", "é", None, "z"])
    check(docs.collect(), mix_sources(docs).collect(), 16)
    assert mix_sources(docs.limit(0)).collect() == []
    assert {r.taken for r in mix_sources(documents(spark, [None, ""])).collect()} == {0}
