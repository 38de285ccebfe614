from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainlake.llm.components import components
from chainlake.llm.near_dedup import Trees, keep_first, near_duplicates, tree_nodes
from tests.llm.helpers import ODD_TEXTS, documents, words


def shingles(text):
    w = words((text or "").encode().lower().decode())
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def expected(rows, percent=85):
    """All pairs that share a shingle, compared in full; then the smallest id that each can reach."""
    sets = {i: shingles(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for j, both in Counter(j for x in s for j in holders[x] if j < i).items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def mutated(rng, base, n):
    """Near copies made up for this test: a few words of a base text replaced."""
    for _ in range(n):
        w = list(base)
        for _ in range(rng.randrange(5)):
            w[rng.randrange(len(w))] = f"new{rng.random()}"
        yield " ".join(w)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_given_documents_match_all_pairs(spark, data_root, table_set):
    docs = spark.read.parquet(f"{data_root}/{table_set}/documents.parquet").dropDuplicates(["doc_id"])
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_masses_of_near_copies_in_branching_nodes(spark):
    """Nodes of ten documents at most, so that groups branch and are dealt into parts."""
    rng = random.Random(3)
    bases = [[f"b{b}w{i}" for i in range(150)] for b in range(3)]
    texts = [t for b, n in zip(bases, (150, 40, 5)) for t in mutated(rng, b, n)] + ODD_TEXTS
    rng.shuffle(texts)
    docs = documents(spark, texts)
    assert {tuple(r) for r in near_duplicates(docs, trees=Trees(node_size=40)).collect()} == expected(list(enumerate(texts)))


def test_pairs_among_texts_with_the_same_boilerplate(spark):
    """Made-up texts that are 82 % alike by a common passage; every tenth shares more with the next one."""
    own = lambda i, n: [f"own{i}x{k}" for k in range(n)]
    core = [f"core{k}" for k in range(180)]
    texts = [" ".join(core + own(i - (i % 10 == 1), 12) + own(i + 1000, 8)) for i in range(400)]
    want = expected(list(enumerate(texts)))
    assert sum(not kept for *_, kept in want) == 40
    assert {tuple(r) for r in near_duplicates(documents(spark, texts), trees=Trees(count=3, node_size=8)).collect()} == want


def test_second_path_of_every_branching_brings_pairs_together(spark):
    """Documents 0 and 1 differ in the first shingle of the second and third branching; each node is twice its child."""
    shared = {0: 16, 1: 8, 4: 4, 6: 2}
    rows = [(i, [at if i < shared.get(at, 0) else 1000 + 10 * i + at for at in range(7)], b"") for i in range(16)]
    reps = spark.createDataFrame(rows, "id long, tokens array<long>, signature binary")
    nodes, _ = tree_nodes(reps, Trees(count=1, node_size=3))
    assert [0, 1] in [sorted(r.ids) for r in nodes.groupBy("node").agg(F.collect_list("id").alias("ids")).collect()]


def test_empty_table_and_filter(spark):
    docs = documents(spark, ["a b c d e f", "A b c D e f", None, None, "", "x"]).withColumn("kept", F.lit(1))
    assert near_duplicates(docs.limit(0)).collect() == []
    left = keep_first(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 2, 3, 4, 5}


def test_pipeline_drops_copies_from_80_percent(spark):
    """Made-up texts of 100 shingles; the second shares 90 of them with the first (82 %), the third 86 (75 %)."""
    base = [f"w{i}" for i in range(104)]
    texts = [" ".join(base[:n] + [f"own{n}x{i}" for i in range(104 - n)]) for n in (104, 94, 90)]
    texts[2] = " ".join([f"other{i}" for i in range(14)] + base[:90])
    left = corpus_pipeline.without_near_copies(spark, documents(spark, texts), "")
    assert {r.doc_id for r in left.collect()} == {0, 2}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (120, 99)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(61)} | {(i, 99) for i in range(99, 140)}
