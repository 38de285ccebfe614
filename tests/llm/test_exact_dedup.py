from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from chainlake.llm import exact_dedup, near_dedup
from chainlake.llm.exact_dedup import exact_duplicates
from tests.llm.helpers import ODD_TEXTS, documents


def expected(rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    text = dict(rows)
    groups = defaultdict(list)
    for i, n in norm.items():
        groups[n].append(i)
    out = {}
    for n, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(text[i] or ""), i))
        for i in ids:
            out[i] = (keep, len(ids), i == keep, hashlib.sha256(n.encode()).hexdigest())
    return out


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_matches_grouping_in_python(spark, partitions):
    texts = [*ODD_TEXTS, *(f"copy {i % 4}" + " " * (i % 3) for i in range(200))]
    docs = documents(spark, texts).repartition(partitions)
    got = {r[0]: tuple(r[1:]) for r in exact_duplicates(docs, fan_in=3).collect()}
    assert got == expected(list(enumerate(texts)))


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, []).limit(0)).collect() == []


def test_null_id_loses_ties_and_repeated_rows_count(spark):
    docs = spark.createDataFrame([(None, "t"), (5, "t"), (5, "t")], "doc_id long, text string")
    rows = exact_duplicates(docs).collect()
    assert {r.keep_id for r in rows} == {5} and {r.group_size for r in rows} == {3}
    assert sorted(r.kept for r in rows) == [False, True, True]


@pytest.mark.parametrize("keep_first", [exact_dedup.keep_first, near_dedup.keep_first])
def test_one_row_of_each_group_stays_whatever_its_id(spark, keep_first):
    """Rows loaded twice, without ids, and two texts under one id."""
    rows = [(None, "t u v"), (5, "t u v"), (5, "t u v"), (7, "t u v"), (7, "alone"), (None, "x y"), (None, "x y")]
    left = keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == [(5, "t u v"), (7, "alone"), (None, "x y")]
