"""Licence notices in made-up texts."""

from __future__ import annotations

import re

import pytest

from chainlake.llm.licenses import COUNTED, evaluate, license_notices, notice_summary
from tests.llm.helpers import ODD_TEXTS, documents

LOWER = str.maketrans({i: i + 32 for i in range(65, 91)})


def places(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    n = len(phrase.split())
    return len(words), [i for i in range(len(words)) if words[i : i + n] == phrase.split()]


def test_counted_phrases_equal_a_search_word_by_word(spark):
    texts = [
        *ODD_TEXTS,
        "CC-BY cc by cc  by\nby cc BYE",
        "the GNU Lesser General Public License; all rights\treserved. All rights, reserved",
        "Äll rights reserved all rights reserved",
        "cc by " * 5000,
    ]
    rows = {r.doc_id: r for r in notice_summary(license_notices(documents(spark, texts))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = {label: places(text, phrase)[1] for phrase, label in COUNTED.items()}
        starts = sum(found.values(), [])
        expected = (places(text, "x")[0], len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(k for k, v in found.items() if v)))
        assert tuple(rows[i])[1:6] == expected
        assert set(rows[i].base_labels.split(",")) <= set(rows[i].labels.split(","))
        assert (rows[i].score > 0) == (rows[i].labels != "")


@pytest.mark.parametrize(
    "expression, value, names",
    [
        ("mit", 0.1, ["mit"]),
        ("gpl-2.0-or-later or mit", 0.1, ["gpl-2.0-or-later", "mit"]),
        ("gpl-2.0+ and mit", 0.6, ["gpl-2.0+", "mit"]),
        ("mit or gpl-3.0-only and agpl-3.0-only", 0.1, ["mit", "gpl-3.0-only", "agpl-3.0-only"]),
        ("(mit or gpl-3.0-only) and agpl-3.0-only", 0.7, ["mit", "gpl-3.0-only", "agpl-3.0-only"]),
        ("gpl-2.0-only with classpath-exception-2.0 or agpl-3.0-only", 0.3, ["gpl-2.0-only", "agpl-3.0-only"]),
        ("((mit and mpl-2.0", 0.4, ["mit", "mpl-2.0"]),
        ("mit and then some more text", 0.1, ["mit"]),
        ("(apache-2.0) */ int main", 0.15, ["apache-2.0"]),
        ("mit) or", 0.1, ["mit"]),
        ("mit or ((", 0.1, ["mit"]),
    ],
)
def test_expressions(expression, value, names):
    level, found = evaluate(expression)
    assert (round(level, 9), found) == (value, names)


@pytest.mark.parametrize("text", ["", "see the file", ")", "or mit", "()", "with mit"])
def test_text_that_is_no_expression(text):
    assert evaluate(text) is None


def test_tags_lead_to_expressions(spark):
    texts = [
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main() {}",
        "License-Expression : GPL-3.0-only\nLicense-Expression: see below",
        "The SPDX-License-Identifier tag names a licence.",
    ]
    rows = notice_summary(license_notices(documents(spark, texts))).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in rows] == [("apache-2.0,mit", 0.1), ("gpl-3.0-only", 0.6), ("", 0.0)]


def test_a_longer_notice_says_what_the_shorter_one_in_it_means(spark):
    rows = notice_summary(license_notices(documents(spark, ["GNU Lesser General Public License", "CC BY-NC 4.0"]))).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in rows] == [("gpl,lgpl", 0.45), ("cc-by,cc-by-nc", 0.85)]


def test_empty_table(spark):
    assert license_notices(documents(spark, []).limit(0)).collect() == []
