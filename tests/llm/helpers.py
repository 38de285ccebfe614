"""Rows made up for these tests, and plain-Python versions of shared rules."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None, langs: list[str | None] | None = None) -> DataFrame:
    """One document per text, with ids in order."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT)


#: Made-up texts with odd shapes: null, empty, blank, repeated, of one word, very long, beyond the basic plane.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one",
    "a b c d e f g h",
    "a  b c\nd e f g h",
    "naïve \U0001f600 café  x",
    "same line\nsame line\n\nsame line\nother",
    " ".join(f"w{i % 997}" for i in range(30_000)),
    "x" * 50_000,
]
