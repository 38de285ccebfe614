"""Licence notices in documents: phrases and identifier tags found in one pass, licence expressions evaluated."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are counted wherever they stand, and their labels.
COUNTED = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: How far a licence restricts reuse, from 0 (no conditions) to 1 (no reuse), by the start of its identifier.
RESTRICTION = {
    "cc0": 0.05, "unlicense": 0.05, "0bsd": 0.05, "public-domain": 0.05,
    "mit": 0.1, "isc": 0.1, "bsd": 0.1, "zlib": 0.1, "apache": 0.15, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.45, "cc-by-sa": 0.5,
    "gpl": 0.6, "agpl": 0.7, "licenseref": 0.8,
    "cc-by-nd": 0.85, "cc-by-nc": 0.85, "reserved": 1.0,
}

#: Wording of notices besides the counted phrases. A longer phrase says what a shorter one inside it means.
NOTICES = {
    "cc0": "cc0", "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain", "released into the public domain": "public-domain",
    "mit license": "mit", "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc", "apache license": "apache",
    "mozilla public license": "mpl", "eclipse public license": "epl",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa", "creative commons attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc", "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd", "creative commons attribution noderivatives": "cc-by-nd",
}

#: Tags that a licence expression follows after a colon.
TAGS = ("spdx license identifier", "license expression")

#: Lower-cases A to Z and blanks all ASCII characters but letters and digits, byte by byte.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*|\S")
#: Higher binds tighter.
OPERATORS = {"or": 1, "and": 2, "with": 3}


def restriction(identifier: str) -> float | None:
    """Restriction of the licence family that the identifier belongs to, None for no known one."""
    parts = identifier.rstrip("+").split("-")
    names = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    return next((RESTRICTION[n] for n in names if n in RESTRICTION), None)


def evaluate(expression: str) -> tuple[float, list[str]] | None:
    """Restriction and identifiers of the licence expression that a lower-case text starts with.

    ``or`` lets the user choose the milder side, ``and`` binds to the stricter one, and an exception after
    ``with`` halves its licence's restriction. The expression ends where the text stops being one; brackets left open
    close there. None when it doesn't start with a known licence.
    """
    values: list[float] = []
    pending: list[str] = []
    names: list[str] = []
    wants_value = True

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append(min(left, right) if operator == "or" else max(left, right) if operator == "and" else left / 2)

    for token in TOKEN.findall(expression):
        token = token.rstrip(".")
        if wants_value:
            exception = bool(pending) and pending[-1] == "with"
            if token == "(" and not exception:
                pending.append(token)
                continue
            level = 0.0 if exception and token[:1].isalnum() else restriction(token)
            if level is None:
                break
            values.append(level)
            if not exception:
                names.append(token)
            wants_value = False
        elif token in OPERATORS:
            while pending and OPERATORS.get(pending[-1], 0) >= OPERATORS[token]:
                apply(pending.pop())
            pending.append(token)
            wants_value = True
        elif token == ")" and "(" in pending:
            while (operator := pending.pop()) != "(":
                apply(operator)
        else:
            break
    if not values:
        return None
    if wants_value:  # the text goes on after an operator that belongs to it
        while pending and pending[-1] == "(":
            pending.pop()
        pending.pop()
    for operator in reversed(pending):
        if operator != "(":
            apply(operator)
    return values[0], names


class NoticeScanner:
    """Finds all phrases and tags of a text in one pass of an Aho-Corasick automaton over its words."""

    def __init__(self, counted: Mapping[str, str]):
        self.automaton = ahocorasick.Automaton()
        phrases = [*((p, label, False) for p, label in NOTICES.items()), *((p, None, False) for p in TAGS)]
        for phrase, label, is_counted in [*(x for x in phrases if x[0] not in counted), *((p, label, True) for p, label in counted.items())]:
            words = phrase.encode().translate(FOLD).split()
            self.automaton.add_word(f" {b' '.join(words).decode('latin-1')} ", (len(words), label, is_counted))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int, int, bool]], float]:
        """Number of words; notices as label, first word, length and whether it is counted; restriction of the whole."""
        words = text.translate(FOLD).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        found, tagged = [], []
        at = blanks = 0
        for end, (length, label, counted) in self.automaton.iter(line):
            blanks, at = blanks + line.count(" ", at, end), end
            first = blanks - length
            if label is None:
                tagged.append(first + length - 1)
            else:
                found.append((label, first, length, counted))
        levels = [restriction(label) for label, *_ in _outermost(found)]
        if tagged:
            ends = [m.end() for m in WORD.finditer(text)]
            for last in tagged:
                after = text[ends[last] :].split(b"\n", 1)[0].decode(errors="replace").lower().lstrip()
                value = evaluate(after[1:]) if after.startswith(":") else None
                if value:
                    levels.append(value[0])
                    found += [(name, last + 1, 0, False) for name in value[1]]
        return len(words), found, max((x for x in levels if x is not None), default=0.0)


def _outermost(found: list[tuple[str, int, int, bool]]) -> list[tuple[str, int, int, bool]]:
    """Notices that don't lie within a longer one."""
    out, reach = [], 0
    for notice in sorted(found, key=lambda n: (n[1], -n[2])):
        if notice[1] + notice[2] > reach:
            out.append(notice)
            reach = notice[1] + notice[2]
    return out


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counted: Mapping[str, str] = COUNTED) -> DataFrame:
    """Licence notices of every document.

    Returns ``id_col``, ``n_words``, ``notices`` (array of ``label, first_word, length, counted``; the licences of an
    expression stand at the word after its tag with length 0) and ``score``: how far the document's notices restrict
    its reuse, from 0 for none at all to 1. Words are runs of ASCII letters, digits and all characters beyond ASCII, with A
    to Z in lower case. ``counted`` maps phrases to labels; each place of such a phrase is a notice, overlaps included.

    Null and empty texts have no words and no notices. Rows that repeat an id are scanned one by one,
    an empty table gives no rows, and other columns aren't read.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = NoticeScanner(counted)
        for b in batches:
            rows = [scanner.scan(bytes(t)) for t in b["text"]]
            out = pd.DataFrame(rows, columns=["n_words", "notices", "score"]).assign(id=b["id"].to_numpy())
            out["notices"] = [[dict(zip(("label", "first_word", "length", "counted"), n, strict=True)) for n in x] for x in out["notices"]]
            yield out[["id", "n_words", "notices", "score"]]

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    notice = "struct<label string, first_word long, length int, counted boolean>"
    return chosen.mapInPandas(scan, f"id {kind}, n_words long, notices array<{notice}>, score double").withColumnRenamed("id", id_col)


def notice_summary(notices: DataFrame) -> DataFrame:
    """One flat row per document: places of counted phrases with the first and last, and the labels found, comma-joined."""
    counted = F.filter("notices", lambda n: n["counted"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")
    return notices.select(
        *(c for c in notices.columns if c not in ("notices", "score")),
        F.size(counted).cast("long").alias("n_base"),
        F.array_min(F.transform(counted, lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform(counted, lambda n: n["first_word"])).alias("last_word"),
        labels(counted).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        "score",
    )
