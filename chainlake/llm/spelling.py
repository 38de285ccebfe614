"""Spelling variants of words, found by k-d trees over letter counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import written

#: Letters are counted in this many classes, code point modulo the number, and up to this count. Both only make
#: distances smaller, so no near word is missed.
CLASSES, MOST = 48, 4
#: Words in a leaf of the tree within a cell.
LEAF = 32


def letter_counts(words: list[str]) -> np.ndarray:
    """For each word a row of bits: class c holds more than k letters. The bits that differ are the L1 distance."""
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * CLASSES + letters % CLASSES, minlength=len(words) * CLASSES)
    return (counts.reshape(-1, CLASSES, 1) > np.arange(MOST)).reshape(-1, CLASSES * MOST)


class CountTree:
    """A k-d tree over letter counts: each node splits at the count that divides its words most evenly."""

    def __init__(self, counts: np.ndarray, leaf_size: float):
        self.nodes: list[tuple[int, int, int]] = []  # bit, and the nodes of the words without and with it; or -1 and the leaf
        self.members: list[np.ndarray] = []
        self._grow(counts, np.arange(len(counts)), leaf_size)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: float) -> int:
        share = counts[rows].mean(axis=0) if len(rows) > leaf_size else np.zeros(1)
        bit = int(np.argmin(np.abs(share - 0.5)))
        at = len(self.nodes)
        if not 0 < share[bit] < 1:
            self.nodes.append((-1, len(self.members), 0))
            self.members.append(rows)
            return at
        self.nodes.append((bit, 0, 0))
        has = counts[rows, bit]
        self.nodes[at] = (bit, self._grow(counts, rows[~has], leaf_size), self._grow(counts, rows[has], leaf_size))
        return at

    def reached(self, counts: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves whose box lies within ``distance`` of some of the given counts, with the rows of these."""
        stack = [(0, np.arange(len(counts)), np.zeros(len(counts), np.int8))]
        while stack:
            node, rows, gap = stack.pop()
            bit, without, with_bit = self.nodes[node]
            if bit < 0:
                yield without, rows
                continue
            has = counts[rows, bit]
            for child, off in ((without, has), (with_bit, ~has)):
                further = gap + off
                near = further <= distance
                if near.any():
                    stack.append((child, rows[near], further[near]))


def one_edit_apart(shorter: list[str], longer: list[str]) -> np.ndarray:
    """For each pair of different words, of one length or one letter apart, whether a single edit turns one into the other.

    The words of a list have one length. What the two share at the start and at the end must cover all but one letter.
    """
    if not shorter:
        return np.zeros(0, bool)
    a, b = (np.array(w).view("<u4").reshape(len(w), -1) for w in (shorter, longer))
    n = a.shape[1]
    start = np.logical_and.accumulate(a == b[:, :n], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, b.shape[1] - n :])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= b.shape[1] - 1


def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Near words of a cell's queries among its own words: ``word``, ``n_near`` and the most frequent one with its count."""
    own, asked = cell[~cell["is_query"]], cell[cell["is_query"]]
    if own.empty or asked.empty:
        return pd.DataFrame()
    words, queries = own["word"].to_numpy(object), asked["word"].to_numpy(object)
    order = np.argsort(words)  # of equally frequent words, the first one counts
    words, n = words[order], own["n"].to_numpy()[order]
    counts, sought = letter_counts(list(words)), letter_counts(list(queries))
    packed, packed_sought = (np.packbits(c, axis=1).view(np.uint64) for c in (counts, sought))
    tree = CountTree(counts, LEAF)
    sizes, length = asked["word"].str.len().to_numpy(), len(words[0])
    found = []
    for size in np.unique(sizes):
        of_size = np.flatnonzero(sizes == size)
        distance = 2 if size == length else 1
        for leaf, rows in tree.reached(sought[of_size], distance):
            q, p = of_size[rows], tree.members[leaf]
            apart = sum(np.bitwise_count(packed_sought[q, None, i] ^ packed[None, p, i]) for i in range(packed.shape[1]))
            i, j = np.nonzero(apart <= distance)
            i, j = q[i], p[j]
            pairs = (list(queries[i]), list(words[j]))
            near = one_edit_apart(*(pairs if size <= length else pairs[::-1]))
            near &= queries[i] != words[j]
            found.append(np.stack([i[near], j[near]]))
    query, match = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
    if not len(query):
        return pd.DataFrame()
    order = np.lexsort([match, -n[match], query])
    query, match = query[order], match[order]
    asked_once, first, times = np.unique(query, return_index=True, return_counts=True)
    best = match[first]
    return pd.DataFrame({"word": queries[asked_once], "n_near": times, "form_n": n[best], "form": words[best]})


def near_words(vocabulary: DataFrame, cell_letters: int = 40_000, sample: int = 100_000) -> DataFrame:
    """Words of a vocabulary (``word``, distinct, and ``n``) that have near ones: ``word, n_near, form, form_n``.

    Per length, a tree deals the words out to cells of about ``cell_letters`` letters. Each word then goes as a query to the cells of its own
    length and of those next to it whose boxes one edit can reach: an edit changes the letter counts by two at most. Within a
    cell, a finer tree finds the words as close as that, and their letters are compared in order.
    ``sample`` bounds the words from which the splits between cells are chosen; it decides how even the cells are, not what is found.
    """
    total = vocabulary.count()
    share = min(1.0, sample / max(total, 1))
    chosen = pd.Series([r.word for r in vocabulary.select("word").sample(share, 7).collect()], dtype=object)
    forest = {int(n): CountTree(letter_counts(list(w)), share * cell_letters / n) for n, w in chosen.groupby(chosen.str.len())}
    for tree in forest.values():
        tree.members.clear()

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words, n = b["word"].to_numpy(object), b["n"].to_numpy()
            lengths = np.array([len(w) for w in words])
            for size in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == size)
                counts = letter_counts(list(words[same]))
                for target, distance, is_query in ((size, 0, False), (size - 1, 1, True), (size, 2, True), (size + 1, 1, True)):
                    leaves = forest[target].reached(counts, distance) if target in forest else [(0, np.arange(len(same)))]
                    for leaf, rows in leaves:
                        at = same[rows]
                        yield pd.DataFrame({"length": target, "leaf": leaf, "is_query": is_query, "word": words[at], "n": n[at]})

    dealt = vocabulary.select("word", "n").mapInPandas(deal, "length long, leaf long, is_query boolean, word string, n long")
    found = dealt.groupBy("length", "leaf").applyInPandas(search_cell, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a ``form``: the last one that is reached from form to form.

    Each round doubles the steps that a link spans. Forms must not lead in a circle.
    """
    links = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = written(links.join(further, "root", "left"), "forms")
        links = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.where("_next is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Group the words of a corpus, one row per occurrence, by the spelling that most writers use.

    Words of ``min_length`` or more characters that occur ``min_count`` times or more count. Two are near if one character inserted,
    deleted or replaced turns one into the other. A word's form is its most frequent near word (of equals,
    the first in code-point order) if that occurs ``dominance`` times as often. Returns ``word, form`` (or null), ``root`` (the word that following forms leads
    to, or the word itself), ``n`` (occurrences), ``n_near`` (near words) and ``form_n`` (occurrences of the form, or null).

    Null words are left out, repeated rows are occurrences, an empty table gives no rows, and other columns aren't read.
    """
    counted = words.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = written(counted.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    leads = F.col("form_n") >= dominance * F.col("n")
    grouped = written(
        near.select(
            "word", F.when(leads, F.col("form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = follow_forms(grouped.where("form is not null"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
