"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from chainlake.llm.spelling import near_words, one_edit_apart, spelling_variants


def is_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cuts = {b[:i] + b[i + 1 :] for i in range(len(b))}
    return a != b and (a in cuts if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1)


def expected_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if is_one_edit(w, x)] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 5 * words[w] else None
    out = {}
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (w, forms[w], root, words[w], len(near[w]), words.get(forms[w]))
    return out


def made_up_counts():
    """Words with slips at any place, chains of ever rarer forms, equal counts, anagrams, repeated letters and other scripts."""
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdeñé", k=rng.randint(5, 9))) for _ in range(60)]
    counts = Counter()
    for stem in stems:
        counts[stem] += rng.choice([5, 40, 900])
        for _ in range(6):
            i = rng.randrange(len(stem))
            counts[rng.choice([stem[:i] + stem[i + 1 :], stem[:i] + "x" + stem[i:], stem[:i] + "é" + stem[i + 1 :], stem[::-1]])] += rng.choice([1, 5, 8])
    chain = "letters"
    for n in (3125, 625, 125, 25, 5):
        counts[chain] += n
        chain += "s"
    counts.update({"a" * 3000: 30, "a" * 2999: 6, "abcdef": 50, "abcdeg": 50, "abcdex": 5, "словарь": 30, "словар": 6, "\U0001f600" * 6: 40, "\U0001f600" * 7: 7})
    return counts


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = made_up_counts()
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int").selectExpr("word", "'x' AS form", "explode(sequence(1, n)) AS n")
    rows = spelling_variants(words).collect()
    assert {r.word: tuple(r) for r in rows} == expected_variants(counts)
    assert len(rows) == len({r.word for r in rows})


def test_small_cells_and_few_sampled_words_find_the_same(spark):
    """Words in cells of three or so, with splits chosen from a few of them, still meet all their near ones."""
    counts = {w: n for w, n in made_up_counts().items() if n >= 5 and len(w) >= 6}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {w: n for w, _, _, _, n, _ in expected_variants(counts).values() if n}
    for sample in (40, 100_000):
        assert {r.word: r.n_near for r in near_words(vocabulary, cell_letters=24, sample=sample).collect()} == expected


def test_order_of_letters_counts():
    pairs = [("abcdef", "abcdxef"), ("abcdef", "xabcdef"), ("abcdef", "abcdefx"), ("abcdef", "abdcefx"), ("aaaaaa", "aaaaaaa")]
    assert one_edit_apart(*map(list, zip(*pairs, strict=True))).tolist() == [True, True, True, False, True]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
