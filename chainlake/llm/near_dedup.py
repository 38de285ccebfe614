"""Near duplicates by a chosen-path join: trees that branch documents by minwise shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import map_groups, written
from chainlake.llm.components import components
from chainlake.llm.shingles import hash_words, windows, words_of


@dataclass(frozen=True)
class Trees:
    """Shape of the search. With these values a pair at the threshold shares no node about once in a million times.

    ``count`` independent trees; a node of more than ``node_size`` documents branches again, at
    most ``depth`` times, and each document then follows ``paths`` of its minwise shingles: with one
    path, every level would lose pairs.
    ``signature`` minwise values estimate how alike two documents of a node are; pairs that share
    fewer than ``least_alike`` of them aren't compared in full.
    """

    count: int = 8
    depth: int = 3
    paths: int = 2
    node_size: int = 256
    signature: int = 128
    least_alike: float = 0.70

    @property
    def tokens(self) -> int:
        return 1 + self.depth * self.paths


def shingle_set(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; a shorter text is one shingle."""
    if 0 < len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    return np.unique(windows(hash_words(words), width))


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int, trees: Trees) -> DataFrame:
    """Per document: ``id``, ``content`` (digest of its words, null without any), ``n_shingles``, ``tokens``, ``signature``."""
    seeds = np.random.default_rng(11).integers(1, 2**63, trees.signature, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n_tokens = trees.count * trees.tokens

    def minwise(shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(seeds), 2**64 - 1, np.uint64)
        for at in range(0, len(shingles), 1024):
            low = np.minimum(low, (shingles[at : at + 1024, None] * seeds).min(axis=0))
        return low

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b["text"]:
                words = words_of(_lower(text))
                if not words:
                    rows.append((None, 0, None, None))
                    continue
                shingles = shingle_set(words, width)
                low = minwise(shingles)
                content = xxhash.xxh3_128_digest(b" ".join(words))
                rows.append((content, len(shingles), low[:n_tokens].view(np.int64), (low >> np.uint64(40)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["content", "n_shingles", "tokens", "signature"]).assign(id=b["id"].to_numpy())[
                ["id", "content", "n_shingles", "tokens", "signature"]
            ]

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInPandas(sketch, "id long, content binary, n_shingles long, tokens array<long>, signature binary")


def _lower(text: str | None) -> str | None:
    """A to Z in lower case; all other letters stay."""
    return text.encode().lower().decode() if text else text


def tree_nodes(reps: DataFrame, trees: Trees) -> tuple[DataFrame, DataFrame]:
    """Small nodes that hold two or more documents, as ``node, id``, and the documents of large ones, as ``id, first``.

    Every tree first deals the documents out by one minwise shingle. Small nodes are final; the documents of a large
    one go on to a child for each of their next shingles. A large node stays whole after the last level, or
    once it has kept most of its parent, as further shingles wouldn't divide it either. ``first`` is its smallest id.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees.count - 1)))
    token = lambda i: F.get("tokens", F.col("tree") * trees.tokens + i)
    live = reps.select("id", "tokens", tree.alias("tree"), F.lit(None).cast("long").alias("parent_size"))
    live = live.withColumn("node", F.xxhash64("tree", token(F.lit(0))))
    small, whole = [], []
    for level in range(trees.depth + 1):
        live = written(live, "nodes")
        sizes = live.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
        sized = live.join(sizes, "node")
        small.append(sized.where(F.col("size") <= trees.node_size).select("node", "id"))
        large = sized.where(F.col("size") > trees.node_size)
        undivided = F.lit(level == trees.depth) | F.coalesce(4 * F.col("size") > 3 * F.col("parent_size"), F.lit(False))
        whole.append(large.where(undivided).select("id", "first"))
        if level < trees.depth:
            steps = F.explode(F.sequence(F.lit(1 + level * trees.paths), F.lit((level + 1) * trees.paths)))
            large = large.where(~undivided).select("id", "tokens", "tree", "node", F.col("size").alias("parent_size"), steps.alias("step"))
            live = large.select("id", "tokens", "tree", "parent_size", F.xxhash64("node", "step", token(F.col("step"))).alias("node"))
    return reduce(DataFrame.union, small), reduce(DataFrame.union, whole)


def dealt_masses(masses: DataFrame, trees: Trees) -> DataFrame:
    """Each mass dealt into random parts of a node's size, once per tree: ``node, id``. This links most of its near copies."""
    parts = masses.groupBy("mass").agg(F.ceil(F.count("*") / trees.node_size).alias("parts"))
    deal = F.explode(F.sequence(F.lit(0), F.lit(trees.count - 1))).alias("deal")
    dealt = masses.join(parts, "mass").select("mass", "id", "parts", deal)
    return dealt.select(F.xxhash64("mass", "deal", F.pmod(F.xxhash64("deal", "id"), "parts")).alias("node"), "id")


def unlinked_blocks(masses: DataFrame, groups: DataFrame, trees: Trees) -> DataFrame:
    """Blocks in which any two documents of a mass meet that aren't linked yet: ``node, id, label``.

    ``groups`` has what is linked so far. The largest group of a mass needs no comparison within itself. All other documents are
    loose: their parts meet each other and the parts of the largest group, two parts to a block. The blocks
    grow with the number of loose documents times the size of the mass.
    """
    labelled = masses.join(groups, "id", "left").select("mass", "id", F.coalesce("component", "id").alias("label"))
    labelled = written(labelled, "labels")
    sizes = labelled.groupBy("mass", "label").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("mass").agg(F.max(F.struct("n", "label")).alias("largest"), F.sum("n").alias("n"))
    n_loose = F.col("n") - F.col("largest.n")
    parts = lambda n: F.ceil(n / (2 * trees.node_size))
    sizes = sizes.where(n_loose > 0).select("mass", F.col("largest.label").alias("main"), parts(n_loose).alias("loose"), parts(F.col("largest.n")).alias("rest"))
    is_loose = F.col("label") != F.col("main")
    part = F.when(is_loose, F.pmod(F.xxhash64("id"), "loose")).otherwise(F.col("loose") + F.pmod(F.xxhash64("id"), "rest"))
    others = F.sequence(F.lit(0).cast("long"), F.col("loose") - 1 + F.when(is_loose, F.col("rest")).otherwise(0))
    met = labelled.join(sizes, "mass").select("mass", "id", "label", part.alias("part"), F.explode(others).alias("other"))
    return met.select(F.xxhash64("mass", F.least("part", "other"), F.greatest("part", "other")).alias("node"), "id", "label")


def alike(signatures: np.ndarray) -> np.ndarray:
    """Number of equal signature values for all pairs of a node."""
    if len(signatures) <= 32:
        return (signatures[:, None] == signatures).sum(axis=2)
    same = np.zeros((len(signatures), len(signatures)), np.int16)
    for column in signatures.T:
        same += column[:, None] == column
    return same


def connected(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach."""
    first, before = np.arange(len(links)), None
    while before is None or (first != before).any():
        before = first
        first = np.minimum(first, np.where(links, first, len(links)).min(axis=1))
    return first


def likely_groups(trees: Trees) -> Callable[..., list[tuple]]:
    """Groups of a node's documents that hang together by signatures alone; most nodes have none.

    With ``labels``, only documents of different labels are compared.
    """
    least = int(trees.least_alike * trees.signature)

    def groups(ids: np.ndarray, signatures: np.ndarray, labels: np.ndarray | None = None) -> list[tuple]:
        new = np.concatenate([[True], ids[1:] != ids[:-1]])
        ids = ids[new]
        likely = alike(np.frombuffer(b"".join(signatures[new]), np.uint8).reshape(len(ids), -1)) >= least
        np.fill_diagonal(likely, False)
        if labels is not None:
            likely &= labels[new][:, None] != labels[new]
        if not likely.any():
            return []
        first = connected(likely)
        return [(ids[first == f],) for f in np.unique(first[likely.any(axis=1)])]

    return groups


def confirmed_links(width: int, percent: int) -> Callable[..., list[tuple]]:
    """Compares all documents of a group on their full shingle sets; links each with the first one that it can reach."""

    def links(ids: np.ndarray, texts: np.ndarray) -> list[tuple]:
        sets = [shingle_set(words_of(_lower(t)), width) for t in texts]
        sizes = np.array([len(s) for s in sets])
        both = common_shingles(sets, sizes)
        first = connected(100 * both >= percent * (sizes[:, None] + sizes - both))
        return [(int(ids[f]), int(i)) for f, i in zip(first, ids, strict=True) if ids[f] != i]

    return links


def common_shingles(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Size of the intersection of every pair of sets, from products of their incidence matrix taken in strips."""
    if len(sets) == 2:
        n = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], n], [n, sizes[1]]])
    values, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(holders > 1) - 1
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = holders[column] > 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        strip = np.zeros((len(sets), 8192), np.float32)
        strip[row[a:b], column[a:b] - start] = 1
        both += (strip @ strip.T).astype(np.int64)
    np.fill_diagonal(both, sizes)
    return both


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 85, trees: Trees | None = None
) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles overlap by at least ``percent`` of their union.

    Words are compared with A to Z in lower case. Documents of the same words are one class, which its smallest id stands for
    from then on. The trees bring likely pairs of classes together in small nodes. There all
    pairs are compared by signature, groups that several trees found are kept once, and all
    pairs of a group are confirmed on the full sets. Links join into components.

    Large nodes that don't divide, such as those of texts with the same long boilerplate, join into masses. Random
    parts of a mass link most of its near copies; then all pairs that are still apart are compared too.

    Returns ``id_col, n_shingles, component_id, kept``, one row per input row. A text without words
    is linked with nothing. Rows that repeat an id count as one document; ids must be integers.
    """
    trees = trees or Trees()
    rows = written(sketches(docs, id_col, text_col, width, trees), "sketches")
    firsts = rows.where("content is not null and id is not null").groupBy("content").agg(F.min(F.struct("id", "tokens", "signature")).alias("r"))
    firsts = written(firsts.select("content", "r.*"), "classes")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def links(nodes: DataFrame, *labels: str) -> DataFrame:
        signed = nodes.join(firsts.select("id", "signature"), "id")
        likely = written(map_groups(signed, "node", ["id", "signature", *labels], likely_groups(trees), "ids array<long>").distinct(), "likely")
        members = likely.select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id"))
        chosen = written(texts.join(members.select("id").distinct(), "id"), "texts")
        return map_groups(members.join(chosen, "id"), "group", ["id", "text"], confirmed_links(width, percent), "a long, b long")

    nodes, large = tree_nodes(firsts, trees)
    masses = written(components(large.toDF("a", "b")).select("id", F.col("component").alias("mass")), "masses")
    groups = components(links(nodes.union(dealt_masses(masses, trees))))
    blocks = written(unlinked_blocks(masses, groups, trees), "blocks")
    if not blocks.isEmpty():
        groups = components(groups.toDF("a", "b").union(links(blocks, "label")))
    named = firsts.select("content", "id").join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(named, "content", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: object) -> DataFrame:
    """The row with the smallest id of each group, with the columns unchanged; documents without words all stay.

    Rows are judged one by one, even if they repeat an id or have none.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, "_row", text_col, **options).select("_row", "component_id")
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    firsts = rows.select("_row", place.alias("place")).join(groups, "_row").groupBy("component_id").agg(F.min("place").alias("place"))
    return rows.join(firsts.select(F.col("place.row").alias("_row")), "_row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
