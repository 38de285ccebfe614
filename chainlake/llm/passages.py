"""Repeated passages removed by full-text indexes over shards of suspicious text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import written, written_for_now
from chainlake.llm.shingles import hash_words, windows, words_of
from chainlake.llm.suffixes import FMIndex

#: Words in the runs that stand for a window; the least of a window's runs is its anchor.
RUN = 7


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Anchor of every window of ``width`` words: equal windows have equal anchors, neighbours mostly share theirs."""
    low, reach, span = windows(hashes, RUN), 1, width - RUN + 1
    while reach < span:
        step = min(reach, span - reach)
        low, reach = np.minimum(low[: max(0, len(low) - step)], low[step:]), reach + step
    return low.view(np.int64)


def outlines(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``id, text``: a digest of its words, their number, the SHA-256 of the words joined, and its anchors."""

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b["text"]:
                words = words_of(text)
                whole = b" ".join(words)
                found = np.unique(anchors(hash_words(words), width)) if len(words) >= width else np.zeros(0, np.int64)
                rows.append((xxhash.xxh3_128_digest(whole), len(words), hashlib.sha256(whole).hexdigest(), found.tobytes()))
            yield pd.DataFrame(rows, columns=["content", "n_words", "sha256", "anchors"]).assign(id=b["id"].to_numpy())[
                ["id", "content", "n_words", "sha256", "anchors"]
            ]

    return docs.mapInPandas(outline, "id long, content binary, n_words long, sha256 string, anchors binary")


def shared_anchors(docs: DataFrame, busy: int, part_anchors: int = 2_000_000) -> DataFrame:
    """Per ``id``: those of its ``anchors`` that another row has too, as ``shared``; and as ``busy`` those that more than ``busy`` rows have.

    Documents are dealt into groups, and each group asks once for each distinct anchor, with the number of its
    documents that have it. Anchors meet in parts by value, where the groups' numbers are added up, and every group gets its
    answer. So an anchor that very many documents have costs one entry a group. Groups and parts hold about
    ``part_anchors`` each. Only 32 bits of an anchor travel: two that agree in those and in their part make a
    stretch look shared that isn't, which the index finds out later.
    """
    total = docs.agg(F.sum(F.octet_length("anchors") / 8)).first()[0] or 0
    parts = max(int(total // part_anchors) + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    low, high = np.uint64(2**32 - 1), np.uint64(32)

    def located(packed: pd.Series) -> np.ndarray:
        own = np.frombuffer(b"".join(packed), np.uint64)
        return (own >> high) % np.uint64(parts) << high | own & low

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        asked, holders = np.unique(located(group["anchors"]), return_counts=True)
        part = asked >> high
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
        home, values, holders = group["home"].iloc[0], asked.astype(np.uint32), holders.astype(np.uint32)
        rows = [(int(part[s]), home, values[s:e].tobytes(), holders[s:e].tobytes()) for s, e in zip(edges, edges[1:])]
        return pd.DataFrame(rows, columns=["part", "home", "asked", "holders"])

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        values, holders = (np.frombuffer(b"".join(part[c]), np.uint32) for c in ("asked", "holders"))
        _, which = np.unique(values, return_inverse=True)
        holders = np.bincount(which, holders)[which]
        ends = np.cumsum(part["asked"].str.len().to_numpy() // 4)[:-1]
        held = lambda least: [v[h > least].tobytes() for v, h in zip(np.split(values, ends), np.split(holders, ends), strict=True)]
        return pd.DataFrame({"home": part["home"], "part": part["part"], "shared": held(1), "busy": held(busy)})

    def hand_out(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        own = located(group["anchors"])
        ends = np.cumsum(group["anchors"].str.len().to_numpy() // 8)[:-1]

        def those(kind: str) -> list[bytes]:
            found = [np.frombuffer(v, np.uint32) | np.uint64(p) << high for p, v in zip(answers["part"], answers[kind], strict=True)]
            hit = np.isin(own, np.concatenate([np.zeros(0, np.uint64), *found]))
            return [v[h].tobytes() for v, h in zip(np.split(own.astype(np.uint32), ends), np.split(hit, ends), strict=True)]

        out = pd.DataFrame({"id": group["id"], "shared": those("shared"), "busy": those("busy")})
        return out[out["shared"].str.len() > 0]

    dealt = docs.where(F.octet_length("anchors") > 0).select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("home"), "id", "anchors")
    asked = dealt.groupBy("home").applyInPandas(ask, "part long, home long, asked binary, holders binary")
    answers = asked.groupBy("part").applyInPandas(answer, "home long, part long, shared binary, busy binary")
    return dealt.groupBy("home").cogroup(answers.groupBy("home")).applyInPandas(hand_out, "id long, shared binary, busy binary")


def suspicious_stretches(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Stretches of each text whose windows share one anchor that other documents have too.

    A stretch with a busy anchor is cut into its windows, each with its own hash for an anchor. So the many
    different stretches around a passage that very many documents hold go to many shards.
    """

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for key, text, shared, busy in zip(b["id"], b["text"], b["shared"], b["busy"], strict=True):
                words = words_of(text)
                own = anchors(hash_words(words), width)
                if busy:
                    single = np.isin(own.view(np.uint64).astype(np.uint32), np.frombuffer(busy, np.uint32))
                    for at in np.flatnonzero(single):
                        window = b" ".join(words[at : at + width])
                        digest = xxhash.xxh3_128_digest(window)
                        rows.append((int.from_bytes(digest[:8], "little", signed=True), key, int(at), digest, window))
                edges = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)]])
                low = own[edges[:-1]].view(np.uint64).astype(np.uint32)
                wanted = np.frombuffer(shared, np.uint32)
                if busy:
                    wanted = np.setdiff1d(wanted, np.frombuffer(busy, np.uint32))
                for i in np.flatnonzero(np.isin(low, wanted)):
                    at, end = int(edges[i]), int(edges[i + 1])
                    stretch = b" ".join(words[at : end + width - 1])
                    rows.append((int(own[at]), key, at, xxhash.xxh3_128_digest(stretch), stretch))
            yield pd.DataFrame(rows, columns=["anchor", "id", "start", "digest", "stretch"])

    return stretches


def first_holders(width: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each window of a shard's stretches, the smallest id of a document that holds it.

    The shard's stretches are indexed as one text, with a mark after each. Backward search from the end of every window
    stops at the first word that makes it unique: then only its own document holds it. A window that recurs
    as a whole belongs to the documents listed in its part of the index.
    """

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        words = [s.split(b" ") for s in shard["stretch"]]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        numbers: dict[bytes, int] = {}
        tokens = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for s in words for w in (*s, b"")), np.int64, int(sizes.sum()) + len(words))
        own, counts = shard["first"].to_numpy(), sizes - width + 1
        index = FMIndex(tokens, np.repeat(own, sizes + 1), width)
        begins, before = np.cumsum(sizes + 1) - sizes - 1, np.cumsum(counts) - counts
        ends = np.repeat(begins - before, counts) + np.arange(counts.sum()) + width - 1
        length, low, high = index.matches(tokens, ends, width)
        firsts, recurs = np.repeat(own, counts), length == width
        firsts[recurs] = index.least(low[recurs], high[recurs])
        return pd.DataFrame({"digest": shard["digest"], "firsts": np.split(firsts, np.cumsum(counts)[:-1])})

    return search


def cut_passages(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Texts without the words under the windows that start at ``repeats``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, repeats in zip(b["text"], b["repeats"], strict=True):
                words = words_of(text)
                step = np.zeros(len(words) + width, np.int64)
                repeats = repeats[repeats <= len(words) - width]
                np.add.at(step, repeats, 1)
                np.add.at(step, repeats + width, -1)
                gone = np.cumsum(step)[: len(words)] > 0
                left = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
                rows.append((int(gone.sum()), left.decode(), hashlib.sha256(left).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_removed", "text", "sha256"]).assign(id=b["id"].to_numpy())[["id", "n_removed", "text", "sha256"]]

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13, shard_words: int = 1_000_000) -> DataFrame:
    """Remove every word under a window of ``width`` words that a document with a smaller id holds too.

    Documents of the same words count once: all but the first lose everything. For the others, anchors show which
    stretches of text may recur at all. Those stretches are sent to shards by
    anchor, so that all places of a window meet in one shard, and a compressed index of the shard finds the
    first document of each window. Only stretches travel, each distinct one once. ``shard_words`` bounds
    the words of a shard; an anchor that a fiftieth as many documents share is spread over shards.

    Returns ``id_col, n_words, n_removed, kept_sha256``, one row per input row. Null text has no
    words; a text shorter than a window stays whole. Ids must be integers. A row that is there twice comes out
    twice; an id should not have two different texts, as the repeats of only one of them are looked for.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with ExitStack() as in_use:
        with written_for_now(outlines(texts, width), "outlines") as outlined:
            firsts = outlined.where("id is not null").groupBy("content").agg(F.min("id").alias("first"))
            rows = written(outlined.drop("anchors").join(firsts, "content", "left"), "classes")
            once = outlined.select("content", "id", "anchors").join(firsts.withColumnRenamed("first", "id"), ["content", "id"])
            with written_for_now(once, "anchored") as once:
                shared = shared_anchors(once, busy=shard_words // 50)
                suspects = in_use.enter_context(written_for_now(texts.join(shared, "id"), "suspects"))

        columns = "anchor long, id long, start long, digest binary, stretch binary"
        found = in_use.enter_context(written_for_now(suspects.mapInPandas(suspicious_stretches(width), columns), "stretches"))
        distinct = found.groupBy("digest").agg(F.min("id").alias("first"), F.first("anchor").alias("anchor"), F.first("stretch").alias("stretch"))
        n_bytes = found.agg(F.sum(F.octet_length("stretch"))).first()[0] or 0
        shards = max(1, n_bytes // (5 * shard_words), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
        holders = distinct.withColumn("shard", shard).groupBy("shard").applyInPandas(first_holders(width), "digest binary, firsts array<long>")
        places = F.filter(F.transform("firsts", lambda first, i: F.when(first < F.col("id"), F.col("start") + i)), lambda x: x.isNotNull())
        repeats = found.select("digest", "id", "start").join(holders, "digest").select("id", places.alias("at")).where(F.size("at") > 0)
        repeats = repeats.groupBy("id").agg(F.flatten(F.collect_list("at")).alias("repeats"))
        cut = suspects.select("id", "text").join(repeats, "id").mapInPandas(cut_passages(width), "id long, n_removed long, text string, sha256 string")
        cut = written(cut.select("id", F.col("n_removed").alias("cut"), F.col("sha256").alias("left")), "cut")

    copy = (F.col("id") > F.col("first")) & (F.col("n_words") >= width)
    nothing = hashlib.sha256(b"").hexdigest()
    return rows.join(cut.dropDuplicates(["id"]), "id", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, nothing).otherwise(F.coalesce("left", "sha256")).alias("kept_sha256"),
    )
