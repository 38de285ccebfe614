"""Packing tokenised documents into sequences of fixed length by best fit, partition by partition."""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.common import written

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Distinct chunks of text whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Letters that make one word of such a vocabulary, then signs that make another. A bar could begin or end a special token.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{}~]*)")
#: Ends the last token of every word in the vocabulary.
WORD_MARK = "</w>"


def letter_forms(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What the vocabulary's normaliser and splitter make of each letter of a ``WORD``; None if they do more to a word than that."""

    def prepared(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    letters = [c for c in map(chr, range(256)) if WORD.fullmatch(c)]
    forms = {c: "".join(prepared(c)) for c in letters}
    if prepared("".join(letters)) != ["".join(forms.values())]:
        return None
    return {ord(c): form for c, form in forms.items() if form != c}


@functools.cache
def chunk_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian unsigned 32-bit integers.

    Blanks and line feeds always end a token of such a vocabulary, so the pieces between them are
    encoded once and remembered, for all tasks that a Python worker runs. New words of a text are encoded
    together, without the signs after them and, if the vocabulary ignores case, in lower case. Where its normaliser and splitter
    only change single letters of a word, these are changed here, as running both costs more than finding the ids.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_file(tokenizer_file)
    fold = str.lower if tokenizer.encode("A", add_special_tokens=False).ids == tokenizer.encode("a", add_special_tokens=False).ids else str
    vocabulary = tokenizer.get_vocab()
    is_last = np.zeros(max(vocabulary.values()) + 1, bool)
    is_last[[i for token, i in vocabulary.items() if token.endswith(WORD_MARK)]] = True
    known: dict[str, bytes] = {"": b""}
    forms, of_words = letter_forms(tokenizer), tokenizer
    if forms is not None:
        of_words = Tokenizer.from_file(tokenizer_file)
        of_words.normalizer, of_words.pre_tokenizer = None, pre_tokenizers.CharDelimiterSplit(" ")

    def encode_each(chunks: list[str]) -> None:
        for chunk, e in zip(chunks, tokenizer.encode_batch_fast(chunks, add_special_tokens=False), strict=True):
            known[chunk] = struct.pack(f"<{len(e)}I", *e.ids)

    def encode_words(words: list[str]) -> None:
        ids = np.array(of_words.encode_batch_fast([" ".join(words).translate(forms or {})], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(is_last[ids]) + 1)
        if len(ends) != len(words):  # a vocabulary that doesn't mark the ends of words
            return encode_each(words)
        joined, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            known[word] = joined[start:end]
            start = end

    def learn(chunks: set[str]) -> None:
        parts = {chunk: (fold(m[1]), m[2]) for chunk in chunks if (m := WORD.fullmatch(chunk))}
        words = {word for word, _ in parts.values()}.difference(known)
        if words:
            encode_words(list(words))
        others = chunks.difference(parts).union(signs for _, signs in parts.values()).difference(known)
        if others:
            encode_each(list(others))
        for chunk, (word, signs) in parts.items():
            known[chunk] = known[word] + known[signs]

    def encode(text: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        new = set(chunks).difference(known)
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                known[""] = b""
                new = set(chunks)
            learn(new)
        return b"".join(map(known.__getitem__, chunks))

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Null text counts as empty and gives one piece with the end id alone. Returns
    ``id, piece, start, length, ids_crc32``, and ``ids`` if asked for: the piece's ids as little-endian unsigned 32-bit integers.
    """
    step = 4 * capacity
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = chunk_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                ids = encode(text) + end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names)])
            yield pd.DataFrame(rows, columns=names).astype({"id": batch["id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return chosen.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long{', ids binary' * with_ids}")


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and place in it for each item: longest first, each into the fullest bin that still takes it.

    The free lengths that some bin has are the set bits of one integer, so the tightest fit is its
    lowest set bit from the item's length up.
    """
    bins: dict[int, list[int]] = {}
    free, made = 0, 0
    out: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fits = free >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = bins[room].pop()
            if not bins[room]:
                free &= ~(1 << room)
        else:
            room, b, made = capacity, made, made + 1
        out[i] = (b, capacity - room)
        bins.setdefault(room - n, []).append(b)
        free |= 1 << (room - n)
    return out


def pack(pieces: DataFrame, capacity: int = 4096, fan_in: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: pieces lie one after the other in sequences of at most ``capacity``.

    Each partition packs its own pieces by best fit. Best fit leaves at most one bin per partition
    half full or emptier; only such a bin can move into the gap of another. So a partition closes
    its bins but for that one and the ``fan_in`` with the widest gaps, and those rise as items of a
    tree of rounds that pack ``fan_in`` groups at a time again, until one group is left. What rises
    is a few rows per partition, whatever the input.

    ``pieces`` needs ``length`` from 0 to ``capacity``; other columns are carried along.
    """
    placed = written(_pack_partitions(pieces, capacity), "bins")
    bins = placed.groupBy("sequence_id", "_group").agg(F.sum("length").alias("size"))
    moves = None
    groups = (placed.agg(F.max("_group")).first()[0] or 0) + 1
    while groups > 1:
        groups = -(-groups // fan_in)
        fullest = Window.partitionBy("_group").orderBy("size", "sequence_id")
        rising = bins.withColumn("_place", F.row_number().over(fullest)).where(F.col("_place") <= fan_in + 1)
        rising = rising.withColumn("_group", F.floor(F.col("_group") / fan_in))
        step = written(rising.groupBy("_group").applyInPandas(_merge_bins(capacity), "_group long, old long, new long, shift long, length long"), "moves")
        bins = step.groupBy(F.col("new").alias("sequence_id"), "_group").agg(F.sum("length").alias("size"))
        step = step.select("old", "new", "shift")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("old").alias("_old"), F.col("new").alias("_new"), F.col("shift").alias("_shift"))
            moves = moves.join(later, F.col("new") == F.col("_old"), "left").select(
                "old", F.coalesce("_new", "new").alias("new"), (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift")
            )
    if moves is None:
        return placed.drop("_group")
    moved = placed.join(written(moves.where("old <> new"), "moves"), F.col("sequence_id") == F.col("old"), "left")
    return (
        moved.withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
        .withColumn("sequence_id", F.coalesce("new", "sequence_id"))
        .drop("_group", "old", "new", "shift")
    )


def _pack_partitions(pieces: DataFrame, capacity: int) -> DataFrame:
    """Best fit within each partition; sequence ids carry the partition's number in their upper bits."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            part = pd.concat(rows, ignore_index=True)
            at = best_fit(part["length"].tolist(), capacity)
            group = part["_group"].astype("int64")
            yield part.assign(_group=group, sequence_id=group * 2**36 + [b for b, _ in at], offset=[o for _, o in at])

    numbered = pieces.withColumn("_group", F.spark_partition_id().cast("long"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    return numbered.mapInPandas(fit, f"{kinds}, sequence_id long, offset long")


def _merge_bins(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Best fit over a few underfull bins; the merged one is named for the first bin in it."""

    def merge(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values(["size", "sequence_id"], ascending=[False, True], ignore_index=True)
        at = pd.DataFrame(best_fit(bins["size"].tolist(), capacity), columns=["bin", "shift"])
        first = bins["sequence_id"].where(at["shift"] == 0).groupby(at["bin"]).transform("max")
        return pd.DataFrame(
            {"_group": bins["_group"], "old": bins["sequence_id"], "new": first.astype("int64"), "shift": at["shift"], "length": bins["size"]}
        )

    return merge


def default_tokenizer() -> str:
    """Word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, with_ids: bool = False
) -> DataFrame:
    """Token pieces of all documents with the training sequence that each one lies in.

    Returns ``id_col, piece, start, length, ids_crc32, sequence_id, offset``, and before the last two ``ids`` if asked for. Rows that repeat an
    id are packed one by one; an empty input gives no rows.
    """
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer(), id_col, text_col, capacity, with_ids=with_ids)
    # Written in between, so that a task has one Python worker at a time and not one for each step.
    return pack(written(pieces, "pieces"), capacity).withColumnRenamed("id", id_col)
