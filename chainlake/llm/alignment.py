"""How the tokens of two tokenizers line up, with an inverted index of the token pairs that documents hold.

The documents are dealt into blocks. For every pair of ids that overlap somewhere in a block, the index keeps
compressed bitmaps of the documents that hold the pair: bit k of a document's number of links stands on plane k.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.common import written

#: Documents and bytes of text in a block of the index at most; a longer document is a block of its own.
BLOCK_DOCS, BLOCK_BYTES = 4096, 8_000_000
BITMAP_BYTES = BLOCK_DOCS // 8
#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """Bytes and id of every ordinary token in a byte-level vocabulary.

    Such a file writes printable Latin-1 bytes as themselves, and the others in order as the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}


class TokenPair:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        ranks = byte_level_tokens(byte_file)
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        ids = range(self.second.get_piece_size())
        piece = self.second.id_to_piece
        self.pieces = [bytes([int(piece(i)[1:-1], 16)]) if self.second.is_byte(i) else piece(i).replace("▁", " ").encode() for i in ids]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.second_sizes = np.array([len(p) for p in self.pieces])
        self.written = [f"{i}{end}".encode() for ends, n in ((",|", len(self.first_sizes)), (",;", len(ids))) for i in range(n) for end in ends]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a blank and the text by both; none unless both give back exactly these bytes."""
        none = np.empty(0, np.int32)
        if not text:
            return none, none
        whole = f" {text}"
        a, b = self.first.encode_ordinary(whole), self.second.encode(text, num_threads=1)
        data = whole.encode()
        if self.first.decode_bytes(a) != data or b"".join(map(self.pieces.__getitem__, b)) != data:
            return none, none
        return np.array(a, np.int32), np.array(b, np.int32)


def align(pair: TokenPair, texts: list[str | None]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Figures of each text, and for each link between tokens the place of its text and the number of its id pair.

    All texts are laid end to end. Two tokens overlap in one stretch at most, so each stretch between
    neighbouring token ends, of either side, is one link. Ends that both sides share close a group.
    """
    encoded = [pair.encode(t) for t in texts]
    a, b = (np.concatenate(x) for x in zip(*encoded, strict=True))
    n_a, n_b = (np.array([len(x) for x in side]) for side in zip(*encoded, strict=True))
    ends_a, ends_b = np.cumsum(pair.first_sizes[a]), np.cumsum(pair.second_sizes[b])
    text_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
    ends, shared = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
    per_text = lambda places: np.diff(np.searchsorted(places, text_ends, "right"), prepend=0)
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    parts = np.empty(len(a) + len(b), np.int64)
    parts[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a.astype(np.int64) + np.isin(ends_a, shared, assume_unique=True)
    parts[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = (
        2 * (len(pair.first_sizes) + b.astype(np.int64)) + np.isin(ends_b, shared, assume_unique=True)
    )
    edges = np.cumsum(n_a + n_b)
    listed = (b"".join(map(pair.written.__getitem__, parts[e - n : e].tolist()))[:-1] for e, n in zip(edges, n_a + n_b, strict=True))
    digests = np.array([hashlib.sha256(x).hexdigest() if x else "" for x in listed], object)
    figures = {"n_a": n_a, "n_b": n_b, "n_groups": per_text(shared), "n_links": per_text(ends), "groups_sha256": digests}
    ids = a[np.searchsorted(ends_a, ends)].astype(np.int64) * len(pair.pieces) + b[np.searchsorted(ends_b, ends)]
    return figures, np.searchsorted(text_ends, ends), ids


def bitmaps(slots: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A compressed bitmap of each run of ``slots``: 16-bit numbers while these are shorter than the plain bits."""
    sizes = np.diff(starts, append=len(slots))
    dense = 2 * sizes >= BITMAP_BYTES
    lengths = np.where(dense, BITMAP_BYTES, 2 * sizes)
    is_dense, in_dense = np.repeat(dense, sizes), np.repeat(dense, lengths)
    bits = np.zeros((dense.sum(), BLOCK_DOCS), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), slots[is_dense]] = True
    data = np.empty(lengths.sum(), np.uint8)
    data[~in_dense] = slots[~is_dense].astype("<u2").view(np.uint8)
    data[in_dense] = np.packbits(bits, axis=1).ravel()
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def add_up(docs: list[bytes], *weights: np.ndarray) -> list[np.ndarray]:
    """For each weight per bitmap, its total over the bitmaps that hold a document, by document."""
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    dense = sizes == BITMAP_BYTES
    bits = np.unpackbits(np.frombuffer(b"".join(d for d in docs if len(d) == BITMAP_BYTES), np.uint8)).reshape(-1, BLOCK_DOCS)
    slots = np.frombuffer(b"".join(d for d in docs if len(d) != BITMAP_BYTES), "<u2")
    totals = []
    for weight in weights:
        total = np.zeros(BLOCK_DOCS, np.int64)
        np.add.at(total, slots, np.repeat(weight[~dense], sizes[~dense] // 2))
        for row, w in zip(bits, weight[dense], strict=True):
            total += row * w
        totals.append(total)
    return totals


def planes(slots: np.ndarray, ids: np.ndarray) -> Iterator[dict[str, pa.Array | np.ndarray]]:
    """Postings of a block's links, plane by plane: ``pair, plane, held, docs``.

    ``held`` counts the documents that no lower plane has, so a pair's total is the size of all its planes merged by OR.
    """
    keys, links = np.unique(ids * BLOCK_DOCS + slots, return_counts=True)
    for plane in range(int(links.max(initial=0)).bit_length()):
        on = np.flatnonzero(links >> plane & 1)
        pair, slot = np.divmod(keys[on], BLOCK_DOCS)
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        if len(starts):
            fresh = (links[on] & ((1 << plane) - 1)) == 0
            held = np.add.reduceat(fresh.astype(np.int64), starts)
            yield {"pair": pair[starts], "plane": np.full(len(starts), plane, np.int32), "held": held, "docs": bitmaps(slot, starts)}


def index_blocks(docs: DataFrame, byte_file: str, piece_file: str, id_col: str, text_col: str) -> DataFrame:
    """Each document's figures and each block's postings, as two kinds of rows: those with ``slot`` and those with ``pair``."""
    kind = docs.schema[id_col].dataType.simpleString()
    figures = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, base, made = TokenPair(byte_file, piece_file), TaskContext.get().partitionId() << 32, 0
        schema = None

        def rows(n: int, **columns) -> pa.RecordBatch:
            columns["block"] = np.full(n, base + made)
            given = (pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema)
            return pa.RecordBatch.from_arrays(list(given), schema=schema)

        def block(ids: list, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
            numbers, slots, pairs = align(pair, texts)
            yield rows(len(ids), id=ids, slot=np.arange(len(ids)), **numbers)
            for postings in planes(slots, pairs):
                yield rows(len(postings["pair"]), **postings)

        ids, texts, size = [], [], 0
        for batch in batches:
            schema = schema or pa.schema([
                ("block", pa.int64()), ("slot", pa.int32()), ("id", batch.schema.field("id").type), ("n_a", pa.int64()), ("n_b", pa.int64()),
                ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                ("pair", pa.int64()), ("plane", pa.int32()), ("held", pa.int64()), ("docs", pa.binary()),
            ])
            for key, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids.append(key)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if len(ids) == BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield from block(ids, texts)
                    ids, texts, size, made = [], [], 0, made + 1
        if ids:
            yield from block(ids, texts)

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(build, f"block long, slot int, id {kind}, {figures}, pair long, plane int, held long, docs binary")


def align_tokenizers(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of a piece model (B) line up in every document.

    Two tokens are linked where their bytes overlap; the count of a pair of ids is the number of documents
    that hold it linked. Returns per document ``id_col``; ``n_a, n_b``, its tokens; ``n_groups``, the parts between byte offsets
    at which tokens of both end; ``n_links``; ``n_best``, the links whose count is the highest that their A id has with any B id;
    ``count_sum``, the counts of all its links added up; ``groups_sha256``, a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer doesn't give back byte for byte, have no tokens: their figures are 0
    and their digest is empty. Rows that repeat an id count as documents of their own; an empty table gives no
    rows; other columns aren't read. The files default to those in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_file, piece_file = byte_file or f"{folder}/byte_bpe_50k.json", piece_file or f"{folder}/piece_bpe_32k.model"
    index = written(index_blocks(docs, byte_file, piece_file, id_col, text_col), "token-pairs")
    postings = index.where("pair is not null").select("block", "pair", "plane", "held", "docs")
    per_a = Window.partitionBy(F.expr(f"pair div {_pieces(piece_file)}"))
    counts = postings.groupBy("pair").agg(F.sum("held").alias("count"))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(per_a)).cast("long"))

    def score(table: pa.Table) -> pa.Table:
        links = np.int64(1) << table["plane"].to_numpy().astype(np.int64)
        best, total = add_up(table["docs"].to_pylist(), links * table["best"].to_numpy(), links * table["count"].to_numpy())
        held = np.flatnonzero(total)
        block = np.full(len(held), table["block"][0].as_py())
        return pa.table({"block": block, "slot": held.astype(np.int32), "n_best": best[held], "count_sum": total[held]})

    scored = postings.drop("held").join(counts, "pair").groupBy("block").applyInArrow(score, "block long, slot int, n_best long, count_sum long")
    figures = index.where("slot is not null").select("block", "slot", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    zero = F.lit(0).cast("long")
    return figures.join(scored, ["block", "slot"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def _pieces(piece_file: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
