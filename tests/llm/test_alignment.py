"""Token alignment against one that walks through both token lists, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from chainlake.llm.alignment import BLOCK_DOCS, add_up, align_tokenizers, bitmaps, byte_level_tokens, planes
from tests.llm.helpers import ODD_TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def spans(tokens):
    at = 0
    for key, data in tokens:
        yield key, at, at + len(data)
        at += len(data)


def walk(a, b):
    """Links and written groups of two lists of (id, bytes), by comparing every token with those that may overlap."""
    a, b = list(spans(a)), list(spans(b))
    links, lo = [], 0
    for key, start, end in a:
        while b[lo][2] <= start:
            lo += 1
        i = lo
        while i < len(b) and b[i][1] < end:
            links.append((key, b[i][0]))
            i += 1
    groups, shared = [], sorted({e for *_, e in a} & {e for *_, e in b})
    for start, end in zip([0, *shared], shared):
        groups.append("|".join(",".join(str(k) for k, s, e in side if start <= s and e <= end) for side in (a, b)))
    return links, groups


def expected(texts):
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    data = {i: t for t, i in byte_level_tokens(BYTES).items()}
    found = []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = [(i, data[i]) for i in first.encode(whole.decode(), add_special_tokens=False).ids]
        piece = second.id_to_piece
        b = [(i, bytes([int(piece(i)[3:5], 16)]) if second.is_byte(i) else piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        fits = text and all(b"".join(t for _, t in side) == whole for side in (a, b))
        found.append((a, b, *walk(a, b)) if fits else ([], [], [], []))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for a, b, links, groups in found:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), digest


def test_figures_equal_those_of_a_walk(spark):
    texts = [
        *(t[:2000] if t else t for t in ODD_TEXTS), "a b a b a b", "b a", "x▁y", "<|endoftext|> <s></s> <unk> <0x0A>", "\x00\x01\x7f",
        "  two  blanks \t\n\n", "été ÉTÉ é ﬁ Ａ", "don't it's 12345 ...", "日本語 العربية עברית", "é" * 300,
    ]
    docs = documents(spark, texts).repartition(3)
    rows = align_tokenizers(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(expected(texts))


def test_more_documents_than_a_block_holds(spark):
    """Common pairs are kept as plain bits, rare ones as numbers; counts span blocks."""
    texts = ["the same text" if i % 7 else f"the text {i % 13} the the the the" for i in range(BLOCK_DOCS + 500)]
    rows = align_tokenizers(documents(spark, texts).coalesce(1)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(expected(texts))


def test_tokens_of_the_vocabulary_are_read_as_bytes():
    decoder, tokenizer = ByteLevel(), Tokenizer.from_file(BYTES)
    tokens = byte_level_tokens(BYTES)
    assert sorted(len(t) for t in tokens)[:256] == [1] * 256
    assert all(decoder.decode([tokenizer.id_to_token(i)]) == t.decode(errors="replace") for t, i in list(tokens.items())[::97])


def test_planes_give_back_the_links_of_each_document():
    rng = np.random.default_rng(3)
    slots, ids = rng.integers(0, 700, 20_000), rng.choice([3, 5, 10**9], 20_000, p=[0.9, 0.09, 0.01])
    held, links = Counter(), Counter()
    for p in planes(slots, ids):
        for pair, n, docs in zip(p["pair"].tolist(), p["held"].tolist(), p["docs"].to_pylist(), strict=True):
            held[pair] += n
            (total,) = add_up([docs], np.array([1 << int(p["plane"][0])]))
            links.update({(pair, s): int(total[s]) for s in np.flatnonzero(total).tolist()})
    assert links == Counter(zip(ids.tolist(), slots.tolist(), strict=True))
    assert held == Counter(pair for pair, _ in links)
    assert len(bitmaps(np.arange(BLOCK_DOCS), np.array([0]))[0].as_py()) == BLOCK_DOCS // 8


def test_empty_table(spark):
    assert align_tokenizers(documents(spark, []).limit(0)).collect() == []
