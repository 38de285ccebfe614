from __future__ import annotations

import functools
import os
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from chainlake.llm.packing import best_fit, chunk_encoder, letter_forms, pack, pack_documents
from tests.llm.helpers import ODD_TEXTS, documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def pieces(tokenizer, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    return [(k, a, len(p := ids[a : a + capacity]), zlib.crc32(struct.pack(f"<{len(p)}I", *p))) for k, a in enumerate(range(0, len(ids), capacity))]


@pytest.mark.parametrize("table_set", ["sf0.01", None])
def test_pieces_equal_those_of_whole_texts(spark, data_root, table_set):
    docs = spark.read.parquet(f"{data_root}/{table_set}/documents.parquet") if table_set else documents(
        spark, [*ODD_TEXTS, "<|endoftext|> it's Å İ Á\u001c'S x y", "don't\n\n'tis  'll"]
    )
    rows = pack_documents(docs.repartition(7)).collect()
    got = {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows}
    whole = Tokenizer.from_file(VOCABULARY)
    assert got == {(d.doc_id, *p) for d in docs.collect() for p in pieces(whole, d.text, 4096)}
    assert len(got) == len(rows)
    used = assert_gapless(rows, 4096)
    least = -(-sum(r.length for r in rows) // 4096)
    assert used <= least * 1.02 + 1


@given(st.lists(st.integers(0, 50), max_size=80))
def test_best_fit_leaves_one_bin_half_empty_at_most(lengths):
    used = defaultdict(int)
    for b, at, n in sorted((b, at, n) for n, (b, at) in zip(lengths, best_fit(lengths, 50))):
        assert at == used[b]
        used[b] += n
    assert all(u <= 50 for u in used.values())
    assert sum(u <= 25 for u in used.values()) <= 1


def test_small_bins_of_many_partitions_meet(spark):
    """One short piece in each of 50 partitions ends in as few sequences as in one partition."""
    items = spark.range(50).selectExpr("id", "cast(30 as long) as length", "'x' as sequence").repartition(50)
    rows = pack(items, capacity=100, fan_in=4).collect()
    assert assert_gapless(rows, 100) <= 20 and len(rows) == 50


def test_sequences_can_be_decoded(spark):
    """Ids laid out by their offsets give back every text, followed by its end mark."""
    texts = ["one small text", "another, longer one " * 30, None, "the last"]
    whole = Tokenizer.from_file(VOCABULARY)
    sequences, pieces_of = defaultdict(dict), defaultdict(list)
    for r in pack_documents(documents(spark, texts), capacity=64, with_ids=True).collect():
        ids = struct.unpack(f"<{r.length}I", r.ids)
        sequences[r.sequence_id].update(zip(range(r.offset, r.offset + r.length), ids, strict=True))
        pieces_of[r.doc_id].append((r.piece, r.sequence_id, r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [sequences[s][at + k] for _, s, at, n in sorted(pieces_of[i]) for k in range(n)]
        assert ids.pop() == 1 and ids == whole.encode(text or "", add_special_tokens=False).ids
        assert "".join(map(whole.id_to_token, ids)).replace("</w>", " ").split() == (text or "").replace(",", " ,").split()


WORDS = [
    "don't", "Rock'", "'S", "it's,", "É", "Ünder$$$", "İ.", "क़.", "e\u0301.", "a|.", "<|endoftext|>", "x<|startoftext|>!", "A", "ÿ~", "x\u00a0y",
    "</w>", "12.", "\u212b,", "__", "",
]


@functools.cache
def vocabulary():
    return Tokenizer.from_file(VOCABULARY)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.one_of(st.sampled_from(WORDS), st.text(max_size=6)), max_size=12), st.sampled_from([" ", "\n", "  "]))
def test_remembered_words_give_the_ids_of_whole_texts(words, blank):
    """Made-up words with signs, capitals and accents that a vocabulary may treat apart."""
    text = blank.join(words)
    ids = vocabulary().encode(text, add_special_tokens=False).ids
    assert chunk_encoder(VOCABULARY)(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_known_words_are_not_encoded_again(monkeypatch):
    """Capitals and signs around a known word, made up here, cost no further call of the vocabulary's rules for that word."""
    asked = []

    class Counting:
        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return self.inner.encode_batch_fast(texts, **options)

    class Loader:
        from_file = staticmethod(lambda path: Counting(Tokenizer.from_file(path)))

    monkeypatch.setattr("tokenizers.Tokenizer", Loader)
    encode = chunk_encoder.__wrapped__(VOCABULARY)
    encode("unbelievable words $$$")
    asked.clear()
    assert encode("Unbelievable$$$ WORDS$$$") and asked == []


def test_plain_words_skip_the_normaliser(monkeypatch):
    """Words of letters alone, made up here, get the ids of whole texts from a vocabulary that needn't prepare them."""
    prepared = []

    class Watching:
        def __init__(self, inner):
            self.__dict__["inner"] = inner

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def __setattr__(self, name, value):
            setattr(self.inner, name, value)

        def encode_batch_fast(self, texts, **options):
            if self.inner.normalizer is not None:
                prepared.extend(texts)
            return self.inner.encode_batch_fast(texts, **options)

    class Loader:
        from_file = staticmethod(lambda path: Watching(Tokenizer.from_file(path)))

    monkeypatch.setattr("tokenizers.Tokenizer", Loader)
    text = "Unbelievable wörds ÀÿÑ of Straße"
    ids = vocabulary().encode(text, add_special_tokens=False).ids
    assert chunk_encoder.__wrapped__(VOCABULARY)(text) == struct.pack(f"<{len(ids)}I", *ids)
    assert set(prepared) <= {""}


def test_vocabularies_that_part_words_prepare_them():
    """One that starts words with a blank, or parts them at capitals, can't take letters one by one."""
    for splitter in (pre_tokenizers.ByteLevel(add_prefix_space=True), pre_tokenizers.Split(Regex("[A-Z]"), "isolated")):
        other = Tokenizer.from_file(VOCABULARY)
        other.normalizer, other.pre_tokenizer = None, splitter
        assert letter_forms(other) is None


def test_empty_table(spark):
    assert pack_documents(documents(spark, []).limit(0)).collect() == []
