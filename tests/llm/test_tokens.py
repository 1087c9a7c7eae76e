"""Token operators against the public libraries, on whole texts that include odd ones."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from courtline.llm import byte_bpe, packing, token_counts, token_store
from courtline.llm.tables import read_vocabulary, vocabulary_path
from courtline.llm.word_encoder import WordEncoder, byte_balanced, safe_pieces

draw = random.Random(5)
# Made up for the test: nulls, blanks, special strings, odd letters, one very long word and a very long text.
ODD = [
    None, "", "  \n ", "one", "one", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.", "It's 12345, ΣΑΣ café café \x85 \x1c y",
    "中文字 ’ss 's's", "x" * 9000, " ".join(f"word{i % 700}" for i in range(9000)),
    *("".join(draw.choice(" \n\t'stab.,!é́Σ<|endoftext|>€😀　") for _ in range(80)) for _ in range(60)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def library_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(spark, data_dir, library):
    rows = token_counts.document_token_counts(spark, data_dir(ODD)).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len((text or "").encode()), len(library_ids(library, text)))
        assert row.over_limit == (row.n_tokens > 2048)


def test_small_cache_gives_the_same_ids(library):
    encoder = WordEncoder(read_vocabulary("word_bpe_49k.json"), cached_chunks=50)
    for text in ODD:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(library, text)


def test_long_texts_are_cut_at_spaces():
    text = " ".join(["abc"] * 50) + "d" * 40
    pieces = list(safe_pieces(text, 20))
    assert "".join(pieces) == text and all(p.startswith(" ") for p in pieces[1:])
    assert list(byte_balanced([5, 5, 100, 1, 1], 10)) == [(0, 2), (2, 3), (3, 5)]


def test_stored_ids_come_back_in_order(spark, data_dir, library):
    ids = [(i * 37) % 1000 for i in range(len(ODD))]
    rows = sorted(token_store.stored_token_digests(spark, data_dir(ODD, ids)).collect(), key=lambda r: r.start)
    start = 0
    assert [r.doc_id for r in rows] == sorted(ids)
    for row in rows:
        expected = np.array([*library_ids(library, ODD[ids.index(row.doc_id)]), 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += row.n_tokens


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_packed_ids_can_be_read_anywhere(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 10_001).astype("<u4")
    packed, offsets = token_store.pack_ids(ids, bits)
    assert len(packed) <= len(ids) * bits / 8 + 3
    for start, end in ((0, None), (4095, 4097), (8192, 8193), (9999, 99_999), (5, 5)):
        read = token_store.unpack_ids(packed, offsets, len(ids), bits, start, end)
        assert read.tolist() == ids[start:end].tolist()


def test_byte_tokens_equal_the_library(spark, data_dir):
    ranks = byte_bpe.parse_ranks(read_vocabulary("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.byte_token_digests(spark, data_dir(ODD)).collect():
        text = ODD[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_decoder_waits_for_unfinished_characters():
    decoder = byte_bpe.StreamDecoder({i: bytes([i]) for i in range(256)})
    assert [decoder.feed([b]) for b in "é😀a".encode()] == ["", "é", "", "", "", "😀", "a"]
    assert decoder.feed([0xE2, 0x82]) == "" and decoder.finish() == "�"


def test_packing_places_every_token_once(spark, data_dir, library):
    texts = [*ODD, *(" ".join(["word"] * draw.randrange(1, 900)) for _ in range(300))]
    pieces = packing.packed_pieces(spark, data_dir(texts)).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    assert sorted(documents) == list(range(len(texts)))
    for doc_id, own in documents.items():
        ids, at = np.array([*library_ids(library, texts[doc_id]), 2], "<u4"), 0
        for p in sorted(own, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    used = 0
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.CAPACITY
        used += at
    assert len(sequences) * packing.CAPACITY - used < 2 * packing.CAPACITY


def test_tables_without_rows(spark, data_dir):
    folder = data_dir([])
    for query in (
        token_counts.document_token_counts, token_store.stored_token_digests, byte_bpe.byte_token_digests, packing.packed_pieces
    ):
        assert query(spark, folder).count() == 0
