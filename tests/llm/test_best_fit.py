"""Best-fit packing: a plan that keeps every piece, close to the fewest sequences, and ids equal to the tokenizer's."""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from courtline.llm.best_fit import Plan, cut_whole, pack_best_fit
from courtline.llm.byte_encoder import ByteEncoder
from courtline.llm.tables import read_vocabulary


def check_plan(lengths: list[int], capacity: int) -> Plan:
    """Place every piece and see that sequences are gapless and hold no more than ``capacity``."""
    plan = Plan(Counter(lengths), capacity)
    numbers, seen = [], Counter()
    for length in lengths:
        numbers.append(seen[length])
        seen[length] += 1
    sequence, offset = plan.places(np.array(lengths, np.int64), np.array(numbers, np.int64))
    filled = Counter()
    for s, o, length in sorted(zip(sequence.tolist(), offset.tolist(), lengths, strict=True)):
        assert filled[s] == o
        filled[s] += length
    assert set(filled) == set(range(plan.sequences))
    assert max(filled.values(), default=0) <= capacity
    return plan


def fewest_with_two(lengths: list[int], capacity: int) -> int:
    """The fewest sequences for pieces of which no three fit together, by trying all pairings."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    pairs = (fewest_with_two(rest[:i] + rest[i + 1 :], capacity) for i, n in enumerate(rest) if first + n <= capacity)
    return 1 + min([fewest_with_two(rest, capacity), *pairs])


def test_large_pieces_are_matched_as_well_as_possible():
    draw = random.Random(3)
    for _ in range(60):
        lengths = [draw.randint(11, 30) for _ in range(draw.randint(0, 8))]
        assert check_plan(lengths, 30).sequences == fewest_with_two(lengths, 30)


def best_fit_one_by_one(lengths: list[int], capacity: int) -> int:
    """Sequences opened when each piece, the longest first, goes where the least room is left."""
    room = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(room, length)
        insort(room, (room.pop(i) if i < len(room) else capacity) - length)
    return len(room)


def test_small_pieces_fill_what_is_left():
    draw = random.Random(4)
    for low, top in ((1, 40), (1, 300), (1, 1024), (200, 500), (340, 1024)):
        lengths = [draw.randint(low, top) for _ in range(3000)]
        assert check_plan(lengths, 1024).sequences <= best_fit_one_by_one(lengths, 1024)
    assert check_plan([600, 300, 120, 4], 1024).sequences == 1
    # 100 fits best beside 900, not beside 800.
    assert check_plan([900, 800, 100, 200], 1024).sequences == 2


def test_only_long_documents_are_cut():
    assert [cut_whole(n, 10) for n in (1, 10, 11, 25)] == [[1], [10], [1, 10], [5, 10, 10]]


TEXTS = [
    None, "", " ", "It's  a \n\n test\t… <|endoftext|> 12345", "née Ünï 漢字 🎈 x", "aaaa " * 3000, "z" * 40_000, "same", "same",
]


def test_ids_equal_the_tokenizers_library():
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_str(vocabulary), ByteEncoder(vocabulary)
    for text in TEXTS:
        assert own.encode(text).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(spark):
    """Null, empty and long texts, repeated rows and ids, and columns with the names of results."""
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    rows = [(i % 8 or None, t, 99) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(3)
    found = pack_best_fit(docs, vocabulary, end_id=2, with_ids=True).collect()
    documents, pieces = [], {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == pieces.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        pieces[r.sequence_id] = r.offset + r.length
    assert max(pieces.values()) <= 1024
    library = Tokenizer.from_str(vocabulary)
    for text in TEXTS:
        documents += [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert Counter(documents) == Counter(i for r in found for i in np.frombuffer(r.ids, "<u4").tolist())


def test_no_documents_give_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_best_fit(docs, read_vocabulary("byte_bpe_50k.json"), end_id=2).collect() == []
