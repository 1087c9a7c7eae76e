"""Near duplicates and fingerprints against brute force on small texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from courtline.llm import fingerprints, near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def varied_texts(n: int = 120) -> list[str | None]:
    """Made-up texts: families of edited copies, exact copies in another case, and odd rows."""
    draw = random.Random(3)
    texts: list[str | None] = [None, "", " \t", "one", "ONE", "two words", "a b c", "a b c d"]
    while len(texts) < n:
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([12, 60, 200]))]
        for _ in range(draw.randrange(1, 12)):
            copy = base[:]
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(5000)}"
            texts.append(draw.choice([" ", "\n"]).join(copy).upper() if draw.random() < 0.2 else " ".join(copy))
    return texts


def expected_groups(texts, width, percent=80):
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        before = group[:]
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    return [len(s) for s in sets], group


def test_groups_equal_brute_force(spark, data_dir, monkeypatch):
    texts = varied_texts()
    sizes, groups = expected_groups(texts, 4)
    rows = near_duplicates.document_groups(spark, data_dir(texts)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == sizes
    assert [r.component_id for r in rows] == groups
    assert [r.kept for r in rows] == [g == i for i, g in enumerate(groups)]


def test_large_groups_are_split_into_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    texts = varied_texts(80)
    rows = near_duplicates.near_duplicate_groups(documents(texts), width=5).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == expected_groups(texts, 5)[1]


def test_large_groups_of_near_copies_need_few_comparisons(spark, documents, monkeypatch):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(300)]

    def copy(edits: int) -> str:
        words = base[:]
        for place in draw.sample(range(300), edits):
            words[place] = f"x{draw.randrange(10**6)}"
        return " ".join(words)

    # Made-up texts: near copies, and a few that resemble them too little for a link.
    texts = [copy(3) for _ in range(200)] + [copy(14) for _ in range(6)]
    sent, compared = [], near_duplicates.compared

    def counted(docs, placed, *rest):
        sent.append(placed.selectExpr("coalesce(sum(last - first + 1), 0)").first()[0])
        return compared(docs, placed, *rest)

    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 10)
    monkeypatch.setattr(near_duplicates, "compared", counted)
    rows = near_duplicates.near_duplicate_groups(documents(texts), width=5).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == expected_groups(texts, 5)[1]
    # All pairs of the 21 blocks would take each text to 21 tasks.
    assert sum(sent) < 5 * len(texts)


def test_candidate_links_grow_with_the_sets_of_a_group(documents, monkeypatch):
    """80 made-up near copies share bands in nearly all pairs."""
    draw, found = random.Random(5), []

    def counted(links, own=near_duplicates.connected_components):
        found.append(links.distinct().count())
        return own(links)

    monkeypatch.setattr(near_duplicates, "connected_components", counted)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(80):
        copy = base[:]
        for _ in range(2):
            copy[draw.randrange(300)] = f"x{i}"
        texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicate_groups(documents(texts), width=5).collect()
    assert {r.component_id for r in rows} == {0}
    assert 79 <= found[0] <= 2 * 80, found


def test_sketches_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(2)
    every = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    for a, b in ((every[:1000], every[200:1200]), (every[:20], every[5:25]), (every[:3], every[:3])):
        agree = (near_duplicates.sketch(a) == near_duplicates.sketch(b)).mean()
        assert abs(agree - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.08


def test_tables_without_rows(spark, data_dir):
    folder = data_dir([])
    assert near_duplicates.document_groups(spark, folder).count() == 0
    assert fingerprints.edited_likeness(spark, folder).count() == 0


def likeness(a: str, b: str) -> float:
    x, y = Counter(WORDS.findall(a)), Counter(WORDS.findall(b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_fingerprints_follow_weighted_similarity(spark, data_dir):
    texts = varied_texts(150)
    rows = {r.doc_id: r for r in fingerprints.edited_likeness(spark, data_dir(texts)).collect()}
    assert len(rows) == len(texts)
    off, prints = [], {}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
        if WORDS.search(text) and WORDS.search(edited):
            off.append(rows[i].near_edited - likeness(text, edited))
    assert abs(np.mean(off)) < 0.05 and np.std(off) < 0.1


def test_fingerprints_of_rows_that_share_an_id_or_have_none(spark, data_dir):
    texts = ["a b c d", "e f g h", "i j k l", "m n o p", None]
    rows = fingerprints.edited_likeness(spark, data_dir(texts, [7, 7, None, None, 3])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 7), (0, 7), (3, 0), (7, 7), (7, 7)]
    assert len({r.fingerprint for r in rows}) == 5

    def edited(order):
        pairs = zip(order, [*order[1:], order[0]], strict=True)
        return sorted(hashlib.sha256((a[: len(a) - len(a) // 2] + b[: len(a) // 2]).encode()).hexdigest() for a, b in pairs)

    # Rows that tie may come in either order.
    same, missing = texts[:2], texts[2:4]
    orders = [[*x, "", *y] for x in (same, same[::-1]) for y in (missing, missing[::-1])]
    assert sorted(r.edited_sha256 for r in rows) in [edited(order) for order in orders]
