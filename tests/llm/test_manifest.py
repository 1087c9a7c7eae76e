"""Merkle manifests against a tree built row by row in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from courtline.llm.merkle_manifest import lower_ascii, manifest_proofs, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(hashes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The top digest, and for every leaf the runs that it passes with its place in each."""
    paths, level = [[] for _ in hashes], [(h, [i]) for i, h in enumerate(hashes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 8):
            run = level[start : start + 8]
            for place, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf].append(([h for h, _ in run], place))
            above.append((sha(*(h for h, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        level = above
    return level[0][0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    """``id, leaf, subroot, root, proof, folded`` of rows ``id, group, leaf, presented``."""
    groups = sorted({g for _, g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups]
    trees = [climb([r[2] for r in own]) for own in members]
    root, tops = climb([top for top, _ in trees])
    out = []
    for own, (subroot, paths), top in zip(members, trees, tops, strict=True):
        for (key, _, leaf, folded), path in zip(own, paths, strict=True):
            siblings = []
            for run, place in path + top:
                siblings += run[:place] + run[place + 1 :]
                folded = sha(*run[:place], folded, *run[place + 1 :])
            out.append((key, leaf, subroot, root, sha(*siblings), folded))
    return out


def proofs(spark, rows: list[tuple]) -> list[tuple]:
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, presented string")
    df = df.withColumns({"leaf": F.unhex("leaf"), "presented": F.unhex("presented"), "hash": F.lit("own column"), "n": F.lit(7)})
    found = manifest_proofs(df, "lang").collect()
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    return [tuple(r)[:6] for r in found]


def order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def test_proofs_match_a_plain_tree(spark):
    """Groups of 1, 8, 9 and 70 rows, one without a name; a null id, a repeated id and a repeated row; every fifth row is altered."""
    rows = [(i, lang, sha(lang or "", str(i))) for lang, n in (("de", 1), ("en", 70), ("é", 8), (None, 9)) for i in range(n)]
    rows += [(None, "en", sha("none")), (3, "en", sha("again")), (3, "en", sha("again"))]
    rows = [(*r, sha("altered") if n % 5 == 0 else r[2]) for n, r in enumerate(rows)]
    found = proofs(spark, rows)
    assert order([r for r in found if r[1] != sha("again")]) == order([r for r in expected(rows) if r[1] != sha("again")])
    assert len(found) == len(rows)


def test_a_single_row_is_its_own_root(spark):
    leaf = sha("only")
    assert proofs(spark, [(5, "en", leaf, leaf)]) == [(5, leaf, leaf, leaf, sha(), leaf)]
    assert proofs(spark, [(5, "en", leaf, sha("other"))]) == [(5, leaf, leaf, leaf, sha(), sha("other"))]


def test_no_rows_give_no_proofs(spark):
    assert proofs(spark, []) == []


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (1, "é", None)], "a int, b string, c string")
    found = [bytes(r[0]).hex() for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [sha("1:1-2:é"), sha("1:10:2:é"), sha("1:12:é-")]


def test_only_ascii_capitals_are_lowered(spark):
    rows = spark.createDataFrame([("ABC z",), ("ÀB İ",), (None,), ("",)], "t string")
    assert [r[0] for r in rows.select(lower_ascii(F.col("t"))).collect()] == ["abc z", "Àb İ", None, ""]
