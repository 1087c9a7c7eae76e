"""Near-duplicate documents by fast similarity sketches, banding and an exact check.

1. Documents with equal shingle sets become one; its id is the smallest.
2. Every set gets a sketch. Each round hashes all shingles into bins and keeps
   the smallest value per bin, later rounds only filling bins that are still
   empty, and the last rounds give every bin its own hash. So every coordinate
   is filled, and the share of equal coordinates concentrates around the
   similarity. Runs of coordinates (bands) are hashed; two sets of similarity
   0.8 share none of the 80 bands with a probability of about 4 in 10 million.
3. Sets that share a band are joined into candidate groups through the band's
   smallest id, never pair by pair, with about one link per set.
4. Inside a group all links are settled on the full sets. A task compares two
   blocks of bounded size with matrix products and returns a chain of links, at
   most one per document, that keeps the block's components. Nothing is capped:
   a larger group gets more blocks. There, documents that earlier blocks have
   connected are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.shingles import BASE, mixed, shingle_sets
from courtline.llm.tables import read_table
from courtline.sources.tables import new_run_dir, write_table

BANDS, ROWS = 80, 8
COORDINATES = BANDS * ROWS
PERCENT = 80
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1_000_000
COLUMNS_AT_ONCE = 4096


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """The fast similarity sketch of a non-empty set: ``size`` numbers, each with its round in the high bits."""
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    low = np.uint64((1 << 48) - 1)
    # As many rounds at once as fill all bins in most cases; more rounds never change a filled bin.
    at_once = max(1, int(size * (np.log(size) + 2) / len(shingles)))
    done = 0
    while done < size:
        rounds = np.arange(done, min(size, done + at_once), dtype=np.uint64)
        drawn = mixed(shingles[None, :] + (rounds[:, None] + np.uint64(1)) * np.uint64(BASE))
        place = ((drawn >> np.uint64(48)) * np.uint64(size) >> np.uint64(16)).astype(np.int64)
        np.minimum.at(bins, place.ravel(), ((drawn & low) | (rounds[:, None] << np.uint64(48))).ravel())
        done += len(rounds)
        if (bins >> np.uint64(48)).max() < done:
            return bins
    empty = np.flatnonzero(bins == np.iinfo(np.uint64).max).astype(np.uint64)
    for i, salt in zip(empty, (empty + np.uint64(size + 1)) * np.uint64(BASE), strict=True):  # a bin that draws from all
        bins[i] = (i + np.uint64(size)) << np.uint64(48) | (mixed(shingles + salt) & low).min()
    return bins


def band_keys(sketched: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a sketch."""
    rows = sketched.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(BASE) + rows[:, i])
    return keys.view(np.int64)


def with_set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Rows ``id, n_shingles, digest, bands`` of ``id, text`` rows; the digest is null for a text without words."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), width)
            # Two sums over mixed shingles: 128 bits that identify the set.
            marks = [
                None if not len(s) else mixed(s).sum(dtype=np.uint64).tobytes() + mixed(s ^ np.uint64(BASE)).sum(dtype=np.uint64).tobytes()
                for s in sets
            ]
            bands = [None if not len(s) else band_keys(sketch(s)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(marks, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "digest", "bands"],
            )

    return docs.mapInArrow(digest, "id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``a`` with every set of ``b``."""
    every = np.concatenate([*a, *b])
    owner = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in (*a, *b)])
    _, column, times = np.unique(every, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one set adds nothing
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(a), len(b)), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        held = np.zeros((len(a) + len(b), min(COLUMNS_AT_ONCE, width - start)), np.float32)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        counts += held[: len(a)] @ held[len(a) :].T
    return counts


def chain_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links of each id to the smallest of its component, given links by position."""
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label[left], label[right])
        following = label.copy()
        np.minimum.at(following, left, least)
        np.minimum.at(following, right, least)
        following = following[following]
        if (following == label).all():
            break
        label = following
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return list(zip(ids[moved].tolist(), ids[label[moved]].tolist(), strict=True))


def block_links(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets of two blocks (``side`` 0 and 1), or within one block (``side`` 0 alone)."""
    order = np.lexsort((ids, side))
    ids, side, sets = ids[order], side[order], [sets[i] for i in order]
    cut = int(np.searchsorted(side, 1))
    a, b, shift = (sets[:cut], sets[cut:], cut) if 0 < cut < len(sets) else (sets, sets, 0)
    shared = shared_counts(a, b)
    sizes = np.array([len(s) for s in sets])
    union = sizes[: len(a), None] + sizes[None, shift : shift + len(b)] - shared
    left, right = np.nonzero((100 * shared >= percent * union) & (shared > 0))
    return chain_links(ids, left, right + shift)


def n_blocks(sets: str, shingles: str) -> Column:
    """Number of blocks that so many sets with so many shingles need, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.col(sets) / BLOCK_SETS), F.ceil(F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def compared(docs: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows ``a, b`` that connect the similar documents of every two blocks that meet.

    ``docs`` has ``id, text``; ``placed`` has ``id, component, own, first, last``:
    a document's group, its block there and the blocks that this one meets.
    ``placed`` should be a stored table, so that Spark knows its size before it
    plans the join: texts are shuffled only where it is too large to broadcast.
    """
    # Two blocks meet in one task (lower block, higher block).
    others = F.transform(F.sequence("first", "last"), lambda j: F.struct(
        F.least("own", j).alias("lo"), F.greatest("own", j).alias("hi"), (F.col("own") > j).cast("int").alias("side")
    ))
    tasks = docs.join(placed, "id").select("id", "text", "component", F.inline(others))
    keys = ["component", "lo", "hi"]
    tasks = tasks.repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sides, sets = None, [], [], []

        def links() -> list[tuple[int, int]]:
            return block_links(np.array(ids), np.array(sides), sets, percent) if len(ids) > 1 else []

        for batch in batches:
            found = []
            rows = zip(*(batch.column(c).to_pylist() for c in [*keys, "id", "side"]), shingle_sets(batch.column("text"), width), strict=True)
            for component, lo, hi, doc, side, shingles in rows:
                if (component, lo, hi) != key:
                    found += links()
                    key, ids, sides, sets = (component, lo, hi), [], [], []
                ids.append(doc)
                sides.append(side)
                sets.append(shingles)
            yield link_batch(found)
        yield link_batch(links())

    return tasks.mapInArrow(compare, "a bigint, b bigint")


def exact_links(docs: DataFrame, groups: DataFrame, bands: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows ``a, b`` that connect exactly the documents of each group whose sets are similar enough.

    ``docs`` has ``id, text``; ``groups`` has ``id, component, n_shingles``;
    ``bands`` has ``id, bands``. A group that fits a block is compared in full.
    In a larger one, documents meet in two random divisions into blocks, which
    connects most near copies; only what these leave open is compared further.
    """
    folder = new_run_dir(docs.sparkSession, "links")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    groups = groups.join(sizes.select("component", n_blocks("n", "s").alias("blocks")), "component")

    def divided(members: DataFrame, salt: int) -> DataFrame:
        own = F.pmod(F.xxhash64("id", F.lit(salt)), "blocks").cast("int")
        return members.select("id", "component", "n_shingles", "blocks", *(own.alias(c) for c in ("own", "first", "last")))

    placed = write_table(divided(groups, 0), f"{folder}/placed")
    links = write_table(compared(docs, placed, width, percent), f"{folder}/links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    again = write_table(divided(large, 1), f"{folder}/placed_again")
    links = links.union(write_table(compared(docs, again, width, percent), f"{folder}/links_again"))
    inside = links.join(again.select(F.col("id").alias("a")), "a", "left_semi")
    parts = connected_components(inside).select("id", F.col("component").alias("part"))
    parts = again.join(parts, "id", "left").select("id", "component", "n_shingles", F.coalesce("part", "id").alias("part"))
    parts = write_table(parts, f"{folder}/parts")
    rest = write_table(open_blocks(parts, bands), f"{folder}/open")
    return links.union(compared(docs, rest, width, percent))


def open_blocks(parts: DataFrame, bands: DataFrame) -> DataFrame:
    """Blocks in which documents meet that share a band but are not connected yet.

    ``parts`` has ``id, component, n_shingles, part``; documents of one part are
    connected. The largest part of each group has blocks of its own, which meet
    those of the other parts but not each other.
    """
    held = bands.join(parts.select("id", "part"), "id").select("id", "part", F.explode("bands").alias("band"))
    mixed_bands = held.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    rest = parts.join(held.join(mixed_bands, "band", "left_semi"), "id", "left_semi")
    sizes = rest.groupBy("component", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    sizes = sizes.groupBy("component").agg(F.max(F.struct("n", "s", "part")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    sizes = sizes.select(
        "component", F.col("main.part").alias("main"), n_blocks("main.n", "main.s").alias("inner"),
        F.expr("n - main.n").alias("n"), F.expr("s - main.s").alias("s"),
    ).select("component", "main", "inner", n_blocks("n", "s").alias("outer"))
    in_main, spread = F.col("part") == F.col("main"), F.xxhash64("id")
    return rest.join(sizes, "component").select(
        "id",
        "component",
        F.when(in_main, F.pmod(spread, "inner")).otherwise(F.col("inner") + F.pmod(spread, "outer")).cast("int").alias("own"),
        F.when(in_main, F.col("inner")).otherwise(0).alias("first"),
        (F.col("inner") + F.col("outer") - 1).alias("last"),
    )


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def candidate_links(met: DataFrame) -> DataFrame:
    """Rows ``a, b`` that connect each ``id`` with every ``first`` it stands beside in ``met``.

    An id links to the smallest of its firsts only, and its other firsts link to
    that one too. In a group of similar sets these are the same few for all, so
    links grow with the number of sets, not with the pairs of sets that share a band.
    """
    lowest = F.min("first").over(Window.partitionBy("id"))
    met = met.select("id", "first", lowest.alias("low"))
    own = met.select(F.col("id").alias("a"), F.col("low").alias("b"))
    return own.union(met.select("first", "low")).where("a <> b").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = PERCENT) -> DataFrame:
    """Rows ``key, n_shingles, component_id``: the smallest key reachable over links between similar documents.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more. Keys are integers; of rows that
    repeat a key each is returned, and linked ones share a component. Texts
    without a word are linked with nothing.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    folder = new_run_dir(docs.sparkSession, "near_duplicates")
    digests = write_table(with_set_digests(docs, width), f"{folder}/digests")
    # Equal sets: one row per set goes on, under its smallest id.
    sets = digests.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("set_id"), F.first("n_shingles").alias("n_shingles")
    )
    sets = write_table(sets, f"{folder}/sets")
    bands = digests.join(sets, (F.col("id") == F.col("set_id")) & digests["digest"].eqNullSafe(sets["digest"]), "left_semi")
    # Both the smallest id per band and the links to it read this one shuffle of two numbers a row.
    keyed = bands.select("id", F.explode("bands").alias("band")).repartition("band")
    firsts = keyed.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    groups = connected_components(candidate_links(keyed.join(firsts, "band").select("id", "first")))
    groups = groups.join(sets.select(F.col("set_id").alias("id"), "n_shingles"), "id")
    groups = write_table(groups, f"{folder}/groups")
    linked = connected_components(exact_links(docs, groups, bands.select("id", "bands"), width, percent))
    named = sets.join(linked, F.col("set_id") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "set_id").alias("component")
    )
    return digests.join(named, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, over four-word shingles; the smallest id of each group is kept."""
    grouped = near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))
