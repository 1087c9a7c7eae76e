"""A Merkle manifest of a dataset, and the proof of every row against its root.

Rows are leaves. Every eight consecutive nodes become their parent, first
within each group of rows (say, a language) up to its subroot, then the
subroots up to the root. All digests are SHA-256 of the concatenated inputs,
digests among them as lower-case hex text.

The manifest is a table of nodes, written level by level:

``node``     the node's name: tree, height and number
``parent``   name of its parent, null for the root
``place``    its place among the parent's children, from 0
``hash``     its digest
``run``      the digests of its children, end to end (those of a group of one row: the row itself)
``subroot``  whether it closes a group

A recursive query climbs from the leaves to the root. At each node it appends
the siblings to the proof and folds the presented digest of each leaf into the
next one. Leaves with the same parent have all higher siblings in common, so
they climb as one row that holds these once, next to a digest per leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_table
from courtline.sources.tables import new_run_dir, write_table

ARITY = 8
SUBROOTS = -1  # number of the tree over the groups' subroots
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

CLIMB = """
WITH RECURSIVE climb (run, leaves, above, parent, place, subroot, root) AS (
    SELECT n.run,
           transform(s.leaves, x -> named_struct('doc_id', x.doc_id, 'place', x.place, 'folded',
               if(n.height = 0, x.presented,
                  unhex(sha2(lower(hex(overlay(n.run PLACING x.presented FROM 32 * x.place + 1))), 256))))),
           X'', n.parent, n.place, if(n.subroot, n.hash, NULL), n.hash
    FROM {starts} s JOIN {nodes} n ON n.node = s.node
    UNION ALL
    SELECT c.run,
           transform(c.leaves, x -> named_struct('doc_id', x.doc_id, 'place', x.place, 'folded',
               unhex(sha2(lower(hex(overlay(n.run PLACING x.folded FROM 32 * c.place + 1))), 256)))),
           concat(c.above, overlay(n.run PLACING X'' FROM 32 * c.place + 1 FOR 32)),
           n.parent, n.place, coalesce(c.subroot, if(n.subroot, n.hash, NULL)), n.hash
    FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT * FROM (SELECT * FROM climb LIMIT ALL) WHERE parent IS NULL
"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in order: '-' for null, else the number of UTF-8 bytes, ':' and the value as text."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def numbered(rows: DataFrame, folder: str, group: list[str], order: list[str]) -> DataFrame:
    """Add ``pos``, a row's place in its group by ``order`` from 0, ``n``, the group's rows, and the group's number ``tree``.

    Groups are numbered in ascending order. Rows are dealt out by ranges of
    (group, order), so a large group is spread over many tasks; only one row per
    task and group is summed across tasks.
    """
    keys = [*group, *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    part = F.shiftright("_row", 33)
    ordered = write_table(ordered.withColumn("_part", part), f"{folder}/ordered")
    runs = ordered.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*group or [F.lit(0)])
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *(F.col(c).alias(f"_{c}") for c in group),
        F.col("_part").alias("_in"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("n"),
        F.min("_first").over(whole).alias("tree"),
    )
    runs = write_table(runs, f"{folder}/runs")  # stored, so that its size is known and rows are shuffled only if it is large
    same = F.col("_part") == F.col("_in")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    placed = ordered.join(runs, same).withColumn("pos", F.col("_row") + F.col("_shift"))
    return placed.select(*rows.columns, "tree", "pos", "n")


def node_name(height: int, number: Column) -> Column:
    return F.concat_ws("/", "tree", F.lit(height), number.cast("bigint"))


def grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Store the levels above ``leaves`` (``tree, pos, n, hash``) and return them, each with ``height`` and ``run`` too."""
    most, height, levels = leaves.agg(F.max("n")).first()[0] or 0, 0, []
    level = leaves
    while most > 1:
        height, most = height + 1, -(-most // ARITY)
        runs = level.where("n > 1").groupBy("tree", F.floor(F.col("pos") / ARITY).alias("up")).agg(
            F.ceil(F.first("n") / ARITY).alias("n"), F.array_sort(F.collect_list(F.struct("pos", "hash"))).alias("run")
        )
        joined = F.aggregate("run", F.lit(b""), lambda all_, x: F.concat(all_, x["hash"]))
        runs = runs.select("tree", F.col("up").alias("pos"), "n", joined.alias("run"), F.lit(height).alias("height"))
        runs = runs.withColumn("hash", F.unhex(F.sha2(F.lower(F.hex("run")), 256)))
        level = write_table(runs, f"{folder}/{height}")
        levels.append(level)
    return levels


def build_manifest(leaves: DataFrame, folder: str) -> DataFrame:
    """Store the node table over numbered ``leaves`` (``tree, pos, n, hash``) in ``folder`` and return it."""
    levels = grow(leaves, f"{folder}/levels")
    closed = ["tree", "height", "run", "hash"]
    tops = leaves.where("n = 1").select("tree", F.lit(0).alias("height"), F.col("hash").alias("run"), "hash")
    for level in levels:
        tops = tops.unionByName(level.where("n = 1").select(*closed))
    # The subroots, in the order of their groups, are the leaves of the last tree.
    tops = numbered(tops.withColumnRenamed("tree", "group"), f"{folder}/subroots", [], ["group"])
    tops = tops.withColumn("tree", F.lit(SUBROOTS).cast("bigint"))

    def linked(level: DataFrame, name: Column, height: int, subroot: bool) -> DataFrame:
        inner = F.col("n") > 1
        return level.select(
            name.alias("node"),
            F.when(inner, node_name(height + 1, F.floor(F.col("pos") / ARITY))).alias("parent"),
            F.when(inner, F.col("pos") % ARITY).cast("int").alias("place"),
            "hash", "run", F.lit(subroot).alias("subroot"), "height",
        )

    nodes = linked(tops, F.concat_ws("/", "group", "height", F.lit(0)), 0, True)
    for height, level in enumerate(levels, 1):
        nodes = nodes.unionByName(linked(level.where("n > 1"), node_name(height, F.col("pos")), height, False))
    for height, level in enumerate(grow(tops, f"{folder}/top"), 1):
        nodes = nodes.unionByName(linked(level, node_name(height, F.col("pos")), height, False))
    return write_table(nodes, f"{folder}/nodes")


def manifest_proofs(rows: DataFrame, group: str, key: str = "doc_id") -> DataFrame:
    """Build the manifest over ``key, group, leaf, presented`` rows and prove every ``presented`` digest against its root.

    Leaves stand in ascending order of ``key`` within their group; rows that
    share a key follow their digests, and a null key or group comes first.
    Returns one row per row: ``key, leaf, subroot, root, proof_sha256`` (digest of
    all siblings from the leaf up, left to right), ``folded_root`` and
    ``verified``, true when the folded digest is the root. No rows give no rows.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "merkle")
    rows = rows.select(F.col(key).alias("doc_id"), F.col(group).alias("group"), F.col("leaf").alias("hash"), "presented")
    leaves = numbered(write_table(rows, f"{folder}/digests"), f"{folder}/leaves", ["group"], ["doc_id", "hash", "presented"])
    leaves = write_table(leaves, f"{folder}/numbered")
    nodes = build_manifest(leaves, folder)
    inner = F.col("n") > 1
    at = F.when(inner, node_name(1, F.floor(F.col("pos") / ARITY))).otherwise(node_name(0, F.lit(0)))
    leaf = F.struct("doc_id", F.when(inner, F.col("pos") % ARITY).otherwise(0).cast("int").alias("place"), "presented")
    starts = leaves.groupBy(at.alias("node")).agg(F.collect_list(leaf).alias("leaves"))
    climbed = spark.sql(CLIMB, starts=starts, nodes=nodes).select("run", "above", "subroot", "root", F.inline("leaves"))
    text = lambda digest: F.lower(F.hex(digest))
    own = F.expr("substring(run, 32 * place + 1, 32)")
    siblings = F.concat(F.expr("overlay(run PLACING X'' FROM 32 * place + 1 FOR 32)"), F.col("above"))
    return climbed.select(
        F.col("doc_id").alias(key),
        text(own).alias("leaf"),
        text(F.col("subroot")).alias("subroot"),
        text(F.col("root")).alias("root"),
        F.sha2(text(siblings), 256).alias("proof_sha256"),
        text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def tampered_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the manifest of all, after the capitals of about a third were lost.

    Documents whose id has a CRC-32 divisible by 3 are presented in lower case;
    those with capitals fail, all others verify.
    """
    docs = read_table(spark, data_dir, "documents")
    head, text = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col("text")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = row_digest(*head, text)
    presented = F.when(altered, row_digest(*head, lower_ascii(text))).otherwise(leaf)
    return manifest_proofs(docs.select("doc_id", "lang", leaf.alias("leaf"), presented.alias("presented")), "lang")
