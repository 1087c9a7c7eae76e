"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighted by how often it occurs. For every
coordinate of the fingerprint each word draws two gamma variates and a uniform
one from its hash alone; the word with the smallest value, together with its
rounded weight, is the sample. Two documents agree in a coordinate with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones. Everything is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.columns import words
from courtline.llm.tables import read_table
from courtline.sources.tables import new_run_dir, write_table

# More samples estimate more finely: the standard deviation is at most 0.09.
SAMPLES = 32
LOW_32 = (1 << 32) - 1


def variates(k: Column) -> dict[str, Column]:
    """The draws of a word for sample ``k``, from hashes of ``term``: ``r`` and ``c`` are gamma(2, 1), ``shift`` uniform."""

    def uniforms(salt: int) -> tuple[Column, Column]:
        bits = F.xxhash64("term", k, F.lit(salt))
        return (bits.bitwiseAND(LOW_32) + 1) / (2.0**32 + 1), (F.shiftrightunsigned(bits, 32) + 1) / (2.0**32 + 1)

    (a, b), (c, d), (shift, _) = uniforms(0), uniforms(1), uniforms(2)
    return {"r": -F.log(a * b), "log_c": F.log(-F.log(c * d)), "shift": shift}


def sample(r: Column, log_c: Column, shift: Column, log_weight: Column) -> Column:
    """A word's value for one sample in the high bits, the identity of (word, rounded weight) in the low 32.

    The least such number over a document's words is the document's sample.
    """
    level = F.floor(log_weight / r + shift)
    value = log_c - r * (level - shift + 1)
    # Values lie within a few hundred of zero; more of the range than that is never used.
    high = F.greatest(F.lit(0.0), F.least(F.lit(1023.0), value + 512)) * (1 << 21)
    identity = F.col("term").bitwiseXOR(level).bitwiseAND(LOW_32)
    return F.when(log_weight.isNotNull(), F.shiftleft(high.cast("bigint"), 32).bitwiseOR(identity))


def fingerprint_bags(bags: DataFrame, key: str, weights: list[str], samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of weighted bags of words: one row per ``key`` with an array of ``samples`` numbers per weight.

    ``bags`` has rows ``key, term, *weights`` with each term once per key. A
    weight of 0 leaves the term out of that bag; an empty bag has a null
    fingerprint. Several weights share the words' draws, which is most of the work.
    """
    # One row per word and sample keeps the generated code small enough to be compiled.
    rows = bags.select(
        key, "term", *(F.log(F.nullif(w, F.lit(0))).alias(w) for w in weights),
        F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("k"),
    )
    drawn = rows.select("*", *(v.alias(n) for n, v in variates(F.col("k")).items()))
    least = drawn.groupBy(key, "k").agg(
        *(F.min(sample(F.col("r"), F.col("log_c"), F.col("shift"), F.col(w))).alias(w) for w in weights)
    )
    # Sorted by k, the first field; a bag without words has only nulls.
    ordered = least.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("k", *weights))).alias("s"))

    def signature(w: str) -> Column:
        return F.when(F.get("s", 0)[w].isNotNull(), F.transform("s", lambda x: x[w].bitwiseAND(LOW_32))).alias(w)

    return ordered.select(key, *(signature(w) for w in weights))


def as_text(signature: str) -> Column:
    """A signature as hexadecimal text, eight digits per sample; empty for a text without words."""
    digits = F.transform(signature, lambda x: F.lpad(F.hex(x), 8, "0"))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples: 1 when neither text has a word, 0 when only one has."""
    equal = F.aggregate(
        F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda n, x: n + x
    )
    return F.when(F.col(a).isNull() & F.col(b).isNull(), 1.0).otherwise(F.coalesce(equal / F.size(a), F.lit(0.0)))


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Rows ``key, signature`` of whole texts; null for texts without a word.

    Keys should be unique: rows that share a key count as one text.
    """
    found = docs.select(key, F.explode(words(F.coalesce(text, F.lit("")))).alias("w")).select(key, F.xxhash64("w").alias("term"))
    bags = found.groupBy(key, "term").agg(F.count("*").alias("signature"))
    return docs.select(key).join(fingerprint_bags(bags, key, ["signature"], samples), key, "left")


def following_documents(docs: DataFrame, path: str) -> DataFrame:
    """Rows ``place, n_chars, next_place``: the document that follows each one in descending order of id.

    ``docs`` has ``place, n_chars``. A place starts with the id; its other fields
    tell rows apart that share an id or have none, and the latter come last.
    The first document follows the last. Rows are laid out in ranges in a table
    at ``path``; only one row per range meets in one task.
    """
    ranges = docs.repartitionByRange("place")
    ranges = write_table(ranges.withColumn("part", F.spark_partition_id()), path)
    below, everything = Window.orderBy(F.desc("part")), Window.partitionBy()
    edges = ranges.groupBy("part").agg(F.max("place").alias("first"))
    edges = edges.select("part", F.coalesce(F.lead("first").over(below), F.max("first").over(everything)).alias("edge"))
    inside = Window.partitionBy("part").orderBy(F.desc("place"))
    near = ranges.withColumn("next", F.lead("place").over(inside)).join(edges, "part")
    return near.select("place", "n_chars", F.coalesce("next", "edge").alias("next_place"))


def edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are.

    The edited copy ends in the beginning of the next document in descending
    order of id: that replaces its last ``floor(n_chars / 2)`` characters. Rows
    that repeat an id or have none are documents of their own.
    """
    # Where a row is stored tells it apart from all others, the same way in every scan.
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = read_table(spark, data_dir, "documents")
    # Every join reads both columns of this table, so that texts are shuffled once for all of them.
    docs = docs.select(place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    order = following_documents(docs.select("place", F.length("text").alias("n_chars")), new_run_dir(spark, "fingerprints"))
    lent = order.select(F.col("next_place").alias("place"), F.col("place").alias("to_place"), F.floor(F.col("n_chars") / 2).alias("half"))
    lent = docs.join(lent, "place").select("to_place", "half", F.expr("left(text, half)").alias("lent"))
    # The stored column goes on: Spark knows that rows are dealt by it, and counts their words where they are.
    both = docs.join(lent, F.col("place") == F.col("to_place")).select(
        F.col("to_place").alias("place"),
        "text",
        F.concat(F.expr("left(text, length(text) - half)"), "lent").alias("edited"),
    )
    versions = F.array(F.struct(F.lit(0).alias("edit"), "text"), F.struct(F.lit(1).alias("edit"), F.col("edited").alias("text")))
    found = both.select("place", F.inline(versions)).select("place", "edit", F.explode(words(F.col("text"))).alias("w"))
    bags = found.select("place", "edit", F.xxhash64("w").alias("term")).groupBy("place", "term")
    counted = bags.agg(F.count_if(F.col("edit") == 0).alias("own"), F.count_if(F.col("edit") == 1).alias("changed"))
    signed = fingerprint_bags(counted, "place", ["own", "changed"])
    digests = both.select("place", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    rows = write_table(digests.join(signed, "place", "left"), new_run_dir(spark, "fingerprints"))
    following = rows.select(F.col("place").alias("next_place"), F.col("own").alias("next"))
    return rows.join(order.select("place", "next_place"), "place").join(following, "next_place").select(
        "place.doc_id",
        "n_chars",
        "edited_sha256",
        as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
    )
