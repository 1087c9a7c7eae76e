"""Scans of landed feed responses and of the hand-kept alias table.

A data folder holds one Parquet table per landed source (``book_polls``,
``scoreboard_polls``, ``log_polls``, ``slug_aliases``). Each response row
carries its raw payload text; ``parse_payload`` decodes it with a declared
schema, every leaf as text, and records whether the text was one complete
JSON document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.schemas import CORRUPT, LANDED


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landed table with its declared schema (column pruning and filters reach the scan)."""
    return spread_landed(spark.read.schema(LANDED[table]).parquet(f"{data_dir.rstrip('/')}/{table}.parquet"))


def spread_landed(df: DataFrame) -> DataFrame:
    """Spread landed rows over ``spark.courtline.landedPartitions`` tasks; left as scanned where that is unset.

    Decoding JSON is the costliest step and runs where the rows are read. The
    setting helps where a few large unsplittable files would keep most cores
    idle; it shuffles the payload text once.
    """
    partitions = df.sparkSession.conf.get("spark.courtline.landedPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def read_book_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "book_polls")


def read_scoreboard_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "scoreboard_polls")


def read_log_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "log_polls")


def read_slug_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "slug_aliases")


def decode_payload(payload: Column, schema: str) -> Column:
    """Decode JSON text with ``schema`` into field ``doc``, keeping broken text in the corrupt field.

    The text is read as the one value of a surrounding object. Alone, the parser
    would stop after the first value and accept blank text, text after the
    document or a second document.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    return F.from_json(wrapped(payload), f"doc struct<{schema}>, {CORRUPT} string", options)


def wrapped(payload: Column) -> Column:
    return F.concat(F.lit('{"doc":'), payload, F.lit("}"))


def is_parsable(payload: Column, decoded: Column) -> Column:
    """True when ``payload`` is one complete JSON document.

    ``from_json`` fills the corrupt-record field both for broken text and for a
    value of the wrong shape (an object where a list is declared). Only rows it
    flags are parsed a second time, with ``try_parse_json``, to tell the two
    apart, so a well-formed document with an odd field is classified by its
    content rather than as unparsable.
    """
    return (
        F.when(payload.isNull(), F.lit(False))
        .when(decoded[CORRUPT].isNull(), F.lit(True))
        .otherwise(F.try_parse_json(wrapped(payload)).isNotNull())
    )


def with_parsed_payload(rows: DataFrame, schema: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``doc`` and ``parsable``, the payload decoded exactly once per row.

    The decoded struct is produced by a one-row generator, which the optimizer
    cannot inline into each later field access; without it every use of a
    field would decode the payload text again.
    """
    one = F.array(F.struct(decode_payload(F.col("payload"), schema).alias("decoded")))
    decoded = rows.select(*keep, F.inline(one))
    return decoded.select(
        *keep, F.col("decoded")["doc"].alias("doc"), is_parsable(F.col("payload"), F.col("decoded")).alias("parsable")
    )
