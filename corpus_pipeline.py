"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir). It works on all that the
stage before it kept; its result is stored as Parquet and read again as the
next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import line_quality, near_duplicates, packing, toxicity
from courtline.llm.tables import read_table, read_vocabulary, share_package
from courtline.sources.tables import new_run_dir, write_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that lose too much by it or fail as a whole."""
    return line_quality.clean_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that are more likely toxic than not."""
    share_package(spark)
    model = toxicity.train_on_tables(spark, data_dir)
    return toxicity.with_toxicity(docs, model).where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id.

    Of rows that share this id one is kept. Documents without an id count as last, so one is kept where no other has an id.
    """
    share_package(spark)
    # Rows are told apart by a number, as ids can be missing or repeat; stored, so that it stays the same in all steps.
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    numbered = write_table(numbered, f"{new_run_dir(spark, 'numbered')}/documents")
    groups = near_duplicates.near_duplicate_groups(numbered, key="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = numbered.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return numbered.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of up to 4,096 ids with the documents that each holds."""
    share_package(spark)
    placed = packing.pack_documents(docs, read_vocabulary("word_bpe_49k.json"), end_id=2, with_ids=True)
    return packing.packed_sequences(placed)


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir`` and return the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
