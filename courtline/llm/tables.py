"""Scans of the text tables of a data folder, and the folder of tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir`` (any path that Spark's readers can open)."""
    share_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    Workers start in their own folder. Where the package is not installed on
    the executors, ship it with ``--py-files`` as usual.
    """
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in (root, *paths) if p)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file, read once on the driver and shipped to the tasks.

    Executors need no copy of the file. Vocabularies have a fixed size of a few
    megabytes, whatever the size of the corpus.
    """
    return Path(vocabulary_path(name, folder)).read_text(encoding="utf-8")
