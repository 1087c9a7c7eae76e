"""Fixtures of the corpus tests: small tables built by the tests, and files of public tokenizers."""

from __future__ import annotations

import pytest

from courtline.llm.tables import share_package

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture
def documents(spark):
    """Builds a table like ``documents`` from texts; ids count from 0."""
    share_package(spark)

    def build(texts, ids=None, **columns):
        rows = [
            (i, t, None, "web", len(t or "")) for i, t in zip(ids or range(len(texts)), texts, strict=True)
        ]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture
def data_dir(documents, scratch_dir):
    """Stores such a table in a data folder and returns the folder."""

    def build(texts, ids=None):
        documents(texts, ids).write.parquet(f"{scratch_dir}/documents.parquet")
        return scratch_dir

    return build
