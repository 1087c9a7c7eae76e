"""The corpus pipeline end to end on a small stored table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, data_root):
    folder = str(data_root / "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs, counts = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == documents.dtypes
        docs = spark.createDataFrame(docs.collect(), documents.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[1] > 0
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {d for row in packed for d in row.doc_ids} == {row.doc_id for row in docs.collect()}
    assert all(len(row.ids) == 4 * row.n_tokens == 4 * sum(row.lengths) for row in packed)


def test_one_row_per_group_is_kept_whatever_the_ids(spark, documents):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    texts = [first, first, second, third, third, third, fourth, fourth, None]
    docs = documents(texts, [7, 7, None, None, 9, 8, None, None, None])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(7, first), (None, second), (8, third), (None, fourth), (None, None)], key=str
    )
