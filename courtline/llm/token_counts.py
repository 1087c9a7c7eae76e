"""Token counts of whole texts.

The encoder runs in Arrow batches inside the tasks and hands back lengths only,
never ids. Rows are taken in groups of about equal bytes, and a very long text
is encoded in pieces cut at spaces, so memory follows the longest word rather
than the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table, read_vocabulary
from courtline.llm.word_encoder import byte_balanced, encoder_for

CONTEXT_TOKENS = 2048


def with_token_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``vocabulary`` is the text of a `tokenizers` file whose tokenizer drops
    white space. Null and empty texts have no bytes and no tokens. Columns
    named ``n_bytes`` or ``n_tokens`` are replaced; all others are kept.
    """
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    schema = docs.select(*kept).schema.add("n_bytes", "long").add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).cast(pa.int64())
            for start, end in byte_balanced(sizes.to_pylist()):
                rows = batch.slice(start, end - start)
                counts = [encoder.count(t) for t in rows.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), sizes.slice(start, end - start), pa.array(counts, pa.int64())],
                    [*kept, "n_bytes", "n_tokens"],
                )

    return docs.select(*kept, text).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, read_vocabulary("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
