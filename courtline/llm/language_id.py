"""Language identification by a convolutional network on bytes, trained in numpy.

A text is cut into windows of 256 bytes. Filters of widths 2, 3 and 4 slide over
a window, each keeps its strongest response, and a softmax over these gives the
languages' probabilities. A text's language is the one with the greatest summed
log-probability over all of its windows.

A filter's response to a pair of neighbouring bytes is a sum of two weights, so
once trained, all responses to all 65,536 pairs go into a table. Applying the
network is then two table look-ups per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table
from courtline.llm.word_encoder import byte_balanced

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
WINDOWS_AT_ONCE = 128
# The network is fitted on at most this many labelled documents, none longer than this many characters.
MAX_TRAINING_ROWS = 4000
MAX_TRAINING_CHARS = 20_000
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


def byte_windows(text: str) -> np.ndarray:
    """The text's lower-case UTF-8 bytes in rows of ``WINDOW``, the last one filled up with spaces."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    rows = np.full(max(1, -(-len(data) // WINDOW)) * WINDOW, 32, np.uint8)
    rows[: len(data)] = data
    return rows.reshape(-1, WINDOW)


@dataclass
class LanguageModel:
    """Filters by width (width x 256 x filters), the output layer, and the languages it knows."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to the first pair of bytes for all widths, and to what follows for widths 3 and 4."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(1 << 16, -1)
        first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        second = np.concatenate([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])], axis=1)
        return np.ascontiguousarray(first, np.float32), np.ascontiguousarray(second, np.float32)

    def window_scores(self, rows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Log-probability of each language for each window."""
        first, second = tables
        out = []
        for start in range(0, len(rows), WINDOWS_AT_ONCE):
            part = rows[start : start + WINDOWS_AT_ONCE].astype(np.int32)
            pairs = part[:, :-1] << 8 | part[:, 1:]
            heard = first[pairs[:, :-2]]
            heard[:, :, FILTERS:] += second[pairs[:, 2:]]
            out.append(np.maximum(heard.max(axis=1), 0))
        logits = np.concatenate(out) @ self.output + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def predict(self, texts: list[str | None], tables: tuple[np.ndarray, np.ndarray]) -> list[tuple[str, float]]:
        """Language and its probability for each whole text; ``und`` and 0 for texts without a letter."""
        windows = [byte_windows(t) if t and LETTER.search(t) else np.empty((0, WINDOW), np.uint8) for t in texts]
        counts = [len(w) for w in windows]
        if not sum(counts) or not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        scores = np.concatenate([np.zeros((1, len(self.languages))), self.window_scores(np.concatenate(windows), tables)])
        ends = np.cumsum(counts)
        sums = np.cumsum(scores, axis=0)
        answers = []
        for end, n in zip(ends, counts, strict=True):
            if not n:
                answers.append((UNKNOWN, 0.0))
                continue
            own = (sums[end] - sums[end - n]) / n
            best = int(own.argmax())
            answers.append((self.languages[best], float(np.exp(own[best]) / np.exp(own).sum())))
        return answers


def train(texts: list[str], labels: list[str], epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Fit the network with Adagrad on up to three windows of each text."""
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    rows, answers = [], []
    for text, label in zip(texts, labels, strict=True):
        own = byte_windows(text)
        for i in draw.permutation(len(own))[:3]:
            rows.append(own[i])
            answers.append(languages.index(label))
    filters = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    output = draw.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    if not rows:
        return LanguageModel(languages, filters, output, bias)
    data, target = np.stack(rows), np.array(answers)
    values = [*filters, output, bias]
    squares = [np.full_like(v, 1e-3) for v in values]
    places = np.arange(FILTERS)
    for _ in range(epochs):
        order = draw.permutation(len(data))
        for start in range(0, len(order), 64):
            batch, truth = data[order[start : start + 64]], target[order[start : start + 64]]
            pooled, at = [], []
            for width, bank in zip(WIDTHS, filters, strict=True):
                span = WINDOW - width + 1
                heard = sum(bank[i][batch[:, i : i + span]] for i in range(width))
                at.append(heard.argmax(axis=1))
                pooled.append(np.take_along_axis(heard, at[-1][:, None], axis=1)[:, 0])
            heard = np.concatenate(pooled, axis=1)
            active = np.maximum(heard, 0)
            logits = active @ output + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong = odds / odds.sum(axis=1, keepdims=True)
            wrong[np.arange(len(batch)), truth] -= 1
            wrong /= len(batch)
            back = (wrong @ output.T) * (heard > 0)
            slopes = []
            for n, (width, bank) in enumerate(zip(WIDTHS, filters, strict=True)):
                slope = np.zeros_like(bank)
                for i in range(width):  # only the bytes under each filter's strongest response matter
                    under = np.take_along_axis(batch, at[n] + i, axis=1)
                    np.add.at(slope[i], (under, places[None, :]), back[:, n * FILTERS : (n + 1) * FILTERS])
                slopes.append(slope)
            for value, square, slope in zip(values, squares, [*slopes, active.T @ wrong, wrong.sum(axis=0)], strict=True):
                square += slope**2
                value -= 0.1 * slope / np.sqrt(square)
    return LanguageModel(languages, filters, output, bias)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents whose language is never learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def train_on_documents(docs: DataFrame, rows: int = MAX_TRAINING_ROWS, chars: int = MAX_TRAINING_CHARS) -> LanguageModel:
    """Fit on a sample of at most ``rows`` documents with a known language outside the held-out third.

    Texts of more than ``chars`` characters are not in it. The sample is drawn
    by id; only texts of drawn documents are sent on.
    """
    short = F.length("text").between(1, chars)
    known = docs.where(~held_out() & F.col("lang").isNotNull() & short).select("doc_id", "text", "lang")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = known.select("doc_id").distinct().orderBy(*order).limit(rows)
    sample = known.join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).orderBy(*order).toPandas()
    return train(sample["text"].tolist(), sample["lang"].tolist())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), judged on whole texts; columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*kept)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
            for start, end in byte_balanced(sizes):
                rows = batch.slice(start, end - start)
                languages, scores = zip(*model.predict(rows.column(text).to_pylist(), tables), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    [*kept, "lang_pred", "score"],
                )

    return docs.mapInArrow(predict, docs.select("*").schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether its known language was kept out of the training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = with_language(docs.select("doc_id", "text"), train_on_documents(docs))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
