"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic. The words that make them so get
their labels first: a word or word beginning that is much more frequent in
toxic documents than in clean ones marks a toxic word there. On these tokens a
two-state field is trained, with the word and its beginnings as features.
Forward-backward marginals give each word's probability of being toxic;
probable words are the offending spans, and the marginals of a document add up
to its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from courtline.llm.tables import read_table
from courtline.llm.word_encoder import byte_balanced

WORD = re.compile(r"\w+")
BEGINNINGS = range(3, 9)
WINDOW = 64
# Texts are tagged in stretches of this many words, which share this many with their neighbours on either side.
STRETCH, SHARED = 128, 8
# A model is fitted on at most this many labelled documents, none longer than this many characters.
MAX_TRAINING_ROWS = 6000
MAX_TRAINING_CHARS = 20_000
CACHED_WORDS = 500_000
STEPS = 120


def features(word: str) -> list[str]:
    """The word itself (marked by a space) and its beginnings of 3 to 8 letters."""
    return [f" {word}", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over a batch of sequences: the probability of state 1 everywhere, and of each move.

    ``scores`` (sequences x places) is the log-odds of state 1 at each place and
    ``moves`` the 2 x 2 log-weights from one state to the next. Places after a
    sequence's end hold a very low score. Moves come as an array
    (places - 1, from, to, sequences).
    """
    n, length = scores.shape
    weight = np.ones((length, 2, n))
    weight[:, 1] = np.exp(np.clip(scores.T, -30, 30))
    step = np.exp(moves)
    ahead = weight.copy()
    ahead[0] /= ahead[0].sum(0)
    for i in range(1, length):
        ahead[i] *= step.T @ ahead[i - 1]
        ahead[i] /= ahead[i].sum(0)
    back = np.ones((length, 2, n))
    for i in range(length - 2, -1, -1):
        back[i] = step @ (back[i + 1] * weight[i + 1])
        back[i] /= back[i].sum(0)
    both = ahead * back
    pairs = ahead[:-1, :, None] * step[None, :, :, None] * (back * weight)[1:, None]
    return (both[:, 1] / both.sum(1)).T, pairs / pairs.sum((1, 2), keepdims=True)


def windows(values: np.ndarray, counts: np.ndarray, empty: float) -> tuple[np.ndarray, np.ndarray]:
    """Lay the words of each document out in rows of ``WINDOW`` places; also each word's flat place."""
    rows = -(-counts // WINDOW)
    first = np.concatenate([[0], np.cumsum(rows)])[:-1] * WINDOW
    before = np.concatenate([[0], np.cumsum(counts)])[:-1]
    place = np.arange(len(values)) + np.repeat(first - before, counts)
    grid = np.full(int(rows.sum()) * WINDOW, empty, values.dtype)
    grid[place] = values
    return grid.reshape(-1, WINDOW), place


def stretches(values: np.ndarray, counts: np.ndarray, empty: float) -> tuple[np.ndarray, np.ndarray]:
    """Lay the words of each document out in overlapping rows of ``STRETCH`` places; also each word's flat place.

    A word is read where it has at least ``SHARED`` neighbours on both sides, or
    its document's border. So it makes no difference that the chain is cut.
    """
    inner = STRETCH - 2 * SHARED
    rows = np.where(counts > 0, np.maximum(1, -(-(counts - SHARED) // inner)), 0)
    number = np.arange(int(rows.sum())) - np.repeat(np.cumsum(rows) - rows, rows)  # of a row in its document
    start = np.maximum(0, number * inner - SHARED)
    before = np.cumsum(counts) - counts
    at = start[:, None] + np.arange(STRETCH)
    inside = at < np.repeat(counts, rows)[:, None]
    grid = np.full(at.shape, empty, values.dtype)
    grid[inside] = values[(at + np.repeat(before, rows)[:, None])[inside]]
    word = np.arange(len(values)) - np.repeat(before, counts)
    own = np.minimum(word // inner, np.repeat(rows, counts) - 1)
    row = own + np.repeat(np.cumsum(rows) - rows, counts)
    return grid, row * STRETCH + word - start[row]


@dataclass
class ToxicityModel:
    """Feature weights, transition weights, and the logistic curve from marginals to a document's score."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    curve: np.ndarray
    cache: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        known = self.weights
        return self.bias + sum(known[f] for f in features(word) if f in known)

    def tag(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word probabilities of all texts end to end, words per text, and the texts' scores."""
        found = [WORD.findall(t or "") for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        cache = self.cache
        for word in set().union(*found).difference(cache):
            cache[word] = self.word_score(word.lower())
        counts = np.array([len(w) for w in found], np.int64)
        scores = np.fromiter((cache[w] for words in found for w in words), np.float64, int(counts.sum()))
        grid, place = stretches(scores, counts, -30.0)
        likely = marginals(grid, self.moves)[0].ravel()[place] if len(place) else scores
        return likely, counts, 1 / (1 + np.exp(-summary(likely, counts) @ self.curve))


def summary(likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What a document's score is read from: expected toxic words and the document's length, on log scales."""
    sums = np.concatenate([[0], np.cumsum(likely)])
    ends = np.cumsum(counts)
    expected = np.maximum(sums[ends] - sums[ends - counts], 0)
    size = np.log1p(counts)
    return np.stack([np.ones(len(counts)), np.log(expected + 0.05), np.log1p(expected), size - 6], axis=1)


def toxic_features(words: list[str], toxic: np.ndarray, clean: np.ndarray, min_lift: float = 8.0) -> set[str]:
    """Words and beginnings that are at least ``min_lift`` times as frequent in toxic documents.

    ``toxic`` and ``clean`` count how often each word occurs in either kind. The
    difference must be too great for chance, given how many words are tried: a
    likelihood-ratio test whose bar rises with their number.
    """
    times, other = Counter(), Counter()
    for i in np.flatnonzero(toxic).tolist():
        for f in features(words[i]):
            times[f] += int(toxic[i])
    for i in np.flatnonzero(clean).tolist():
        for f in features(words[i]):
            if f in times:
                other[f] += int(clean[i])
    totals = 1 + int(clean.sum()), 1 + int(toxic.sum())
    share = totals[1] / sum(totals)
    bar = np.log(10 * max(1, len(times)))
    marks = set()
    for name, n in times.items():
        rest = other[name]
        if n * totals[0] >= min_lift * totals[1] * (rest + 0.5):
            every = n + rest
            gain = n * np.log(n / (every * share)) + (rest * np.log(rest / (every * (1 - share))) if rest else 0)
            if gain >= bar:
                marks.add(name)
    return marks


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit the field on labelled texts; without both labels present every document scores low."""
    toxic = np.array(labels, np.int64)
    number: dict[str, int] = {}
    numbered = [
        np.fromiter((number.setdefault(w.lower(), len(number)) for w in WORD.findall(t)), np.int32) for t in texts
    ]
    words = list(number)
    number.clear()
    counts = np.array([len(own) for own in numbered], np.int64)
    tokens = np.concatenate([np.empty(0, np.int32), *numbered])
    in_toxic = np.repeat(toxic, counts).astype(bool)
    marks = set()
    if toxic.any() and not toxic.all():
        marks = toxic_features(
            words, np.bincount(tokens[in_toxic], minlength=len(words)), np.bincount(tokens[~in_toxic], minlength=len(words))
        )
    if not marks:
        return ToxicityModel({}, -10.0, np.zeros((2, 2)), np.array([-5.0, 0, 0, 0]))
    names = {f: i for i, f in enumerate(sorted(marks))}
    pairs = np.array([(i, names[f]) for i, w in enumerate(words) for f in features(w) if f in names], np.int64).reshape(-1, 2)
    marked = np.zeros(len(words), bool)
    marked[pairs[:, 0]] = True
    truth = marked[tokens] & in_toxic
    grid, place = windows(tokens, counts, -1)
    # Rows without a marked word say the same thing over and over: they count through the bias alone.
    useful = np.zeros(len(grid), bool)
    useful[place[marked[tokens]] // WINDOW] = True
    held, target = grid[useful], np.zeros(grid.size)
    target[place] = truth
    target, real = target.reshape(grid.shape)[useful], held >= 0

    values = np.concatenate([np.zeros(len(names)), [-3.0], np.zeros(4)])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    n, inside = real.sum(), real.T[1:, None, None]
    state = np.stack([1 - target.T, target.T], axis=1)  # places x states x sequences
    observed = (state[:-1, :, None] * state[1:, None] * inside).sum((0, 3))
    for step in range(1, STEPS + 1):
        per_word = np.bincount(pairs[:, 0], values[pairs[:, 1]], len(words)) + values[len(names)]
        moves = values[-4:].reshape(2, 2)
        likely, pairs_of_states = marginals(np.where(real, per_word[held], -30.0), moves)
        wrong = np.where(real, likely - target, 0.0)
        by_word = np.bincount(held[real], wrong[real], len(words))
        slope = np.zeros_like(values)
        slope[: len(names)] = np.bincount(pairs[:, 1], by_word[pairs[:, 0]], len(names))
        slope[len(names)] = wrong.sum()
        slope[-4:] = ((pairs_of_states * inside).sum((0, 3)) - observed).ravel()
        slope = slope / n * 1000 + 1e-2 * values
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values -= 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    model = ToxicityModel(
        dict(zip(names, values.tolist(), strict=False)), float(values[len(names)]), values[-4:].reshape(2, 2).copy(), np.zeros(4)
    )
    tagged = (model.tag(texts[i : i + 200]) for i in range(0, len(texts), 200))
    model.curve = logistic_curve(np.concatenate([summary(likely, n) for likely, n, _ in tagged]), toxic)
    model.cache.clear()
    return model


def logistic_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(bend, x.T @ (p - y) + 0.1 * w)
    return w


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train_on_tables(
    spark: SparkSession, data_dir: str, rows: int = MAX_TRAINING_ROWS, chars: int = MAX_TRAINING_CHARS
) -> ToxicityModel:
    """Fit on a sample of at most ``rows`` labelled documents outside the held-out fifth, chosen by a hash of the id.

    Of these, texts of more than ``chars`` characters are left out.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    chosen = labels.where(~held_out() & F.col("toxic").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").where(F.length("text") <= chars)
    found = docs.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "toxic").toPandas()
    return train(found["text"].tolist(), found["toxic"].astype(int).tolist())


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (start and end offset of every word more likely toxic than not).

    Whole texts are read. Null and empty texts have no spans and a low score.
    Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    docs = docs.select(*kept)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
            for start, end in byte_balanced(sizes):
                rows = batch.slice(start, end - start)
                texts = rows.column(text).to_pylist()
                likely, counts, scores = model.tag(texts)
                ends, spans = np.cumsum(counts), []
                for t, end, n in zip(texts, ends, counts, strict=True):
                    own = likely[end - n : end] > 0.5
                    places = zip(WORD.finditer(t), own, strict=True) if own.any() else ()
                    spans.append([{"start": m.start(), "end": m.end()} for m, hit in places if hit])
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                    [*kept, "toxicity", "toxic_spans"],
                )

    offsets = ArrayType(StructType().add("start", "integer").add("end", "integer"))
    return docs.mapInArrow(tag, docs.select("*").schema.add("toxicity", "double").add("toxic_spans", offsets))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept out of the training."""
    model = train_on_tables(spark, data_dir)
    scored = with_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )
