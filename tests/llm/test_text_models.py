"""Inner workings of the text operators against plain versions, and their results on empty tables and clashing columns."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest

from courtline.llm import html_text, language_id, line_quality, toxicity


def test_marginals_equal_enumeration():
    """All label sequences of a short chain, each weighted by its scores and moves."""
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(0, 2, (3, 7)), draw.normal(0, 1, (2, 2))
    for own, likely in zip(scores, toxicity.marginals(scores, moves)[0], strict=True):
        total, hits = 0.0, np.zeros(7)
        for states in itertools.product((0, 1), repeat=7):
            weight = np.exp(np.dot(own, states) + sum(moves[a, b] for a, b in itertools.pairwise(states)))
            total += weight
            hits += weight * np.array(states)
        assert likely == pytest.approx(hits / total)


def test_long_texts_are_tagged_like_one_chain():
    """Documents shorter than a stretch, on its borders and much longer, next to an empty one."""
    draw = np.random.default_rng(2)
    counts = np.array([1, 0, 119, 120, 121, 128, 129, 700])
    scores, moves = draw.normal(-1, 2, int(counts.sum())), np.array([[2.0, -1.0], [-1.0, 1.5]])
    grid, place = toxicity.stretches(scores, counts, -30.0)
    found = toxicity.marginals(grid, moves)[0].ravel()[place]
    end = 0
    for n in counts:
        if n:
            # One place more, as every text is followed by an empty one.
            chain = np.append(scores[end : end + n], -30.0)[None]
            assert found[end : end + n] == pytest.approx(toxicity.marginals(chain, moves)[0][0, :n], abs=0.02)
        end += n


def toxic_model() -> toxicity.ToxicityModel:
    # "zark" stands for an insult in this made-up language.
    clean = [" ".join(f"w{(i * j) % 97}" for j in range(40)) for i in range(1, 101)]
    return toxicity.train(clean + [f"{t} zark {t}" for t in clean[:40]], [0] * 100 + [1] * 40)


def test_spans_fit_texts_that_grow_in_lower_case(documents):
    text = "İstanbul is nice ZARK end " + "İ w1 " * 200 + "zark"
    row = toxicity.with_toxicity(documents([text]), toxic_model()).first()
    assert [text[s.start : s.end] for s in row.toxic_spans] == ["ZARK", "zark"]


def test_tables_give_the_responses_of_a_plain_convolution():
    draw = np.random.default_rng(3)
    filters = [draw.normal(0, 1, (w, 256, language_id.FILTERS)) for w in language_id.WIDTHS]
    output, bias = draw.normal(0, 1, (3 * language_id.FILTERS, 2)), np.array([0.5, -0.5])
    model = language_id.LanguageModel(["a", "b"], filters, output, bias)
    rows = draw.integers(0, 256, (5, language_id.WINDOW)).astype(np.uint8)
    rows[:, -4:] = 32
    found = model.window_scores(rows, model.tables())
    last = language_id.WINDOW - max(language_id.WIDTHS) + 1
    for row, scores in zip(rows, found, strict=True):
        pooled = [max(sum(bank[i, row[at + i], f] for i in range(len(bank))) for at in range(last))
                  for bank in filters for f in range(language_id.FILTERS)]
        logits = np.maximum(pooled, 0) @ output + bias
        assert scores == pytest.approx(logits - np.log(np.exp(logits).sum()), abs=1e-4)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><h1>Head</h1><p data-x=it's>One two three.</p><p>Four five six.</p></article>", "Head One two three. Four five six."),
        ("<article><p>Some words here.</p><img alt=\"5\" tall\"><p>More words.</p></article>", "Some words here. More words."),
        ("<p title='a > b' class = x>Text of it</p>", "Text of it"),
        ("<p>Before</p><p title=\"never closed>After", "Before After"),
        ("<p>Text<!-- a > b", "Text"),
        ("<p>a < b and <3", "a < b and <3"),
    ],
)
def test_quotes_count_only_as_values(page, text):
    assert html_text.extract_text(page) == text


@pytest.mark.parametrize("piece", ["<a x=\"", "<p x='\">", "<div></x>", "<div>", "<!", "<header>"])
def test_time_grows_with_a_broken_page_in_proportion(piece):
    html_text.extract_text(piece * 1000)
    start = time.process_time()
    html_text.extract_text(piece * 40_000)
    assert time.process_time() - start < 6


def test_empty_tables_give_empty_results(spark, documents):
    empty = documents([])
    assert toxicity.with_toxicity(empty, toxic_model()).count() == 0
    assert line_quality.clean_documents(empty).count() == 0
    nobody = language_id.train_on_documents(empty)
    assert language_id.with_language(empty, nobody).count() == 0
    assert [tuple(r)[-2:] for r in language_id.with_language(documents(["text"]), nobody).collect()] == [("und", 0.0)]
    assert html_text.with_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_columns_named_like_results_are_replaced(spark):
    rows = spark.createDataFrame([(1, "one text", "old", 2.0, "old")], "doc_id long, text string, lang_pred string, toxicity double, own string")
    tagged = toxicity.with_toxicity(rows, toxic_model()).first()
    assert tagged.toxicity < 0.5 and tagged.own == "old"
    named = language_id.with_language(rows, language_id.train(["one text"], ["xx"])).first()
    assert named.lang_pred == "xx" and named.own == "old"
    page = html_text.with_main_text(spark.createDataFrame([(1, "<p>new", "old")], "page_id long, html string, text string")).first()
    assert (page.page_id, page.text) == (1, "new")


def test_the_language_sample_is_bounded(spark):
    rows = [(i // 2, f"text {i}", "xx" if i % 3 else None, i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, own int")
    seen = []
    original = language_id.train
    try:
        language_id.train = lambda texts, labels: seen.append((texts, labels))
        language_id.train_on_documents(docs, rows=10, chars=7)
    finally:
        language_id.train = original
    texts, labels = seen[0]
    assert 1 <= len(texts) <= 10 and set(labels) == {"xx"} and max(map(len, texts)) <= 7
