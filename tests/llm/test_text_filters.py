"""Quality rules, toxicity, language and page text on small rows with known answers."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtline.llm import html_text, language_id, line_quality, toxicity

draw = random.Random(11)


def prose(n: int, letters: str = "aeioulmnrst") -> str:
    """Made-up sentences of ``n`` words."""
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(2, 9))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def test_quality_measures_equal_brute_force(documents):
    texts = [
        None, "", "\n \t\n", "one two", "a b c a b c", " ".join(["x"] * 70), "l1 x\nl1 x\n\nl2|#\nl1 x", prose(300),
        " ".join(draw.choice("abcd") for _ in range(400)), f"{prose(60)}\n" * 2,
    ]
    for row in line_quality.judge_documents(documents(texts)).collect():
        text = row.text or ""
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(text.count(s) for s in "#*$%&|<>")
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_failing_lines_go_and_hollow_documents_too(documents):
    good, menu = prose(80), " | ".join(["home", "news", "sport", "about", "contact"])
    rows = line_quality.clean_documents(documents([f"{menu}\n{good}", "\n".join([menu] * 9), f"{good}\nLines end here."])).collect()
    assert {r.doc_id: r.text for r in rows} == {0: good, 2: f"{good}\nLines end here."}
    assert all(r.n_chars == len(r.text) for r in rows)


def test_lines_of_all_scripts_are_judged_alike(documents):
    # Made-up paragraphs: words of one script in a row, with an acronym or the script's own punctuation.
    kept = [
        "भारत की GDP इस साल बढ़ी है। " * 4,
        "وقال حلف NATO إن الاجتماع سيعقد غدا. " * 4,
        "정부는 GDP 성장률을 발표했다. " * 4,
        "ᏣᎳᎩ ᎦᏬᏂᎯᏍᏗ NATO ᎠᏂᏴᏫᏯ. " * 4,
        "یہ ایک لمبا جملہ ہے جس میں کئی الفاظ ہیں۔ " * 6,
        "ይህ ረጅም ዓረፍተ ነገር ነው። " * 12,
        "วันนี้ อากาศดี มาก " * 20,
    ]
    removed = [
        "BUY THIS NOW BEFORE ALL OF IT IS GONE FOR EVER AND EVER.",
        "ÉTÉ À LA PLAGE: DÉCOUVREZ LES ÎLES ET LEURS FORÊTS.",
        "it's \"cheap\" shoes • bags " * 12,
    ]
    lines = [x.strip() for x in kept + removed]
    rows = documents(lines).select("doc_id", line_quality.line_passes(F.col("text")).alias("passes")).collect()
    assert [r.doc_id for r in rows if r.passes] == list(range(len(kept)))


def test_toxic_words_are_found_and_scored(documents):
    # "zark" and "blid" stand for insults in this made-up language.
    clean = [prose(60) for _ in range(200)]
    toxic = [" ".join([prose(20), "zark", prose(20), "blid", prose(10), "zark"]) for _ in range(60)]
    model = toxicity.train(clean[:150] + toxic[:40], [0] * 150 + [1] * 40)
    rows = toxicity.with_toxicity(documents([*clean[150:], *toxic[40:], None, "", "...", "zark " * 5000]), model).collect()
    assert all((r.toxicity >= 0.5) == (50 <= r.doc_id < 70 or r.doc_id == 73) for r in rows)
    assert {r.text[s.start : s.end] for r in rows for s in r.toxic_spans} == {"zark", "blid"}


def test_training_without_toxic_labels():
    model = toxicity.train(["a b", "c d"], [0, 0])
    assert model.tag(["a", None])[2].max() < 0.5


def test_languages_are_told_apart(documents):
    first, second = [prose(60, "abcdef") for _ in range(80)], [prose(60, "nopqré") for _ in range(80)]
    model = language_id.train(first[:60] + second[:60], ["aa"] * 60 + ["bb"] * 60)
    rows = language_id.with_language(documents([*first[60:], *second[60:], None, "", "12 :-)", first[0] * 50]), model).collect()
    expected = ["aa"] * 20 + ["bb"] * 20 + ["und"] * 3 + ["aa"]
    assert [r.lang_pred for r in sorted(rows, key=lambda r: r.doc_id)] == expected
    assert all(0 <= r.score <= 1 for r in rows)


ARTICLE = "<h1>A  title</h1><p>First <b>bo</b>ld &amp; long sentence, with quite a few words.<p>Second one<br>here: a &lt; b.</p>"
TEXT = "A title First bold & long sentence, with quite a few words. Second one here: a < b."

# Made-up reader comments, longer than the article.
REPLIES = f"<div id=comments>{'<article><p>A reader writes a long comment that is no part of the article.</p></article>' * 5}</div>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        (f"<html><body><nav><a href=x>Menu</a></nav><article>{ARTICLE}</article><footer>&copy; us</footer></body></html>", TEXT),
        (
            f"<body><div id='top-menu'>Home</div><div class=wrap><div class='content'>{ARTICLE}</div></div>"
            "<div class='comments'><p>A reader writes a long comment that is no part of the article at all.</p></div>",
            TEXT,
        ),
        (f"<script>var a='<p>no</p>';</script><main><!-- <p>no --><section>{ARTICLE}</section><form>Your mail</form></main>", TEXT),
        ("<p>unclosed <b>tag <i", "unclosed tag <i"),
        *(
            (f"<body>{start}<nav>Menu</nav>{inner}<div class=sidebar>Weather today</div>{REPLIES}{end}<p>Imprint</p>", TEXT)
            for start, end in [
                ("<div class='content-sidebar-wrap'>", "</div>"),
                ("<div class='has-sidebar'><div class='post comments-open'>", "</div></div>"),
                ("<form id=aspnetForm>", "</form>"),
                ("", ""),
            ]
            for inner in (f"<article>{ARTICLE}</article>", f"<div class=text>{ARTICLE}</div>")
        ),
        (f"<main><article>{ARTICLE}</article>{REPLIES}</main>", TEXT),
        (f"<article>{ARTICLE}</article><div class=related><article>Another article is only named here.</article></div>", TEXT),
    ],
)
def test_main_text(page, text):
    assert html_text.extract_text(page) == text
