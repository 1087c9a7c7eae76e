"""Line-first quality rules.

Every line of a document is judged by itself. Lines that are navigation, shouting,
symbol noise, boilerplate or long runs of words without punctuation are removed.
A document that loses too much of its text that way is rejected, and so is one
that is very short or mostly repeats itself. All of it is SQL functions on one
row at a time: no shuffle, and a document of any length costs time in proportion
to its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.columns import compute_once, count_of, spaced
from courtline.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_PERCENT = 40
# Phrases of page furniture; a short line holding one is boilerplate.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "back to top",
    "click here",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "terms of use",
)
BOILERPLATE_BYTES = 200
# Cherokee is mostly written in letters that Unicode counts as capitals.
CAPITAL = r"[\p{Lu}&&\P{IsCherokee}]"
# Signs that are common in unpunctuated Latin text too, such as quotes and bullets, don't count. Thai and Lao
# end sentences with a space, so their letters do.
PUNCTUATION = r"[.,;:!?\p{IsThai}\p{IsLao}[\p{Po}&&[^\x{00}-\x{FF}\x{2000}-\x{206F}]]]"


def line_passes(line: Column) -> Column:
    """True for a line worth keeping; null never occurs for a non-null line.

    Rules, on the bytes between the line's spaces (``solid``) and its spaces (``gaps``):

    * navigation: three or more ``|``, at least one per five gaps;
    * symbol noise: more than 15 % of the solid bytes are one of ``#*$%&|<>``;
    * shouting: ``!!`` after at least every fifth word, or 40 or more bytes without a lower-case letter and with
      capitals for most of the letters (an acronym in a script without letter case is none);
    * punctuation: more than 40 gaps and neither one of ``.,;:!?`` nor another script's punctuation;
    * boilerplate: a phrase of page furniture in a line of at most 200 bytes.
    """
    size = F.octet_length(line)
    gaps = size - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    solid = size - gaps
    bars = size - F.octet_length(F.replace(line, F.lit("|"), F.lit("")))
    symbols = count_of(line, SYMBOLS)
    navigation_or_noise = (symbols > 0) & (((bars >= 3) & (bars * 5 >= gaps)) | (symbols * 100 > solid * 15))
    shouts = F.floor((size - F.octet_length(F.replace(line, F.lit("!!"), F.lit("")))) / 2)
    shouting = line.contains("!!") & (shouts >= 3) & (shouts * 5 >= gaps)
    capitals = (solid >= 40) & line.rlike(r"^[^\p{Ll}]*[A-Z][^\p{Ll}]*$")
    capitals &= F.regexp_count(line, F.lit(CAPITAL)) * 2 > F.regexp_count(line, F.lit(r"\p{L}"))
    unpunctuated = (gaps > 40) & ~line.rlike(PUNCTUATION)
    furniture = (size <= BOILERPLATE_BYTES) & line.rlike("(?i)" + "|".join(BOILERPLATE))
    return ~(navigation_or_noise | shouting | capitals | unpunctuated | furniture)


# Room for a word's place in a text, whatever its length: a string holds fewer than 2^30 words.
PLACE_BITS = 30


def likely_repeats(windows: str) -> Column:
    """Places of windows whose hash agrees with another's in its first 34 bits, in no useful order.

    Hash and place share one number, since plain numbers sort much faster than structs.
    """
    marked = F.transform(windows, lambda g, i: g.bitwiseAND(F.lit(-(1 << PLACE_BITS))).bitwiseOR(i.cast("bigint")))
    return F.sort_array(marked)


def beside_equal(items: str, same: Callable[[Column, Column], Column]) -> Column:
    """Items of a sorted array that are the ``same`` as the item before or after; none, quickly, where no two are."""
    any_same = F.exists(
        F.sequence(F.lit(0), F.size(items) - 2), lambda i: same(F.get(items, i), F.get(items, i + 1))
    )

    def beside(x: Column, i: Column) -> Column:
        return F.coalesce(same(x, F.get(items, i + 1)), F.lit(False)) | ((i > 0) & same(x, F.get(items, i - 1)))

    return F.when((F.size(items) > 1) & any_same, F.filter(items, beside)).otherwise(F.slice(items, 1, 0))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures, ``clean_text`` and the verdict to every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the whole text; ``clean_text`` is what the line
    rules leave. ``base_failed`` marks texts of under 50 words or with over
    half of the words in repeated windows, and ``kept`` those that pass this and
    lose at most 40 % of the bytes in their lines. A null or empty text has no
    words and fails. Columns of ``docs`` with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    measured = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text",
    ]
    rows = docs.select(*(c for c in docs.columns if c not in measured))
    rows = compute_once(rows, _text=whole, _flat=spaced(whole))
    found = F.array_remove(F.split("_flat", " "), "")
    rows = compute_once(
        rows,
        _hashes=F.transform(found, lambda w: F.xxhash64(w)),
        word_chars=F.length(F.replace("_flat", F.lit(" "), F.lit(""))).cast("bigint"),
    ).drop("_flat")
    windows = F.when(
        F.size("_hashes") >= 3,
        F.transform(
            F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    rows = compute_once(rows, _grams=windows, n_words=F.size("_hashes").cast("bigint")).drop("_hashes")
    rows = compute_once(rows, _marked=likely_repeats("_grams"))
    place = F.lit((1 << PLACE_BITS) - 1)
    likely = F.transform(
        beside_equal("_marked", lambda x, y: F.shiftright(x.bitwiseXOR(y), PLACE_BITS) == 0), lambda x: x.bitwiseAND(place).cast("int")
    )
    # The full hashes settle which of the few likely windows repeat.
    rows = compute_once(rows, _likely=likely).drop("_marked")
    exact = F.sort_array(F.transform("_likely", lambda i: F.struct(F.get("_grams", i).alias("g"), i.alias("i"))))
    rows = compute_once(rows, _exact=exact).drop("_grams", "_likely")
    places = F.sort_array(F.transform(beside_equal("_exact", lambda x, y: x["g"] == y["g"]), lambda x: x["i"]))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    rows = compute_once(rows, _places=places, _lines=lines).drop("_exact")
    # A window covers three words; where the next repeated one begins earlier, only those up to it are new.
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("bigint"),
        lambda total, x: total + x,
    )
    rows = compute_once(
        rows,
        clean_text=F.array_join(F.filter("_lines", line_passes), "\n"),
        _bytes=F.octet_length(F.array_join("_lines", "\n")),
        n_symbols=count_of(F.col("_text"), SYMBOLS).cast("bigint"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        n_repeat_words=F.coalesce(covered, F.lit(0)).cast("bigint"),
    ).drop("_places", "_lines", "_text")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    left = F.octet_length("clean_text") * 100 >= F.col("_bytes") * (100 - MAX_LOST_PERCENT)
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left).drop("_bytes")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the failing lines removed from their text; same columns as ``docs``."""
    kept = judge_documents(docs).where("kept").withColumn("text", F.col("clean_text"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
