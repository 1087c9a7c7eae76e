"""Scalar column expressions shared by the feed decoders.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# Spark's own string-to-double cast is looser (it takes '1.5d', hex floats, 'NaN', 'Infinity').
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The sportsbook writes UTC and the stored tables hold a fixed "Eastern" clock five hours earlier.
FIXED_EASTERN_SHIFT = "INTERVAL 5 HOURS"

MATCHUP_SEPARATOR = " @ "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str) -> Column:
    """Text (or a number written as text) to double; anything but a plain number gives null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_american_odds(c: Column | str) -> Column:
    """A signed American price such as '+130' or '-110' as a double.

    'EVEN', 'N/A', empty text and a Unicode minus sign give null rather than an error.
    """
    return plain_number(c)


def whole_number(c: Column | str) -> Column:
    """An int from a JSON number or numeric text, truncated toward zero ('12.0' gives 12)."""
    return plain_number(c).try_cast("int")


def text_to_int(c: Column | str) -> Column:
    """Id text such as '301200001' as int; null when it is not an integer in range."""
    return _col(c).try_cast("int")


def parse_utc_text(c: Column | str) -> Column:
    """ISO text such as '2023-01-05T00:30:00.0000000Z' as a zoneless timestamp (the 'Z' is ignored)."""
    return _col(c).try_cast("timestamp_ntz")


def shift_to_eastern(c: Column | str, tz: str | None = None) -> Column:
    """Sportsbook start time to the stored clock.

    By default a fixed five hours is subtracted all year, as the stored tables
    expect. With ``tz`` (for example 'America/New_York') the UTC instant is
    converted to that zone's wall clock, daylight saving included.
    """
    ts = parse_utc_text(c)
    if tz is None:
        return ts - F.expr(FIXED_EASTERN_SHIFT)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def parse_game_time(c: Column | str) -> Column:
    """Schedule time written as Eastern wall clock with a trailing 'Z'; read as is, no shift."""
    return parse_utc_text(c)


def _strip(c: Column) -> Column:
    # Unicode-aware white space at both ends; inner spaces stay.
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def split_matchup(c: Column | str, part: int) -> Column:
    """Part 0 (away) or 1 (home) of an 'AWAY NAME @ HOME NAME' text, stripped; null without ' @ '."""
    c = _col(c)
    piece = F.get(F.split(c, re.escape(MATCHUP_SEPARATOR)), part)
    return F.when(F.instr(c, MATCHUP_SEPARATOR) > 0, _strip(piece))


def team_display_name(code: Column | str, name: Column | str) -> Column:
    """Tricode, one space, then the team name as sent; null when either part is null."""
    return F.concat(_col(code), F.lit(" "), _col(name))


def season_label(d: Column | str) -> Column:
    """Basketball season of a date: from September on 'Y-YY', before it '(Y-1)-YY'."""
    d = _col(d)
    y = F.year(d)
    start = F.when(F.month(d) >= 9, y).otherwise(y - 1)
    return F.format_string("%d-%02d", start, (start + 1) % 100)


def game_date(ts: Column | str) -> Column:
    """Calendar date of a stored zoneless timestamp, the key that links the two feeds."""
    return _col(ts).cast("date")


def camel_case(name: str) -> str:
    """Header name to column name: 'GAME_ID' to 'gameId', 'FG3M' to 'fg3M', 'a--b_c' to 'aBC'.

    Underscores and hyphens separate words; a letter that follows a digit also
    starts a new word. Applied once to the header list, on the driver.
    """
    words = [w for w in re.split(r"[_\-]+", name) if w]
    out = "".join(w.title() for w in words)
    return out[:1].lower() + out[1:]


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, two nulls counting as equal."""
    return ~a.eqNullSafe(b)
