"""Changes across polls: line movement, opening and closing lines, reschedules and stat corrections.

An event or game is polled only while it is listed, so one window holds all polls of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import null_safe_differs

ODDS_KEY = ("eventId", "teamType")
ODDS_MEASURES = ("oddsMoneyline", "oddsSpread", "spreadLine", "totalPointsLine")

# Player box-score values compared between runs.
CORRECTABLE_STATS = ("min", "pts", "fgm", "fga", "fg3M", "fg3A", "ftm", "fta", "oreb", "dreb", "reb",
                     "ast", "tov", "stl", "blk", "blka", "pf", "pfd", "poss")


def odds_history(poll_odds: DataFrame) -> DataFrame:
    """Keep each side's first row and every row whose odds differ from the previous poll's row.

    ``poll_odds`` holds valid per-poll odds with the poll's ``polledAt``.
    ``validTo`` is the ``validFrom`` of the next kept row of the side.
    """
    by_poll = Window.partitionBy(*ODDS_KEY).orderBy("pollId")
    prev = poll_odds.withColumn("_prev", F.lag(F.struct(*ODDS_MEASURES)).over(by_poll))
    differs = F.lit(False)
    for m in ODDS_MEASURES:
        differs = differs | null_safe_differs(F.col(m), F.col("_prev")[m])
    kept = prev.where(F.col("_prev").isNull() | differs).drop("_prev")
    return kept.select(
        "eventId", "teamType", "pollId",
        F.col("polledAt").alias("validFrom"),
        F.lead("polledAt").over(by_poll).alias("validTo"),
        *ODDS_MEASURES,
    )


def opening_closing_lines(poll_odds: DataFrame) -> DataFrame:
    """First and last non-null spread line, total and moneyline of each side, and its number of polls."""
    def first_last(c: str, name: str) -> list:
        seen = F.when(F.col(c).isNotNull(), F.col("pollId"))
        return [F.min_by(c, seen).alias(f"open{name}"), F.max_by(c, seen).alias(f"close{name}")]

    return poll_odds.groupBy(*ODDS_KEY).agg(
        *first_last("spreadLine", "SpreadLine"),
        *first_last("totalPointsLine", "Total"),
        *first_last("oddsMoneyline", "Moneyline"),
        F.count_distinct("pollId").alias("polls"),
    )


def reschedules(
    rows: DataFrame, key: str, pos: str, value: str, first_name: str, last_name: str
) -> DataFrame:
    """Keys whose ``value`` took two or more distinct values across polls.

    One row per (key, pollId) is kept (the greatest ``pos`` of a poll); then
    consecutive polls are compared to count the changes.
    """
    per_poll = rows.groupBy(key, "pollId").agg(F.max_by(value, pos).alias(value))
    prev = per_poll.withColumn("_prev", F.lag(F.struct(value)).over(Window.partitionBy(key).orderBy("pollId")))
    changed = F.col("_prev").isNotNull() & null_safe_differs(F.col(value), F.col("_prev")[value])
    return (
        prev.groupBy(key)
        .agg(
            F.min_by(value, "pollId").alias(first_name),
            F.max_by(value, "pollId").alias(last_name),
            F.count_if(changed).alias("changes"),
            F.count_distinct(value).alias("_versions"),
        )
        .where(F.col("_versions") >= 2)
        .drop("_versions")
    )


def stat_corrections(player_rows: DataFrame, stats: Sequence[str] = CORRECTABLE_STATS) -> DataFrame:
    """Player statistics whose value changed between runs, with first and last value and version count."""
    long = player_rows.select(
        "gameId", "playerId", "pollId", *[F.col(s).cast("double").alias(s) for s in stats]
    ).unpivot(["gameId", "playerId", "pollId"], list(stats), "stat", "value")
    return (
        long.groupBy("gameId", "playerId", "stat")
        .agg(
            F.min_by("value", "pollId").alias("firstValue"),
            F.max_by("value", "pollId").alias("lastValue"),
            F.count_distinct("value").alias("versions"),
        )
        .where(F.col("versions") >= 2)
    )
