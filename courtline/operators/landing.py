"""Landing-service checks: responses landed twice, and responses that arrived out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.ordered import later_min


def responses(book_polls: DataFrame, scoreboard_polls: DataFrame, log_polls: DataFrame, *extra: str) -> DataFrame:
    """All landed rows of the three feeds as (source, pollId, leagueSlug, polledAt, landedAt), and ``extra`` columns.

    A sportsbook response is identified by its pollId (source 'book'), a
    schedule response likewise (source 'scoreboard'), a game-log response by
    its pollId and feed (source the feed name).
    """
    cols = ["pollId", "leagueSlug", "polledAt", "landedAt", *extra]

    def tagged(df: DataFrame, source: Column) -> DataFrame:
        return df.select(source.alias("source"), *cols)

    return (
        tagged(book_polls, F.lit("book"))
        .unionByName(tagged(scoreboard_polls, F.lit("scoreboard")))
        .unionByName(tagged(log_polls, F.col("feed")))
    )


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Responses that appear in two or more landed rows, with their number of copies."""
    return landed.groupBy("source", "pollId").agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def late_landings(landed: DataFrame) -> DataFrame:
    """Responses that landed after a later poll of the same source and league had already landed.

    Copies count once at their earliest landing. The earliest landing of any
    later poll is found with a distributed suffix minimum per (source, league).
    """
    once = landed.groupBy("source", "pollId").agg(
        F.min("landedAt").alias("landedAt"),
        F.min("polledAt").alias("polledAt"),
        F.min("leagueSlug").alias("leagueSlug"),
    )
    scanned = later_min(once, ["source", "leagueSlug"], "pollId", "landedAt", "_laterLanding")
    return scanned.where(F.col("_laterLanding") < F.col("landedAt")).select(
        "source", "pollId", "leagueSlug", "polledAt", "landedAt",
        (F.expr("timestampdiff(MICROSECOND, polledAt, landedAt)") / F.lit(1_000_000.0)).alias("delaySeconds"),
    )
