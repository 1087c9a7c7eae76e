"""What is missing from the stored tables, and how to get it: date ranges to request again, and likely aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import game_date


def game_leagues(games: DataFrame, scoreboard_polls: DataFrame) -> DataFrame:
    """``gameId, leagueSlug``: the league whose schedule response gave each game's stored row."""
    return games.select("gameId", "pollId").join(scoreboard_polls.select("pollId", "leagueSlug").distinct(), "pollId").drop("pollId")


def refetch_plan(games: DataFrame, leagues: DataFrame, team_logs: DataFrame, player_logs: DataFrame, log_polls: DataFrame) -> DataFrame:
    """Longest ranges of consecutive days with games that lack team or player logs, per league.

    Games after the last day that was requested for their league are not due
    yet. Only days are put in order, one row each.
    """
    last = log_polls.groupBy("leagueSlug").agg(F.max("dateTo").alias("last"))
    due = games.select("gameId", game_date("gameEt").alias("day"), "homeTeamId", "awayTeamId")
    due = due.join(leagues, "gameId").join(last, "leagueSlug").where(F.col("day") <= F.col("last"))
    lacking = []
    for grain, logs in (("team", team_logs), ("player", player_logs)):
        held = logs.groupBy("gameId", "teamId").agg(F.lit(True).alias("held"))
        found = due
        for side in ("home", "away"):
            found = found.join(
                held.select("gameId", F.col("teamId").alias(f"{side}TeamId"), F.col("held").alias(side)), ["gameId", f"{side}TeamId"], "left"
            )
        lacking.append(found.where(F.col("home").isNull() | F.col("away").isNull()).select("leagueSlug", F.lit(grain).alias("grain"), "day"))
    days = lacking[0].unionByName(lacking[1]).groupBy("leagueSlug", "grain", "day").agg(F.count("*").alias("games"))
    # Days that follow each other keep the same distance from their number in the order.
    number = F.row_number().over(Window.partitionBy("leagueSlug", "grain").orderBy("day"))
    return days.withColumn("_run", F.date_sub("day", number)).groupBy("leagueSlug", "grain", "_run").agg(
        F.min("day").alias("dateFrom"), F.max("day").alias("dateTo"), F.sum("games").alias("games")
    ).drop("_run")


def _sides(rows: DataFrame, day: str, *keep: str) -> DataFrame:
    """Each row once for its home and once for its away team: league, day, side, that team's code and the other's."""
    def side(name: str, own: str, other: str) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(own).alias("code"), F.col(other).alias("other"))

    both = F.array(side("home", "homeTeamSlug", "awayTeamSlug"), side("away", "awayTeamSlug", "homeTeamSlug"))
    return rows.select("leagueSlug", game_date(day).alias("day"), *keep, F.inline(both))


def alias_suggestions(unmapped: DataFrame, event_rows: DataFrame, games: DataFrame, leagues: DataFrame) -> DataFrame:
    """Stats codes that each unmapped sportsbook code may stand for, with the events that speak for them.

    An event speaks for a team if that team plays, on the same day, side and in
    the same league, against the event's other team. A candidate is the best if no other has as many events.
    """
    listed = _sides(event_rows, "startDate", "eventId").join(unmapped.select("leagueSlug", "code"), ["leagueSlug", "code"], "left_semi").distinct()
    scheduled = _sides(games.join(leagues, "gameId"), "gameEt").select("leagueSlug", "day", "side", "other", F.col("code").alias("team_slug"))
    support = listed.join(scheduled, ["leagueSlug", "day", "side", "other"]).groupBy("leagueSlug", "code", "team_slug").agg(
        F.count_distinct("eventId").alias("events")
    )
    others = Window.partitionBy("leagueSlug", "code")
    most = F.max("events").over(others)
    ranked = support.withColumn("_most", most).withColumn("_ties", F.count_if(F.col("events") == F.col("_most")).over(others))
    return ranked.join(unmapped.withColumnRenamed("events", "_all"), ["leagueSlug", "code"]).select(
        "leagueSlug", "code", "team_slug", "events", (F.col("events") / F.col("_all")).alias("share"),
        ((F.col("events") == F.col("_most")) & (F.col("_ties") == 1)).alias("best"),
    )
