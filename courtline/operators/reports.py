"""Operator reports over the current tables: gaps between tables, results and the daily slate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import game_date


def events_without_odds(events: DataFrame, odds: DataFrame) -> DataFrame:
    """Current events with no stored odds row (total-only or never priced)."""
    return events.join(odds.select("eventId"), "eventId", "left_anti")


def orphan_odds(odds: DataFrame, events: DataFrame) -> DataFrame:
    """Stored odds rows whose event never reached the events table."""
    return odds.join(events.select("eventId"), "eventId", "left_anti")


def game_results(games: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Each scheduled game with both teams' final points; margin and total need both."""
    home = team_logs.select("gameId", F.col("teamId").alias("homeTeamId"), F.col("pts").alias("homePts"))
    away = team_logs.select("gameId", F.col("teamId").alias("awayTeamId"), F.col("pts").alias("awayPts"))
    return (
        games.select("gameId", game_date("gameEt").alias("gameDate"), "homeTeamId", "awayTeamId")
        .join(home, ["gameId", "homeTeamId"], "left")
        .join(away, ["gameId", "awayTeamId"], "left")
        .select(
            "gameId", "gameDate", "homeTeamId", "awayTeamId", "homePts", "awayPts",
            (F.col("homePts") - F.col("awayPts")).alias("margin"),
            (F.col("homePts") + F.col("awayPts")).alias("totalPts"),
        )
    )


def box_score_reconciliation(team_logs: DataFrame, player_logs: DataFrame) -> DataFrame:
    """Each team log's points against the sum of its players' points."""
    players = player_logs.groupBy("gameId", "teamId").agg(
        F.sum("pts").alias("playerPts"), F.count("*").alias("players")
    )
    diff = F.col("teamPts").cast("bigint") - F.col("playerPts")
    return (
        team_logs.select("gameId", "teamId", F.col("pts").alias("teamPts"))
        .join(players, ["gameId", "teamId"], "left")
        .select(
            "gameId", "teamId", "teamPts", "playerPts",
            F.coalesce("players", F.lit(0).cast("bigint")).alias("players"),
            diff.alias("diff"),
            F.coalesce(diff == 0, F.lit(False)).alias("matches"),
        )
    )


def latest_game_day(games: DataFrame) -> Column:
    """Scalar subquery: the latest calendar day with a scheduled game."""
    return games.select(F.max(game_date("gameEt"))).scalar()


def daily_slate(games: DataFrame, links: DataFrame, odds: DataFrame, day: str | None = None) -> DataFrame:
    """The games of ``day`` (default: the latest scheduled day) with their linked events' current lines."""
    target = F.lit(str(day)).cast("date") if day is not None else latest_game_day(games)
    slate = games.where(game_date("gameEt") == target).select("gameId", "gameEt", "awayTeamSlug", "homeTeamSlug")
    link = links.select(F.col("nba_game_id").alias("gameId"), F.col("dk_event_id").alias("eventId"))
    home = odds.where(F.col("teamType") == "Home").select(
        "eventId",
        F.col("spreadLine").alias("homeSpreadLine"),
        "totalPointsLine",
        F.col("oddsMoneyline").alias("homeMoneyline"),
    )
    away = odds.where(F.col("teamType") == "Away").select("eventId", F.col("oddsMoneyline").alias("awayMoneyline"))
    return (
        slate.join(link, "gameId", "left")
        .join(home, "eventId", "left")
        .join(away, "eventId", "left")
        .select("gameId", "gameEt", "awayTeamSlug", "homeTeamSlug", "eventId", "homeSpreadLine",
                "totalPointsLine", "homeMoneyline", "awayMoneyline")
    )
