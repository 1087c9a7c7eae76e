"""The bridge between the two feeds: calendar date plus team code.

The feeds share no id. An event links to a game when the event's start date
(already on the stored fixed-offset clock) equals the game's date and the home
codes are equal; the coverage report matches on the away code instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import game_date


def links_with_codes(events: DataFrame, games: DataFrame) -> DataFrame:
    """Event-game pairs on (date, home code), keeping the event's two codes."""
    e = events.select(
        F.col("eventId").alias("dk_event_id"),
        game_date("startDate").alias("game_date"),
        "homeTeamSlug",
        "awayTeamSlug",
    )
    g = games.select(F.col("gameId").alias("nba_game_id"), game_date("gameEt").alias("game_date"), "homeTeamSlug")
    return e.join(g, ["game_date", "homeTeamSlug"], "inner")


def event_game_links(events: DataFrame, games: DataFrame) -> DataFrame:
    """One row per (event, game) pair with equal date and equal home code."""
    return links_with_codes(events, games).select("dk_event_id", "nba_game_id", "game_date")


def team_game_links(events: DataFrame, games: DataFrame) -> DataFrame:
    """Each link once per distinct team code of its event, home or away."""
    links = links_with_codes(events, games)
    return (
        links.select(
            F.explode(F.array_distinct(F.array("homeTeamSlug", "awayTeamSlug"))).alias("team_slug"),
            "dk_event_id", "nba_game_id", "game_date",
        )
        .where(F.col("team_slug").isNotNull())
    )


def coverage_report(games: DataFrame, events: DataFrame) -> DataFrame:
    """Full outer match of games and events on (date, away code); flags are true or null, never false."""
    g = games.select(
        F.col("awayTeamSlug").alias("_g_slug"), game_date("gameEt").alias("gameet"), F.lit(True).alias("nba")
    )
    e = events.select(
        F.col("awayTeamSlug").alias("_e_slug"), game_date("startDate").alias("startdate"), F.lit(True).alias("odds")
    )
    on = (F.col("gameet") == F.col("startdate")) & (F.col("_g_slug") == F.col("_e_slug"))
    return g.join(e, on, "full").select(
        F.coalesce("_g_slug", "_e_slug").alias("awayteamslug"), "gameet", "nba", "startdate", "odds"
    )


def coverage_by_day(games: DataFrame, events: DataFrame, links: DataFrame) -> DataFrame:
    """Per day: scheduled games, sportsbook events, and how many of each are linked."""
    linked_games = links.select(F.col("nba_game_id").alias("gameId")).distinct().withColumn("_l", F.lit(True))
    linked_events = links.select(F.col("dk_event_id").alias("eventId")).distinct().withColumn("_l", F.lit(True))
    g = (
        games.select("gameId", game_date("gameEt").alias("gameDate"))
        .join(linked_games, "gameId", "left")
        .groupBy("gameDate")
        .agg(F.count("*").alias("games"), F.count_if(F.col("_l").isNotNull()).alias("linkedGames"))
    )
    e = (
        events.select("eventId", game_date("startDate").alias("gameDate"))
        .join(linked_events, "eventId", "left")
        .groupBy("gameDate")
        .agg(F.count("*").alias("events"), F.count_if(F.col("_l").isNotNull()).alias("linkedEvents"))
    )
    zero = F.lit(0).cast("bigint")
    return g.join(e, "gameDate", "full").select(
        "gameDate",
        F.coalesce("games", zero).alias("games"),
        F.coalesce("linkedGames", zero).alias("linkedGames"),
        F.coalesce("events", zero).alias("events"),
        F.coalesce("linkedEvents", zero).alias("linkedEvents"),
    )


def unmapped_codes(event_rows: DataFrame, game_rows: DataFrame) -> DataFrame:
    """Sportsbook codes (after aliasing) that no schedule response of the same league uses."""
    def codes(df: DataFrame, *extra: str) -> DataFrame:
        return df.select(
            "leagueSlug", *extra, F.explode(F.array("awayTeamSlug", "homeTeamSlug")).alias("code")
        ).where(F.col("code").isNotNull())

    known = codes(game_rows).distinct()
    return (
        codes(event_rows, "eventId")
        .groupBy("leagueSlug", "code")
        .agg(F.count_distinct("eventId").alias("events"))
        .join(known, ["leagueSlug", "code"], "left_anti")
    )
