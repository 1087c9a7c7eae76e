"""What was known about each side of a game before tip-off, next to how it ended.

A backtest must not see what came later. Stored tables hold the latest values
only, so everything here is taken from the single polls, each with the moment at which its
responses had landed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import game_date

# What a landed value tells about a game of the team in question.
OWN_POINTS, OPPONENT_POINTS, PLAYER_MINUTES = range(3)


def game_sides(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Two rows per game, one for each team, with the tip-off in UTC."""
    sides = F.array(*(
        F.struct(F.lit(name).alias("teamType"), F.col(own).alias("teamId"), F.col(other).alias("opponentId"))
        for name, own, other in (("Home", "homeTeamId", "awayTeamId"), ("Away", "awayTeamId", "homeTeamId"))
    ))
    tip = F.convert_timezone(F.lit("America/New_York"), F.lit("UTC"), F.col("gameEt"))
    return games.select("gameId", "gameEt", game_date("gameEt").alias("gameDate"), tip.alias("tip"), F.inline(sides)).join(
        seasons.select("gameId", "season"), "gameId"
    )


def log_landings(logs: DataFrame) -> DataFrame:
    """``pollId, grain, at``: when the responses that a run's team or player logs are joined from had all landed."""
    first = logs.where("reason IS NULL").groupBy("pollId", "feed").agg(F.min("landedAt").alias("at"))
    return first.groupBy("pollId", F.substring_index("feed", "_", 1).alias("grain")).agg(F.max("at").alias("at"))


def landed_values(sides: DataFrame, landings: DataFrame, team_rows: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Every value that a poll gave for a game, once for each of its teams: points of both, minutes of each player."""
    places = sides.select("gameId", F.col("season").alias("inSeason"), F.col("teamId").alias("ofTeam"), "opponentId").distinct()
    at = {grain: landings.where(F.col("grain") == grain).select("pollId", "at") for grain in ("team", "player")}
    points = team_rows.select("pollId", "gameId", F.col("teamId").alias("ownerId"), F.lit(0).alias("playerId"), F.col("pts").cast("double").alias("value"))
    minutes = player_rows.select("pollId", "gameId", F.col("teamId").alias("ownerId"), "playerId", F.col("min").alias("value"))
    points = points.join(at["team"], "pollId").join(places, "gameId")
    own = points.where("ownerId = ofTeam").withColumn("kind", F.lit(OWN_POINTS))
    opponent = points.where("ownerId = opponentId").withColumn("kind", F.lit(OPPONENT_POINTS))
    minutes = minutes.join(at["player"], "pollId").join(places, "gameId").withColumn("kind", F.lit(PLAYER_MINUTES))
    return own.unionByName(opponent).unionByName(minutes).drop("opponentId")


def form_before(sides: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
    """Rest, form and missing players before each game of one team's season.

    Of the values that had landed by then, the latest poll's counts; a player belongs to the team that the earliest named.
    """
    games = sides.drop_duplicates("gameId").sort_values(["gameEt", "gameId"])
    days = pd.to_datetime(games["gameDate"]).to_numpy()
    places = pd.Series(np.arange(len(games)), games["gameId"].to_numpy())
    values = values.assign(place=places.reindex(values["gameId"]).to_numpy()).sort_values(["place", "kind", "playerId", "pollId"])
    place, kind, player, owner, value, at = (values[c].to_numpy() for c in ("place", "kind", "playerId", "ownerId", "value", "at"))
    found = []
    for team, day, tip in zip(sides["teamId"], pd.to_datetime(sides["gameDate"]).to_numpy(), sides["tip"].to_numpy(), strict=True):
        past = np.searchsorted(days, day)
        known = np.flatnonzero((place < past) & (at < tip))
        new = np.ones(len(known) + 1, bool)
        new[1:-1] = np.any([c[known[1:]] != c[known[:-1]] for c in (place, kind, player)], axis=0)
        earliest, latest = known[new[:-1]], known[new[1:]]
        points = [dict(zip(place[rows], value[rows], strict=True)) for rows in (latest[kind[latest] == k] for k in (OWN_POINTS, OPPONENT_POINTS))]
        margins = [own - points[1][game] for game, own in points[0].items() if game in points[1]]
        played = latest[(kind[latest] == PLAYER_MINUTES) & (owner[earliest] == team) & (value[latest] > 0)]
        missing = None
        if len(played):
            last = player[played[place[played] == place[played].max()]]
            missing = value[played[~np.isin(player[played], last)]].sum() / value[played].sum()
        rest = int((day - days[past - 1]) / np.timedelta64(1, "D")) - 1 if past else None
        found.append((rest, len(margins), np.mean(margins) if margins else None, missing))
    rest, count, margin, missing = zip(*found, strict=True)
    return sides[["gameId", "teamType", "teamId", "gameDate", "season"]].assign(
        restDays=pd.array(rest, "Int32"), games=count, avgMargin=np.array(margin, float), missingShare=np.array(missing, float)
    )


def lines_before(sides: DataFrame, links: DataFrame, odds_rows: DataFrame, landings: DataFrame) -> DataFrame:
    """``gameId, teamType, spreadLine`` as posted before tip-off; of several linked events with a line the latest counts."""
    posted = odds_rows.where("spreadLine IS NOT NULL").select("eventId", "teamType", "spreadLine", "pollId").join(landings, "pollId")
    linked = links.select(F.col("dk_event_id").alias("eventId"), F.col("nba_game_id").alias("gameId"))
    known = posted.join(linked, "eventId").join(sides.select("gameId", "teamType", "tip"), ["gameId", "teamType"]).where("at < tip")
    latest = F.max_by("spreadLine", F.struct("eventId", "pollId"))
    return known.groupBy("gameId", "teamType").agg(latest.alias("spreadLine"))


def pregame_view(
    games: DataFrame, seasons: DataFrame, results: DataFrame, links: DataFrame, book_polls: DataFrame, logs: DataFrame,
    odds_rows: DataFrame, team_rows: DataFrame, player_rows: DataFrame,
) -> DataFrame:
    """One row per game and side: rest, form, missing players and line as known before tip-off, and the final margin.

    ``odds_rows``, ``team_rows`` and ``player_rows`` are the valid rows of single
    polls, ``book_polls`` and ``logs`` the decoded responses that tell when each landed.
    A group holds one team's season.
    """
    sides = game_sides(games, seasons)
    values = landed_values(sides, log_landings(logs), team_rows, player_rows)
    form = sides.drop("opponentId").groupBy("season", "teamId").cogroup(values.groupBy("inSeason", "ofTeam")).applyInPandas(
        form_before,
        "gameId string, teamType string, teamId int, gameDate date, season string,"
        " restDays int, games bigint, avgMargin double, missingShare double",
    )
    landings = book_polls.groupBy("pollId").agg(F.min("landedAt").alias("at"))
    lines = lines_before(sides, links, odds_rows, landings)
    margin = F.when(F.col("teamType") == "Home", F.col("margin")).otherwise(-F.col("margin"))
    return form.join(lines, ["gameId", "teamType"], "left").join(results.select("gameId", "margin"), "gameId", "left").withColumn("margin", margin)
