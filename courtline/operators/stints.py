"""Players' successive spells with teams, and the team games that they missed within each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def player_stints(games: DataFrame, team_logs: DataFrame, player_logs: DataFrame) -> DataFrame:
    """One row per run of a player's games for the same team, seasons notwithstanding.

    Games missed are counted without a row per player and game: a team's games
    up to the end of a stint, less those before its start, less those in which the player played.
    """
    times = games.select("gameId", "gameEt")
    played = player_logs.where(F.col("min") > 0).select("playerId", "teamId", "gameId").join(times, "gameId")
    in_order = Window.partitionBy("playerId").orderBy("gameEt", "gameId")
    moved = ~F.col("teamId").eqNullSafe(F.lag("teamId").over(in_order))
    played = played.withColumn("_moved", moved.cast("int")).withColumn("stint", F.sum("_moved").over(in_order).cast("int"))
    team_games = team_logs.select("gameId", "teamId").join(times, "gameId")
    logged = team_games.select("gameId", "teamId", F.lit(1).alias("_logged"))
    stints = played.join(logged, ["gameId", "teamId"], "left").groupBy("playerId", "stint").agg(
        F.first("teamId").alias("teamId"),
        F.min("gameEt").alias("_from"),
        F.max("gameEt").alias("_to"),
        F.count("*").alias("games"),
        F.count("_logged").alias("_logged"),
    )
    # A team's games and the ends of its stints on one time line, with the games so far at each point.
    ends = F.array(F.struct(F.col("_from").alias("at"), F.lit(True).alias("start")), F.struct(F.col("_to").alias("at"), F.lit(False).alias("start")))
    none = {"playerId": "int", "stint": "int", "start": "boolean"}
    line = stints.select("teamId", "playerId", "stint", F.inline(ends), F.lit(0).alias("game")).unionByName(
        team_games.select("teamId", F.col("gameEt").alias("at"), F.lit(1).alias("game"), *(F.lit(None).cast(t).alias(c) for c, t in none.items()))
    )
    so_far = F.sum("game").over(Window.partitionBy("teamId").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    at_once = F.sum("game").over(Window.partitionBy("teamId", "at"))
    line = line.withColumn("_until", so_far).withColumn("_before", F.col("_until") - at_once).where("game = 0")
    within = line.groupBy("playerId", "stint").agg(
        (F.max(F.when(~F.col("start"), F.col("_until"))) - F.max(F.when(F.col("start"), F.col("_before")))).alias("_within")
    )
    following = F.lead("teamId").over(Window.partitionBy("playerId").orderBy("stint"))
    return stints.join(within, ["playerId", "stint"]).select(
        "playerId", "stint", "teamId", F.col("_from").cast("date").alias("firstDate"), F.col("_to").cast("date").alias("lastDate"),
        "games", (F.col("_within") - F.col("_logged")).alias("missed"), following.alias("nextTeamId"),
    )
