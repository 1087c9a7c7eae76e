"""What each player's presence adds to their team's result against the posted spread."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def solve_ridge(rows: np.ndarray, columns: np.ndarray, signs: np.ndarray, target: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Least squares with a penalty per coefficient, by conjugate gradients on the entries of a sparse matrix.

    Memory grows with the number of entries, not with the square of the coefficients.
    """
    games, size = len(target), len(penalty)

    def transposed(x: np.ndarray) -> np.ndarray:
        return np.bincount(columns, signs * x[rows], size)

    def normal(x: np.ndarray) -> np.ndarray:
        return transposed(np.bincount(rows, signs * x[columns], games)) + penalty * x

    scale = np.bincount(columns, signs**2, size) + penalty
    solution, rest = np.zeros(size), transposed(target)
    step = rest / scale
    error = rest @ step
    enough = error * 1e-26
    for _ in range(20 * size):
        if error <= enough:
            break
        change = normal(step)
        length = error / (step @ change)
        solution += length * step
        rest -= length * change
        scaled = rest / scale
        error, before = rest @ scaled, error
        step = scaled + error / before * step
    return solution


def player_line_value(
    results: DataFrame, lines: DataFrame, leagues: DataFrame, seasons: DataFrame, player_logs: DataFrame, penalty: float = 100.0
) -> DataFrame:
    """Points that each player adds against the spread, adjusted for everyone else who played or was absent.

    Per league and season, a game's margin beyond its line (``lines``: ``gameId, lineMargin``)
    is split into a constant, a term per team and the values of the players of both
    sides. ``penalty`` (above 0) draws the values to zero, the more the fewer games a player has.
    Only games with a margin, a line and players of both teams count. A fit's
    group holds one league's season: two short lists of players per game.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    key = ["leagueSlug", "season"]
    games = results.where("margin IS NOT NULL").join(lines.where("lineMargin IS NOT NULL"), "gameId")
    games = games.join(leagues, "gameId").join(seasons.select("gameId", "season"), "gameId").select(
        *key, "gameId", "homeTeamId", "awayTeamId", (F.col("margin") - F.col("lineMargin")).alias("beyond")
    )
    sides = player_logs.where("min > 0").groupBy("gameId", "teamId").agg(F.collect_list("playerId").alias("players"))
    for side in ("home", "away"):
        own = sides.select("gameId", F.col("teamId").alias(f"{side}TeamId"), F.col("players").alias(side))
        games = games.join(own, ["gameId", f"{side}TeamId"])

    def fit(season: pd.DataFrame) -> pd.DataFrame:
        n = len(season)
        teams, team_places = np.unique(season[["homeTeamId", "awayTeamId"]].to_numpy(), return_inverse=True)
        home, away = (season[side].to_list() for side in ("home", "away"))
        in_game = np.concatenate([np.repeat(np.arange(n), [len(p) for p in side]) for side in (home, away)])
        players, places = np.unique(np.concatenate([*home, *away]), return_inverse=True)
        at_home = np.repeat([1.0, -1.0], [sum(map(len, home)), sum(map(len, away))])
        first = 1 + len(teams)
        home_team, away_team = team_places.reshape(-1, 2).T
        every = np.arange(n)
        solution = solve_ridge(
            np.concatenate([every, every, every, in_game]),
            np.concatenate([np.zeros(n, int), 1 + home_team, 1 + away_team, first + places]),
            np.concatenate([np.ones(n), np.ones(n), -np.ones(n), at_home]),
            season["beyond"].to_numpy(float),
            np.repeat([0.0, 1.0, penalty], [1, len(teams), len(players)]),
        )
        played = np.unique(np.stack([places, in_game]), axis=1)[0]
        return pd.DataFrame({
            "leagueSlug": season["leagueSlug"].iloc[0], "season": season["season"].iloc[0], "playerId": players,
            "games": np.bincount(played, minlength=len(players)), "value": solution[first:].round(6) + 0.0,
        })

    return games.groupBy(*key).applyInPandas(fit, "leagueSlug string, season string, playerId int, games bigint, value double")
