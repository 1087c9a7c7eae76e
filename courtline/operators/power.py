"""Team strength and margin forecasts by least squares.

The sums that a fit needs are aggregated in Spark, so every game is read once
and reduced where it lies. What is left per fit is a small system of equations,
solved in its own group: one per league and season, or one per month.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Games that count as played by an average team next to a team's own, before its form is trusted.
PRIOR_GAMES = 6
# Weight that draws the forecast's coefficients to zero, in squared points.
PENALTY = 30.0


def solve_ratings(games: np.ndarray, home: np.ndarray, away: np.ndarray, margins: np.ndarray, teams: int) -> np.ndarray:
    """Ratings of ``teams`` and, last, the home advantage, from the number and summed margin of games per pairing.

    Minimises the squared errors of (home advantage + home rating - away rating)
    plus the squared ratings, which has exactly one solution.
    """
    matrix = np.diag([1.0] * teams + [0.0])
    target = np.zeros(teams + 1)
    signs = [(home, 1), (away, -1), (np.full(len(games), teams), 1)]
    for row, a in signs:
        np.add.at(target, row, a * margins)
        for column, b in signs:
            np.add.at(matrix, (row, column), a * b * games)
    return np.linalg.solve(matrix, target)


def power_ratings(results: DataFrame, leagues: DataFrame, seasons: DataFrame) -> DataFrame:
    """Ratings in points of all teams of a league and season, adjusted for opponents and home advantage.

    ``leagues`` has ``gameId, leagueSlug``. Games without a margin are left out.
    Games are first summed per pairing of teams, so a fit's group is bounded by the league's size.
    """
    key = ["leagueSlug", "season"]
    pairings = (
        results.where(F.col("margin").isNotNull())
        .join(leagues, "gameId")
        .join(seasons.select("gameId", "season"), "gameId")
        .groupBy(*key, "homeTeamId", "awayTeamId")
        .agg(F.count("*").alias("n"), F.sum("margin").alias("margins"))
    )

    def fit(pairs: pd.DataFrame) -> pd.DataFrame:
        n = pairs["n"].to_numpy(float)
        teams, places = np.unique(pairs[["homeTeamId", "awayTeamId"]].to_numpy(), return_inverse=True)
        home, away = places.reshape(-1, 2).T
        *ratings, advantage = solve_ratings(n, home, away, pairs["margins"].to_numpy(float), len(teams)).round(6) + 0.0
        played = np.bincount(home, n, len(teams)) + np.bincount(away, n * (home != away), len(teams))
        return pd.DataFrame({
            "leagueSlug": pairs["leagueSlug"].iloc[0], "season": pairs["season"].iloc[0], "teamId": teams,
            "games": played.astype("int64"), "rating": ratings, "homeAdvantage": advantage,
        })

    schema = "leagueSlug string, season string, teamId int, games bigint, rating double, homeAdvantage double"
    return pairings.groupBy(*key).applyInPandas(fit, schema)


# Forecasts ---------------------------------------------------------------------------------

def month_of(day: Column | str) -> Column:
    return F.trunc(day, "month")


def form_before_month(results: DataFrame) -> DataFrame:
    """Each team's form at the start of each month that it plays in: ``teamId, month, form``.

    Form is the team's average margin in all earlier months, drawn towards 0 while games are few.
    """
    sides = F.array(
        F.struct(F.col("homeTeamId").alias("teamId"), F.col("margin").alias("m")),
        F.struct(F.col("awayTeamId").alias("teamId"), (-F.col("margin")).alias("m")),
    )
    monthly = results.select(month_of("gameDate").alias("month"), F.inline(sides)).groupBy("teamId", "month").agg(
        F.sum("m").alias("points"), F.count("m").alias("n")
    )
    earlier = Window.partitionBy("teamId").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    total = [F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("points", "n")]
    return monthly.select("teamId", "month", (total[0] / (total[1] + PRIOR_GAMES)).alias("form"))


def posted_margins(links: DataFrame, odds: DataFrame) -> DataFrame:
    """``gameId, lineMargin``: the home margin that a game's posted spread implies; of several linked events the latest counts."""
    lines = odds.where((F.col("teamType") == "Home") & F.col("spreadLine").isNotNull()).select("eventId", "spreadLine")
    posted = links.select(F.col("dk_event_id").alias("eventId"), F.col("nba_game_id").alias("gameId")).join(lines, "eventId")
    return posted.groupBy("gameId").agg((-F.max_by("spreadLine", "eventId")).alias("lineMargin"))


def margin_forecast(results: DataFrame, links: DataFrame, odds: DataFrame) -> DataFrame:
    """Expected home margin of every game, the margin that its posted line implies, and the difference.

    A game's forecast is a line through what was known before its month: the
    form of both teams and the posted spread. Its coefficients are fitted on
    the games of earlier months, so no result of a month reaches that month's forecasts.
    They are null as long as no earlier game has a margin.
    """
    games = results.select("gameId", "gameDate", "homeTeamId", "awayTeamId", "margin", month_of("gameDate").alias("month"))
    games = games.join(posted_margins(links, odds), "gameId", "left")
    form = form_before_month(results)
    for side in ("home", "away"):
        own = form.select(F.col("teamId").alias(f"{side}TeamId"), "month", F.col("form").alias(f"_{side}"))
        games = games.join(own, [f"{side}TeamId", "month"], "left")
    strength = F.coalesce(F.col("_home") - F.col("_away"), F.lit(0.0))
    has_line = F.col("lineMargin").isNotNull()
    # With a line, form may count for less than without one.
    inputs = {
        "_x0": F.lit(1.0),
        "_x1": F.when(has_line, 0.0).otherwise(strength),
        "_x2": F.when(has_line, strength).otherwise(0.0),
        "_x3": F.coalesce("lineMargin", F.lit(0.0)),
    }
    games = games.withColumns(inputs)
    names = list(inputs)
    products = [F.coalesce(F.sum(F.when(F.col("margin").isNotNull(), F.col(a) * F.col(b))), F.lit(0.0)) for a in names for b in names]
    targets = [F.coalesce(F.sum(F.col(a) * F.col("margin")), F.lit(0.0)) for a in names]
    # One row per month from here on: sums over all earlier months, then one small fit for each.
    monthly = games.groupBy("month").agg(F.array(*products, *targets).alias("sums"))
    size = len(names) * (len(names) + 1)
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.select("month", F.array(*(F.sum(F.col("sums")[i]).over(earlier) for i in range(size))).alias("sums"))

    def fit(months: pd.DataFrame) -> pd.DataFrame:
        sums = np.array(months["sums"].iloc[0], float)
        matrix, target = sums[: -len(names)].reshape(len(names), -1), sums[-len(names) :]
        known = matrix[0, 0] > 0  # the number of earlier games with a margin
        penalty = np.diag([0.0, *[PENALTY] * (len(names) - 1)])
        return months.assign(weights=[np.linalg.solve(matrix + penalty, target) if known else None])[["month", "weights"]]

    fitted = monthly.groupBy("month").applyInPandas(fit, "month date, weights array<double>")
    forecast = reduce(add, [F.col("weights")[i] * F.col(x) for i, x in enumerate(names)])
    return games.join(fitted, "month").select("gameId", "gameDate", "margin", "lineMargin", forecast.alias("forecast")).withColumn(
        "edge", F.col("forecast") - F.col("lineMargin")
    )
