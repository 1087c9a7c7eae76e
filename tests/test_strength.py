"""Power ratings, margin forecasts, stints and availability on small schedules. All teams and scores are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from courtline.operators.analysis import player_availability
from courtline.operators.markets import flat_stake_returns
from courtline.operators.power import margin_forecast, power_ratings
from courtline.operators.stints import player_stints

RESULTS = "gameId string, gameDate date, homeTeamId int, awayTeamId int, margin int"
GAMES = "gameId string, gameEt timestamp_ntz"


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def seasons_of(spark, games: list[str], season: str = "2022-23"):
    return spark.createDataFrame([(g, season) for g in games], "gameId string, season string")


def leagues_of(spark, games: list[str]):
    return spark.createDataFrame([(g, "L") for g in games], "gameId string, leagueSlug string")


def test_ratings_of_two_teams(spark):
    """1 beats 2 by 10 at home, then 2 beats 1 by 2 at home; a game without a margin counts for nobody."""
    results = spark.createDataFrame([("a", day(0), 1, 2, 10), ("b", day(1), 2, 1, 2), ("c", day(2), 3, 1, None)], RESULTS)
    found = power_ratings(results, leagues_of(spark, "abc"), seasons_of(spark, "abc")).orderBy("teamId").collect()
    assert [tuple(r) for r in found] == [("L", "2022-23", 1, 2, 1.6, 6.0), ("L", "2022-23", 2, 2, -1.6, 6.0)]


def test_ratings_equal_a_dense_fit(spark):
    draw = np.random.default_rng(1)
    games = [(str(i), day(0), *map(int, draw.choice(9, 2, replace=False)), int(draw.normal(2, 12))) for i in range(60)]
    ids = [g[0] for g in games]
    found = {r.teamId: r for r in power_ratings(spark.createDataFrame(games, RESULTS), leagues_of(spark, ids), seasons_of(spark, ids)).collect()}
    rows, target = np.zeros((69, 10)), np.zeros(69)
    for i, (_, _, home, away, margin) in enumerate(games):
        rows[i, home], rows[i, away], rows[i, 9], target[i] = 1, -1, 1, margin
    rows[60:, :9] = np.eye(9)
    wanted = np.linalg.lstsq(rows, target, rcond=None)[0]
    assert [found[t].rating for t in range(9)] == pytest.approx(wanted[:9], abs=1e-6)
    assert [found[t].homeAdvantage for t in range(9)] == pytest.approx([wanted[9]] * 9, abs=1e-6)


def forecasts(spark, games: list[tuple], lines: list[tuple]) -> dict:
    results = spark.createDataFrame(games, RESULTS)
    links = spark.createDataFrame([(e, g, day(0)) for e, g, _ in lines], "dk_event_id int, nba_game_id string, game_date date")
    odds = spark.createDataFrame([(e, "Home", s) for e, _, s in lines] + [(1, "Away", 99.0)], "eventId int, teamType string, spreadLine double")
    return {r.gameId: r for r in margin_forecast(results, links, odds).collect()}


def test_forecasts_see_earlier_months_only(spark):
    draw = np.random.default_rng(2)
    games = [(str(i), day(i), *map(int, draw.choice(6, 2, replace=False)), int(draw.normal(3, 9))) for i in range(90)]
    lines = [(i, str(i), float(draw.normal(-3, 5))) for i in range(0, 90, 2)] + [(100, "4", -7.5), (101, "4", None)]
    found = forecasts(spark, games, lines)
    assert all((r.forecast is None) == (r.gameDate < dt.date(2023, 2, 1)) for r in found.values())
    assert (found["4"].lineMargin, found["4"].edge) == (7.5, None)
    assert found["60"].edge == pytest.approx(found["60"].forecast - found["60"].lineMargin)
    assert found["61"].lineMargin is None and found["61"].edge is None
    # Other results from March on change the forecasts of later months, not those of March.
    changed = [(*g[:4], g[4] if g[1] < dt.date(2023, 3, 1) else None if i % 3 else 80) for i, g in enumerate(games)]
    again = forecasts(spark, changed, lines)
    assert {k: r.forecast for k, r in again.items()} == {k: r.forecast for k, r in found.items()}


def test_stints(spark):
    """Player 5 plays for team 1, misses a game, moves to 2 and comes back; player 6 sits out games at both ends."""
    games = [("a", 0), ("b", 1), ("c", 2), ("d", 3), ("e", 4), ("f", 5)]
    games = spark.createDataFrame([(g, dt.datetime(2023, 1, 1 + d, 19)) for g, d in games], GAMES)
    # Team 1 has no log of game c, and game x is not on the schedule.
    team_logs = [("a", 1), ("b", 1), ("d", 1), ("e", 1), ("f", 1), ("x", 1), ("d", 2), ("e", 2)]
    logs = [("a", 5, 1, 9.0), ("b", 5, 1, 0.0), ("c", 5, 1, 8.0), ("d", 5, 2, 7.0), ("f", 5, 1, 6.0), ("b", 6, 1, 5.0), ("e", 6, 1, 5.0), ("x", 6, 1, 5.0)]
    found = player_stints(
        games, spark.createDataFrame(team_logs, "gameId string, teamId int"),
        spark.createDataFrame(logs, "gameId string, playerId int, teamId int, min double"),
    )
    assert [tuple(r) for r in found.orderBy("playerId", "stint").collect()] == [
        (5, 1, 1, day(0), day(2), 2, 1, 2), (5, 2, 2, day(3), day(3), 1, 0, 1), (5, 3, 1, day(5), day(5), 1, 0, None),
        (6, 1, 1, day(1), day(4), 2, 1, None),
    ]


def test_availability(spark):
    """Players 5 and 6 are on team 1's roster; 6 has a log without minutes in game a and none in b."""
    logs = spark.createDataFrame([("a", 5, 1, 9.0), ("b", 5, 1, 3.0), ("a", 6, 1, 0.0)], "gameId string, playerId int, teamId int, min double")
    team_logs = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2), ("old", 1)], "gameId string, teamId int")
    seasons = seasons_of(spark, ["a", "b"]).union(seasons_of(spark, ["old"], "2021-22"))
    found = player_availability(logs, team_logs, seasons).orderBy("playerId", "gameId").collect()
    assert [(r.playerId, r.gameId, r.played) for r in found] == [(5, "a", True), (5, "b", True), (6, "a", False), (6, "b", False)]


def test_one_win_and_one_loss_at_minus_110(spark):
    graded = [(1, "a", "Home", -3.0, None, "cover", None), (2, "b", "Home", -1.5, 0.0, "miss", True), (3, "c", "Home", 2.0, 250.0, None, True)]
    graded = spark.createDataFrame(graded, "eventId int, gameId string, teamType string, spreadLine double, oddsMoneyline double, spreadGrade string, moneylineWin boolean")
    odds = spark.createDataFrame([(i, "Home", -110.0) for i in (1, 2, 3)], "eventId int, teamType string, oddsSpread double")
    events = spark.createDataFrame([(i, "L") for i in (1, 2, 3)], "eventId int, leagueSlug string")
    found = flat_stake_returns(graded, odds, events, seasons_of(spark, "abc")).orderBy("market").collect()
    assert [tuple(r)[2:] for r in found] == [
        ("moneyline", "Home", "underdog", 1, 1, 0, 2.5, 2.5), ("spread", "Home", "favourite", 2, 1, 0, -0.090909, -0.045455),
    ]
