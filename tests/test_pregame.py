"""What was known before tip-off, on a small made-up season."""

from __future__ import annotations

import datetime as dt

import pytest

from courtline.operators.pregame import pregame_view


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour)


@pytest.fixture(scope="module")
def view(spark) -> dict:
    """Team 1 plays on the 1st, 2nd and 5th, each time at 19:00 in New York, which is midnight in UTC.

    Run 1 gives game a and run 2 game b. Run 3 corrects game a, but its advanced
    response lands only after the third game began; run 0 lands late and is older than run 1.
    """
    games = spark.createDataFrame(
        [("a", at(1, 19), 1, 2), ("b", at(2, 19), 3, 1), ("c", at(5, 19), 1, 2)], "gameId string, gameEt timestamp_ntz, homeTeamId int, awayTeamId int"
    )
    seasons = spark.createDataFrame([(g, "2022-23") for g in "abc"], "gameId string, season string")
    results = spark.createDataFrame([("a", 10), ("b", -4), ("c", None)], "gameId string, margin int")
    landed = [(1, at(2)), (2, at(3)), (0, at(4)), (3, at(4))]
    logs = [(p, f"{grain}_{half}", when, None) for p, when in landed for grain in ("team", "player") for half in ("base", "advanced")]
    logs = [(p, f, at(6, 0) if (p, f.split("_")[1]) == (3, "advanced") else when, r) for p, f, when, r in logs]
    logs += [(2, "team_base", at(9), None), (2, "team_base", at(1), "http_status")]
    team_rows = [(0, "a", 1, 50), (1, "a", 1, 110), (1, "a", 2, 100), (3, "a", 1, 190), (2, "b", 1, 104), (2, "b", 3, 100)]
    # Player 12 sits out game b; player 13 is named for team 2 first.
    player_rows = [(1, "a", 10, 1, 30.0), (1, "a", 12, 1, 10.0), (1, "a", 13, 2, 50.0), (2, "a", 13, 1, 50.0),
                   (2, "b", 10, 1, 40.0), (2, "b", 12, 1, 0.0), (3, "b", 12, 1, 44.0)]
    polls = [(5, at(5)), (6, at(5, 23)), (7, at(6, 0)), (5, at(7)), (4, at(5, 23))]
    odds = [(100, "Home", -3.0, 5), (100, "Home", -4.5, 6), (100, "Home", None, 6), (100, "Home", -9.0, 7), (100, "Home", -1.0, 4),
            (101, "Home", -8.0, 7), (99, "Home", 20.0, 6), (100, "Away", 3.0, 5)]
    found = pregame_view(
        games, seasons, results,
        spark.createDataFrame([(e, "c", at(5).date()) for e in (99, 100, 101)], "dk_event_id int, nba_game_id string, game_date date"),
        spark.createDataFrame(polls, "pollId bigint, landedAt timestamp_ntz"),
        spark.createDataFrame(logs, "pollId bigint, feed string, landedAt timestamp_ntz, reason string"),
        spark.createDataFrame(odds, "eventId int, teamType string, spreadLine double, pollId bigint"),
        spark.createDataFrame(team_rows, "pollId bigint, gameId string, teamId int, pts int"),
        spark.createDataFrame(player_rows, "pollId bigint, gameId string, playerId int, teamId int, min double"),
    )
    return {(r.gameId, r.teamType): tuple(r)[5:] for r in found.collect()}


def test_first_games_have_no_past(view):
    assert view["a", "Home"] == (None, 0, None, None, None, 10) and view["a", "Away"] == (None, 0, None, None, None, -10)
    assert view["b", "Home"] == (None, 0, None, None, None, -4)


def test_form_holds_what_had_landed(view):
    """Before game c team 1 has margins of 10 and 4, and player 12's 10 of 80 minutes are missing."""
    assert view["b", "Away"] == (0, 1, 10.0, 0.0, None, 4)
    assert view["c", "Home"] == (2, 2, 7.0, 0.125, -4.5, None)
    assert view["c", "Away"] == (3, 1, -10.0, 0.0, 3.0, None)
