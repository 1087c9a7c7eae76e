"""Moneyline margin, calibration bands, team ratings and rest days on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.operators import markets, ratings


def implied(o):
    if o is None or o == 0:
        return None
    return -o / (-o + 100) if o < 0 else 100 / (o + 100)


ODDS = [
    # eventId, teamType, oddsMoneyline
    (1, "Away", 130.0), (1, "Home", -155.0),
    (2, "Away", -110.0), (2, "Home", -110.0),
    (3, "Away", 250.0), (3, "Home", None),      # one side unpriced: no row
    (4, "Home", -300.0),                        # one side missing: no row
    (5, "Away", 0.0), (5, "Home", -120.0),      # a zero price implies nothing: no row
    (6, "Away", 100.0), (6, "Home", -100.0),
]


@pytest.fixture
def team_odds(spark):
    return spark.createDataFrame(ODDS, "eventId int, teamType string, oddsMoneyline double")


def test_market_hold_matches_direct_computation(team_odds):
    got = {r.eventId: r for r in markets.market_hold(team_odds).collect()}
    assert sorted(got) == [1, 2, 6]
    for e, (a, h) in {1: (130.0, -155.0), 2: (-110.0, -110.0), 6: (100.0, -100.0)}.items():
        pa, ph = implied(a), implied(h)
        r = got[e]
        assert (r.awayMoneyline, r.homeMoneyline) == (a, h)
        assert r.overround == pytest.approx(pa + ph - 1)
        assert r.awayFair == pytest.approx(pa / (pa + ph))
        assert r.homeFair + r.awayFair == pytest.approx(1.0)
    assert got[6].overround == pytest.approx(0.0)


def test_calibration_bands(spark, team_odds):
    graded = spark.createDataFrame(
        [(1, "Away", True), (1, "Home", False), (2, "Away", None), (2, "Home", True), (6, "Away", False),
         (6, "Home", True)],
        "eventId int, teamType string, moneylineWin boolean",
    )
    got = {r.bandStart: r for r in markets.moneyline_calibration(graded, markets.market_hold(team_odds)).collect()}
    # Event 1: away fair 0.417 (band 0.4), home 0.583 (band 0.5); event 2 home 0.5; event 6 both 0.5.
    assert sorted(got) == pytest.approx([0.4, 0.5])
    b5 = got[0.5]
    assert (b5.sides, b5.wins) == (4, 2)
    assert b5.winPct == pytest.approx(0.5)
    assert got[0.4].wins == 1 and got[0.4].bandEnd == pytest.approx(0.5)


def games_table(spark, rows):
    return spark.createDataFrame(
        [(g, dt.datetime.fromisoformat(t) if t else None, a, h) for g, t, a, h in rows],
        "gameId string, gameEt timestamp_ntz, awayTeamId int, homeTeamId int",
    )


def test_rest_days_per_team(spark):
    games = games_table(spark, [
        ("g1", "2023-01-01T19:00:00", 1, 2),
        ("g2", "2023-01-02T19:00:00", 3, 1),   # team 1 back-to-back
        ("g3", "2023-01-05T19:00:00", 1, 2),   # team 1 two days off, team 2 three
        ("g4", "2023-01-20T19:00:00", 2, 1),   # a long break counts in full
        ("g5", "2023-01-20T22:00:00", 1, 4),   # a second game the same day has the same rest
        ("g6", None, 1, 2),                    # no date: no rest value
    ])
    got = {(r.gameId, r.teamId): r.restDays for r in ratings.rest_days(games).collect()}
    assert got == {
        ("g1", 1): None, ("g1", 2): None, ("g2", 3): None, ("g2", 1): 0,
        ("g3", 1): 2, ("g3", 2): 3, ("g4", 2): 14, ("g4", 1): 14, ("g5", 1): 14, ("g5", 4): None,
    }


def test_team_efficiency(spark):
    games = games_table(spark, [("g1", "2023-01-01T19:00:00", 1, 2), ("g2", "2023-01-03T19:00:00", 2, 1)])
    logs = spark.createDataFrame(
        [("g1", 1, "W", 110, 100), ("g1", 2, "L", 100, 98),
         ("g2", 2, "W", 90, None), ("g2", 1, "L", 80, 95)],   # possessions missing: not rated
        "gameId string, teamId int, wl string, pts int, poss int",
    )
    seasons = spark.createDataFrame([("g1", "2022-23"), ("g2", "2022-23")], "gameId string, season string")
    got = {r.teamId: r for r in ratings.team_efficiency(games, logs, seasons).collect()}
    t1 = got[1]
    assert (t1.games, t1.wins, t1.losses, t1.ratedGames) == (2, 1, 1, 1)
    assert t1.offRating == pytest.approx(110.0)
    assert t1.defRating == pytest.approx(100 / 98 * 100)
    assert t1.pace == pytest.approx(99.0)
    assert got[2].netRating == pytest.approx(-t1.netRating)


def test_player_on_off(spark):
    games = games_table(spark, [("g1", "2023-01-01T19:00:00", 1, 2), ("g2", "2023-01-03T19:00:00", 2, 1),
                                ("g3", "2023-01-05T19:00:00", 1, 2)])
    logs = spark.createDataFrame(
        [("g1", 1, 110, 100), ("g1", 2, 100, 100), ("g2", 1, 90, 100), ("g2", 2, 100, 100),
         ("g3", 1, 120, 100), ("g3", 2, 100, None)],   # g3 has no opponent possessions: not rated
        "gameId string, teamId int, pts int, poss int",
    ).withColumn("wl", F.lit(None).cast("string"))
    players = spark.createDataFrame(
        [("g1", 7, 1, 30.0), ("g2", 7, 1, 0.0), ("g3", 7, 1, 25.0), ("g2", 8, 1, 12.0)],
        "gameId string, playerId int, teamId int, min double",
    )
    seasons = spark.createDataFrame([(g, "2022-23") for g in ("g1", "g2", "g3")], "gameId string, season string")
    got = {r.playerId: r for r in ratings.player_on_off_ratings(games, logs, players, seasons)
           .where("teamId = 1").collect()}
    # Player 7 played g1 (+10 per 100) and sat g2 (-10 per 100); player 8 the reverse.
    assert (got[7].gamesWith, got[7].gamesWithout) == (1, 1)
    assert got[7].netWith == pytest.approx(10.0) and got[7].netWithout == pytest.approx(-10.0)
    assert got[7].onOffDiff == pytest.approx(20.0)
    assert got[8].onOffDiff == pytest.approx(-20.0)


def test_ats_streaks(spark):
    from courtline.operators.analysis import ats_streaks

    d = dt.date
    graded = spark.createDataFrame(
        [(1, "g1", 1, d(2023, 1, 1), "miss"), (1, "g2", 2, d(2023, 1, 3), "cover"), (1, "g3", 3, d(2023, 1, 5), "push"),
         (1, "g4", 4, d(2023, 1, 7), "cover"),                     # the push is skipped: two covers in a row
         (2, "g1", 1, d(2023, 1, 1), "cover"), (2, "g2", 2, d(2023, 1, 3), "cover"),   # never broken
         (3, "g5", 5, d(2023, 1, 2), "cover"), (3, "g6", 6, d(2023, 1, 4), "miss"),
         (4, "g7", 7, d(2023, 1, 2), None),                        # no graded line: no row
         (5, "g5", 5, d(2023, 1, 2), "cover"), (5, "g5", 8, d(2023, 1, 2), "cover"),   # two events, one game
         (6, "g5", 5, d(2023, 1, 2), "cover"), (6, "g5", 8, d(2023, 1, 2), "miss")],   # the greater event id counts
        "teamId int, gameId string, eventId bigint, gameDate date, spreadGrade string",
    )
    got = {r.teamId: (r.streakType, r.streakLength, r.lastGameDate) for r in ats_streaks(graded).collect()}
    assert got == {
        1: ("cover", 2, d(2023, 1, 7)), 2: ("cover", 2, d(2023, 1, 3)), 3: ("miss", 1, d(2023, 1, 4)),
        5: ("cover", 1, d(2023, 1, 2)), 6: ("miss", 1, d(2023, 1, 2)),
    }