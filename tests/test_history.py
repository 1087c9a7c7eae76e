"""Reports over several polls of the same events and games, against rows worked out by hand."""

from __future__ import annotations

import copy
import datetime as dt

import pytest

from courtline.plans import odds, reports

from documents import (
    BOOK_DOCUMENT,
    PLAYER_ADVANCED_DOCUMENT,
    PLAYER_BASE_DOCUMENT,
    SCOREBOARD_DOCUMENT,
    T0,
    TEAM_ADVANCED_DOCUMENT,
    TEAM_BASE_DOCUMENT,
    book_row,
    log_row,
    scoreboard_row,
    write_landed,
)

HOUR = dt.timedelta(hours=1)
GAME, OTHER_GAME = "0022200501", "0022200502"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Three polls of each feed; the changes between them are made up for the test.

    The third sportsbook poll moves the spread of event 101 by a point and event
    102 by a day. The second one lands after it, and the first one lands twice.
    One game is postponed and put back; one player's points are corrected.
    """
    moved = copy.deepcopy(BOOK_DOCUMENT)
    moved["eventGroup"]["events"][1]["startDate"] = "2023-01-06T03:00:00.0000000Z"
    lines = moved["eventGroup"]["offerCategories"][1]["offerSubcategoryDescriptors"][1]
    away, home = lines["offerSubcategory"]["offers"][0][0]["outcomes"]
    away["line"], home["line"] = -4.5, 4.5
    postponed = copy.deepcopy(SCOREBOARD_DOCUMENT)
    postponed["scoreboard"]["games"][1]["gameEt"] = "2023-01-06T18:00:00Z"
    corrected = copy.deepcopy(PLAYER_BASE_DOCUMENT)
    points = corrected["resultSets"][0]["headers"].index("PTS")
    corrected["resultSets"][0]["rowSet"][0][points] = 112
    return write_landed(
        spark, str(tmp_path_factory.mktemp("history") / "landed"),
        book=[
            book_row(1, BOOK_DOCUMENT), book_row(1, BOOK_DOCUMENT, landed=T0 + 5 * HOUR),
            book_row(2, BOOK_DOCUMENT, T0 + HOUR, landed=T0 + 3 * HOUR), book_row(3, moved, T0 + 2 * HOUR),
        ],
        scoreboards=[
            scoreboard_row(7, SCOREBOARD_DOCUMENT), scoreboard_row(8, postponed, T0 + HOUR),
            scoreboard_row(9, SCOREBOARD_DOCUMENT, T0 + 2 * HOUR),
        ],
        logs=[
            log_row(7, "team_base", TEAM_BASE_DOCUMENT), log_row(7, "team_advanced", TEAM_ADVANCED_DOCUMENT),
            log_row(7, "player_base", PLAYER_BASE_DOCUMENT), log_row(7, "player_advanced", PLAYER_ADVANCED_DOCUMENT),
            log_row(8, "player_base", corrected, T0 + HOUR), log_row(8, "player_advanced", PLAYER_ADVANCED_DOCUMENT, T0 + HOUR),
        ],
    )


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_odds_history(spark, folder):
    got = reports.odds_history(spark, folder).where("eventId in (101, 102)")
    assert rows(got, "eventId", "teamType", "pollId", "validFrom", "validTo", "spreadLine") == [
        (101, "Away", 1, T0, T0 + 2 * HOUR, -3.5),
        (101, "Away", 3, T0 + 2 * HOUR, None, -4.5),
        (101, "Home", 1, T0, T0 + 2 * HOUR, 3.5),
        (101, "Home", 3, T0 + 2 * HOUR, None, 4.5),
        (102, "Away", 1, T0, None, 2.0),
        (102, "Home", 1, T0, None, -2.0),
    ]


def test_opening_and_closing_lines(spark, folder):
    got = reports.opening_closing_lines(spark, folder).where("eventId = 101 and teamType = 'Home'")
    assert rows(got, "openSpreadLine", "closeSpreadLine", "openTotal", "closeTotal", "openMoneyline", "closeMoneyline", "polls") == [
        (3.5, 4.5, 221.5, 221.5, 130.0, 130.0, 3)
    ]


def test_odds_as_of_a_moment(spark, folder):
    for hours, line in ((1, 3.5), (2, 4.5)):
        got = odds.team_odds_as_of(spark, folder, as_of=str(T0 + hours * HOUR)).where("eventId = 101 and teamType = 'Home'")
        assert rows(got, "spreadLine") == [(line,)]
    assert odds.team_odds_as_of(spark, folder, as_of=str(T0 - HOUR)).count() == 0


def test_reschedules(spark, folder):
    events = rows(reports.rescheduled_events(spark, folder), "eventId", "firstStart", "lastStart", "changes")
    assert events == [(102, dt.datetime(2023, 1, 4, 22), dt.datetime(2023, 1, 5, 22), 1)]
    games = rows(reports.rescheduled_games(spark, folder), "gameId", "firstEt", "lastEt", "changes")
    assert games == [(OTHER_GAME, dt.datetime(2023, 1, 4, 18), dt.datetime(2023, 1, 4, 18), 2)]


def test_stat_corrections(spark, folder):
    got = reports.stat_corrections(spark, folder)
    assert rows(got, "gameId", "playerId", "stat", "firstValue", "lastValue", "versions") == [(GAME, 10, "pts", 110.0, 112.0, 2)]


def test_landing_checks(spark, folder):
    assert rows(reports.duplicate_landings(spark, folder), "source", "pollId", "copies") == [("book", 1, 2)]
    assert rows(reports.late_landings(spark, folder), "source", "pollId", "delaySeconds") == [("book", 2, 7200.0)]


def test_unmapped_codes(spark, folder):
    got = reports.unmapped_codes(spark, folder)
    assert rows(got, "leagueSlug", "code", "events") == [("NBA", c, 1) for c in ("DAL", "GSW", "NOP", "PHX")]


def test_coverage_by_day(spark, folder):
    got = reports.coverage_by_day(spark, folder)
    assert rows(got, "gameDate", "games", "linkedGames", "events", "linkedEvents") == [
        (dt.date(2023, 1, 4), 2, 1, 1, 1), (dt.date(2023, 1, 5), 0, 0, 1, 0), (dt.date(2023, 4, 9), 0, 0, 1, 0)
    ]


def test_daily_slate(spark, folder):
    columns = ("gameId", "eventId", "homeSpreadLine", "totalPointsLine", "homeMoneyline", "awayMoneyline")
    assert rows(reports.daily_slate(spark, folder, day="2023-01-04"), *columns) == [
        (GAME, 101, 4.5, 221.5, 130.0, -150.0), (OTHER_GAME, None, None, None, None, None)
    ]
    assert reports.daily_slate(spark, folder, day="2024-03-01").count() == 0


def test_game_results(spark, folder):
    got = reports.game_results(spark, folder)
    assert rows(got, "gameId", "gameDate", "homePts", "awayPts", "margin", "totalPts") == [
        (GAME, dt.date(2023, 1, 4), 108, 110, -2, 218), (OTHER_GAME, dt.date(2023, 1, 4), None, None, None, None)
    ]
