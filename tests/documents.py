"""Small landed tables built from hand-written responses.

All team names, ids, prices and scores here are made up for the tests; only
the four sportsbook aliases are the ones the original league setup used.
"""

from __future__ import annotations

import datetime as dt
import json

from courtline.schemas import LANDED

BOOK_DOCUMENT = {"eventGroup": {
    "events": [
        {"eventId": "101", "nameIdentifier": "BOS Celtics @ NY Knicks", "startDate": "2023-01-05T00:30:00.0000000Z",
         "teamShortName1": "BOS", "teamShortName2": "NY", "eventStatus": {"state": "NOT_STARTED"}},
        {"eventId": "102", "nameIdentifier": "GS Warriors  @ PHO Suns ", "startDate": "2023-01-05T03:00:00.0000000Z",
         "teamShortName1": "GS", "teamShortName2": "PHO", "eventStatus": {"state": "NOT_STARTED"}},
        {"eventId": "103", "nameIdentifier": "MIA Heat @ CHI Bulls", "startDate": "2023-01-04T23:00:00.0000000Z",
         "teamShortName1": "MIA", "teamShortName2": "CHI", "eventStatus": {"state": "STARTED"}},
        {"eventId": "104", "nameIdentifier": "NO Pelicans @ DAL Mavericks", "startDate": "2023-04-10T04:30:00.0000000Z",
         "teamShortName1": "NO", "teamShortName2": "DAL", "eventStatus": {"state": "NOT_STARTED"}}],
    "offerCategories": [
        {"name": "Player Props"},
        {"name": "Game Lines", "offerSubcategoryDescriptors": [
            {"subcategoryId": 9999},
            {"subcategoryId": 4511, "offerSubcategory": {"offers": [
                [{"eventId": "101", "label": "Spread", "outcomes": [
                    {"label": "BOS Celtics", "oddsAmerican": "-110", "line": -3.5},
                    {"label": "NY Knicks", "oddsAmerican": "-108", "line": 3.5}]},
                 {"eventId": "101", "label": "Total", "outcomes": [
                     {"label": "Over", "oddsAmerican": "-110", "line": 221.5},
                     {"label": "Under", "oddsAmerican": "-110", "line": 221.5}]},
                 {"eventId": "101", "label": "Moneyline", "outcomes": [
                     {"label": "BOS Celtics", "oddsAmerican": "-150"}, {"label": "NY Knicks", "oddsAmerican": "+130"}]},
                 {"eventId": "101", "label": "Spread", "outcomes": [
                     {"label": "BOS Celtics", "oddsAmerican": "+200", "line": -9.5},
                     {"label": "NY Knicks", "oddsAmerican": "-250", "line": 9.5}]}],
                [{"eventId": "102", "label": "Spread", "outcomes": [
                    {"label": "GS Warriors", "oddsAmerican": "-105", "line": 2},
                    {"label": "PHO Suns", "oddsAmerican": "-115", "line": -2}]},
                 {"eventId": "102", "label": "Total", "outcomes": [
                     {"label": "Over", "oddsAmerican": "-110", "line": 230},
                     {"label": "Under", "oddsAmerican": "-110", "line": 230}]}],
                [{"eventId": "103", "label": "Moneyline", "outcomes": [
                    {"label": "MIA Heat", "oddsAmerican": "+100"}, {"label": "CHI Bulls", "oddsAmerican": "-120"}]}],
                [{"eventId": "104", "label": "Total", "outcomes": [
                    {"label": "Over", "oddsAmerican": "-110", "line": 215},
                    {"label": "Under", "oddsAmerican": "-110", "line": 215}]}],
                []]}}]}]}}

SCOREBOARD_DOCUMENT = {"scoreboard": {"games": [
    {"gameId": "0022200501", "gameEt": "2023-01-04T19:30:00Z",
     "awayTeam": {"teamId": 1, "teamTricode": "BOS", "teamName": "Celtics"},
     "homeTeam": {"teamId": 2, "teamTricode": "NYK", "teamName": "Knicks"}},
    {"gameId": "0022200502", "gameEt": "2023-01-04T18:00:00Z",
     "awayTeam": {"teamId": 3, "teamTricode": "MIA", "teamName": "Heat"},
     "homeTeam": {"teamId": 4, "teamTricode": "CHI", "teamName": "Bulls"}}]}}

TEAM_BASE_HEADERS = ["GAME_ID", "TEAM_ID", "WL", "MIN", "PTS", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB",
                     "DREB", "REB", "AST", "TOV", "STL", "BLK", "BLKA", "PF", "PFD"]
TEAM_BASE_ROWS = [
    ["0022200501", 1, "W", 48.0, 110, 40, 85, 12, 33, 18, 22, 9, 35, 44, 25, 13.0, 7, 5, 4, 19, 21],
    ["0022200501", 2, "L", 47.9, 108, 39, 88, 10, 30, 20, 25, 11, 32, 43, 22, 12.0, 6, 4, 5, 21, 19],
    ["0022200502", 3, "W", 48.0, 100, 38, 80, 9, 28, 15, 20, 8, 30, 38, 20, 10.0, 5, 3, 2, 18, 17]]
TEAM_BASE_DOCUMENT = {"resultSets": [{"headers": TEAM_BASE_HEADERS, "rowSet": TEAM_BASE_ROWS}]}
TEAM_ADVANCED_DOCUMENT = {"resultSets": [{"headers": ["POSS", "PACE", "TEAM_ID", "GAME_ID"],
                                          "rowSet": [[98, 97.5, 1, "0022200501"], [97, 97.5, 2, "0022200501"]]}]}
# The player feeds: the team documents with a player id added to every row.
PLAYER_BASE_DOCUMENT = {"resultSets": [{"headers": TEAM_BASE_HEADERS + ["PLAYER_ID"],
                                        "rowSet": [r + [10 + i] for i, r in enumerate(TEAM_BASE_ROWS)]}]}
PLAYER_ADVANCED_DOCUMENT = {"resultSets": [{"headers": ["POSS", "PACE", "TEAM_ID", "GAME_ID", "PLAYER_ID"],
                                            "rowSet": [[98, 97.5, 1, "0022200501", 10], [97, 97.5, 2, "0022200501", 11]]}]}

ALIASES = [("NBA", "NY", "NYK"), ("NBA", "NO", "NOP"), ("NBA", "PHO", "PHX"), ("NBA", "GS", "GSW")]

T0 = dt.datetime(2023, 1, 4, 12, 0)


def book_row(poll_id, payload, polled=T0, landed=None, status=200, league="NBA"):
    body = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    return (poll_id, polled, landed or polled + dt.timedelta(minutes=1), league, 1, status, body)


def scoreboard_row(poll_id, payload, polled=T0, status=200, league="NBA"):
    body = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    return (poll_id, polled, polled + dt.timedelta(minutes=1), league, dt.date(2023, 1, 4), status, body)


def log_row(poll_id, feed, payload, polled=T0, status=200, league="NBA"):
    body = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    day = dt.date(2023, 1, 4)
    return (poll_id, polled, polled + dt.timedelta(minutes=1), league, feed, day, day, status, body)


def write_landed(spark, folder: str, book=(), scoreboards=(), logs=(), aliases=ALIASES) -> str:
    """Write the four landed tables into ``folder`` and return it."""
    tables = {"book_polls": book, "scoreboard_polls": scoreboards, "log_polls": logs, "slug_aliases": aliases}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), LANDED[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def standard_folder(spark, folder: str) -> str:
    """One poll of each feed holding the documents above."""
    return write_landed(
        spark, folder,
        book=[book_row(1, BOOK_DOCUMENT)],
        scoreboards=[scoreboard_row(7, SCOREBOARD_DOCUMENT)],
        logs=[log_row(7, "team_base", TEAM_BASE_DOCUMENT), log_row(7, "team_advanced", TEAM_ADVANCED_DOCUMENT),
              log_row(7, "player_base", PLAYER_BASE_DOCUMENT), log_row(7, "player_advanced", PLAYER_ADVANCED_DOCUMENT)],
    )
