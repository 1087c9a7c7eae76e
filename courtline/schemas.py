"""Declared schemas: the landed response tables, the JSON payloads and the stored tables.

Schemas are Spark DDL strings, accepted by ``from_json`` and ``DataFrameReader.schema``.

Every JSON leaf is declared as text. Numbers read into a text field keep their
written form, while text read into a numeric field would silently become null,
so values are cast after parsing (see ``courtline.functions.columns``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

CORRUPT = "_corrupt_record"

# Sportsbook event-group response.
BOOK_PAYLOAD = (
    "eventGroup struct<"
    "events: array<struct<eventId: string, nameIdentifier: string, startDate: string,"
    " teamShortName1: string, teamShortName2: string, eventStatus: struct<state: string>>>,"
    "offerCategories: array<struct<name: string,"
    " offerSubcategoryDescriptors: array<struct<subcategoryId: string,"
    "  offerSubcategory: struct<offers: array<array<struct<eventId: string, label: string,"
    "   outcomes: array<struct<label: string, oddsAmerican: string, line: string>>>>>>>>>>>"
)

# Stats schedule response.
SCOREBOARD_PAYLOAD = (
    "scoreboard struct<games: array<struct<gameId: string, gameEt: string,"
    " awayTeam: struct<teamId: string, teamTricode: string, teamName: string>,"
    " homeTeam: struct<teamId: string, teamTricode: string, teamName: string>>>>"
)

# Stats game-log response: positional rows named by a header list.
LOG_PAYLOAD = "resultSets array<struct<headers: array<string>, rowSet: array<array<string>>>>"

# Landed response tables, one row per arrived response.
BOOK_POLLS = (
    "pollId bigint, polledAt timestamp_ntz, landedAt timestamp_ntz, leagueSlug string,"
    " eventGroupId int, httpStatus int, payload string"
)
SCOREBOARD_POLLS = (
    "pollId bigint, polledAt timestamp_ntz, landedAt timestamp_ntz, leagueSlug string,"
    " gameDate date, httpStatus int, payload string"
)
LOG_POLLS = (
    "pollId bigint, polledAt timestamp_ntz, landedAt timestamp_ntz, leagueSlug string,"
    " feed string, dateFrom date, dateTo date, httpStatus int, payload string"
)
SLUG_ALIASES = "league_slug string, dk_slug string, team_slug string"

LANDED = {
    "book_polls": BOOK_POLLS,
    "scoreboard_polls": SCOREBOARD_POLLS,
    "log_polls": LOG_POLLS,
    "slug_aliases": SLUG_ALIASES,
}


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns in order, primary key and declared rules."""

    name: str
    ddl: str
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [part.split()[0] for part in self.ddl.split(",")]

    @property
    def types(self) -> dict[str, str]:
        return dict(part.split() for part in self.ddl.split(","))

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable and c != "pollId"]


BOOK_EVENTS = TableSpec(
    "book_events",
    "eventId int, startDate timestamp_ntz, awayTeamSlug string, homeTeamSlug string,"
    " awayTeamName string, homeTeamName string, leagueSlug string, pollId bigint",
    key=("eventId",),
    max_length={"awayTeamSlug": 3, "homeTeamSlug": 3, "awayTeamName": 30,
                "homeTeamName": 30, "leagueSlug": 10},
)

TEAM_ODDS = TableSpec(
    "team_odds",
    "eventId int, teamType string, oddsMoneyline double, oddsSpread double,"
    " spreadLine double, totalPointsLine double, pollId bigint",
    key=("eventId", "teamType"),
    nullable=("oddsMoneyline", "oddsSpread", "spreadLine", "totalPointsLine"),
    max_length={"teamType": 4},
)

GAMES = TableSpec(
    "games",
    "gameId string, gameEt timestamp_ntz, awayTeamId int, awayTeamSlug string,"
    " awayTeamName string, homeTeamId int, homeTeamSlug string, homeTeamName string,"
    " pollId bigint",
    key=("gameId",),
    max_length={"gameId": 25, "awayTeamSlug": 3, "homeTeamSlug": 3,
                "awayTeamName": 30, "homeTeamName": 30},
)

TEAM_LOGS = TableSpec(
    "team_logs",
    "gameId string, teamId int, wl string, pts int, fgm int, fga int, fg3M int, fg3A int,"
    " ftm int, fta int, oreb int, dreb int, reb int, ast int, tov double, stl int, blk int,"
    " blka int, pf int, pfd int, poss int, min int, pollId bigint",
    key=("gameId", "teamId"),
    max_length={"gameId": 25, "wl": 1},
)

PLAYER_LOGS = TableSpec(
    "player_logs",
    "gameId string, playerId int, teamId int, wl string, min double, pts int, fgm int,"
    " fga int, fg3M int, fg3A int, ftm int, fta int, oreb int, dreb int, reb int, ast int,"
    " tov int, stl int, blk int, blka int, pf int, pfd int, poss int, pollId bigint",
    key=("gameId", "playerId"),
    max_length={"gameId": 25, "wl": 1},
)

TEAM_ALIASES = TableSpec(
    "team_aliases",
    "league_slug string, dk_slug string, team_slug string",
    key=("league_slug", "dk_slug"),
    max_length={"league_slug": 10, "dk_slug": 5, "team_slug": 5},
)

TABLES = {t.name: t for t in (BOOK_EVENTS, TEAM_ODDS, GAMES, TEAM_LOGS, PLAYER_LOGS, TEAM_ALIASES)}

# Box-score statistics decoded from the log feeds, by output name and type.
# Team and player feeds differ only in the types of ``min`` and ``tov``.
COUNTING_STATS = ("pts", "fgm", "fga", "fg3M", "fg3A", "ftm", "fta", "oreb", "dreb", "reb",
                  "ast", "stl", "blk", "blka", "pf", "pfd")
