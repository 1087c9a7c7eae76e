"""Stats-service responses: daily schedules and the four game-log feeds.

Game-log rows are positional; each response names its columns in a header list
whose order differs between responses. Header positions are computed once per
response, then every row's cells are picked by position, so decoding stays a
narrow per-task step. Base and advanced rows of one run meet in a join on the
run id and the row key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import (
    camel_case,
    parse_game_time,
    plain_number,
    team_display_name,
    whole_number,
)
from courtline.schemas import LOG_PAYLOAD, SCOREBOARD_PAYLOAD
from courtline.sources.landed import with_parsed_payload

# Headers each feed must carry, in the order the decoded columns are written.
TEAM_BASE_HEADERS = ("GAME_ID", "TEAM_ID", "WL", "MIN", "PTS", "FGM", "FGA", "FG3M", "FG3A", "FTM",
                     "FTA", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "BLKA", "PF", "PFD")
PLAYER_BASE_HEADERS = ("GAME_ID", "PLAYER_ID", "TEAM_ID", "WL", "MIN", "PTS", "FGM", "FGA", "FG3M",
                       "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK",
                       "BLKA", "PF", "PFD")
TEAM_ADVANCED_HEADERS = ("GAME_ID", "TEAM_ID", "POSS")
PLAYER_ADVANCED_HEADERS = ("GAME_ID", "PLAYER_ID", "TEAM_ID", "POSS")

FEED_HEADERS = {
    "team_base": TEAM_BASE_HEADERS,
    "team_advanced": TEAM_ADVANCED_HEADERS,
    "player_base": PLAYER_BASE_HEADERS,
    "player_advanced": PLAYER_ADVANCED_HEADERS,
}

# Cell types by output column. Team minutes are truncated to whole minutes and
# team turnovers are fractional; player logs keep the opposite types.
TEXT_CELLS = ("gameId", "wl")
DOUBLE_CELLS = {"team": ("tov",), "player": ("min",)}


# Schedule ---------------------------------------------------------------------------------

def classify_scoreboards(polls: DataFrame) -> DataFrame:
    """Decode each landed schedule response and give it at most one rejection reason."""
    parsed = with_parsed_payload(
        polls, SCOREBOARD_PAYLOAD,
        ["pollId", "polledAt", "landedAt", "leagueSlug", "gameDate", "httpStatus", "payload"],
    )
    doc, parsable = F.col("doc"), F.col("parsable")
    games = doc["scoreboard"]["games"]
    reason = (
        F.when(F.col("httpStatus") != 200, F.lit("http_status"))
        .when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~parsable, F.lit("unparsable"))
        .when(games.isNull(), F.lit("no_games"))
    )
    return parsed.select(
        "pollId", "polledAt", "landedAt", "leagueSlug", "gameDate",
        reason.alias("reason"), games.alias("games"),
    )


def scoreboard_documents(classified: DataFrame) -> DataFrame:
    """One row per distinct schedule response: usable flag, reason and number of games."""
    return classified.select(
        "pollId", "leagueSlug", "gameDate",
        F.col("reason").isNull().alias("usable"), "reason",
        F.array_size("games").alias("games"),
    ).dropDuplicates(["pollId"])


def game_rows(classified: DataFrame) -> DataFrame:
    """One stored-shape row per listed game of each usable response (copies not collapsed)."""
    g = F.col("g")

    def side(prefix: str, team: str) -> list:
        t = g[team]
        return [
            whole_number(t["teamId"]).alias(f"{prefix}TeamId"),
            t["teamTricode"].alias(f"{prefix}TeamSlug"),
            team_display_name(t["teamTricode"], t["teamName"]).alias(f"{prefix}TeamName"),
        ]

    return (
        classified.where(F.col("reason").isNull())
        .select("pollId", "leagueSlug", F.posexplode("games").alias("gamePos", "g"))
        .select(
            "pollId",
            F.col("gamePos").cast("int").alias("gamePos"),
            g["gameId"].alias("gameId"),
            parse_game_time(g["gameEt"]).alias("gameEt"),
            *side("away", "awayTeam"),
            *side("home", "homeTeam"),
            "leagueSlug",
        )
    )


def scoreboard_games(classified: DataFrame) -> DataFrame:
    return game_rows(classified).drop("leagueSlug").dropDuplicates(["pollId", "gamePos"])


# Game logs --------------------------------------------------------------------------------

def classify_logs(polls: DataFrame) -> DataFrame:
    """Decode each landed game-log response; reason null when usable, with its first result set."""
    parsed = with_parsed_payload(
        polls, LOG_PAYLOAD,
        ["pollId", "polledAt", "landedAt", "leagueSlug", "feed", "dateFrom", "dateTo", "httpStatus", "payload"],
    )
    doc, parsable = F.col("doc"), F.col("parsable")
    first = F.get(doc["resultSets"], 0)
    missing = F.lit(False)
    for feed, headers in FEED_HEADERS.items():
        lacks = ~F.forall(F.array(*[F.lit(h) for h in headers]),
                          lambda h: F.array_contains(first["headers"], h))
        missing = F.when(F.col("feed") == feed, lacks).otherwise(missing)
    reason = (
        F.when(F.col("httpStatus") != 200, F.lit("http_status"))
        .when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~parsable, F.lit("unparsable"))
        .when(first.isNull() | first["headers"].isNull() | first["rowSet"].isNull(), F.lit("no_result_set"))
        .when(missing, F.lit("missing_header"))
    )
    return parsed.select(
        "pollId", "polledAt", "landedAt", "leagueSlug", "feed", "dateFrom", "dateTo",
        reason.alias("reason"), first["headers"].alias("headers"), first["rowSet"].alias("rowSet"),
    )


def log_documents(classified: DataFrame) -> DataFrame:
    """One row per distinct (pollId, feed): usable flag, reason and number of rows."""
    return classified.select(
        "pollId", "feed", "dateFrom", "dateTo",
        F.col("reason").isNull().alias("usable"), "reason",
        F.array_size("rowSet").alias("rows"),
    ).dropDuplicates(["pollId", "feed"])


def _cell_column(name: str, cell: Column, number: Column, grain: str) -> Column:
    if name in TEXT_CELLS:
        value = cell
    elif name in DOUBLE_CELLS[grain]:
        value = number
    else:
        value = number.try_cast("int")
    return value.alias(name)


def decode_rows(classified: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed's usable responses, each cell found by its header name.

    Copies of a response are not collapsed here; ``rowPos`` is the row's position.
    Numbers are parsed by one expression over all cells of a row: written out
    per column, they make a generated method so long that the JVM only interprets it.
    """
    headers = FEED_HEADERS[feed]
    grain = feed.split("_")[0]
    places = F.transform(F.array(*[F.lit(h) for h in headers]), lambda h: F.array_position("headers", h).cast("int") - 1)
    cells = F.transform("places", lambda p: F.get(F.col("row"), p))
    return (
        classified.where((F.col("feed") == feed) & F.col("reason").isNull())
        .select("pollId", "rowSet", places.alias("places"))  # next to the generator they would be looked up for every row
        .select("pollId", "places", F.posexplode("rowSet").alias("rowPos", "row"))
        .select("pollId", "rowPos", cells.alias("cells"))
        .select("pollId", "rowPos", "cells", F.transform("cells", plain_number).alias("numbers"))
        .select("pollId", F.col("rowPos").cast("int").alias("rowPos"), *[
            _cell_column(camel_case(h), F.get("cells", F.lit(i)), F.get("numbers", F.lit(i)), grain) for i, h in enumerate(headers)
        ])
    )


def decoded_rows(classified: DataFrame, feed: str) -> DataFrame:
    """``decode_rows`` with re-landed copies collapsed: one row per (pollId, rowPos)."""
    return decode_rows(classified, feed).dropDuplicates(["pollId", "rowPos"])


def _last_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "rowPos").alias("_r")).select(
        *key, *[F.col("_r")[c].alias(c) for c in values if c != "rowPos"]
    )


TEAM_LOG_COLUMNS = ["pollId", "gameId", "teamId", "wl", "pts", "fgm", "fga", "fg3M", "fg3A", "ftm",
                    "fta", "oreb", "dreb", "reb", "ast", "tov", "stl", "blk", "blka", "pf", "pfd",
                    "poss", "min"]
PLAYER_LOG_COLUMNS = ["pollId", "gameId", "playerId", "teamId", "wl", "min", "pts", "fgm", "fga",
                      "fg3M", "fg3A", "ftm", "fta", "oreb", "dreb", "reb", "ast", "tov", "stl", "blk",
                      "blka", "pf", "pfd", "poss"]


def poll_team_logs(classified: DataFrame) -> DataFrame:
    """Team base rows joined with possessions of the same run on (gameId, teamId).

    On each side a repeated key keeps its last row. Both sides are reduced by
    the join key before the join, so the join adds no further shuffle.
    """
    key = ["pollId", "gameId", "teamId"]
    base = _last_per_key(decode_rows(classified, "team_base"), key)
    adv = _last_per_key(decode_rows(classified, "team_advanced"), key)
    return base.join(adv, key, "inner").select(*TEAM_LOG_COLUMNS)


def poll_player_logs(classified: DataFrame) -> DataFrame:
    """Player base rows joined with possessions of the same run on (gameId, teamId, playerId).

    On each side a repeated key keeps its last row. A player who shows two teams
    in one game keeps the matched row that stands last in the base response.
    """
    player = ["pollId", "gameId", "playerId"]
    key = [*player, "teamId"]
    base = _last_per_key(decode_rows(classified, "player_base").withColumn("place", F.col("rowPos")), key)
    adv = _last_per_key(decode_rows(classified, "player_advanced"), key)
    row = F.max_by(F.struct(*(c for c in PLAYER_LOG_COLUMNS if c not in player)), "place").alias("_r")
    return base.join(adv, key).groupBy(*player).agg(row).select(*player, "_r.*").select(*PLAYER_LOG_COLUMNS)
