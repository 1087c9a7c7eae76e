"""Stats jobs over a data folder: schedule and game-log decoding, validation and current tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import game_date, season_label
from courtline.operators import stats
from courtline.operators.merge import upsert
from courtline.operators.reports import latest_game_day
from courtline.operators.validate import record_key, rejected_rows, valid_rows
from courtline.plans.odds import QUARANTINE
from courtline.schemas import GAMES, PLAYER_LOGS, TEAM_LOGS, TableSpec
from courtline.sources.landed import read_log_polls, read_scoreboard_polls
from courtline.sources.state import WITHDRAWN, BatchState
from courtline.sources.tables import new_run_dir, write_table

GAME_VALUES = ("gameEt", "awayTeamId", "awayTeamSlug", "awayTeamName", "homeTeamId", "homeTeamSlug", "homeTeamName")
TEAM_LOG_VALUES = tuple(c for c in TEAM_LOGS.columns if c not in ("gameId", "teamId", "pollId"))
PLAYER_LOG_VALUES = tuple(c for c in PLAYER_LOGS.columns if c not in ("gameId", "playerId", "teamId", "pollId"))


def _types(spec: TableSpec, names: tuple[str, ...]) -> str:
    return ", ".join(f"{c} {spec.types[c]}" for c in names)


# Stored merge state: a table's columns and the run that gave each tracked value.
GAMES_STATE = f"gameId string, {_types(GAMES, GAME_VALUES)}, pollId bigint, gamePos int"
TEAM_LOGS_STATE = f"gameId string, teamId int, {_types(TEAM_LOGS, TEAM_LOG_VALUES)}, pollId bigint"
PLAYER_LOGS_STATE = (
    f"gameId string, playerId int, {_types(PLAYER_LOGS, PLAYER_LOG_VALUES)}, pollId bigint,"
    " teamId int, teamId__at struct<pollId: bigint>"
)


def classified_scoreboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.classify_scoreboards(read_scoreboard_polls(spark, data_dir))


def classified_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.classify_logs(read_log_polls(spark, data_dir))


def scoreboard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.scoreboard_documents(classified_scoreboards(spark, data_dir))


def scoreboard_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.scoreboard_games(classified_scoreboards(spark, data_dir))


def log_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.log_documents(classified_logs(spark, data_dir))


def team_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.decoded_rows(classified_logs(spark, data_dir), "team_base")


def team_advanced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.decoded_rows(classified_logs(spark, data_dir), "team_advanced")


def player_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.decoded_rows(classified_logs(spark, data_dir), "player_base")


def player_advanced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.decoded_rows(classified_logs(spark, data_dir), "player_advanced")


def poll_team_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.poll_team_logs(classified_logs(spark, data_dir))


def poll_player_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.poll_player_logs(classified_logs(spark, data_dir))


def validate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_rows(scoreboard_games(spark, data_dir), GAMES, ["pollId", "gamePos", "gameId"])


def validate_team_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_rows(poll_team_logs(spark, data_dir), TEAM_LOGS, ["pollId", "gameId", "teamId"])


def validate_player_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_rows(poll_player_logs(spark, data_dir), PLAYER_LOGS, ["pollId", "gameId", "playerId"])


# Merges ------------------------------------------------------------------------------------

def merge_games(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Every column from the greatest (pollId, gamePos): a postponed game ends on its new date."""
    return upsert(current, valid_rows(rows, GAMES), key=["gameId"], order=["pollId", "gamePos"], latest=GAME_VALUES)


def merge_team_logs(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    return upsert(current, valid_rows(rows, TEAM_LOGS), key=["gameId", "teamId"], order=["pollId"],
                  latest=TEAM_LOG_VALUES)


def merge_player_logs(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Every column from the latest run, except ``teamId``, which is set once by the earliest run."""
    return upsert(current, valid_rows(rows, PLAYER_LOGS), key=["gameId", "playerId"], order=["pollId"],
                  latest=PLAYER_LOG_VALUES, earliest=("teamId",))


def games_from(classified: DataFrame) -> DataFrame:
    return merge_games(None, stats.game_rows(classified)).select(*GAMES.columns)


def team_logs_from(classified_logs_df: DataFrame) -> DataFrame:
    return merge_team_logs(None, stats.poll_team_logs(classified_logs_df)).select(*TEAM_LOGS.columns)


def player_logs_from(classified_logs_df: DataFrame) -> DataFrame:
    return merge_player_logs(None, stats.poll_player_logs(classified_logs_df)).select(*PLAYER_LOGS.columns)


def games_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return games_from(classified_scoreboards(spark, data_dir))


def team_logs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_logs_from(classified_logs(spark, data_dir))


def store_games(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current schedule table to a new folder and return what was stored."""
    return write_table(games_current(spark, data_dir), new_run_dir(spark, "games", out_dir))


def store_team_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current team logs to a new folder and return what was stored."""
    return write_table(team_logs_current(spark, data_dir), new_run_dir(spark, "team_logs", out_dir))


def player_logs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current player logs computed from the landed runs (lazily, nothing written)."""
    return player_logs_from(classified_logs(spark, data_dir))


def game_seasons_from(games: DataFrame) -> DataFrame:
    return games.select(
        "gameId", game_date("gameEt").alias("gameDate"), season_label(game_date("gameEt")).alias("season")
    )


def game_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season label of every current game."""
    return game_seasons_from(games_current(spark, data_dir))


def stats_quarantine(
    scoreboards: DataFrame, logs: DataFrame, team_rows: DataFrame | None = None, player_rows: DataFrame | None = None
) -> DataFrame:
    """Rejected schedule and log responses and rejected game, team-log and player-log rows.

    ``team_rows`` and ``player_rows`` are the rows of ``logs`` where the caller has them already.
    """
    team_rows = stats.poll_team_logs(logs) if team_rows is None else team_rows
    player_rows = stats.poll_player_logs(logs) if player_rows is None else player_rows

    def docs(df: DataFrame, source) -> DataFrame:
        return df.where(F.col("reason").isNotNull()).select(
            source.alias("source"), "pollId", F.lit(None).cast("string").alias("record_key"),
            F.array("reason").alias("reasons"), F.lit(None).cast("int").alias("_pos"),
        )

    games = rejected_rows(stats.game_rows(scoreboards), GAMES, ["pollId", "gamePos", "gameId"]).select(
        F.lit("games").alias("source"), "pollId", record_key(["gameId"]).alias("record_key"), "reasons",
        F.col("gamePos").alias("_pos"),
    )
    team = rejected_rows(team_rows, TEAM_LOGS, ["pollId", "gameId", "teamId"]).select(
        F.lit("team_logs").alias("source"), "pollId", record_key(["gameId", "teamId"]).alias("record_key"), "reasons",
        F.lit(None).cast("int").alias("_pos"),
    )
    player = rejected_rows(player_rows, PLAYER_LOGS, ["pollId", "gameId", "playerId"]).select(
        F.lit("player_logs").alias("source"), "pollId", record_key(["gameId", "playerId"]).alias("record_key"), "reasons",
        F.lit(None).cast("int").alias("_pos"),
    )
    out = docs(scoreboards, F.lit("scoreboard")).unionByName(docs(logs, F.col("feed")))
    return out.unionByName(games).unionByName(team).unionByName(player).dropDuplicates(
        ["source", "pollId", "record_key", "_pos"]
    )


def fold_stats(state: BatchState, scoreboards: DataFrame, logs: DataFrame, batch: int) -> None:
    """Merge landed schedule and game-log rows into the stored tables as batch ``batch``.

    Each response is decoded once, into stored typed columns, and quarantined
    at once if it is rejected. Its rows are stored too, for the tables and the quarantine to share. Base and advanced rows of a run are joined, so a
    usable game-log response stays pending, decoded, until the other response
    of its pair has landed. Responses that land again change nothing, and withdrawn ones stay out.
    """
    prev = state.committed_before(batch)
    boards = state.stored("decoded_scoreboards", batch, stats.classify_scoreboards(state.not_withdrawn(scoreboards, batch)))
    rows = state.stored("decoded_logs", batch, stats.classify_logs(state.not_withdrawn(logs, batch)))
    arrived = rows.select("pollId", "feed").distinct()
    earlier = state.read_log("arrived", "pollId bigint, feed string", before=batch)
    pending = state.read("pending", prev, rows.schema)
    if pending is not None:
        rows = rows.unionByName(pending)
    known = arrived if earlier is None else arrived.unionByName(earlier)
    grain = F.substring_index("feed", "_", 1)  # team or player
    alone = known.groupBy("pollId", grain.alias("grain")).agg(F.count_distinct("feed").alias("n")).where("n = 1")
    waiting = rows.where(F.col("reason").isNull()).withColumn("grain", grain).join(alone, ["pollId", "grain"], "left_semi")
    team_rows, player_rows = state.stored_all(batch, {
        "team_rows": stats.poll_team_logs(rows), "player_rows": stats.poll_player_logs(rows),
    })
    state.write(batch, {
        "games": merge_games(state.read("games", prev, GAMES_STATE), stats.game_rows(boards)),
        "team_logs": merge_team_logs(state.read("team_logs", prev, TEAM_LOGS_STATE), team_rows),
        "player_logs": merge_player_logs(state.read("player_logs", prev, PLAYER_LOGS_STATE), player_rows),
        "quarantine": state.new_rows("quarantine", QUARANTINE, batch, stats_quarantine(boards, rows, team_rows, player_rows)),
        "pending": waiting.select(*rows.columns),
        "arrived": arrived,
        "withdrawn": state.spark.createDataFrame([], WITHDRAWN),
    })
    state.commit(batch)


def stored_stats_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The latest committed games, team_logs, player_logs and quarantine tables of an ingest folder."""
    state = BatchState(spark, f"{out_dir}/stats")
    last = state.latest()
    if last is None:
        empty = {t.name: t.ddl for t in (GAMES, TEAM_LOGS, PLAYER_LOGS)} | {"quarantine": QUARANTINE}
        return {k: spark.createDataFrame([], v).drop("_pos") for k, v in empty.items()}
    return {
        "games": state.read("games", last, GAMES_STATE).select(*GAMES.columns),
        "team_logs": state.read("team_logs", last, TEAM_LOGS_STATE).select(*TEAM_LOGS.columns),
        "player_logs": state.read("player_logs", last, PLAYER_LOGS_STATE).select(*PLAYER_LOGS.columns),
        "quarantine": state.read_log("quarantine", QUARANTINE).drop("_pos"),
    }


def run_stats_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The stats batch job: merge all landed responses into the games, team_logs, player_logs and quarantine tables of ``out_dir``.

    A folder that earlier runs wrote to is continued, as in the odds job.
    """
    out = out_dir or new_run_dir(spark, "ingest_stats")
    state = BatchState(spark, f"{out}/stats")
    fold_stats(state, read_scoreboard_polls(spark, data_dir), read_log_polls(spark, data_dir), state.next_batch())
    return stored_stats_tables(spark, out)


def ingest_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stats batch job (into a new folder under the checkpoint directory by default); returns player_logs."""
    return run_stats_ingest(spark, data_dir, out_dir)["player_logs"]


def _as_date(value) -> F.Column:
    return F.lit(str(value)).cast("date")


def stats_window_from(
    player_logs: DataFrame,
    games: DataFrame,
    date_from: str | dt.date | None = None,
    date_to: str | dt.date | None = None,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Player logs of games whose date lies in [date_from, date_to]; a missing bound is as_of minus one day.

    Without ``as_of`` the reference day is the one after the latest scheduled
    game, so the default window is the last game day.
    """
    yesterday = F.date_sub(_as_date(as_of), 1) if as_of is not None else latest_game_day(games)
    lo = _as_date(date_from) if date_from is not None else yesterday
    hi = _as_date(date_to) if date_to is not None else yesterday
    in_window = games.where((game_date("gameEt") >= lo) & (game_date("gameEt") <= hi)).select("gameId")
    return player_logs.join(in_window, "gameId", "left_semi")


def stats_window(
    spark: SparkSession,
    data_dir: str,
    date_from: str | dt.date | None = None,
    date_to: str | dt.date | None = None,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Current player logs of games in a date window (by default the last game day)."""
    return stats_window_from(player_logs_current(spark, data_dir), games_current(spark, data_dir),
                             date_from, date_to, as_of)
