"""Jobs on stored tables: the daily update with its list of changes, the alias table, and reading any of them back.

A tables folder belongs to one installation. The odds and stats ingest jobs keep
their tables in it; each run adds a version and commits it once it is whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import null_safe_differs
from courtline.operators.validate import record_key
from courtline.plans import odds, stats
from courtline.schemas import BOOK_EVENTS, GAMES, PLAYER_LOGS, TEAM_ALIASES, TEAM_LOGS, TEAM_ODDS, TableSpec
from courtline.sources.landed import read_book_polls, read_log_polls, read_scoreboard_polls, read_slug_aliases
from courtline.sources.state import BatchState
from courtline.sources.tables import new_run_dir

# Sportsbook codes of the first installation's league, with the stats codes they stand for.
FIRST_ALIASES = [("NBA", "NY", "NYK"), ("NBA", "NO", "NOP"), ("NBA", "PHO", "PHX"), ("NBA", "GS", "GSW")]

# Where each stored table lives, and the schema of its merge state.
STORED = {
    "book_events": ("odds", BOOK_EVENTS, odds.EVENTS_STATE),
    "team_odds": ("odds", TEAM_ODDS, odds.ODDS_STATE),
    "games": ("stats", GAMES, stats.GAMES_STATE),
    "team_logs": ("stats", TEAM_LOGS, stats.TEAM_LOGS_STATE),
    "player_logs": ("stats", PLAYER_LOGS, stats.PLAYER_LOGS_STATE),
    "team_aliases": ("aliases", TEAM_ALIASES, TEAM_ALIASES.ddl),
}


def stored_version(spark: SparkSession, tables_dir: str, name: str, batch: int | None) -> DataFrame:
    """A table as run ``batch`` left it; empty where there was no such run."""
    job, spec, state_schema = STORED[name]
    state = BatchState(spark, f"{tables_dir}/{job}").read(name, batch, state_schema)
    return spark.createDataFrame([], spec.ddl) if state is None else state.select(*spec.columns)


def stored_table(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None, where: str | None = None
) -> DataFrame:
    """The latest version of a stored table, such as ``where="league_slug = 'NBA'"`` of the aliases.

    Filter and columns reach the Parquet scan.
    """
    latest = BatchState(spark, f"{tables_dir}/{STORED[name][0]}").latest()
    rows = stored_version(spark, tables_dir, name, latest)
    rows = rows if where is None else rows.where(where)
    return rows if columns is None else rows.select(*columns)


# Daily update ------------------------------------------------------------------------------

def changed_rows(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys of ``after`` that are new, or whose row differs in any column but ``pollId``; two nulls are equal."""
    values = [c for c in spec.columns if c not in (*spec.key, "pollId")]
    old = before.select(*spec.key, F.struct(*values).alias("_old"))
    both = after.join(old, list(spec.key), "left")
    differs = reduce(or_, [null_safe_differs(F.col(c), F.col("_old")[c]) for c in values])
    return both.where(F.col("_old").isNull() | differs).select(
        F.lit(spec.name).alias("table_name"),
        record_key(spec.key).alias("record_key"),
        F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change"),
    )


def latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the latest odds and stats runs inserted into and changed in the five current tables."""
    found = []
    for name, (job, spec, _) in STORED.items():
        if job == "aliases":
            continue
        state = BatchState(spark, f"{tables_dir}/{job}")
        last = state.latest()
        previous = None if last is None else state.committed_before(last)
        before, after = (stored_version(spark, tables_dir, name, batch) for batch in (previous, last))
        found.append(changed_rows(before, after, spec))
    return reduce(DataFrame.unionByName, found)


def merge_landed(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    since: str | dt.datetime | None = None,
    before: str | dt.datetime | None = None,
) -> None:
    """Merge the responses of both feeds that landed at or after ``since`` and before ``before`` into the stored tables.

    Each feed's tables get a new version, which counts only once it is whole: a
    run that fails leaves the earlier tables as they were, and can be repeated.
    """
    def landed(polls: DataFrame) -> DataFrame:
        if since is not None:
            polls = polls.where(F.col("landedAt") >= F.lit(str(since)).cast("timestamp_ntz"))
        return polls if before is None else polls.where(F.col("landedAt") < F.lit(str(before)).cast("timestamp_ntz"))

    state = BatchState(spark, f"{tables_dir}/odds")
    odds.fold_odds(state, landed(read_book_polls(spark, data_dir)), odds.alias_lookup(spark, data_dir), state.next_batch())
    state = BatchState(spark, f"{tables_dir}/stats")
    stats.fold_stats(
        state, landed(read_scoreboard_polls(spark, data_dir)), landed(read_log_polls(spark, data_dir)), state.next_batch()
    )


def run_daily_update(spark: SparkSession, data_dir: str, tables_dir: str, since: str | dt.datetime) -> DataFrame:
    """The daily run: merge what landed at or after ``since`` into the tables that earlier runs stored.

    Returns every stored row that it inserted or changed. Responses that the
    tables hold already change nothing, so ``since`` may reach back too far.
    """
    merge_landed(spark, data_dir, tables_dir, since)
    return latest_changes(spark, tables_dir)


def last_landing_day(spark: SparkSession, data_dir: str) -> dt.datetime | None:
    """Midnight before the latest response of either feed landed."""
    polls = [read(spark, data_dir).select("landedAt") for read in (read_book_polls, read_scoreboard_polls, read_log_polls)]
    return reduce(DataFrame.unionByName, polls).agg(F.date_trunc("day", F.max("landedAt")).cast("timestamp_ntz")).first()[0]


def daily_update(
    spark: SparkSession, data_dir: str, since: str | dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Store all that landed before ``since`` as one run, then do the daily run on the rest and return its changes.

    ``since`` defaults to the start of the last day on which anything landed.
    """
    since = since or last_landing_day(spark, data_dir)
    tables_dir = out_dir or new_run_dir(spark, "daily_update")
    if since is not None:
        merge_landed(spark, data_dir, tables_dir, before=since)
        return run_daily_update(spark, data_dir, tables_dir, since)
    return latest_changes(spark, tables_dir)


# Aliases -----------------------------------------------------------------------------------

def store_aliases(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Add alias rows to the stored alias table and return it; rows that it holds are never changed or removed."""
    state = BatchState(spark, f"{tables_dir}/aliases")
    batch = state.next_batch()
    held = stored_version(spark, tables_dir, "team_aliases", state.committed_before(batch))
    state.write(batch, {"team_aliases": held.unionByName(rows.select(*TEAM_ALIASES.columns)).distinct()})
    state.commit(batch)
    return stored_table(spark, tables_dir, "team_aliases")


def seed_aliases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the hand-kept aliases together with the four of the first installation, and return the stored table.

    Seeding a folder again changes nothing. Where a seed gives a known code
    another target, both rows stay and the code counts as a conflict.
    """
    seeds = spark.createDataFrame(FIRST_ALIASES, TEAM_ALIASES.ddl)
    return store_aliases(spark, out_dir or new_run_dir(spark, "aliases"), read_slug_aliases(spark, data_dir).unionByName(seeds))
