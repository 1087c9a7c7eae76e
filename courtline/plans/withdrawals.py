"""Taking polls back out of the stored tables, for when a feed sent wrong data.

The ingest jobs keep every response they merged, decoded. Only keys that a
withdrawn poll supplied are derived anew, from the responses that remain; all
other stored rows pass through as they are, and no landed text is read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import book
from courtline.operators import stats as stats_ops
from courtline.plans import odds, stats
from courtline.plans.stored import STORED, changed_rows, stored_version
from courtline.schemas import LANDED
from courtline.sources.state import WITHDRAWN, BatchState

CHANGES = "table_name string, record_key string, change string"


def rebuilt(
    state: BatchState, name: str, prev: int, withdrawn: DataFrame, left: DataFrame,
    rows: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame:
    """A table's new version: keys that ``withdrawn`` responses supplied are merged again from those ``left``."""
    _, spec, schema = STORED[name]
    key = list(spec.key)
    touched = rows(withdrawn).select(*key).distinct()
    kept = state.read(name, prev, schema).join(touched, key, "left_anti")
    return kept.unionByName(merge(None, rows(left).join(touched, key, "left_semi")))


def split_responses(
    state: BatchState, name: str, like: DataFrame, batch: int, polls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stored decoded responses of ``polls``, and those of all other polls that were not withdrawn earlier."""
    held = state.not_withdrawn(state.read_log(name, like.schema, before=batch), batch)
    return held.join(polls, "pollId", "left_semi"), held.join(polls, "pollId", "left_anti")


def withdraw_book_polls(state: BatchState, polls: DataFrame, lookup: DataFrame, batch: int, prev: int) -> None:
    """Write the sportsbook tables as they are without ``polls``."""
    empty = book.classify_book_polls(state.spark.createDataFrame([], LANDED["book_polls"]))
    gone, left = split_responses(state, "decoded_polls", empty, batch, polls)
    state.write(batch, {
        "book_events": rebuilt(state, "book_events", prev, gone, left, lambda d: book.event_rows(d, lookup), odds.merge_book_events),
        "team_odds": rebuilt(state, "team_odds", prev, gone, left, book.poll_team_odds, odds.merge_team_odds),
        "withdrawn": gone.select("pollId").distinct(),
        # A failed run with the same number may have left its part of these logs.
        "decoded_polls": empty,
        "quarantine": state.spark.createDataFrame([], odds.QUARANTINE),
    })
    state.commit(batch)


def withdraw_stats_polls(state: BatchState, polls: DataFrame, batch: int, prev: int) -> None:
    """Write the schedule and game-log tables as they are without the runs ``polls``."""
    boards = stats_ops.classify_scoreboards(state.spark.createDataFrame([], LANDED["scoreboard_polls"]))
    logs = stats_ops.classify_logs(state.spark.createDataFrame([], LANDED["log_polls"]))
    gone_boards, left_boards = split_responses(state, "decoded_scoreboards", boards, batch, polls)
    gone, left = split_responses(state, "decoded_logs", logs, batch, polls)
    state.write(batch, {
        "games": rebuilt(state, "games", prev, gone_boards, left_boards, stats_ops.game_rows, stats.merge_games),
        "team_logs": rebuilt(state, "team_logs", prev, gone, left, stats_ops.poll_team_logs, stats.merge_team_logs),
        "player_logs": rebuilt(state, "player_logs", prev, gone, left, stats_ops.poll_player_logs, stats.merge_player_logs),
        "pending": state.read("pending", prev, logs.schema).join(polls, "pollId", "left_anti").select(*logs.columns),
        "withdrawn": gone_boards.select("pollId").union(gone.select("pollId")).distinct(),
        "decoded_scoreboards": boards,
        "decoded_logs": logs,
        "quarantine": state.spark.createDataFrame([], odds.QUARANTINE),
        "arrived": state.spark.createDataFrame([], "pollId bigint, feed string"),
    })
    state.commit(batch)


def withdraw_polls(spark: SparkSession, data_dir: str, tables_dir: str, source: str, polls: DataFrame) -> DataFrame:
    """Undo ``polls`` (column ``pollId``, any number) of one source in the stored tables of ``tables_dir``.

    ``source`` is ``book`` for the sportsbook feed or ``stats`` for the schedule
    and game-log feeds. Values that the withdrawn responses had replaced return,
    and keys that only they supplied vanish. Returns those rows: table, key, and
    ``update`` or ``delete``. Unknown polls have no effect; withdrawn ones stay
    out when they land again. The new tables count only once they are whole, so a run
    that fails leaves the earlier ones, and can be repeated. ``data_dir`` supplies the team-code aliases.
    """
    job = {"book": "odds", "stats": "stats"}[source]
    state = BatchState(spark, f"{tables_dir}/{job}")
    batch = state.next_batch()
    prev = state.committed_before(batch)
    if prev is None:
        return spark.createDataFrame([], CHANGES)
    polls = polls.select(F.col("pollId").cast("bigint")).distinct()
    if source == "book":
        withdraw_book_polls(state, polls, odds.alias_lookup(spark, data_dir), batch, prev)
    else:
        withdraw_stats_polls(state, polls, batch, prev)
    found = []
    for name, (owner, spec, _) in STORED.items():
        if owner == job:
            # Seen from the new version, a vanished row is one that only the old version has.
            old, new = (stored_version(spark, tables_dir, name, b) for b in (prev, batch))
            found.append(changed_rows(new, old, spec).replace("insert", "delete", "change"))
    return reduce(DataFrame.unionByName, found)
