"""Sportsbook jobs over a data folder: decoding, validation, current tables and the odds ingest.

Every function takes the session and the folder holding the landed tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import aliases as alias_ops
from courtline.operators import book
from courtline.operators.merge import upsert
from courtline.operators.validate import rejected_rows, valid_rows
from courtline.schemas import BOOK_EVENTS, TEAM_ODDS
from courtline.sources.landed import read_book_polls, read_slug_aliases
from courtline.sources.state import WITHDRAWN, BatchState
from courtline.sources.tables import new_run_dir, write_table

ODDS_MEASURES = ("oddsMoneyline", "oddsSpread", "spreadLine", "totalPointsLine")
EVENT_VALUES = ("startDate", "awayTeamSlug", "homeTeamSlug", "awayTeamName", "homeTeamName", "leagueSlug")

# Stored merge state: a table's columns and the poll that gave each tracked value.
EVENTS_STATE = (
    "eventId int, " + ", ".join(f"{c} {BOOK_EVENTS.types[c]}" for c in EVENT_VALUES) + ", pollId bigint, eventPos int"
)
ODDS_STATE = "eventId int, teamType string, pollId bigint, " + ", ".join(
    f"{m} double, {m}__at struct<pollId: bigint>" for m in ODDS_MEASURES
)
QUARANTINE = "source string, pollId bigint, record_key string, reasons array<string>, _pos int"


def _as_ts(value: str | dt.datetime) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def classified_polls(spark: SparkSession, data_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Every landed sportsbook row decoded and classified; ``as_of`` keeps polls made at or before it."""
    polls = read_book_polls(spark, data_dir)
    if as_of is not None:
        polls = polls.where(F.col("polledAt") <= _as_ts(as_of))
    return book.classify_book_polls(polls)


def alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.alias_lookup(read_slug_aliases(spark, data_dir))


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.alias_conflicts(read_slug_aliases(spark, data_dir))


def book_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.book_documents(classified_polls(spark, data_dir))


def book_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.book_event_rows(classified_polls(spark, data_dir), alias_lookup(spark, data_dir))


def offer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.offer_groups(classified_polls(spark, data_dir))


def spread_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.market_outcome_rows(classified_polls(spark, data_dir), "Spread")


def moneyline_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.market_outcome_rows(classified_polls(spark, data_dir), "Moneyline")


def total_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.market_outcome_rows(classified_polls(spark, data_dir), "Total")


def market_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.market_outcomes(classified_polls(spark, data_dir))


def poll_team_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.poll_team_odds(classified_polls(spark, data_dir))


def validate_book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = book_event_rows(spark, data_dir)
    return rejected_rows(rows, BOOK_EVENTS, ["pollId", "eventPos", "eventId"])


def validate_team_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_rows(poll_team_odds(spark, data_dir), TEAM_ODDS, ["pollId", "eventId", "teamType"])


# Current tables ---------------------------------------------------------------------------

def merge_book_events(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Fold valid event rows into event state: every column from the greatest (pollId, eventPos)."""
    return upsert(current, valid_rows(rows, BOOK_EVENTS), key=["eventId"],
                  order=["pollId", "eventPos"], latest=EVENT_VALUES)


def merge_team_odds(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Fold valid per-poll odds rows into odds state: each measure from its latest non-null poll."""
    return upsert(current, valid_rows(rows, TEAM_ODDS), key=["eventId", "teamType"],
                  order=["pollId"], latest_non_null=ODDS_MEASURES)


def book_events_from(classified: DataFrame, lookup: DataFrame, tz: str | None = None) -> DataFrame:
    state = merge_book_events(None, book.event_rows(classified, lookup, tz))
    return state.select(*BOOK_EVENTS.columns)


def team_odds_from(classified: DataFrame) -> DataFrame:
    return merge_team_odds(None, book.poll_team_odds(classified)).select(*TEAM_ODDS.columns)


def book_events_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event, the latest valid listing winning."""
    return book_events_from(classified_polls(spark, data_dir), alias_lookup(spark, data_dir))


def store_book_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current events table to a new folder and return what was stored."""
    return write_table(book_events_current(spark, data_dir), new_run_dir(spark, "book_events", out_dir))


def book_events_local_time(spark: SparkSession, data_dir: str, tz: str = "America/New_York") -> DataFrame:
    """As ``book_events_current`` with start times on the true local clock of ``tz``."""
    return book_events_from(classified_polls(spark, data_dir), alias_lookup(spark, data_dir), tz)


def current_team_odds(spark: SparkSession, data_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    """The current odds table computed from the landed polls (lazily, nothing written)."""
    return team_odds_from(classified_polls(spark, data_dir, as_of))


def team_odds_as_of(spark: SparkSession, data_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Odds as known at ``as_of`` (by poll time, whatever the arrival time); all polls when None."""
    return current_team_odds(spark, data_dir, as_of)


def book_quarantine(
    classified: DataFrame, lookup: DataFrame, event_rows: DataFrame | None = None, odds_rows: DataFrame | None = None
) -> DataFrame:
    """Rejected sportsbook responses and rejected event and odds rows, with reasons.

    ``event_rows`` and ``odds_rows`` are the rows of ``classified`` where the caller has them already.
    """
    event_rows = book.event_rows(classified, lookup) if event_rows is None else event_rows
    odds_rows = book.poll_team_odds(classified) if odds_rows is None else odds_rows
    docs = (
        classified.where(F.col("reason").isNotNull())
        .select(
            F.lit("book").alias("source"),
            "pollId",
            F.lit(None).cast("string").alias("record_key"),
            F.array("reason").alias("reasons"),
            F.lit(None).cast("int").alias("_pos"),
        )
    )
    events = rejected_rows(event_rows, BOOK_EVENTS, ["pollId", "eventPos", "eventId"]).select(
        F.lit("book_events").alias("source"),
        "pollId",
        F.coalesce(F.col("eventId").cast("string"), F.lit("")).alias("record_key"),
        "reasons",
        F.col("eventPos").alias("_pos"),
    )
    odds = rejected_rows(odds_rows, TEAM_ODDS, ["pollId", "eventId", "teamType"]).select(
        F.lit("team_odds").alias("source"),
        "pollId",
        F.concat_ws("|", F.coalesce(F.col("eventId").cast("string"), F.lit("")),
                    F.coalesce("teamType", F.lit(""))).alias("record_key"),
        "reasons",
        F.lit(None).cast("int").alias("_pos"),
    )
    return docs.unionByName(events).unionByName(odds).dropDuplicates(["source", "pollId", "record_key", "_pos"])


def fold_odds(state: BatchState, polls: DataFrame, lookup: DataFrame, batch: int) -> None:
    """Merge landed sportsbook rows into the stored tables as batch ``batch``.

    Each response is decoded once, into stored typed columns that the tables
    are then derived from, and its rows are stored for the tables and the
    quarantine to share. Merging is idempotent, so responses that land again
    change nothing, and withdrawn ones stay out; the quarantine takes only rows it does not hold yet.
    """
    prev = state.committed_before(batch)
    decoded = state.stored("decoded_polls", batch, book.classify_book_polls(state.not_withdrawn(polls, batch)))
    event_rows, odds_rows = state.stored_all(batch, {
        "event_rows": book.event_rows(decoded, lookup), "odds_rows": book.poll_team_odds(decoded),
    })
    state.write(batch, {
        "book_events": merge_book_events(state.read("book_events", prev, EVENTS_STATE), event_rows),
        "team_odds": merge_team_odds(state.read("team_odds", prev, ODDS_STATE), odds_rows),
        "quarantine": state.new_rows("quarantine", QUARANTINE, batch, book_quarantine(decoded, lookup, event_rows, odds_rows)),
        "withdrawn": state.spark.createDataFrame([], WITHDRAWN),
    })
    state.commit(batch)


def stored_odds_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The latest committed team_odds, book_events and quarantine tables of an ingest folder."""
    state = BatchState(spark, f"{out_dir}/odds")
    last = state.latest()
    if last is None:
        empty = {"team_odds": TEAM_ODDS.ddl, "book_events": BOOK_EVENTS.ddl, "quarantine": QUARANTINE}
        return {k: spark.createDataFrame([], v).drop("_pos") for k, v in empty.items()}
    return {
        "team_odds": state.read("team_odds", last, ODDS_STATE).select(*TEAM_ODDS.columns),
        "book_events": state.read("book_events", last, EVENTS_STATE).select(*BOOK_EVENTS.columns),
        "quarantine": state.read_log("quarantine", QUARANTINE).drop("_pos"),
    }


def run_odds_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The odds batch job: merge every landed poll into the team_odds, book_events and quarantine tables of ``out_dir``.

    A folder that earlier runs wrote to is continued: running again on the same
    polls changes nothing, and running on new polls alone gives what a run on
    all of them would. A failed run leaves the earlier tables as they were.
    """
    out = out_dir or new_run_dir(spark, "ingest_odds")
    state = BatchState(spark, f"{out}/odds")
    fold_odds(state, read_book_polls(spark, data_dir), alias_lookup(spark, data_dir), state.next_batch())
    return stored_odds_tables(spark, out)


def ingest_odds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the odds batch job (into a new folder under the checkpoint directory by default); returns team_odds."""
    return run_odds_ingest(spark, data_dir, out_dir)["team_odds"]
