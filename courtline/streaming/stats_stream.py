"""Incremental stats ingest: fold stats runs into games, team_logs and player_logs as responses land.

Schedule and game-log responses arrive as two file streams, unioned so that one
micro-batch function merges both with the batch job's operators. Responses may
land in any order, late or twice, and a run's game-log responses may land in
different micro-batches; the tables end up as the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.plans.stats import fold_stats, stored_stats_tables
from courtline.schemas import LOG_POLLS, SCOREBOARD_POLLS
from courtline.sources.landed import spread_landed
from courtline.sources.state import BatchState
from courtline.sources.tables import new_run_dir
from courtline.streaming.odds_stream import landed_path

# One landed response of either stream, in a common shape.
RESPONSE = (
    "kind string, pollId bigint, polledAt timestamp_ntz, landedAt timestamp_ntz, leagueSlug string,"
    " gameDate date, feed string, dateFrom date, dateTo date, httpStatus int, payload string"
)
SCOREBOARD_COLUMNS = [part.split()[0] for part in SCOREBOARD_POLLS.split(",")]
LOG_COLUMNS = [part.split()[0] for part in LOG_POLLS.split(",")]


def _as_responses(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for part in RESPONSE.split(","):
        name, typ = part.split()
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def start_stats_stream(
    spark: SparkSession,
    scoreboard_source: str,
    log_source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental stats job over the landed schedule and game-log files."""
    def stream(source: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)

    both = _as_responses(stream(scoreboard_source, SCOREBOARD_POLLS), "scoreboard").unionByName(
        _as_responses(stream(log_source, LOG_POLLS), "log")
    )
    state = BatchState(spark, f"{out_dir}/stats")

    def fold(df: DataFrame, batch: int) -> None:
        boards = df.where(F.col("kind") == "scoreboard").select(*SCOREBOARD_COLUMNS)
        logs = df.where(F.col("kind") == "log").select(*LOG_COLUMNS)
        fold_stats(state, spread_landed(boards), spread_landed(logs), batch)

    writer = both.writeStream.foreachBatch(fold)
    writer = writer.option("checkpointLocation", f"{out_dir}/stats_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_stats_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume every landed stats file of ``data_dir`` incrementally; returns the final player_logs."""
    out = out_dir or new_run_dir(spark, "ingest_stats_stream")
    query = start_stats_stream(spark, landed_path(data_dir, "scoreboard_polls"), landed_path(data_dir, "log_polls"),
                               out, max_files_per_trigger)
    query.awaitTermination()
    return stored_stats_tables(spark, out)["player_logs"]
