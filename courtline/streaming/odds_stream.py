"""Incremental odds ingest: fold sportsbook polls into team_odds and book_events as files land.

Landed responses are read as a file stream; each micro-batch is decoded and
merged into the stored tables with the same operators as the batch job. The
merge state records, per column, the poll that gave its value, so polls that
land late or twice give exactly the batch job's tables whatever the batch
boundaries. Structured Streaming's checkpoint records consumed files; the
versioned state makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtline.plans.odds import alias_lookup, fold_odds, stored_odds_tables
from courtline.schemas import BOOK_POLLS
from courtline.sources.landed import spread_landed
from courtline.sources.state import BatchState
from courtline.sources.tables import new_run_dir


def landed_path(data_dir: str, table: str) -> str:
    """File-stream path of a landed table: a single Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{table}[.]parquet"


def start_odds_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental odds job over the landed files of ``data_dir``, state under ``out_dir``.

    The alias table is read anew for every micro-batch, so changes to it take effect while the job runs.
    """
    reader = spark.readStream.schema(BOOK_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(landed_path(data_dir, "book_polls"))
    state = BatchState(spark, f"{out_dir}/odds")

    def fold(df: DataFrame, batch: int) -> None:
        fold_odds(state, spread_landed(df), alias_lookup(spark, data_dir), batch)

    writer = polls.writeStream.foreachBatch(fold)
    writer = writer.option("checkpointLocation", f"{out_dir}/odds_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_odds_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume every landed sportsbook file of ``data_dir`` incrementally; returns the final team_odds.

    With an existing ``out_dir`` the job resumes from its checkpoint and only
    folds files it has not consumed yet.
    """
    out = out_dir or new_run_dir(spark, "ingest_odds_stream")
    query = start_odds_stream(spark, data_dir, out, max_files_per_trigger)
    query.awaitTermination()
    return stored_odds_tables(spark, out)["team_odds"]
