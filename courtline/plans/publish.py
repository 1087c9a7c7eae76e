"""Publish the current tables of a data folder into the downstream PostgreSQL database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from courtline.plans import odds, stats
from courtline.sources.database import publish_tables


def current_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six current tables, keyed by their database names."""
    classified = odds.classified_polls(spark, data_dir)
    lookup = odds.alias_lookup(spark, data_dir)
    logs = stats.classified_logs(spark, data_dir)
    return {
        "book_events": odds.book_events_from(classified, lookup),
        "team_odds": odds.team_odds_from(classified),
        "games": stats.games_from(stats.classified_scoreboards(spark, data_dir)),
        "team_logs": stats.team_logs_from(logs),
        "player_logs": stats.player_logs_from(logs),
        "team_aliases": lookup,
    }


def publish_to_database(spark: SparkSession, data_dir: str, url: str, properties: Mapping[str, str]) -> DataFrame:
    """Merge the current tables into the database at ``url``; one row per table with its row count afterwards."""
    return publish_tables(spark, current_tables(spark, data_dir), url, properties)
