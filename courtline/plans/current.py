"""The current tables of a data folder, each derived once and stored for the jobs that combine them.

A job that combines several current tables, or uses one twice (a team's log
and its opponent's), would otherwise derive each of them from the landed
responses in every branch of its plan; column pruning makes those branches
differ, so Spark cannot share them, and at scale each branch is a full decode
of the landed JSON. ``CurrentTables`` stores what a job asks for in a fresh
folder under the given folder or the session's checkpoint directory (shared
storage on a cluster). Where two tables come from the same feed, the decoded
responses are stored first and both tables are derived from them, so each
response is decoded once. Every later use is a scan of typed columns, and a
lost executor never forces the decode to run again.

``CurrentTables.from_ingest`` hands out the tables that the ingest jobs wrote
instead; no response is then read at all.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import linking
from courtline.plans import odds, stats
from courtline.sources.tables import new_run_dir, write_table

# The decoded feed that each current table is derived from.
FEED_OF = {
    "book_events": "book_polls",
    "team_odds": "book_polls",
    "games": "scoreboards",
    "team_logs": "logs",
    "player_logs": "logs",
}
DECODE = {
    "book_polls": odds.classified_polls,
    "scoreboards": stats.classified_scoreboards,
    "logs": stats.classified_logs,
}


class CurrentTables:
    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or new_run_dir(spark, "current")

    @classmethod
    def from_ingest(cls, spark: SparkSession, data_dir: str, tables_dir: str) -> CurrentTables:
        """The tables that the odds and stats ingest jobs stored in ``tables_dir``.

        ``data_dir`` serves only what those tables do not hold.
        """
        current = cls(spark, data_dir)
        stored = odds.stored_odds_tables(spark, tables_dir) | stats.stored_stats_tables(spark, tables_dir)
        for name in FEED_OF:
            setattr(current, name, stored[name])
        return current

    def prepared(self, *names: str) -> CurrentTables:
        """Store the named tables or decoded feeds now, as concurrent Spark jobs that share the cluster.

        Feeds that two or more of the tables need are decoded and stored first.
        """
        missing = [name for name in names if name not in vars(self)]
        uses = Counter(FEED_OF.get(name, name) for name in missing)
        shared = [feed for feed, n in uses.items() if n > 1]
        single = [name for name in missing if FEED_OF.get(name) not in shared]
        for group in (dict.fromkeys([*shared, *single]), missing):
            with ThreadPoolExecutor(max_workers=max(1, len(group))) as pool:
                list(pool.map(partial(getattr, self), group))
        return self

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{self.out_dir}/{name}")

    def _decoded(self, feed: str) -> DataFrame:
        """The stored decoded responses where there are any, else the landed ones, decoded as they are read."""
        return vars(self)[feed] if feed in vars(self) else DECODE[feed](self.spark, self.data_dir)

    @cached_property
    def book_polls(self) -> DataFrame:
        return self._store("book_polls", self._decoded("book_polls"))

    @cached_property
    def scoreboards(self) -> DataFrame:
        return self._store("scoreboards", self._decoded("scoreboards"))

    @cached_property
    def logs(self) -> DataFrame:
        return self._store("logs", self._decoded("logs"))

    @cached_property
    def book_events(self) -> DataFrame:
        lookup = odds.alias_lookup(self.spark, self.data_dir)
        return self._store("book_events", odds.book_events_from(self._decoded("book_polls"), lookup))

    @cached_property
    def team_odds(self) -> DataFrame:
        return self._store("team_odds", odds.team_odds_from(self._decoded("book_polls")))

    @cached_property
    def games(self) -> DataFrame:
        return self._store("games", stats.games_from(self._decoded("scoreboards")))

    @cached_property
    def team_logs(self) -> DataFrame:
        return self._store("team_logs", stats.team_logs_from(self._decoded("logs")))

    @cached_property
    def player_logs(self) -> DataFrame:
        return self._store("player_logs", stats.player_logs_from(self._decoded("logs")))

    @property
    def seasons(self) -> DataFrame:
        return stats.game_seasons_from(self.games)

    @property
    def links(self) -> DataFrame:
        return linking.event_game_links(self.book_events, self.games)
