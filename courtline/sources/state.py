"""Stored state for incremental jobs, versioned by micro-batch.

Every micro-batch ``n`` reads the tables committed by the latest earlier batch
and writes complete new versions under ``<root>/<table>/batch=<n>``, then a
commit marker. A batch that fails half-way, or is re-run after a restart with
the same id (Structured Streaming replays the same input for it), rewrites its
own folders and never touches what earlier batches wrote, so no row is applied
twice or lost. Append-only logs (ids of landed responses, quarantined rows) are
written per batch in the same way and read as one table. Batch jobs number their
runs in the same way, so a stored folder belongs either to batch runs or to one stream.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The log of polls that were taken back out of the tables.
WITHDRAWN = "pollId bigint"


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str, batch: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch is None else f"{base}/batch={batch}"

    def _read_partitions(self, name: str, schema: str | StructType) -> DataFrame | None:
        columns = schema if isinstance(schema, str) else schema.toDDL()
        try:
            return self.spark.read.schema(f"{columns}, batch bigint").parquet(self._path(name))
        except AnalysisException:
            return None

    def committed_before(self, batch: int) -> int | None:
        """The latest batch id below ``batch`` whose writes completed."""
        marks = self._read_partitions("_commits", "committed boolean")
        if marks is None:
            return None
        row = marks.where(F.col("batch") < batch).agg(F.max("batch").alias("b")).first()
        return None if row is None else row["b"]

    def latest(self) -> int | None:
        return self.committed_before(1 << 62)

    def next_batch(self) -> int:
        last = self.latest()
        return 0 if last is None else last + 1

    def read(self, table: str, batch: int | None, schema: str | StructType) -> DataFrame | None:
        """A table as committed by ``batch``; None before the first batch."""
        if batch is None:
            return None
        return self.spark.read.schema(schema).parquet(self._path(table, batch))

    def write(self, batch: int, tables: Mapping[str, DataFrame]) -> None:
        """Write this batch's version of each table, or its part of each log, as concurrent Spark jobs."""
        def store(name: str) -> None:
            tables[name].write.mode("overwrite").parquet(self._path(name, batch))

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            list(pool.map(store, tables))

    def stored(self, name: str, batch: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as this batch's ``name`` and return the stored copy."""
        return self.stored_all(batch, {name: df})[0]

    def stored_all(self, batch: int, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write this batch's version of each table and return the stored copies in the same order."""
        self.write(batch, tables)
        return [self.read(name, batch, df.schema) for name, df in tables.items()]

    def new_rows(self, log: str, schema: str, batch: int, rows: DataFrame) -> DataFrame:
        """Rows that no earlier batch wrote to the log."""
        earlier = self.read_log(log, schema, before=batch)
        return rows if earlier is None else rows.subtract(earlier)

    def read_log(self, name: str, schema: str | StructType, before: int | None = None) -> DataFrame | None:
        """Rows of an append-only log written by committed batches (optionally only those below ``before``)."""
        df = self._read_partitions(name, schema)
        if df is None:
            return None
        last = self.latest() if before is None else self.committed_before(before)
        if last is None:
            return None
        return df.where(F.col("batch") <= last).drop("batch")

    def not_withdrawn(self, polls: DataFrame, batch: int) -> DataFrame:
        """``polls`` without those that were withdrawn from these tables before ``batch``."""
        withdrawn = self.read_log("withdrawn", WITHDRAWN, before=batch)
        return polls if withdrawn is None else polls.join(withdrawn, "pollId", "left_anti")

    def commit(self, batch: int) -> None:
        self.spark.range(1).select(F.lit(True).alias("committed")).write.mode("overwrite").parquet(
            self._path("_commits", batch)
        )
