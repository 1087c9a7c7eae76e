"""Ordered scans inside a key that stay distributed when one key is very large.

A plain ``Window.partitionBy(key).orderBy(order)`` sorts all rows of a key in
one task. Here a key's rows are cut into contiguous ranges of the order value
(``order // bucket_width``). The scan runs inside each (key, range); the one
row that needs a neighbour from another range (the first or last of its
range) gets it from a second, much smaller scan over one summary row per
range. With at most one row per (key, order value), a range holds at most
``bucket_width`` rows and a key at most ``span / bucket_width`` summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 4096


def _bucketed(rows: DataFrame, order: str, width: int) -> DataFrame:
    return rows.withColumn("_b", F.floor(F.col(order) / F.lit(width)).cast("bigint"))


def with_neighbor(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    values: Sequence[str],
    name: str,
    direction: str = "previous",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add struct column ``name`` with ``values`` (and ``order``) of the previous or next row of the key.

    Null for the first row (previous) or the last row (next) of a key.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    key = list(key)
    payload = F.struct(*[F.col(v) for v in values], F.col(order))
    forward = direction == "previous"
    r = _bucketed(rows, order, bucket_width)
    inner = Window.partitionBy(*key, "_b").orderBy(F.col(order) if forward else F.col(order).desc())
    r = r.withColumn("_near", F.lag(payload, 1).over(inner))
    pick = F.max_by if forward else F.min_by
    edges = r.groupBy(*key, "_b").agg(pick(payload, F.col(order)).alias("_edge"))
    across = Window.partitionBy(*key).orderBy(F.col("_b") if forward else F.col("_b").desc())
    edges = edges.withColumn("_carry", F.lag("_edge", 1).over(across)).select(*key, "_b", "_carry")
    return (
        r.join(edges, [*key, "_b"], "left")
        .withColumn(name, F.coalesce("_near", "_carry"))
        .drop("_b", "_near", "_carry")
    )


def later_min(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    value: str,
    name: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name``: the smallest ``value`` among rows of the same key with a strictly greater order."""
    key = list(key)
    r = _bucketed(rows, order, bucket_width)
    later_in_range = (
        Window.partitionBy(*key, "_b").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    r = r.withColumn("_in", F.min(value).over(later_in_range))
    ranges = r.groupBy(*key, "_b").agg(F.min(value).alias("_m"))
    later_ranges = Window.partitionBy(*key).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_later", F.min("_m").over(later_ranges)).select(*key, "_b", "_later")
    return (
        r.join(ranges, [*key, "_b"], "left")
        .withColumn(name, F.least("_in", "_later"))
        .drop("_b", "_in", "_later")
    )
