"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.sources.tables import new_run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``id, component``: every linked id with the smallest id reachable from it.

    ``links`` has rows ``a, b``. Each pass hangs an id's larger neighbours, then
    its own links, below the smallest id around it, which halves long chains; it
    ends when every id hangs directly below the smallest of its component. A
    pass is stored before the next one reads it, so a lost executor repeats one
    pass at most, and groups are only ever summed, never gathered.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = write_table(links, f"{folder}/0")
    step = 0
    while True:
        step += 1
        # Large star: every larger neighbour of an id links to the smallest id around it.
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        around = links.select(F.inline(ends))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        # Small star: an id and its smaller neighbours link to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        following = write_table(small.where("a <> b").distinct(), f"{folder}/{step}")
        # Done when no id has two parents and no parent has one.
        parents = following.groupBy("a").agg(F.count("*").alias("n"))
        open_ids = parents.where("n > 1").select("a").limit(1).union(
            following.select("b").join(parents, F.col("b") == F.col("a"), "left_semi").limit(1)
        )
        links = following
        if not open_ids.take(1):
            roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
