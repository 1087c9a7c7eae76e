"""Team-code aliases: the sportsbook writes some codes differently from the stats feed.

A key (league, sportsbook code) that names two different stats codes would make
every lookup fan out, so such keys are refused and listed separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _targets(slug_aliases: DataFrame) -> DataFrame:
    return slug_aliases.groupBy("league_slug", "dk_slug").agg(
        F.array_sort(F.collect_set("team_slug")).alias("targets")
    )


def alias_lookup(slug_aliases: DataFrame) -> DataFrame:
    """One stats code per (league_slug, dk_slug); keys with two or more targets are left out."""
    return (
        slug_aliases.groupBy("league_slug", "dk_slug")
        .agg(F.min("team_slug").alias("team_slug"), F.count_distinct("team_slug").alias("n"))
        .where(F.col("n") == 1)
        .select("league_slug", "dk_slug", "team_slug")
    )


def alias_conflicts(slug_aliases: DataFrame) -> DataFrame:
    """Alias keys with two or more distinct targets, targets sorted ascending."""
    return _targets(slug_aliases).where(F.size("targets") >= 2).select(
        "league_slug", "dk_slug", "targets"
    )


def normalize_team_codes(
    rows: DataFrame,
    lookup: DataFrame,
    league: str | Column = "leagueSlug",
    codes: tuple[str, ...] = ("awayTeamSlug", "homeTeamSlug"),
) -> DataFrame:
    """Replace each code column by its alias target where (league, code) matches exactly.

    One left join per code column. The lookup is a hand-kept table a few rows
    long; Spark broadcasts it when its measured size is under the broadcast
    threshold (adaptive execution re-checks at run time) and falls back to a
    shuffle join otherwise, so no size is assumed here.
    """
    league_col = F.col(league) if isinstance(league, str) else league
    out = rows
    for code in codes:
        alias = lookup.select(
            F.col("league_slug").alias(f"_l_{code}"),
            F.col("dk_slug").alias(f"_d_{code}"),
            F.col("team_slug").alias(f"_t_{code}"),
        )
        out = out.join(
            alias,
            (league_col == F.col(f"_l_{code}")) & (F.col(code) == F.col(f"_d_{code}")),
            "left",
        )
        out = out.withColumn(code, F.coalesce(F.col(f"_t_{code}"), F.col(code))).drop(
            f"_l_{code}", f"_d_{code}", f"_t_{code}"
        )
    return out
