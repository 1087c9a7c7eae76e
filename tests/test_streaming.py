"""Incremental ingest ends with the batch job's tables, whatever the file order, batch size or restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq

from courtline.plans import odds, stats
from courtline.streaming import odds_stream, stats_stream

from frames import difference


def land_in_parts(src: Path, dest: Path, table: str, parts: int) -> list[Path]:
    """Write a landed table as ``parts`` files, latest landings first, so older polls arrive late."""
    data = pq.read_table(src / f"{table}.parquet")
    order = data.sort_by([("landedAt", "descending"), ("pollId", "descending")])
    folder = dest / f"{table}.parquet"
    folder.mkdir(parents=True)
    size = -(-order.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(order.slice(i * size, size), path)
        paths.append(path)
    return paths


def same(got, want) -> None:
    diff = difference(got.toPandas(), want.toPandas())
    assert diff is None, diff


def test_odds_stream_equals_batch_across_restarts(spark, data_root, tmp_path):
    src = data_root / "sf0.001"
    staged, landed = tmp_path / "staged", tmp_path / "landed"
    parts = land_in_parts(src, staged, "book_polls", 4)
    landed.mkdir()
    shutil.copy(src / "slug_aliases.parquet", landed / "slug_aliases.parquet")
    (landed / "book_polls.parquet").mkdir()
    out = str(tmp_path / "out")

    # First run sees half of the files, one per micro-batch; the second run resumes with the rest.
    for p in parts[:2]:
        shutil.copy(p, landed / "book_polls.parquet" / p.name)
    odds_stream.ingest_odds_stream(spark, str(landed), out, max_files_per_trigger=1)
    for p in parts[2:]:
        shutil.copy(p, landed / "book_polls.parquet" / p.name)
    odds_stream.ingest_odds_stream(spark, str(landed), out, max_files_per_trigger=1)

    tables = odds_stream.stored_odds_tables(spark, out)
    same(tables["team_odds"], odds.current_team_odds(spark, str(src)))
    same(tables["book_events"], odds.book_events_current(spark, str(src)))
    batch_quarantine = odds.book_quarantine(odds.classified_polls(spark, str(src)), odds.alias_lookup(spark, str(src)))
    same(tables["quarantine"], batch_quarantine.drop("_pos"))


def test_replayed_files_change_nothing(spark, data_root, tmp_path):
    src = data_root / "sf0.001"
    landed = tmp_path / "landed"
    parts = land_in_parts(src, tmp_path / "staged", "book_polls", 2)
    landed.mkdir()
    shutil.copy(src / "slug_aliases.parquet", landed / "slug_aliases.parquet")
    (landed / "book_polls.parquet").mkdir()
    for p in parts:
        shutil.copy(p, landed / "book_polls.parquet" / p.name)
    # The same responses land again under new file names.
    for p in parts:
        shutil.copy(p, landed / "book_polls.parquet" / f"again-{p.name}")
    out = str(tmp_path / "out")
    odds_stream.ingest_odds_stream(spark, str(landed), out, max_files_per_trigger=1)
    same(odds_stream.stored_odds_tables(spark, out)["team_odds"], odds.current_team_odds(spark, str(src)))


def test_stats_stream_equals_batch(spark, data_root, tmp_path):
    src = data_root / "sf0.001"
    landed = tmp_path / "landed"
    staged = tmp_path / "staged"
    boards = land_in_parts(src, staged, "scoreboard_polls", 3)
    logs = land_in_parts(src, staged, "log_polls", 5)
    for table in ("scoreboard_polls", "log_polls"):
        (landed / f"{table}.parquet").mkdir(parents=True)
    out = str(tmp_path / "out")

    for p in boards[:2]:
        shutil.copy(p, landed / "scoreboard_polls.parquet" / p.name)
    for p in logs[:3]:
        shutil.copy(p, landed / "log_polls.parquet" / p.name)
    stats_stream.ingest_stats_stream(spark, str(landed), out, max_files_per_trigger=1)
    for p in boards[2:]:
        shutil.copy(p, landed / "scoreboard_polls.parquet" / p.name)
    for p in logs[3:]:
        shutil.copy(p, landed / "log_polls.parquet" / p.name)
    stats_stream.ingest_stats_stream(spark, str(landed), out, max_files_per_trigger=1)

    tables = stats_stream.stored_stats_tables(spark, out)
    same(tables["games"], stats.games_current(spark, str(src)))
    same(tables["team_logs"], stats.team_logs_current(spark, str(src)))
    same(tables["player_logs"], stats.player_logs_current(spark, str(src)))
    batch_quarantine = stats.stats_quarantine(stats.classified_scoreboards(spark, str(src)),
                                              stats.classified_logs(spark, str(src)))
    same(tables["quarantine"], batch_quarantine.drop("_pos"))
