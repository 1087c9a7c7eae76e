"""Ingest jobs continue the tables that earlier runs stored, and reports can read those tables."""

from __future__ import annotations

import json

import pytest

from courtline.operators import book
from courtline.operators import stats as stats_ops
from courtline.plans import odds, reports, stats
from courtline.plans.current import CurrentTables

from documents import (
    BOOK_DOCUMENT,
    PLAYER_ADVANCED_DOCUMENT,
    PLAYER_BASE_DOCUMENT,
    SCOREBOARD_DOCUMENT,
    TEAM_ADVANCED_DOCUMENT,
    TEAM_BASE_DOCUMENT,
    book_row,
    log_row,
    scoreboard_row,
    standard_folder,
    write_landed,
)


def contents(tables: dict) -> dict:
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


def moved_odds() -> dict:
    """The sportsbook document with a new home moneyline for event 101."""
    text = json.dumps(BOOK_DOCUMENT)
    assert "+130" in text
    return json.loads(text.replace("+130", "+145"))


# Two parts of a landing: the second holds a line move, a failed call and the partners of the first part's logs.
FIRST = {
    "book": [book_row(1, BOOK_DOCUMENT), book_row(2, None, status=503)],
    "scoreboards": [scoreboard_row(7, SCOREBOARD_DOCUMENT)],
    "logs": [log_row(7, "team_base", TEAM_BASE_DOCUMENT), log_row(7, "player_advanced", PLAYER_ADVANCED_DOCUMENT),
             log_row(8, "team_base", None, status=500)],
}
SECOND = {
    "book": [book_row(3, moved_odds()), book_row(1, BOOK_DOCUMENT)],
    "scoreboards": [scoreboard_row(8, None, status=500)],
    "logs": [log_row(7, "team_advanced", TEAM_ADVANCED_DOCUMENT), log_row(7, "player_base", PLAYER_BASE_DOCUMENT),
             log_row(7, "team_base", TEAM_BASE_DOCUMENT)],
}


@pytest.mark.parametrize("run", [odds.run_odds_ingest, stats.run_stats_ingest])
def test_runs_on_parts_equal_one_run_and_reruns_change_nothing(spark, scratch_dir, run):
    first = write_landed(spark, scratch_dir + "/first", **FIRST)
    second = write_landed(spark, scratch_dir + "/second", **SECOND)
    every = write_landed(spark, scratch_dir + "/every", **{k: FIRST[k] + SECOND[k] for k in FIRST})

    whole = contents(run(spark, every, scratch_dir + "/whole"))
    assert all(whole.values())
    assert contents(run(spark, every, scratch_dir + "/whole")) == whole

    before = contents(run(spark, first, scratch_dir + "/parts"))
    assert before != whole
    assert contents(run(spark, second, scratch_dir + "/parts")) == whole


def test_rejected_response_without_partner_is_quarantined_at_once(spark, scratch_dir):
    folder = write_landed(spark, scratch_dir + "/landed", logs=[log_row(8, "team_base", None, status=500)])
    rejected = stats.run_stats_ingest(spark, folder, scratch_dir + "/out")["quarantine"]
    assert [(r.source, r.pollId, r.reasons) for r in rejected.collect()] == [("team_base", 8, ["http_status"])]


def test_reports_read_what_the_ingest_jobs_stored(spark, scratch_dir):
    folder = standard_folder(spark, scratch_dir + "/landed")
    tables = scratch_dir + "/tables"
    odds.run_odds_ingest(spark, folder, tables)
    stats.run_stats_ingest(spark, folder, tables)
    stored = CurrentTables.from_ingest(spark, folder, tables)
    for report in (reports.graded_lines, reports.game_results, reports.events_without_odds):
        got = report(spark, stored)
        assert sorted(map(str, got.collect())) == sorted(map(str, report(spark, folder).collect()))
        assert all("/tables/" in f for f in got.inputFiles())
    assert reports.graded_lines(spark, stored).count() > 0


def test_rows_are_derived_once_per_run(spark, scratch_dir, monkeypatch):
    """The tables and the quarantine share them."""
    derived = []
    for module, name in ((book, "event_rows"), (book, "poll_team_odds"), (stats_ops, "poll_team_logs"), (stats_ops, "poll_player_logs")):
        def counted(*args, own=getattr(module, name), name=name):
            derived.append(name)
            return own(*args)
        monkeypatch.setattr(module, name, counted)
    folder = standard_folder(spark, scratch_dir + "/landed")
    odds.run_odds_ingest(spark, folder, scratch_dir + "/tables")
    stats.run_stats_ingest(spark, folder, scratch_dir + "/tables")
    assert sorted(derived) == ["event_rows", "poll_player_logs", "poll_team_logs", "poll_team_odds"]
