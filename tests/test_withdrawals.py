"""Polls taken back out of the stored tables. All responses are made up for the tests."""

from __future__ import annotations

import json

import pytest

from courtline.plans import stored, withdrawals

from documents import (
    BOOK_DOCUMENT,
    PLAYER_ADVANCED_DOCUMENT,
    PLAYER_BASE_DOCUMENT,
    SCOREBOARD_DOCUMENT,
    T0,
    TEAM_ADVANCED_DOCUMENT,
    TEAM_BASE_DOCUMENT,
    book_row,
    log_row,
    scoreboard_row,
    write_landed,
)
from test_ingest_merge import moved_odds

TABLES = [name for name in stored.STORED if name != "team_aliases"]


def ids(spark, *polls: int):
    return spark.createDataFrame([(p,) for p in polls], "pollId int")


def contents(spark, tables: str) -> dict:
    return {name: sorted(map(str, stored.stored_table(spark, tables, name).collect())) for name in TABLES}


def stats_run(poll: int, points: int = 110) -> dict:
    """All five responses of one stats run, the first team's points as given."""
    def scored(document: dict) -> dict:
        return json.loads(json.dumps(document).replace("110", str(points)))

    return {
        "scoreboards": [scoreboard_row(poll, SCOREBOARD_DOCUMENT)],
        "logs": [log_row(poll, "team_base", scored(TEAM_BASE_DOCUMENT)), log_row(poll, "team_advanced", TEAM_ADVANCED_DOCUMENT),
                 log_row(poll, "player_base", scored(PLAYER_BASE_DOCUMENT)), log_row(poll, "player_advanced", PLAYER_ADVANCED_DOCUMENT)],
    }


def only_event_104() -> dict:
    document = json.loads(json.dumps(BOOK_DOCUMENT))
    document["eventGroup"]["events"] = document["eventGroup"]["events"][3:]
    document["eventGroup"]["events"][0]["eventId"] = "999"
    return document


def test_replaced_values_return_and_lone_keys_vanish(spark, scratch_dir):
    """Poll 3 moved a price and landed in two runs; only poll 4 lists event 999."""
    tables = scratch_dir + "/tables"
    polls = {1: book_row(1, BOOK_DOCUMENT), 3: book_row(3, moved_odds()), 4: book_row(4, only_event_104())}
    first = write_landed(spark, scratch_dir + "/first", book=[polls[1], polls[3]], **stats_run(7))
    second = write_landed(spark, scratch_dir + "/second", book=[polls[3], polls[4]])
    for folder in (first, second):
        stored.merge_landed(spark, folder, tables)
    found = withdrawals.withdraw_polls(spark, first, tables, "book", ids(spark, 3, 4, 4, 77))
    assert sorted(map(tuple, found.collect())) == [("book_events", "999", "delete"), ("team_odds", "101|Home", "update")]
    stored.merge_landed(spark, write_landed(spark, scratch_dir + "/rest", book=[polls[1]], **stats_run(7)), scratch_dir + "/wanted")
    wanted = contents(spark, scratch_dir + "/wanted")
    assert contents(spark, tables) == wanted and all(wanted.values())
    # Neither withdrawing again nor another landing of the same responses changes anything.
    assert withdrawals.withdraw_polls(spark, first, tables, "book", ids(spark, 3, 4)).count() == 0
    assert stored.run_daily_update(spark, second, tables, T0).count() == 0
    assert contents(spark, tables) == wanted
    # Poll 77 was unknown when it was withdrawn, so it counts when it lands.
    late = write_landed(spark, scratch_dir + "/late", book=[book_row(77, only_event_104())])
    assert ("book_events", "999", "insert") in set(map(tuple, stored.run_daily_update(spark, late, tables, T0).collect()))


def test_a_stats_run_is_withdrawn_as_a_whole(spark, scratch_dir):
    tables = scratch_dir + "/tables"
    both = {k: stats_run(7)[k] + stats_run(8, points=199)[k] for k in ("scoreboards", "logs")}
    # Run 9 still waits for the other half of its team logs.
    both["logs"].append(log_row(9, "team_base", TEAM_BASE_DOCUMENT))
    folder = write_landed(spark, scratch_dir + "/landed", book=[book_row(8, BOOK_DOCUMENT)], **both)
    stored.merge_landed(spark, folder, tables)
    found = withdrawals.withdraw_polls(spark, folder, tables, "stats", ids(spark, 8, 9))
    assert sorted(map(tuple, found.collect())) == [("player_logs", "0022200501|10", "update"), ("team_logs", "0022200501|1", "update")]
    partner = write_landed(spark, scratch_dir + "/partner", logs=[log_row(9, "team_advanced", TEAM_ADVANCED_DOCUMENT)])
    assert stored.run_daily_update(spark, partner, tables, T0).count() == 0
    gone = withdrawals.withdraw_polls(spark, folder, tables, "stats", ids(spark, 7))
    assert {r.change for r in gone.collect()} == {"delete"}
    left = contents(spark, tables)
    assert left["book_events"] and not any(left[t] for t in ("games", "team_logs", "player_logs"))


def test_a_failed_withdrawal_changes_nothing(spark, scratch_dir, monkeypatch):
    tables = scratch_dir + "/tables"
    folder = write_landed(spark, scratch_dir + "/landed", book=[book_row(1, BOOK_DOCUMENT), book_row(3, moved_odds())])
    assert withdrawals.withdraw_polls(spark, folder, tables, "book", ids(spark, 3)).count() == 0  # nothing is stored yet
    stored.merge_landed(spark, folder, tables)
    before = contents(spark, tables)

    def fail(self, batch):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(withdrawals.BatchState, "commit", fail)
        withdrawals.withdraw_polls(spark, folder, tables, "book", ids(spark, 3))
    assert contents(spark, tables) == before
    # The next run takes the failed one's number, and nothing of it is left.
    assert stored.run_daily_update(spark, folder, tables, T0).count() == 0
    assert contents(spark, tables) == before
