"""Rules on landed responses: what counts as a document, players under two teams, stored tables, date windows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from courtline.plans import odds, reports, stats

from documents import (
    BOOK_DOCUMENT,
    PLAYER_ADVANCED_DOCUMENT,
    PLAYER_BASE_DOCUMENT,
    SCOREBOARD_DOCUMENT,
    TEAM_BASE_DOCUMENT,
    book_row,
    log_row,
    scoreboard_row,
    standard_folder,
    write_landed,
)


def broken(document: dict) -> list[str]:
    """Payloads corrupted for the test, none of them one complete JSON document."""
    text = json.dumps(document)
    return ["", "  ", f"{text} end", text + text, text.replace('"', "'"), text[:-5]]


def test_only_complete_documents_are_parsable(spark, scratch_dir):
    feeds = {
        "book": [*broken(BOOK_DOCUMENT), '{"eventGroup": []}', "[]"],
        "scoreboard": [*broken(SCOREBOARD_DOCUMENT), '{"scoreboard": []}', "[]"],
        "log": [*broken(TEAM_BASE_DOCUMENT), '{"resultSets": {}}', "[]"],
    }
    folder = write_landed(
        spark, scratch_dir + "/landed",
        book=[book_row(i, p) for i, p in enumerate(feeds["book"])],
        scoreboards=[scoreboard_row(i, p) for i, p in enumerate(feeds["scoreboard"])],
        logs=[log_row(i, "team_base", p) for i, p in enumerate(feeds["log"])],
    )
    for documents, shape in (
        (odds.book_documents, "no_event_group"), (stats.scoreboard_documents, "no_games"), (stats.log_documents, "no_result_set")
    ):
        got = [r.reason for r in documents(spark, folder).orderBy("pollId").collect()]
        assert got == ["unparsable"] * 6 + [shape] * 2


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("second_listed", [False, True])
def test_player_under_two_teams(spark, scratch_dir, reverse, second_listed):
    base = json.loads(json.dumps(PLAYER_BASE_DOCUMENT))
    advanced = json.loads(json.dumps(PLAYER_ADVANCED_DOCUMENT))
    first = base["resultSets"][0]
    team = first["headers"].index("TEAM_ID")
    row, other = first["rowSet"][0], list(first["rowSet"][0])
    other[team] = 999
    first["rowSet"] = [other, row] if reverse else [row, other]
    listed = advanced["resultSets"][0]
    place = {h: i for i, h in enumerate(listed["headers"])}
    player, game = row[first["headers"].index("PLAYER_ID")], row[first["headers"].index("GAME_ID")]
    mine = next(r for r in listed["rowSet"] if (r[place["PLAYER_ID"]], r[place["GAME_ID"]]) == (player, game))
    twin = list(mine)
    twin[place["TEAM_ID"]] = 999
    listed["rowSet"] = [mine, twin] if second_listed else [mine]
    folder = write_landed(
        spark, scratch_dir + "/landed", logs=[log_row(1, "player_base", base), log_row(1, "player_advanced", advanced)]
    )
    got = [r.teamId for r in stats.poll_player_logs(spark, folder).collect()]
    assert got == [999 if second_listed and not reverse else int(row[team])]


def test_stored_tables_can_be_read_back_and_written_again(spark, scratch_dir):
    folder = standard_folder(spark, scratch_dir + "/landed")
    for store, source in (
        (odds.store_book_events, odds.book_events_current), (stats.store_games, stats.games_current),
        (stats.store_team_logs, stats.team_logs_current), (reports.store_quarantine, reports.feed_quarantine),
        (odds.ingest_odds, odds.current_team_odds), (stats.ingest_stats, stats.player_logs_current),
    ):
        stored = [store(spark, folder, scratch_dir + "/out") for _ in range(2)]
        expected = sorted(map(str, source(spark, folder).collect()))
        for table in stored:
            files = table.inputFiles()
            assert all(scratch_dir in f for f in files) and sorted(map(str, table.collect())) == expected
        assert not set(stored[0].inputFiles()) & set(stored[1].inputFiles())


def test_stats_window_takes_days(spark, scratch_dir):
    folder = standard_folder(spark, scratch_dir + "/landed")
    every = stats.player_logs_current(spark, folder).count()
    day, later = dt.date(2023, 1, 4), dt.date(2023, 2, 1)
    assert every > 0
    assert stats.stats_window(spark, folder, date_from=day, date_to=later).count() == every
    assert stats.stats_window(spark, folder, date_from=later, date_to=later).count() == 0
    assert stats.stats_window(spark, folder, as_of=day + dt.timedelta(1)).count() == every
    assert stats.stats_window(spark, folder, as_of=day).count() == 0
