"""The daily update's list of changes, the stored alias table, and gaps in stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from courtline.operators.gaps import alias_suggestions, refetch_plan
from courtline.plans import stored

from documents import BOOK_DOCUMENT, T0, book_row, write_landed
from test_ingest_merge import FIRST, SECOND, moved_odds

HOUR = dt.timedelta(hours=1)


def changes(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


PLAYERS = {("player_logs", "0022200501|10", "insert"), ("player_logs", "0022200501|11", "insert")}
TEAMS = {("team_logs", "0022200501|1", "insert"), ("team_logs", "0022200501|2", "insert")}


def test_daily_run_lists_what_it_changed(spark, scratch_dir):
    """The second landing moves one price and brings the partners of the first one's logs."""
    first = write_landed(spark, scratch_dir + "/first", **FIRST)
    second = write_landed(spark, scratch_dir + "/second", **SECOND)
    tables = scratch_dir + "/tables"
    inserted = changes(stored.run_daily_update(spark, first, tables, T0))
    assert {c for _, _, c in inserted} == {"insert"} and ("book_events", "101", "insert") in inserted
    assert ("team_odds", "101|Home", "insert") in inserted and not inserted & (TEAMS | PLAYERS)
    assert changes(stored.run_daily_update(spark, second, tables, T0)) == {("team_odds", "101|Home", "update")} | TEAMS | PLAYERS
    assert changes(stored.run_daily_update(spark, second, tables, T0)) == set()


def test_responses_are_split_by_landing_time(spark, scratch_dir):
    folder = write_landed(spark, scratch_dir + "/landed", book=[
        book_row(1, BOOK_DOCUMENT), book_row(3, moved_odds(), landed=T0 + 30 * HOUR), book_row(2, BOOK_DOCUMENT, landed=T0 + 31 * HOUR),
    ])
    moved = {("team_odds", "101|Home", "update")}
    assert changes(stored.daily_update(spark, folder, T0 + HOUR)) == moved
    assert changes(stored.daily_update(spark, folder)) == moved  # by default the last day of landings
    empty = write_landed(spark, scratch_dir + "/empty")
    assert changes(stored.daily_update(spark, empty)) == set()


def test_a_failed_run_leaves_the_earlier_tables(spark, scratch_dir, monkeypatch):
    first = write_landed(spark, scratch_dir + "/first", **FIRST)
    second = write_landed(spark, scratch_dir + "/second", **SECOND)
    tables = scratch_dir + "/tables"
    stored.run_daily_update(spark, first, tables, T0)
    before = sorted(map(str, stored.stored_table(spark, tables, "team_odds").collect()))

    def fail(self, batch):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored.BatchState, "commit", fail)
        stored.run_daily_update(spark, second, tables, T0)
    assert sorted(map(str, stored.stored_table(spark, tables, "team_odds").collect())) == before
    assert ("team_odds", "101|Home", "update") in changes(stored.run_daily_update(spark, second, tables, T0))


def test_seeded_aliases_only_grow(spark, scratch_dir):
    own = [("NBA", "NY", "NYX"), ("NBA", "ny", "NYK"), ("NBA", "GS", "GSW"), ("NBA", "GS", "GSW"), ("R1", "A", "B")]
    folder = write_landed(spark, scratch_dir + "/landed", aliases=own)
    wanted = sorted({*own, *stored.FIRST_ALIASES})
    for _ in range(2):
        assert sorted(map(tuple, stored.seed_aliases(spark, folder, scratch_dir + "/tables").collect())) == wanted
    of_league = stored.stored_table(spark, scratch_dir + "/tables", "team_aliases", ["dk_slug"], "league_slug = 'R1'")
    assert [tuple(r) for r in of_league.collect()] == [("A",)]
    assert stored.stored_table(spark, scratch_dir + "/none", "games").count() == 0


def schedule(spark, rows):
    schema = "gameId string, gameEt timestamp_ntz, homeTeamId int, awayTeamId int, homeTeamSlug string, awayTeamSlug string"
    return spark.createDataFrame([(g, dt.datetime(2023, 1, d, 20), h, a, f"T{h}", f"T{a}") for g, d, h, a in rows], schema)


def test_days_without_logs_are_joined_into_ranges(spark):
    """Games on the 1st, 2nd, 4th and 9th; the last is not due. Logs of one team are missing on the 1st, all on the 2nd and 4th."""
    games = schedule(spark, [("a", 1, 1, 2), ("b", 2, 1, 2), ("c", 4, 2, 1), ("d", 9, 1, 2), ("e", 2, 3, 4)])
    leagues = spark.createDataFrame([(g, "L") for g in "abcde"], "gameId string, leagueSlug string")
    team_logs = spark.createDataFrame([("a", 1), ("a", 9), ("e", 3), ("e", 4)], "gameId string, teamId int")
    player_logs = spark.createDataFrame([(g, t) for g, ts in (("a", (1, 1, 2)), ("b", (1, 2)), ("c", (1, 2)), ("e", (3, 4))) for t in ts], "gameId string, teamId int")
    polls = spark.createDataFrame([("L", dt.date(2023, 1, 3)), ("L", dt.date(2023, 1, 4)), ("M", dt.date(2023, 2, 1))], "leagueSlug string, dateTo date")
    found = refetch_plan(games, leagues, team_logs, player_logs, polls).orderBy("dateFrom").collect()
    assert [(r.grain, r.dateFrom.day, r.dateTo.day, r.games) for r in found] == [("team", 1, 2, 2), ("team", 4, 4, 1)]


def test_aliases_are_inferred_from_the_opponent(spark):
    """'X1' plays T2 twice at home when T1 does; 'Q' meets T2 once as T1 and once as T3, so neither is best."""
    games = schedule(spark, [("a", 1, 1, 2), ("b", 2, 1, 2), ("c", 3, 3, 2)])
    leagues = spark.createDataFrame([(g, "L") for g in "abc"], "gameId string, leagueSlug string")
    listed = [(1, 1, "X1", "T2"), (1, 1, "X1", "T2"), (2, 2, "X1", "T2"), (3, 2, "T2", "X1"), (4, 1, "Q", "T2"), (5, 3, "Q", "T2"), (6, 5, "Z", "T2")]
    events = spark.createDataFrame([(e, "L", dt.datetime(2023, 1, d, 1), h, a) for e, d, h, a in listed],
                                   "eventId int, leagueSlug string, startDate timestamp_ntz, homeTeamSlug string, awayTeamSlug string")
    unmapped = spark.createDataFrame([("L", "X1", 3), ("L", "Q", 2), ("L", "Z", 1)], "leagueSlug string, code string, events long")
    found = alias_suggestions(unmapped, events, games, leagues).orderBy("code", "team_slug").collect()
    assert [tuple(r)[1:] for r in found] == [("Q", "T1", 1, 0.5, False), ("Q", "T3", 1, 0.5, False), ("X1", "T1", 2, 2 / 3, True)]
