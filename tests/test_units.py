"""Operator-level cases: merges, column functions, table rules, ordered scans and rates."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.functions.columns import camel_case, parse_american_odds, season_label, split_matchup
from courtline.operators import analysis
from courtline.operators.merge import upsert
from courtline.operators.ordered import later_min, with_neighbor
from courtline.operators.validate import rejected_rows
from courtline.plans.odds import merge_book_events, merge_team_odds
from courtline.plans.stats import merge_player_logs
from courtline.schemas import BOOK_EVENTS, PLAYER_LOGS, TEAM_ODDS


def test_camel_case():
    assert [camel_case(h) for h in ("GAME_ID", "FG3M", "WL", "a--b_c", "PLAYER_ID")] == [
        "gameId", "fg3M", "wl", "aBC", "playerId"]


def test_season_label_and_prices(spark):
    df = spark.createDataFrame([("2023-08-31",), ("2023-09-01",), ("1999-10-01",)], "d string")
    assert [r[0] for r in df.select(season_label(F.col("d").cast("date"))).collect()] == ["2022-23", "2023-24", "1999-00"]
    prices = ["+130", "-110", "EVEN", "N/A", "", "−110", "1.5d", "NaN", None]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in prices], "p string").select(parse_american_odds("p")).collect()]
    assert got == [130.0, -110.0, None, None, None, None, None, None, None]


def test_split_matchup(spark):
    df = spark.createDataFrame([("GS Warriors  @ PHO Suns ",), ("A vs B",), ("A @ B @ C",)], "n string")
    got = [tuple(r) for r in df.select(split_matchup("n", 0), split_matchup("n", 1)).collect()]
    assert got == [("GS Warriors", "PHO Suns"), (None, None), ("A", "B")]


def _event(spark, poll, pos, event, start, slug="BOS"):
    return spark.createDataFrame(
        [(poll, pos, event, dt.datetime(2023, 1, 4, start), slug, "NYK", "BOS Celtics", "NY Knicks", "NBA")],
        "pollId bigint, eventPos int, eventId int, startDate timestamp_ntz, awayTeamSlug string, homeTeamSlug string,"
        " awayTeamName string, homeTeamName string, leagueSlug string")


def test_event_overwrite_keeps_absent_keys(spark):
    first = merge_book_events(None, _event(spark, 1, 0, 101, 19).unionByName(_event(spark, 1, 1, 102, 20)))
    second = merge_book_events(first, _event(spark, 2, 0, 101, 21))
    got = {r.eventId: (r.startDate.hour, r.pollId) for r in second.collect()}
    assert got == {101: (21, 2), 102: (20, 1)}


def _odds(spark, poll, ml, event=101, side="Home"):
    return spark.createDataFrame([(poll, event, side, ml, -110.0, 3.5, 221.5)],
                                 "pollId bigint, eventId int, teamType string, oddsMoneyline double, oddsSpread double,"
                                 " spreadLine double, totalPointsLine double")


def test_null_keeps_stored_measure_in_any_order(spark):
    polls = [_odds(spark, 1, -150.0), _odds(spark, 2, -160.0), _odds(spark, 3, None)]
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0]):
        state = None
        for i in order:
            state = merge_team_odds(state, polls[i])
        row = state.select(*TEAM_ODDS.columns).first()
        assert (row.oddsMoneyline, row.pollId) == (-160.0, 3)
    once = merge_team_odds(None, polls[0].unionByName(polls[1]).unionByName(polls[2]).unionByName(polls[1]))
    assert once.select(*TEAM_ODDS.columns).first().oddsMoneyline == -160.0


def test_player_team_is_set_once(spark):
    def log(poll, team, pts):
        values = [poll, "g1", 7, team, "W", 30.5, pts] + [1] * 16 + [50]
        cols = "pollId bigint, " + PLAYER_LOGS.ddl.replace(", pollId bigint", "")
        return spark.createDataFrame([tuple(values[:1] + values[1:])], cols)
    for order in ((1, 2), (2, 1)):
        state = None
        for poll in order:
            state = merge_player_logs(state, log(poll, 1 if poll == 1 else 2, 20 if poll == 1 else 22))
        row = state.first()
        assert (row.teamId, row.pts) == (1, 22)


def test_rules_give_every_reason(spark):
    rows = spark.createDataFrame(
        [(1, 0, 101, None, "ABCD", "NYK", "A", "B", "NBA")],
        "pollId bigint, eventPos int, eventId int, startDate timestamp_ntz, awayTeamSlug string, homeTeamSlug string,"
        " awayTeamName string, homeTeamName string, leagueSlug string")
    got = rejected_rows(rows, BOOK_EVENTS, ["pollId", "eventPos"]).first()
    assert got.reasons == ["length:awayTeamSlug", "null:startDate"]


def test_upsert_is_associative(spark):
    rnd = random.Random(7)
    data = [(p, rnd.randrange(3), rnd.choice([None, 1.0, 2.0, 3.0])) for p in range(1, 60)]
    df = spark.createDataFrame(data, "pollId bigint, k int, v double")
    whole = upsert(None, df, ["k"], latest_non_null=["v"]).orderBy("k").collect()
    parts = [df.where(F.col("pollId") % 3 == m) for m in (2, 0, 1)]
    state = None
    for part in parts:
        state = upsert(state, part, ["k"], latest_non_null=["v"])
    assert state.orderBy("k").collect() == whole


def test_ordered_scans_match_a_plain_window(spark):
    """A hot key spread over many small ranges gives the same neighbours as one sorted window."""
    rnd = random.Random(3)
    data = [(0 if rnd.random() < 0.6 else rnd.randrange(1, 4), p, rnd.randrange(5), rnd.randrange(100))
            for p in rnd.sample(range(10_000), 400)]
    df = spark.createDataFrame(data, "k int, o bigint, v int, t int")
    got = with_neighbor(df, ["k"], "o", ["v"], "prev", bucket_width=37)
    got = with_neighbor(got, ["k"], "o", ["v"], "next", direction="next", bucket_width=37)
    got = later_min(got, ["k"], "o", "t", "lm", bucket_width=37)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select(
        "k", "o", F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
        F.min("t").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("lm"))
    a = sorted((r.k, r.o, r.prev.v if r.prev else None, r.next.v if r.next else None, r.lm) for r in got.collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_cover_rate_with_and_without(spark):
    graded = spark.createDataFrame(
        [(1, "g1", "cover"), (1, "g2", "cover"), (1, "g3", "miss"), (1, "g4", "push")],
        "teamId int, gameId string, spreadGrade string")
    seasons = spark.createDataFrame([(g, "2022-23") for g in ("g1", "g2", "g3", "g4")], "gameId string, season string")
    logs = spark.createDataFrame([(g, 9, 1, 30.0) for g in ("g1", "g2", "g4")] + [("g3", 9, 1, 0.0)],
                                 "gameId string, playerId int, teamId int, min double")
    rates = analysis.cover_rates(graded).first()
    assert (rates.covers, rates.pushes, rates.misses, round(rates.beatPct, 6)) == (2, 1, 1, round(2 / 3, 6))
    row = analysis.cover_rate_by_availability(graded, logs, seasons).first()
    assert (row.gamesWith, row.gamesWithout, row.pctWith, row.pctWithout, row.diff) == (3, 1, 1.0, 0.0, 1.0)
