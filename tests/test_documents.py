"""Golden cases: hand-written responses and the rows the jobs must produce from them."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from courtline.operators import stats as stats_ops
from courtline.plans import odds, reports, stats

from documents import (
    BOOK_DOCUMENT,
    book_row,
    log_row,
    scoreboard_row,
    standard_folder,
    write_landed,
    TEAM_ADVANCED_DOCUMENT,
    TEAM_BASE_DOCUMENT,
)


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return standard_folder(spark, str(tmp_path_factory.mktemp("landed")))


def test_book_events(spark, folder):
    got = rows(odds.book_events_current(spark, folder).drop("pollId"), ["eventId"])
    assert got == [
        (101, dt.datetime(2023, 1, 4, 19, 30), "BOS", "NYK", "BOS Celtics", "NY Knicks", "NBA"),
        (102, dt.datetime(2023, 1, 4, 22, 0), "GSW", "PHX", "GS Warriors", "PHO Suns", "NBA"),
        (104, dt.datetime(2023, 4, 9, 23, 30), "NOP", "DAL", "NO Pelicans", "DAL Mavericks", "NBA"),
    ]


def test_book_events_true_eastern_time(spark, folder):
    got = dict(rows(odds.book_events_local_time(spark, folder).select("eventId", "startDate")))
    assert got[101] == dt.datetime(2023, 1, 4, 19, 30)  # standard time: same as the fixed shift
    assert got[104] == dt.datetime(2023, 4, 10, 0, 30)  # daylight saving: one hour later


def test_team_odds(spark, folder):
    got = rows(odds.current_team_odds(spark, folder).drop("pollId"), ["eventId", "teamType"])
    assert got == [
        (101, "Away", -150.0, -110.0, -3.5, 221.5),
        (101, "Home", 130.0, -108.0, 3.5, 221.5),
        (102, "Away", None, -105.0, 2.0, 230.0),
        (102, "Home", None, -115.0, -2.0, 230.0),
    ]


def test_fused_odds_equal_the_literal_route(spark, folder):
    """The in-document pivot equals joining outcome rows to event rows and pivoting."""
    from pyspark.sql import functions as F

    outcomes = odds.market_outcomes(spark, folder)
    events = odds.book_event_rows(spark, folder).where(F.col("homeTeamName").isNotNull())
    joined = outcomes.join(events.select("pollId", "eventId", "homeTeamName"), ["pollId", "eventId"])
    side = F.when(F.col("label") == F.col("homeTeamName"), "Home").otherwise("Away")
    pos = F.col("offerPos") * 1000 + F.col("outcomePos")
    sides = joined.where(F.col("oddType") != "Total").withColumn("teamType", side).groupBy("pollId", "eventId", "teamType").agg(
        F.min_by("price", F.when((F.col("oddType") == "Moneyline") & F.col("price").isNotNull(), pos)).alias("ml"),
        F.min_by("price", F.when((F.col("oddType") == "Spread") & F.col("price").isNotNull(), pos)).alias("sp"),
        F.min_by("line", F.when(F.col("oddType") == "Spread", pos)).alias("ln"),
    )
    totals = joined.where((F.col("oddType") == "Total") & (F.col("label") == "Over")).groupBy("pollId", "eventId").agg(
        F.min_by("line", pos).alias("tot"))
    literal = sides.join(totals, ["pollId", "eventId"], "left").where(F.col("ml").isNotNull() | F.col("sp").isNotNull())
    assert sorted(rows(literal)) == sorted(rows(odds.poll_team_odds(spark, folder)))


def test_games_and_team_logs(spark, folder):
    games = rows(stats.games_current(spark, folder).drop("pollId"), ["gameId"])
    assert games == [
        ("0022200501", dt.datetime(2023, 1, 4, 19, 30), 1, "BOS", "BOS Celtics", 2, "NYK", "NYK Knicks"),
        ("0022200502", dt.datetime(2023, 1, 4, 18, 0), 3, "MIA", "MIA Heat", 4, "CHI", "CHI Bulls"),
    ]
    logs = rows(stats.team_logs_current(spark, folder).drop("pollId"), ["teamId"])
    assert logs == [
        ("0022200501", 1, "W", 110, 40, 85, 12, 33, 18, 22, 9, 35, 44, 25, 13.0, 7, 5, 4, 19, 21, 98, 48),
        ("0022200501", 2, "L", 108, 39, 88, 10, 30, 20, 25, 11, 32, 43, 22, 12.0, 6, 4, 5, 21, 19, 97, 47),
    ]


def test_player_logs_keep_fractional_minutes(spark, folder):
    got = rows(stats.player_logs_current(spark, folder).select("playerId", "teamId", "min", "tov", "poss"), ["playerId"])
    assert got == [(10, 1, 48.0, 13, 98), (11, 2, 47.9, 12, 97)]


def test_game_log_decoding_is_compiled(spark, folder, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which made this step several times slower."""
    for feed in ("team_base", "player_base"):
        stats_ops.decode_rows(stats.classified_logs(spark, folder), feed).explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8000


def test_links_and_coverage(spark, folder):
    assert rows(reports.event_game_links(spark, folder)) == [(101, "0022200501", dt.date(2023, 1, 4))]
    for code in ("BOS", "NYK"):
        assert rows(reports.team_links(spark, folder, code)) == [(101, "0022200501", dt.date(2023, 1, 4))]
    for code in ("NY", "GSW"):
        assert rows(reports.team_links(spark, folder, code)) == []
    fn = reports.register_team_links_function(spark, folder)
    assert rows(spark.sql(f"SELECT * FROM {fn}('NYK')")) == [(101, "0022200501", dt.date(2023, 1, 4))]
    per_code = spark.sql(f"SELECT t.code, l.dk_event_id FROM VALUES ('BOS'), ('GSW') AS t(code), LATERAL {fn}(t.code) l")
    assert rows(per_code) == [("BOS", 101)]
    got = sorted(rows(reports.coverage_report(spark, folder)), key=lambda r: r[0])
    day, apr9 = dt.date(2023, 1, 4), dt.date(2023, 4, 9)
    assert got == [("BOS", day, True, day, True), ("GSW", None, None, day, True),
                   ("MIA", day, True, None, None), ("NOP", None, None, apr9, True)]


def test_graded_example(spark, folder):
    got = rows(reports.graded_lines(spark, folder).select("teamType", "pts", "oppPts", "spreadGrade", "totalGrade",
                                                          "moneylineWin"), ["teamType"])
    assert got == [("Away", 110, 108, "miss", "under", True), ("Home", 108, 110, "cover", "under", False)]


def test_rejections(spark, tmp_path):
    """A guarded matchup, an empty offer list, a failed call and a cut-short body are each rejected once."""
    guarded = {"eventGroup": {**BOOK_DOCUMENT["eventGroup"],
                              "events": [{**BOOK_DOCUMENT["eventGroup"]["events"][0], "nameIdentifier": "A vs B"}]}}
    offerless = {"eventGroup": {"events": BOOK_DOCUMENT["eventGroup"]["events"],
                                "offerCategories": [{"name": "Game Lines", "offerSubcategoryDescriptors": [
                                    {"subcategoryId": 4511, "offerSubcategory": {"offers": []}}]}]}}
    folder = write_landed(spark, str(tmp_path), book=[
        book_row(1, BOOK_DOCUMENT), book_row(2, guarded), book_row(3, offerless),
        book_row(4, "<html>503</html>", status=503), book_row(5, '{"eventGroup": {"events": [', status=200),
        book_row(6, {"eventGroup": None}), book_row(1, BOOK_DOCUMENT),
    ], logs=[log_row(9, "team_base", TEAM_BASE_DOCUMENT), log_row(9, "team_advanced", TEAM_ADVANCED_DOCUMENT)],
        scoreboards=[scoreboard_row(9, None, status=500)])
    docs = dict(rows(odds.book_documents(spark, folder).select("pollId", "reason")))
    assert docs == {1: None, 2: "matchup_guard", 3: "no_offers", 4: "http_status", 5: "unparsable", 6: "no_event_group"}
    assert {r[0] for r in rows(odds.book_event_rows(spark, folder))} == {1}
    q = rows(reports.feed_quarantine(spark, folder).where("record_key is null").select("source", "pollId", "reasons"))
    assert sorted(q) == [("book", 2, ["matchup_guard"]), ("book", 3, ["no_offers"]), ("book", 4, ["http_status"]),
                         ("book", 5, ["unparsable"]), ("book", 6, ["no_event_group"]), ("scoreboard", 9, ["http_status"])]


def test_spread_without_line_is_dropped(spark, tmp_path):
    doc = {"eventGroup": {**BOOK_DOCUMENT["eventGroup"]}}
    groups = doc["eventGroup"]["offerCategories"][1]["offerSubcategoryDescriptors"][1]["offerSubcategory"]["offers"]
    no_line = [{"eventId": "102", "label": "Spread", "outcomes": [
        {"label": "GS Warriors", "oddsAmerican": "-105"}, {"label": "PHO Suns", "oddsAmerican": "EVEN", "line": None}]}]
    patched = {"eventGroup": {**doc["eventGroup"], "offerCategories": [
        {"name": "Game Lines", "offerSubcategoryDescriptors": [
            {"subcategoryId": "4511", "offerSubcategory": {"offers": [groups[0], no_line]}}]}]}}
    folder = write_landed(spark, str(tmp_path), book=[book_row(1, patched)])
    spreads = rows(odds.spread_outcomes(spark, folder).select("eventId"))
    assert set(spreads) == {(101,)}
