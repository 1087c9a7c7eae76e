"""Jobs that combine both feeds: links, coverage, history, quality reports and the betting analysis.

Each builds on the current tables computed from the landed responses of a data
folder, so Catalyst plans the whole chain as one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import analysis, fields, gaps, history, landing, linking, markets, player_value, power, pregame, ratings, reports, stints
from courtline.operators import book
from courtline.operators import stats as stats_ops
from courtline.operators.validate import valid_rows
from courtline.plans import odds, stats
from courtline.plans.current import CurrentTables
from courtline.schemas import BOOK_EVENTS, GAMES, PLAYER_LOGS, TEAM_LOGS, TEAM_ODDS
from courtline.sources.tables import new_run_dir, write_table
from courtline.sources.landed import read_book_polls, read_log_polls, read_scoreboard_polls


def _events(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return odds.book_events_current(spark, data_dir)


def _tables(spark: SparkSession, source: str | CurrentTables, *names: str) -> CurrentTables:
    """The named current tables, stored: from the landed responses of a folder, or as they are handed in."""
    return (source if isinstance(source, CurrentTables) else CurrentTables(spark, source)).prepared(*names)


def _links(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return linking.event_game_links(_events(spark, data_dir), stats.games_current(spark, data_dir))


# Links and coverage -------------------------------------------------------------------------

def event_game_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _links(spark, data_dir)


def team_game_links(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return linking.team_game_links(_events(spark, data_dir), stats.games_current(spark, data_dir))


def team_links(spark: SparkSession, data_dir: str, team_slug: str) -> DataFrame:
    """Links of the events in which ``team_slug`` plays home or away."""
    return team_game_links(spark, data_dir).where(F.col("team_slug") == team_slug).drop("team_slug")


def register_team_links_function(spark: SparkSession, data_dir: str, name: str = "team_links") -> str:
    """Register SQL table function ``name(team_slug)`` giving the links of that team's events.

    The links of every team are registered once as the temporary view
    ``<name>_rows``; the function filters it by team code, so SQL users can
    write ``SELECT * FROM team_links('BOS')`` or apply it per row with
    ``LATERAL team_links(code)``. Returns the function name.
    """
    view = f"{name}_rows"
    team_game_links(spark, data_dir).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(team_slug STRING) "
        "RETURNS TABLE (dk_event_id INT, nba_game_id STRING, game_date DATE) "
        f"RETURN SELECT dk_event_id, nba_game_id, game_date FROM {view} WHERE {view}.team_slug = {name}.team_slug"
    )
    return name


def coverage_report(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return linking.coverage_report(stats.games_current(spark, data_dir), _events(spark, data_dir))


def coverage_by_day(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    current = _tables(spark, data_dir, "games", "book_events")
    return linking.coverage_by_day(current.games, current.book_events, current.links)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = book.event_rows(odds.classified_polls(spark, data_dir), odds.alias_lookup(spark, data_dir))
    return linking.unmapped_codes(rows, stats_ops.game_rows(stats.classified_scoreboards(spark, data_dir)))


# Table gaps and results ---------------------------------------------------------------------

def events_without_odds(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    current = _tables(spark, data_dir, "book_events", "team_odds")
    return reports.events_without_odds(current.book_events, current.team_odds)


def orphan_odds(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    current = _tables(spark, data_dir, "book_events", "team_odds")
    return reports.orphan_odds(current.team_odds, current.book_events)


def game_results(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    current = _tables(spark, data_dir, "games", "team_logs")
    return reports.game_results(current.games, current.team_logs)


def box_score_reconciliation(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return reports.box_score_reconciliation(stats.team_logs_current(spark, data_dir),
                                            stats.player_logs_current(spark, data_dir))


def daily_slate(spark: SparkSession, data_dir: str | CurrentTables, day: str | None = None) -> DataFrame:
    """A day's games with current lines; by default the latest scheduled day."""
    current = _tables(spark, data_dir, "book_events", "games", "team_odds")
    return reports.daily_slate(current.games, current.links, current.team_odds, day)


# Quality reports ----------------------------------------------------------------------------

def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected response and rejected row of both feeds, with reasons; each response is decoded once."""
    decoded = CurrentTables(spark, data_dir).prepared("book_polls", "scoreboards", "logs")
    book_q = odds.book_quarantine(decoded.book_polls, odds.alias_lookup(spark, data_dir))
    stats_q = stats.stats_quarantine(decoded.scoreboards, decoded.logs)
    return book_q.unionByName(stats_q).drop("_pos")


def store_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table of both feeds to a new folder and return what was stored."""
    return write_table(feed_quarantine(spark, data_dir), new_run_dir(spark, "quarantine", out_dir))


def _landed(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return landing.responses(read_book_polls(spark, data_dir), read_scoreboard_polls(spark, data_dir),
                             read_log_polls(spark, data_dir), *extra)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_landings(_landed(spark, data_dir))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_landings(_landed(spark, data_dir))


def feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and value type found in the landed responses of each source, whatever their status."""
    return fields.feed_fields(_landed(spark, data_dir, "payload"))


# History ------------------------------------------------------------------------------------

def _valid_poll_odds(polls: DataFrame) -> DataFrame:
    return valid_rows(book.poll_team_odds(polls, keep_polled_at=True), TEAM_ODDS)


def odds_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.odds_history(_valid_poll_odds(odds.classified_polls(spark, data_dir)))


def opening_closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.opening_closing_lines(_valid_poll_odds(odds.classified_polls(spark, data_dir)))


def rescheduled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = book.event_rows(odds.classified_polls(spark, data_dir), odds.alias_lookup(spark, data_dir))
    return history.reschedules(valid_rows(rows, BOOK_EVENTS), "eventId", "eventPos", "startDate",
                               "firstStart", "lastStart")


def rescheduled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stats_ops.game_rows(stats.classified_scoreboards(spark, data_dir))
    return history.reschedules(valid_rows(rows, GAMES), "gameId", "gamePos", "gameEt", "firstEt", "lastEt")


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stats_ops.poll_player_logs(stats.classified_logs(spark, data_dir))
    return history.stat_corrections(valid_rows(rows, PLAYER_LOGS))


# Betting analysis ---------------------------------------------------------------------------
#
# These jobs use current tables more than once (a team's log and its
# opponent's, the schedule for links, seasons and rosters), so they read them
# from ``CurrentTables``: each is derived from the landed responses once per job.
# In place of the data folder they also take a ``CurrentTables``, for example one
# with the tables that the ingest jobs wrote.

GRADING_INPUTS = ("book_events", "games", "team_odds", "team_logs")


def _current(spark: SparkSession, source: str | CurrentTables, *extra: str) -> CurrentTables:
    """Current tables for grading (and ``extra`` ones), stored up front by concurrent jobs."""
    return _tables(spark, source, *GRADING_INPUTS, *extra)


def _graded(current: CurrentTables) -> DataFrame:
    return analysis.graded_lines(current.links, current.team_odds, current.games, current.team_logs)


def graded_lines(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return _graded(_current(spark, data_dir))


def team_cover_rates(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return analysis.cover_rates(graded_lines(spark, data_dir))


def team_total_rates(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return analysis.total_rates(graded_lines(spark, data_dir))


def team_moneyline_rates(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    return analysis.moneyline_rates(graded_lines(spark, data_dir))


def cover_rate_splits(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Team cover rates split by home or away and by favourite or underdog."""
    return analysis.cover_rate_splits(graded_lines(spark, data_dir))


def ats_streaks(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Each team's current run of spread covers or misses."""
    return analysis.ats_streaks(graded_lines(spark, data_dir))


def season_cover_rates(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    current = _current(spark, data_dir)
    return analysis.season_cover_rates(_graded(current), current.seasons)


def player_availability(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    current = _tables(spark, data_dir, "games", "team_logs", "player_logs")
    return analysis.player_availability(current.player_logs, current.team_logs, current.seasons)


def cover_rate_by_availability(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    current = _current(spark, data_dir, "player_logs")
    return analysis.cover_rate_by_availability(_graded(current), current.player_logs, current.seasons)


def league_season_summary(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    current = _current(spark, data_dir)
    return analysis.league_season_summary(_graded(current), current.book_events, current.seasons)


# Prices and team strength ------------------------------------------------------------------

def market_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book's margin on each event's moneyline, and each side's fair win probability."""
    return markets.market_hold(odds.current_team_odds(spark, data_dir))


def moneyline_calibration(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Fair win probability bands against actual win rates of graded sides."""
    current = _current(spark, data_dir)
    return markets.moneyline_calibration(_graded(current), markets.market_hold(current.team_odds))


def team_efficiency(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Per team and season: record, offensive, defensive and net rating, and pace."""
    current = _tables(spark, data_dir, "games", "team_logs")
    return ratings.team_efficiency(current.games, current.team_logs, current.seasons)


def rest_cover_rates(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Team cover rates split by days of rest before the game."""
    current = _current(spark, data_dir)
    return ratings.rest_cover_rates(_graded(current), current.games)


def closing_line_value(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Per team: opening-to-closing spread movement and cover rates against the opening and closing lines."""
    current = _current(spark, data_dir)
    return markets.closing_line_value(_graded(current), history.opening_closing_lines(_valid_poll_odds(current.book_polls)))


def player_season_averages(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Per player, team and season: games played and per-game minutes, points, rebounds, assists and shooting."""
    current = _tables(spark, data_dir, "games", "player_logs")
    return ratings.player_season_averages(current.player_logs, current.seasons)


def player_on_off_ratings(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Each team's net rating per 100 possessions with and without each of its players."""
    current = _tables(spark, data_dir, "games", "team_logs", "player_logs")
    return ratings.player_on_off_ratings(current.games, current.team_logs, current.player_logs, current.seasons)


def flat_stake_returns(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Return of one unit on every favourite or underdog, home or away, per league and season."""
    current = _current(spark, data_dir)
    return markets.flat_stake_returns(_graded(current), current.team_odds, current.book_events, current.seasons)


def power_ratings(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Opponent-adjusted ratings in points of all teams, and the home advantage, per league and season."""
    current = _tables(spark, data_dir, "games", "team_logs")
    results = reports.game_results(current.games, current.team_logs)
    return power.power_ratings(results, _leagues(spark, current), current.seasons)


def margin_forecast(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Every game's expected home margin from what was known before its month and its posted line."""
    current = _current(spark, data_dir)
    return power.margin_forecast(reports.game_results(current.games, current.team_logs), current.links, current.team_odds)


def player_line_value(spark: SparkSession, data_dir: str | CurrentTables, penalty: float = 100.0) -> DataFrame:
    """Points that each player's presence adds to their team's result against the spread, per league and season."""
    current = _current(spark, data_dir, "player_logs")
    return player_value.player_line_value(
        reports.game_results(current.games, current.team_logs), power.posted_margins(current.links, current.team_odds),
        _leagues(spark, current), current.seasons, current.player_logs, penalty,
    )


def pregame_view(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """What was known about each side of every game before tip-off, beside its result."""
    current = _tables(spark, data_dir, "book_events", "games", "team_logs", "book_polls", "logs")
    return pregame.pregame_view(
        current.games, current.seasons, reports.game_results(current.games, current.team_logs), current.links,
        current.book_polls, current.logs, _valid_poll_odds(current.book_polls),
        valid_rows(stats_ops.poll_team_logs(current.logs), TEAM_LOGS), valid_rows(stats_ops.poll_player_logs(current.logs), PLAYER_LOGS),
    )


def player_stints(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Each player's successive spells with a team, and the team games missed within them."""
    current = _tables(spark, data_dir, "games", "team_logs", "player_logs")
    return stints.player_stints(current.games, current.team_logs, current.player_logs)


# Gaps and how to close them ----------------------------------------------------------------

def _leagues(spark: SparkSession, current: CurrentTables) -> DataFrame:
    return gaps.game_leagues(current.games, read_scoreboard_polls(spark, current.data_dir))


def refetch_plan(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Date ranges to request again because scheduled games lack team or player logs."""
    current = _tables(spark, data_dir, "games", "team_logs", "player_logs")
    polls = read_log_polls(spark, current.data_dir)
    return gaps.refetch_plan(current.games, _leagues(spark, current), current.team_logs, current.player_logs, polls)


def alias_suggestions(spark: SparkSession, data_dir: str | CurrentTables) -> DataFrame:
    """Likely stats codes of sportsbook codes that match no team, from games with the same date and opponent."""
    current = _tables(spark, data_dir, "book_polls", "scoreboards", "games")
    rows = book.event_rows(current.book_polls, odds.alias_lookup(spark, current.data_dir))
    unmapped = linking.unmapped_codes(rows, stats_ops.game_rows(current.scoreboards))
    return gaps.alias_suggestions(unmapped, rows, current.games, _leagues(spark, current))
