"""Team strength from box scores: points per 100 possessions, pace, and cover rates by rest.

A team's offensive rating is the points it scores per 100 of its possessions,
its defensive rating the points it allows per 100 of the opponent's
possessions; the net rating is their difference and pace the average
possessions per team per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import game_date
from courtline.operators.analysis import appearances, cover_rates, rosters
from courtline.operators.ordered import with_neighbor


def team_games(games: DataFrame) -> DataFrame:
    """(gameId, teamId, oppId, gameDate): each current game once for each of its two teams."""
    sides = F.array(
        F.struct(F.col("homeTeamId").alias("teamId"), F.col("awayTeamId").alias("oppId")),
        F.struct(F.col("awayTeamId").alias("teamId"), F.col("homeTeamId").alias("oppId")),
    )
    return games.select("gameId", game_date("gameEt").alias("gameDate"), F.explode(sides).alias("s")).select(
        "gameId", "s.teamId", "s.oppId", "gameDate"
    ).where(F.col("teamId").isNotNull())


def rated_team_games(games: DataFrame, team_logs: DataFrame, seasons: DataFrame) -> DataFrame:
    """(teamId, season, gameId, wl, pts, oppPts, poss, oppPoss, rated): each team's games with both logs.

    ``rated`` is true when both teams' points and possessions are known.
    """
    own = team_logs.select("gameId", "teamId", "wl", "pts", "poss")
    opp = team_logs.select("gameId", F.col("teamId").alias("oppId"), F.col("pts").alias("oppPts"),
                           F.col("poss").alias("oppPoss"))
    rated = F.col("pts").isNotNull() & F.col("oppPts").isNotNull() & F.col("poss").isNotNull() & F.col(
        "oppPoss"
    ).isNotNull()
    return (
        team_games(games)
        .join(seasons.select("gameId", "season"), "gameId")
        .join(own, ["gameId", "teamId"])
        .join(opp, ["gameId", "oppId"])
        .select("teamId", "season", "gameId", "wl", "pts", "oppPts", "poss", "oppPoss", rated.alias("rated"))
    )


def _per_100(points: str, possessions: str):
    return F.try_divide(F.col(points) * F.lit(100.0), F.col(possessions).cast("double"))


def team_efficiency(games: DataFrame, team_logs: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per team and season: record, and ratings over the games where both teams' points and possessions are known."""
    rated = F.col("rated")

    def rated_sum(c: str):
        return F.coalesce(F.sum(F.when(rated, F.col(c))), F.lit(0)).cast("bigint")

    out = rated_team_games(games, team_logs, seasons).groupBy("teamId", "season").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("wl") == "W").alias("wins"),
        F.count_if(F.col("wl") == "L").alias("losses"),
        F.count_if(rated).alias("ratedGames"),
        rated_sum("pts").alias("ptsFor"),
        rated_sum("oppPts").alias("ptsAgainst"),
        rated_sum("poss").alias("possessions"),
        rated_sum("oppPoss").alias("oppPossessions"),
    )
    pace = F.try_divide((F.col("possessions") + F.col("oppPossessions")).cast("double"),
                        (F.col("ratedGames") * 2).cast("double"))
    return out.select(
        "*", _per_100("ptsFor", "possessions").alias("offRating"), _per_100("ptsAgainst", "oppPossessions").alias("defRating")
    ).select("*", (F.col("offRating") - F.col("defRating")).alias("netRating"), pace.alias("pace"))


def player_on_off_ratings(
    games: DataFrame, team_logs: DataFrame, player_logs: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Each team's net rating per 100 possessions with and without each rostered player, and the difference.

    A player is on a team's roster for a season when they have a log for it;
    "with" games are rated games in which they played minutes, "without" the
    team's other rated games of those seasons. As for cover rates, nothing
    pairs players with games: team totals per season minus the sums over the
    player's appearances give the games without them.
    """
    rated = rated_team_games(games, team_logs, seasons).where(F.col("rated")).select(
        "teamId", "season", "gameId", "pts", "oppPts", "poss", "oppPoss"
    )
    measures = ("pts", "oppPts", "poss", "oppPoss")
    per_season = rated.groupBy("teamId", "season").agg(
        F.count("*").alias("n"), *[F.sum(m).alias(m) for m in measures]
    )
    totals = rosters(player_logs, seasons).join(per_season, ["teamId", "season"]).groupBy("teamId", "playerId").agg(
        F.sum("n").alias("n"), *[F.sum(m).alias(m) for m in measures]
    )
    with_player = rated.join(appearances(player_logs, seasons), ["teamId", "gameId"]).groupBy(
        "teamId", "playerId"
    ).agg(F.count("*").alias("w_n"), *[F.sum(m).alias(f"w_{m}") for m in measures])
    zero = F.lit(0).cast("bigint")
    joined = totals.join(with_player, ["teamId", "playerId"], "left").select(
        "teamId", "playerId",
        F.coalesce("w_n", zero).alias("gamesWith"),
        (F.col("n") - F.coalesce("w_n", zero)).alias("gamesWithout"),
        *[F.coalesce(f"w_{m}", zero).alias(f"w_{m}") for m in measures],
        *[(F.col(m) - F.coalesce(f"w_{m}", zero)).alias(f"o_{m}") for m in measures],
    )
    net_with = _per_100("w_pts", "w_poss") - _per_100("w_oppPts", "w_oppPoss")
    net_without = _per_100("o_pts", "o_poss") - _per_100("o_oppPts", "o_oppPoss")
    return joined.select(
        "teamId", "playerId", "gamesWith", "gamesWithout",
        net_with.alias("netWith"), net_without.alias("netWithout"),
    ).withColumn("onOffDiff", F.col("netWith") - F.col("netWithout"))


def rest_days(games: DataFrame) -> DataFrame:
    """(gameId, teamId, restDays): full days since the team's previous game day; null for its first."""
    tg = team_games(games).where(F.col("gameDate").isNotNull())
    days = tg.select("teamId", F.unix_date("gameDate").alias("day")).distinct()
    prev = with_neighbor(days, ["teamId"], "day", [], "prev")
    gap = F.col("day") - F.col("prev.day") - F.lit(1)
    per_day = prev.select("teamId", "day", gap.alias("restDays"))
    return tg.select("gameId", "teamId", F.unix_date("gameDate").alias("day")).join(
        per_day, ["teamId", "day"]
    ).select("gameId", "teamId", "restDays")


def rest_cover_rates(graded: DataFrame, games: DataFrame) -> DataFrame:
    """Cover rates per team and rest days (0 is the second day of a back-to-back)."""
    return cover_rates(graded.join(rest_days(games), ["gameId", "teamId"]), ("teamId", "restDays"))


def player_season_averages(player_logs: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per player, team and season: games, games played (minutes above zero) and per-game averages.

    Averages are over games played; shooting shares are made over attempted.
    """
    played = F.col("min") > 0

    def per_game(c: str):
        return F.avg(F.when(played, F.col(c)))

    def made_share(made: str, attempted: str):
        return F.try_divide(F.sum(F.when(played, F.col(made))).cast("double"),
                            F.sum(F.when(played, F.col(attempted))).cast("double"))

    rows = player_logs.join(seasons.select("gameId", "season"), "gameId")
    return rows.groupBy("playerId", "teamId", "season").agg(
        F.count("*").alias("games"),
        F.count_if(played).alias("gamesPlayed"),
        per_game("min").alias("minPerGame"),
        per_game("pts").alias("ptsPerGame"),
        per_game("reb").alias("rebPerGame"),
        per_game("ast").alias("astPerGame"),
        made_share("fgm", "fga").alias("fgPct"),
        made_share("fg3M", "fg3A").alias("fg3Pct"),
        made_share("ftm", "fta").alias("ftPct"),
    )
