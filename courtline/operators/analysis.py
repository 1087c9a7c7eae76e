"""How often teams beat the line, overall, by season and with or without each player.

Grades compare the final box score with the stored line of each linked event
side. Rates are conditional counts; a push is counted but left out of the
ratio, and an empty denominator gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _grade(diff: Column, above: str, at: str, below: str) -> Column:
    return F.when(diff > 0, above).when(diff == 0, at).when(diff < 0, below)


def graded_lines(links: DataFrame, odds: DataFrame, games: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Spread, total and moneyline grade of every linked event side with a final score on both sides."""
    sides = F.array(
        F.struct(F.lit("Home").alias("teamType"), F.col("homeTeamId").alias("teamId"), F.col("awayTeamId").alias("oppId")),
        F.struct(F.lit("Away").alias("teamType"), F.col("awayTeamId").alias("teamId"), F.col("homeTeamId").alias("oppId")),
    )
    linked = links.join(
        games.select(F.col("gameId").alias("nba_game_id"), "homeTeamId", "awayTeamId"), "nba_game_id"
    ).select(
        F.col("dk_event_id").alias("eventId"),
        F.col("nba_game_id").alias("gameId"),
        F.col("game_date").alias("gameDate"),
        F.explode(sides).alias("s"),
    ).select("eventId", "gameId", "gameDate", "s.teamType", "s.teamId", "s.oppId")
    own = team_logs.select("gameId", "teamId", "pts", "wl")
    opp = team_logs.select("gameId", F.col("teamId").alias("oppId"), F.col("pts").alias("oppPts"))
    graded = (
        linked.join(odds.select("eventId", "teamType", "spreadLine", "totalPointsLine", "oddsMoneyline"),
                    ["eventId", "teamType"])
        .join(own, ["gameId", "teamId"])
        .join(opp, ["gameId", "oppId"])
    )
    margin = F.col("pts") - F.col("oppPts") + F.col("spreadLine")
    total = F.col("pts") + F.col("oppPts") - F.col("totalPointsLine")
    return graded.select(
        "eventId", "gameId", "teamType", "teamId", "gameDate", "pts", "oppPts",
        "spreadLine", "totalPointsLine", "oddsMoneyline",
        _grade(margin, "cover", "push", "miss").alias("spreadGrade"),
        _grade(total, "over", "push", "under").alias("totalGrade"),
        F.when(F.col("oddsMoneyline").isNotNull(), F.col("wl") == "W").alias("moneylineWin"),
    )


def _share(hits: Column, misses: Column) -> Column:
    return F.try_divide(hits.cast("double"), (hits + misses).cast("double"))


def cover_rates(graded: DataFrame, by: Sequence[str] = ("teamId",)) -> DataFrame:
    """Covers, pushes, misses and cover share per group; null grades are not counted."""
    g = F.col("spreadGrade")
    return graded.groupBy(*by).agg(
        F.count_if(g == "cover").alias("covers"),
        F.count_if(g == "push").alias("pushes"),
        F.count_if(g == "miss").alias("misses"),
    ).withColumn("beatPct", _share(F.col("covers"), F.col("misses")))


def total_rates(graded: DataFrame, by: Sequence[str] = ("teamId",)) -> DataFrame:
    """Overs, pushes, unders and over share per group."""
    g = F.col("totalGrade")
    return graded.groupBy(*by).agg(
        F.count_if(g == "over").alias("overs"),
        F.count_if(g == "push").alias("pushes"),
        F.count_if(g == "under").alias("unders"),
    ).withColumn("overPct", _share(F.col("overs"), F.col("unders")))


def moneyline_rates(graded: DataFrame, by: Sequence[str] = ("teamId",)) -> DataFrame:
    """Outright wins when a moneyline was posted, overall and split by favourite and underdog."""
    win = F.col("moneylineWin")
    fav = F.col("oddsMoneyline") < 0
    dog = F.col("oddsMoneyline") > 0
    return (
        graded.groupBy(*by)
        .agg(
            F.count_if(win).alias("wins"),
            F.count_if(~win).alias("losses"),
            F.count_if(fav & win).alias("favWins"),
            F.count_if(fav & win.isNotNull()).alias("favGames"),
            F.count_if(dog & win).alias("dogWins"),
            F.count_if(dog & win.isNotNull()).alias("dogGames"),
        )
        .where(F.col("wins") + F.col("losses") > 0)
        .select(*by, "wins", "losses", _share(F.col("wins"), F.col("losses")).alias("winPct"),
                "favWins", "favGames", "dogWins", "dogGames")
    )


def season_cover_rates(graded: DataFrame, seasons: DataFrame) -> DataFrame:
    """Cover rates per (teamId, season); games without a season are left out."""
    with_season = graded.join(seasons.select("gameId", "season"), "gameId")
    return cover_rates(with_season, ("teamId", "season"))


def _player_seasons(player_logs: DataFrame, seasons: DataFrame) -> DataFrame:
    return player_logs.select("gameId", "playerId", "teamId", "min").join(seasons.select("gameId", "season"), "gameId")


def rosters(player_logs: DataFrame, seasons: DataFrame) -> DataFrame:
    """Distinct (teamId, season, playerId): players with a log for the team in that season."""
    return _player_seasons(player_logs, seasons).select("teamId", "season", "playerId").distinct()


def appearances(player_logs: DataFrame, seasons: DataFrame) -> DataFrame:
    """(teamId, gameId, playerId) of logs with minutes played, in games with a season."""
    return _player_seasons(player_logs, seasons).where(F.col("min") > 0).select("teamId", "gameId", "playerId")


def player_availability(player_logs: DataFrame, team_logs: DataFrame, seasons: DataFrame) -> DataFrame:
    """Every roster player against every game of the team that season, and whether the player played.

    The result is the (player, game) grid itself; it is produced by one
    equi-join of rosters and team games on (teamId, season).
    """
    team_games = team_logs.select("gameId", "teamId").join(seasons.select("gameId", "season"), "gameId")
    played = appearances(player_logs, seasons).withColumn("played", F.lit(True))
    return (
        rosters(player_logs, seasons)
        .join(team_games, ["teamId", "season"])
        .join(played, ["teamId", "gameId", "playerId"], "left")
        .select("teamId", "season", "playerId", "gameId", F.coalesce("played", F.lit(False)).alias("played"))
    )


def cover_rate_by_availability(
    graded: DataFrame, player_logs: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Each team's cover rate with and without each rostered player, and the difference.

    Equivalent to matching every graded row with every roster player of the
    team and season, but computed without that grid: graded rows are counted
    once per (team, season) and joined to rosters, counts with the player come
    from joining graded rows to the player's appearances, and counts without
    are the difference.
    """
    grade = F.col("spreadGrade")
    rows = graded.where(grade.isNotNull()).select("teamId", "gameId", "spreadGrade").join(
        seasons.select("gameId", "season"), "gameId"
    )
    per_season = rows.groupBy("teamId", "season").agg(
        F.count("*").alias("n"), F.count_if(grade == "cover").alias("c"), F.count_if(grade == "miss").alias("m")
    )
    totals = rosters(player_logs, seasons).join(per_season, ["teamId", "season"]).groupBy("teamId", "playerId").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("m").alias("m")
    )
    with_player = rows.join(appearances(player_logs, seasons), ["teamId", "gameId"]).groupBy("teamId", "playerId").agg(
        F.count("*").alias("gamesWith"),
        F.count_if(grade == "cover").alias("coversWith"),
        F.count_if(grade == "miss").alias("missesWith"),
    )
    zero = F.lit(0).cast("bigint")
    out = totals.join(with_player, ["teamId", "playerId"], "left").select(
        "teamId", "playerId",
        F.coalesce("gamesWith", zero).alias("gamesWith"),
        (F.col("n") - F.coalesce("gamesWith", zero)).alias("gamesWithout"),
        F.coalesce("coversWith", zero).alias("coversWith"),
        F.coalesce("missesWith", zero).alias("missesWith"),
        (F.col("c") - F.coalesce("coversWith", zero)).alias("coversWithout"),
        (F.col("m") - F.coalesce("missesWith", zero)).alias("missesWithout"),
    )
    out = out.withColumn("pctWith", _share(F.col("coversWith"), F.col("missesWith"))).withColumn(
        "pctWithout", _share(F.col("coversWithout"), F.col("missesWithout"))
    )
    return out.withColumn("diff", F.col("pctWith") - F.col("pctWithout"))


def league_season_summary(graded: DataFrame, events: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per league and season: games, home cover share, favourite cover share and over share."""
    rows = graded.join(events.select("eventId", "leagueSlug"), "eventId").join(
        seasons.select("gameId", "season"), "gameId"
    )
    home = F.col("teamType") == "Home"
    fav = F.col("spreadLine") < 0
    cover = F.col("spreadGrade") == "cover"
    miss = F.col("spreadGrade") == "miss"
    over = F.col("totalGrade") == "over"
    under = F.col("totalGrade") == "under"
    return rows.groupBy("leagueSlug", "season").agg(
        F.count_distinct("gameId").alias("games"),
        _share(F.count_if(home & cover), F.count_if(home & miss)).alias("homeCoverPct"),
        _share(F.count_if(fav & cover), F.count_if(fav & miss)).alias("favCoverPct"),
        _share(F.count_if(home & over), F.count_if(home & under)).alias("overPct"),
    )


def cover_rate_splits(graded: DataFrame) -> DataFrame:
    """Cover rates per team, side (home or away) and role: favourite (line below zero), underdog or pick'em."""
    line = F.col("spreadLine")
    role = F.when(line < 0, "favourite").when(line > 0, "underdog").when(line == 0, "pick")
    rows = graded.where(line.isNotNull()).withColumn("role", role)
    return cover_rates(rows, ("teamId", "teamType", "role"))


def ats_streaks(graded: DataFrame) -> DataFrame:
    """Each team's current against-the-spread streak: covers or misses in a row up to its latest graded game.

    Pushes neither extend nor break a streak. A game that is linked to several
    events counts once, with the result at the event with the greatest id. Games are ordered by date, then
    game id. No window is needed: the latest result and the latest game with
    the other result come from one aggregation per team, and the streak is
    the number of games after that one.
    """
    once = graded.where(F.col("spreadGrade").isin("cover", "miss")).groupBy("teamId", "gameId", "gameDate").agg(
        F.max_by("spreadGrade", "eventId").alias("spreadGrade")
    )
    rows = once.withColumn("at", F.struct("gameDate", "gameId"))
    last = rows.groupBy("teamId").agg(
        F.max_by("spreadGrade", "at").alias("streakType"), F.max("at").alias("lastAt")
    )
    with_last = rows.join(last, "teamId")
    breaks = with_last.groupBy("teamId").agg(
        F.max(F.when(F.col("spreadGrade") != F.col("streakType"), F.col("at"))).alias("breakAt")
    )
    counted = with_last.join(breaks, "teamId").groupBy("teamId", "streakType", "lastAt").agg(
        F.count_if(F.col("breakAt").isNull() | (F.col("at") > F.col("breakAt"))).alias("streakLength")
    )
    return counted.select("teamId", "streakType", "streakLength", F.col("lastAt")["gameDate"].alias("lastGameDate"))
