"""What the moneyline prices say: the book's margin per event and how well its prices predict winners.

An American price ``o`` implies a win probability of ``-o / (-o + 100)`` for a
favourite (``o < 0``) and ``100 / (o + 100)`` for an underdog (``o > 0``). The
two sides of an event add up to more than one; the excess is the book's
margin (overround). Dividing each side by the sum removes it and gives the
fair (no-margin) probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of the fair-probability bands of the calibration table.
CALIBRATION_BAND = 0.1


def implied_probability(price: Column) -> Column:
    """Win probability implied by an American price; null for null or zero."""
    return (
        F.when(price < 0, -price / (-price + F.lit(100.0)))
        .when(price > 0, F.lit(100.0) / (price + F.lit(100.0)))
    )


def market_hold(team_odds: DataFrame) -> DataFrame:
    """Per event with a moneyline on both sides: prices, implied and fair probabilities, and the margin."""
    side = F.col("teamType")
    price = F.col("oddsMoneyline")
    per_event = (
        team_odds.where(price.isNotNull() & side.isin("Home", "Away"))
        .groupBy("eventId")
        .agg(
            F.max(F.when(side == "Away", price)).alias("awayMoneyline"),
            F.max(F.when(side == "Home", price)).alias("homeMoneyline"),
        )
    )
    away = implied_probability(F.col("awayMoneyline"))
    home = implied_probability(F.col("homeMoneyline"))
    both = per_event.select(
        "eventId", "awayMoneyline", "homeMoneyline", away.alias("awayImplied"), home.alias("homeImplied")
    ).where(F.col("awayImplied").isNotNull() & F.col("homeImplied").isNotNull())
    total = F.col("awayImplied") + F.col("homeImplied")
    return both.select(
        "eventId", "awayMoneyline", "homeMoneyline", "awayImplied", "homeImplied",
        (total - F.lit(1.0)).alias("overround"),
        (F.col("awayImplied") / total).alias("awayFair"),
        (F.col("homeImplied") / total).alias("homeFair"),
    )


def moneyline_calibration(graded: DataFrame, hold: DataFrame, band: float = CALIBRATION_BAND) -> DataFrame:
    """Graded sides grouped by fair win probability band: sides, expected wins and actual wins.

    A well-priced market has ``wins`` close to ``expectedWins`` in every band.
    Only sides of events with a moneyline on both sides and a final score count.
    """
    fair = hold.select(
        "eventId",
        F.explode(F.array(
            F.struct(F.lit("Away").alias("teamType"), F.col("awayFair").alias("fair")),
            F.struct(F.lit("Home").alias("teamType"), F.col("homeFair").alias("fair")),
        )).alias("s"),
    ).select("eventId", "s.teamType", "s.fair")
    bands = int(round(1 / band))
    rows = graded.where(F.col("moneylineWin").isNotNull()).select("eventId", "teamType", "moneylineWin").join(
        fair, ["eventId", "teamType"]
    )
    lower = F.least(F.floor(F.col("fair") * bands), F.lit(bands - 1)) / F.lit(float(bands))
    return (
        rows.groupBy(lower.alias("bandStart"))
        .agg(
            F.count("*").alias("sides"),
            F.sum("fair").alias("expectedWins"),
            F.count_if("moneylineWin").alias("wins"),
        )
        .withColumn("bandEnd", F.col("bandStart") + F.lit(1.0 / bands))
        .withColumn("winPct", F.col("wins") / F.col("sides"))
        .select("bandStart", "bandEnd", "sides", "expectedWins", "wins", "winPct")
    )


def closing_line_value(graded: DataFrame, open_close: DataFrame) -> DataFrame:
    """Per team: how its spread moved from opening to closing, and its cover rate against each line.

    ``lineMove`` is the opening line minus the closing line from the team's
    side: positive when the market moved toward the team (it became a bigger
    favourite or a smaller underdog), so a bet at the opening line beat the
    close. Grades use the final score against each line; pushes are counted
    in neither share.
    """
    lines = open_close.select("eventId", "teamType", "openSpreadLine", "closeSpreadLine")
    rows = graded.select("eventId", "teamType", "teamId", "pts", "oppPts").join(lines, ["eventId", "teamType"]).where(
        F.col("openSpreadLine").isNotNull() & F.col("closeSpreadLine").isNotNull()
        & F.col("pts").isNotNull() & F.col("oppPts").isNotNull()
    )
    margin = F.col("pts") - F.col("oppPts")
    move = F.col("openSpreadLine") - F.col("closeSpreadLine")
    at_open = margin + F.col("openSpreadLine")
    at_close = margin + F.col("closeSpreadLine")
    out = rows.groupBy("teamId").agg(
        F.count("*").alias("sides"),
        F.count_if(move > 0).alias("movedToward"),
        F.count_if(move < 0).alias("movedAway"),
        F.avg(move).alias("avgLineMove"),
        F.count_if(at_open > 0).alias("openCovers"),
        F.count_if(at_open < 0).alias("openMisses"),
        F.count_if(at_close > 0).alias("closeCovers"),
        F.count_if(at_close < 0).alias("closeMisses"),
    )
    def share(hits: str, misses: str):
        return F.try_divide(F.col(hits).cast("double"), (F.col(hits) + F.col(misses)).cast("double"))

    return out.select(
        "teamId", "sides", "movedToward", "movedAway", "avgLineMove",
        "openCovers", "openMisses", share("openCovers", "openMisses").alias("openBeatPct"),
        "closeCovers", "closeMisses", share("closeCovers", "closeMisses").alias("closeBeatPct"),
    )


def flat_stake_returns(graded: DataFrame, odds: DataFrame, events: DataFrame, seasons: DataFrame) -> DataFrame:
    """What one unit on every side returned at its posted price, per league, season, market, side and role.

    A graded side gives a spread bet and a moneyline bet where it has the price.
    A win earns price / 100 at a positive American price and 100 / |price| at a negative one, a push nothing, and a loss costs the unit.
    """
    rows = (
        graded.join(odds.select("eventId", "teamType", "oddsSpread"), ["eventId", "teamType"])
        .join(events.select("eventId", "leagueSlug"), "eventId")
        .join(seasons.select("gameId", "season"), "gameId")
    )

    def bet(market: str, price: str, line: str, won: Column, pushed: Column) -> Column:
        role = F.when(F.col(line) < 0, "favourite").when(F.col(line) > 0, "underdog").when(F.col(line) == 0, "even")
        return F.struct(
            F.lit(market).alias("market"), F.col(price).alias("price"), role.alias("role"), won.alias("won"), pushed.alias("pushed")
        )

    grade, win = F.col("spreadGrade"), F.col("moneylineWin")
    bets = rows.select("leagueSlug", "season", "teamType", F.inline(F.array(
        bet("spread", "oddsSpread", "spreadLine", grade == "cover", grade == "push"),
        bet("moneyline", "oddsMoneyline", "oddsMoneyline", win, F.lit(False)),
    ))).where(F.col("won").isNotNull() & (F.col("price") != 0))
    price = F.col("price")
    earned = F.when(F.col("won"), F.when(price > 0, price / 100).otherwise(-100 / price)).when(F.col("pushed"), 0.0).otherwise(-1.0)
    return bets.groupBy("leagueSlug", "season", "market", "teamType", "role").agg(
        F.count("*").alias("bets"),
        F.count_if("won").alias("wins"),
        F.count_if("pushed").alias("pushes"),
        F.round(F.sum(earned), 6).alias("profit"),
        F.round(F.sum(earned) / F.count("*"), 6).alias("roi"),
    )
