"""Sportsbook event-group responses to event rows and per-side odds rows.

The decoding of one response is a narrow transformation: every response is a
row, and its events, offer groups, markets and outcomes are unnested with
higher-order functions and generators inside the task that read it. Rows of one
poll only meet other rows of the same poll, so the only shuffles are the
per-poll pivot (fully combined map-side, since a poll's outcomes are all in one
task) and the keyed merges downstream.

Re-landed copies of a poll are identical. They are collapsed at the grain of
each output (small projected rows), never by shuffling payload text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import (
    parse_american_odds,
    plain_number,
    shift_to_eastern,
    split_matchup,
    text_to_int,
)
from courtline.operators.aliases import normalize_team_codes
from courtline.schemas import BOOK_PAYLOAD
from courtline.sources.landed import with_parsed_payload

GAME_LINES_CATEGORY = "Game Lines"
GAME_LINES_SUBCATEGORY = 4511
NOT_STARTED = "NOT_STARTED"

# Market label and the outcome field that must be present in at least one outcome
# for the market to count at all.
MARKETS = (("Spread", "line"), ("Moneyline", "oddsAmerican"), ("Total", "line"))

# Outcome order inside a poll: offer position, then outcome position, packed in one bigint.
_POS_SHIFT = 1 << 32


def select_game_lines(event_group: Column) -> Column:
    """Offer groups of the first 'Game Lines' category's first subcategory 4511."""
    category = F.get(
        F.filter(event_group["offerCategories"], lambda c: c["name"] == GAME_LINES_CATEGORY), 0
    )
    sub = F.get(
        F.filter(
            category["offerSubcategoryDescriptors"],
            lambda s: plain_number(s["subcategoryId"]) == GAME_LINES_SUBCATEGORY,
        ),
        0,
    )
    return sub["offerSubcategory"]["offers"]


def _first_not_started(events: Column) -> Column:
    return F.get(F.filter(events, lambda e: e["eventStatus"]["state"] == NOT_STARTED), 0)


def classify_book_polls(polls: DataFrame) -> DataFrame:
    """Decode each landed response and give it at most one rejection reason.

    One row per landed row (copies included) with the decoded ``events`` and
    selected ``offers`` arrays; ``reason`` is null for a usable poll.
    """
    parsed = with_parsed_payload(
        polls, BOOK_PAYLOAD, ["pollId", "polledAt", "landedAt", "leagueSlug", "httpStatus", "payload"]
    )
    doc, parsable = F.col("doc"), F.col("parsable")
    group = doc["eventGroup"]
    offers = select_game_lines(group)
    first = _first_not_started(group["events"])
    guard_fails = first.isNotNull() & ~F.coalesce(F.instr(first["nameIdentifier"], "@") > 0, F.lit(False))
    reason = (
        F.when(F.col("httpStatus") != 200, F.lit("http_status"))
        .when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~parsable, F.lit("unparsable"))
        .when(group.isNull(), F.lit("no_event_group"))
        .when(F.coalesce(F.array_size(offers), F.lit(0)) == 0, F.lit("no_offers"))
        .when(guard_fails, F.lit("matchup_guard"))
    )
    return parsed.select(
        "pollId",
        "polledAt",
        "landedAt",
        "leagueSlug",
        reason.alias("reason"),
        group["events"].alias("events"),
        offers.alias("offers"),
    )


def book_documents(classified: DataFrame) -> DataFrame:
    """One row per distinct poll: usable flag, reason, number of events and game-line offer groups."""
    return classified.select(
        "pollId",
        "polledAt",
        "leagueSlug",
        F.col("reason").isNull().alias("usable"),
        "reason",
        F.array_size("events").alias("events"),
        F.coalesce(F.array_size("offers"), F.lit(0)).alias("offers"),
    ).dropDuplicates(["pollId"])


def usable(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def event_rows(classified: DataFrame, lookup: DataFrame, tz: str | None = None) -> DataFrame:
    """Not-started events of usable polls, shaped as stored rows, codes replaced by their aliases.

    Copies of a poll are not collapsed here; see ``book_event_rows``.
    """
    rows = (
        usable(classified)
        .select("pollId", "leagueSlug", F.posexplode("events").alias("eventPos", "e"))
        .where(F.col("e")["eventStatus"]["state"] == NOT_STARTED)
        .select(
            "pollId",
            F.col("eventPos").cast("int").alias("eventPos"),
            text_to_int(F.col("e")["eventId"]).alias("eventId"),
            shift_to_eastern(F.col("e")["startDate"], tz).alias("startDate"),
            F.col("e")["teamShortName1"].alias("awayTeamSlug"),
            F.col("e")["teamShortName2"].alias("homeTeamSlug"),
            split_matchup(F.col("e")["nameIdentifier"], 0).alias("awayTeamName"),
            split_matchup(F.col("e")["nameIdentifier"], 1).alias("homeTeamName"),
            "leagueSlug",
        )
    )
    return normalize_team_codes(rows, lookup).select(
        "pollId", "eventPos", "eventId", "startDate", "awayTeamSlug", "homeTeamSlug",
        "awayTeamName", "homeTeamName", "leagueSlug",
    )


def book_event_rows(classified: DataFrame, lookup: DataFrame, tz: str | None = None) -> DataFrame:
    """``event_rows`` with re-landed copies collapsed: one row per (pollId, eventPos)."""
    return event_rows(classified, lookup, tz).dropDuplicates(["pollId", "eventPos"])


def _groups(classified: DataFrame, *extra: str) -> DataFrame:
    return usable(classified).select(
        "pollId", *extra, F.posexplode("offers").alias("offerPos", "g")
    ).select(
        "pollId",
        *extra,
        F.col("offerPos").cast("int").alias("offerPos"),
        text_to_int(F.get(F.col("g"), 0)["eventId"]).alias("eventId"),
        "g",
    )


def offer_groups(classified: DataFrame) -> DataFrame:
    """One row per selected offer group: its event (from the first market), market count and labels."""
    return (
        _groups(classified)
        .select(
            "pollId",
            "offerPos",
            "eventId",
            F.array_size("g").alias("markets"),
            F.transform("g", lambda m: m["label"]).alias("labels"),
        )
        .dropDuplicates(["pollId", "offerPos"])
    )


def first_market(group: Column, label: str, needed: str) -> Column:
    """Outcomes of the group's first market with this label, or null when none of them has ``needed``."""
    market = F.get(F.filter(group, lambda m: m["label"] == label), 0)
    outcomes = market["outcomes"]
    return F.when(F.exists(outcomes, lambda o: o[needed].isNotNull()), outcomes)


def _market_rows(groups: DataFrame, labels: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """Unnest the first market of each wanted label into outcome rows tagged with ``oddType``."""
    wanted = [(label, needed) for label, needed in MARKETS if label in labels]
    markets = F.array(
        *[
            F.struct(F.lit(label).alias("oddType"), first_market(F.col("g"), label, needed).alias("outcomes"))
            for label, needed in wanted
        ]
    )
    picked = groups.select(
        *keep, F.explode(F.filter(markets, lambda m: m["outcomes"].isNotNull())).alias("m")
    )
    exploded = picked.select(
        *keep,
        F.col("m")["oddType"].alias("oddType"),
        F.posexplode(F.col("m")["outcomes"]).alias("outcomePos", "o"),
    )
    return exploded.select(
        *keep,
        "oddType",
        F.col("outcomePos").cast("int").alias("outcomePos"),
        F.col("o")["label"].alias("label"),
        F.col("o")["oddsAmerican"].alias("oddsAmerican"),
        parse_american_odds(F.col("o")["oddsAmerican"]).alias("price"),
        F.when(F.col("oddType") != "Moneyline", plain_number(F.col("o")["line"])).alias("line"),
    )


def market_outcomes(classified: DataFrame, labels: tuple[str, ...] = ("Spread", "Moneyline", "Total")) -> DataFrame:
    """Outcomes of the first spread, moneyline and total market of every offer group, one pass."""
    rows = _market_rows(_groups(classified), labels, ("pollId", "offerPos", "eventId"))
    return rows.dropDuplicates(["pollId", "offerPos", "oddType", "outcomePos"])


def market_outcome_rows(classified: DataFrame, label: str) -> DataFrame:
    """Outcomes of one market type (spread, moneyline or total), without the ``oddType`` tag."""
    return market_outcomes(classified, (label,)).drop("oddType")


def _side_measures(pos: Column, side: str) -> list[Column]:
    is_side = F.col("teamType") == side
    spread = (F.col("oddType") == "Spread") & is_side
    money = (F.col("oddType") == "Moneyline") & is_side
    return [
        F.min_by("price", F.when(money & F.col("price").isNotNull(), pos)).alias(f"{side}_ml"),
        F.min_by("price", F.when(spread & F.col("price").isNotNull(), pos)).alias(f"{side}_spread"),
        F.min_by("line", F.when(spread, pos)).alias(f"{side}_line"),
    ]


def poll_team_odds(classified: DataFrame, keep_polled_at: bool = False) -> DataFrame:
    """One wide odds row per (pollId, eventId, teamType) of each usable poll.

    The event's home name is looked up inside the response (no join): offer
    groups whose event is not a not-started event of the same poll with a home
    name are dropped. Outcomes are then pivoted per event with ordered
    ``min_by`` (offer position, then outcome position), which Spark combines
    map-side. A side gets a row only if it has a moneyline or spread price.
    """
    home_of = F.transform(
        F.filter("events", lambda e: e["eventStatus"]["state"] == NOT_STARTED),
        lambda e: F.struct(
            text_to_int(e["eventId"]).alias("eventId"),
            split_matchup(e["nameIdentifier"], 1).alias("home"),
        ),
    )
    homes = F.filter(home_of, lambda h: h["home"].isNotNull())
    # A one-row generator keeps the optimizer from working out the home names anew for every offer group.
    polls = usable(classified).select("pollId", "polledAt", "offers", F.inline(F.array(F.struct(homes.alias("homes")))))
    groups = F.transform(
        "offers",
        lambda g: F.struct(
            g.alias("g"),
            F.get(F.filter("homes", lambda h: h["eventId"] == text_to_int(F.get(g, 0)["eventId"])), 0)["home"].alias("home"),
        ),
    )
    per_group = (
        polls.select("pollId", "polledAt", F.posexplode(groups).alias("offerPos", "x"))
        .where(F.col("x")["home"].isNotNull())
        .select(
            "pollId",
            "polledAt",
            F.col("offerPos").cast("int").alias("offerPos"),
            text_to_int(F.get(F.col("x")["g"], 0)["eventId"]).alias("eventId"),
            F.col("x")["home"].alias("home"),
            F.col("x")["g"].alias("g"),
        )
    )
    outcomes = _market_rows(
        per_group, ("Spread", "Moneyline", "Total"), ("pollId", "polledAt", "offerPos", "eventId", "home")
    ).withColumn(
        "teamType",
        F.when(F.col("oddType") == "Total", F.lit(None)).when(F.col("label") == F.col("home"), "Home").otherwise("Away"),
    )
    pos = F.col("offerPos").cast("bigint") * _POS_SHIFT + F.col("outcomePos")
    over = (F.col("oddType") == "Total") & (F.col("label") == "Over")
    wide = outcomes.groupBy("pollId", "polledAt", "eventId").agg(
        *_side_measures(pos, "Home"),
        *_side_measures(pos, "Away"),
        F.min_by("line", F.when(over, pos)).alias("total"),
    )
    sides = F.array(
        *[
            F.struct(
                F.lit(side).alias("teamType"),
                F.col(f"{side}_ml").alias("oddsMoneyline"),
                F.col(f"{side}_spread").alias("oddsSpread"),
                F.col(f"{side}_line").alias("spreadLine"),
            )
            for side in ("Away", "Home")
        ]
    )
    out = (
        wide.select("pollId", "polledAt", "eventId", "total", F.explode(sides).alias("s"))
        .where(F.col("s")["oddsMoneyline"].isNotNull() | F.col("s")["oddsSpread"].isNotNull())
        .select(
            "pollId",
            "polledAt",
            "eventId",
            F.col("s")["teamType"].alias("teamType"),
            F.col("s")["oddsMoneyline"].alias("oddsMoneyline"),
            F.col("s")["oddsSpread"].alias("oddsSpread"),
            F.col("s")["spreadLine"].alias("spreadLine"),
            F.col("total").alias("totalPointsLine"),
        )
    )
    return out if keep_polled_at else out.drop("polledAt")
