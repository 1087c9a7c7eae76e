"""Statements the database publisher sends: keys, types and merge policies."""

from __future__ import annotations

from courtline.schemas import TABLES
from courtline.sources.database import create_table_sql, merge_sql, row_count_sql


def test_create_table_has_key_types_and_limits():
    sql = create_table_sql(TABLES["team_odds"])
    assert sql.startswith('CREATE TABLE IF NOT EXISTS "team_odds" (')
    assert '"eventId" INTEGER NOT NULL' in sql
    assert '"teamType" VARCHAR(4) NOT NULL' in sql
    assert '"oddsMoneyline" DOUBLE PRECISION,' in sql
    assert sql.endswith('PRIMARY KEY ("eventId", "teamType"))')


def test_odds_measures_keep_stored_value_on_null():
    sql = merge_sql(TABLES["team_odds"], "team_odds__staging_x")
    assert 'ON CONFLICT ("eventId", "teamType") DO UPDATE SET' in sql
    assert '"spreadLine" = COALESCE(EXCLUDED."spreadLine", "team_odds"."spreadLine")' in sql
    assert '"pollId" = EXCLUDED."pollId"' in sql
    assert 'FROM "team_odds__staging_x"' in sql


def test_player_team_is_never_updated():
    sql = merge_sql(TABLES["player_logs"], "s")
    update = sql.split("DO UPDATE SET", 1)[1]
    assert '"teamId"' not in update
    assert '"pts" = EXCLUDED."pts"' in update
    assert '"teamId"' in sql.split("ON CONFLICT", 1)[0]


def test_key_only_table_updates_its_target():
    sql = merge_sql(TABLES["team_aliases"], "s")
    assert 'ON CONFLICT ("league_slug", "dk_slug") DO UPDATE SET "team_slug" = EXCLUDED."team_slug"' in sql


def test_row_counts_cover_every_table():
    sql = row_count_sql(["games", "team_logs"])
    assert sql.count("UNION ALL") == 1
    assert "FROM \"games\"" in sql and "FROM \"team_logs\"" in sql
