"""Publish current tables into a PostgreSQL database that downstream users query.

Each table is first written by the executors, in parallel partitions, into a
staging table of its own through Spark's JDBC writer. One database transaction
then creates any missing target table, merges every staging table into its
target by primary key and commits; a failure before the commit rolls the
targets back to what they held. The staging tables, made by this run, are
dropped afterwards whatever the outcome. No rows pass through the driver: it
only sends the merge statements.

Merge policies follow the stored tables' rules: every column is overwritten,
except that odds measures keep their stored value when the new one is null and
a player log's team is set once and never updated. Rows already in a target
whose key the published table lacks are kept. Publishing the same tables
twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from courtline.schemas import TABLES, TableSpec

# Columns whose stored value survives a null update, and columns set only on insert.
KEEP_IF_NULL = {"team_odds": ("oddsMoneyline", "oddsSpread", "spreadLine", "totalPointsLine")}
INSERT_ONLY = {"player_logs": ("teamId",)}

SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def create_table_sql(spec: TableSpec) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with declared types, required columns and the primary key."""
    cols = []
    for c in spec.columns:
        t = spec.types[c]
        sql_type = f"VARCHAR({spec.max_length[c]})" if t == "string" and c in spec.max_length else (
            "TEXT" if t == "string" else SQL_TYPES[t]
        )
        not_null = " NOT NULL" if c in spec.key or c in spec.required else ""
        cols.append(f"{_q(c)} {sql_type}{not_null}")
    key = ", ".join(_q(k) for k in spec.key)
    return f"CREATE TABLE IF NOT EXISTS {_q(spec.name)} ({', '.join(cols)}, PRIMARY KEY ({key}))"


def merge_sql(spec: TableSpec, staging: str) -> str:
    """Insert staged rows, updating existing keys by the table's policy."""
    cols = ", ".join(_q(c) for c in spec.columns)
    keep = KEEP_IF_NULL.get(spec.name, ())
    once = INSERT_ONLY.get(spec.name, ())
    sets = []
    for c in spec.columns:
        if c in spec.key or c in once:
            continue
        if c in keep:
            sets.append(f"{_q(c)} = COALESCE(EXCLUDED.{_q(c)}, {_q(spec.name)}.{_q(c)})")
        else:
            sets.append(f"{_q(c)} = EXCLUDED.{_q(c)}")
    key = ", ".join(_q(k) for k in spec.key)
    action = f"DO UPDATE SET {', '.join(sets)}" if sets else "DO NOTHING"
    return (
        f"INSERT INTO {_q(spec.name)} ({cols}) SELECT {cols} FROM {_q(staging)} "
        f"ON CONFLICT ({key}) {action}"
    )


def row_count_sql(names: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT CAST('{n}' AS TEXT) AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {_q(n)}" for n in names
    )


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    write_partitions: int = 64,
) -> DataFrame:
    """Merge each named table (``book_events``, ``team_odds``, ...) into the database by primary key.

    Returns one row per table: ``table_name`` and ``rows``, its row count after the merge.
    """
    run = uuid.uuid4().hex[:12]
    specs = {name: TABLES[name] for name in tables}
    staged: list[str] = []
    conn = _connection(spark, url, properties)
    try:
        for name, df in tables.items():
            staging = f"{name}__staging_{run}"
            (
                df.select(*specs[name].columns)
                .coalesce(write_partitions)
                .write.mode("errorifexists")
                .option("batchsize", 10000)
                .jdbc(url, _q(staging), properties=dict(properties))
            )
            staged.append(staging)
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for name in tables:
                stmt.execute(create_table_sql(specs[name]))
                stmt.execute(merge_sql(specs[name], f"{name}__staging_{run}"))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        try:
            conn.setAutoCommit(True)
            stmt = conn.createStatement()
            for staging in staged:
                stmt.execute(f"DROP TABLE IF EXISTS {_q(staging)}")
            stmt.close()
        finally:
            conn.close()
    return spark.read.jdbc(url, f"({row_count_sql(list(tables))}) AS published", properties=dict(properties))
