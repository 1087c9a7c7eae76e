"""Compare a Spark DataFrame with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

LANDED_TABLES = ["book_polls", "scoreboard_polls", "log_polls", "slug_aliases"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``data_dir`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and type(v).__module__ == "numpy":
        v = v.item()
        if isinstance(v, bool):
            return v
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def _coarse_value(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse_value(x) for x in v)
    return v


def _coarse(rs: list[tuple]) -> list[tuple]:
    """Rows ordered by their values with floats cut to three decimals, so sums in another order line up."""
    return sorted(rs, key=lambda r: repr(_coarse_value(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def difference(got: pd.DataFrame, want: pd.DataFrame) -> str | None:
    """None when both hold the same columns and rows, else a short description."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = rows(got), rows(want)
    if g == w or (len(g) == len(w) and all(_close(a, b) for a, b in zip(_coarse(g), _coarse(w)))):
        return None
    gs, ws = set(g), set(w)
    return f"{len(g)} vs {len(w)} rows; extra {sorted(gs - ws, key=repr)[:3]}; missing {sorted(ws - gs, key=repr)[:3]}"
