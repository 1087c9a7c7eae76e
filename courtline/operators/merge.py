"""Keyed merges: fold rows of many polls into one current row per key.

``upsert`` unions the stored state (if any) with new rows and groups by key
once. Each column follows one policy:

* ``latest``: taken from the row with the greatest order (``pollId``, then a
  position inside the poll);
* ``latest_non_null``: taken from the greatest order at which it was non-null,
  so a null never overwrites a stored value;
* ``earliest``: taken from the smallest order, so it is set once and never
  updated.

The state keeps, next to each ``latest_non_null`` and ``earliest`` column, the
order at which its value was seen (``<column>__at``). That makes every policy
exact for polls that arrive in any order, late or twice, in one batch or many:
merging is associative, commutative and idempotent. All aggregates are
``max_by``/``min_by``, which Spark combines map-side before the one shuffle on
the key. Merging into stored state regroups only the keys the new rows touch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _at(c: str) -> str:
    return f"{c}__at"


def to_state(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    latest: Sequence[str] = (),
    latest_non_null: Sequence[str] = (),
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Shape new rows as state rows, recording the order at which each tracked value was seen."""
    seq = F.struct(*[F.col(o) for o in order])
    cols = [F.col(k) for k in key] + [F.col(c) for c in latest] + [F.col(o) for o in order]
    for c in latest_non_null:
        cols += [F.col(c), F.when(F.col(c).isNotNull(), seq).alias(_at(c))]
    for c in earliest:
        cols += [F.col(c), seq.alias(_at(c))]
    return rows.select(*cols)


def merge_state(
    state_rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    latest: Sequence[str] = (),
    latest_non_null: Sequence[str] = (),
    earliest: Sequence[str] = (),
) -> DataFrame:
    """One state row per key from any number of state rows (stored and new alike)."""
    seq = F.struct(*[F.col(o) for o in order])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in (*latest, *order)]), seq).alias("_latest")]
    for c in latest_non_null:
        aggs += [F.max_by(c, _at(c)).alias(c), F.max(_at(c)).alias(_at(c))]
    for c in earliest:
        aggs += [F.min_by(c, _at(c)).alias(c), F.min(_at(c)).alias(_at(c))]
    merged = state_rows.groupBy(*key).agg(*aggs)
    out = [F.col(k) for k in key] + [F.col("_latest")[c].alias(c) for c in (*latest, *order)]
    for c in (*latest_non_null, *earliest):
        out += [F.col(c), F.col(_at(c))]
    return merged.select(*out)


def upsert(
    current: DataFrame | None,
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("pollId",),
    latest: Sequence[str] = (),
    latest_non_null: Sequence[str] = (),
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Merge ``updates`` (plain rows) into ``current`` (state rows, or None for an empty table)."""
    policy = dict(latest=latest, latest_non_null=latest_non_null, earliest=earliest)
    new = to_state(updates, key, order, **policy)
    if current is None:
        return merge_state(new, key, order, **policy)
    # Only keys that the updates touch are regrouped; the rest of the stored
    # state passes through unchanged, so a small batch does not shuffle a
    # large table. The touched-key set is a plain join side: adaptive
    # execution broadcasts it only when its measured size allows.
    current = current.select(*new.columns)
    touched = new.select(*[F.col(k).alias(f"_t_{k}") for k in key]).distinct()
    match = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in key])
    hit = current.join(touched, match, "left_semi")
    kept = current.join(touched, match, "left_anti")
    return kept.unionByName(merge_state(hit.unionByName(new), key, order, **policy))
