"""Declared table rules as a validation step: required columns and text length limits.

Each candidate row gets an array of reason codes ('null:C', 'length:C'),
sorted and without repeats. Rows with an empty array are merged; the others are
quarantined with their reasons. Lengths count characters, not bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.schemas import TableSpec


def rule_reasons(spec: TableSpec, columns: list[str] | None = None) -> Column:
    """Array of the rules a row breaks, for the columns of ``spec`` present in ``columns``."""
    present = set(columns) if columns is not None else set(spec.columns)
    codes = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in spec.required if c in present]
    codes += [
        F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}"))
        for c, n in spec.max_length.items()
        if c in present
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def with_reasons(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.withColumn("reasons", rule_reasons(spec, rows.columns))


def valid_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that break no rule of ``spec``.

    One condition per column, not one over all of them: the optimizer derives
    further conditions for joins from every condition and every renaming of
    its columns, which never ends for one that names two dozen columns.
    """
    present = set(rows.columns)
    required = [F.col(c).isNotNull() for c in spec.required if c in present]
    short = [F.col(c).isNull() | (F.length(c) <= n) for c, n in spec.max_length.items() if c in present]
    return rows.where(reduce(and_, required + short))


def rejected_rows(rows: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """Rows that break at least one rule, with ``keep`` columns and their reasons."""
    return (
        with_reasons(rows, spec)
        .where(F.size("reasons") > 0)
        .select(*keep, "reasons")
    )


def record_key(columns: Sequence[str]) -> Column:
    """A row's key as one text: its columns joined by '|', nulls as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
