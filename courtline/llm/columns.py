"""Column expressions on whole texts, shared by the operators that use SQL functions only."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space besides the plain space; words are what stands between any of these.
OTHER_SPACES = "\t\n\x0b\x0c\r"


def spaced(text: Column) -> Column:
    """``text`` with every ASCII white-space character turned into a plain space."""
    for sign in OTHER_SPACES:
        text = F.replace(text, F.lit(sign), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """The words of ``text``: longest runs without ASCII white space."""
    return F.array_remove(F.split(spaced(text), " "), "")


def count_of(text: Column, signs: str) -> Column:
    """How often the ASCII characters ``signs`` occur in ``text``.

    Texts without any of them, which is most, are searched once and not copied.
    """
    size = F.octet_length(text)
    each = [size - F.octet_length(F.replace(text, F.lit(s), F.lit(""))) for s in signs]
    return F.when(text.rlike(f"[{signs}]"), reduce(add, each)).otherwise(0)


def compute_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns whose value is computed once per row, however often later steps use it.

    A one-row generator holds them. The optimizer does not copy its expressions
    into the places that use them, as it does with those of a plain projection.
    """
    one = F.array(F.struct(*(v.alias(k) for k, v in values.items())))
    return rows.select(*(F.col(c) for c in rows.columns if c not in values), F.inline(one))
