"""A catalogue of the fields in landed responses, to notice when an undocumented feed changes."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

FIELDS = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def document_fields(payload: str | None) -> list[tuple[str, str]] | None:
    """Each distinct (path, type) of a JSON document in order; None for text that isn't one, or is nested beyond reading.

    A path joins object keys by '.', with '[]' for each array entered. Cells of
    a ``rowSet`` go by their name in the ``headers`` beside it.
    """
    try:
        document = json.loads(payload or "", parse_int=float, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    found, open_values = set(), [(None, document, None)]
    while open_values:
        path, value, headers = open_values.pop()
        if path is not None:
            found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            for key, inner in value.items():
                named = value.get("headers") if key == "rowSet" else None
                open_values.append((key if path is None else f"{path}.{key}", inner, named if isinstance(named, list) else None))
        elif isinstance(value, list):
            entered = f"{path or ''}[]"
            for row in value:
                if headers is None or not isinstance(row, list):
                    open_values.append((entered, row, None))
                    continue
                found.add((entered, "array"))
                for i, cell in enumerate(row):
                    name = headers[i] if i < len(headers) else None
                    open_values.append((f"{entered}.{name}" if isinstance(name, str) else f"{entered}[]", cell, None))
    # Half of a surrogate pair can be written in JSON, but not stored as text.
    return sorted({(path.encode("utf-8", "replace").decode(), kind) for path, kind in found})


@F.arrow_udf(ArrayType(StructType().add("path", "string").add("type", "string")))
def fields_of(payloads: pa.Array) -> pa.Array:
    return pa.array([document_fields(p.as_py()) for p in payloads], FIELDS)


def feed_fields(responses: DataFrame) -> DataFrame:
    """Every field and value type per source, the number of responses that have it, and when it was first and last seen.

    ``responses`` has ``source, pollId, polledAt, payload``; copies count once.
    Responses of a feed share few sets of fields, so they are counted per set before the sets are taken apart.
    """
    read = responses.select("source", "pollId", "polledAt", fields_of("payload").alias("fields")).where("fields IS NOT NULL")
    sets = read.dropDuplicates(["source", "pollId"]).groupBy("source", "fields").agg(
        F.count("*").alias("n"), F.min("polledAt").alias("first"), F.max("polledAt").alias("last")
    )
    return sets.select("source", F.inline("fields"), "n", "first", "last").groupBy("source", "path", "type").agg(
        F.sum("n").alias("responses"), F.min("first").alias("firstPolledAt"), F.max("last").alias("lastPolledAt")
    )
