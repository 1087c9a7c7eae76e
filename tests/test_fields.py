"""The catalogue of response fields. All responses are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from courtline.operators.fields import document_fields, feed_fields


@pytest.mark.parametrize("text", [None, "", " ", "<html>", '{"a": 1', '{"a": 1} x', '{"a": NaN}', "[" * 200_000])
def test_what_is_no_document(text):
    assert document_fields(text) is None


def test_paths_and_types():
    text = '{"a": [{"b c": "1"}, {"b c": 2.5}, 3, [null]], "é": {}, "e": [], "big": ' + "9" * 5000 + ', "\\ud800": true}'
    assert document_fields(text) == sorted([
        ("a", "array"), ("a[]", "object"), ("a[].b c", "string"), ("a[].b c", "number"), ("a[]", "number"), ("a[]", "array"),
        ("a[][]", "null"), ("é", "object"), ("e", "array"), ("big", "number"), ("?", "boolean"),
    ])
    assert document_fields("3") == [] and document_fields("[1]") == [("[]", "number")]


def test_cells_go_by_their_headers():
    text = '{"r": [{"headers": ["PTS", 5], "rowSet": [[1, "x", [2]], "odd"]}, {"rowSet": [[1]]}, {"headers": "PTS", "rowSet": {"a": 1}}]}'
    assert set(document_fields(text)) == {
        ("r", "array"), ("r[]", "object"), ("r[].headers", "array"), ("r[].headers", "string"), ("r[].headers[]", "string"),
        ("r[].headers[]", "number"), ("r[].rowSet", "array"), ("r[].rowSet", "object"), ("r[].rowSet[]", "array"),
        ("r[].rowSet[]", "string"), ("r[].rowSet[].PTS", "number"), ("r[].rowSet[][]", "string"), ("r[].rowSet[][]", "array"),
        ("r[].rowSet[][][]", "number"), ("r[].rowSet[][]", "number"), ("r[].rowSet.a", "number"),
    }


def test_responses_count_once(spark):
    day = [dt.datetime(2023, 1, d) for d in range(1, 6)]
    landed = [("book", 1, day[1], '{"a": 1}'), ("book", 1, day[1], '{"a": 1}'), ("book", 2, day[0], '{"a": 1, "b": [1, 2]}'),
              ("book", 3, day[3], '{"a": "1"}'), ("book", 4, day[4], "<html>"), ("team_base", 1, day[2], '{"a": 1}')]
    found = feed_fields(spark.createDataFrame(landed, "source string, pollId bigint, polledAt timestamp_ntz, payload string"))
    assert {tuple(r) for r in found.collect()} == {
        ("book", "a", "number", 2, day[0], day[1]), ("book", "a", "string", 1, day[3], day[3]), ("book", "b", "array", 1, day[0], day[0]),
        ("book", "b[]", "number", 1, day[0], day[0]), ("team_base", "a", "number", 1, day[2], day[2]),
    }
