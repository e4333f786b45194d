"""Strict JSON parsing, exact integers and partition filters, against Python."""

from __future__ import annotations

import json

from marketspark.functions.columns import opens_with, parse_json, to_long_trunc

# Texts made up for the test, several of them deliberately broken.
TEXTS = ['{"a": 1}', '\n {"a": 2}', '{"a": 3} tail', '{"a": 4},{"a": 5}', '{"a": 6', "{'a': 7}", "", "[1]", '{"a": 8}{"b": 1}']


def whole_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return str(value["a"]) if isinstance(value, dict) else None


def test_only_whole_json_values_parse(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select(
        "t", parse_json("t", "struct<a:string>")["a"].alias("a"), opens_with("t", "{").alias("object")).collect()
    assert {r.t: r.a for r in rows} == {t: whole_object(t) for t in TEXTS}
    assert {r.t: r.object for r in rows} == {t: t.lstrip().startswith("{") for t in TEXTS}


def test_large_integers_stay_exact(spark):
    texts = {"9007199254740993": 9007199254740993, "12.9": 12, "-3.7": -3, "x": None, "NaN": None, "1e3": 1000}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_long_trunc("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts
