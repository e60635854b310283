"""Text cleaning: the worked edge rows, NULL handling and a Python-free plan."""

from __future__ import annotations

import pytest

from clasp.functions import text as T

CLEANING_CASES = [
    ("See http://a.example/x?y=1 now", "See now"),
    ("go www.example.com!", "go"),
    ("the httpd log", "the log"),
    ("HTTP://A.B", "HTTPAB"),
    ("end.<br /><br />Next", "endNext"),
    ('<a href="http://x.y">link</a> z', "a href z"),
    ("a <b\nc> d", "a b c d"),
    ("a <b\rc> d", "a d"),
    ("It's 10/10, café", "Its caf"),
    ("a b \tc", "a b c"),
    ("123 !!!", ""),
    (None, None),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(list(enumerate(c for c, _ in CLEANING_CASES)), "i INT, text STRING")


def test_clean_text_edge_rows(cases):
    got = {r["i"]: r["c"] for r in cases.select("i", T.clean_text("text").alias("c")).collect()}
    for i, (_, expected) in enumerate(CLEANING_CASES):
        assert got[i] == expected, (CLEANING_CASES[i], got[i])


def test_steps_separately(spark):
    df = spark.createDataFrame(
        [("x http y",), ("end.<br /><br />Next",), ("a　　b ",), ("http x",)], "text STRING"
    )
    rows = df.select(
        T.strip_urls("text").alias("u"),
        T.strip_tags("text").alias("t"),
        T.squeeze_whitespace("text").alias("s"),
        T.ascii_letters_only("text").alias("a"),
    ).collect()
    assert rows[0]["u"] == "x http y"  # http followed by white space stays
    assert rows[1]["t"] == "end.Next"
    assert rows[2]["s"] == "a b"
    assert rows[3]["u"] == "http x"
    assert rows[3]["a"] == "http x"


def test_blank_text_squeezes_to_empty_not_null(spark):
    df = spark.createDataFrame([(" \t  ",)], "text STRING")
    assert df.select(T.squeeze_whitespace("text")).first()[0] == ""


def test_cleaning_plan_has_no_python(cases):
    plan = cases.select(T.clean_text("text"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "regexp_replace" in plan
