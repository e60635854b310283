"""Students: what they learn, what is held back from them, and odd inputs."""

from __future__ import annotations

from clasp.operators.distil import train_student
from clasp.operators.model import classify
from clasp.plans.distillation import distil_reference_model
from clasp.sources.tables import read_table


def test_student_repeats_simple_labels(spark):
    # Made-up teacher: a text is "b" if it holds the word bad.
    texts = [f"{'bad' if n % 3 == 0 else 'fine'} word{chr(97 + n % 7)} here" for n in range(60)]
    rows = [(t, "b" if "bad" in t else "a") for t in texts] + [(None, "a"), ("", "b"), ("bad", None)]
    student = train_student(spark.createDataFrame(rows, "text STRING, label STRING"), ["a", "b", "never seen"])
    asked = spark.createDataFrame([("a BAD day",), ("a fine day",), ("unknown",), (None,)], "text STRING")
    assert [r["label"] for r in classify(asked, student).collect()] == ["b", "a", "a", None]


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([], "text STRING, label STRING")
    student = train_student(nothing, ["a", "b"])
    asked = spark.createDataFrame([("bad",)], "text STRING")
    assert classify(asked, student).first()["label"] == "a"


def test_every_test_text_gets_both_labels(spark, mid_dir):
    rows = distil_reference_model(spark, mid_dir).collect()
    tested = read_table(spark, mid_dir, "review_corpus").where("split = 'test' AND text IS NOT NULL")
    assert sorted(r["row_id"] for r in rows) == sorted(r["row_id"] for r in tested.collect())
    assert sum(r["teacher_label"] == r["student_label"] for r in rows) > 0.7 * len(rows)
