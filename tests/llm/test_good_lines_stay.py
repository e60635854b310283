"""Ordinary lines that resemble boilerplate or junk stay."""

from __future__ import annotations

from clasp.llm.line_templates import drop_recurring_lines
from clasp.llm.quality_rules import clean_lines


def test_labels_before_numbers_tell_lines_apart(spark):
    words = "Height Weight Length Width Depth Volume Price Speed Age Range Power Load".split()
    rows = [(k, f"{word}: {k + 10} cm tall") for k, word in enumerate(words)]
    same = [(100 + k, f"See https://site{k}.example/a: page {k} of the manual") for k in range(12)]
    found = {r.doc_id: r.n_dropped_lines for r in drop_recurring_lines(
        spark.createDataFrame(rows + same, "doc_id bigint, text string")).collect()}
    assert [found[k] for k, _ in rows] == [0] * len(rows)
    assert sum(found[k] for k, _ in same) == len(same) - 1


def test_emphasis_and_other_scripts_pass_the_line_rules(spark):
    good = ["The **quick** method works **well** here.", "यह एक साधारण वाक्य है।", "هل هذا سؤال عادي؟", "یہ ایک عام جملہ ہے۔"]
    junk = ["word&&& after%%% word$$$ after*** word.", "Home | About | News | Contact | Help."]
    lines = spark.createDataFrame([("\n".join(good + junk),)], "text string")
    assert clean_lines(lines).first()["clean_text"] == "\n".join(good)
