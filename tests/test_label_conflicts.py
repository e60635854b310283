"""Texts with several labels: odd rows, and what is shuffled to find them."""

from __future__ import annotations

import pytest

from clasp.plans.history import label_conflicts_same_text
from clasp.sources.tables import SCHEMAS


@pytest.mark.parametrize("threshold", ["10m", "-1"])  # conflicts small enough to broadcast, or not
def test_conflicts_among_odd_rows(spark, tmp_path, threshold):
    rows = [
        (1, "good", "P", "a"), (2, "good", "N", "a"), (3, "good", "N", None), (3, "good", "N", None),
        (4, "Good", "P", "a"), (5, "good ", "N", "b"),
        (6, "", "P", "a"), (6, "", "p", "b"), (6, "other", "P", "b"), (6, "other", "N", "b"),  # one id for several rows
        (None, "no id", "P", "a"), (None, "no id", "N", "b"),
        (7, "half labelled", "P", "a"), (8, "half labelled", None, "b"), (9, None, "P", "a"), (10, None, "N", "a"),
    ]
    spark.createDataFrame(rows, SCHEMAS["prediction_history"]).write.parquet(f"{tmp_path}/prediction_history.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        found = sorted(map(tuple, label_conflicts_same_text(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == [("", ["P", "p"], 2, 2), ("good", ["N", "P"], 1, 4), ("no id", ["N", "P"], 2, 2), ("other", ["N", "P"], 1, 2)]


def test_only_texts_in_conflict_are_shuffled(spark, small_dir):
    plan = label_conflicts_same_text(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffled, scan = plan.index("Exchange hashpartitioning"), plan.index("FileScan")
    assert "BroadcastHashJoin" in plan[shuffled:scan]  # rows of other texts are dropped before the shuffle
