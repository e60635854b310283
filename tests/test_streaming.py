"""The inbox stream: each path once, late files counted, resume after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from clasp.operators.model import LinearModel
from clasp.sources.tables import SCHEMAS
from clasp.streaming import inbox as S

T0 = dt.datetime(2024, 3, 1, 10, 15)


def _ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up deliveries: (file_id, path, created_at, arrived_at, content).
FIRST_HALF = [
    (1, "inbox/j1_a.csv", _ts(0), _ts(0.01), "text\ngood day\nNA\nbad bad,extra\n"),
    (2, "inbox/j2_b.csv", _ts(0.5), _ts(0.51), "review\nnot read\n"),
    (3, "streamlit-data/j9_test.csv", _ts(0.6), _ts(0.61), "text\nignored by the inbox\n"),
]
SECOND_HALF = [
    (4, "inbox/j1_a.csv", _ts(3), _ts(3.01), "text\nredelivered, other content\n"),
    (5, "inbox/plain.csv", _ts(-30), _ts(4), 'Text,rating\n"great, really",5\n,3\n'),
    (6, "inbox/j1_c.csv", _ts(4.2), _ts(4.3), "text\nbad\n"),
]


@pytest.fixture(scope="module")
def model(spark):
    models = spark.createDataFrame(
        [(1, "toy", ["NEGATIVE", "POSITIVE"], 512, None, None)],
        "model_id BIGINT, name STRING, labels ARRAY<STRING>, max_tokens INT, released_at TIMESTAMP_NTZ, notes STRING",
    )
    weights = spark.createDataFrame(
        [(1, 1, "good", 1, 1.0), (2, 1, "great", 1, 1.0), (3, 1, "bad", 0, 1.0)],
        "weight_id BIGINT, model_id BIGINT, token STRING, class_index INT, weight DOUBLE",
    )
    return LinearModel.load(models, weights, 1)


def _land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMAS["upload_files"]).coalesce(1).write.mode("append").parquet(landing)


def _run_two_halves(spark, tmp_path, start):
    """Run the stream, stop, land more deliveries and resume from the checkpoint."""
    root, landing = str(tmp_path / "run"), str(tmp_path / "landing")
    for rows in (FIRST_HALF, SECOND_HALF):
        _land(spark, landing, rows)
        start(S.read_arrivals(spark, landing, "upload_files", files_per_trigger=1), root).awaitTermination()
    return root


def test_classify_each_path_once_across_restart(spark, tmp_path, model):
    root = _run_two_halves(spark, tmp_path, lambda files, root: S.start_inbox_classify(files, root, model))
    got = sorted(
        (r["jobid"], r["path"], r["record_no"], r["text"], r["label"]) for r in S.read_inbox_rows(spark, root).collect()
    )
    assert got == [
        ("j1", "inbox/j1_a.csv", 1, "good day", "POSITIVE"),
        ("j1", "inbox/j1_c.csv", 1, "bad", "NEGATIVE"),
        ("plain.csv", "inbox/plain.csv", 1, "great, really", "POSITIVE"),
    ]


def test_batch_run_again_changes_nothing(spark, tmp_path):
    """A stop after a batch's paths were recorded repeats the batch; its files still come through."""
    batch = spark.createDataFrame(FIRST_HALF, SCHEMAS["upload_files"])
    for _ in range(2):
        for number in (0, 1):
            first = S.first_deliveries(batch, number, str(tmp_path / "seen"))
            assert sorted(r["file_id"] for r in first.collect()) == ([1, 2] if number == 0 else [])


def test_many_copies_of_a_path_in_one_batch(spark, tmp_path):
    # Made-up copies of one path, the earliest neither first nor smallest by id; ties go to the smallest id.
    copies = [(n, "inbox/j1_a.csv", _ts(0), _ts(abs(n - 700) // 2), f"text\ncopy {n}\n") for n in range(1, 2001)]
    batch = spark.createDataFrame(copies, SCHEMAS["upload_files"]).repartition(8)
    first = S.first_deliveries(batch, 0, str(tmp_path / "seen")).collect()
    assert [(r["file_id"], r["content"]) for r in first] == [(699, "text\ncopy 699\n")]


def test_job_row_counts(spark, tmp_path):
    root = _run_two_halves(spark, tmp_path, S.start_job_row_counts)
    got = sorted((r["jobid"], r["files"], r["records"]) for r in S.read_job_row_counts(spark, root).collect())
    assert got == [("j1", 2, 2), ("j2", 1, 0), ("plain.csv", 1, 1)]


def test_hourly_counts_keep_late_files(spark, tmp_path, model):
    root = _run_two_halves(spark, tmp_path, lambda files, root: S.start_hourly_label_counts(files, root, model))
    assert sorted(tuple(r) for r in S.read_hourly_label_counts(spark, root).collect()) == [
        (dt.datetime(2024, 2, 29, 4, 0), "POSITIVE", 1),
        (dt.datetime(2024, 3, 1, 10, 0), "POSITIVE", 1),
        (dt.datetime(2024, 3, 1, 14, 0), "NEGATIVE", 1),
    ]


def test_redelivery_report(spark, tmp_path):
    root = _run_two_halves(spark, tmp_path, S.start_redelivery_report)
    rows = S.read_redelivered(spark, root).collect()
    assert [(r["path"], r["deliveries"], r["first_file_id"], r["same_content"]) for r in rows] == [
        ("inbox/j1_a.csv", 2, 1, False)
    ]
