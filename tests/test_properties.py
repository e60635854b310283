"""Properties: lossless CSV round trips, plan shapes, and recovery invariants."""

from __future__ import annotations

import csv
import io
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clasp.operators.history import compare_runs
from clasp.operators.ordinals import dense_ordinal
from clasp.sinks.csv_export import read_csv_files, write_csv_per_job
from clasp.sources.csvfiles import parse_upload_files

TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=30
)
FIELDS = st.lists(TEXT, min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(FIELDS)
def test_export_round_trip_is_lossless(spark, texts):
    rows = [("job", i, t) for i, t in enumerate(texts)] + [("job", len(texts), None)]
    df = spark.createDataFrame(rows, "jobid STRING, n BIGINT, text STRING")
    out = os.path.join(tempfile.mkdtemp(prefix="clasp-prop-"), "csv")
    write_csv_per_job(df, out, "jobid", "n", ["n", "text", "jobid"])
    back = read_csv_files(spark, out, "n BIGINT, text STRING, jobid STRING")
    assert sorted((r["n"], r["text"]) for r in back.collect()) == [(i, t) for _, i, t in rows]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=0, max_size=20), st.sampled_from(["\n", "\r\n"]))
def test_upload_parse_inverts_csv_writer(spark, records, line_end):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
    writer.writerow(["id", "text"])
    for a, b in records:
        writer.writerow([a, b])
    files = spark.createDataFrame([(1, buf.getvalue())], "file_id BIGINT, content STRING")
    parsed = parse_upload_files(files).where("record_no > 0").orderBy("record_no").collect()
    # Two fields never make a blank line (an all-empty record is written as ",").
    assert [tuple(r["fields"]) for r in parsed] == records


def test_fetch_by_job_prunes_partitions(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="clasp-prune-"), "history")
    rows = [(i, f"t{i}", "P", j) for i, j in enumerate(["007", "7", "a b", "007"])]
    spark.createDataFrame(rows, "id BIGINT, text STRING, label STRING, jobid STRING").write.partitionBy("jobid").parquet(folder)
    history = spark.read.schema("id BIGINT, text STRING, label STRING, jobid STRING").parquet(folder)
    picked = history.where(F.col("jobid").isin(["007"]))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(jobid" in plan and "007" in plan
    assert sorted(r["id"] for r in picked.collect()) == [0, 3]


def test_ordinals_never_window_over_one_partition(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 3).cast("string").alias("jobid"))
    plan = dense_ordinal(df, ["jobid"], "id")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_a_run_compared_with_itself_is_consistent(spark):
    rows = [(1, "a", "P", "j"), (2, "a", "P", "j"), (3, None, None, "j"), (4, "b", "N", "k")]
    history = spark.createDataFrame(rows, "id BIGINT, text STRING, label STRING, jobid STRING")
    assert compare_runs(history, "j", "j").count() == 0
    diff = {r["text"]: (r["count_a"], r["count_b"]) for r in compare_runs(history, "j", "k").collect()}
    assert diff == {"a": (2, 0), None: (1, 0), "b": (0, 1)}


SUBMISSION = st.tuples(
    st.sampled_from(["j1", "j2", "j3"]),
    st.sampled_from(["own", "hf"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SUBMISSION, min_size=0, max_size=15))
def test_latest_submission_matches_a_sort(spark, subs):
    import datetime as dt

    from clasp.plans.pipelines import latest_submission

    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (i, job, src, None if h is None else t0 + dt.timedelta(hours=h), i % 3)
        for i, (job, src, h) in enumerate(subs)
    ]
    df = spark.createDataFrame(
        rows, "submission_id BIGINT, job_id STRING, source STRING, submitted_at TIMESTAMP_NTZ, model_id BIGINT"
    )
    got = sorted((r["job_id"], r["submission_id"], r["model_id"]) for r in latest_submission(df, "own").collect())
    # Latest submitted_at first (NULL last), then the largest submission id.
    expected = {}
    for sid, job, src, at, mid in sorted(rows, key=lambda r: (r[3] is not None, r[3] or t0, r[0])):
        if src == "own":
            expected[job] = (job, sid, mid)
    assert got == sorted(expected.values())
    assert latest_submission(df, "own").columns == df.columns
