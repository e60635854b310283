"""Sinks: lossless CSV exports, job-partition overwrites, compaction, history appends."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clasp.sinks.csv_export import read_csv_files, write_csv_per_job
from clasp.sinks.history_store import HistoryStore, JobExists
from clasp.sinks.results import ResultTable

ROUND_TRIP = ["a, b", 'say "hi", ok', "l1\nl2", "c\r\nd", "back\\slash", "end\\", "  pad  ", "NA", "\\N", "lone\rreturn", "é", "", None]


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="clasp-test-"), name)


def test_csv_export_round_trip(spark):
    rows = [(job, i, t, "L") for job in ("007", "nightly_001234", "Retry 001234") for i, t in enumerate(ROUND_TRIP)]
    df = spark.createDataFrame(rows, "jobid STRING, n INT, text STRING, label STRING")
    out = _fresh("csv")
    write_csv_per_job(df, out, "jobid", "n", ["text", "label", "jobid"])
    files = glob.glob(os.path.join(out, "job=*", "*.csv"))
    assert len(files) == 3
    for f in files:
        with open(f, encoding="utf-8", newline="") as fh:
            assert fh.readline() == "text,label,jobid\n"
    back = read_csv_files(spark, out, "text STRING, label STRING, jobid STRING")
    got = sorted((r["jobid"], r["row_no"], r["text"]) for r in back.collect())
    expected = sorted((job, i + 1, t) for job, i, t, _ in rows)
    assert got == expected


def test_large_job_is_one_file_in_order(spark):
    rows = [("big", i, f"t{i}") for i in range(3000)] + [("small", i, f"s{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "jobid STRING, n BIGINT, text STRING").repartition(7)
    out = _fresh("large")
    write_csv_per_job(df, out, "jobid", "n", ["n", "text", "jobid"])
    assert [len(glob.glob(os.path.join(out, f"job={job}", "*"))) for job in ("big", "small")] == [1, 1]
    back = read_csv_files(spark, out, "n BIGINT, text STRING, jobid STRING").collect()
    assert sorted((r["jobid"], r["row_no"] - 1, r["text"]) for r in back) == sorted(rows)


def test_export_bytes(spark):
    df = spark.createDataFrame([(1, None, "j"), (0, "", "j"), (2, 'a "b"', "j")], "idx BIGINT, text STRING, jobid STRING")
    out = _fresh("bytes")
    write_csv_per_job(df, out, "jobid", "idx", ["idx", "text", "jobid"], header=["", "text", "jobid"])
    (file,) = glob.glob(os.path.join(out, "job=j", "*"))
    with open(file, "rb") as fh:
        assert fh.read() == b',text,jobid\n0,"",j\n1,,j\n2,"a ""b""",j\n'


def test_export_replaces_a_job_that_now_has_fewer_or_no_rows(spark):
    schema = "jobid STRING, n BIGINT"
    out = _fresh("again")
    first = spark.createDataFrame([(j, i) for j in "abc" for i in range(12)], schema)
    write_csv_per_job(first, out, "jobid", "n", ["n", "jobid"])
    jobs = spark.createDataFrame([("a",), ("b",)], "jobid STRING")
    write_csv_per_job(first.where("jobid = 'a' AND n < 3"), out, "jobid", "n", ["n", "jobid"], jobs=jobs, replace_jobs=True)
    back = read_csv_files(spark, out, "n BIGINT, jobid STRING")
    assert {r["jobid"]: r["count"] for r in back.groupBy("jobid").count().collect()} == {"a": 3, "c": 12}


@pytest.fixture()
def table(spark):
    return ResultTable(spark, _fresh("results"), "record_no BIGINT, text STRING, label STRING").create()


def test_overwrite_replaces_only_that_job_and_empty_clears(spark, table):
    rows = spark.createDataFrame(
        [("0011234", 1, "a", "P"), ("0011234", 2, "b", "N"), ("k", 1, "c", "P"), ("other", 1, "d", "N")],
        "jobid STRING, record_no BIGINT, text STRING, label STRING",
    )
    table.overwrite_jobs(rows)
    table.overwrite_job(spark.createDataFrame([(9, "new", "P")], "record_no BIGINT, text STRING, label STRING"), "0011234")
    table.overwrite_job(spark.createDataFrame([], "record_no BIGINT, text STRING, label STRING"), "k")
    got = sorted(tuple(r) for r in table.read().select("jobid", "record_no", "text").collect())
    assert got == [("0011234", 9, "new"), ("other", 1, "d")]
    # Writing the same job again changes nothing.
    table.overwrite_job(spark.createDataFrame([(9, "new", "P")], "record_no BIGINT, text STRING, label STRING"), "0011234")
    assert table.read().count() == 2


def test_compaction_keeps_rows_and_bounds_files(spark, table):
    rows = spark.range(0, 300).select(
        (F.col("id") % 3).cast("string").alias("jobid"), F.col("id").alias("record_no"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("text"), F.lit("P").alias("label"),
    )
    table.overwrite_jobs(rows.repartition(12))
    assert table.file_counts().agg(F.max("files")).first()[0] > 1
    before = sorted(tuple(r) for r in table.read().collect())
    table.compact(_fresh("staging"), max_files=1)
    assert sorted(tuple(r) for r in table.read().collect()) == before
    assert table.file_counts().agg(F.max("files")).first()[0] == 1


def test_history_append_ids_and_policies(spark):
    base = spark.createDataFrame([(5, "old", "P", "j0"), (7, "x", "N", "j1")], "id BIGINT, text STRING, label STRING, jobid STRING")
    store = HistoryStore(spark, base, _fresh("history"))
    new = spark.createDataFrame(
        [("j2", 2, "b", "P"), ("j2", 1, "a", "N"), ("j1", 1, "dup", "P"), ("j3", 1, None, None)],
        "jobid STRING, n BIGINT, text STRING, label STRING",
    )
    with pytest.raises(JobExists):
        store.append(new, ["jobid"], "n", "error")
    added = sorted(tuple(r) for r in store.append(new, ["jobid"], "n", "skip").collect())
    assert added == [(8, "j2", "a", "N"), (9, "j2", "b", "P"), (10, "j3", None, None)]
    assert store.append(new, ["jobid"], "n", "skip").count() == 0
    assert store.current().count() == 5
