"""Publishing: retired part files, replaced history rows, label summaries, repeated runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clasp.functions.jobs import result_folder_job
from clasp.plans import jobs
from clasp.plans.pipelines import JobFailed, dataset_job_rows, latest_submission, upload_job_rows
from clasp.sinks.history_store import HistoryStore
from clasp.sources.tables import read_table


def _part_jobs(spark, base):
    parts = read_table(spark, base, "result_parts").select(result_folder_job("path").alias("jobid"))
    return Counter(r["jobid"] for r in parts.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parts_go_once_their_rows_are_published(spark, request, folder):
    base = request.getfixturevalue(folder)
    merged = Counter(r["jobid"] for r in jobs.merge_job_results(spark, base).collect())
    got = {r["jobid"]: r for r in jobs.retire_merged_parts(spark, base).collect()}
    assert {job: r["part_files"] for job, r in got.items()} == _part_jobs(spark, base)
    assert all(r["merged_rows"] == merged[job] and r["files_left"] == 0 for job, r in got.items())


def test_parts_stay_when_a_published_row_is_missing(spark, small_dir, monkeypatch):
    files = _part_jobs(spark, small_dir)
    broken = min(r["jobid"] for r in jobs.merge_job_results(spark, small_dir).select("jobid").distinct().collect())
    read = jobs.read_csv_files
    monkeypatch.setattr(jobs, "read_csv_files", lambda *args: read(*args).where((F.col("jobid") != broken) | (F.col("row_no") > 1)))
    left = {r["jobid"]: r["files_left"] for r in jobs.retire_merged_parts(spark, small_dir).collect()}
    assert left == {job: n if job == broken else 0 for job, n in files.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rerun_jobs_replace_their_history_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    rerun = set(_part_jobs(spark, base))
    history = read_table(spark, base, "prediction_history").collect()
    top = max(r["id"] for r in history)
    merged = sorted(jobs.merge_job_results(spark, base).collect(), key=lambda r: (r["jobid"], r["part_no"], r["line_no"]))
    expected = [(r["id"], r["jobid"], r["text"], r["label"]) for r in history if r["jobid"] not in rerun]
    expected += [(top + n, r["jobid"], r["text"], r["label"]) for n, r in enumerate(merged, start=1)]
    got = [tuple(r) for r in jobs.republish_reruns_to_history(spark, base).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])


def test_deleted_rows_leave_the_history_and_their_ids_stay_used(spark, tmp_path):
    schema = "id BIGINT, text STRING, label STRING, jobid STRING"
    base = spark.createDataFrame([(1, "a", "P", "j"), (2, "b", "P", "j"), (3, "b", "P", "j")], schema)
    store = HistoryStore(spark, base, str(tmp_path / "history"))
    store.delete(base.where("id = 3"))
    assert sorted(r["id"] for r in store.current().collect()) == [1, 2]
    with pytest.raises(ValueError):
        store.delete(base.where("id >= 2"))  # row 3 is gone already
    new = spark.createDataFrame([("k", 1, "c", "N")], "jobid STRING, n INT, text STRING, label STRING")
    store.append(new, ["jobid"], "n")
    assert sorted(r["id"] for r in store.current().collect()) == [1, 2, 4]


def test_label_summaries_equal_the_jobs_run_one_by_one(spark, small_dir):
    latest = latest_submission(read_table(spark, small_dir, "submissions")).collect()
    uploads = Counter((r["jobid"], r["label"]) for r in upload_job_rows(spark, small_dir)[0].collect())
    expected = {}
    for sub in latest:
        if sub["source"] == "own":
            rows = {label: n for (job, label), n in uploads.items() if job == sub["job_id"]}
        else:
            try:
                rows = Counter(r["label"] for r in dataset_job_rows(spark, small_dir, sub["job_id"]).collect())
            except JobFailed:
                rows = {}
        for label, n in (rows or {None: 0}).items():
            expected[sub["job_id"], sub["source"], label] = (n, n / sum(rows.values()) if rows else None)
    got = jobs.labels_per_submitted_job(spark, small_dir).collect()
    assert {(r["jobid"], r["source"], r["label"]): (r["rows"], r["share"]) for r in got} == expected
    assert len(got) == len(expected)


def test_soak_run_retries_a_pass_that_lost_a_row(spark, small_dir, monkeypatch):
    calls, rows = [], jobs._soak_rows

    def lose_one_row_at_first(*args):
        calls.append(args)
        return rows(*args).limit(1) if len(calls) == 1 else rows(*args)

    monkeypatch.setattr(jobs, "_soak_rows", lose_one_row_at_first)
    got = jobs.reliability_soak_run(spark, small_dir, passes=2).collect()
    corpus = read_table(spark, small_dir, "review_corpus").where("dataset = 'filmreviews' AND split = 'test'").count()
    assert len(calls) == 3
    assert [(r["row_count"], r["lost"], r["duplicated"], r["relabelled"]) for r in got] == [(corpus, 0, 0, 0)] * 2


def test_history_table_is_created_loaded_and_dropped(spark, small_dir):
    n = read_table(spark, small_dir, "prediction_history").count()
    steps = [(r["step"], r["listed"], r["rows"]) for r in jobs.manage_history_table(spark, small_dir).collect()]
    assert steps == [("create", True, 0), ("load", True, n), ("drop", False, None)]
