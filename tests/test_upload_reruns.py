"""Upload jobs run again after a new delivery: everything they published before is replaced."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from clasp.plans.pipelines import UPLOAD_COLUMNS, JobSinks, run_upload_jobs
from clasp.sinks.csv_export import read_csv_files
from clasp.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 3, 1, 9, 0, 0)


def _tables(spark, uploads):
    """Made-up tables: one model, and one job for each of ``uploads``."""
    base = tempfile.mkdtemp(prefix="clasp-reruns-")
    jobs = [f"{n:014d}" for n in range(1, len(uploads) + 1)]
    tables = {
        "upload_files": [(n, f"streamlit-data/{job}_test.csv", DAY, DAY, text) for n, (job, text) in enumerate(zip(jobs, uploads))],
        "submissions": [(n, job, "own", None, None, DAY, 1, False, None, None) for n, job in enumerate(jobs)],
        "models": [(1, "made-up", ["NEG", "POS"], 512, DAY, None)],
        "token_weights": [(1, 1, "good", 1, 1.0), (2, 1, "bad", 0, 1.0)],
        "prediction_history": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_rerun_replaces_results_exports_and_rejects(spark):
    first = _tables(spark, ["id,text\n1,good\n2,bad\n3\n", "id,text\n1,good\n", "id,text\n1,bad\n"])
    # Job 1 is corrected, job 2 comes without a text column, job 3 with a header alone.
    second = _tables(spark, ["id,text\n1,good\n", "id,body\n", "id,text\n"])
    sinks = JobSinks.create(spark, first, UPLOAD_COLUMNS, tempfile.mkdtemp(prefix="clasp-sinks-"))
    run_upload_jobs(spark, first, sinks, steps=("write", "export"))
    assert sinks.rejects.read().count() == 1
    rows = run_upload_jobs(spark, second, sinks, steps=("write", "export")).collect()
    assert [(r["jobid"][-1], r["text"], r["label"]) for r in rows] == [("1", "good", "POS")]
    exported = read_csv_files(spark, sinks.export_dir, "text STRING, label STRING, jobid STRING").collect()
    assert [(r["jobid"][-1], r["text"]) for r in exported] == [("1", "good")]
    rejects = [(r["jobid"][-1], r["record_no"], r["reason"]) for r in sinks.rejects.read().collect()]
    assert rejects == [("2", 0, "no_text_column")]
