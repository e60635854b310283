"""Erasure: against plain Python, with stops in between, and the bytes that stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clasp.operators import erasure
from clasp.operators.uploads import MISSING_TOKENS
from clasp.plans.erasure import erase_withdrawn_jobs, withdrawn_jobs
from clasp.sources.csvfiles import part_records_of, part_without, upload_records_of, upload_without
from clasp.sources.tables import SCHEMAS, read_table


def _expected(spark, base, jobs):
    """(store, item) -> (removed, deleted), by reading all files in Python."""
    items = []
    for r in read_table(spark, base, "upload_files").collect():
        owned = any(r["path"] == f"streamlit-data/{job}_test.csv" for job in jobs)
        items.append(("upload_files", r["file_id"], owned, [x[5] for x in upload_records_of(r["content"]) if x[0]]))
    for r in read_table(spark, base, "result_parts").collect():
        owned = any(r["path"].startswith(f"spark-result/{job}/") for job in jobs)
        items.append(("result_parts", r["part_file_id"], owned, [x[2] for x in part_records_of(r["content"])]))
    for r in read_table(spark, base, "prediction_history").collect():
        items.append(("prediction_history", r["id"], r["jobid"] in jobs, [r["text"]]))
    gone = {t for _, _, owned, texts in items if owned for t in texts} - {None, *MISSING_TOKENS}
    out = {}
    for store, item, owned, texts in items:
        removed = len(texts) if owned else sum(t in gone for t in texts)
        if owned or removed:
            out[store, item] = removed, owned or store == "prediction_history"
    return out


def _listed(report):
    rows = report.collect()
    found = {(r["store"], r["item"]): (r["removed"], r["deleted"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_everything_withdrawn_is_listed(spark, request, folder):
    base = request.getfixturevalue(folder)
    jobs = {r["jobid"] for r in withdrawn_jobs(spark, base).collect()}
    expected = _expected(spark, base, jobs)
    assert _listed(erase_withdrawn_jobs(spark, base)) == expected


@pytest.mark.parametrize("stop_at", ["result_parts", "prediction_history"])
def test_a_stopped_erasure_is_finished_by_the_next_run(spark, small_dir, tmp_path, monkeypatch, stop_at):
    stores, jobs = str(tmp_path / "stores"), withdrawn_jobs(spark, small_dir)
    for store in erasure.STORES:
        read_table(spark, small_dir, store).write.parquet(f"{stores}/{store}")
    real = erasure.erased

    def stop(rows, store, plan):
        if store == stop_at:
            raise RuntimeError("stopped")
        return real(rows, store, plan)

    monkeypatch.setattr(erasure, "erased", stop)
    with pytest.raises(RuntimeError):
        erasure.erase_jobs(spark, stores, jobs, str(tmp_path / "request"))
    monkeypatch.setattr(erasure, "erased", real)
    names = {r["jobid"] for r in jobs.collect()}
    assert _listed(erasure.erase_jobs(spark, stores, jobs, str(tmp_path / "request"))) == _expected(spark, small_dir, names)
    assert erasure.erase_jobs(spark, stores, jobs, str(tmp_path / "second")).count() == 0
    kept = spark.read.parquet(f"{stores}/prediction_history")
    assert kept.where(F.col("jobid").isin(*names)).count() == 0


def test_copies_in_the_files_of_other_jobs_go(spark, tmp_path):
    # Made-up stores: the text "secret" of job j1 is also in an upload, a part file and the history of others.
    rows = {
        "upload_files": [(1, "streamlit-data/j1_test.csv", None, None, "text\nsecret\nNA\n"),
                         (2, "inbox/j2_a.csv", None, None, 'text,n\r\n"secret",1\r\nNA,2\r\nmine,3\r\nsecret,4'),
                         (3, "inbox/j3_a.csv", None, None, None), (4, "inbox/j4_a.csv", None, None, "text\nsecret")],
        "result_parts": [(1, "spark-result/j2/part-00000-x-c000.csv", None, "secret,P,j2\nmine,P,j2\n"),
                         (2, "spark-result/j1/part-00000-x-c000.csv", None, "")],
        "prediction_history": [(1, "secret", "P", None), (2, None, None, "j2"), (3, "NA", "P", "j2"), (4, None, None, "j1")],
    }
    for store, some in rows.items():
        spark.createDataFrame(some, SCHEMAS[store]).write.parquet(f"{tmp_path}/stores/{store}")
    jobs = spark.createDataFrame([("j1",), ("j1",), (None,)], "jobid STRING")
    assert _listed(erasure.erase_jobs(spark, f"{tmp_path}/stores", jobs, f"{tmp_path}/request")) == {
        ("upload_files", 1): (2, True), ("upload_files", 2): (2, False), ("upload_files", 4): (1, False),
        ("result_parts", 1): (1, False), ("result_parts", 2): (0, True),
        ("prediction_history", 1): (1, True), ("prediction_history", 4): (1, True)}
    left = {store: {r[0]: r["content"] for r in spark.read.parquet(f"{tmp_path}/stores/{store}").collect()}
            for store in ("upload_files", "result_parts")}
    assert left == {"upload_files": {2: "text,n\r\nNA,2\r\nmine,3\r\n", 3: None, 4: "text\n"}, "result_parts": {1: "mine,P,j2\n"}}


def test_other_bytes_of_a_file_stay():
    from hashlib import sha256

    gone = {sha256(text.encode()).digest() for text in ("a\r\nb", 'say "x"', "text", "last")}
    # Made-up uploads and parts: byte order mark, blank lines, lone CR, quotes, no line end at the close.
    upload = '﻿id,text\r\n1,"a\r\nb"\r\n\r\n2,"say ""x"""\r\n3,b\rc\r\n4,last'
    assert upload_without(upload, gone) == "﻿id,text\r\n\r\n3,b\rc\r\n"
    assert upload_without("review\ntext\n", gone) == "review\ntext\n"  # no text column, so no text
    part = '"say \\"x\\"",P,j\n"a\r\nb",N,j\n,,j\nkept\r,P,j\nlast,P,j\n'
    assert part_without(part, gone) == ",,j\nkept\r,P,j\n"
