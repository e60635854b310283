"""Records an upload job sets aside, with reasons and raw fields, over small built tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from clasp.plans.uploads import rejected_upload_records
from clasp.sources.tables import SCHEMAS


def _tables(spark):
    base = tempfile.mkdtemp(prefix="clasp-rejects-")
    t = dt.datetime(2026, 3, 1, 9, 0, 0)
    # Made-up uploads: a shape error, a missing token, an empty field, a quoted
    # newline, a redelivery that replaces the first file, and a file without a
    # text column.
    good = 'id,text\n1,fine\n2,"two\nlines"\n3\n4,NA\n5,\n6,ok,extra\n'
    first = "id,text\n1,old\n2,NaN\n"
    no_text = "id,body\n1,hello\n"
    files = [
        (10, "streamlit-data/00000000000001_test.csv", t, t, first),
        (11, "streamlit-data/00000000000001_test.csv", t, t + dt.timedelta(minutes=5), good),
        (12, "streamlit-data/00000000000002_test.csv", t, t, no_text),
        (13, "streamlit-data/99999999999999_test.csv", t, t, "id,text\n1,NA\n"),
    ]
    subs = [
        (1, "00000000000001", "own", None, None, t, 1, False, None, None),
        (2, "00000000000002", "own", None, None, t, 1, True, None, None),
        (3, "00000000000003", "hf", "imdb", None, t, 1, False, ["test"], None),
    ]
    spark.createDataFrame(files, SCHEMAS["upload_files"]).write.parquet(os.path.join(base, "upload_files.parquet"))
    spark.createDataFrame(subs, SCHEMAS["submissions"]).write.parquet(os.path.join(base, "submissions.parquet"))
    return base


def test_rejected_records_of_latest_uploads(spark):
    base = _tables(spark)
    got = sorted(
        (r["jobid"], r["file_id"], r["record_no"], r["reason"], list(r["fields"]))
        for r in rejected_upload_records(spark, base).collect()
    )
    assert got == [
        ("00000000000001", 11, 3, "field_count", ["3"]),
        ("00000000000001", 11, 4, "missing_field", ["4", "NA"]),
        ("00000000000001", 11, 5, "missing_field", ["5", ""]),
        ("00000000000001", 11, 6, "field_count", ["6", "ok", "extra"]),
        ("00000000000002", 12, 1, "no_text_column", ["1", "hello"]),
    ]
    only_two = rejected_upload_records(spark, base, ["00000000000002"]).select("jobid").distinct().collect()
    assert [r["jobid"] for r in only_two] == ["00000000000002"]
