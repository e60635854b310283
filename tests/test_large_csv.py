"""Files parsed in segments against the parser of whole files."""

from __future__ import annotations

import os
import random
import tempfile

from clasp.plans import jobs, sql_statement
from clasp.sources.csvfiles import upload_records_of
from clasp.sources.large_csv import content_segments, file_segments, parse_segments
from tests.oracle import assert_same_rows


def _file(rng: random.Random, records: int) -> str:
    parts = ["a", "é", "\U0001f600", ",", "\n", "\r\n", "\r", '"', '""', " ", "x" * 40, "\n\n"]
    quoted = lambda: '"' + "".join(rng.choices(parts, k=rng.randint(0, 6))).replace('"', '""') + '"'
    field = lambda: rng.choice(["", "plain", quoted(), quoted()])
    end = rng.choice(["\n", "\r\n"])
    lines = ["text,note", *(field() + "," + field() if rng.random() > 0.1 else "" for _ in range(records))]
    return rng.choice(["", "﻿"]) + end.join(lines) + rng.choice(["", end])


def test_segments_give_the_records_of_whole_files(spark):
    rng = random.Random(4)
    files = {f"f{k}": _file(rng, rng.randint(0, 30)) for k in range(60)} | {
        "empty": "", "one quote run": 'text\n"' + '"" \n' * 60 + '"', "no end": "text", "blank": "\n\r\n\n"}
    table = spark.createDataFrame(list(files.items()), "name string, content string")
    wanted = sorted((name, r[0], r[4]) for name, text in files.items() for r in upload_records_of(text) if r[4])
    for chars in (1, 7, 1000):
        got = parse_segments(content_segments(table, "name", "content", chars)).collect()
        assert sorted((r.file, r.record_no, r.fields) for r in got) == wanted, chars


def test_one_file_is_read_by_many_tasks(spark):
    rng = random.Random(8)
    content = _file(rng, 4000)
    path = os.path.join(tempfile.mkdtemp(prefix="clasp-test-"), "upload.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        segments = file_segments(spark, path)
        assert segments.select("block").distinct().count() > 5
        got = sorted((r.record_no, r.fields) for r in parse_segments(segments).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(r[0], r[4]) for r in upload_records_of(content)]


def test_records_are_numbered_without_a_shuffle(spark):
    table = spark.createDataFrame([("a", "text\n1\n2\n"), ("b", "text\n\n3"), ("none", None)], "name string, content string")
    segments = content_segments(table, "name", "content", 4)
    records = parse_segments(segments)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("Scan parquet") == 3  # whole and border records, and their offsets
    wanted = [("a", 0, ["text"]), ("a", 1, ["1"]), ("a", 2, ["2"]), ("b", 0, ["text"]), ("b", 1, ["3"])]
    assert sorted(map(tuple, records.collect())) == wanted
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the offsets were too large to broadcast
    try:
        assert sorted(map(tuple, parse_segments(segments).collect())) == wanted
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_history_comes_back_from_its_export(spark, mid_dir):
    assert_same_rows(jobs.restore_history_from_export(spark, mid_dir), sql_statement("restore_history_from_export"), mid_dir)
