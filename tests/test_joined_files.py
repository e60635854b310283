"""A CSV file that many tasks write."""

from __future__ import annotations

import os
import tempfile

import pytest

from clasp.sinks import csv_export, joined_files


@pytest.mark.parametrize("mounted", [True, False])
def test_many_tasks_write_one_file(spark, monkeypatch, mounted):
    stretches = []

    def join(spark, folder, *rest):
        stretches.extend(name for name in os.listdir(folder) if name.endswith(".csv"))
        joined_files.join_files(spark, folder, *rest)

    def store(spark, path, found=joined_files._store):
        path, local, _ = found(spark, path)
        return path, local if mounted else local.getRawFileSystem(), mounted  # the raw one joins files itself

    monkeypatch.setattr(csv_export, "join_files", join)
    monkeypatch.setattr(joined_files, "_store", store)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    out = os.path.join(tempfile.mkdtemp(prefix="clasp-test-"), "one file")
    try:
        rows = spark.range(3000).selectExpr("3000 - id AS n", "concat('é\n', 3000 - id) AS text", "nullif('', '') AS label")
        csv_export.write_single_csv(rows, out, "n", ["text", "label"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(stretches) > 5
    (name,) = (name for name in os.listdir(out) if not name.startswith((".", "_")))
    with open(os.path.join(out, name), encoding="utf-8", newline="") as file:
        assert file.read() == "text,label\n" + "".join(f'"é\n{n}",\n' for n in range(1, 3001))
    assert spark.read.text(out).count() == 6001
