"""Appends to the history count whole or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from clasp.sinks.history_store import HistoryStore


def test_an_append_that_stops_midway_leaves_nothing(spark, tmp_path, monkeypatch):
    base = spark.createDataFrame([(1, "old", "POSITIVE", "a")], "id BIGINT, text STRING, label STRING, jobid STRING")
    rows = spark.createDataFrame([("b", i, f"t{i}", "NEGATIVE") for i in range(3)],
                                 "jobid STRING, n BIGINT, text STRING, label STRING")
    store = HistoryStore(spark, base, str(tmp_path / "appends"))
    write = DataFrameWriter.parquet

    def stop_before_commit(self, path, *args, **kwargs):
        if path.endswith("/commits"):
            raise OSError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(base.write), "parquet", stop_before_commit)
        with pytest.raises(OSError):
            store.append(rows, ["jobid"], "n", if_job_exists="skip")
    assert store.current().count() == 1
    assert store.append(rows, ["jobid"], "n", if_job_exists="skip").count() == 3
    assert store.append(rows, ["jobid"], "n", if_job_exists="skip").count() == 0
    assert sorted(r.id for r in store.current().collect()) == [1, 2, 3, 4]
