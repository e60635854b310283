"""Stored times have no zone, so results must not depend on the session's."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clasp.functions.jobs import job_id_from_time
from clasp.streaming.inbox import read_job_turnaround


def test_a_spring_night_in_new_york(spark):
    times = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 01:00:00.5' AS submitted_at, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS missing_hour, "
                      "TIMESTAMP_NTZ '2024-03-10 04:00:00.5' AS written_at")
    root = os.path.join(tempfile.mkdtemp(prefix="clasp-test-"), "turnaround")
    times.select(F.lit("j").alias("jobid"), "submitted_at", F.lit(1).cast("bigint").alias("part_files"), "written_at").write.parquet(f"{root}/jobs")
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert times.select(job_id_from_time("missing_hour")).first()[0] == "20240310023000"
            assert read_job_turnaround(spark, root).first()["seconds"] == 10_800
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
