"""Appending job results to a SQL history table over JDBC.

JDBC writes commit per partition, so an interrupted append can leave a job
half written.  ``append_jobs_jdbc`` therefore compares, per job, the rows the
database already holds with the rows to write: a job whose stored count equals
its new count is complete and skipped; a job with a different, non-zero count
is half written and refused unless ``if_job_exists='append'``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clasp.session import written_table

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")


def check_identifier(name: str) -> str:
    """Table and column names are pasted into SQL, so only plain identifiers pass."""
    if not _IDENT.match(name):
        raise ValueError(f"invalid SQL identifier {name!r}")
    return name


def append_jobs_jdbc(
    rows: DataFrame,
    url: str,
    table: str = "prediction",
    properties: dict | None = None,
    if_job_exists: str = "error",
    batch_size: int = 10_000,
) -> DataFrame:
    """Append (text, label, jobid) rows; the database assigns ``id``.  Returns the jobs written."""
    check_identifier(table)
    props = dict(properties or {})
    spark = rows.sparkSession
    jobs = rows.groupBy("jobid").agg(F.count(F.lit(1)).alias("new_rows"))
    stored = (
        spark.read.jdbc(url, f"(SELECT jobid, COUNT(*) AS n FROM {table} GROUP BY jobid) c", properties=props)
        .select("jobid", F.col("n").cast("bigint").alias("stored_rows"))
    )
    status = jobs.join(stored, "jobid", "left")
    present = status.where(F.col("stored_rows").isNotNull())
    if if_job_exists == "error" and present.limit(1).count():
        raise RuntimeError("jobs already present in the history table")
    if if_job_exists == "skip":
        half = present.where(F.col("stored_rows") != F.col("new_rows")).limit(5).collect()
        if half:
            raise RuntimeError(f"half-written jobs need repair first: {[r['jobid'] for r in half]}")
        todo = status.where(F.col("stored_rows").isNull()).select("jobid")
    else:
        todo = status.select("jobid")
    todo = written_table(todo, "jobs-to-append")  # settled now: after the write every job is present
    to_write = rows.join(todo, "jobid", "left_semi").select("text", "label", "jobid")
    to_write.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=props)
    return todo
