"""The result table: one catalog table partitioned by job id.

Each job's rows live in their own ``jobid=<id>`` partition, so rewriting a job
replaces that partition only.  A static partition overwrite clears the job even
when its new result is empty; a batch of jobs is written with a dynamic
partition overwrite, which commits the new files before the old ones go.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _quote(value: str) -> str:
    """A SQL string literal; job ids are arbitrary strings."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class ResultTable:
    """A Parquet table partitioned by ``jobid`` at ``location``."""

    def __init__(self, spark: SparkSession, location: str, columns: str, name: str | None = None, fresh: bool = False):
        """``fresh=True`` promises that ``location`` holds no data yet (a new folder)."""
        self.spark = spark
        self._maybe_stale = not fresh
        self.location = location
        self.columns = columns
        self.name = name or f"clasp_results_{uuid.uuid4().hex[:10]}"
        if not _NAME.match(self.name):
            raise ValueError(f"invalid table name {self.name!r}")
        self.data_columns = [c.strip().split()[0] for c in columns.split(",")]

    def create(self) -> "ResultTable":
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}, jobid STRING) "
            f"USING parquet PARTITIONED BY (jobid) LOCATION {_quote(self.location)}"
        )
        return self

    def read(self) -> DataFrame:
        self.spark.sql(f"REFRESH TABLE {self.name}")
        return self.spark.table(self.name)

    def overwrite_job(self, rows: DataFrame, job_id: str) -> None:
        """Replace job ``job_id`` with ``rows`` (possibly empty); other jobs stay."""
        self._maybe_stale = True
        view = f"_clasp_rows_{uuid.uuid4().hex[:10]}"
        rows.select(*self.data_columns).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} PARTITION (jobid = {_quote(job_id)}) "
                f"SELECT {', '.join(self.data_columns)} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def overwrite_jobs(self, rows: DataFrame, jobs: DataFrame | list[str] | None = None) -> None:
        """Replace every job present in ``rows``; with ``jobs``, also clear those of
        them that now have no rows (given as a DataFrame with ``jobid`` or a list)."""
        (
            rows.select(*self.data_columns, "jobid")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .insertInto(self.name)
        )
        # A table that held nothing before this write has no old partitions to clear.
        check = self._maybe_stale
        self._maybe_stale = True
        if jobs is not None and check:
            if isinstance(jobs, DataFrame):
                wanted = jobs.select("jobid")
            else:
                wanted = self.spark.createDataFrame([(j,) for j in jobs], "jobid STRING")
            # Only jobs that still hold rows but got an empty result need clearing;
            # each takes one static partition overwrite.
            stale = (
                self.read().select("jobid").distinct()
                .join(wanted, "jobid", "left_semi")
                .join(rows.select("jobid").distinct(), "jobid", "left_anti")
            )
            empty = self.spark.createDataFrame([], self.columns)
            for r in stale.collect():
                self.overwrite_job(empty, r["jobid"])

    def file_counts(self) -> DataFrame:
        """Data files per job, from the files the table scan would read."""
        files = self.read().select("jobid", F.input_file_name().alias("f")).distinct()
        return files.groupBy("jobid").agg(F.count(F.lit(1)).alias("files"))

    def compact(self, staging_dir: str, max_files: int = 1) -> DataFrame:
        """Rewrite each job into at most ``max_files`` files without changing a row.

        The rows are first written to ``staging_dir`` in their new layout and
        counted per job; only when every count matches does a dynamic partition
        overwrite swap the new files in, retiring the originals last.
        """
        if max_files < 1:
            raise ValueError("max_files must be at least 1")
        current = self.read()
        salt = F.pmod(F.xxhash64(*self.data_columns), F.lit(max_files))
        (
            current.repartition("jobid", salt)
            .write.mode("errorifexists")
            .partitionBy("jobid")
            .parquet(staging_dir)
        )
        staged = self.spark.read.schema(f"{self.columns}, jobid STRING").parquet(staging_dir)
        before = current.groupBy("jobid").agg(F.count(F.lit(1)).alias("n"))
        after = staged.groupBy("jobid").agg(F.count(F.lit(1)).alias("n2"))
        mismatched = (
            before.join(after, "jobid", "full_outer")
            .where(~F.coalesce(F.col("n"), F.lit(-1)).eqNullSafe(F.coalesce(F.col("n2"), F.lit(-1))))
            .limit(1)
            .count()
        )
        if mismatched:
            raise RuntimeError("compacted copy does not match the table; originals kept")
        (
            staged.repartition("jobid", salt)
            .select(*self.data_columns, "jobid")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .insertInto(self.name)
        )
        return self.read()
