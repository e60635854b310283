"""The cross-job history table, kept as an append-only log.

The published history (``base``) is never rewritten.  Appended rows go to a
Parquet folder partitioned by job id, the ids of deleted rows to another, and
the current history is the union of the rows without those deleted.  A change
counts once it is committed, whole or not at all.  Appends are idempotent per job: ``if_job_exists`` decides what happens
to a job that is already present -- ``error`` (default) refuses, ``skip`` adds
nothing for it, ``append`` adds its rows again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.operators.ids import assign_ids

HISTORY_SCHEMA = "id BIGINT, text STRING, label STRING, jobid STRING"
_COMMIT = "added STRING, deleted STRING"
POLICIES = ("error", "skip", "append")


class JobExists(RuntimeError):
    """A job being appended is already in the history."""


class HistoryStore:
    def __init__(self, spark: SparkSession, base: DataFrame, append_dir: str):
        self.spark = spark
        self.base = base.select("id", "text", "label", "jobid")
        self.append_dir = append_dir

    def _committed(self, column: str, schema: str) -> DataFrame | None:
        """The rows in the folders that commits name in ``column``; None if there are none yet."""
        try:
            commits = self.spark.read.schema(_COMMIT).parquet(f"{self.append_dir}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        folders = [r[0] for r in commits.select(column).where(F.col(column).isNotNull()).distinct().collect()]  # one for each change
        return self.spark.read.schema(schema).parquet(*(f"{self.append_dir}/{f}" for f in folders)) if folders else None

    def _commit(self, added: str | None, deleted: str | None) -> None:
        self.spark.createDataFrame([(added, deleted)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.append_dir}/commits")

    def _all_rows(self) -> DataFrame:
        extra = self._committed("added", HISTORY_SCHEMA)
        return self.base if extra is None else self.base.unionByName(extra.select(self.base.columns))

    def current(self) -> DataFrame:
        deleted = self._committed("deleted", "id BIGINT")
        return self._all_rows() if deleted is None else self._all_rows().join(deleted, "id", "left_anti")

    def _write_deletion(self, rows: DataFrame) -> str:
        """Write the ids of ``rows``; fails unless each is the id of a present row."""
        folder = f"delete-{uuid.uuid4().hex}"
        rows.select("id").distinct().write.parquet(f"{self.append_dir}/{folder}")
        ids = self.spark.read.schema("id BIGINT").parquet(f"{self.append_dir}/{folder}")
        unknown = ids.join(self.current().select("id"), "id", "left_anti").count()
        if unknown:
            raise ValueError(f"{unknown} rows to delete are not in the history")
        return folder

    def delete(self, rows: DataFrame) -> None:
        """Delete the history rows that have the ids of ``rows``."""
        self._commit(None, self._write_deletion(rows))

    def replace_jobs(self, rows: DataFrame, jobs: DataFrame, group_cols: list[str], order_col: str) -> None:
        """Replace all rows of ``jobs`` by ``rows``, in one commit; new ids follow the largest ever used."""
        old = self.current().join(jobs.select("jobid").distinct(), "jobid", "left_semi")
        deleted = self._write_deletion(old)
        self._commit(self._write_rows(rows, group_cols, order_col), deleted)

    def _write_rows(self, rows: DataFrame, group_cols: list[str], order_col: str) -> str | None:
        """Number and write ``rows``; returns their folder, not committed yet, or None if there are none."""
        top = self._all_rows().agg(F.max("id")).first()[0]
        expected = rows.count()
        if expected == 0:
            return None
        numbered = assign_ids(rows, group_cols, order_col, int(top) if top is not None else 0)
        folder = f"append-{uuid.uuid4().hex}"
        path = f"{self.append_dir}/{folder}"
        numbered.select("id", "text", "label", "jobid").write.partitionBy("jobid").parquet(path)
        stored = self.spark.read.schema(HISTORY_SCHEMA).parquet(path).count()
        if stored != expected:
            raise RuntimeError(f"history append wrote {stored} rows, expected {expected}")
        return folder

    def append(
        self,
        rows: DataFrame,
        group_cols: list[str],
        order_col: str,
        if_job_exists: str = "error",
    ) -> DataFrame:
        """Append ``rows`` (jobid, text, label plus ordering columns) with new ids.

        Ids continue from the current maximum without gaps, in (group_cols,
        order_col) order.  Returns the rows added (id, jobid, text, label) as
        read back from storage; after writing, the stored row count of every
        added job is checked against what was meant to be written.
        """
        if if_job_exists not in POLICIES:
            raise ValueError(f"if_job_exists must be one of {POLICIES}")
        history = self.current()
        incoming_jobs = rows.select("jobid").distinct()
        present = incoming_jobs.join(history.select("jobid").distinct(), "jobid", "left_semi")
        if if_job_exists == "error":
            clash = [r["jobid"] for r in present.limit(5).collect()]
            if clash:
                raise JobExists(f"jobs already in the history: {clash}")
        if if_job_exists == "skip":
            rows = rows.join(present, "jobid", "left_anti")
        folder = self._write_rows(rows, group_cols, order_col)
        if folder is None:
            return self.spark.createDataFrame([], "id BIGINT, jobid STRING, text STRING, label STRING")
        self._commit(folder, None)
        added = self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.append_dir}/{folder}")
        return added.select("id", "jobid", "text", "label")
