"""The streams over the uploads, submissions and part files of a folder of tables.

Each function reads its tables as streams up to their present end and returns the result so far.
A service keeps the stream of ``clasp.streaming.inbox`` running instead, with a lasting ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clasp.operators.model import load_model
from clasp.session import new_work_dir
from clasp.sources.tables import table_path
from clasp.streaming import inbox


def _arrivals(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    # A pattern, since a stream's plain path must be a folder and a table may be a single file.
    return inbox.read_arrivals(spark, table_path(base_dir, table).removesuffix("t") + "[t]", table)


def inbox_stream_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the inbox files, labelled; a path delivered again adds nothing."""
    root = new_work_dir(spark, "inbox")
    inbox.start_inbox_classify(_arrivals(spark, base_dir, "upload_files"), root, load_model(spark, base_dir, 1)).awaitTermination()
    return inbox.read_inbox_rows(spark, root).select("jobid", "path", "record_no", "text", "label")


def stream_job_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and classified records of each inbox job."""
    root = new_work_dir(spark, "inbox-counts")
    inbox.start_job_row_counts(_arrivals(spark, base_dir, "upload_files"), root).awaitTermination()
    return inbox.read_job_row_counts(spark, root)


def stream_hourly_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbox labels for each hour of file creation, late files included."""
    root = new_work_dir(spark, "inbox-hours")
    model = load_model(spark, base_dir, 1)
    inbox.start_hourly_label_counts(_arrivals(spark, base_dir, "upload_files"), root, model).awaitTermination()
    return inbox.read_hourly_label_counts(spark, root)


def stream_redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths delivered more than once, and whether their contents agree."""
    root = new_work_dir(spark, "redeliveries")
    inbox.start_redelivery_report(_arrivals(spark, base_dir, "upload_files"), root).awaitTermination()
    return inbox.read_redelivered(spark, root)


def stream_job_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from each job's first submission to its last result file."""
    root = new_work_dir(spark, "turnaround")
    submissions, parts = (_arrivals(spark, base_dir, name) for name in ("submissions", "result_parts"))
    inbox.start_job_turnaround(submissions, parts, root).awaitTermination()
    return inbox.read_job_turnaround(spark, root)
