"""The inbox stream: classify each arriving CSV file exactly once, and keep running reports.

Deliveries arrive as rows (file_id, path, created_at, arrived_at, content).  Every micro-batch

1. picks the first delivery of each ``inbox/`` path from paths, times and ids alone, leaves out
   the paths that an earlier batch let through, and only then fetches the contents;
2. parses the files, drops incomplete or misshapen records and labels the rest with the model
   (the same code as the batch upload jobs);
3. writes its result to a folder of its own, ``batch=<n>``.

A batch that is run again after a stop overwrites its own folder, and the checkpoint names the
batch to resume with, so every file counts once.  Reports are kept as one partial summary for
each batch; sums, minima and maxima of these give the totals, however late a file arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clasp.functions.jobs import job_id_from_path, result_folder_job
from clasp.operators import uploads as U
from clasp.operators.model import LinearModel, classify
from clasp.operators.parallel import balance
from clasp.sources.csvfiles import parse_upload_files
from clasp.sources.tables import SCHEMAS

INBOX_PREFIX = "inbox/"
ROW_SCHEMA = "path STRING, created_at TIMESTAMP_NTZ, record_no BIGINT, text STRING, label STRING, batch BIGINT, jobid STRING"


def read_arrivals(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of ``table`` from the Parquet files at ``path`` (files, folders or a pattern)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def run_batches(
    arrivals: DataFrame, checkpoint_dir: str, process: Callable[[DataFrame, int], None], available_now: bool = True
) -> StreamingQuery:
    """Start ``process(batch, n)`` on every micro-batch; it may be called again for the last one after a stop."""
    writer = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def write_batch(rows: DataFrame, folder: str, number: int, *partition_by: str) -> None:
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/batch={number}")


def first_deliveries(batch: DataFrame, number: int, seen_dir: str) -> DataFrame:
    """The batch's files on ``inbox/`` paths that no earlier batch has seen, each path's first delivery.

    The paths let through are recorded below ``seen_dir``.  Contents are read only once the files
    are chosen, so copies of a path cost their metadata, however many there are.
    """
    spark = batch.sparkSession
    first = (
        batch.where(F.col("path").startswith(INBOX_PREFIX))
        .groupBy("path")
        .agg(F.min(F.struct("arrived_at", "file_id")).alias("first"))
        .select("path", "first.file_id")
    )
    if number > 0:
        seen = spark.read.schema("path STRING, file_id BIGINT, batch BIGINT").parquet(seen_dir)
        first = first.join(seen.where(F.col("batch") < number), "path", "left_anti")
    write_batch(first, seen_dir, number)
    chosen = spark.read.schema("path STRING, file_id BIGINT").parquet(f"{seen_dir}/batch={number}")
    return batch.join(chosen, ["path", "file_id"], "left_semi")


def inbox_records(first: DataFrame) -> DataFrame:
    """Parsed records of first deliveries: header row (record 0) and data rows.

    ``kept`` marks records that survive validation: the file has a text
    column, the record has the header's field count and no field is missing.
    """
    parsed = parse_upload_files(first, ["path", "created_at"])
    valid = (
        F.col("text_index").isNotNull()
        & (F.col("n_fields") == F.col("header_fields"))
        & ~U.has_missing_field()
    )
    return parsed.select(
        job_id_from_path("path").alias("jobid"),
        "path",
        "created_at",
        "record_no",
        ((F.col("record_no") > 0) & valid).alias("kept"),
        "text",
    )


def classified_inbox(records: DataFrame, model: LinearModel) -> DataFrame:
    """Kept records labelled with ``model``: jobid, path, created_at, record_no, text, label.

    The records of one file all leave the task that parsed it, so they are
    spread round-robin before scoring: a large file is scored by many tasks.
    """
    kept = records.where(F.col("kept")).drop("kept")
    return classify(balance(kept), model, key=["path", "record_no"])


def start_inbox_classify(deliveries: DataFrame, root: str, model: LinearModel, available_now: bool = True) -> StreamingQuery:
    """Classify the inbox into ``root``, a folder that a restarted stream must be given again."""

    def process(batch: DataFrame, number: int) -> None:
        rows = classified_inbox(inbox_records(first_deliveries(batch, number, f"{root}/seen")), model)
        # Few files for each job, and several tasks for a very large one.
        write_batch(rows.hint("rebalance", "jobid"), f"{root}/rows", number, "jobid")

    return run_batches(deliveries, f"{root}/checkpoint", process, available_now)


def read_inbox_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the classification stream has written; job ids stay strings."""
    return spark.read.schema(ROW_SCHEMA).parquet(f"{root}/rows").drop("batch")


def start_job_row_counts(deliveries: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Count files and kept records for each inbox job."""

    def process(batch: DataFrame, number: int) -> None:
        records = inbox_records(first_deliveries(batch, number, f"{root}/seen"))
        # Every file has one header row.
        counts = records.groupBy("jobid").agg(
            F.count_if(F.col("record_no") == 0).alias("files"), F.count_if(F.col("kept")).alias("records"))
        write_batch(counts, f"{root}/counts", number)

    return run_batches(deliveries, f"{root}/checkpoint", process, available_now)


def read_job_row_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = spark.read.schema("jobid STRING, files BIGINT, records BIGINT").parquet(f"{root}/counts")
    return counts.groupBy("jobid").agg(F.sum("files").alias("files"), F.sum("records").alias("records"))


def start_hourly_label_counts(deliveries: DataFrame, root: str, model: LinearModel, available_now: bool = True) -> StreamingQuery:
    """Count labels for each hour of file creation."""

    def process(batch: DataFrame, number: int) -> None:
        rows = classified_inbox(inbox_records(first_deliveries(batch, number, f"{root}/seen")), model)
        hour = F.window("created_at", "1 hour")["start"].alias("window_start")
        write_batch(rows.groupBy(hour, "label").agg(F.count("*").alias("rows")), f"{root}/counts", number)

    return run_batches(deliveries, f"{root}/checkpoint", process, available_now)


def read_hourly_label_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = spark.read.schema("window_start TIMESTAMP_NTZ, label STRING, rows BIGINT").parquet(f"{root}/counts")
    return counts.groupBy("window_start", "label").agg(F.sum("rows").alias("rows"))


def start_redelivery_report(deliveries: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Follow the deliveries of every path.  Contents are compared by their SHA-256 digests."""

    def process(batch: DataFrame, number: int) -> None:
        digest = F.coalesce(F.sha2("content", 256), F.lit(""))
        summary = batch.groupBy("path").agg(
            F.count("*").alias("deliveries"),
            F.min(F.struct("arrived_at", "file_id")).alias("first"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.min(digest).alias("least"),
            F.max(digest).alias("most"),
        )
        write_batch(summary, f"{root}/deliveries", number)

    return run_batches(deliveries, f"{root}/checkpoint", process, available_now)


def read_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """Paths delivered two or more times."""
    schema = (
        "path STRING, deliveries BIGINT, first STRUCT<arrived_at: TIMESTAMP_NTZ, file_id: BIGINT>, "
        "last_arrived_at TIMESTAMP_NTZ, least STRING, most STRING"
    )
    total = spark.read.schema(schema).parquet(f"{root}/deliveries").groupBy("path").agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first").alias("first"),
        F.max("last_arrived_at").alias("last_arrived_at"),
        (F.min("least") == F.max("most")).alias("same_content"),
    )
    return total.where(F.col("deliveries") >= 2).select(
        "path", "deliveries", F.col("first.file_id").alias("first_file_id"),
        F.col("first.arrived_at").alias("first_arrived_at"), "last_arrived_at", "same_content")


def start_job_turnaround(submissions: DataFrame, parts: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Follow each job from its submission to its last result file, whichever stream brings it first."""
    none = F.lit(None).cast("timestamp_ntz")
    events = submissions.select(F.col("job_id").alias("jobid"), "submitted_at", none.alias("written_at")).unionByName(
        parts.select(result_folder_job("path").alias("jobid"), none.alias("submitted_at"), "written_at"))

    def process(batch: DataFrame, number: int) -> None:
        write_batch(_turnaround(batch.withColumn("part_files", F.col("written_at").isNotNull().cast("bigint"))),
                    f"{root}/jobs", number)

    return run_batches(events, f"{root}/checkpoint", process, available_now)


def _turnaround(events: DataFrame) -> DataFrame:
    return events.groupBy("jobid").agg(
        F.min("submitted_at").alias("submitted_at"), F.sum("part_files").alias("part_files"),
        F.max("written_at").alias("written_at"))


def read_job_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Jobs with a submission and a result file, and the seconds between the first and the last of these."""
    schema = "jobid STRING, submitted_at TIMESTAMP_NTZ, part_files BIGINT, written_at TIMESTAMP_NTZ"
    jobs = _turnaround(spark.read.schema(schema).parquet(f"{root}/jobs"))
    # Both times are local ones without a zone, so they are subtracted as they are, not in the session's zone.
    seconds = F.expr("CAST(CAST(written_at - submitted_at AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    return jobs.where("submitted_at IS NOT NULL AND part_files > 0").select(
        "jobid", "submitted_at", "part_files", F.col("written_at").alias("last_written_at"), seconds.alias("seconds"))
