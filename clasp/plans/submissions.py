"""Job bookkeeping over submissions, uploads, part files and the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.functions import jobs as J
from clasp.sources.tables import read_table

# Bucket of the object store the service publishes to.
BUCKET = "svc-bucket"


def job_id_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job id of every uploaded file, from its file name."""
    files = read_table(spark, base_dir, "upload_files")
    return files.select("file_id", "path", J.job_id_from_path("path").alias("jobid"))


def job_id_from_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each submission time as a 14-digit id, and whether it is the recorded id."""
    subs = read_table(spark, base_dir, "submissions")
    time_id = J.job_id_from_time("submitted_at")
    return subs.select("submission_id", time_id.alias("time_id"), (time_id == F.col("job_id")).alias("matches"))


def job_paths(spark: SparkSession, base_dir: str, bucket: str = BUCKET) -> DataFrame:
    """Staged-input path, result folder and merged-result path per submission."""
    subs = read_table(spark, base_dir, "submissions")
    return subs.select(
        "submission_id",
        J.staged_path("source", "job_id", "dataset_name", "file_path", bucket).alias("staged_path"),
        J.result_folder("job_id", bucket).alias("result_folder"),
        J.merged_path("job_id", bucket).alias("merged_path"),
    )


def daily_submission_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions, distinct jobs and history-bound submissions per day and source."""
    subs = read_table(spark, base_dir, "submissions")
    return subs.groupBy(F.to_date("submitted_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_if(F.col("write_db")).alias("to_history"),
    )


def job_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job ids shared by several submissions, which overwrite each other."""
    subs = read_table(spark, base_dir, "submissions")
    grouped = subs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct(F.coalesce("dataset_name", "file_path")).alias("inputs"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    )
    return grouped.where(F.col("submissions") >= 2)


def jobs_missing_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per submitted job: is the upload there, how many parts, how many history rows.

    Every side is reduced to one row per job id before the joins, so the joins
    shuffle job-sized counts, never texts.
    """
    subs = read_table(spark, base_dir, "submissions")
    jobs = subs.groupBy("job_id").agg(F.max((F.col("source") == "own").cast("int")).alias("_own"))
    uploads = (
        read_table(spark, base_dir, "upload_files")
        .select(F.col("path").alias("_path"))
        .where(F.col("_path").startswith("streamlit-data/"))
        .distinct()
    )
    parts = (
        read_table(spark, base_dir, "result_parts")
        .select(J.result_folder_job("path").alias("_job"))
        .where(F.col("_job") != "")
        .groupBy("_job")
        .agg(F.count(F.lit(1)).alias("part_files"))
    )
    history = (
        read_table(spark, base_dir, "prediction_history")
        .where(F.col("jobid").isNotNull())
        .groupBy(F.col("jobid").alias("_hjob"))
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    expected_upload = F.concat(F.lit("streamlit-data/"), F.col("job_id"), F.lit("_test.csv"))
    out = (
        jobs.join(uploads, expected_upload == F.col("_path"), "left")
        .join(parts, F.col("job_id") == F.col("_job"), "left")
        .join(history, F.col("job_id") == F.col("_hjob"), "left")
    )
    return out.select(
        "job_id",
        F.when(F.col("_own") == 1, F.col("_path").isNotNull()).alias("upload_present"),
        F.coalesce("part_files", F.lit(0)).cast("bigint").alias("part_files"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
    )
