"""Uploaded CSV files: parsing, missing values, validation and reject reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.operators import uploads as U
from clasp.operators.parallel import spread
from clasp.plans.pipelines import upload_inputs, upload_records
from clasp.sources.csvfiles import parse_part_files, parse_upload_files
from clasp.sources.tables import read_table


def _parsed(spark, base_dir, keep=None) -> DataFrame:
    return parse_upload_files(spread(read_table(spark, base_dir, "upload_files")), keep)


def parse_upload_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data record of every upload, with the field under the text header."""
    return U.data_records(_parsed(spark, base_dir)).select(
        "file_id", "record_no", "n_fields", "header_fields", "text"
    )


def null_token_to_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload texts with whole-field missing-value tokens turned into NULL."""
    records = U.data_records(_parsed(spark, base_dir))
    return records.select("file_id", "record_no", U.to_missing(F.col("text")).alias("text"))


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload records of the header's shape with no missing field."""
    records = U.complete_records(U.data_records(_parsed(spark, base_dir)))
    return records.select("file_id", "record_no", "text")


def validate_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data record with ok and the reason it is rejected, if it is."""
    checked = U.validate(U.data_records(_parsed(spark, base_dir)))
    return checked.select("file_id", "record_no", "ok", "reason")


def upload_rejects_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: status and records accepted, rejected for shape or dropped."""
    return U.rejects_summary(_parsed(spark, base_dir, ["file_id", "path"]))


def scan_result_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every part file, retry leftovers included."""
    parts = parse_part_files(spread(read_table(spark, base_dir, "result_parts")))
    return parts.select("part_file_id", "line_no", "text", "label", F.col("jobid_field").alias("jobid"))


def rejected_upload_records(spark: SparkSession, base_dir: str, job_ids: list[str] | None = None) -> DataFrame:
    """Per own job, the records of its upload that classification sets aside.

    The upload is the one the upload job reads (the job's latest delivery), and
    the rules are the same: the file has no text column, the record's field
    count differs from the header's, or a field is missing.  Each row keeps the
    record's raw fields, so the submitter can correct and resend exactly those
    records.  The upload job writes the same records to its rejects table.
    """
    records = upload_records(upload_inputs(spark, base_dir, job_ids))
    return records.where(F.col("reason").isNotNull() & (F.col("record_no") > 0)).select(
        F.col("job_id").alias("jobid"), "file_id", "record_no", "reason", "fields"
    )
