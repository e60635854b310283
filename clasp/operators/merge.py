"""Merging classification part files into one ordered result per job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clasp.functions.jobs import part_number, result_folder_job
from clasp.sources.csvfiles import parse_part_files


def winning_parts(parts: DataFrame) -> DataFrame:
    """Per (job, part number) the file that counts: latest written, then smallest id.

    A retried task can leave the same part twice; only one copy may count.  The
    choice is made on file metadata alone (no contents are shuffled), as a max
    over (written_at, -part_file_id), so the copies of one part are combined
    map-side however many there are.
    """
    meta = parts.select(
        "part_file_id",
        result_folder_job("path").alias("jobid"),
        part_number("path").alias("part_no"),
        "written_at",
    )
    best = F.max(F.struct("written_at", (-F.col("part_file_id")).alias("_neg_id"))).alias("_s")
    return meta.groupBy("jobid", "part_no").agg(best).select(
        (-F.col("_s._neg_id")).alias("part_file_id"), "jobid", "part_no"
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Records of the winning part files: jobid, part_no, line_no, text, label."""
    chosen = parts.join(winning_parts(parts), "part_file_id")
    return parse_part_files(chosen, ["jobid", "part_no"]).select("jobid", "part_no", "line_no", "text", "label")


def merged_order_key():
    """One increasing integer for (part_no, line_no) within a job."""
    return (F.col("part_no").cast("bigint") * F.lit(1 << 32) + F.col("line_no")).alias("_order")
