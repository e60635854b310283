"""Erasing withdrawn jobs from copies of the service's stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.operators.erasure import STORES, erase_jobs
from clasp.session import new_work_dir
from clasp.sources.tables import read_table


def withdrawn_jobs(spark: SparkSession, base_dir: str, before: str = "2024-04-01") -> DataFrame:
    """Jobs with an upload submitted before a date."""
    submissions = read_table(spark, base_dir, "submissions")
    early = F.col("submitted_at") < F.lit(before).cast("timestamp_ntz")
    return submissions.where((F.col("source") == "own") & early).select(F.col("job_id").alias("jobid")).distinct()


def erase_withdrawn_jobs(spark: SparkSession, base_dir: str, job_ids: list[str] | None = None) -> DataFrame:
    """Every file and history row that erasing ``job_ids`` deletes or changes: store, item, removed, deleted.

    The default are the jobs of ``withdrawn_jobs``.  The stores are copied first, and the input tables stay.
    """
    root = new_work_dir(spark, "erasure")
    for store in STORES:
        read_table(spark, base_dir, store).write.parquet(f"{root}/stores/{store}")
    if job_ids is None:
        jobs = withdrawn_jobs(spark, base_dir)
    else:
        jobs = spark.createDataFrame([(job,) for job in job_ids], "jobid STRING")
    return erase_jobs(spark, f"{root}/stores", jobs, f"{root}/request")
