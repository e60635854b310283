"""How many texts jobs share, from one small stored summary per job.

A summary holds the ``SUMMARY_SIZE`` smallest hashes of a job's distinct texts.  Hashes spread
evenly, so below the lower of two jobs' largest kept hashes, both summaries are complete: the
hashes found in both there, scaled by the part of the range they cover, estimate the overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept of a job.  The standard error of an overlap is at most 1.6% of the two jobs' distinct
#: texts.  Spark drops larger hashes before the shuffle only for limits up to 1,000.
SUMMARY_SIZE = 1000
#: Hashes are 62 bits wide and never negative.
HASH_RANGE = 1 << 62


def _smallest(hashes: DataFrame) -> DataFrame:
    """One summary per job from rows of ``jobid`` and ``hash``."""
    order = F.row_number().over(Window.partitionBy("jobid").orderBy("hash"))
    kept = hashes.distinct().withColumn("place", order).where(F.col("place") <= SUMMARY_SIZE)
    return kept.groupBy("jobid").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))


def summarise_jobs(rows: DataFrame) -> DataFrame:
    """``jobid`` and ``hashes`` of every job in ``rows``; NULL jobs and NULL texts are left out."""
    known = rows.where(F.col("jobid").isNotNull() & F.col("text").isNotNull())
    return _smallest(known.select("jobid", F.shiftrightunsigned(F.xxhash64("text"), 2).alias("hash")))


def add_job_summaries(rows: DataFrame, path: str) -> None:
    """Append the summaries of the jobs in ``rows`` to the store at ``path``; earlier ones are not read.

    Adding the same rows again changes no estimate, so a stopped run can be repeated.
    """
    summarise_jobs(rows).write.mode("append").parquet(path)


def shared_texts(summaries: DataFrame) -> DataFrame:
    """``jobid_a``, ``jobid_b`` and the estimated number of distinct texts in both, for jobs that share any.

    Several summaries of one job, from rows added at different times, count as one.
    """
    merged = _smallest(summaries.select("jobid", F.explode("hashes").alias("hash")))
    limit = F.when(F.size("hashes") < SUMMARY_SIZE, F.lit(HASH_RANGE)).otherwise(F.array_max("hashes"))
    side = lambda name: merged.select(
        F.col("jobid").alias(f"jobid_{name}"), limit.alias(f"limit_{name}"), F.explode("hashes").alias("hash"))
    within = F.least("limit_a", "limit_b")
    # The hash at the limit itself only marks how far a full summary reaches.
    common = side("a").join(side("b"), "hash").where((F.col("jobid_a") < F.col("jobid_b")) & (F.col("hash") < within))
    return common.groupBy("jobid_a", "jobid_b").agg(
        F.round(F.count("*") * (F.lit(float(HASH_RANGE)) / F.first(within))).cast("bigint").alias("shared"))
