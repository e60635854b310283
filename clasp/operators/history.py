"""Upkeep of the cross-job history table: catalogues, repeated appends, dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clasp.operators.ordinals import dense_ordinal


def pair_counts(history: DataFrame) -> DataFrame:
    """Rows per (jobid, text, label); NULLs group like values."""
    return history.groupBy("jobid", "text", "label").agg(F.count(F.lit(1)).alias("n"))


def job_copies(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per job: rows, distinct (text, label) pairs, and copies.

    copies is the greatest common divisor of the pair counts, i.e. how many
    times the same result seems to have been appended.  It is found without
    gathering a job's pairs: the candidate divisors of the smallest pair count
    (at most a few hundred, from a square-root sweep) are joined to the distinct
    pair counts, and the largest candidate that divides every count wins.
    """
    pairs = pair_counts(history) if pairs is None else pairs
    jobs = pairs.groupBy("jobid").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.min("n").alias("m"),
    )
    root = F.floor(F.sqrt(F.col("m").cast("double"))).cast("bigint")
    small = F.filter(F.sequence(F.lit(1).cast("bigint"), root), lambda d: F.col("m") % d == 0)
    both = F.array_union(small, F.transform(small, lambda d: (F.col("m") / d).cast("bigint")))
    candidates = (
        jobs.where(F.col("m") >= 2)
        .select(F.col("jobid").alias("_cj"), F.explode(both).alias("d"))
        .where(F.col("d") >= 2)
    )
    fails = (
        pairs.select("jobid", "n").distinct().join(candidates, F.col("jobid").eqNullSafe(F.col("_cj")))
        .groupBy("_cj", "d")
        .agg(F.count_if(F.col("n") % F.col("d") != 0).alias("bad"))
    )
    best = fails.where(F.col("bad") == 0).groupBy("_cj").agg(F.max("d").alias("copies"))
    return (
        jobs.join(best, F.col("jobid").eqNullSafe(F.col("_cj")), "left")
        .select("jobid", "rows", "pairs", F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"))
    )


def duplicate_appends(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Jobs whose result seems appended more than once (copies >= 2).

    ``pairs`` (the pair counts of ``history``) may be passed in when already
    at hand, for example written once and read back.
    """
    return job_copies(history, pairs).where(F.col("copies") >= 2)


def rows_to_delete(
    history: DataFrame, pairs: DataFrame | None = None, repeated: DataFrame | None = None
) -> DataFrame:
    """History rows (id, jobid) to delete so each repeated job keeps one copy.

    Within a job with ``c`` copies, each (text, label) pair with ``n`` rows keeps
    its ``n / c`` rows with the smallest ids.  ``pairs`` (the pair counts of
    ``history``) and ``repeated`` (``duplicate_appends`` of it) may be passed in
    when already at hand, for example written once and read back.
    """
    pairs = pair_counts(history) if pairs is None else pairs
    repeated = job_copies(history, pairs).where(F.col("copies") >= 2) if repeated is None else repeated
    copies = repeated.select(F.col("jobid").alias("_cj"), "copies")
    # (jobid, text, label) -> n and copies, for the repeated jobs only: one row per pair.
    per_pair = pairs.join(copies, F.col("jobid").eqNullSafe(F.col("_cj"))).select(
        F.col("jobid").alias("_j"), F.col("text").alias("_t"), F.col("label").alias("_l"), "n", "copies"
    )
    keyed = history.join(
        per_pair,
        F.col("jobid").eqNullSafe(F.col("_j")) & F.col("text").eqNullSafe(F.col("_t")) & F.col("label").eqNullSafe(F.col("_l")),
    ).select("id", "jobid", "text", "label", "n", "copies")
    numbered = dense_ordinal(keyed, ["jobid", "text", "label"], "id", "_ord")
    return numbered.where(F.col("_ord") >= F.col("n") / F.col("copies")).select("id", "jobid")


def job_catalog(history: DataFrame) -> DataFrame:
    """Per job: rows, id range, NULL texts and distinct non-NULL texts."""
    return history.groupBy("jobid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count_if(F.col("text").isNull()).alias("null_texts"),
        F.count_distinct("text").alias("distinct_texts"),
    )


def label_summary(history: DataFrame) -> DataFrame:
    """Per (jobid, label): rows and the share of the job's rows."""
    counts = history.groupBy("jobid", "label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("jobid")))


def text_profile(history: DataFrame, job_id: str) -> DataFrame:
    """Per text of one job: rows and sorted distinct non-NULL labels."""
    rows = history.where(F.col("jobid") == F.lit(job_id))
    return rows.groupBy("text").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("label")).alias("labels")
    )


def compare_runs(history: DataFrame, job_a: str, job_b: str) -> DataFrame:
    """Texts lost, added, duplicated or relabelled between two runs."""
    a = text_profile(history, job_a).withColumnRenamed("n", "count_a").withColumnRenamed("labels", "labels_a")
    b = text_profile(history, job_b).withColumnRenamed("n", "count_b").withColumnRenamed("labels", "labels_b").withColumnRenamed("text", "text_b")
    joined = a.join(b, a["text"].eqNullSafe(b["text_b"]), "full_outer")
    count_a = F.coalesce("count_a", F.lit(0)).cast("bigint")
    count_b = F.coalesce("count_b", F.lit(0)).cast("bigint")
    labels_a = F.coalesce("labels_a", F.array().cast("array<string>"))
    labels_b = F.coalesce("labels_b", F.array().cast("array<string>"))
    out = joined.select(
        F.when(F.col("count_a").isNotNull(), F.col("text")).otherwise(F.col("text_b")).alias("text"),
        count_a.alias("count_a"),
        count_b.alias("count_b"),
        labels_a.alias("labels_a"),
        labels_b.alias("labels_b"),
    )
    return out.where((F.col("count_a") != F.col("count_b")) | (F.col("labels_a") != F.col("labels_b")))
