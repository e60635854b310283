"""Reports and upkeep over the cross-job history table of published predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clasp.functions.tokens import tokens
from clasp.operators import history as H
from clasp.operators.model import classify, load_model
from clasp.operators.ordinals import dense_ordinal
from clasp.operators.overlap import add_job_summaries, shared_texts
from clasp.session import new_work_dir, written_table
from clasp.sinks.history_store import HistoryStore
from clasp.sources.tables import read_table


def _history(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "prediction_history")


def _text_digests(history: DataFrame) -> DataFrame:
    """The history with a digest in place of each text, so that comparing texts shuffles few bytes."""
    return history.withColumn("text", F.sha2("text", 256))


def _latest_jobs(history: DataFrame, n: int) -> list[str]:
    """Jobs holding the ``n`` largest ids, newest first (a top-n of per-job maxima)."""
    per_job = history.where(F.col("jobid").isNotNull()).groupBy("jobid").agg(F.max("id").alias("last_id"))
    return [r["jobid"] for r in per_job.orderBy(F.col("last_id").desc()).limit(n).collect()]


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: history rows, distinct non-NULL jobs, rows with NULL text."""
    return _history(spark, base_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("jobid").alias("jobs"),
        F.count_if(F.col("text").isNull()).alias("null_texts"),
    )


def job_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job and label: rows and share of the job."""
    return H.label_summary(_history(spark, base_dir))


def history_job_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: size, id range, NULL texts and distinct texts."""
    return H.job_catalog(_history(spark, base_dir))


def approx_distinct_texts_per_job(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL texts per job.

    Partial sketches merge across partitions, so a large job costs a fixed-size
    sketch per task instead of a shuffle of its texts.
    """
    return _history(spark, base_dir).groupBy("jobid").agg(
        F.approx_count_distinct("text", rsd).cast("bigint").alias("approx_distinct")
    )


def number_job_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based, gap-free ordinal of each row within its job, in id order."""
    rows = _history(spark, base_dir).select("id", "jobid")
    return dense_ordinal(rows, ["jobid"], "id").select("id", "jobid", "ordinal")


def duplicate_job_appends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs appended more than once: rows, distinct pairs, copies.

    The (job, text, label) counts feed the per-job totals, the divisor test
    and the final join; they are written once to the work folder, so the
    history is scanned once instead of once per branch.
    """
    history = _text_digests(_history(spark, base_dir))
    pairs = written_table(H.pair_counts(history), "pair-counts")
    return H.duplicate_appends(history, pairs)


def dedupe_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete history rows so that each repeated job keeps a single copy; returns the rows deleted.

    The (job, text, label) counts feed the copies per job, the candidate
    divisors and the rows each pair keeps; they are written once to the work
    folder, and so is the small table of repeated jobs, so neither is
    recomputed once per branch of the plan.
    """
    history = _text_digests(_history(spark, base_dir))
    pairs = written_table(H.pair_counts(history), "pair-counts")
    repeated = written_table(H.job_copies(history, pairs).where(F.col("copies") >= 2), "repeated-jobs")
    surplus = written_table(H.rows_to_delete(history, pairs, repeated), "surplus-rows")
    HistoryStore(spark, _history(spark, base_dir), new_work_dir(spark, "history")).delete(surplus)
    return surplus


def label_conflicts_same_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts that received two or more distinct labels across the history.

    Texts are grouped by their digests, so that few bytes are shuffled.  The texts themselves are read for
    the conflicts alone, which are written first: so their size is known, and they are broadcast only if small.
    """
    rows = _history(spark, base_dir).where(F.col("text").isNotNull() & F.col("label").isNotNull())
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    per_text = rows.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count_distinct("jobid").alias("jobs"),
        F.count(F.lit(1)).alias("rows"),
    )
    conflicts = written_table(per_text.where(F.size("labels") >= 2), "label-conflicts")
    # One row shows the text; several do where an id is repeated.
    shown = rows.select("id", "digest", "text").join(
        conflicts.withColumnRenamed("digest", "_digest"),
        (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("first_id")))
    return shown.dropDuplicates(["digest"]).select("text", "labels", "jobs", "rows")


def fetch_job_rows(spark: SparkSession, base_dir: str, job_ids: list[str] | None = None) -> DataFrame:
    """History rows of chosen jobs, by exact job id (default: the two newest jobs).

    The id list becomes an ``IN`` filter on ``jobid``, pushed to the Parquet
    scan (and to partition pruning when the history is partitioned by job).
    """
    history = _history(spark, base_dir)
    ids = job_ids if job_ids is not None else _latest_jobs(history, 2)
    return history.where(F.col("jobid").isin(list(ids))).select("id", "jobid", "text", "label")


def preview_rows(
    spark: SparkSession, base_dir: str, job_id: str | None = None, n: int = 10, width: int = 40
) -> DataFrame:
    """First ``n`` rows of a job (default: the newest) with texts cut to ``width``."""
    history = _history(spark, base_dir)
    job = job_id if job_id is not None else _latest_jobs(history, 1)[0]
    rows = history.where(F.col("jobid") == F.lit(job)).orderBy("id").limit(n)
    return rows.select("id", F.substring("text", 1, width).alias("text_preview"), "label")


def run_consistency(
    spark: SparkSession, base_dir: str, job_a: str | None = None, job_b: str | None = None
) -> DataFrame:
    """Texts lost, added, duplicated or relabelled between two runs.

    By default the newest run is compared with the run before it.
    """
    history = _history(spark, base_dir)
    if job_a is None or job_b is None:
        newest, previous = _latest_jobs(history, 2)
        job_a, job_b = previous, newest
    return H.compare_runs(history, job_a, job_b)


def top_tokens_per_label(spark: SparkSession, base_dir: str, k: int = 20, spread: int = 64) -> DataFrame:
    """The ``k`` most frequent tokens among texts of each stored label.

    Tokens are exploded from a (label, text) projection and counted with a
    partial aggregate, so only one count per (label, token) and partition is
    shuffled.  The top-k then runs in two rounds: first within ``spread``
    hash slices of each label's vocabulary, then over the at most
    ``spread * k`` survivors per label.  The exact top-k of a label lies among
    its slices' top-k, and no task ever sorts a whole vocabulary.
    """
    rows = _history(spark, base_dir).where(F.col("text").isNotNull() & F.col("label").isNotNull())
    counts = (
        rows.select("label", F.explode(tokens("text")).alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    best_first = [F.col("occurrences").desc(), F.col("token")]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("token"), F.lit(spread)))
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("label", "_slice").orderBy(*best_first)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_slice")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*best_first)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("label", "rank", "token", "occurrences")


def history_label_drift(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """Per job: stored two-class labels that the current model would change.

    Repeated appends leave many copies of the same (job, text, label) row; the
    copies are counted first (a partial aggregate before the shuffle) and each
    distinct row is scored once, weighted by its count.  The model is the
    costly step, so scoring fewer rows outweighs the shuffle of the texts.
    """
    model = load_model(spark, base_dir, model_id)
    rows = _history(spark, base_dir).where(
        F.col("text").isNotNull() & F.col("label").isin("NEGATIVE", "POSITIVE")
    )
    copies = rows.groupBy("jobid", "text", "label").agg(F.count(F.lit(1)).alias("n"))
    relabelled = classify(copies, model, "text", "new_label")
    return (
        relabelled.groupBy("jobid")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("label") != F.col("new_label"), F.col("n")).otherwise(F.lit(0))).alias("differing"),
        )
        .withColumn("share", F.col("differing") / F.col("rows"))
    )


def shared_texts_between_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate how many texts any two jobs share, to find jobs that classified the same input again.

    One small summary per job is stored first; the estimates read nothing else.
    """
    store = new_work_dir(spark, "job-summaries")
    add_job_summaries(_history(spark, base_dir), store)
    return shared_texts(spark.read.parquet(store))
