"""Reading and preparing the review corpus: splits, cleaning, limits, staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.functions import text as T
from clasp.operators.model import classify, load_model
from clasp.operators.prepare import first_rows, ranked_longest, tag_job
from clasp.session import new_work_dir
from clasp.sources.datasets import scan_dataset, scan_splits
from clasp.sources.tables import read_table


def _corpus(spark, base_dir):
    return read_table(spark, base_dir, "review_corpus")


def _per_row(spark, base_dir, fn) -> DataFrame:
    return _corpus(spark, base_dir).select("row_id", fn("text").alias("result"))


def strip_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts with web addresses deleted."""
    return _per_row(spark, base_dir, T.strip_urls)


def strip_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts with single-line markup tags deleted."""
    return _per_row(spark, base_dir, T.strip_tags)


def ascii_letters_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts reduced to ASCII letters and white space."""
    return _per_row(spark, base_dir, T.ascii_letters_only)


def squeeze_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts with white-space runs collapsed to one space and trimmed."""
    return _per_row(spark, base_dir, T.squeeze_whitespace)


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts with their cleaned form in ``cleaned_text``."""
    return _corpus(spark, base_dir).select("row_id", "text", T.clean_text("text").alias("cleaned_text"))


def scan_dataset_splits(spark: SparkSession, base_dir: str, dataset: str = "filmreviews") -> DataFrame:
    """Every split of a dataset as one corpus: row_id, split, text."""
    return scan_dataset(_corpus(spark, base_dir), dataset)


def scan_chosen_splits(
    spark: SparkSession, base_dir: str, dataset: str = "filmreviews", splits: list[str] | None = None
) -> DataFrame:
    """Only the chosen splits (default ``test``); an unknown split fails."""
    return scan_splits(_corpus(spark, base_dir), dataset, splits if splits is not None else ["test"])


def tag_rows_with_job(
    spark: SparkSession, base_dir: str, dataset: str = "filmreviews", job_id: str = "0011234"
) -> DataFrame:
    """A dataset's rows tagged with a job id kept exactly as given."""
    return tag_job(scan_dataset(_corpus(spark, base_dir), dataset), job_id)


def first_rows_limit(spark: SparkSession, base_dir: str, dataset: str = "filmreviews", n: int = 50) -> DataFrame:
    """The ``n`` rows of a dataset with the smallest row ids, for a trial run."""
    rows = _corpus(spark, base_dir).where(F.col("dataset") == F.lit(dataset)).select("row_id", "text")
    return first_rows(rows, n, ["row_id"])


def longest_texts(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` texts with the most characters across all datasets."""
    ranked = ranked_longest(_corpus(spark, base_dir).select("row_id", "dataset", "text"), k)
    return ranked.select("rank", "row_id", "dataset", "n_chars")


def approx_text_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per dataset.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so no dataset's lengths are gathered in one place; every value
    returned is a length that occurs, with rank error about 1/``accuracy``.
    """
    q = F.percentile_approx(F.length("text").cast("bigint"), [0.5, 0.9, 0.99], accuracy)
    per = _corpus(spark, base_dir).where(F.col("text").isNotNull()).groupBy("dataset").agg(q.alias("q"))
    return per.select(
        "dataset",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def trial_run_fifty_rows(
    spark: SparkSession, base_dir: str, dataset: str = "filmreviews", job_id: str = "trial-run", n: int = 50
) -> DataFrame:
    """Notebook trial: first rows of a dataset, cleaned text, raw-text label, job id."""
    model = load_model(spark, base_dir, 1)
    rows = first_rows_limit(spark, base_dir, dataset, n)
    rows = rows.withColumn("cleaned_text", T.clean_text("text"))
    labelled = classify(rows, model, "text", "prediction")
    return tag_job(labelled, job_id).select("row_id", "text", "cleaned_text", "prediction", "jobid")


def stage_corpus(spark: SparkSession, base_dir: str, dataset: str = "filmreviews") -> DataFrame:
    """Snapshot a dataset's (row_id, text) to the work folder and read it back.

    The snapshot is Parquet, which keeps every character and the difference
    between NULL and the empty string; it is written below the session's
    checkpoint folder, never next to the input.
    """
    target = new_work_dir(spark, "staged") + "/corpus"
    rows = _corpus(spark, base_dir).where(F.col("dataset") == F.lit(dataset)).select("row_id", "text")
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema("row_id BIGINT, text STRING").parquet(target)
