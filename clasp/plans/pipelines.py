"""End-to-end classification jobs with their sinks.

A job reads its input, validates it, labels it with the job's model, writes
the labelled rows to the result table (replacing only that job), exports one
CSV per job and, when asked, appends the rows to the history table.  Input,
validation, inference and tagging form one lazy plan; the export and the
history append read the written result, so the model runs once per row.

``steps`` chooses how far a run goes (``write``, ``export``, ``history``); every
step is idempotent, so a run that stopped after any step can simply be run
again to the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.operators import uploads as U
from clasp.operators.model import ModelSet, classify_by_model, load_models
from clasp.operators.parallel import balance, spread
from clasp.operators.prepare import tag_job
from clasp.session import new_work_dir
from clasp.sinks.csv_export import write_csv_per_job
from clasp.sinks.history_store import HistoryStore
from clasp.sinks.results import ResultTable
from clasp.sources.csvfiles import parse_upload_files
from clasp.sources.datasets import scan_splits
from clasp.sources.tables import read_table

ALL_STEPS = ("write", "export", "history")
DATASET_COLUMNS = "row_id BIGINT, split STRING, text STRING, label STRING"
UPLOAD_COLUMNS = "record_no BIGINT, text STRING, label STRING"
EXPORT_COLUMNS = ["text", "label", "jobid"]
REJECT_COLUMNS = "file_id BIGINT, record_no BIGINT, reason STRING, fields ARRAY<STRING>"


class JobFailed(RuntimeError):
    """A job was refused before any classification (bad input)."""


@dataclass
class JobSinks:
    """Where a family of jobs publishes: result table, exports, history, rejects, label summaries."""

    results: ResultTable
    export_dir: str
    history: HistoryStore
    rejects: ResultTable
    summaries: ResultTable

    @classmethod
    def create(cls, spark: SparkSession, base_dir: str, columns: str, root: str | None = None) -> "JobSinks":
        root = root or new_work_dir(spark, "jobs")
        results = ResultTable(spark, f"{root}/results", columns, fresh=True).create()
        history = HistoryStore(spark, read_table(spark, base_dir, "prediction_history"), f"{root}/history")
        rejects = ResultTable(spark, f"{root}/rejects", REJECT_COLUMNS, fresh=True)
        summaries = ResultTable(spark, f"{root}/summaries", "label STRING, rows BIGINT", fresh=True)
        return cls(results, f"{root}/exports", history, rejects, summaries)


def latest_submission(subs: DataFrame, source: str | None = None) -> DataFrame:
    """Per job id, the latest submission, or that of ``source`` (by submitted_at, then submission_id).

    A max over a struct led by the ordering keys, so resubmissions of one job
    are combined map-side instead of being sorted together in one task.
    """
    rest = [c for c in subs.columns if c not in ("job_id", "submitted_at", "submission_id")]
    latest = F.max(F.struct("submitted_at", "submission_id", *rest)).alias("_s")
    picked = (subs if source is None else subs.where(F.col("source") == F.lit(source))).groupBy("job_id").agg(latest)
    return picked.select("job_id", *[F.col(f"_s.{c}").alias(c) for c in subs.columns if c != "job_id"]).select(
        *subs.columns
    )


# ---------------------------------------------------------------- dataset jobs


def dataset_job_rows(spark: SparkSession, base_dir: str, job_id: str) -> DataFrame:
    """Labelled rows of an ``hf`` job (lazy): jobid, row_id, split, text, label.

    Fails before classifying when the dataset or a requested split is unknown.
    """
    subs = read_table(spark, base_dir, "submissions").where(F.col("job_id") == F.lit(job_id))
    found = latest_submission(subs, "hf").collect()
    if not found:
        raise JobFailed(f"no hf submission for job {job_id!r}")
    sub = found[0]
    corpus = read_table(spark, base_dir, "review_corpus")
    try:
        rows = scan_splits(corpus, sub["dataset_name"], sub["splits"])
    except ValueError as err:
        raise JobFailed(str(err)) from err
    models = load_models(spark, base_dir, [sub["model_id"]])
    labelled = classify_by_model(spread(rows).withColumn("_model", F.lit(sub["model_id"])), models, "_model")
    return tag_job(labelled.drop("_model"), job_id).select("jobid", "row_id", "split", "text", "label")


def run_dataset_job(
    spark: SparkSession, base_dir: str, job_id: str, sinks: JobSinks, steps=ALL_STEPS, if_job_exists: str = "skip"
) -> DataFrame:
    """Classify a named-dataset job and publish it with its rows per label; returns its stored rows."""
    if "write" in steps:
        rows = dataset_job_rows(spark, base_dir, job_id)
        sinks.results.overwrite_job(rows, job_id)
        sinks.summaries.create().overwrite_job(
            job_label_counts(sinks.results.read().where(F.col("jobid") == F.lit(job_id))), job_id)
    stored = sinks.results.read().where(F.col("jobid") == F.lit(job_id))
    if "export" in steps:
        job = spark.range(1).select(F.lit(job_id).alias("jobid"))
        write_csv_per_job(stored, sinks.export_dir, "jobid", "row_id", EXPORT_COLUMNS, jobs=job, replace_jobs=True)
    if "history" in steps:
        subs = read_table(spark, base_dir, "submissions").where(F.col("job_id") == F.lit(job_id))
        sub = latest_submission(subs, "hf").first()
        if sub is not None and sub["write_db"]:
            sinks.history.append(stored, ["jobid"], "row_id", if_job_exists)
    return stored.select("jobid", "row_id", "split", "text", "label")


# ----------------------------------------------------------------- upload jobs


def upload_inputs(spark: SparkSession, base_dir: str, job_ids: list[str] | None = None) -> DataFrame:
    """Per own job: the job's model, history flag and its latest upload's content.

    The latest delivery of ``streamlit-data/<job>_test.csv`` is chosen on file
    metadata first (latest arrived_at, then largest file_id), so file contents
    are not shuffled to make the choice.
    """
    subs = latest_submission(read_table(spark, base_dir, "submissions"), "own")
    if job_ids is not None:
        subs = subs.where(F.col("job_id").isin(list(job_ids)))
    jobs = subs.select(
        "job_id", "model_id", "write_db",
        F.concat(F.lit("streamlit-data/"), F.col("job_id"), F.lit("_test.csv")).alias("path"),
    )
    files = spread(read_table(spark, base_dir, "upload_files"))
    # Redeliveries of one path are combined map-side (max over a struct).
    latest = (
        files.select("file_id", "path", "arrived_at")
        .join(jobs.select("path"), "path", "left_semi")
        .groupBy("path")
        .agg(F.max(F.struct("arrived_at", "file_id")).alias("_s"))
        .select(F.col("_s.file_id").alias("file_id"), "path")
    )
    chosen = files.join(latest.select("file_id"), "file_id", "left_semi").select("file_id", "path", "content")
    return chosen.join(jobs, "path")


def upload_records(inputs: DataFrame) -> DataFrame:
    """Parsed data records with a reject reason, and the header (record 0) of files without a text column."""
    parsed = parse_upload_files(inputs, ["job_id", "model_id", "file_id"])
    records = parsed.where((F.col("record_no") > 0) | F.col("text_index").isNull())
    return records.withColumn("reason", U.reject_reason()).withColumn(
        "reason",
        F.coalesce(F.col("reason"), F.when(U.has_missing_field(), F.lit("missing_field"))),
    )


def upload_job_rows(
    spark: SparkSession, base_dir: str, job_ids: list[str] | None = None, stage_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(labelled rows, rejected records) for own jobs.

    With ``stage_dir`` the parsed records are written there once, so the rows
    and the rejects are both read from that copy instead of parsing twice; the
    copy is read back in row-group splits, so a large file's records reach many
    scoring tasks.  Without it they are spread round-robin before scoring.
    """
    inputs = upload_inputs(spark, base_dir, job_ids)
    subs = latest_submission(read_table(spark, base_dir, "submissions"), "own")
    if job_ids is not None:
        subs = subs.where(F.col("job_id").isin(list(job_ids)))
    # Distinct model ids: a handful of small values.
    model_ids = [r["model_id"] for r in subs.select("model_id").distinct().collect()]
    records = upload_records(inputs)
    if stage_dir is not None:
        records.write.mode("errorifexists").parquet(stage_dir)
        records = spark.read.schema(records.schema).parquet(stage_dir)
        kept = records.where(F.col("reason").isNull())
    else:
        kept = balance(records.where(F.col("reason").isNull()))
    rejected = records.where(F.col("reason").isNotNull()).select(
        F.col("job_id").alias("jobid"), "file_id", "record_no", "reason", "fields"
    )
    if not model_ids:
        empty = spark.createDataFrame([], f"jobid STRING, {UPLOAD_COLUMNS}")
        return empty, rejected
    models = load_models(spark, base_dir, model_ids)
    labelled = classify_by_model(kept.select("job_id", "model_id", "record_no", "text"), models, "model_id")
    rows = labelled.select(F.col("job_id").alias("jobid"), "record_no", "text", "label")
    return rows, rejected


def run_upload_jobs(
    spark: SparkSession,
    base_dir: str,
    sinks: JobSinks,
    job_ids: list[str] | None = None,
    steps=ALL_STEPS,
    if_job_exists: str = "skip",
) -> DataFrame:
    """Validate, classify and publish own jobs (all of them by default).

    Rejected records go to the rejects table with their reason.  A job whose
    upload has no text column fails: its result is empty, and its header is kept
    there as record 0.  A rerun replaces all that the job published before, also
    when it now has no rows.  The set of jobs stays a DataFrame (semi-joins),
    never a list on the driver.  Returns the stored rows of the jobs run.
    """
    subs = latest_submission(read_table(spark, base_dir, "submissions"), "own")
    if job_ids is not None:
        subs = subs.where(F.col("job_id").isin(list(job_ids)))
    jobs = subs.select(F.col("job_id").alias("jobid"))
    if "write" in steps:
        rows, rejected = upload_job_rows(spark, base_dir, job_ids, new_work_dir(spark, "parsed"))
        sinks.rejects.create().overwrite_jobs(rejected, jobs)
        sinks.results.overwrite_jobs(rows, jobs)
    stored = sinks.results.read().join(jobs, "jobid", "left_semi")
    if "export" in steps:
        write_csv_per_job(stored, sinks.export_dir, "jobid", "record_no", EXPORT_COLUMNS, jobs=jobs, replace_jobs=True)
    if "history" in steps:
        to_db = subs.where(F.col("write_db")).select(F.col("job_id").alias("jobid"))
        publish = stored.join(to_db, "jobid", "left_semi")
        sinks.history.append(publish, ["jobid"], "record_no", if_job_exists)
    return stored.select("jobid", "record_no", "text", "label")


def job_label_counts(stored: DataFrame) -> DataFrame:
    """Job summary: rows per (jobid, label)."""
    return stored.groupBy("jobid", "label").agg(F.count(F.lit(1)).alias("rows"))


__all__ = [
    "ALL_STEPS",
    "JobFailed",
    "JobSinks",
    "ModelSet",
    "dataset_job_rows",
    "job_label_counts",
    "latest_submission",
    "run_dataset_job",
    "run_upload_jobs",
    "upload_inputs",
    "upload_job_rows",
]
