"""Classification jobs and their publishing steps, as reports over the input tables.

Each function runs real writes below the session's checkpoint folder (a fresh
sub-folder per call) and returns what was stored, read back.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clasp.functions.jobs import new_job_id, result_folder_job
from clasp.operators.merge import merge_parts, merged_order_key, winning_parts
from clasp.operators.model import classify, classify_by_model, load_model, load_models
from clasp.operators.ordinals import dense_ordinal
from clasp.operators.parallel import spread
from clasp.plans.pipelines import (
    DATASET_COLUMNS,
    UPLOAD_COLUMNS,
    JobFailed,
    JobSinks,
    job_label_counts,
    latest_submission,
    run_dataset_job,
    run_upload_jobs,
    upload_job_rows,
)
from clasp.session import discard, new_work_dir, written_table
from clasp.sinks.csv_export import read_csv_files, write_csv_per_job, write_single_csv
from clasp.sinks.history_store import HistoryStore
from clasp.sinks.jdbc import check_identifier
from clasp.sinks.results import ResultTable
from clasp.sources.datasets import scan_splits, split_from_file
from clasp.sources.large_csv import file_segments, parse_segments
from clasp.sources.tables import SCHEMAS, read_table

MERGED_SCHEMA = "jobid STRING, part_no INT, line_no BIGINT, text STRING, label STRING"


def _merged(spark: SparkSession, base_dir: str, work: str) -> DataFrame:
    """Merged part records, written once to ``work`` and read back (lineage cut)."""
    merge_parts(read_table(spark, base_dir, "result_parts")).write.mode("errorifexists").parquet(f"{work}/merged")
    return spark.read.schema(MERGED_SCHEMA).parquet(f"{work}/merged")


def merge_job_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge each job's part files into one ordered CSV per job; return the records.

    The merged CSVs are read back and their row count compared with the merged
    records before the result is returned.  Part files are not touched;
    ``retire_merged_parts`` removes them after the same check.
    """
    work = new_work_dir(spark, "merge")
    merged = _merged(spark, base_dir, work)
    write_csv_per_job(merged.select("*", merged_order_key()), f"{work}/csv", "jobid", "_order", ["text", "label", "jobid"])
    written = read_csv_files(spark, f"{work}/csv", "text STRING, label STRING, jobid STRING").count()
    expected = merged.count()
    if written != expected:
        raise RuntimeError(f"merged CSVs hold {written} rows, expected {expected}")
    return merged


def retire_merged_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish each job's merged result, then remove its part files from the work area.

    The work area is a copy of the part files that this run makes.  A job's files go last, and
    only if its published CSV holds as many rows as its parts; otherwise all of them stay.
    Returns one row per job: its part files, those superseded by a later copy, the rows
    published and the files left.
    """
    work = new_work_dir(spark, "retire")
    read_table(spark, base_dir, "result_parts").write.parquet(f"{work}/parts")
    parts = spark.read.schema(SCHEMAS["result_parts"]).parquet(f"{work}/parts")
    by_job = parts.withColumn("jobid", result_folder_job("path"))
    merged = written_table(merge_parts(parts), "merged")
    write_csv_per_job(merged.select("*", merged_order_key()), f"{work}/published", "jobid", "_order",
                      ["text", "label", "jobid"], jobs=by_job.select("jobid"))
    published = read_csv_files(spark, f"{work}/published", "text STRING, label STRING, jobid STRING")
    report = written_table(
        by_job.groupBy("jobid").agg(F.count("*").alias("part_files"))
        .join(winning_parts(parts).groupBy("jobid").agg(F.count("*").alias("counted")), "jobid")
        .join(merged.groupBy("jobid").agg(F.count("*").alias("expected")), "jobid", "left")
        .join(published.groupBy("jobid").agg(F.count("*").alias("merged_rows")), "jobid", "left")
        .fillna(0, ["expected", "merged_rows"]),
        "retired-jobs",
    )
    safe = report.where("merged_rows = expected")
    left = written_table(by_job.join(safe, "jobid", "left_anti"), "parts-left")
    discard(spark, f"{work}/parts")
    return report.join(left.groupBy("jobid").agg(F.count("*").alias("files_left")), "jobid", "left").select(
        "jobid", "part_files", (F.col("part_files") - F.col("counted")).alias("superseded"), "merged_rows",
        F.coalesce("files_left", F.lit(0).cast("bigint")).alias("files_left"))


def scan_merged_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one CSV per merged job and read every file back as strings."""
    work = new_work_dir(spark, "merged-scan")
    merged = _merged(spark, base_dir, work)
    write_csv_per_job(merged.select("*", merged_order_key()), f"{work}/csv", "jobid", "_order", ["text", "label", "jobid"])
    back = read_csv_files(spark, f"{work}/csv", "text STRING, label STRING, jobid STRING")
    return back.select("jobid", "row_no", "text", "label")


def download_export(spark: SparkSession, base_dir: str, job_id: str | None = None) -> DataFrame:
    """One job's merged result as a UTF-8 CSV with a leading unnamed 0-based index.

    The header is ``,text,label,jobid``.  Default job: the smallest job id among
    the merged results.
    """
    work = new_work_dir(spark, "download")
    merged = _merged(spark, base_dir, work)
    job = job_id if job_id is not None else merged.agg(F.min("jobid")).first()[0]
    rows = merged.where(F.col("jobid") == F.lit(job)).select("*", merged_order_key())
    indexed = dense_ordinal(rows, ["jobid"], "_order", "idx").select("idx", "text", "label", "jobid")
    out = f"{work}/download"
    write_csv_per_job(indexed, out, "jobid", "idx", ["idx", "text", "label", "jobid"], header=["", "text", "label", "jobid"])
    written = read_csv_files(spark, out, "idx BIGINT, text STRING, label STRING, jobid STRING").count()
    if written != indexed.count():
        raise RuntimeError("download file row count differs from the job's rows")
    return indexed


def _first_hf_job(spark: SparkSession, base_dir: str) -> str:
    subs = latest_submission(read_table(spark, base_dir, "submissions"), "hf")
    row = subs.orderBy(F.col("submitted_at").desc(), F.col("submission_id").desc()).select("job_id").first()
    if row is None:
        raise JobFailed("no hf submissions")
    return row["job_id"]


def classify_dataset_job(spark: SparkSession, base_dir: str, job_id: str | None = None) -> DataFrame:
    """Classify a submitted named dataset's chosen splits and publish them.

    Default job: the latest hf submission.  A job whose dataset or split is
    unknown fails before classification and yields no rows.
    """
    job = job_id if job_id is not None else _first_hf_job(spark, base_dir)
    sinks = JobSinks.create(spark, base_dir, DATASET_COLUMNS)
    try:
        return run_dataset_job(spark, base_dir, job, sinks)
    except JobFailed:
        return spark.createDataFrame([], "jobid STRING, row_id BIGINT, split STRING, text STRING, label STRING")


def classify_upload_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, classify and publish every own job's latest upload."""
    sinks = JobSinks.create(spark, base_dir, UPLOAD_COLUMNS)
    return run_upload_jobs(spark, base_dir, sinks)


def _two_jobs(stored: DataFrame) -> tuple[str, str]:
    jobs = [r["jobid"] for r in stored.select("jobid").distinct().orderBy("jobid").limit(2).collect()]
    if len(jobs) < 2:
        raise ValueError("need two jobs with results")
    return jobs[0], jobs[1]


def overwrite_job_partition(
    spark: SparkSession, base_dir: str, job_j: str | None = None, job_k: str | None = None
) -> DataFrame:
    """Write all upload jobs, rewrite job J, clear job K with an empty result; read back.

    Defaults: the two smallest job ids with results.
    """
    sinks = JobSinks.create(spark, base_dir, UPLOAD_COLUMNS)
    stored = run_upload_jobs(spark, base_dir, sinks, steps=("write",))
    if job_j is None or job_k is None:
        job_j, job_k = _two_jobs(stored)
    again = sinks.results.read().where(F.col("jobid") == F.lit(job_j)).drop("jobid")
    staged = new_work_dir(spark, "rewrite")
    again.write.parquet(staged)
    sinks.results.overwrite_job(spark.read.parquet(staged), job_j)
    sinks.results.overwrite_job(spark.createDataFrame([], UPLOAD_COLUMNS), job_k)
    return sinks.results.read().select("jobid", "record_no", "text", "label")


def compact_job_files(spark: SparkSession, base_dir: str, max_files: int = 1) -> DataFrame:
    """Compact each job's result files into at most ``max_files`` files; read back."""
    root = new_work_dir(spark, "compact")
    sinks = JobSinks.create(spark, base_dir, UPLOAD_COLUMNS, root)
    run_upload_jobs(spark, base_dir, sinks, steps=("write",))
    table = sinks.results.compact(f"{root}/staging", max_files)
    worst = sinks.results.file_counts().agg(F.max("files")).first()[0]
    if worst is not None and worst > max_files:
        raise RuntimeError(f"a job still has {worst} files")
    return table.select("jobid", "record_no", "text", "label")


def rerun_job_after_stop(spark: SparkSession, base_dir: str, job_id: str | None = None) -> DataFrame:
    """Run an upload job, stop after the result write, then run it again to the end.

    Default job: the smallest own job id with an upload.  Returns the job's rows
    in the result table afterwards; the history holds them once.
    """
    sinks = JobSinks.create(spark, base_dir, UPLOAD_COLUMNS)
    if job_id is None:
        first = run_upload_jobs(spark, base_dir, sinks, steps=("write",))
        job_id = first.select(F.min("jobid")).first()[0]
    else:
        run_upload_jobs(spark, base_dir, sinks, [job_id], steps=("write",))
    run_upload_jobs(spark, base_dir, sinks, [job_id])
    return sinks.results.read().where(F.col("jobid") == F.lit(job_id)).select("jobid", "record_no", "text", "label")


def append_job_to_history(spark: SparkSession, base_dir: str, if_job_exists: str = "skip") -> DataFrame:
    """Append merged job results to the history with gap-free new ids.

    Jobs already in the history add nothing (``skip``).  Running the same append
    again adds nothing either, which is checked before returning.
    """
    work = new_work_dir(spark, "append")
    merged = _merged(spark, base_dir, work)
    store = HistoryStore(spark, read_table(spark, base_dir, "prediction_history"), f"{work}/history")
    ordered = merged.select("jobid", "part_no", "line_no", "text", "label", merged_order_key())
    added = store.append(ordered, ["jobid"], "_order", if_job_exists)
    again = store.append(ordered, ["jobid"], "_order", "skip")
    if again.count():
        raise RuntimeError("a repeated append added rows")
    return added.select("id", "jobid", "text", "label")


def republish_reruns_to_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the history rows of every job with part files by its merged result; returns the whole history.

    Old rows go and new ones come in one commit, so a stopped run leaves the history as it was.
    """
    work = new_work_dir(spark, "republish")
    store = HistoryStore(spark, read_table(spark, base_dir, "prediction_history"), f"{work}/history")
    rerun = read_table(spark, base_dir, "result_parts").select(result_folder_job("path").alias("jobid"))
    store.replace_jobs(_merged(spark, base_dir, work).select("*", merged_order_key()), rerun, ["jobid"], "_order")
    return store.current().select("id", "jobid", "text", "label")


def labels_per_submitted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share per label of every submitted job's result, under the job's own model.

    A job that fails or has nothing to classify gives one row without a label.  A dataset is
    scored once for each model that jobs ask for, however many jobs share it.
    """
    jobs = latest_submission(read_table(spark, base_dir, "submissions")).withColumnRenamed("job_id", "jobid")
    named = jobs.where("source = 'hf'").select("jobid", "dataset_name", "splits", "model_id")
    models = load_models(spark, base_dir, [r[0] for r in named.select("model_id").distinct().collect()])
    corpus = spread(read_table(spark, base_dir, "review_corpus")).select(
        F.col("dataset").alias("dataset_name"), split_from_file("source_file").alias("split"), "text")
    asked = corpus.join(named.select("dataset_name", "model_id").distinct(), "dataset_name")
    counts = written_table(
        classify_by_model(asked, models).groupBy("dataset_name", "model_id", "split", "label").agg(F.count("*").alias("rows")),
        "dataset-labels")
    present = counts.groupBy("dataset_name").agg(F.collect_set("split").alias("present"))
    # A job that asks for a split its dataset lacks has failed.
    valid = named.join(present, "dataset_name").where(
        F.col("splits").isNull() | (F.size(F.array_except("splits", "present")) == 0))
    of_datasets = (
        valid.join(counts, ["dataset_name", "model_id"])
        .where(F.col("splits").isNull() | F.array_contains("splits", F.col("split")))
        .groupBy("jobid", "label").agg(F.sum("rows").alias("rows"))
    )
    uploaded, _ = upload_job_rows(spark, base_dir)
    of_uploads = job_label_counts(uploaded.join(jobs.where("source = 'own'"), "jobid", "left_semi"))
    found = jobs.select("jobid", "source").join(of_datasets.unionByName(of_uploads), "jobid", "left")
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("jobid"))
    return found.select("jobid", "source", "label", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), share.alias("share"))


def reliability_soak_run(
    spark: SparkSession, base_dir: str, dataset: str = "filmreviews", passes: int = 3, retries: int = 3
) -> DataFrame:
    """Classify one dataset's test split ``passes`` times under new job ids.

    Each pass writes its job to the result table and merges it into one CSV
    (no history append); its merged rows are then compared with pass 1 by
    row_id: rows lost, duplicated and relabelled.  A pass that fails, or stores
    another number of rows than the split has, is retried; its writes are partition overwrites, so a retry leaves no partial result.
    """
    root = new_work_dir(spark, "soak")
    table = ResultTable(spark, f"{root}/results", DATASET_COLUMNS).create()
    export = f"{root}/exports"
    expected = scan_splits(read_table(spark, base_dir, "review_corpus"), dataset, ["test"]).count()
    jobs = []
    for n in range(1, passes + 1):
        job = new_job_id()
        for attempt in range(retries):
            try:
                table.overwrite_job(_soak_rows(spark, base_dir, dataset, job), job)
                stored = table.read().where(F.col("jobid") == F.lit(job))
                if stored.count() != expected:
                    raise RuntimeError(f"pass {n} stored {stored.count()} of {expected} rows")
                write_csv_per_job(
                    stored, export, "jobid", "row_id", ["row_id", "text", "label", "jobid"], replace_jobs=True
                )
                break
            except Exception:
                if attempt == retries - 1:
                    raise
                time.sleep(1)
        jobs.append(job)
    merged = read_csv_files(spark, export, "row_id BIGINT, text STRING, label STRING, jobid STRING")
    per_id = merged.groupBy("jobid", "row_id").agg(
        F.count(F.lit(1)).alias("c"), F.array_sort(F.collect_set(F.struct("label"))).alias("labels")
    )
    first = per_id.where(F.col("jobid") == F.lit(jobs[0])).select("row_id", F.col("labels").alias("labels_1"))
    n_first = first.count()
    both = per_id.join(first, "row_id", "left")
    stats = both.groupBy("jobid").agg(
        F.sum("c").cast("bigint").alias("row_count"),
        (F.lit(n_first) - F.count_if(F.col("labels_1").isNotNull())).cast("bigint").alias("lost"),
        F.count_if(F.col("c") > 1).cast("bigint").alias("duplicated"),
        F.count_if(F.col("labels_1").isNotNull() & (F.col("labels") != F.col("labels_1")))
        .cast("bigint")
        .alias("relabelled"),
    )
    passes_df = spark.createDataFrame(list(enumerate(jobs, start=1)), "pass_no INT, jobid STRING")
    out = passes_df.join(stats, "jobid", "left")
    return out.select(
        "pass_no",
        "jobid",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("lost", F.lit(n_first)).cast("bigint").alias("lost"),
        F.coalesce("duplicated", F.lit(0)).cast("bigint").alias("duplicated"),
        F.coalesce("relabelled", F.lit(0)).cast("bigint").alias("relabelled"),
    )


def _soak_rows(spark: SparkSession, base_dir: str, dataset: str, job: str) -> DataFrame:
    """One soak pass: the dataset's test split labelled with model 1."""
    rows = scan_splits(read_table(spark, base_dir, "review_corpus"), dataset, ["test"])
    return classify(rows, load_model(spark, base_dir, 1)).select("row_id", "split", "text", "label")


def manage_history_table(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """Create the history table if missing, load it, list tables, then drop it.

    Returns one row per step: step, table, listed (the table appears in the
    catalog) and rows (its row count at that step, NULL once dropped).
    """
    table = check_identifier(name or f"prediction_history_{uuid.uuid4().hex[:8]}")
    location = new_work_dir(spark, "history-table").replace("'", "\\'")
    steps = []
    ddl = (
        f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, text STRING, label STRING, jobid STRING) "
        f"USING parquet PARTITIONED BY (jobid) LOCATION '{location}'"
    )
    spark.sql(ddl)
    spark.sql(ddl)  # a second create finds the table and leaves it alone

    def listed() -> bool:
        return any(t.name == table for t in spark.catalog.listTables())

    steps.append(("create", table, listed(), spark.table(table).count()))
    read_table(spark, base_dir, "prediction_history").select("id", "text", "label", "jobid").write.insertInto(table)
    steps.append(("load", table, listed(), spark.table(table).count()))
    spark.sql(f"DROP TABLE {table}")
    steps.append(("drop", table, listed(), None))
    return spark.createDataFrame(steps, "step STRING, table STRING, listed BOOLEAN, rows BIGINT")


def restore_history_from_export(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """Export the history as one CSV file, drop the history table, and rebuild it from the file alone.

    Many tasks read the file.  A row's new id is its place in the file, from 1, so the order of the old
    ids stays.  Returns the rebuilt table.
    """
    table = check_identifier(name or f"prediction_history_{uuid.uuid4().hex[:8]}")
    columns = "id BIGINT, text STRING, label STRING, jobid STRING"

    def create() -> None:
        location = new_work_dir(spark, "restored-history").replace("'", "\\'")
        # Not partitioned by job: folder names cannot tell an empty job id from a missing one.
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{location}'")

    create()
    read_table(spark, base_dir, "prediction_history").select("id", "text", "label", "jobid").write.insertInto(table)
    export = new_work_dir(spark, "history-export")
    write_single_csv(spark.table(table), export, "id", ["text", "label", "jobid"])
    spark.sql(f"DROP TABLE {table}")

    create()
    records = parse_segments(file_segments(spark, export), empty_is_null=True).where("record_no > 0")
    fields = [F.col("fields")[k].alias(c) for k, c in enumerate(("text", "label", "jobid"))]
    records.select(F.col("record_no").alias("id"), *fields).write.insertInto(table)
    return spark.table(table)
