"""CSV exports, one file per job, and reading them back without loss.

The dialect: a header line, ``"`` as quote and as its own escape (RFC 4180 doubling),
``\\n`` between records, an unquoted empty field for NULL and ``""`` for the empty string.
Blanks at either end of a field, and line ends inside quotes, are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clasp.session import discard, new_work_dir
from clasp.sinks.joined_files import can_join_files, join_files

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
#: The folder of rows without a job id, as Spark names it.
_NO_JOB = "__HIVE_DEFAULT_PARTITION__"


def write_csv_per_job(
    df: DataFrame,
    out_dir: str,
    job_col: str,
    order_col: str,
    columns: list[str],
    header: list[str] | None = None,
    jobs: DataFrame | None = None,
    replace_jobs: bool = False,
) -> None:
    """Write each job's rows, ordered by ``order_col``, as ``out_dir/job=<id>/part-*.csv``.

    ``header`` names the columns in the file if they differ; an empty name is an empty field.
    ``jobs`` (with ``job_col``) lists the jobs to publish; one without rows gets the header alone.
    With ``replace_jobs`` their earlier exports are replaced and other jobs' exports stay;
    otherwise ``out_dir`` must not exist yet.

    One file has one writer: a task sorts a job's rows, on disk where they exceed its memory, and streams
    them out, while other tasks write other jobs.  Spark puts the files in place once all are whole, so a
    stopped run leaves earlier exports as they were.
    """
    job = F.coalesce(F.col(job_col).cast("string"), F.lit(_NO_JOB)).alias("job")
    order = F.col(order_col).alias("_order")
    fields = [f"_{i}" for i in range(len(columns))]
    rows = df.select(job, F.lit(1).alias("_row"), order, *(F.col(c).cast("string").alias(f) for c, f in zip(columns, fields)))
    names = [F.lit(name or None).cast("string").alias(f) for name, f in zip(header or columns, fields)]
    heads = (df if jobs is None else jobs).select(job).distinct().select(
        "job", F.lit(0).alias("_row"), F.lit(None).cast(df.schema[order_col].dataType).alias("_order"), *names)
    (
        heads.unionByName(rows)
        .repartition("job")
        .sortWithinPartitions("job", "_row", "_order")
        .select("job", *fields)
        .write.mode("overwrite" if replace_jobs else "errorifexists")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_DIALECT, header="false", nullValue="", emptyValue='""')
        .partitionBy("job")
        .csv(out_dir)
    )


def write_single_csv(df: DataFrame, out_dir: str, order_col: str, columns: list[str]) -> None:
    """Write all rows, ordered by ``order_col``, as the only file in ``out_dir``, which must not exist yet.

    Many tasks write a stretch of the file each, and the stretches are then joined.  In a store that
    cannot join files, such as an object store, one task writes them all.
    """
    spark = df.sparkSession
    head = spark.range(1).select(
        F.lit(0).alias("_row"), F.lit(None).cast(df.schema[order_col].dataType).alias("_order"),
        *(F.lit(c).alias(c) for c in columns))
    rows = df.select(F.lit(1).alias("_row"), F.col(order_col).alias("_order"), *(F.col(c).cast("string") for c in columns))
    rows, joins = head.unionByName(rows), can_join_files(spark, out_dir)
    ordered = rows.orderBy("_row", "_order") if joins else rows.repartition(1).sortWithinPartitions("_row", "_order")
    written = new_work_dir(spark, "csv-stretches") if joins else out_dir
    ordered.select(*columns).write.options(**_DIALECT, header="false", nullValue="", emptyValue='""').csv(written)
    if joins:
        join_files(spark, written, out_dir, "part-00000.csv")
        discard(spark, written)


def read_csv_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exported files, adding ``file`` and the 1-based ``row_no`` within it.

    ``multiLine`` files are read whole by one task each, so the generated id
    increases through a file and numbers its records in file order.  Folder
    names (``job=``) are not turned into columns: job ids are read from the
    files, exactly as written.
    """
    # The reader needs some text to stand for NULL fields; a new random one is in no file.
    options = dict(_DIALECT, header="true", nullValue=uuid.uuid4().hex, emptyValue="", multiLine="true", mode="FAILFAST",
                   enforceSchema="true", recursiveFileLookup="true")
    rows = (
        spark.read.schema(schema)
        .options(**options)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_pos"))
    )
    order = Window.partitionBy("file").orderBy("_pos")
    return rows.withColumn("row_no", F.row_number().over(order).cast("bigint")).drop("_pos")
