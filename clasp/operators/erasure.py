"""Erasing the texts of withdrawn jobs from every store that may hold them.

A job owns its upload, its part files and its history rows; these go whole.  Copies of their texts
elsewhere go too: a history row is deleted, and a file loses the matching records but keeps its other
bytes.  Texts are compared by SHA-256 digests, so no text leaves its store while the copies are found.

An erasure may stop anywhere.  What is to go is written down before the first store changes, and a
store's new content is written whole before it replaces the old one.  The same request can then be run
again from any point, and still knows the texts whose originals are gone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.functions.jobs import result_folder_job
from clasp.operators.uploads import MISSING_TOKENS, to_missing
from clasp.session import written_table
from clasp.sources.csvfiles import drop_texts, parse_part_files, parse_upload_files, part_without, upload_without
from clasp.sources.tables import SCHEMAS

#: Each store's key, the job that owns a row, and how its files are parsed and rewritten.
STORES: dict[str, tuple[str, Callable[[], Column], Callable | None, Callable | None]] = {
    "upload_files": (
        "file_id", lambda: F.regexp_extract("path", r"(?s)\Astreamlit-data/(.*)_test\.csv\z", 1), parse_upload_files, upload_without),
    "result_parts": ("part_file_id", lambda: result_folder_job("path"), parse_part_files, part_without),
    "prediction_history": ("id", lambda: F.col("jobid"), None, None),
}


def _texts(rows: DataFrame, store: str, jobs: DataFrame) -> DataFrame:
    """``store``, ``item``, ``owned``, ``records`` (0 or 1) and ``digest`` of every record, and a row for every file."""
    key, owner, parse, _ = STORES[store]
    named = jobs.select(F.col("jobid").alias("_job")).where("_job <> ''").distinct()
    rows = rows.withColumn("_owner", owner()).join(named, F.col("_owner") == F.col("_job"), "left")
    rows = rows.withColumn("owned", F.col("_job").isNotNull()).withColumn("item", F.col(key))
    one, files = F.lit(1), None
    if parse:
        files = rows.select(F.lit(store).alias("store"), "item", "owned", F.lit(0).alias("records"), F.lit(None).cast("binary").alias("digest"))
        rows = parse(rows, ["item", "owned"])
        rows = rows.where("record_no > 0") if "record_no" in rows.columns else rows
    digest = F.unhex(F.sha2(to_missing(F.col("text"), MISSING_TOKENS), 256))
    found = rows.select(F.lit(store).alias("store"), "item", "owned", one.alias("records"), digest.alias("digest"))
    return found.union(files) if files else found


def plan_erasure(stores: dict[str, DataFrame], jobs: DataFrame) -> DataFrame:
    """What erasing ``jobs`` (column ``jobid``) deletes or changes, one row for each file or history row.

    ``removed`` counts records, ``deleted`` is false where a file stays, and ``texts`` holds the digests
    of the records that such a file loses.  Missing values are no texts: they match nothing.
    """
    parts = [_texts(rows, store, jobs) for store, rows in stores.items()]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    every = written_table(every, "text-digests")
    withdrawn = every.where("owned AND digest IS NOT NULL").select("digest").distinct()
    copies = every.where("NOT owned").join(withdrawn, "digest", "left_semi")
    counted = F.sum("records").cast("bigint").alias("removed")
    whole = every.where("owned").groupBy("store", "item").agg(counted).select(
        "*", F.lit(True).alias("deleted"), F.lit(None).cast("array<binary>").alias("texts"))
    # The digests gathered are those of one file, which is a single value of its table.
    return whole.union(copies.groupBy("store", "item").agg(counted, F.collect_set("digest").alias("texts")).select(
        "store", "item", "removed", (F.col("store") == "prediction_history").alias("deleted"), "texts"))


def erased(rows: DataFrame, store: str, plan: DataFrame) -> DataFrame:
    """``rows`` of ``store`` after ``plan``; doing it twice changes nothing more."""
    key, _, _, without = STORES[store]
    steps = plan.where(F.col("store") == store).select(F.col("item").alias("_item"), "deleted", "texts")
    same = F.col(key) == F.col("_item")
    if without is None:
        return rows.join(steps, same, "left_anti")
    untouched = rows.join(steps, same, "left_anti")
    changed = rows.join(steps.where("NOT deleted"), same).withColumn("content", drop_texts(F.col("content"), F.col("texts"), without))
    return untouched.union(changed.select(*rows.columns))


def _written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, made first unless an earlier run has finished it."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def erase_jobs(spark: SparkSession, stores_dir: str, jobs: DataFrame, request_dir: str) -> DataFrame:
    """Erase ``jobs`` from the stores below ``stores_dir`` and return what went, as ``plan_erasure`` lists it.

    ``request_dir`` belongs to this request: run again after a stop, it must be given the same folder.
    Once the request is through, the folder holds no erased text and can be removed.
    """
    read = lambda store: spark.read.schema(SCHEMAS[store]).parquet(f"{stores_dir}/{store}")
    plan = _written_once(spark, f"{request_dir}/plan", lambda: plan_erasure({s: read(s) for s in STORES}, jobs))
    for store in STORES:
        left = _written_once(spark, f"{request_dir}/{store}", lambda: erased(read(store), store, plan))
        left.write.mode("overwrite").parquet(f"{stores_dir}/{store}")
    return plan.drop("texts")
