"""Named datasets: every split, or chosen splits, read as one corpus.

The split of a row is taken from the file it came from (the file name up to
its first ``-``), so a dataset downloaded as ``<split>-NNNNN-of-NNNNN`` files
needs no side table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.functions.jobs import file_name


def split_from_file(path: Column | str) -> Column:
    """``hub/<dataset>/test-00000-of-00002.parquet`` -> ``test``."""
    return F.substring_index(file_name(path), "-", 1)


def scan_dataset(corpus: DataFrame, dataset: str) -> DataFrame:
    """All rows of one dataset (exact name), repeated and NULL texts kept."""
    return corpus.where(F.col("dataset") == F.lit(dataset)).select(
        "row_id", split_from_file("source_file").alias("split"), "text"
    )


def scan_splits(corpus: DataFrame, dataset: str, splits: list[str] | None) -> DataFrame:
    """Rows of ``dataset`` whose split is in ``splits`` (``None``: every split).

    Fails before reading any text when a requested split is not a split of the
    dataset, or when the dataset has no rows.  The check reads only the split
    names, which are few.
    """
    rows = scan_dataset(corpus, dataset)
    present = {
        r["split"] for r in rows.select("split").distinct().collect()
    }
    if not present:
        raise ValueError(f"dataset {dataset!r} has no rows")
    if splits is None:
        return rows
    missing = [s for s in splits if s not in present]
    if missing:
        raise ValueError(f"dataset {dataset!r} has no split {missing!r}; it has {sorted(present)!r}")
    return rows.where(F.col("split").isin(list(splits)))


def read_split_files(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    splits: list[str] | None = None,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Read a downloaded dataset folder of ``<split>-NNNNN-of-NNNNN.<ext>`` files as one corpus.

    One scan reads every split (or only the files of ``splits``, listed by glob,
    so other splits are never opened); the split comes from each row's file
    name.  Only ``text`` (renamed from ``text_col``) and ``keep`` columns are
    read, so a gold label or other columns cost nothing.  An unknown split is an
    error.
    """
    base = folder.rstrip("/")
    ext = {"parquet": "parquet", "json": "jsonl", "csv": "csv"}.get(fmt, fmt)
    if splits is None:
        paths = [f"{base}/*-*.{ext}"]
    else:
        paths = [f"{base}/{s}-*.{ext}" for s in splits]
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header="true", multiLine="true", escape='"')
    try:
        rows = reader.load(paths)
    except Exception as err:
        raise ValueError(f"cannot read splits {splits!r} below {folder!r}: {err}") from err
    cols = [F.col(text_col).cast("string").alias("text")] + [F.col(c) for c in (keep or [])]
    return rows.select(split_from_file(F.col("_metadata.file_path")).alias("split"), *cols)
