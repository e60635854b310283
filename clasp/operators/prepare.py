"""Input preparation: projection, job tagging, limits and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tag_job(df: DataFrame, job_id: str, column: str = "jobid") -> DataFrame:
    """Add the job id as a string literal to every row; a name clash is an error."""
    if column in df.columns:
        raise ValueError(f"column {column!r} already exists")
    return df.withColumn(column, F.lit(str(job_id)).cast("string"))


def first_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order``: a repeatable limit (a top-k, not a sample)."""
    return df.orderBy(*order).limit(n)


def preview(df: DataFrame, text_col: str, width: int, out_col: str = "text_preview") -> DataFrame:
    """Replace ``text_col`` by its first ``width`` characters."""
    return df.withColumn(out_col, F.substring(F.col(text_col), 1, width))


def ranked_longest(df: DataFrame, k: int, text_col: str = "text", key: str = "row_id") -> DataFrame:
    """The ``k`` longest non-NULL texts (code points), longest first, ties by key."""
    n_chars = F.length(F.col(text_col)).cast("bigint")
    top = df.where(F.col(text_col).isNotNull()).withColumn("n_chars", n_chars).orderBy(
        F.col("n_chars").desc(), F.col(key)
    ).limit(k)
    # The window sees only the k rows that survived the top-k.
    order = Window.orderBy(F.col("n_chars").desc(), F.col(key))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))
