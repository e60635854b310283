"""Gap-free row numbers that do not funnel a large group into one task.

``row_number()`` over ``PARTITION BY job ORDER BY id`` sends every row of a job
to one task; a job holding a third of the table would then run on a single
core.  Here rows are first cut into buckets of a fixed key width, the bucket
sizes are counted (a small table, one row per non-empty bucket), a running sum
over those counts gives each bucket's offset, and only the rows of one bucket
are numbered together.  The result equals the plain window exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of an id bucket: at most this many consecutive ids are numbered in one task.
DEFAULT_BUCKET_WIDTH = 1 << 20


def dense_ordinal(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    out_col: str = "ordinal",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col`` = number of rows of the same group with a smaller ``order_col``.

    ``order_col`` must be an integer column, unique within a group.  Group
    columns compare NULL-safely, so NULL forms a group of its own.
    """
    # Integer division keeps buckets exact for any BIGINT id.
    bucket = F.expr(f"CAST(`{order_col}` AS BIGINT) div {int(bucket_width)}").alias("_bucket")
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    cond = [with_bucket[c].eqNullSafe(offsets[c]) for c in group_cols] + [
        with_bucket["_bucket"] == offsets["_bucket"]
    ]
    joined = with_bucket.join(offsets, cond, "inner").select(
        with_bucket["*"], offsets["_offset"]
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    return joined.withColumn(
        out_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    ).drop("_bucket", "_offset")
