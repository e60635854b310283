"""Gap-free surrogate ids for rows appended to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clasp.operators.ordinals import dense_ordinal
from clasp.session import written_table


def assign_ids(df: DataFrame, group_cols: list[str], order_col: str, start: int, out_col: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in (group_cols, order_col) order.

    Groups (for example one per job, or one per part file) are counted first, and a
    running sum over the counts gives each group its first id.  It has two levels:
    groups are dealt into slices by their order, and only the slices' totals are
    summed in one task.  Rows are then numbered within their group by
    ``dense_ordinal``, which spreads even a very large group over many tasks.
    """
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    # Written, since a range partitioning made twice may be cut in other places.
    sizes = written_table(sizes.repartitionByRange(*group_cols).withColumn("_slice", F.spark_partition_id()), "group-sizes")
    earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = sizes.groupBy("_slice").agg(F.sum("_n").alias("_n")).select("_slice", earlier(Window.orderBy("_slice")).alias("_base"))
    within = earlier(Window.partitionBy("_slice").orderBy(*group_cols))
    offsets = sizes.withColumn("_within", within).join(slices, "_slice").withColumn(
        "_first", F.col("_base") + F.col("_within") + F.lit(start))
    renamed = offsets.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], "_first")
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    with_first = df.join(renamed, cond).drop(*[f"_g_{c}" for c in group_cols])
    numbered = dense_ordinal(with_first, group_cols, order_col, "_ord")
    return numbered.withColumn(out_col, (F.col("_first") + F.col("_ord") + 1).cast("bigint")).drop("_first", "_ord")
