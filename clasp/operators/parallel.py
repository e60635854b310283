"""Spreading a small input over the cluster before an expensive per-row step.

A model is the costly step of a classification plan, and it runs in the scan's
tasks.  A large input already has many partitions, but a small table can land
in a single one (one Parquet row group), which would leave all but one core
idle.  ``spread`` repartitions only in that case: when the input has fewer
partitions than the session's default parallelism.  It is for plain table scans:
counting the partitions of a plan with shuffles would run them.

``balance`` is for rows that come out of a per-file step (CSV parsing): there
the number of partitions says nothing about their sizes, since every record of
one large file leaves the task that parsed it.  It always round-robins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over ``min_partitions`` tasks if there are fewer now."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df


def balance(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks, always.

    One shuffle of the rows, so that the records of a file holding a large
    share of the input are scored by many tasks instead of the one that
    parsed them.  Works on streaming DataFrames too.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(target, shuffle))
