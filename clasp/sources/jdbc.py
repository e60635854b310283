"""Reading the history table from a SQL database over JDBC, in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.sinks.jdbc import check_identifier


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "prediction",
    properties: dict | None = None,
    num_partitions: int = 16,
    key: str = "id",
) -> DataFrame:
    """Read a whole SQL table split into ``num_partitions`` ranges of ``key``.

    The key's bounds are fetched first with one small pushed-down query, so the
    ranges cover the table evenly however its ids have grown.  Credentials come
    from ``properties`` (user, password, driver); nothing is built in.
    """
    check_identifier(table)
    check_identifier(key)
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
        .select(F.col("lo").cast("bigint"), F.col("hi").cast("bigint"))
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
