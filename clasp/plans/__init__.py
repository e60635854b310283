"""Whole jobs and reports over a folder of input tables.

Every public function here takes ``(spark, base_dir)`` -- a SparkSession and the
folder holding the input tables as ``<name>.parquet`` -- plus keyword
parameters with defaults, and returns a DataFrame.  The ``.sql`` files beside
the modules state the same results in plain SQL over views named after the
tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The plain-SQL statement of a report, from ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
