"""Typed readers for the service's input tables.

Every table is read with an explicit schema, so ids such as ``0011234`` stay
strings and a drifting file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "review_corpus": (
        "row_id BIGINT, dataset STRING, split STRING, text STRING, "
        "gold_label INT, source_file STRING"
    ),
    "upload_files": (
        "file_id BIGINT, path STRING, created_at TIMESTAMP_NTZ, "
        "arrived_at TIMESTAMP_NTZ, content STRING"
    ),
    "submissions": (
        "submission_id BIGINT, job_id STRING, source STRING, dataset_name STRING, "
        "file_path STRING, submitted_at TIMESTAMP_NTZ, model_id BIGINT, "
        "write_db BOOLEAN, splits ARRAY<STRING>, comment STRING"
    ),
    "result_parts": (
        "part_file_id BIGINT, path STRING, written_at TIMESTAMP_NTZ, content STRING"
    ),
    "prediction_history": "id BIGINT, text STRING, label STRING, jobid STRING",
    "models": (
        "model_id BIGINT, name STRING, labels ARRAY<STRING>, max_tokens INT, "
        "released_at TIMESTAMP_NTZ, notes STRING"
    ),
    "model_artifacts": (
        "artifact_id BIGINT, name STRING, graph BINARY, tokenizer STRING, labels ARRAY<STRING>, max_length INT"
    ),
    "token_weights": (
        "weight_id BIGINT, model_id BIGINT, token STRING, class_index INT, weight DOUBLE"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``base_dir``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
