"""Validation of parsed uploads: missing-value tokens, shape checks, rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings read as a missing value when they make up a whole field (the
# defaults of the common dataframe CSV readers), matched case-sensitively and
# without trimming.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

REASON_NO_TEXT = "no_text_column"
REASON_FIELD_COUNT = "field_count"


def to_missing(c: Column, tokens: list[str] | None = None) -> Column:
    """NULL when the whole field is a missing-value token, else the field."""
    toks = MISSING_TOKENS if tokens is None else tokens
    return F.when(~c.isin(toks), c)


def data_records(parsed: DataFrame) -> DataFrame:
    """Drop the header rows (record 0) of ``parse_upload_files`` output."""
    return parsed.where(F.col("record_no") > 0)


def reject_reason(tokens: list[str] | None = None) -> Column:
    """Why a data record is rejected: no text column, wrong field count, or NULL."""
    return (
        F.when(F.col("text_index").isNull(), F.lit(REASON_NO_TEXT))
        .when(F.col("n_fields") != F.col("header_fields"), F.lit(REASON_FIELD_COUNT))
    )


def has_missing_field(tokens: list[str] | None = None) -> Column:
    toks = MISSING_TOKENS if tokens is None else tokens
    return F.exists(F.col("fields"), lambda f: f.isNull() | f.isin(toks))


def validate(records: DataFrame) -> DataFrame:
    """Add ``reason`` and ``ok`` (``reason`` is NULL exactly when ``ok``)."""
    reason = reject_reason()
    return records.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def complete_records(records: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Records of files with a text column, of the header's shape, no field missing."""
    return records.where(
        F.col("text_index").isNotNull()
        & (F.col("n_fields") == F.col("header_fields"))
        & ~has_missing_field(tokens)
    )


def rejects_summary(parsed: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Per file: status, records, rejected for shape, dropped as incomplete, accepted.

    ``parsed`` is ``parse_upload_files`` output including header rows, so files
    without data records still get a row.
    """
    data = F.col("record_no") > 0
    no_text = F.col("text_index").isNull()
    shape_bad = F.col("n_fields") != F.col("header_fields")
    incomplete = has_missing_field(tokens)
    summary = parsed.groupBy("file_id", "path").agg(
        F.max(F.when(~data, no_text.cast("int"))).alias("_no_text"),
        F.count_if(data).alias("records"),
        F.count_if(data & (no_text | shape_bad)).alias("rejected"),
        F.count_if(data & ~no_text & ~shape_bad & incomplete).alias("dropped"),
    )
    return summary.select(
        "file_id",
        "path",
        F.when(F.col("_no_text") == 1, REASON_NO_TEXT).otherwise("ok").alias("status"),
        "records",
        "rejected",
        "dropped",
        (F.col("records") - F.col("rejected") - F.col("dropped")).alias("accepted"),
    )
