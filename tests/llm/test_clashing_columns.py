"""Input columns that are named like results: refused by operators, carried along by the pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clasp.llm import licenses, line_templates, quality_model, quality_rules, repeated_text, sharding


@pytest.mark.parametrize("apply, name", [
    (sharding.shard_documents, "Shard"), (line_templates.drop_recurring_lines, "n_lines"), (licenses.scan_licenses, "notices"),
    (repeated_text.remove_repeats, "n_bytes"), (quality_rules.judge_texts, "kept"),
    (lambda docs: quality_model.judge_quality(docs, None, ["doc_id"]), "site_rate"),
])
def test_operators_refuse_a_column_that_they_would_overwrite(spark, apply, name):
    with pytest.raises(ValueError, match=name.lower()):
        apply(spark.createDataFrame([(1, "a", 2)], f"doc_id bigint, text string, {name} int"))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_carry_such_columns_along(spark, small_dir, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns(
        {name: F.col("doc_id") + 1 for name in ("kept", "n_lines", "removed", "component", "id", "row")})
    after = stage(spark, docs, small_dir)
    assert after.columns == docs.columns
    assert after.where("kept <> doc_id + 1 OR removed <> doc_id + 1 OR id <> doc_id + 1").count() == 0
