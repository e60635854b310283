"""The document pipeline, stage by stage, on clean rows and odd ones."""

from __future__ import annotations

import os

import corpus_pipeline
from clasp.session import written_table


def test_stages_keep_columns_and_clean_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = written_table(stage(spark, docs, mid_dir), "stage")
        assert after.columns == docs.columns
        assert 0.5 * docs.count() < after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows_pass_through_all_stages(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
