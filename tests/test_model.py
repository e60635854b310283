"""The linear model: tokens, truncation, ties, NULLs, and agreement of both paths."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clasp.functions.tokens import kept_tokens, tokens
from clasp.operators import model
from clasp.operators.model import (
    LinearModel,
    ModelSet,
    class_scores,
    classify,
    classify_by_model,
    score_logits,
    score_logits_by_join,
)
from clasp.sources.tables import read_table


@pytest.fixture(scope="module")
def toy(spark):
    """A made-up two-class model: 'good' and 'great' lean POSITIVE, 'bad' NEGATIVE."""
    models = spark.createDataFrame(
        [(7, "toy", ["NEGATIVE", "POSITIVE"], 3, None, None)],
        "model_id BIGINT, name STRING, labels ARRAY<STRING>, max_tokens INT, released_at TIMESTAMP_NTZ, notes STRING",
    )
    weights = spark.createDataFrame(
        [(1, 7, "good", 1, 1.0), (2, 7, "great", 1, 0.5), (3, 7, "bad", 0, 1.25), (4, 7, "good", 0, -0.125)],
        "weight_id BIGINT, model_id BIGINT, token STRING, class_index INT, weight DOUBLE",
    )
    return models, weights


def test_tokens_are_lower_case_ascii_runs(spark):
    df = spark.createDataFrame([("Don't STOP-me: café42x",), (None,), ("",)], "text STRING")
    rows = df.select(tokens("text").alias("t"), kept_tokens("text", 2).alias("k")).collect()
    assert rows[0]["t"] == ["don", "t", "stop", "me", "caf", "x"]
    assert rows[0]["k"] == ["don", "t"]
    assert rows[1]["t"] is None
    assert rows[2]["t"] == []


def test_labels_ties_nulls_and_truncation(spark, toy):
    model = LinearModel.load(*toy, 7)
    rows = [
        (1, "good good"),          # POSITIVE 2.0 vs -0.25
        (2, "bad"),                # NEGATIVE
        (3, "nothing known here"), # all zero: tie -> class 0
        (4, ""),                   # no tokens -> class 0
        (5, None),                 # NULL -> NULL
        (6, "x y z bad"),          # 'bad' is the 4th token, cut by max_tokens=3
        (7, "great bad bad"),      # 0.5 vs 2.5
        (8, "good"),               # 1.0 vs -0.125
    ]
    df = spark.createDataFrame(rows, "id INT, text STRING")
    got = {r["id"]: r["label"] for r in classify(df, model).collect()}
    assert got == {1: "POSITIVE", 2: "NEGATIVE", 3: "NEGATIVE", 4: "NEGATIVE", 5: None, 6: "NEGATIVE", 7: "NEGATIVE", 8: "POSITIVE"}


def test_exact_tie_goes_to_lowest_class(spark):
    models = spark.createDataFrame(
        [(1, "tie", ["a", "b", "c"], 10, None, None)],
        "model_id BIGINT, name STRING, labels ARRAY<STRING>, max_tokens INT, released_at TIMESTAMP_NTZ, notes STRING",
    )
    weights = spark.createDataFrame(
        [(1, 1, "x", 1, 1.0), (2, 1, "x", 2, 1.0)],
        "weight_id BIGINT, model_id BIGINT, token STRING, class_index INT, weight DOUBLE",
    )
    model = LinearModel.load(models, weights, 1)
    df = spark.createDataFrame([("x",)], "text STRING")
    assert classify(df, model).first()["label"] == "b"


def test_output_name_clash_is_an_error(spark, toy):
    model = LinearModel.load(*toy, 7)
    df = spark.createDataFrame([("good", "old")], "text STRING, label STRING")
    with pytest.raises(ValueError):
        classify(df, model)


def test_token_limit_boundaries(spark, small_dir):
    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 1)
    vocab = [r["token"] for r in model.weights.select("token").distinct().limit(3).collect()]
    word = vocab[0]
    texts = [(n, " ".join([word] * n)) for n in (model.max_tokens - 1, model.max_tokens, model.max_tokens + 1)]
    df = spark.createDataFrame(texts, "n INT, text STRING")
    by_udf = {r["n"]: r["logits"] for r in score_logits(df, model).collect()}
    by_join = {r["n"]: r["logits"] for r in score_logits_by_join(df, model, "n").collect()}
    assert by_udf == by_join
    assert by_udf[model.max_tokens] == by_udf[model.max_tokens + 1]


@pytest.mark.parametrize("model_id", [1, 2, 3, 4])
def test_udf_and_join_paths_agree_on_corpus(spark, small_dir, model_id):
    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), model_id)
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    a = {r["row_id"]: r["logits"] for r in score_logits(corpus, model).collect()}
    b = {r["row_id"]: r["logits"] for r in score_logits_by_join(corpus, model, "row_id").collect()}
    assert a == b


def test_labels_do_not_depend_on_batch_size_or_partitions(spark, small_dir):
    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 1)
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    base = {r["row_id"]: r["label"] for r in classify(corpus, model).collect()}
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        shuffled = corpus.repartition(5, F.rand(3))
        other = {r["row_id"]: r["label"] for r in classify(shuffled, model).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert base == other


def test_multi_model_pass_matches_single_models(spark, small_dir):
    models_df = read_table(spark, small_dir, "models")
    weights_df = read_table(spark, small_dir, "token_weights")
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    mixed = corpus.withColumn("model_id", (F.col("row_id") % 4 + 1).cast("bigint"))
    got = {r["row_id"]: r["label"] for r in classify_by_model(mixed, ModelSet.load(models_df, weights_df, [1, 2, 3, 4])).collect()}
    for m in (1, 2, 3, 4):
        single = LinearModel.load(models_df, weights_df, m)
        part = mixed.where(F.col("model_id") == m).drop("model_id")
        for r in classify(part, single).collect():
            assert got[r["row_id"]] == r["label"]


def test_scores_sum_to_one_and_rank_one_is_the_label(spark, small_dir):
    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 3)
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    scores = class_scores(corpus, model, "row_id")
    sums = scores.groupBy("row_id").agg(F.sum("score").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    top = {r["row_id"]: r["label"] for r in scores.where("rank = 1").collect()}
    labels = {r["row_id"]: r["label"] for r in classify(corpus.where("text IS NOT NULL"), model).collect()}
    assert top == labels


def test_model_scoring_plan_is_narrow(spark, small_dir):
    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 1)
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    wide = corpus.repartition(spark.sparkContext.defaultParallelism)
    plan = classify(wide, model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    # Only the test's own repartition: scoring itself adds no exchange.
    assert plan.count("Exchange") == 1


def test_model_over_broadcast_bound_uses_join_path(spark, small_dir, monkeypatch):
    import clasp.operators.model as M

    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 1)
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    expected = {r["row_id"]: r["label"] for r in classify(corpus, model).collect()}
    monkeypatch.setattr(M, "MAX_BROADCAST_WEIGHTS", 10)
    for key in ("row_id", None):
        scored = classify(corpus, model, key=key)
        assert "EvalPython" not in scored._jdf.queryExecution().executedPlan().toString()
        assert scored.columns == ["row_id", "text", "label"]
        assert {r["row_id"]: r["label"] for r in scored.collect()} == expected


def test_models_over_broadcast_bound_are_scored_in_one_pass(spark, small_dir, monkeypatch):
    import clasp.operators.model as M

    models = ModelSet.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), [1, 2, 3, 4])
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    mixed = corpus.withColumn("model_id", F.when(F.col("row_id") % 6 > 0, F.col("row_id") % 6))  # 5 is no model
    expected = sorted(classify_by_model(mixed, models).collect(), key=lambda r: r["row_id"])
    monkeypatch.setattr(M, "MAX_BROADCAST_WEIGHTS", 10)
    scored = classify_by_model(mixed, models)
    assert "EvalPython" not in scored._jdf.queryExecution().executedPlan().toString()
    assert sorted(scored.collect(), key=lambda r: r["row_id"]) == expected


def test_building_a_plan_on_grouped_texts_starts_no_job(spark, small_dir):
    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 1)
    texts = read_table(spark, small_dir, "review_corpus").groupBy("text").count()
    spark.sparkContext.setJobGroup("plan-building", "labels of grouped texts")
    try:
        classify(texts, model)
        # One job: the model's weights.
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("plan-building")) <= 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_each_row_is_scored_once_in_long_form(spark, small_dir):
    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 2)
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    plan = class_scores(corpus, model, "row_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    scan = corpus.where("row_id > 5")
    pushed = classify(scan, model)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_id), GreaterThan(row_id,5)]" in pushed


def test_one_large_file_is_scored_by_many_tasks(spark, small_dir):
    from clasp.operators.parallel import balance

    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 1)
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    # Every row in one partition, as the records of one parsed file would be.
    hot = corpus.coalesce(1)
    spread_out = balance(hot)
    sizes = spread_out.rdd.glom().map(len).collect()
    assert len(sizes) >= spark.sparkContext.defaultParallelism
    assert max(sizes) - min(sizes) <= 1
    expected = {r["row_id"]: r["label"] for r in classify(corpus, model).collect()}
    assert {r["row_id"]: r["label"] for r in classify(spread_out, model).collect()} == expected


def test_scoring_memory_does_not_grow_with_the_batch():
    words = pa.array([["good", "bad", "unknown"] * 50] * 20_000)
    score = model._scorer({1: (["bad", "good"], np.array([[1.0, 0.0], [0.0, 2.0], [0.0, 0.0]]))})
    tracemalloc.start()
    logits = next(score(iter([(pa.array([1] * 19_999 + [None]), words)])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert logits[:2].to_pylist() == [[50.0, 100.0]] * 2 and logits[19_999].as_py() is None and len(logits) == 20_000
    assert peak < 20_000_000
