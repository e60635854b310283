"""Labelling the review corpus with a linear model: labels, scores, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.functions.tokens import kept_tokens, token_count, tokens
from clasp.operators.model import class_scores as _class_scores
from clasp.operators.model import classify, load_model
from clasp.operators.model import top_labels as _top_labels
from clasp.operators.onnx_model import OnnxClassifier, classify_onnx
from clasp.operators.parallel import spread
from clasp.sources.tables import read_table


def classify_text(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """Label every corpus row with the model's top class (row_id, label)."""
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus")).select("row_id", "text")
    return classify(corpus, model, key="row_id").select("row_id", "label")


def classify_multiclass(
    spark: SparkSession, base_dir: str, model_id: int = 3, output_col: str = "prediction"
) -> DataFrame:
    """The same labelling job with another model and label set, into ``output_col``."""
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus")).select("row_id", "text")
    return classify(corpus, model, output_col=output_col, key="row_id").select("row_id", output_col)


def load_artifact(spark: SparkSession, base_dir: str, artifact_id: int = 1) -> OnnxClassifier:
    """The exported transformer classifier ``artifact_id`` of ``model_artifacts``."""
    found = read_table(spark, base_dir, "model_artifacts").where(F.col("artifact_id") == artifact_id).first()
    if found is None:
        raise ValueError(f"no model artifact {artifact_id}")
    return OnnxClassifier(bytes(found["graph"]), found["tokenizer"].encode(), tuple(found["labels"]), found["max_length"])


def classify_with_reference_model(spark: SparkSession, base_dir: str, artifact_id: int = 1) -> DataFrame:
    """Label every corpus row with an exported transformer classifier from ``model_artifacts``."""
    model = load_artifact(spark, base_dir, artifact_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus").select("row_id", "text"))
    return classify_onnx(corpus, model).select("row_id", "label")


def class_scores(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """Logit, softmax score and rank of every class for every non-NULL text."""
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus"))
    return _class_scores(corpus, model, "row_id")


def top_labels(spark: SparkSession, base_dir: str, model_id: int = 1, k: int = 2) -> DataFrame:
    """The best ``k`` labels per text with their scores."""
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus"))
    return _top_labels(_class_scores(corpus, model, "row_id"), "row_id", k)


def truncate_tokens(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """The tokens a model reads from each text, and whether the text was cut."""
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus")).where(F.col("text").isNotNull())
    return corpus.select(
        "row_id",
        token_count("text").cast("bigint").alias("n_tokens"),
        kept_tokens("text", model.max_tokens).alias("kept"),
        (token_count("text") > model.max_tokens).alias("truncated"),
    )


def token_length_audit(spark: SparkSession, base_dir: str, limit: int = 512) -> DataFrame:
    """Per dataset: texts, texts over the token limit, tokens cut, longest text."""
    corpus = spread(read_table(spark, base_dir, "review_corpus")).select(
        "dataset", "text", token_count("text").alias("n")
    )
    present = F.col("text").isNotNull()
    return corpus.groupBy("dataset").agg(
        F.count("text").alias("texts"),
        F.count_if(present & (F.col("n") > limit)).alias("over_limit"),
        F.coalesce(F.sum(F.when(present, F.greatest(F.col("n") - limit, F.lit(0)))), F.lit(0))
        .cast("bigint")
        .alias("tokens_cut"),
        F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).cast("bigint").alias("max_tokens_seen"),
    )


SMOKE_SENTENCES = [
    # A negated sentence, its positive form, and the first again.
    "I am not having a great day",
    "I am having a great day",
    "I am not having a great day",
]


def smoke_classify_sentences(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """Classify three fixed sentences as a quick check that the model path works."""
    model = load_model(spark, base_dir, model_id)
    rows = spark.createDataFrame(list(enumerate(SMOKE_SENTENCES)), "idx INT, text STRING")
    return classify(rows, model).select("idx", "text", "label")


__all__ = [
    "class_scores",
    "classify_multiclass",
    "classify_text",
    "classify_with_reference_model",
    "smoke_classify_sentences",
    "token_length_audit",
    "tokens",
    "top_labels",
    "truncate_tokens",
]
