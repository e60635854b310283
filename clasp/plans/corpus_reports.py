"""Reports over the labelled corpus: label mixes, agreement, drift by length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clasp.functions.text import clean_text
from clasp.functions.tokens import token_count
from clasp.operators.model import classify, load_model
from clasp.operators.parallel import spread
from clasp.sources.tables import read_table


def _labelled(spark, base_dir, model_id=1, cols=("row_id", "dataset", "split", "text")):
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus")).select(*cols)
    return classify(corpus, model), model


def label_distribution_by_dataset(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """Per dataset and split: rows per label and the label's share."""
    labelled, _ = _labelled(spark, base_dir, model_id)
    counts = labelled.groupBy("dataset", "split", "label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("dataset", "split"))
    return counts.withColumn("share", F.col("rows") / total)


def gold_label_agreement(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """Confusion counts of gold label against model label per dataset."""
    model = load_model(spark, base_dir, model_id)
    corpus = (
        spread(read_table(spark, base_dir, "review_corpus"))
        .where(F.col("gold_label").isin(0, 1) & F.col("text").isNotNull())
        .select("dataset", "gold_label", "text")
    )
    return classify(corpus, model).groupBy("dataset", "gold_label", "label").agg(F.count(F.lit(1)).alias("rows"))


def cleaning_label_agreement(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """Per dataset: how often cleaning a text would change its label."""
    model = load_model(spark, base_dir, model_id)
    corpus = (
        spread(read_table(spark, base_dir, "review_corpus"))
        .where(F.col("text").isNotNull())
        .select("dataset", "text", clean_text("text").alias("cleaned"))
    )
    both = classify(classify(corpus, model, "text", "label_raw"), model, "cleaned", "label_clean")
    changed = F.count_if(~F.col("label_raw").eqNullSafe(F.col("label_clean")))
    return (
        both.groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("texts"), changed.alias("changed"))
        .withColumn("share_changed", F.col("changed") / F.col("texts"))
    )


def label_share_by_length(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """Rows per (token-count bucket, label)."""
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus")).where(F.col("text").isNotNull()).select("text")
    n = token_count("text")
    bucket = (
        F.when(n == 0, "0")
        .when(n <= 15, "1-15")
        .when(n <= 63, "16-63")
        .when(n <= 255, "64-255")
        .when(n <= 511, "256-511")
        .otherwise("512+")
    )
    return (
        classify(corpus.withColumn("bucket", bucket), model)
        .groupBy("bucket", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def model_comparison(spark: SparkSession, base_dir: str, model_a: int = 1, model_b: int = 2) -> DataFrame:
    """Rows per (label of model a, label of model b) over non-NULL texts."""
    a = load_model(spark, base_dir, model_a)
    b = load_model(spark, base_dir, model_b)
    corpus = spread(read_table(spark, base_dir, "review_corpus")).where(F.col("text").isNotNull()).select("text")
    both = classify(classify(corpus, a, output_col="label_a"), b, output_col="label_b")
    return both.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("rows"))


def sampled_label_share_estimate(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 20240301, model_id: int = 1,
    positive: str = "POSITIVE",
) -> DataFrame:
    """Estimate each dataset's positive share from a Bernoulli sample.

    Each non-NULL row is kept independently with probability ``fraction`` (a
    seeded ``sample``, evaluated per partition before the model runs), so only
    the sample is classified.  stderr is the binomial standard error.
    """
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus")).where(F.col("text").isNotNull()).select("dataset", "text")
    sample = corpus.sample(withReplacement=False, fraction=fraction, seed=seed)
    labelled = classify(sample, model)
    agg = labelled.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.avg((F.col("label") == F.lit(positive)).cast("double")).alias("positive_share"),
    )
    s = F.col("positive_share")
    return agg.withColumn("stderr", F.sqrt(s * (1 - s) / F.col("sample_rows")))


def language_guess_agreement(spark: SparkSession, base_dir: str, model_id: int = 4) -> DataFrame:
    """Cross-tabulate the language model's guess against each document's recorded language.

    Every document of the shared ``documents`` table is labelled with the
    four-language model; one row per (lang, guess) present with its count and
    its share of that language's documents.
    """
    model = load_model(spark, base_dir, model_id)
    docs = spread(read_table(spark, base_dir, "documents")).select("lang", "text")
    counts = (
        classify(docs, model, output_col="guess")
        .groupBy("lang", "guess")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("lang")))
