"""How far models can be trusted: calibrated probabilities, and a ranking against gold labels."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clasp.operators.calibration import fit_calibration
from clasp.operators.model import load_model, load_models, score_logits
from clasp.operators.parallel import spread
from clasp.session import written_table
from clasp.sources.tables import read_table

log = logging.getLogger(__name__)


def _calibrated(spark: SparkSession, base_dir: str, model_id: int) -> DataFrame:
    """row_id, split, gold_label, score and calibrated of every non-NULL text.

    Scores are written once without the texts: fitting, applying and judging all read them.
    """
    model = load_model(spark, base_dir, model_id)
    corpus = spread(read_table(spark, base_dir, "review_corpus")).where(F.col("text").isNotNull())
    logit = lambda label: F.col("logits")[model.labels.index(label)]
    softmax = 1 / F.aggregate("logits", F.lit(0.0), lambda total, x: total + F.exp(x - logit("POSITIVE")))
    scored = score_logits(corpus.select("row_id", "split", "gold_label", "text"), model, key="row_id")
    scored = written_table(scored.select(
        "row_id", "split", "gold_label", softmax.alias("score"),
        (logit("POSITIVE") - logit("NEGATIVE")).alias("margin")), "margins")
    known = scored.where((F.col("split") == "train") & F.col("gold_label").isin(0, 1))
    return scored.withColumn("calibrated", fit_calibration(known, truth_col="gold_label").probability(F.col("margin")))


def _errors(calibrated: DataFrame) -> DataFrame:
    squared = lambda name: F.avg(F.pow(F.col(name) - F.col("gold_label"), F.lit(2)))
    return calibrated.where((F.col("split") == "test") & F.col("gold_label").isin(0, 1)).agg(
        F.count("*").alias("rows"), squared("score").alias("score_error"), squared("calibrated").alias("calibrated_error"))


def calibrated_scores(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """The model's score of POSITIVE for every text, and the probability it stands for.

    The probability is fitted on the gold labels of all train splits.  The mean squared errors of
    both on the test splits are logged; ``calibration_error`` returns them.
    """
    calibrated = _calibrated(spark, base_dir, model_id)
    log.info("mean squared error on the test splits: %s", _errors(calibrated).first())
    return calibrated.select("row_id", "score", "calibrated")


def calibration_error(spark: SparkSession, base_dir: str, model_id: int = 1) -> DataFrame:
    """One row: mean squared error of scores and of calibrated scores on the test splits."""
    return _errors(_calibrated(spark, base_dir, model_id))


def _sentiment_models(models: DataFrame) -> dict[int, tuple[int, int]]:
    """(index of positive, index of negative) of each model that has both labels exactly once."""
    found = {}
    for row in models.select("model_id", "labels").collect():
        labels = [label.lower() if label and label.isascii() else label for label in row["labels"]]
        if labels.count("positive") == labels.count("negative") == 1:
            found[row["model_id"]] = labels.index("positive"), labels.index("negative")
    return found


def ranking_quality(margins: DataFrame, keys: list[str]) -> DataFrame:
    """rows, accuracy and auc per group of ``keys``, from 0/1 ``gold_label`` and ``margin``.

    Rows are counted by margin first, so the running sum behind the auc passes over distinct
    margins and never over rows.
    """
    good, bad = F.count_if(F.col("gold_label") == 1), F.count_if(F.col("gold_label") == 0)
    counts = margins.groupBy(*keys, "margin").agg(good.alias("good"), bad.alias("bad"))
    below = Window.partitionBy(*keys).orderBy("margin").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("bad").over(below), F.lit(0)) + F.col("bad") / 2
    right = F.when(F.col("margin") > 0, F.col("good")).otherwise(F.col("bad"))
    pairs: Column = F.sum("good").cast("double") * F.sum("bad")
    return counts.withColumn("won", F.col("good") * beaten).groupBy(*keys).agg(
        F.sum(F.col("good") + F.col("bad")).alias("rows"),
        (F.sum(right) / F.sum(F.col("good") + F.col("bad"))).alias("accuracy"),
        F.when(pairs > 0, F.sum("won") / pairs).alias("auc"))


def choose_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank all models that tell positive from negative, per gold-labelled dataset, by auc.

    Every text is read once and scored by all models in the same task.
    """
    sides = _sentiment_models(read_table(spark, base_dir, "models"))
    scored = spread(read_table(spark, base_dir, "review_corpus")).where(
        F.col("gold_label").isin(0, 1) & F.col("text").isNotNull()).select("row_id", "dataset", "gold_label", "text")
    margins = []
    for model_id, model in load_models(spark, base_dir, sides).models.items():
        positive, negative = (F.col(f"logits_{model_id}")[side] for side in sides[model_id])
        scored = score_logits(scored, model, out_col=f"logits_{model_id}", key="row_id")
        margins.append(F.struct(F.lit(model_id).cast("bigint").alias("model_id"), (positive - negative).alias("margin")))
    listed = F.array(*margins) if margins else F.lit(None).cast("array<struct<model_id: bigint, margin: double>>")
    each = scored.select("dataset", "gold_label", F.inline(listed))
    best_first = Window.partitionBy("dataset").orderBy(F.col("auc").desc_nulls_last(), "model_id")
    return ranking_quality(each, ["dataset", "model_id"]).withColumn("rank", F.row_number().over(best_first))
