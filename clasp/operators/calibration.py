"""Scores that can be read as probabilities: isotonic calibration against known answers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calibration:
    """A step function that never falls: from ``margins[i]`` on, the probability is ``shares[i]``."""

    margins: np.ndarray
    shares: np.ndarray

    def probability(self, margin: Column) -> Column:
        """The share at the next smaller fitted margin, or at the smallest; NULL if nothing was fitted."""
        margins, shares = self.margins, self.shares
        if not len(margins):
            return F.lit(None).cast("double")

        @F.arrow_udf("double")
        def step(values: pa.Array) -> pa.Array:
            at = np.searchsorted(margins, values.to_numpy(zero_copy_only=False), "right") - 1
            return pa.array(shares[np.maximum(at, 0)], mask=values.is_null().to_numpy(zero_copy_only=False))

        return step(margin)


def fit_calibration(answers: DataFrame, margin_col: str = "margin", truth_col: str = "truth") -> Calibration:
    """The non-decreasing function of the margin with the least squared error against 0/1 answers.

    Rows with equal margins are first folded into one weighted point.  Neighbouring points that
    would fall are then pooled within range partitions, and the driver joins the pools: it gets
    one row per pool, at most about n^(2/3) for n answers, since the shares of pools all differ.
    """
    points = answers.where(F.col(margin_col).isNotNull() & F.col(truth_col).isNotNull()).groupBy(
        F.col(margin_col).cast("double").alias("margin")
    ).agg(F.avg(F.col(truth_col).cast("double")).alias("share"), F.count("*").cast("double").alias("rows")).cache()
    try:
        if points.isEmpty():
            return Calibration(np.empty(0), np.empty(0))
        model = IsotonicRegression(featuresCol="margin", labelCol="share", weightCol="rows").fit(points)
        return Calibration(model.boundaries.toArray(), np.clip(model.predictions.toArray(), 0, 1))
    finally:
        points.unpersist()
