"""Calibration: its promises on the corpus, and odd inputs."""

from __future__ import annotations

import pytest

from clasp.operators.calibration import fit_calibration
from clasp.plans.model_quality import calibration_error


def test_steps_between_and_outside_fitted_margins(spark):
    known = spark.createDataFrame(
        [(0.0, 0), (1.0, 1), (2.0, 0), (2.0, 0), (4.0, 1), (None, 1), (3.0, None)], "margin double, truth int")
    asked = spark.createDataFrame([(-9.0,), (0.0,), (0.5,), (1.0,), (1.5,), (3.9,), (4.0,), (99.0,), (None,)], "margin double")
    got = [r[0] for r in asked.select(fit_calibration(known).probability(asked.margin)).collect()]
    assert got == pytest.approx([0, 0, 0, 1 / 3, 1 / 3, 1 / 3, 1, 1, None])
    nothing = fit_calibration(known.limit(0)).probability(asked.margin)
    assert {r[0] for r in asked.select(nothing).collect()} == {None}


def test_calibrated_scores_are_nearer_to_the_gold_labels(spark, mid_dir):
    errors = calibration_error(spark, mid_dir).first()
    assert errors.rows > 0 and errors.calibrated_error < errors.score_error
