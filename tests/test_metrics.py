"""Evaluation metrics on the worked examples, and the ROC area against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.metrics import (
    classification_metrics, confusion_matrix, log_loss, multi_output_errors, regression_errors, roc_auc,
)


def close(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_multi_output_regression_example(spark):
    y = [(0.5, 1), (-1, 1), (7, -6)]
    p = [(0, 2), (-1, 2), (8, -5)]
    rows = [(o, float(yy[o]), float(pp[o])) for yy, pp in zip(y, p) for o in range(2)]
    df = spark.createDataFrame(rows, "output int, y double, p double")
    r = multi_output_errors(df, "output", "y", "p").first()
    assert close(r["mse"], 0.708333) and close(r["rmse"], 0.822749) and close(r["mae"], 0.75)
    assert close(r["r2"], 0.938257)


def test_relative_and_log_errors(spark):
    df = spark.createDataFrame([(1.0, 0.9), (10.0, 15.0), (1e6, 1.2e6)], "y double, p double")
    assert close(regression_errors(df, "y", "p").first()["mape"], 0.266667)
    df = spark.createDataFrame([(3.0, 2.5), (5.0, 5.0), (2.5, 4.0), (7.0, 8.0)], "y double, p double")
    r = regression_errors(df, "y", "p").first()
    assert close(r["msle"], 0.039730, 1e-5) and close(r["rmsle"], math.sqrt(0.039730), 1e-4)
    bad = spark.createDataFrame([(-2.0, 1.0), (1.0, 1.0)], "y double, p double")
    assert regression_errors(bad, "y", "p").first()["msle"] is None


def test_confusion_and_kappa(spark):
    df = spark.createDataFrame(list(zip([2, 0, 2, 2, 0, 1], [0, 0, 2, 2, 0, 2])), "a int, b int")
    cells = {(r["actual"], r["predicted"]): r["cnt"] for r in confusion_matrix(df, "a", "b", [0, 1, 2]).collect()}
    assert (cells[(2, 0)], cells[(0, 0)], cells[(1, 0)]) == (1, 2, 0)
    assert len(cells) == 9
    assert close(classification_metrics(df, "a", "b").first()["kappa"], 0.428571)


def test_accuracy_and_micro_scores(spark):
    df = spark.createDataFrame(list(zip([0, 1, 2, 3], [0, 2, 1, 3])), "a int, b int")
    assert classification_metrics(df, "a", "b").first()["accuracy"] == 0.5
    df = spark.createDataFrame(list(zip([0, 1, 2, 0, 1, 2], [0, 2, 1, 0, 0, 1])), "a int, b int")
    r = classification_metrics(df, "a", "b").first()
    assert all(close(r[k], 1 / 3) for k in ("precision_micro", "recall_micro", "f1_micro"))


def test_specificity(spark):
    df = spark.createDataFrame(list(zip([0, 0, 0, 1, 1, 1, 1, 1], [0, 1, 0, 1, 0, 1, 0, 1])), "a int, b int")
    assert close(classification_metrics(df, "a", "b").first()["specificity"], 2 / 3)


def test_log_loss_example(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.8), (0, 0.65)], "y int, pt double")
    assert close(log_loss(df, "y", F.col("pt")).first()["log_loss"], 0.216162)


def test_roc_area_matches_pair_counting(spark):
    rng = np.random.default_rng(7)
    ys = rng.integers(0, 2, 400)
    scores = rng.integers(0, 30, 400).astype(float)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(ys, scores)], "y int, s double")
    pos = [s for y, s in zip(ys, scores) if y == 1]
    neg = [s for y, s in zip(ys, scores) if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    r = roc_auc(df, "y", "s").first()
    assert (r["positives"], r["negatives"]) == (len(pos), len(neg))
    assert close(r["auc"], wins / (len(pos) * len(neg)), 1e-12)


def test_roc_area_over_many_ranges(spark):
    from quarry.operators import ordered
    rng = np.random.default_rng(11)
    ys = rng.integers(0, 2, 3000)
    scores = rng.normal(size=3000) + ys
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(ys, scores)], "y int, s double")
    old = ordered.ROWS_PER_RANGE
    try:
        ordered.ROWS_PER_RANGE = 100
        got = roc_auc(df, "y", "s").first()["auc"]
    finally:
        ordered.ROWS_PER_RANGE = old
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    n1 = ys.sum()
    n0 = len(ys) - n1
    expected = (ranks[ys == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert close(got, expected, 1e-12)


def test_roc_area_without_a_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] is None
