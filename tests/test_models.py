"""Model jobs against the bars of a naive baseline, on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.metrics import classification_metrics
from quarry.plans import census, funds, inventory, listings
from quarry.sources.tables import read_table
from tests.oracle import duck


def _majority_weighted_f1(df, label="label"):
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    total = sum(counts.values())
    top = max(counts.values())
    share = top / total
    return share * (2 * share / (1 + share))


@pytest.fixture(scope="module")
def fund_table(spark, small_dir):
    holdings, cells = funds._load(spark, small_dir)
    table = funds.model_table(funds.build_panel(holdings, cells)).persist()
    yield table
    table.unpersist()


def _baseline_rmse(table):
    mean = table.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    return table.where(F.col("split") == "test").agg(F.sqrt(F.avg(F.pow(F.col("label") - mean, 2)))).first()[0]


@pytest.mark.parametrize("model,factor", [("linear", 1.05), ("tree", 1.0), ("forest", 1.0)])
def test_fund_regressors_beat_the_mean(fund_table, model, factor):
    preds = funds.fit_and_predict(fund_table, model)
    rmse = {r["split"]: r["rmse"] for r in funds.split_rmse(preds).collect()}
    base = _baseline_rmse(fund_table)
    assert rmse["test"] <= factor * base if factor > 1 else rmse["test"] < base


def test_fund_features_exclude_the_label(fund_table):
    assert "f_label" not in fund_table.columns and len([c for c in fund_table.columns if c.startswith("f_")]) == 11


def test_fund_forecast_names_strong_funds(spark, small_dir, scratch_dir):
    holdings, cells = funds._load(spark, small_dir)
    top, scores = funds.run_fund_forecast(spark, holdings, cells, scratch_dir)
    names = [r["fund_code"] for r in top.collect()]
    assert len(names) == 5
    test_scores = {r["model"]: r["rmse"] for r in scores.where(F.col("split") == "test").collect()}
    winner = min((k for k in test_scores if k != "baseline"), key=lambda k: test_scores[k])
    assert test_scores[winner] < test_scores["baseline"]
    table = spark.read.parquet(f"{scratch_dir}/predictions_{winner}")
    means = {r[0]: r[1] for r in table.where(F.col("split") == "test").groupBy("fund_code").agg(
        F.avg("label")).collect()}
    p90 = float(np.quantile(sorted(means.values()), 0.9))
    assert sum(1 for n in names if means[n] > p90) >= 2


@pytest.fixture(scope="module")
def census_table(spark, small_dir):
    table = census.model_table(read_table(spark, small_dir, "census")).persist()
    yield table
    table.unpersist()


@pytest.mark.parametrize("model", ["mlp", "forest"])
def test_census_classifiers_beat_the_majority(census_table, model):
    train = census_table.where(F.col("split") == "train")
    test = census_table.where(F.col("split") == "test")
    fitted, per_fold = census.cross_validate(train, model)
    f1 = classification_metrics(fitted.transform(test), "label", "prediction").first()["weighted_f1"]
    assert f1 >= _majority_weighted_f1(test) + 0.05
    for _m, fold, rows, fold_f1 in per_fold:
        assert rows > 0
        assert fold_f1 > _majority_weighted_f1(train.where(F.col("fold") == fold))


def test_census_logistic_ranks_incomes(spark, small_dir):
    out = {r["split"]: r["auc"] for r in census.census_logistic_auc(spark, small_dir).collect()}
    assert out["test"] >= 0.80


def test_census_split_share(spark, small_dir):
    df = census.census_split(spark, small_dir)
    share = df.where(F.col("split") == "train").count() / df.count()
    assert abs(share - 0.6) < 0.03


def test_listing_sweeps_reach_the_majority_share(spark, small_dir):
    rows = listings.model_rows(read_table(spark, small_dir, "listings")).persist()
    test = rows.where(F.col("split") == "test")
    top = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    for _d, acc in listings.depth_sweep(rows, "tree"):
        assert acc >= top - 0.01
    rows.unpersist()


def test_pooled_forecaster_beats_the_mean(spark, small_dir):
    flows = inventory.monthly_flows(read_table(spark, small_dir, "movements"))
    rows = inventory.pooled_rows(flows).persist()
    for direction in ("in", "out"):
        part = rows.where(F.col("direction") == direction)
        mean = part.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
        base = part.where(F.col("split") == "test").agg(F.avg(F.pow(F.col("label") - mean, 2))).first()[0]
        pred = inventory.pooled_predictions(rows, direction)
        mse = pred.where(F.col("split") == "test").agg(
            F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
        assert mse <= 1.1 * base
    rows.unpersist()


def _pooled_rows_of(spark, products):
    """Made-up training rows: eight months of each product, whose label depends on the product."""
    return spark.range(products * 8).selectExpr(
        "concat('p', id div 8) AS product", "'in' AS direction", "add_months(DATE'2020-01-01', int(id % 8)) AS month",
        "(id % 8) / 8D AS scaled", "(id div 8 % 2) * 0.8D + (id % 3) / 10D AS label", "if(id % 4 = 3, 'test', 'train') AS split")


def test_pooled_features_do_not_grow_with_the_products(spark):
    sizes = set()
    for products in (10, 300):
        pred = inventory.pooled_predictions(_pooled_rows_of(spark, products), "in").persist()
        sizes.add(pred.first()["features"].size)
        error, spread = pred.where("split = 'test'").agg(
            F.avg(F.pow(F.col("label") - F.col("prediction"), 2)), F.var_pop("label")).first()
        assert error < 0.5 * spread  # products are still told apart
        pred.unpersist()
    assert len(sizes) == 1


def test_pooled_training_rows_are_spread_over_tasks(spark):
    pred = inventory.pooled_predictions(_pooled_rows_of(spark, 40_000), "in")
    sizes = [r["count"] for r in pred.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 320_000 and max(sizes) < 120_000


def test_product_effect_ignores_a_rows_own_label(spark):
    rows = _pooled_rows_of(spark, 6)
    own = (F.col("product") == "p3") & (F.col("month") == "2020-02-01")
    changed = rows.withColumn("label", F.when(own, F.col("label") + 0.5).when(
        (F.col("product") == "p4") & (F.col("month") == "2020-02-01"), F.col("label") - 0.5).otherwise(F.col("label")))
    before, after = (inventory.with_product_effect(r).where(own).first()["effect"] for r in (rows, changed))
    assert math.isclose(before, after)


def test_leaderboard_per_series_rows_are_exact(spark, small_dir):
    board = inventory.inventory_model_leaderboard(spark, small_dir).collect()
    con = duck(small_dir)
    want = dict(((d, (tr, te)) for d, tr, te in con.execute(
        f"""SELECT direction,
                   avg(pow(scaled - prediction, 2)) FILTER (WHERE pair_split = 'train'),
                   avg(pow(scaled - prediction, 2)) FILTER (WHERE pair_split = 'test')
            FROM ({inventory._PREDICTIONS_SQL}) p GROUP BY direction""").fetchall()))
    per_series = [r for r in board if r["run"] == "per_series"]
    assert len(per_series) == 2
    for r in per_series:
        tr, te = want[r["direction"]]
        assert math.isclose(r["train_mse"], tr, abs_tol=1e-6) and math.isclose(r["test_mse"], te, abs_tol=1e-6)
    for d in ("in", "out"):
        assert sum(1 for r in board if r["direction"] == d and r["best"]) == 1
