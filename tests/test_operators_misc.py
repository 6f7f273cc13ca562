"""Small operators: projections, fills, joins, rule hits, vectors, lags and model runs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quarry.functions.scalar import rule_hits, vector_to_columns
from quarry.operators.relational import (
    attach_labels, drop_missing, fill_constant, keep_suffix, project, rank_by_mean, rename,
)
from quarry.plans.inventory import lag_windows, next_row_label


def test_projection_and_names_with_dots_and_spaces(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`education.num` int, ` Price` int, keep int")
    out = rename(project(df, keep=["education.num", " Price"]), {"education.num": "education_num", " Price": "price"})
    assert out.columns == ["education_num", "price"]
    assert project(df, drop=["keep"]).columns == ["education.num", " Price"]


def test_missing_suffix_and_constant_fill(spark):
    df = spark.createDataFrame([("4.9/5", 1.0), ("[0 deals]", None), (None, 2.0)], "rating string, price double")
    assert drop_missing(df, ["rating", "price"]).count() == 1
    assert keep_suffix(df, "rating", "/5").count() == 1
    assert [r["price"] for r in fill_constant(df, ["price"], 0.0).collect()] == [1.0, 0.0, 2.0]


def test_labels_keep_the_fact_grain(spark):
    facts = spark.createDataFrame([("A", 1, 10.0), ("A", 1, 20.0), ("B", 1, 5.0)], "k string, m int, v double")
    labels = spark.createDataFrame([("A", 1, 0.5)], "k string, m int, label double")
    assert attach_labels(facts, labels, ["k", "m"]).count() == 2
    ranked = rank_by_mean(facts, "k", "v", 1)
    assert [tuple(r) for r in ranked.collect()] == [("A", 15.0)]


def test_rule_hits_see_earlier_rules(spark):
    # Made-up broken lines for the test.
    df = spark.createDataFrame([('a""b',), ("ab",), ("x",)], "line string")
    hits = [tuple(r) for r in rule_hits(df, "line", [('""', '"'), ('a"', "A")]).collect()]
    assert hits == [(1, '""', 1), (2, 'a"', 1)]


def test_vector_columns(spark):
    df = spark.createDataFrame([(1.5, 2.0)], "a double, b double")
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df).select("v")
    out = vector_to_columns(vec, "v", ["x", "y"])
    assert out.dtypes == [("x", "float"), ("y", "float")] and tuple(out.first()) == (1.5, 2.0)


def test_lags_and_wrapped_labels(spark):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3, 5)]
    flows = spark.createDataFrame([("p", "in", m, float(i + 1)) for i, m in enumerate(months)],
                                  "product string, direction string, month date, quantity double")
    two = [(r["x"], r["y"]) for r in lag_windows(flows, 2).orderBy("month").collect()]
    assert two == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]
    wrapped = [r["label"] for r in next_row_label(flows, wrap=True).orderBy("month").collect()]
    assert wrapped == [2.0, 3.0, 4.0, 1.0]


def _line_data(spark):
    rows = [(float(i), 2.0 * i + 1.0, "train" if i % 4 else "test") for i in range(40)]
    df = spark.createDataFrame(rows, "x double, label double, split string")
    return df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
