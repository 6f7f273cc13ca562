"""Scalar column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import (
    binary_label, epoch_seconds, inner_path, line_amount, month_start, parse_date, parse_month_text,
    parse_plain_decimal, replace_literals, round_half_even, strip_tokens, threshold_class,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plain_decimal_accepts_only_plain_numbers(spark):
    got = _one(spark, ["9.4", " 9.4 ", "-3", "+0.5", "9,4", "", "n/a", None, "5d", "NaN", "1e3", ".5", "5."],
               parse_plain_decimal)
    assert got == [9.4, 9.4, -3.0, 0.5, None, None, None, None, None, None, None, None, None]


def test_line_amount_multiplies_parsed_texts(spark):
    df = spark.createDataFrame([("2.5", "4"), ("x", "4"), (None, "1")], "q string, p string")
    assert [r[0] for r in df.select(line_amount("q", "p")).collect()] == [10.0, None, None]


def test_inner_path_levels(spark):
    got = _one(spark, ["a", "a/b", "a/b/c", "a/b/c/d", "a/b/c/d/e", None], inner_path)
    assert got == ["a", "b", "b", "b/c", "b/c/d", None]


def test_threshold_class_is_closed_on_the_right(spark):
    got = _one(spark, [1.0, 3.2, 3.3, 4.1, 4.2, None, float("nan")], lambda c: threshold_class(c, (3.2, 4.1)),
               "v double")
    assert got == [0, 0, 1, 1, 2, None, None]


def test_round_half_even_follows_numpy(spark):
    got = _one(spark, [4.985, 0.125, 2.5, -2.5, 1.23456], lambda c: round_half_even(c, 2), "v double")
    assert got == [4.99, 0.12, 2.5, -2.5, 1.23]
    assert _one(spark, [2.5, 3.5], lambda c: round_half_even(c, 0), "v double") == [2.0, 4.0]


def test_strip_and_replace_literals(spark):
    assert _one(spark, ["~4.5/5", "5/5", None], lambda c: strip_tokens(c, ["/5", "~"])) == ["4.5", "5", None]
    rules = [("ab", "x"), ("xc", "y")]
    assert _one(spark, ["abc", "ab", "zz"], lambda c: replace_literals(c, rules)) == ["y", "x", "zz"]


def test_dates_parse_strictly(spark):
    got = _one(spark, ["2020-02-29", " 2020-03-01 ", "2020/03/01", "2021-02-30", "n/a", None], parse_date)
    assert got == [dt.date(2020, 2, 29), dt.date(2020, 3, 1), None, None, None, None]
    months = _one(spark, ["2019/03", " 2019/12 ", "2019-03", "19/03", "2019/13"], parse_month_text)
    assert months == [dt.date(2019, 3, 1), dt.date(2019, 12, 1), None, None, None]


def test_month_start_and_epoch(spark):
    df = spark.createDataFrame([(dt.date(2021, 5, 17),)], "d date")
    row = df.select(month_start("d").alias("m"), month_start("d", 1).alias("n"), epoch_seconds("d").alias("s")).first()
    assert row["m"] == dt.date(2021, 5, 1) and row["n"] == dt.date(2021, 6, 1)
    assert row["s"] == (dt.date(2021, 5, 17) - dt.date(1970, 1, 1)).days * 86400


def test_binary_label_treats_null_as_negative(spark):
    assert _one(spark, [">50K", "<=50K", None, ">50K "], lambda c: binary_label(c, ">50K")) == [1, 0, 0, 0]
