"""Exact quantiles against NumPy, and the rank bound of the approximate mode."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.quantiles import fill_median, quantile_values, quantiles

PROBS = [0.0, 0.1, 0.25, 0.29, 0.5, 0.7, 0.75, 0.9, 1.0]


def _disc(values, p):
    s = sorted(values)
    from decimal import ROUND_CEILING, Decimal
    k = int((Decimal(repr(p)) * len(s)).to_integral_value(rounding=ROUND_CEILING))
    return s[min(max(k, 1), len(s)) - 1]


@pytest.mark.parametrize("n,distinct", [(1, 1), (2, 2), (7, 3), (1000, 40), (5000, 5000)])
def test_exact_quantiles_match_numpy(spark, n, distinct):
    rng = np.random.default_rng(n)
    values = [float(v) for v in (rng.integers(0, distinct, n) if distinct < n else rng.normal(size=n))]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").repartition(4)
    lin = quantile_values(df, "v", PROBS, method="linear")
    disc = quantile_values(df, "v", PROBS, method="disc")
    for p in PROBS:
        assert math.isclose(lin[p], float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-12)
        assert disc[p] == _disc(values, p)


def test_band_survives_a_small_sketch(spark):
    rng = np.random.default_rng(3)
    values = list(rng.normal(size=3000))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = quantile_values(df, "v", [0.5, 0.9], method="disc", accuracy=10)
    assert got[0.5] == _disc(values, 0.5) and got[0.9] == _disc(values, 0.9)


def test_approximate_rank_is_close(spark):
    values = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = quantile_values(df, "v", [0.25, 0.5, 0.75], method="disc", approx=True)
    for p, v in got.items():
        assert v in set(map(float, values))
        assert abs(v + 1 - math.ceil(p * len(values))) <= 0.01 * len(values)


def test_empty_column_gives_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    rows = {(r["column_name"], r["p"]): r["value"] for r in quantiles(df, ["a", "b"], [0.5]).collect()}
    assert rows[("a", 0.5)] is None and rows[("b", 0.5)] == 1.0


def test_fill_median_uses_each_columns_own_median(spark):
    df = spark.createDataFrame([(1.0, 10.0), (3.0, None), (None, 30.0), (10.0, 40.0)], "price double, rating double")
    out = sorted(tuple(r) for r in fill_median(df, ["price", "rating"]).collect())
    assert out == sorted([(1.0, 10.0), (3.0, 30.0), (3.0, 30.0), (10.0, 40.0)])


def test_histogram_and_density_ignore_nan_and_null(spark):
    from quarry.operators.profiling import histogram, kernel_density

    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (float("nan"),), (None,), (2.0,)], "v double")
    hist = histogram(df, "v", 4).collect()
    assert [r["cnt"] for r in hist] == [1, 0, 1, 2] and hist[-1]["hi"] == 2.0
    assert abs(sum(r["density"] * 0.5 for r in hist) - 1.0) < 1e-12
    dens = kernel_density(df, "v", 5).collect()
    assert len(dens) == 5 and all(r["density"] > 0 for r in dens)


def test_coarse_sketches_narrow_until_every_rank_is_met(spark):
    """Many rounds, many equal values, and infinities at both ends."""
    rng = np.random.default_rng(4)
    values = [*rng.normal(size=700), *[0.25] * 900, float("inf"), float("-inf"), -0.0, 0.0]
    other = [float(v) for v in rng.integers(0, 3, len(values))]
    df = spark.createDataFrame([(float(v), w) for v, w in zip(values, other)], "v double, w double").repartition(5)
    got = {(r["column_name"], r["p"]): r["value"]
           for r in quantiles(df, ["v", "w"], PROBS, method="disc", accuracy=20).collect()}
    assert got == {(c, p): _disc(vs, p) for c, vs in (("v", values), ("w", other)) for p in PROBS}


def test_exact_quantiles_sort_nothing(spark):
    """The passes over the column are aggregations; their result is a handful of literals."""
    df = spark.range(50000).select((F.col("id") * 7919 % 50021).cast("double").alias("v"))
    out = quantiles(df, ["v"], [0.5])
    assert "Window" not in out._jdf.queryExecution().optimizedPlan().toString()
    want = float(np.quantile(np.arange(50000, dtype=np.int64) * 7919 % 50021, 0.5))
    assert out.first()["value"] == want
