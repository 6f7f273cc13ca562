"""Fund reviews: what each fund holds month by month, and how well its margins could be foreseen.

Both jobs reduce the holdings to sums per fund and month before anything else
happens, so a fund with very many holdings is combined where its rows are read.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import local_rows, run_dir, small_side
from quarry.functions.scalar import epoch_seconds, month_start
from quarry.operators.metrics import rmse_by
from quarry.plans.funds import FEATURES, margin_series, to_local_currency, typed_holdings
from quarry.sources.files import write_table
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

DIMENSIONS = ("security_type", "sector", "currency")


# ---------------------------------------------------------------- composition

def portfolio_shares(holdings: DataFrame) -> DataFrame:
    """Market value per fund, month, dimension and item, with the item's share this month and the month before.

    Items that a fund gave up since the month before stay for one month with 0 holdings.  A missing
    value is an item of its own (NULL).  Shares are NULL where the fund's total is 0 or unknown.
    """
    items = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("item")) for d in DIMENSIONS]))
    value = F.coalesce("market_value_local", F.lit(0)).cast("decimal(12,2)")
    key = ["fund_code", "month", "dimension", "item"]
    held = (holdings.select("fund_code", month_start(F.col("report_ts")).alias("month"), value.alias("value"), items.alias("of"))
            .groupBy("fund_code", "month", "of.dimension", "of.item")
            .agg(F.count("*").alias("holdings"), F.sum("value").alias("value")))
    # Each sum also goes to the month after it, there without a number of holdings.  One value column keeps the shuffled rows narrow.
    twice = held.withColumn("ago", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "fund_code", F.add_months("month", F.col("ago")).alias("month"), "dimension", "item",
        F.when(F.col("ago") == 0, F.col("holdings")).alias("holdings"), "value").repartition("fund_code", "month", "dimension")
    is_held = F.col("holdings").isNotNull()
    both = twice.select(*key, "holdings", F.when(is_held, F.col("value")).alias("value_local"),
                        F.when(~is_held, F.col("value")).alias("value_before"))

    # One order of rows gives the fund's totals and joins the two months of an item.
    by_item = Window.partitionBy("fund_code", "month", "dimension").orderBy("item")
    fund = by_item.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_item = by_item.rangeBetween(Window.currentRow, Window.currentRow)
    known = both.select(
        *key, "holdings", "value_local", F.sum("value_before").over(same_item).alias("value_before"),
        F.count("holdings").over(same_item).alias("item_held"), F.count("holdings").over(fund).alias("fund_held"),
        *[F.sum(c).over(fund).alias(f"all_{c}") for c in ("value_local", "value_before")])

    def share(column: str) -> F.Column:
        total = F.col(f"all_{column}").cast("double")
        return F.when(total != 0, F.coalesce(column, F.lit(0)).cast("double") / total)

    return known.where((F.col("fund_held") > 0) & (is_held | (F.col("item_held") == 0))).select(
        *key, F.coalesce("holdings", F.lit(0)).cast("long").alias("holdings"),
        F.coalesce("value_local", F.lit(0)).cast("decimal(22,2)").alias("value_local"),
        share("value_local").alias("share"), share("value_before").alias("share_before"))


def fund_portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every fund holds by security type, sector and currency, beside its shares of the month before."""
    return portfolio_shares(read_table(spark, data_dir, "holdings"))


# ---------------------------------------------------------------- forecasts, refitted every month

#: Months of holdings that a forecast needs behind it.
LEAST_HISTORY = 12
#: Fixed units that bring the features to similar sizes.  They don't change a least squares forecast.
UNITS = {f: 1e6 for f in FEATURES if f.endswith("_local")} | {"month_seconds": 365.25 * 86400}


def codes_by_month(typed: DataFrame, column: str, last: dt.date) -> DataFrame:
    """(month, <column>, <column>_idx): each value's rank by its number of holdings up to that month."""
    counts = typed.where(F.col(column).isNotNull()).groupBy(column, "month").agg(F.count("*").alias("n"))
    months = counts.groupBy(column).agg(F.min("month").alias("first")).select(
        column, F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy(column).orderBy("month"))
    order = Window.partitionBy("month").orderBy(F.col("so_far").desc(), column)
    return months.join(counts, [column, "month"], "left").withColumn("so_far", so_far).select(
        column, "month", (F.row_number().over(order) - 1).cast("double").alias(f"{column}_idx"))


def known_features(holdings: DataFrame, margins: DataFrame) -> DataFrame:
    """Each holding of a fund with a margin: its features as known in that month, and the next month's margin.

    Codes count holdings up to the month only; a missing feature takes the mean of its own month.
    """
    typed = typed_holdings(holdings)
    last = typed.agg(F.max("month")).first()[0]
    rows = to_local_currency(typed)
    for column in ("fund_code", "currency"):
        rows = rows.join(small_side(codes_by_month(typed, column, last)), [column, "month"], "left")
    nexts = margins.select("fund_code", F.add_months("month", -1).alias("month"), F.col("margin").alias("label"))
    rows = (rows.join(small_side(margins), ["fund_code", "month"]).join(small_side(nexts), ["fund_code", "month"], "left")
            .withColumnRenamed("fund_code_idx", "fund_idx").withColumn("month_seconds", epoch_seconds(F.col("month"))))
    rows = rows.select("fund_code", "month", "label", *[(F.col(f).cast("double") / UNITS.get(f, 1.0)).alias(f) for f in FEATURES])
    means = rows.groupBy("month").agg(*[F.avg(f).alias(f"mean_{f}") for f in FEATURES])
    return rows.join(small_side(means), "month").select(
        "fund_code", "month", "label", *[F.coalesce(f, f"mean_{f}", F.lit(0.0)).alias(f) for f in FEATURES])


def _least_squares(sums: np.ndarray) -> np.ndarray:
    """Intercept and slopes from the summed products of (1, features, label); the smallest ones where several fit."""
    means = sums[0] / sums[0, 0]
    spread = sums / sums[0, 0] - np.outer(means, means)
    size = np.sqrt(np.maximum(np.diag(spread), 0.0))
    size[size <= 1e-9 * np.abs(means)] = np.inf  # constant so far: no slope
    related = spread / np.outer(size, size)
    slopes = np.linalg.pinv(related[1:-1, 1:-1], rcond=1e-9, hermitian=True) @ (spread[1:-1, -1] / size[1:-1]) / size[1:-1]
    return np.array([means[-1] - slopes @ means[1:-1], *slopes])


def monthly_fits(rows: DataFrame, months: list[dt.date]) -> list[tuple]:
    """(month, intercept, slopes): for each of ``months``, the fit to all labels known before it.

    One pass sums the products of all columns per month.  Their running totals are all that a
    refit needs, so the rows are read once however many months there are.
    """
    terms = [F.lit(1.0), *[F.col(f) for f in FEATURES], F.col("label")]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    per_month = rows.where(F.col("label").isNotNull()).groupBy("month").agg(
        *[F.sum(terms[i] * terms[j]) for i, j in pairs]).collect()
    fits = []
    for month in months:
        sums = np.zeros((len(terms), len(terms)))
        for row in per_month:
            if _next_month(row["month"]) < month:
                for (i, j), value in zip(pairs, row[1:]):
                    sums[i, j] += value
        if sums[0, 0]:
            fits.append((month, *map(float, _least_squares(np.triu(sums) + np.triu(sums, 1).T))))
        else:  # nothing known yet: margins stay as they are
            fits.append((month, 0.0, *[float(f == "margin") for f in FEATURES]))
    return fits


def _next_month(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def run_monthly_refit(spark: SparkSession, holdings: DataFrame, cells: DataFrame, out_dir: str) -> DataFrame:
    """Forecast every month's margins from the months before it, and rank the funds beside the real margins.

    Stores the predictions and each month's error below ``out_dir``.
    """
    margins = margin_series(cells).groupBy("fund_code", "month").agg(F.avg("margin").alias("margin"))
    write_table(margins, f"{out_dir}/margins")
    margins = spark.read.parquet(f"{out_dir}/margins")
    first = holdings.agg(F.add_months(month_start(F.min("report_ts")), LEAST_HISTORY)).first()[0]
    months = [] if first is None else [
        r["month"] for r in margins.where(F.col("month") >= F.lit(first)).select("month").distinct().orderBy("month").collect()]
    if not months:
        return spark.createDataFrame([], "month date, fund_code string, prediction double, margin double, rank int")

    write_table(known_features(holdings, margins), f"{out_dir}/features")
    rows = spark.read.parquet(f"{out_dir}/features")
    slopes = [f"slope_{f}" for f in FEATURES]
    fits = local_rows(spark, monthly_fits(rows, months), ", ".join(["month date", "intercept double", *[f"{s} double" for s in slopes]]))
    # A linear forecast's mean over a fund's holdings is the forecast for their mean.
    funds = rows.groupBy("fund_code", F.add_months("month", 1).alias("month")).agg(*[F.avg(f).alias(f) for f in FEATURES])
    expected = sum((F.col(s) * F.col(f) for s, f in zip(slopes, FEATURES)), F.col("intercept"))
    found = funds.join(F.broadcast(fits), "month").select("month", "fund_code", expected.alias("prediction"))
    order = Window.partitionBy("month").orderBy(F.col("prediction").desc(), "fund_code")
    ranked = found.join(margins, ["month", "fund_code"], "left").select(
        "month", "fund_code", "prediction", "margin", F.row_number().over(order).alias("rank"))
    write_table(ranked, f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    write_table(rmse_by(predictions.where(F.col("margin").isNotNull()), "month", "margin", "prediction"), f"{out_dir}/errors")
    log.info("errors of %d monthly forecasts are in %s/errors", len(months), out_dir)
    return predictions


def fund_monthly_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking of the funds that each month's forecast would have given, beside what happened."""
    return run_monthly_refit(spark, read_table(spark, data_dir, "holdings"), read_table(spark, data_dir, "margin_cells"),
                             run_dir(spark, "fund_monthly_refit"))


# DuckDB SQL over the same tables stating what the query returns; the tests compare the job with it.
FUND_PORTFOLIO_REPORT_SQL = """
    WITH h AS (SELECT *, CAST(date_trunc('month', report_ts) AS DATE) AS month, coalesce(market_value_local, 0) AS v FROM holdings),
    u AS (SELECT fund_code, month, 'security_type' AS dimension, CAST(security_type AS VARCHAR) AS item, v FROM h
          UNION ALL SELECT fund_code, month, 'sector', CAST(sector AS VARCHAR), v FROM h
          UNION ALL SELECT fund_code, month, 'currency', currency, v FROM h),
    g AS (SELECT fund_code, month, dimension, item, count(*) AS n, sum(v) AS v FROM u GROUP BY ALL),
    t AS (SELECT fund_code, month, nullif(sum(v), 0) AS total FROM h GROUP BY ALL),
    k AS (SELECT fund_code, month, dimension, item FROM g
          UNION SELECT fund_code, CAST(month + INTERVAL 1 MONTH AS DATE), dimension, item FROM g)
    SELECT k.fund_code, k.month, k.dimension, k.item, coalesce(g.n, 0) AS holdings, coalesce(g.v, 0) AS value_local,
           coalesce(g.v, 0) / t.total AS share, coalesce(b.v, 0) / tb.total AS share_before
    FROM k JOIN t ON t.fund_code = k.fund_code AND t.month = k.month
    LEFT JOIN g ON g.fund_code = k.fund_code AND g.month = k.month AND g.dimension = k.dimension
               AND g.item IS NOT DISTINCT FROM k.item
    LEFT JOIN g b ON b.fund_code = k.fund_code AND b.month + INTERVAL 1 MONTH = k.month AND b.dimension = k.dimension
                 AND b.item IS NOT DISTINCT FROM k.item
    LEFT JOIN t tb ON tb.fund_code = k.fund_code AND tb.month + INTERVAL 1 MONTH = k.month
"""
