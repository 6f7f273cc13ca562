"""Forecasts refitted over time, the choice between forecasters, and scores by models that never saw a person's income."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quarry.plans import census, fund_reviews, funds, inventory
from quarry.sources.tables import read_table


def plain_choice(values: list[float]) -> tuple:
    """(tested, errors, best, forecast) of one series by a plain loop with NumPy's solver."""

    def expected(past: list[float], back: int) -> float:
        cases = [past[i - back:i + 1] for i in range(back, len(past))]
        if len(cases) < 8:
            return past[-1]
        table = np.array([[1.0, *case[:-1]] for case in cases])
        centred = table[:, 1:] - table[:, 1:].mean(axis=0)
        if np.linalg.matrix_rank(centred, tol=1e-6 * max(np.abs(centred).max(), 1e-300)) < back:
            return past[-1]
        slopes = np.linalg.lstsq(centred, np.array([case[-1] for case in cases]), rcond=None)[0]
        return float(np.mean([case[-1] for case in cases]) + slopes @ (np.array(past[-back:]) - table[:, 1:].mean(axis=0)))

    forecasters = {"last": lambda past: past[-1], "one": lambda past: expected(past, 1), "three": lambda past: expected(past, 3)}
    tested = range(max(1, 67 * len(values) // 100), len(values))
    errors = [float(np.mean([abs(f(values[:i]) - values[i]) for i in tested])) if tested else None for f in forecasters.values()]
    best = next(n for n, e in zip(forecasters, errors) if not tested or e <= min(errors) * (1 + 1e-9))
    return len(tested), errors, best, forecasters[best](values)


def test_model_choice_equals_a_plain_loop(spark, small_dir):
    draw = np.random.default_rng(8)
    wave = [float(50 + 40 * np.sin(i) + draw.normal()) for i in range(60)]
    series = {"random": draw.integers(1, 500, 40), "wave": wave, "short": [5, 7], "one": [3], "constant": [4] * 40,
              "pattern": [1, 2] * 20, "nine": draw.integers(1, 9, 9), "large": 1e6 + 1000 * draw.random(50)}
    rows = [(name, "in", dt.date(2000 + i // 12, i % 12 + 1, 1), float(v)) for name, values in series.items() for i, v in enumerate(values)]
    made = inventory.model_choice(spark.createDataFrame(rows, "product string, direction string, month date, quantity double")).collect()
    flows = {(name, "in"): [float(v) for v in values] for name, values in series.items()}
    for r in inventory.inventory_monthly_flows(spark, small_dir).orderBy("month").collect():
        flows.setdefault((r["product"], r["direction"]), []).append(r["quantity"])
    found = made + inventory.inventory_model_choice(spark, small_dir).collect()
    assert len(found) == len(flows)
    for r in found:
        tested, errors, best, forecast = plain_choice(flows[r["product"], r["direction"]])
        assert (r["tested"], r["best"]) == (tested, best), r
        if tested:
            assert [r["mae_last"], r["mae_one"], r["mae_three"]] == pytest.approx(errors, rel=1e-6, abs=1e-6), r
        else:
            assert r["mae_last"] is r["mae_one"] is r["mae_three"] is None
        assert r["forecast"] == pytest.approx(forecast, rel=1e-6), r


def test_monthly_refit_beats_the_mean_and_sees_no_later_month(spark, small_dir, scratch_dir):
    holdings, cells = read_table(spark, small_dir, "holdings"), read_table(spark, small_dir, "margin_cells")
    full = fund_reviews.run_monthly_refit(spark, holdings, cells, f"{scratch_dir}/full").collect()
    margins = [(r["month"], r["margin"]) for r in funds.margin_series(cells).collect()]
    known = [r for r in full if r["margin"] is not None]
    means = {m: np.mean([v for month, v in margins if month < m]) for m in {r["month"] for r in known}}
    error = np.mean([(r["prediction"] - r["margin"]) ** 2 for r in known])
    assert error ** 0.5 <= 0.8 * np.mean([(means[r["month"]] - r["margin"]) ** 2 for r in known]) ** 0.5
    assert spark.read.parquet(f"{scratch_dir}/full/errors").count() == len(means)

    # Holdings from a month on become worthless, and its margins and all later ones turn round.
    cut = sorted(means)[len(means) // 2]
    late = F.col("report_ts") >= F.lit(cut)
    changed = holdings.withColumn("market_value_local", F.when(~late, F.col("market_value_local"))).withColumn(
        "currency", F.when(late, F.lit("XXX")).otherwise(F.col("currency")))
    headers = cells.where((F.col("row_no") == funds.HEADER_ROW) & (F.trim("cell_value") >= cut.strftime("%Y/%m"))).select(
        "workbook", "sheet_index", "col_no", F.lit(funds.VALUE_ROW).alias("row_no"), F.lit(True).alias("late"))
    turned = cells.join(headers, ["workbook", "sheet_index", "col_no", "row_no"], "left").withColumn(
        "cell_value", F.when(F.col("late"), F.lit("-0.9")).otherwise(F.col("cell_value"))).drop("late")
    again = fund_reviews.run_monthly_refit(spark, changed, turned, f"{scratch_dir}/changed").collect()

    def until(rows):
        return {(r["month"], r["fund_code"]): r["prediction"] for r in rows if r["month"] <= cut}

    assert until(again) == pytest.approx(until(full), rel=1e-6, abs=1e-9)
    assert [r for r in again if r["month"] > cut] != [r for r in full if r["month"] > cut]


def test_portfolio_of_given_up_and_worthless_items(spark):
    """Made-up holdings: a currency that is given up, a fund without value, and a month without a report."""
    rows = [("A", "2020-01-31", 1, 1, "EUR", "30"), ("A", "2020-01-31", 1, 1, None, "10"), ("A", "2020-02-29", 1, 1, None, None),
            ("A", "2020-02-29", 1, 1, "eur ", "5"), ("A", "2020-04-30", 1, 1, "EUR", "5"), ("B", "2020-02-29", 1, 1, "EUR", "0")]
    holdings = spark.createDataFrame(rows, "fund_code string, report_ts string, security_type int, sector int, currency string, v string").select(
        "*", F.col("v").cast("decimal(12,2)").alias("market_value_local")).withColumn("report_ts", F.col("report_ts").cast("timestamp"))
    found = fund_reviews.portfolio_shares(holdings).where("dimension = 'currency'")
    assert {(r["fund_code"], r["month"].month, r["item"]): tuple(r)[4:5] + tuple(r)[6:] for r in found.collect()} == {
        ("A", 1, "EUR"): (1, 0.75, None), ("A", 1, None): (1, 0.25, None), ("A", 2, "EUR"): (0, 0.0, 0.75),
        ("A", 2, None): (1, 0.0, 0.25), ("A", 2, "eur "): (1, 1.0, 0.0), ("A", 4, "EUR"): (1, 1.0, None), ("B", 2, "EUR"): (1, None, None)}


def test_portfolio_of_repeated_and_undated_holdings(spark):
    """Made-up holdings: repeated rows count again, and holdings without a date are a month of their own."""
    rows = [("A", "2020-01-31", "EUR", "30"), ("A", "2020-01-31", "EUR", "30"), ("A", "2020-01-31", "USD", "-20"), ("A", "2020-02-29", "USD", "-5"),
            ("A", None, "EUR", "3"), ("A", None, "USD", "1"), (None, "2020-01-31", None, "7")]
    holdings = spark.createDataFrame(rows, "fund_code string, report_ts string, currency string, v string").select(
        "fund_code", F.col("report_ts").cast("timestamp").alias("report_ts"), F.lit(None).cast("int").alias("security_type"),
        F.lit(None).cast("int").alias("sector"), "currency", F.col("v").cast("decimal(12,2)").alias("market_value_local"))
    found = fund_reviews.portfolio_shares(holdings)
    assert {(r["fund_code"], r["month"] and r["month"].month, r["item"]): (r["holdings"], float(r["value_local"]), r["share"], r["share_before"])
            for r in found.where("dimension = 'currency'").collect()} == {
        ("A", 1, "EUR"): (2, 60.0, 1.5, None), ("A", 1, "USD"): (1, -20.0, -0.5, None), ("A", 2, "EUR"): (0, 0.0, 0.0, 1.5),
        ("A", 2, "USD"): (1, -5.0, 1.0, -0.5), ("A", None, "EUR"): (1, 3.0, 0.75, 0.75), ("A", None, "USD"): (1, 1.0, 0.25, 0.25),
        (None, 1, None): (1, 7.0, 1.0, None)}
    assert fund_reviews.portfolio_shares(holdings.limit(0)).collect() == []


def test_income_scores_beat_the_majority_and_ignore_a_persons_own_income(spark, small_dir, scratch_dir):
    persons = read_table(spark, small_dir, "census")
    scores = census.run_income_scoring(spark, persons, f"{scratch_dir}/full").collect()
    assert len(scores) == persons.count() and all(0 <= r["probability"] <= 1 for r in scores)
    known = [(r["income"] == ">50K", r["prediction"], r["probability"]) for r in scores if r["income"] is not None]
    share = np.mean([y for y, _, _ in known])

    def weighted_f1(guesses):
        total = 0.0
        for side in (0, 1):
            hit = sum(y == side == p for (y, _, _), p in zip(known, guesses))
            total += 2 * hit / max(sum(y == side for y, _, _ in known) + sum(p == side for p in guesses), 1) * np.mean([y == side for y, _, _ in known])
        return total

    assert weighted_f1([p for _, p, _ in known]) >= weighted_f1([int(share > 0.5)] * len(known)) + 0.05
    assert np.mean([(p - y) ** 2 for y, _, p in known]) < share * (1 - share)

    # One part's incomes turn round: its own scores stay, others change.
    part = census.scoring_rows(persons).where("part = 0").select("person_id")
    own = {r["person_id"] for r in part.collect()}
    turned = persons.join(part.withColumn("own", F.lit(True)), "person_id", "left").withColumn(
        "income", F.when(F.col("own") & (F.col("income") == ">50K"), "<=50K").when(F.col("own"), ">50K").otherwise(F.col("income")))
    again = {r["person_id"]: r["probability"] for r in census.run_income_scoring(spark, turned, f"{scratch_dir}/turned").collect()}
    before = {r["person_id"]: r["probability"] for r in scores}
    assert {i: again[i] for i in own} == pytest.approx({i: before[i] for i in own}, abs=1e-6)
    assert max(abs(again[i] - before[i]) for i in before.keys() - own) > 0.01


@pytest.mark.parametrize("incomes", [[], [None] * 12, ["<=50K"] * 12, [">50K"] * 12])
def test_income_scores_with_little_to_learn(spark, scratch_dir, tiny_dir, incomes):
    """Made-up persons without any feature."""
    schema = read_table(spark, tiny_dir, "census").schema
    rows = [tuple(i if f.name == "person_id" else income if f.name == "income" else None for f in schema) for i, income in enumerate(incomes)]
    persons = spark.createDataFrame(rows, StructType([StructField(f.name, f.dataType) for f in schema]))
    scores = census.run_income_scoring(spark, persons, scratch_dir).collect()
    expected = {None: 0.5, "<=50K": 0.0, ">50K": 1.0}
    assert len(scores) == len(incomes) and all(r["probability"] == pytest.approx(expected[r["income"]], abs=1e-3) for r in scores)
