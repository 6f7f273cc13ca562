"""Joins, totals and rankings on small hand-made tables (the cases the cycling,
trip and fund tests pin down)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators.profiling import rank_by_frequency
from quarry.operators.quantiles import quantile_values
from quarry.operators.relational import (
    count_by_role, exclude_values, key_set_diff, leader, leader_per_group, left_join_skew_safe,
    next_period_label, stack_metrics, top_n, top_n_per_group, total_by_role,
)
from quarry.plans import cycling, funds, trips

RIDERS = "rider_id string, rider_name string, province string"
ROUTES = "route_id int, route_name string, length_km int"
ACTS = "route_id int, rider_id string, activity_date date"
D1, D2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def test_enriched_keeps_lonely_riders_and_duplicate_activities(spark):
    riders = spark.createDataFrame([("1", "Ana", "SJ"), ("2", "Beto", "SJ")], RIDERS)
    routes = spark.createDataFrame([(10, "R", 5)], ROUTES)
    acts = spark.createDataFrame([(10, "1", D1), (10, "1", D1), (10, "1", D2), (10, "9", D1)], ACTS)
    out = cycling.enriched(riders, routes, acts)
    assert out.count() == 4
    lonely = out.where(F.col("rider_id") == "2").collect()
    assert len(lonely) == 1 and all(lonely[0][c] is None for c in lonely[0].asDict() if c not in
                                    ("rider_id", "rider_name", "province"))


def test_enriched_with_missing_and_repeated_keys(spark):
    riders = spark.createDataFrame([("1", "Ana", "SJ"), ("1", "Ana", "SJ"), (None, "Eva", None), ("2", None, "H")], RIDERS)
    routes = spark.createDataFrame([(10, "R", 5)], ROUTES)
    acts = spark.createDataFrame([(10, "1", D1), (None, "1", D2), (99, "1", None), (10, None, D1)], ACTS)
    found = Counter(tuple(r) for r in cycling.enriched(riders, routes, acts).collect())
    ana, none = ("1", "Ana", "SJ"), (None,) * 3
    assert found == {(*ana, 10, "1", D1, 10, "R", 5): 2, (*ana, None, "1", D2, *none): 2, (*ana, 99, "1", None, *none): 2,
                     (None, "Eva", None, *none, *none): 1, ("2", None, "H", *none, *none): 1}


def test_totals_and_daily_means(spark):
    riders = spark.createDataFrame([("1", "a", "P"), ("2", "b", "P"), ("3", "c", "P")], RIDERS)
    routes = spark.createDataFrame([(10, "x", 10), (20, "y", 20), (8, "z", 8)], ROUTES)
    acts = spark.createDataFrame(
        [(10, "1", D1), (10, "1", D1), (10, "1", D2), (10, "2", D1), (20, "3", D1), (10, "3", D1), (8, "3", D2)],
        ACTS)
    totals = cycling.km_by_province(riders, routes, acts)
    assert _rows(totals, "rider_id", "total_km") == [("1", 30), ("2", 10), ("3", 38)]
    means = cycling.mean_daily_km(riders, routes, acts)
    assert dict(_rows(means, "rider_id", "mean_daily_km"))["3"] == 19.0


def test_total_is_null_without_km(spark):
    riders = spark.createDataFrame([("1", "a", "P"), ("2", "b", "P")], RIDERS)
    routes = spark.createDataFrame([(10, "x", None)], ROUTES)
    acts = spark.createDataFrame([(10, "1", D1)], ACTS)
    assert _rows(cycling.km_by_province(riders, routes, acts), "rider_id", "total_km") == [("1", None), ("2", None)]


def test_repeated_rider_rows_multiply_their_activities(spark):
    riders = spark.createDataFrame([("1", "a", "P"), ("1", "a", "P")], RIDERS)
    routes = spark.createDataFrame([(10, "x", 7)], ROUTES)
    acts = spark.createDataFrame([(10, "1", D1)], ACTS)
    assert _rows(cycling.km_by_province(riders, routes, acts), "rider_id", "total_km") == [("1", 14)]
    assert _rows(cycling.mean_daily_km(riders, routes, acts), "rider_id", "mean_daily_km") == [("1", 14.0)]


def test_report_ranks_riders_without_km_last(spark, scratch_dir):
    """Rider 2 only rode a route of unknown length, rider 3 and the one without an id never rode, and rider 1 has two provinces."""
    spark.createDataFrame([("1", "a", "SJ"), ("1", "a", "H"), ("2", "b", "SJ"), ("3", "c", "SJ"), (None, "d", None)], RIDERS).write.parquet(f"{scratch_dir}/riders.parquet")
    spark.createDataFrame([(10, "x", 5), (20, "y", None)], ROUTES).write.parquet(f"{scratch_dir}/routes.parquet")
    spark.createDataFrame([(10, "1", D1), (10, "1", D2), (20, "2", D1), (10, None, D1)], ACTS).write.parquet(f"{scratch_dir}/activities.parquet")
    assert {tuple(r) for r in cycling.rider_report(spark, scratch_dir).collect()} == {
        ("province", "SJ", "1", 10.0), ("province", "SJ", "2", 0.0), ("province", "H", "1", 10.0), ("province", None, None, 0.0),
        ("daily", None, "1", 10.0), ("daily", None, None, 0.0)}


def test_top_n_turns_null_into_zero(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], "id string, v bigint")
    assert [tuple(r) for r in top_n(df, 3, "v", "id").collect()] == [("c", 2), ("a", 1), ("b", 0)]
    assert top_n(df, 10, "v", "id").count() == 3


def test_top_n_per_group_is_independent_per_group(spark):
    rows = [("g1", str(i), v) for i, v in enumerate([3, 1, 8, 6, 10])] + \
           [("g2", str(i), v) for i, v in enumerate([23, 21, 28, 26, 20])] + [(None, "x", 5)]
    df = spark.createDataFrame(rows, "g string, id string, v bigint").repartition(3)
    out = set(_rows(top_n_per_group(df, 2, "g", "v", "id"), "g", "v"))
    assert out == {("g1", 10), ("g1", 8), ("g2", 28), ("g2", 26), (None, 5)}


def test_ties_break_by_ascending_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1)], "id string, v bigint")
    assert [r["id"] for r in top_n(df, 1, "v", "id").collect()] == ["a"]


def test_role_counts_and_revenue(spark):
    trips_df = spark.createDataFrame(
        [("o1", "d1", 20.0), ("o1", "d1", 10.0), ("o2", "d1", 60.0), ("o2", "d2", 10.0), ("o3", "d2", 40.0),
         ("o3", "d3", 30.0), ("o3", "d3", 50.0), (None, "d3", 1.0)],
        "origin string, destination string, fare double")
    roles = {"origin": "origin", "destination": "destination"}
    counts = {(r["postcode"], r["role"]): r["cnt"] for r in count_by_role(trips_df, roles, "postcode").collect()}
    assert (counts[("d1", "destination")], counts[("d2", "destination")], counts[("d3", "destination")]) == (3, 2, 3)
    assert counts[(None, "origin")] == 0
    rev = {(r["postcode"], r["role"]): r["total"] for r in total_by_role(trips_df, roles, "postcode", "fare").collect()}
    assert (rev[("d1", "destination")], rev[("d2", "destination")]) == (90.0, 50.0)


def test_leaders(spark):
    df = spark.createDataFrame([("A", 3.0), ("A", 1.0), ("B", 3.0), (None, 100.0)], "driver string, km double")
    assert leader(df, "driver", "km").first()["driver"] == "A"
    totals = spark.createDataFrame([("origin", "x", 20.0), ("origin", "y", 90.0), ("origin", None, 999.0)],
                                   "role string, postcode string, revenue double")
    assert leader_per_group(totals, "role", "postcode", "revenue").first()["postcode"] == "y"


def test_discrete_percentiles_take_observed_values(spark):
    df = spark.createDataFrame([(v,) for v in [100.0, 200.0, 300.0, 400.0]], "total double")
    got = quantile_values(df, "total", [0.0, 0.25, 0.5, 0.75, 1.0], method="disc")
    assert [got[p] for p in [0.0, 0.25, 0.5, 0.75, 1.0]] == [100.0, 100.0, 200.0, 300.0, 400.0]


def test_trip_flatten_drops_empty_documents(spark):
    docs = spark.createDataFrame(
        [("A", "f1", [("1", "2", "3", "100"), ("1", "3", "9,4", "100")]), ("B", "f2", []), ("C", "f3", None)],
        "driver_id string, source_file string, "
        "trips array<struct<origin_postcode:string, dest_postcode:string, km:string, rate_per_km:string>>")
    flat = trips.flatten_trips(docs).collect()
    assert [(r["driver_id"], r["km"], r["fare"]) for r in flat] == [("A", 3.0, 300.0), ("A", None, None)]


def test_metrics_stack_as_text(spark):
    a = spark.createDataFrame([("78625",)], "v string")
    b = spark.createDataFrame([(1.5,)], "v double")
    assert _rows(stack_metrics([("x", a), ("y", b)]), "metric", "value") == [("x", "78625"), ("y", "1.5")]


def test_key_set_diff_and_exclusion(spark):
    a = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    b = spark.createDataFrame([("2",), ("3",)], "k string")
    assert _rows(key_set_diff(a, "k", b, "k", "a", "b", name="k"), "k", "side") == [("1", "a"), ("3", "b")]
    df = spark.createDataFrame([("x",), ("flag",), (None,)], "r string")
    assert exclude_values(df, "r", ["flag"]).count() == 2


def test_next_month_label_drops_gaps_and_keeps_repeats(spark):
    s = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1), 1.0), ("A", dt.date(2020, 2, 1), 2.0), ("A", dt.date(2020, 3, 1), 3.0),
         ("B", dt.date(2020, 3, 1), 9.0)], "fund_code string, month date, margin double")
    out = _rows(next_period_label(s, ["fund_code"], "month", "margin"), "fund_code", "month", "label")
    assert out == [("A", dt.date(2020, 1, 1), 2.0), ("A", dt.date(2020, 2, 1), 3.0)]


def test_local_currency_rate_and_amounts(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("500.00"), Decimal("2.00"), Decimal("3.00"), Decimal("4.00"), Decimal("5.00")),
         (Decimal("0.00"), Decimal("5.00"), Decimal("1.00"), None, None, None),
         (Decimal("3.00"), Decimal("1.00"), Decimal("1.00"), None, None, None)],
        "market_value decimal(12,2), market_value_local decimal(12,2), premium decimal(12,2), "
        "cost decimal(12,2), gains decimal(12,2), impairment decimal(12,2)")
    out = funds.to_local_currency(df).collect()
    assert out[0]["rate"] == Decimal("500.00")
    assert [out[0][f"{a}_local"] for a in ("premium", "cost", "gains", "impairment")] == [
        Decimal("1000.00"), Decimal("1500.00"), Decimal("2000.00"), Decimal("2500.00")]
    assert out[1]["rate"] is None and out[1]["premium_local"] is None
    assert out[2]["rate"] == Decimal("0.33") and out[2]["premium_local"] == Decimal("0.33")


def test_frequency_codes_order_ties_by_text(spark):
    df = spark.createDataFrame([("CRC",), ("USD",), ("USD",), ("EUR",), (None,)], "currency string")
    got = {r["value"]: r["idx"] for r in rank_by_frequency(df, ["currency"]).collect()}
    assert got == {"USD": 0.0, "CRC": 1.0, "EUR": 2.0}


def test_trip_metrics_always_have_seven_rows(spark):
    docs = spark.createDataFrame(
        [("A", "f1", [("1", "2", "n/a", "100")]), ("B", "f2", [])],
        "driver_id string, source_file string, "
        "trips array<struct<origin_postcode:string, dest_postcode:string, km:string, rate_per_km:string>>")
    rows = trips.metrics_table(trips.flatten_trips(docs)).collect()
    assert [r["metric"] for r in rows] == list(trips.METRIC_NAMES)
    assert all(r["value"] is None for r in rows)


def test_frequency_codes_equal_a_plain_ranking(spark):
    """Made-up text with many equal counts, spread over several partitions."""
    rng = random.Random(4)
    rows = [(rng.choice("abcdefghij") * rng.randint(1, 3), rng.choice(["x", "y", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "a string, b string").repartition(5)
    expected = {}
    for i, column in enumerate("ab"):
        counts = Counter(row[i] for row in rows if row[i] is not None)
        ranked = sorted(counts, key=lambda v: (-counts[v], v))
        expected |= {(column, value): float(rank) for rank, value in enumerate(ranked)}
    assert {(r["column_name"], r["value"]): r["idx"] for r in rank_by_frequency(df, ["a", "b"]).collect()} == expected
