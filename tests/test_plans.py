"""Physical plans: no row-at-a-time Python, partial top-k, pushed filters and pruned scans."""

from __future__ import annotations

import pytest

from quarry.plans import census, cycling, fund_reviews, funds, inventory, listings, trips


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = [
    cycling.rider_report, cycling.rider_activity_enriched, trips.trip_revenue_by_postcode,
    funds.holdings_local_currency, funds.fund_next_month_label, census.census_features,
    listings.listings_features, inventory.inventory_forecast_per_product,
]


@pytest.mark.parametrize("query", NATIVE, ids=[q.__name__ for q in NATIVE])
def test_no_python_in_the_plan(spark, tiny_dir, query):
    text = plan_text(query(spark, tiny_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_global_top_k_is_a_bounded_sort(spark, tiny_dir):
    assert "TakeOrderedAndProject" in plan_text(cycling.top_riders_daily_mean(spark, tiny_dir))


def test_per_group_top_k_limits_before_the_shuffle(spark, tiny_dir):
    df = cycling.top_riders_per_province(spark, tiny_dir)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_activity_scan_prunes_columns_and_pushes_filters(spark, tiny_dir):
    text = plan_text(cycling.rider_mean_daily_km(spark, tiny_dir))
    scan = [line for line in text.splitlines() if "activities.parquet" in line or "FileScan parquet" in line]
    acts = [line for line in scan if "activity_date" in line]
    assert acts and "IsNotNull(rider_id)" in acts[0]


def test_listing_scan_skips_the_long_description(spark, tiny_dir):
    text = plan_text(listings.listings_features(spark, tiny_dir))
    assert "item_description" not in text


def test_report_aggregates_activities_once(spark, tiny_dir):
    df = cycling.rider_report(spark, tiny_dir)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in text or text.count("activities.parquet") == 1


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast without a hint."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_both_rankings_of_the_report_share_the_riders_totals(spark, tiny_dir, large_tables):
    df = cycling.rider_report(spark, tiny_dir)
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert final.count("partial_sum(day_km") == 1


def test_routes_join_after_the_last_shuffle(spark, tiny_dir, large_tables):
    text = plan_text(cycling.rider_activity_enriched(spark, tiny_dir))
    assert text.index("BroadcastHashJoin") < text.index("Exchange hashpartitioning")


def test_portfolio_shares_read_holdings_once_and_shuffle_twice(spark, tiny_dir):
    text = plan_text(fund_reviews.fund_portfolio_report(spark, tiny_dir))
    assert (text.count("FileScan parquet"), text.count("Exchange hashpartitioning")) == (1, 2)


@pytest.mark.parametrize("query", [cycling.rider_report, trips.driver_revenue_percentiles,
                                   inventory.inventory_forecast_per_product, census.census_split])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, query):
    from tests.oracle import rows_match

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [tuple(r) for r in query(spark, odd_dir).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [tuple(r) for r in query(spark, odd_dir).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, msg = rows_match(few, many, rel=1e-12, abs_tol=1e-12)
    assert ok, msg
