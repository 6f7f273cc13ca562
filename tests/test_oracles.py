"""Each query against the DuckDB SQL that states its result, over the same Parquet tables.

Run on the smallest scale and on the odd tables, which hold NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from quarry.plans import census, cycling, fund_reviews, funds, inventory, listings, temperatures, trips
from tests.oracle import assert_matches

PAIRS = [
    (cycling.rider_report, cycling.RIDER_REPORT_SQL),
    (cycling.rider_activity_enriched, cycling.RIDER_ACTIVITY_ENRICHED_SQL),
    (cycling.rider_km_by_province, cycling.RIDER_KM_BY_PROVINCE_SQL),
    (cycling.rider_mean_daily_km, cycling.RIDER_MEAN_DAILY_KM_SQL),
    (cycling.top_riders_per_province, cycling.TOP_RIDERS_PER_PROVINCE_SQL),
    (cycling.top_riders_daily_mean, cycling.TOP_RIDERS_DAILY_MEAN_SQL),
    (cycling.activity_null_counts, cycling.ACTIVITY_NULL_COUNTS_SQL),
    (cycling.rider_key_diff, cycling.RIDER_KEY_DIFF_SQL),
    (cycling.province_value_counts, cycling.PROVINCE_VALUE_COUNTS_SQL),
    (cycling.route_length_profile, cycling.ROUTE_LENGTH_PROFILE_SQL),
    (trips.trip_report, trips.TRIP_REPORT_SQL),
    (trips.trip_flatten, trips.TRIP_FLATTEN_SQL),
    (trips.trip_counts_by_postcode, trips.TRIP_COUNTS_BY_POSTCODE_SQL),
    (trips.trip_revenue_by_postcode, trips.TRIP_REVENUE_BY_POSTCODE_SQL),
    (trips.top_driver_by_km, trips.TOP_DRIVER_BY_KM_SQL),
    (trips.top_driver_by_revenue, trips.TOP_DRIVER_BY_REVENUE_SQL),
    (trips.top_postcode_by_revenue, trips.TOP_POSTCODE_BY_REVENUE_SQL),
    (trips.driver_revenue_percentiles, trips.DRIVER_REVENUE_PERCENTILES_SQL),
    (funds.fund_margin_series, funds.FUND_MARGIN_SERIES_SQL),
    (funds.fund_next_month_label, funds.FUND_NEXT_MONTH_LABEL_SQL),
    (funds.fund_panel_coverage, funds.FUND_PANEL_COVERAGE_SQL),
    (funds.fund_key_diff, funds.FUND_KEY_DIFF_SQL),
    (funds.fund_top_margins_after, funds.FUND_TOP_MARGINS_AFTER_SQL),
    (funds.fund_persistence_errors, funds.FUND_PERSISTENCE_ERRORS_SQL),
    (funds.holdings_monthly, funds.HOLDINGS_MONTHLY_SQL),
    (funds.holdings_null_counts, funds.HOLDINGS_NULL_COUNTS_SQL),
    (funds.holdings_category_index, funds.HOLDINGS_CATEGORY_INDEX_SQL),
    (funds.holdings_local_currency, funds.HOLDINGS_LOCAL_CURRENCY_SQL),
    (funds.fund_panel, funds.FUND_PANEL_SQL),
    (funds.fund_time_split, funds.FUND_TIME_SPLIT_SQL),
    (fund_reviews.fund_portfolio_report, fund_reviews.FUND_PORTFOLIO_REPORT_SQL),
    (census.census_load, census.CENSUS_LOAD_SQL),
    (census.census_null_counts, census.CENSUS_NULL_COUNTS_SQL),
    (census.census_numeric_profile, census.CENSUS_NUMERIC_PROFILE_SQL),
    (census.census_text_profile, census.CENSUS_TEXT_PROFILE_SQL),
    (census.census_correlation, census.CENSUS_CORRELATION_SQL),
    (census.census_value_counts, census.CENSUS_VALUE_COUNTS_SQL),
    (census.census_distinct_values, census.CENSUS_DISTINCT_VALUES_SQL),
    (census.census_features, census.CENSUS_FEATURES_SQL),
    (census.census_split, census.CENSUS_SPLIT_SQL),
    (census.census_filter_funnel, census.CENSUS_FILTER_FUNNEL_SQL),
    (census.census_rule_confusion, census.CENSUS_RULE_CONFUSION_SQL),
    (census.census_rule_metrics, census.CENSUS_RULE_METRICS_SQL),
    (census.census_rule_log_loss, census.CENSUS_RULE_LOG_LOSS_SQL),
    (census.census_score_auc, census.CENSUS_SCORE_AUC_SQL),
    (temperatures.temperature_scaling, temperatures.TEMPERATURE_SCALING_SQL),
    (temperatures.temperature_histogram, temperatures.TEMPERATURE_HISTOGRAM_SQL),
    (temperatures.temperature_density, temperatures.TEMPERATURE_DENSITY_SQL),
    (listings.listings_clean, listings.LISTINGS_CLEAN_SQL),
    (listings.listings_features, listings.LISTINGS_FEATURES_SQL),
    (listings.listings_inner_category, listings.LISTINGS_INNER_CATEGORY_SQL),
    (listings.listings_price_parse, listings.LISTINGS_PRICE_PARSE_SQL),
    (listings.listings_filter_funnel, listings.LISTINGS_FILTER_FUNNEL_SQL),
    (listings.listings_rating_class, listings.LISTINGS_RATING_CLASS_SQL),
    (listings.listings_fill_median, listings.LISTINGS_FILL_MEDIAN_SQL),
    (listings.listings_class_balance, listings.LISTINGS_CLASS_BALANCE_SQL),
    (listings.listings_joint_distribution, listings.LISTINGS_JOINT_DISTRIBUTION_SQL),
    (listings.listings_price_histogram, listings.LISTINGS_PRICE_HISTOGRAM_SQL),
    (listings.listings_correlation, listings.LISTINGS_CORRELATION_SQL),
    (listings.listings_text_profile, listings.LISTINGS_TEXT_PROFILE_SQL),
    (inventory.inventory_monthly_flows, inventory.INVENTORY_MONTHLY_FLOWS_SQL),
    (inventory.inventory_minmax_by_product, inventory.INVENTORY_MINMAX_BY_PRODUCT_SQL),
    (inventory.inventory_lag_features, inventory.INVENTORY_LAG_FEATURES_SQL),
    (inventory.inventory_ordered_split, inventory.INVENTORY_ORDERED_SPLIT_SQL),
    (inventory.inventory_next_row_label, inventory.INVENTORY_NEXT_ROW_LABEL_SQL),
    (inventory.inventory_forecast_per_product, inventory.INVENTORY_FORECAST_PER_PRODUCT_SQL),
    (inventory.inventory_align_predictions, inventory.INVENTORY_ALIGN_PREDICTIONS_SQL),
    (inventory.inventory_ordered_first, inventory.INVENTORY_ORDERED_FIRST_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_its_sql(spark, data_root, query, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches(query(spark, data_dir), sql, data_dir, rel=1e-7, abs_tol=1e-7)
