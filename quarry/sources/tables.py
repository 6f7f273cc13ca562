"""Fixed schemas of the raw tables the jobs receive, and a typed reader.

Reading with an explicit schema (never inference) keeps every job's column
types stable however the files were produced, and lets Spark prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDERS = "rider_id string, rider_name string, province string"
ROUTES = "route_id int, route_name string, length_km int"
ACTIVITIES = "route_id int, rider_id string, activity_date date"
TRIP_DOCS = (
    "driver_id string, source_file string, "
    "trips array<struct<origin_postcode:string, dest_postcode:string, km:string, rate_per_km:string>>"
)
MARGIN_CELLS = (
    "workbook string, sheet_index int, sheet string, row_no int, col_no int, cell_value string"
)
HOLDINGS = (
    "fund_code string, report_ts timestamp_ntz, security_type int, sector int, currency string, "
    "premium decimal(12,2), cost decimal(12,2), gains decimal(12,2), impairment decimal(12,2), "
    "market_value decimal(12,2), market_value_local decimal(12,2), source_file string"
)
CENSUS = (
    "person_id bigint, age int, workclass string, fnlwgt int, education string, "
    "education_num int, marital_status string, occupation string, relationship string, "
    "race string, sex string, capital_gain int, capital_loss int, hours_per_week int, "
    "native_country string, income string"
)
TEMPERATURES = "station_id string, reading_date string, temp double"
LISTINGS = (
    "listing_id bigint, vendor string, category string, item string, item_description string, "
    "price string, origin string, destination string, rating string, remarks string"
)
MOVEMENTS = (
    "movement_id bigint, product_name string, quantity double, created_at string, "
    "warehouse string, unit string, document_ref string, created_by string, status string, "
    "unit_cost double, notes string"
)

SCHEMAS = {
    "riders": RIDERS,
    "routes": ROUTES,
    "activities": ACTIVITIES,
    "trip_docs": TRIP_DOCS,
    "margin_cells": MARGIN_CELLS,
    "holdings": HOLDINGS,
    "census": CENSUS,
    "temperatures": TEMPERATURES,
    "listings": LISTINGS,
    "movements": MOVEMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_pattern(data_dir: str, name: str) -> str:
    """A path pattern that a stream can read table ``name`` by, be it one file or a folder of part files."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
