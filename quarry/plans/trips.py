"""Trip report: trips and revenue per postcode and role, and seven headline metrics.

Each driver document carries an array of trips with text leaves.  Trips are
flattened with ``explode`` (documents with no trips vanish), distances and
rates parsed as plain decimals, and the fare is km × rate.  Every report is
a grouped aggregate, so Spark combines hot postcodes and drivers map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import local_rows, run_dir
from quarry.functions.scalar import parse_plain_decimal
from quarry.operators.quantiles import quantiles
from quarry.operators.relational import (
    count_by_role, exact_total, leader, leader_per_group, total_by_role, unpivot_roles,
)
from quarry.sources.files import write_csv
from quarry.sources.raw_text import json_document
from quarry.sources.tables import TRIP_DOCS, read_table, table_path

ROLES = {"origin": "origin", "destination": "destination"}
DOCUMENT = ("driver_id:string, trips:array<struct<origin_postcode:string, dest_postcode:string, "
            "km:string, rate_per_km:string>>")
PERCENTILES = (0.25, 0.5, 0.75)


def flatten_trips(docs: DataFrame) -> DataFrame:
    """One typed row per trip: driver_id, origin, destination, km, rate_per_km, fare."""
    trips = docs.select("driver_id", F.explode("trips").alias("t"))
    km = parse_plain_decimal(F.col("t.km"))
    rate = parse_plain_decimal(F.col("t.rate_per_km"))
    return trips.select(
        "driver_id",
        F.col("t.origin_postcode").alias("origin"),
        F.col("t.dest_postcode").alias("destination"),
        km.alias("km"),
        rate.alias("rate_per_km"),
        (km * rate).alias("fare"),
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Driver documents from the text of JSON files (column ``content``); files that are no complete object are left out."""
    return files.select(json_document(F.col("content"), DOCUMENT).alias("doc")).where("doc IS NOT NULL").select("doc.*")


def read_documents(spark: SparkSession, pattern: str, fmt: str = "parquet") -> DataFrame:
    """Driver documents matching a file pattern: ``fmt`` is "parquet", or "json" with one document per file."""
    if fmt == "json":
        return parse_documents(spark.read.text(pattern, wholetext=True).withColumnRenamed("value", "content"))
    return spark.read.schema(TRIP_DOCS).parquet(pattern)


def trips_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_trips(read_table(spark, data_dir, "trip_docs"))


def counts_by_postcode(trips: DataFrame) -> DataFrame:
    """(postcode, role, trips); the NULL postcode row counts 0."""
    return count_by_role(trips, ROLES, "postcode", alias="trips")


def revenue_by_postcode(trips: DataFrame) -> DataFrame:
    """(postcode, role, revenue); NULL when every fare is NULL."""
    return total_by_role(trips, ROLES, "postcode", "fare", alias="revenue")


def driver_fare_totals(trips: DataFrame) -> DataFrame:
    """Per driver with a non-NULL fare total: total."""
    return (
        trips.groupBy("driver_id").agg(exact_total("fare").alias("total"))
        .where(F.col("total").isNotNull())
    )


def fare_percentiles(trips: DataFrame, probs=PERCENTILES, approx: bool = False) -> DataFrame:
    """(p, value): discrete percentiles of the per-driver fare totals."""
    q = quantiles(driver_fare_totals(trips), ["total"], probs, method="disc", approx=approx)
    return q.select("p", "value")


def top_postcodes(trips: DataFrame) -> DataFrame:
    """(role, postcode): the postcode of each role with the highest fare total."""
    totals = revenue_by_postcode(trips)
    return leader_per_group(totals, "role", "postcode", "revenue")


def trip_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_of(spark, data_dir)


def trip_counts_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_by_postcode(trips_of(spark, data_dir)).orderBy("postcode", "role")


def trip_revenue_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_postcode(trips_of(spark, data_dir))


def top_driver_by_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return leader(trips_of(spark, data_dir), "driver_id", "km")


def top_driver_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return leader(trips_of(spark, data_dir), "driver_id", "fare")


def top_postcode_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_postcodes(trips_of(spark, data_dir))


def driver_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_percentiles(trips_of(spark, data_dir))


def driver_revenue_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_percentiles(trips_of(spark, data_dir), approx=True)


METRIC_NAMES = (
    "persona_con_mas_kilometros",
    "persona_con_mas_ingresos",
    "percentil_25",
    "percentil_50",
    "percentil_75",
    "codigo_postal_origen_con_mas_ingresos",
    "codigo_postal_destino_con_mas_ingresos",
)


def driver_totals(trips: DataFrame) -> DataFrame:
    """Per non-NULL driver: total km and total fare (NULL when all are NULL)."""
    return trips.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        exact_total("km").alias("km"), exact_total("fare").alias("fare"))


def _top_key(totals: DataFrame, value: str) -> DataFrame:
    return (
        totals.where(F.col(value).isNotNull())
        .orderBy(F.col(value).desc(), F.col("driver_id").asc())
        .limit(1)
        .select(F.col("driver_id").alias("value"))
    )


def metrics_from(drivers: DataFrame, postcode_revenue: DataFrame) -> DataFrame:
    """The seven headline metrics from per-driver totals and per-(postcode, role) revenue.

    Always seven (metric, value) text rows: leaders are keys (never a NULL
    key), percentiles are printed with two decimals, and a metric without
    any value is NULL.
    """
    spark = drivers.sparkSession
    fares = drivers.where(F.col("fare").isNotNull()).select(F.col("fare").alias("total"))
    pct = quantiles(fares, ["total"], PERCENTILES, method="disc").collect()
    pct_rows = local_rows(
        spark,
        [(f"percentil_{round(r['p'] * 100)}", None if r["value"] is None else f"{r['value']:.2f}") for r in pct],
        "metric string, value string",
    )
    km_leader = _top_key(drivers, "km").select(F.lit("persona_con_mas_kilometros").alias("metric"), "value")
    fare_leader = _top_key(drivers, "fare").select(F.lit("persona_con_mas_ingresos").alias("metric"), "value")
    codes = leader_per_group(postcode_revenue, "role", "postcode", "revenue").select(
        F.concat(F.lit("codigo_postal_"), F.when(F.col("role") == "origin", F.lit("origen"))
                 .otherwise(F.lit("destino")), F.lit("_con_mas_ingresos")).alias("metric"),
        F.col("postcode").alias("value"),
    )
    found = km_leader.unionByName(fare_leader).unionByName(pct_rows).unionByName(codes)
    names = local_rows(spark, [(i, m) for i, m in enumerate(METRIC_NAMES)], "pos int, metric string")
    return names.join(found, "metric", "left").orderBy("pos").select("metric", "value")


def metrics_table(trips: DataFrame) -> DataFrame:
    """The seven headline metrics of a flattened trip table."""
    return metrics_from(driver_totals(trips), revenue_by_postcode(trips))


def run_trip_report(spark: SparkSession, pattern: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the trip report for the documents matching ``pattern`` and return its metrics."""
    return write_trip_report(flatten_trips(read_documents(spark, pattern, fmt)), out_dir)


def write_trip_report(trips: DataFrame, out_dir: str) -> DataFrame:
    """Write the three report folders for flattened trips and return the metrics.

    Writes headerless CSV folders ``trip_counts``, ``trip_revenue`` and
    ``metrics`` under ``out_dir``, each overwritten.  Trips are aggregated
    once per driver and once per (postcode, role); those small tables are
    persisted for the three outputs and released afterwards.
    """
    drivers = driver_totals(trips).persist()
    postcodes = unpivot_roles(trips, ROLES, "postcode", ["fare"]).groupBy("postcode", "role").agg(
        F.count("postcode").alias("trips"), exact_total("fare").alias("revenue")).persist()
    revenue = postcodes.select("postcode", "role", "revenue")
    try:
        write_csv(postcodes.select("postcode", "role", "trips").orderBy("postcode", "role"), f"{out_dir}/trip_counts")
        write_csv(revenue.orderBy("postcode", "role"), f"{out_dir}/trip_revenue")
        write_csv(metrics_from(drivers, revenue), f"{out_dir}/metrics")
        return trips.sparkSession.read.schema("metric string, value string").csv(f"{out_dir}/metrics")
    finally:
        drivers.unpersist()
        postcodes.unpersist()


def trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip report over the ``trip_docs`` table, written below the shared folder."""
    return run_trip_report(spark, table_path(data_dir, "trip_docs"), run_dir(spark, "trip_report"))


def trip_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip report over collected JSON files, one driver document each."""
    docs = parse_documents(spark.read.parquet(table_path(data_dir, "trip_docs_json")))
    return write_trip_report(flatten_trips(docs), run_dir(spark, "trip_report"))


# DuckDB SQL over the same tables stating what each query returns; the tests compare each job with it.
_TRIPS_SQL = r"""
    WITH t AS (SELECT driver_id, unnest(trips) AS t FROM trip_docs),
    p AS (SELECT driver_id, t.origin_postcode AS origin, t.dest_postcode AS destination,
                 CASE WHEN regexp_full_match(trim(t.km), '[+-]?[0-9]+(\.[0-9]+)?')
                      THEN CAST(trim(t.km) AS DOUBLE) END AS km,
                 CASE WHEN regexp_full_match(trim(t.rate_per_km), '[+-]?[0-9]+(\.[0-9]+)?')
                      THEN CAST(trim(t.rate_per_km) AS DOUBLE) END AS rate_per_km
          FROM t)
    SELECT driver_id, origin, destination, km, rate_per_km, km * rate_per_km AS fare FROM p
"""

TRIP_FLATTEN_SQL = _TRIPS_SQL

TRIP_COUNTS_BY_POSTCODE_SQL = f"""
    WITH f AS ({_TRIPS_SQL})
    SELECT origin AS postcode, 'origin' AS role, COUNT(origin) AS trips FROM f GROUP BY origin
    UNION ALL
    SELECT destination, 'destination', COUNT(destination) FROM f GROUP BY destination
"""

TRIP_REVENUE_BY_POSTCODE_SQL = f"""
    WITH f AS ({_TRIPS_SQL})
    SELECT origin AS postcode, 'origin' AS role, SUM(fare) AS revenue FROM f GROUP BY origin
    UNION ALL
    SELECT destination, 'destination', SUM(fare) FROM f GROUP BY destination
"""

TOP_DRIVER_BY_KM_SQL = f"""
    WITH f AS ({_TRIPS_SQL})
    SELECT driver_id FROM f GROUP BY driver_id HAVING SUM(km) IS NOT NULL
    ORDER BY SUM(km) DESC, driver_id LIMIT 1
"""

TOP_DRIVER_BY_REVENUE_SQL = f"""
    WITH f AS ({_TRIPS_SQL})
    SELECT driver_id FROM f GROUP BY driver_id HAVING SUM(fare) IS NOT NULL
    ORDER BY SUM(fare) DESC, driver_id LIMIT 1
"""

TOP_POSTCODE_BY_REVENUE_SQL = f"""
    WITH r AS ({TRIP_REVENUE_BY_POSTCODE_SQL})
    SELECT role, postcode FROM r WHERE postcode IS NOT NULL AND revenue IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY role ORDER BY revenue DESC, postcode) = 1
"""

DRIVER_REVENUE_PERCENTILES_SQL = f"""
    WITH f AS ({_TRIPS_SQL}),
    d AS (SELECT driver_id, SUM(fare) AS total FROM f GROUP BY driver_id HAVING SUM(fare) IS NOT NULL)
    SELECT 0.25::DOUBLE AS p, quantile_disc(total, 0.25) AS value FROM d
    UNION ALL SELECT 0.5, quantile_disc(total, 0.5) FROM d
    UNION ALL SELECT 0.75, quantile_disc(total, 0.75) FROM d
"""

TRIP_REPORT_SQL = f"""
    WITH f AS ({_TRIPS_SQL}),
    d AS (SELECT driver_id, SUM(km) AS km, SUM(fare) AS fare FROM f WHERE driver_id IS NOT NULL GROUP BY driver_id),
    p AS ({DRIVER_REVENUE_PERCENTILES_SQL}),
    r AS ({TOP_POSTCODE_BY_REVENUE_SQL})
    SELECT 'persona_con_mas_kilometros' AS metric,
           (SELECT driver_id FROM d WHERE km IS NOT NULL ORDER BY km DESC, driver_id LIMIT 1) AS value
    UNION ALL SELECT 'persona_con_mas_ingresos',
           (SELECT driver_id FROM d WHERE fare IS NOT NULL ORDER BY fare DESC, driver_id LIMIT 1)
    UNION ALL SELECT 'percentil_' || CAST(round(p * 100) AS INTEGER), printf('%.2f', value) FROM p
    UNION ALL SELECT 'codigo_postal_origen_con_mas_ingresos', (SELECT postcode FROM r WHERE role = 'origin')
    UNION ALL SELECT 'codigo_postal_destino_con_mas_ingresos', (SELECT postcode FROM r WHERE role = 'destination')
"""
