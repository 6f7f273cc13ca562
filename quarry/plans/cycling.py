"""Cycling report: top riders per province by total km, and top riders by mean daily km.

Riders are left-joined to their activities and those to routes.  The joined
rows are never materialised for the rankings: every ranking only needs, per
rider, the km of each activity day, so activities are aggregated to
(rider, day) first — Spark combines a hot rider's rows map-side — and the
rider table's multiplicities are applied afterwards.  A rider repeated k
times in the rider table repeats each of its joined rows k times, which
multiplies every daily and total sum by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import small_side
from quarry.operators.profiling import null_counts, profile_numeric, value_counts
from quarry.operators.relational import key_set_diff, left_join_skew_safe, top_n, top_n_per_group
from quarry.sources.tables import read_table

ROUTE_BROADCAST_ROWS = 1_000_000


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """riders, routes and activities with their fixed schemas."""
    return (
        read_table(spark, data_dir, "riders"),
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "activities"),
    )


def activity_km(activities: DataFrame, routes: DataFrame) -> DataFrame:
    """(rider_id, activity_date, length_km) of every activity with a rider.

    Activities whose route is unknown keep a NULL length.  ``routes`` is a
    fixed dimension; it is broadcast only after its size is checked.
    """
    acts = activities.where(F.col("rider_id").isNotNull())
    dim = small_side(routes.select("route_id", "length_km"), ROUTE_BROADCAST_ROWS)
    return acts.join(dim, "route_id", "left").select("rider_id", "activity_date", "length_km")


def rider_day_km(activities: DataFrame, routes: DataFrame) -> DataFrame:
    """(rider_id, activity_date, day_km): km per rider and day; a NULL date is one day."""
    return (
        activity_km(activities, routes)
        .groupBy("rider_id", "activity_date")
        .agg(F.sum("length_km").alias("day_km"))
    )


def rider_totals(activities: DataFrame, routes: DataFrame) -> DataFrame:
    """Per rider with activities: total km, summed daily km and number of days with km."""
    return rider_day_km(activities, routes).groupBy("rider_id").agg(
        F.sum("day_km").alias("km"),
        F.count("day_km").alias("km_days"),
    )


def enriched(riders: DataFrame, routes: DataFrame, activities: DataFrame) -> DataFrame:
    """Riders ⟕ activities ⟕ routes with all nine columns, bag semantics.

    A rider without activities gives one row with NULL activity and route
    fields; activities of unknown or NULL riders do not appear.
    """
    acts = activities.select(
        F.col("route_id").alias("activity_route_id"),
        F.col("rider_id").alias("activity_rider_id"),
        "activity_date",
    )
    dim = small_side(
        routes.select(F.col("route_id").alias("route_route_id"), "route_name", "length_km"),
        ROUTE_BROADCAST_ROWS,
    )
    # Routes come last, so that activities are shuffled without the columns of their routes.
    rides = left_join_skew_safe(riders, acts, "rider_id", "activity_rider_id")
    return rides.join(dim, F.col("activity_route_id") == F.col("route_route_id"), "left")


def km_by_province(riders: DataFrame, routes: DataFrame, activities: DataFrame) -> DataFrame:
    """(province, rider_id, total_km) over the rider-activity-route join.

    total_km is NULL when every length is NULL or the rider has no activity.
    """
    copies = riders.groupBy("province", "rider_id").agg(F.count("*").alias("copies"))
    totals = rider_totals(activities, routes)
    return copies.join(totals, "rider_id", "left").select(
        "province", "rider_id", (F.col("copies") * F.col("km")).cast("long").alias("total_km")
    )


def mean_daily_km(riders: DataFrame, routes: DataFrame, activities: DataFrame) -> DataFrame:
    """(rider_id, mean_daily_km): the mean over days with km of the joined daily sums."""
    copies = riders.groupBy("rider_id").agg(F.count("*").alias("copies"))
    totals = rider_totals(activities, routes)
    return copies.join(totals, "rider_id", "left").select(
        "rider_id",
        F.try_divide((F.col("copies") * F.col("km")).cast("double"), F.col("km_days")).alias("mean_daily_km"),
    )


def rider_activity_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    riders, routes, activities = load(spark, data_dir)
    return enriched(riders, routes, activities)


def rider_km_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    riders, routes, activities = load(spark, data_dir)
    return km_by_province(riders, routes, activities)


def rider_mean_daily_km(spark: SparkSession, data_dir: str) -> DataFrame:
    riders, routes, activities = load(spark, data_dir)
    return mean_daily_km(riders, routes, activities)


def top_riders_per_province(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n riders with the most total km in each province (NULL total shown as 0)."""
    riders, routes, activities = load(spark, data_dir)
    return top_n_per_group(km_by_province(riders, routes, activities), n, "province", "total_km", "rider_id")


def top_riders_daily_mean(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n riders with the best mean daily km overall (NULL mean shown as 0)."""
    riders, routes, activities = load(spark, data_dir)
    return top_n(mean_daily_km(riders, routes, activities), n, "mean_daily_km", "rider_id")


def rider_report(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Both rankings as one table: (report, province, rider_id, value).

    report = 'province' holds the top n per province by total km; report =
    'daily' the top n overall by mean daily km (province NULL).  Both derive
    from one (rider, day) aggregate of the activities.
    """
    riders, routes, activities = load(spark, data_dir)
    # Riders without km get NULL from the joins anyway.  As both rankings need the days for this filter, they share the totals' shuffle.
    totals = rider_totals(activities, routes).where(F.col("km_days") > 0)
    by_province = riders.groupBy("province", "rider_id").agg(F.count("*").alias("copies")).join(
        totals, "rider_id", "left"
    ).select("province", "rider_id", (F.col("copies") * F.col("km")).cast("long").alias("total_km"))
    daily = riders.groupBy("rider_id").agg(F.count("*").alias("copies")).join(
        totals, "rider_id", "left"
    ).select(
        "rider_id",
        F.try_divide((F.col("copies") * F.col("km")).cast("double"), F.col("km_days")).alias("mean_daily_km"),
    )
    top_prov = top_n_per_group(by_province, n, "province", "total_km", "rider_id").select(
        F.lit("province").alias("report"), "province", "rider_id", F.col("total_km").cast("double").alias("value")
    )
    top_daily = top_n(daily, n, "mean_daily_km", "rider_id").select(
        F.lit("daily").alias("report"), F.lit(None).cast("string").alias("province"), "rider_id",
        F.col("mean_daily_km").alias("value"),
    )
    return top_prov.unionByName(top_daily)


def activity_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every activities column."""
    return null_counts(read_table(spark, data_dir, "activities"))


def rider_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider IDs found only in activities ('activities_only') or only in riders ('riders_only')."""
    riders, _routes, activities = load(spark, data_dir)
    return key_set_diff(activities, "rider_id", riders, "rider_id", "activities_only", "riders_only",
                        name="rider_id")


def province_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider rows per exact province text, most frequent first (NULL counts 0)."""
    return value_counts(read_table(spark, data_dir, "riders"), "province", alias="riders")


def route_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min, interpolated quartiles and max of route lengths."""
    prof = profile_numeric(read_table(spark, data_dir, "routes"), ["length_km"])
    return prof.select("n", "mean", "stddev", "min", "q1", "median", "q3", "max")


# DuckDB SQL over the same tables (registered under their names) stating what each query returns; the tests compare each job with it.
_JOINED_SQL = """
    SELECT r.rider_id, r.rider_name, r.province, a.route_id AS activity_route_id,
           a.rider_id AS activity_rider_id, a.activity_date, t.route_id AS route_route_id,
           t.route_name, t.length_km
    FROM riders r
    LEFT JOIN (activities a LEFT JOIN routes t ON a.route_id = t.route_id) ON r.rider_id = a.rider_id
"""

RIDER_ACTIVITY_ENRICHED_SQL = _JOINED_SQL

RIDER_KM_BY_PROVINCE_SQL = f"""
    SELECT province, rider_id, CAST(SUM(length_km) AS BIGINT) AS total_km
    FROM ({_JOINED_SQL}) j GROUP BY province, rider_id
"""

RIDER_MEAN_DAILY_KM_SQL = f"""
    WITH d AS (SELECT rider_id, activity_date, SUM(length_km) AS s
               FROM ({_JOINED_SQL}) j GROUP BY rider_id, activity_date)
    SELECT rider_id, AVG(s)::DOUBLE AS mean_daily_km FROM d GROUP BY rider_id
"""

TOP_RIDERS_PER_PROVINCE_SQL = f"""
    SELECT province, rider_id, COALESCE(total_km, 0) AS total_km
    FROM ({RIDER_KM_BY_PROVINCE_SQL}) k
    QUALIFY row_number() OVER (PARTITION BY province ORDER BY COALESCE(total_km, 0) DESC, rider_id) <= 2
"""

TOP_RIDERS_DAILY_MEAN_SQL = f"""
    SELECT rider_id, COALESCE(mean_daily_km, 0) AS mean_daily_km
    FROM ({RIDER_MEAN_DAILY_KM_SQL}) m
    ORDER BY COALESCE(mean_daily_km, 0) DESC, rider_id LIMIT 2
"""

RIDER_REPORT_SQL = f"""
    SELECT 'province' AS report, province, rider_id, total_km::DOUBLE AS value
    FROM ({TOP_RIDERS_PER_PROVINCE_SQL}) p
    UNION ALL
    SELECT 'daily', NULL, rider_id, mean_daily_km FROM ({TOP_RIDERS_DAILY_MEAN_SQL}) d
"""

ACTIVITY_NULL_COUNTS_SQL = """
    SELECT count(*) FILTER (WHERE route_id IS NULL) AS route_id,
           count(*) FILTER (WHERE rider_id IS NULL) AS rider_id,
           count(*) FILTER (WHERE activity_date IS NULL) AS activity_date
    FROM activities
"""

RIDER_KEY_DIFF_SQL = """
    (SELECT DISTINCT rider_id, 'activities_only' AS side FROM activities
     WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders))
    UNION ALL
    (SELECT DISTINCT rider_id, 'riders_only' FROM riders
     WHERE rider_id NOT IN (SELECT rider_id FROM activities WHERE rider_id IS NOT NULL))
"""

PROVINCE_VALUE_COUNTS_SQL = """
    SELECT province, COUNT(province) AS riders FROM riders GROUP BY province
"""

ROUTE_LENGTH_PROFILE_SQL = """
    SELECT COUNT(length_km) AS n, AVG(length_km)::DOUBLE AS mean, STDDEV_SAMP(length_km) AS stddev,
           MIN(length_km)::DOUBLE AS min, quantile_cont(length_km, 0.25)::DOUBLE AS q1,
           quantile_cont(length_km, 0.5)::DOUBLE AS median, quantile_cont(length_km, 0.75)::DOUBLE AS q3,
           MAX(length_km)::DOUBLE AS max
    FROM routes
"""
