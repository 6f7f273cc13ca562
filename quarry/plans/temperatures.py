"""Temperatures: scale each station's daily series and describe the distribution.

Dates are parsed strictly; repeated readings count each time.  Per-station
statistics are one grouped aggregation joined back on the station, so a
long series never has to sit in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import parse_date
from quarry.operators.profiling import histogram, kernel_density
from quarry.sources.tables import read_table

BINS = 20
GRID_POINTS = 64


def readings(temperatures: DataFrame) -> DataFrame:
    """(station_id, day, temp) with day parsed strictly as YYYY-MM-DD (NULL otherwise)."""
    return temperatures.select("station_id", parse_date(F.col("reading_date")).alias("day"), "temp")


def scaled(temperatures: DataFrame) -> DataFrame:
    """Per station: min-max scaling (0 for a constant series) and population/sample z-scores.

    All five statistics come from one grouped aggregation joined back once.
    """
    r = readings(temperatures)
    stats = r.groupBy("station_id").agg(
        F.min("temp").alias("__lo"), F.max("temp").alias("__hi"), F.avg("temp").alias("__mean"),
        F.stddev_pop("temp").alias("__sp"), F.stddev_samp("temp").alias("__ss"),
    )
    joined = r.join(stats, "station_id", "left")
    rng = F.col("__hi") - F.col("__lo")
    centred = F.col("temp") - F.col("__mean")
    return joined.select(
        "station_id", "day", "temp",
        F.when(F.col("temp").isNull(), F.lit(None).cast("double")).when(rng == 0, F.lit(0.0))
        .otherwise((F.col("temp") - F.col("__lo")) / rng).alias("minmax"),
        F.when(F.col("__sp") > 0, centred / F.col("__sp")).alias("z_pop"),
        F.when(F.col("__ss") > 0, centred / F.col("__ss")).alias("z_samp"),
    )


def temperature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled(read_table(spark, data_dir, "temperatures"))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(read_table(spark, data_dir, "temperatures"), "temp", BINS)


def temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_density(read_table(spark, data_dir, "temperatures"), "temp", GRID_POINTS)


# DuckDB SQL over the same tables stating what each query returns; the tests compare each job with it.
TEMPERATURE_SCALING_SQL = r"""
    WITH r AS (SELECT station_id,
                      CASE WHEN regexp_full_match(trim(reading_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN CAST(try_strptime(trim(reading_date), '%Y-%m-%d') AS DATE) END AS day, temp
               FROM temperatures),
    s AS (SELECT station_id, min(temp) AS lo, max(temp) AS hi, avg(temp) AS mu,
                 stddev_pop(temp) AS sp, stddev_samp(temp) AS ss FROM r GROUP BY station_id)
    SELECT r.station_id, r.day, r.temp,
           CASE WHEN r.temp IS NULL THEN NULL WHEN s.hi = s.lo THEN 0.0 ELSE (r.temp - s.lo) / (s.hi - s.lo) END AS minmax,
           CASE WHEN s.sp > 0 THEN (r.temp - s.mu) / s.sp END AS z_pop,
           CASE WHEN s.ss > 0 THEN (r.temp - s.mu) / s.ss END AS z_samp
    FROM r JOIN s USING (station_id)
"""

TEMPERATURE_HISTOGRAM_SQL = """
    WITH s AS (SELECT count(temp) AS n, min(temp) AS lo, max(temp) AS hi, (max(temp) - min(temp)) / 20 AS w
               FROM temperatures),
    b AS (SELECT least(CAST(floor((t.temp - s.lo) / s.w) AS INTEGER) + 1, 20) AS bin, count(*) AS cnt
          FROM temperatures t, s WHERE t.temp IS NOT NULL GROUP BY 1),
    g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
    SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lo, CASE WHEN g.bin = 20 THEN s.hi ELSE s.lo + g.bin * s.w END AS hi,
           coalesce(b.cnt, 0) AS cnt, coalesce(b.cnt, 0) / (s.n * s.w) AS density
    FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
"""

TEMPERATURE_DENSITY_SQL = """
    WITH s AS (SELECT count(temp) AS n, min(temp) AS lo, max(temp) AS hi,
                      stddev_samp(temp) * pow(count(temp), -0.2) AS h FROM temperatures),
    g AS (SELECT CAST(range AS INTEGER) AS point, s.lo + range * (s.hi - s.lo) / 63 AS x, s.h
          FROM range(0, 64), s)
    SELECT g.point + 1 AS point, g.x,
           avg(exp(-0.5 * pow((g.x - t.temp) / g.h, 2))) / (g.h * sqrt(2 * pi())) AS density
    FROM g, temperatures t WHERE t.temp IS NOT NULL GROUP BY g.point, g.x, g.h
"""
