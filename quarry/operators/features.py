"""Feature engineering: frequency codes, indicators, scaling and deterministic splits.

Scaling statistics are single aggregations (per group when asked) joined
back on the group key; splits are pure functions of a row key and a seed,
so they do not depend on partitioning, row order or a random generator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.context import within_rows
from quarry.operators.profiling import rank_by_frequency

CODE_BROADCAST_ROWS = 1_000_000


def hash_bucket(keys: Sequence[Column | str], seed: int, buckets: int = 10000) -> Column:
    """A stable bucket in [0, buckets) from the md5 of the keys and the seed."""
    parts = [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts, F.lit(str(seed))))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")


def hash_split(keys: Sequence[Column | str], seed: int, train_fraction: float) -> Column:
    """'train' for a ``train_fraction`` share of keys, else 'test'; a function of key and seed only."""
    return F.when(hash_bucket(keys, seed) < F.lit(int(round(train_fraction * 10000))), F.lit("train")).otherwise(
        F.lit("test")
    )


def time_split(t: Column | str, cutoff: str) -> Column:
    """'train' before the cutoff date, 'test' on or after it; NULL stays NULL."""
    col = F.col(t) if isinstance(t, str) else t
    return F.when(col < F.lit(cutoff).cast("date"), F.lit("train")).when(
        col >= F.lit(cutoff).cast("date"), F.lit("test")
    )


def attach_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], suffix: str = "_idx") -> DataFrame:
    """Join each column's frequency code (``<col><suffix>``); a value without a code gets NULL.

    The code table (one row per distinct value) is size-checked once; when it
    is small every per-column join is a broadcast, otherwise a shuffle join.
    """
    small = within_rows(codes, CODE_BROADCAST_ROWS)
    out = df
    for c in cols:
        table = codes.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(f"__v_{c}"), F.col("idx").alias(f"{c}{suffix}")
        )
        side = F.broadcast(table) if small else table
        out = out.join(side, F.col(c) == F.col(f"__v_{c}"), "left").drop(f"__v_{c}")
    return out


def index_categories(df: DataFrame, cols: Sequence[str], suffix: str = "_idx") -> DataFrame:
    """Code each column by frequency rank (0.0 = most frequent, ties by text); NULL gets NULL."""
    return attach_codes(df, rank_by_frequency(df, cols), cols, suffix)


def one_hot(df: DataFrame, col: str, prefix: str, values: Sequence[str] | None = None) -> DataFrame:
    """One 0/1 column ``<prefix>_<value>`` per category, none dropped.

    The domain is read from the data when ``values`` is not given; it is
    collected, so use this only for small domains (vectors otherwise).
    """
    if values is None:
        values = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()]
    return df.select("*", *[
        F.when(F.col(col) == F.lit(v), 1).otherwise(0).alias(f"{prefix}_{v}") for v in values
    ])


def stddev_scaled(df: DataFrame, cols: Sequence[str], fit_rows: Column | None = None,
                  prefix: str = "f_") -> DataFrame:
    """Divide each column by its sample standard deviation without centring.

    The deviations are computed over the rows where ``fit_rows`` holds (all
    rows by default); a zero or undefined deviation maps the feature to 0.
    """
    basis = df if fit_rows is None else df.where(fit_rows)
    sd = basis.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0]
    out = df
    for c in cols:
        s = sd[c]
        scaled = F.lit(0.0) if (s is None or s == 0) else F.col(c).cast("double") / F.lit(float(s))
        out = out.withColumn(f"{prefix}{c}", F.when(F.col(c).isNotNull(), scaled))
    return out


def min_max_by(df: DataFrame, value: str, by: Sequence[str], out: str = "scaled",
               fit_rows: Column | None = None) -> DataFrame:
    """(x − min)/(max − min) per group, 0 when the group is constant.

    Group statistics are one aggregation (over ``fit_rows`` when given)
    joined back on the group keys.
    """
    basis = df if fit_rows is None else df.where(fit_rows)
    if by:
        stats = basis.groupBy(*by).agg(F.min(value).alias("__min"), F.max(value).alias("__max"))
        joined = df.join(stats, list(by), "left")
    else:
        lo, hi = basis.agg(F.min(value), F.max(value)).collect()[0]
        joined = df.withColumn("__min", F.lit(lo).cast("double")).withColumn("__max", F.lit(hi).cast("double"))
    rng = F.col("__max") - F.col("__min")
    scaled = F.when(F.col(value).isNull() | F.col("__min").isNull(), F.lit(None).cast("double")).when(
        rng == 0, F.lit(0.0)
    ).otherwise((F.col(value) - F.col("__min")) / rng)
    return joined.withColumn(out, scaled).drop("__min", "__max")


def z_scores_by(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: z_pop = (x − mean)/σ_pop and z_samp = (x − mean)/σ_samp; NULL when σ is 0 or undefined."""
    stats = df.groupBy(*by).agg(
        F.avg(value).alias("__mean"), F.stddev_pop(value).alias("__sp"), F.stddev_samp(value).alias("__ss")
    )
    joined = df.join(stats, list(by), "left")
    centred = F.col(value) - F.col("__mean")
    return joined.select(
        *df.columns,
        F.when(F.col("__sp") > 0, centred / F.col("__sp")).alias("z_pop"),
        F.when(F.col("__ss") > 0, centred / F.col("__ss")).alias("z_samp"),
    )
