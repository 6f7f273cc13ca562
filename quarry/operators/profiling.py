"""Data profiling: NULL counts, frequencies, domains, numeric and text profiles,
correlations, cleaning funnels, histograms, kernel densities and joint counts.

All of them are single aggregations (or an aggregation plus a join of a
one-row statistic), so Spark combines partial results map-side and a hot
value never has to travel whole.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.context import local_rows, stored_copy
from quarry.operators.quantiles import quantiles


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def null_counts(df: DataFrame) -> DataFrame:
    """One row: per column, the number of NULL rows (NaN is not NULL)."""
    return df.agg(*[F.count_if(_q(c).isNull()).alias(c) for c in df.columns])


def coverage(df: DataFrame, key: str, value: str, alias: str = "n") -> DataFrame:
    """Non-NULL observations of ``value`` per key (repeats count)."""
    return df.groupBy(key).agg(F.count(value).alias(alias))


def value_counts(df: DataFrame, col: str, alias: str = "cnt", k: int | None = None) -> DataFrame:
    """Frequency of each distinct value (NULL included, counted as 0), most frequent first."""
    out = df.groupBy(col).agg(F.count(_q(col)).alias(alias)).orderBy(F.col(alias).desc(), _q(col).asc())
    return out.limit(k) if k is not None else out


def _stack_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
                for c in cols
            ])
        ).alias("__cell")
    ).select("__cell.column_name", "__cell.value")


def value_counts_long(df: DataFrame, cols: Sequence[str], alias: str = "cnt") -> DataFrame:
    """(column_name, value, count of non-NULL occurrences) for several columns in one pass."""
    long = _stack_text(df, cols)
    return long.groupBy("column_name", "value").agg(F.count("value").alias(alias))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value): each column's domain, NULL included once."""
    return _stack_text(df, cols).distinct()


def profile_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: non-NULL count, distinct count, min, max, mode and its count.

    The mode is the most frequent non-NULL value, ties to the smallest text.
    One aggregation to per-value counts, then one small per-column aggregation.
    """
    counts = (
        _stack_text(df, cols).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    )
    prof = counts.groupBy("column_name").agg(
        F.sum("cnt").cast("long").alias("n"),
        F.count("*").cast("long").alias("distinct_values"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.min_by("value", F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v"))).alias("mode"),
        F.max("cnt").cast("long").alias("mode_count"),
    )
    names = local_rows(df.sparkSession, [(c,) for c in cols], "column_name string")
    return names.join(prof, "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
        "min", "max", "mode", "mode_count",
    )


def profile_numeric(df: DataFrame, cols: Sequence[str], approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Per numeric column: n, mean, sample stddev, min, q1, median, q3, max.

    Quartiles interpolate linearly at position p·(n−1) when exact; with
    ``approx`` they are observed values within n/accuracy ranks.  NULLs are
    ignored; stddev is NULL below two values.
    """
    found = {(r["column_name"], r["p"]): r["value"]
             for r in quantiles(df, cols, [0.25, 0.5, 0.75], approx=approx, accuracy=accuracy).collect()}
    measures = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    row = df.agg(*[measure(_q(c).cast("double")) for c in cols for measure in measures]).first()
    out = []
    for i, c in enumerate(cols):
        n, mean, stddev, low, high = row[5 * i:5 * i + 5]
        out.append((c, n, mean, stddev if n >= 2 else None, low, *[found[c, p] for p in (0.25, 0.5, 0.75)], high))
    return local_rows(df.sparkSession, out, "column_name string, n long, mean double, stddev double, min double, "
                                            "q1 double, median double, q3 double, max double")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (a, b), a = b included, long form.

    Each pair uses the rows where both values are present.  A pair with
    fewer than two rows or a constant side gives NULL.  One aggregation
    computes every pair's covariance and variances with Spark's stable
    streaming moments.
    """
    exprs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = _q(a).isNotNull() & _q(b).isNotNull()
            xa = F.when(both, _q(a).cast("double"))
            xb = F.when(both, _q(b).cast("double"))
            k = f"{i}_{j}"
            exprs += [
                F.covar_samp(xa, xb).alias(f"c{k}"),
                F.var_samp(xa).alias(f"va{k}"),
                F.var_samp(xb).alias(f"vb{k}"),
            ]
            pairs.append((a, b, k))
    row = df.agg(*exprs).collect()[0]
    out = []
    for a, b, k in pairs:
        c, va, vb = row[f"c{k}"], row[f"va{k}"], row[f"vb{k}"]
        r = None
        if c is not None and va and vb and va > 0 and vb > 0 and not math.isnan(c):
            r = max(-1.0, min(1.0, c / math.sqrt(va * vb)))
        out.append((a, b, r))
        if a != b:
            out.append((b, a, r))
    return local_rows(df.sparkSession, out, "col_a string, col_b string, corr double")


def filter_funnel(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows left after each successive step; a step keeps rows passing it and all earlier ones.

    One aggregation of ``count_if`` over the running conjunction.  A NULL
    predicate counts as failing.
    """
    exprs, acc = [], F.lit(True)
    for i, (_name, pred) in enumerate(steps):
        acc = acc & F.coalesce(pred, F.lit(False))
        exprs.append(F.count_if(acc).alias(f"s{i}"))
    row = df.agg(*exprs).collect()[0]
    out = [(i + 1, name, row[f"s{i}"]) for i, (name, _p) in enumerate(steps)]
    return local_rows(df.sparkSession, out, "step_no int, step string, rows long")


def _present(df: DataFrame, col: str) -> DataFrame:
    """Rows with a value: NULL and NaN excluded (Spark orders NaN above every number)."""
    v = _q(col).cast("double")
    return df.where(v.isNotNull() & ~F.isnan(v))


def _range_stats(df: DataFrame, col: str):
    return _present(df, col).agg(
        F.count(_q(col)).alias("n"), F.min(_q(col)).alias("lo"), F.max(_q(col)).alias("hi")).collect()[0]


def bin_index(value: Column, lo: float, width: float, bins: int) -> Column:
    """1-based equal-width bin; the maximum lands in the last bin."""
    if width <= 0:
        return F.lit(1)
    return F.least(F.floor((value - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over [min, max]: (bin, lo, hi, cnt, density), empty bins included.

    density = cnt / (n · width).  When min = max a single bin holds every value.
    """
    spark = df.sparkSession
    schema = "bin int, lo double, hi double, cnt long, density double"
    st = _range_stats(df, col)
    n, lo, hi = st["n"], st["lo"], st["hi"]
    if not n:
        return local_rows(spark, [], schema)
    lo, hi = float(lo), float(hi)
    nbins = bins if hi > lo else 1
    width = (hi - lo) / nbins
    counts = (
        _present(df, col)
        .select(bin_index(_q(col).cast("double"), lo, width, nbins).alias("bin"))
        .groupBy("bin").agg(F.count("*").alias("cnt"))
    )
    grid = spark.range(1, nbins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == nbins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce("cnt", F.lit(0).cast("long")).alias("cnt"),
    )
    return out.withColumn(
        "density", F.try_divide(F.col("cnt").cast("double"), F.lit(float(n) * width))
    ).orderBy("bin")


def kernel_density(df: DataFrame, col: str, points: int = 64) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced grid points from min to max.

    Bandwidth h = sample σ · n^(−1/5) (Scott).  One pass computes the
    statistics, a second computes every grid point's mean kernel as its own
    aggregate expression, so the data is never replicated per grid point.
    When all values are equal the densities are NULL; without values there are no rows.
    """
    spark = df.sparkSession
    schema = "point int, x double, density double"
    present = _present(df, col)
    st = present.agg(
        F.count(_q(col)).alias("n"), F.min(_q(col)).alias("lo"), F.max(_q(col)).alias("hi"),
        F.stddev_samp(_q(col)).alias("sd"),
    ).collect()[0]
    n = st["n"]
    if not n:
        return local_rows(spark, [], schema)
    if not st["sd"]:
        return local_rows(spark, [(i + 1, float(st["lo"]), None) for i in range(points)], schema)
    lo, hi, h = float(st["lo"]), float(st["hi"]), float(st["sd"]) * n ** (-0.2)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    xs = [lo + i * step for i in range(points)]
    norm = 1.0 / (h * math.sqrt(2.0 * math.pi))
    v = _q(col).cast("double")
    aggs = [
        F.avg(F.exp(-0.5 * F.pow((F.lit(x) - v) / F.lit(h), 2))).alias(f"d{i}") for i, x in enumerate(xs)
    ]
    row = present.agg(*aggs).collect()[0]
    out = [(i + 1, x, row[f"d{i}"] * norm) for i, x in enumerate(xs)]
    return local_rows(spark, out, schema)


def joint_counts(df: DataFrame, pairs: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """(pair, x, y, cnt) for every non-empty cell of each named pair of axes.

    Axes are given as Columns (a bin index or a category); they are compared
    as text and a NULL is its own value.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("pair"), x.cast("string").alias("x"), y.cast("string").alias("y")) for name, (x, y) in pairs.items()
    ])).alias("cell")
    return df.select(cells).groupBy("cell.pair", "cell.x", "cell.y").agg(F.count("*").alias("cnt"))


def rank_by_frequency(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, idx): 0.0 for each column's most frequent value, ties by text.

    NULL gets no index.  Per-value counts are aggregated map-side and numbered
    by ``ordered_positions``, a distributed sort, so no task ever holds a whole
    column's domain.  The codes are stored, so joining them to several columns
    does not count the values again.
    """
    counts = (
        _stack_text(df, cols).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    )
    pos = ordered_positions(counts, [F.col("column_name").asc(), F.col("cnt").desc(), F.col("value").asc()])
    first = pos.groupBy("column_name").agg(F.min("__pos").alias("__first"))
    codes = pos.join(first, "column_name").select(
        "column_name", "value", (F.col("__pos") - F.col("__first")).cast("double").alias("idx"))
    return stored_copy(codes, "codes")


def ordered_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with ``__pos``, its 0-based position in ``order``, computed without a single task.

    The rows are range-partitioned and sorted by ``order``, tagged with
    their partition and a row id (consecutive inside a partition), and
    checkpointed so that the tags stay fixed if a partition is recomputed.
    A row's position is the number of rows in earlier partitions plus its
    place inside its own.  The order must be total (no ties).
    """
    from quarry.context import shared_dir

    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    ).checkpoint()
    sizes = sorted((r["__pid"], r["n"], r["first"]) for r in tagged.groupBy("__pid").agg(
        F.count("*").alias("n"), F.min("__mid").alias("first")).collect())
    offsets, running = [], 0
    for pid, n, first in sizes:
        offsets.append((pid, running, first))
        running += n
    table = local_rows(df.sparkSession, offsets, "__pid int, __off long, __first long")
    return tagged.join(F.broadcast(table), "__pid").select(
        *df.columns, (F.col("__off") + F.col("__mid") - F.col("__first")).alias("__pos")
    )
