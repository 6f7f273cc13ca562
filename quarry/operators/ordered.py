"""Running totals over a global value order, computed without a single-task window.

An unpartitioned window ordered by value runs in one task.  ``before_totals``
instead splits the distinct values into contiguous ranges at approximate
quantile boundaries, totals each range, turns the (few) range totals into
offsets, and finishes with one window per range.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import stored_copy

ROWS_PER_RANGE = 200_000


def before_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                  rows_per_range: int | None = None) -> DataFrame:
    """For rows with distinct ``order_col`` values: add ``<v>_before`` = Σ v over smaller values.

    ``df`` must hold one row per distinct, non-NULL ``order_col`` value (for
    instance the output of a groupBy), so no range can be dominated by one
    repeated value.
    """
    from pyspark.sql import Window

    rows_per_range = rows_per_range or ROWS_PER_RANGE
    df = stored_copy(df, "ordered")  # four passes follow
    n = df.count()
    ranges = max(1, -(-n // rows_per_range))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = df.agg(F.percentile_approx(order_col, probs, 10000).alias("b")).collect()[0]["b"]
        bounds = sorted(set(bounds))
        arr = F.array(*[F.lit(b) for b in bounds])
        ranged = df.withColumn("__range", F.size(F.filter(arr, lambda b: b < F.col(order_col))))
    else:
        ranged = df.withColumn("__range", F.lit(0))
    totals = ranged.groupBy("__range").agg(*[F.sum(v).alias(v) for v in value_cols]).collect()
    by_range = {r["__range"]: r for r in totals}
    offsets = {v: [] for v in value_cols}
    top = max(by_range) if by_range else 0
    for v in value_cols:
        running = itertools.accumulate((by_range[i][v] or 0) if i in by_range else 0 for i in range(top + 1))
        prev = [0] + list(running)[:-1]
        offsets[v] = prev
    w = Window.partitionBy("__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged
    for v in value_cols:
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets[v]]), F.col("__range") + 1)
        out = out.withColumn(f"{v}_before", offset + F.coalesce(F.sum(v).over(w), F.lit(0)))
    return out.drop("__range")
