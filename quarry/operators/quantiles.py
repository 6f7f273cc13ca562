"""Exact and approximate quantiles that never gather a column into one task.

Spark's exact ``percentile`` aggregates merge every distinct value into a
single final task.  ``quantiles`` selects order statistics instead: a sketch
(``percentile_approx``, partially aggregated) proposes observed values around
each wanted rank, one more pass counts the rows below and up to them, and
both repeat between the two closest values until every rank is met.  Each
round leaves about 4 / accuracy of the rows in question, and nothing is ever
sorted or shuffled but the sketches, however large the column is.

``approx=True`` stops after the first sketch and returns observed values whose
rank is within ``n / accuracy`` of the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import local_rows

LONG_SCHEMA = "column_name string, p double, value double"


def _ranks(p: float, n: int, method: str) -> tuple[int, int, float]:
    """1-based ranks (lo, hi) and the interpolation weight for quantile p of n values."""
    if method == "disc":
        k = int((Decimal(repr(p)) * n).to_integral_value(rounding=ROUND_CEILING))
        k = min(max(k, 1), n)
        return k, k, 0.0
    h = Decimal(repr(p)) * (n - 1)
    lo = int(math.floor(h))
    frac = float(h - lo)
    hi = lo + 1 if frac > 0 else lo
    return lo + 1, min(hi + 1, n), frac


def _around(shares: Iterable[float], accuracy: int) -> list[float]:
    """The shares themselves, and a little more than the sketch's error to either side."""
    step = 2.0 / accuracy
    return sorted({min(max(share + side * step, 0.0), 1.0) for share in shares for side in (-1, 0, 1)})


def order_statistics(values: DataFrame, wanted: dict[str, set[int]], cuts: dict[str, set[float]], sizes: dict[str, int],
                     accuracy: int) -> dict[tuple[str, int], float]:
    """The values at the ``wanted`` ranks (from 1) of each column, starting from observed values ``cuts``.

    ``sizes`` holds the number of values of each column.  Every round removes at least
    the cuts themselves from the open ranges, so it ends whatever the sketch returns.
    """
    found = {}
    # Per rank still sought: the open range (low, high) it lies in, the values up to low, and those inside.
    sought = {(c, k): (None, None, 0, sizes[c]) for c, ranks in wanted.items() for k in ranks}
    while sought:
        points = [(c, cut) for c in {c for c, _k in sought} for cut in cuts[c]]
        row = values.agg(*[F.count_if(test).cast("long") for c, cut in points
                           for test in (F.col(c) < F.lit(cut), F.col(c) <= F.lit(cut))]).first()
        counted = [(c, cut, row[2 * i], row[2 * i + 1]) for i, (c, cut) in enumerate(points)]
        for (c, k), (low, high, below, inside) in list(sought.items()):
            top = below + inside
            for name, cut, less, upto in counted:
                if name != c:
                    continue
                if less < k <= upto:
                    found[c, k] = cut
                elif upto < k and upto > below:
                    low, below = cut, upto
                elif less >= k and less < top:
                    high, top = cut, less
            sought[c, k] = (low, high, below, top - below)
        sought = {key: gap for key, gap in sought.items() if key not in found}
        if sought:
            keys = list(sought)
            sketches = values.agg(*[_sketch(c, sought[c, k], k, accuracy) for c, k in keys]).first()
            cuts = {c: set() for c, _k in keys}
            for (c, _k), near in zip(keys, sketches):
                cuts[c].update(near)
    return found


def _sketch(column: str, gap: tuple, rank: int, accuracy: int) -> F.Column:
    """Observed values near ``rank`` among those inside the open range."""
    low, high, below, inside = gap
    value = F.col(column)
    for bound, test in ((low, value > F.lit(low)), (high, value < F.lit(high))):
        if bound is not None:
            value = F.when(test, value)
    return F.percentile_approx(value, _around([(rank - below - 0.5) / inside], accuracy), accuracy)


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], method: str = "linear",
              approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quantiles of each column: (column_name, p, value).

    ``method="linear"`` interpolates between order statistics at position
    p·(n−1) (0-based); ``method="disc"`` returns the smallest value with at
    least a share p of values at or below it.  NULL and NaN are ignored; a
    column without values gives NULL.
    """
    probs = [float(p) for p in probs]
    names = [f"v{i}" for i in range(len(cols))]
    numbers = [F.col(f"`{c}`").cast("double") for c in cols]
    values = df.select(*[F.when(~F.isnan(v), v).alias(n) for n, v in zip(names, numbers)])
    if approx:
        row = values.agg(*[F.percentile_approx(n, probs, accuracy) for n in names]).first()
        out = [(c, p, q[i] if q else None) for c, q in zip(cols, row) for i, p in enumerate(probs)]
        return local_rows(df.sparkSession, out, LONG_SCHEMA)

    values = values.persist()
    try:
        near = _around(probs, accuracy)
        row = values.agg(*[F.count(n) for n in names], *[F.percentile_approx(n, near, accuracy) for n in names]).first()
        sizes = dict(zip(names, row))
        cuts = {n: set(row[len(names) + i] or []) for i, n in enumerate(names)}
        places = {(n, p): _ranks(p, sizes[n], method) for n in names if sizes[n] for p in probs}
        wanted = {n: {k for p in probs for k in places[n, p][:2]} for n in names if sizes[n]}
        at = order_statistics(values, wanted, cuts, sizes, accuracy)
    finally:
        values.unpersist()

    def value(name: str, p: float) -> float | None:
        if not sizes[name]:
            return None
        first, second, weight = places[name, p]
        low, high = at[name, first], at[name, second]
        return low + (high - low) * weight if weight else low

    return local_rows(df.sparkSession, [(c, p, value(n, p)) for c, n in zip(cols, names) for p in probs], LONG_SCHEMA)


def quantile_values(df: DataFrame, col: str, probs: Sequence[float], method: str = "linear",
                    approx: bool = False, accuracy: int = 10000) -> dict[float, float | None]:
    """The quantiles of one column as a {p: value} dict (a handful of numbers)."""
    rows = quantiles(df, [col], probs, method, approx, accuracy).collect()
    return {r["p"]: r["value"] for r in rows}


def fill_median(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Replace NULLs of each column with that column's own median.

    The exact median averages the two middle values for an even count; the
    approximate one is an observed value near the middle rank.  A column
    without values stays NULL.
    """
    med = quantiles(df, cols, [0.5], method="linear", approx=approx, accuracy=accuracy).collect()
    fills = {r["column_name"]: r["value"] for r in med}
    return df.select(*[
        F.coalesce(F.col(c), F.lit(fills.get(c)).cast("double")).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])
