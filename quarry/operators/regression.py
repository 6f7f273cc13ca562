"""Least squares over windows: many small linear fits side by side, solved with column functions.

Each fit needs only the means and covariances of its cases, which a window
aggregates in one pass, be it over a whole group or over the rows so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

#: The determinant of the features' correlations above which a fit counts as unique; it is 1 for unrelated features.
UNIQUE = 1e-9


def determinant(m: Sequence[Sequence[Column]]) -> Column:
    """The determinant of a small square matrix of columns."""
    if len(m) == 1:
        return m[0][0]
    total = F.lit(0.0)
    for j, factor in enumerate(m[0]):
        term = factor * determinant([[*row[:j], *row[j + 1:]] for row in m[1:]])
        total = total + term if j % 2 == 0 else total - term
    return total


def fit_over(rows: DataFrame, features: Sequence[str], label: str, window: WindowSpec, case: Column, prefix: str = "",
             least_cases: int = 1) -> DataFrame:
    """Fit ``label`` to ``features`` (with intercept) over the rows of each window where ``case`` holds.

    Adds, each after ``prefix``: ``n`` (number of cases), ``my`` (mean label), ``m0``, ``m1``, ... (mean features)
    and ``b0``, ``b1``, ... (slopes).  Slopes are NULL with fewer than ``least_cases`` cases and where features
    depend on each other, so that more than one fit would be the best.
    """
    k = range(len(features))
    x, y = [F.when(case, F.col(f).cast("double")) for f in features], F.when(case, F.col(label).cast("double"))

    def of(name: str) -> Column:
        return F.col(prefix + name)

    stats = {"n": F.count(y), "my": F.avg(y)} | {f"m{i}": F.avg(x[i]) for i in k} | {f"c{i}": F.covar_pop(x[i], y) for i in k}
    stats |= {f"c{i}{j}": F.covar_pop(x[i], x[j]) for i in k for j in k if i <= j}
    found = rows.select("*", *[value.over(window).alias(prefix + name) for name, value in stats.items()])

    # Cramer's rule on correlations: scaled features keep the determinant comparable between fits.
    size = [F.sqrt(of(f"c{i}{i}")) for i in k]
    related = [[of(f"c{min(i, j)}{max(i, j)}") / (size[i] * size[j]) for j in k] for i in k]
    to_label = [of(f"c{i}") / size[i] for i in k]
    enough = of("n") >= least_cases
    for i in k:
        enough = enough & (of(f"c{i}{i}") > 0)
    found = found.withColumn(prefix + "det", F.when(enough, determinant(related)))
    slopes = [determinant([[to_label[i] if j == s else related[i][j] for j in k] for i in k]) / of("det") / size[s] for s in k]
    found = found.select("*", *[F.when(of("det") > UNIQUE, slope).alias(f"{prefix}b{s}") for s, slope in enumerate(slopes)])
    return found.drop(prefix + "det", *[prefix + name for name in stats if name.startswith("c")])


def fitted(features: Sequence[Column], prefix: str = "") -> Column:
    """The value that a fit of ``fit_over`` gives for ``features``; NULL without slopes or with a missing feature."""
    value = F.col(prefix + "my")
    for i, feature in enumerate(features):
        value = value + F.col(f"{prefix}b{i}") * (feature - F.col(f"{prefix}m{i}"))
    return value
