"""Joins, grouped totals, rankings and set operations.

The operators are written so that Spark can aggregate partially before any
shuffle and so that a hot key never has to sit whole in one task: outer
joins whose right side may be skewed are split into an inner join (which
adaptive execution can split) plus an anti join against distinct keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def left_join_skew_safe(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` on ``left_key = right_key``, bag semantics.

    Column names of the two sides must be disjoint.  Written as the inner
    join plus the left rows without any partner so that a right-side key
    holding a large share of rows can be split by adaptive skew handling
    (which cannot split the outer side of a left join).
    """
    matched = left.join(right, F.col(left_key) == F.col(right_key), "inner")
    partner_keys = (
        right.select(F.col(right_key).alias("__partner_key"))
        .where(F.col("__partner_key").isNotNull())
        .distinct()
    )
    lonely = left.join(partner_keys, F.col(left_key) == F.col("__partner_key"), "left_anti")
    padding = [F.lit(None).cast(dtype).alias(name) for name, dtype in right.dtypes]
    cols = left.columns + right.columns
    return matched.select(*cols).unionByName(lonely.select(*left.columns, *padding))


def total_by(df: DataFrame, keys: Sequence[str], value: str, alias: str = "total") -> DataFrame:
    """Sum of ``value`` per key; a group whose values are all NULL stays NULL."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def top_n_per_group(df: DataFrame, n: int, group: Sequence[str] | str, by: str,
                    ties: Sequence[str] | str) -> DataFrame:
    """At most ``n`` rows per group with the highest ``by`` (NULL counted as 0).

    NULL group keys form their own group.  Ties break on ``ties`` ascending.
    The row_number filter lets Spark plan a partial per-group limit before
    the shuffle, so a large group never travels whole.
    """
    group = [group] if isinstance(group, str) else list(group)
    ties = [ties] if isinstance(ties, str) else list(ties)
    filled = df.withColumn(by, F.coalesce(F.col(by), F.lit(0).cast(dict(df.dtypes)[by])))
    w = Window.partitionBy(*group).orderBy(F.col(by).desc(), *[F.col(t).asc() for t in ties])
    return filled.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def top_n(df: DataFrame, n: int, by: str, ties: Sequence[str] | str) -> DataFrame:
    """The ``n`` rows with the highest ``by`` overall (NULL counted as 0); ties ascending."""
    ties = [ties] if isinstance(ties, str) else list(ties)
    filled = df.withColumn(by, F.coalesce(F.col(by), F.lit(0).cast(dict(df.dtypes)[by])))
    return filled.orderBy(F.col(by).desc(), *[F.col(t).asc() for t in ties]).limit(n)


def unpivot_roles(df: DataFrame, roles: Mapping[str, str], name: str, extra: Sequence[str] = ()) -> DataFrame:
    """One row per input row and role: (``name`` = the role's column value, role, *extra)."""
    each = F.explode(F.array(*[F.struct(F.col(col).alias(name), F.lit(role).alias("role")) for role, col in roles.items()]))
    return df.select(each.alias("__role"), *extra).select("__role.*", *extra)


def exact_total(value: str) -> Column:
    """Sum of a numeric column as double, free of rounding for up to ten decimals.

    The values are added as decimals, so equal totals compare equal in whatever order
    rows arrive.  Values of 1e17 and more, which decimals cannot hold, are added as they are.
    """
    exact = F.sum(F.col(value).try_cast("decimal(28,10)")).cast("double")
    return F.when(F.max(F.abs(value)) < 1e17, exact).otherwise(F.sum(value).cast("double"))


def count_by_role(df: DataFrame, roles: Mapping[str, str], name: str, alias: str = "cnt") -> DataFrame:
    """(location, role, count of non-NULL location) for every distinct location per role."""
    long = unpivot_roles(df, roles, name)
    return long.groupBy(name, "role").agg(F.count(name).alias(alias))


def total_by_role(df: DataFrame, roles: Mapping[str, str], name: str, value: str,
                  alias: str = "total") -> DataFrame:
    """(location, role, sum of value); a value counts in full under every role."""
    long = unpivot_roles(df, roles, name, extra=[value])
    return long.groupBy(name, "role").agg(exact_total(value).alias(alias))


def leader(df: DataFrame, key: str, value: str) -> DataFrame:
    """The key with the highest non-NULL total of ``value``; ties by ascending key."""
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(exact_total(value).alias("__total"))
    return (
        totals.where(F.col("__total").isNotNull())
        .orderBy(F.col("__total").desc(), F.col(key).asc())
        .limit(1)
        .select(key)
    )


def leader_per_group(totals: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Per group, the key with the highest non-NULL value; ties by ascending key."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(key).asc())
    return (
        totals.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select(group, key)
    )


def union_sorted(dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """UNION ALL by column name, then a total order on ``by``."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.orderBy(*by)


def stack_metrics(metrics: Sequence[tuple[str, DataFrame]], name: str = "metric",
                  value: str = "value") -> DataFrame:
    """Stack one-row, one-column results into (name, value) text rows."""
    branches = []
    for metric, df in metrics:
        (col,) = df.columns
        branches.append(df.select(F.lit(metric).alias(name), F.col(col).cast("string").alias(value)))
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def key_set_diff(a: DataFrame, a_key: str, b: DataFrame, b_key: str, a_label: str, b_label: str,
                 name: str = "key") -> DataFrame:
    """Distinct non-NULL keys found on one side only, tagged with that side's label."""
    ka = a.select(F.col(a_key).alias(name)).where(F.col(name).isNotNull()).distinct()
    kb = b.select(F.col(b_key).alias(name)).where(F.col(name).isNotNull()).distinct()
    only_a = ka.join(kb, name, "left_anti").withColumn("side", F.lit(a_label))
    only_b = kb.join(ka, name, "left_anti").withColumn("side", F.lit(b_label))
    return only_a.unionByName(only_b)


def next_period_label(df: DataFrame, keys: Sequence[str], period: str, value: str,
                      next_name: str = "next_month", label: str = "label", step_months: int = 1) -> DataFrame:
    """Pair each row with the rows of the next calendar period and take their value as label.

    An inner self-join on the keys and ``period + step`` months: a period
    without a successor is dropped and repeated periods multiply, which a
    positional ``lead`` would not reproduce.
    """
    right = df.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        F.col(period).alias("__r_period"),
        F.col(value).alias(label),
    )
    cond = [F.col(k) == F.col(f"__r_{k}") for k in keys]
    cond.append(F.add_months(F.col(period), step_months) == F.col("__r_period"))
    joined = df.join(right, cond, "inner")
    return joined.select(*keys, period, F.col("__r_period").alias(next_name), value, label)


def keep_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which the predicate is true (NULL fails)."""
    return df.where(predicate)


def exclude_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Drop rows equal to any of ``values``; NULL is kept (null-safe comparison)."""
    cond = F.lit(True)
    for v in values:
        cond = cond & ~F.col(col).eqNullSafe(F.lit(v))
    return df.where(cond)


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the named columns (all when ``keep`` is None), then drop others; names are quoted."""
    out = df.select(*[F.col(f"`{c}`") for c in keep]) if keep is not None else df
    return out.drop(*drop)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in bulk (for instance to remove dots or leading spaces from names)."""
    return df.withColumnsRenamed(dict(mapping))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``subset``."""
    return df.na.drop(subset=list(subset))


def keep_suffix(df: DataFrame, col: str, suffix: str) -> DataFrame:
    """Rows whose text ends with ``suffix`` (NULL fails)."""
    return df.where(F.col(col).endswith(suffix))


def fill_constant(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    """Replace NULLs of ``cols`` with a constant."""
    return df.fillna(value, subset=list(cols))


def attach_labels(facts: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Many-to-one inner join of facts to labels on ``keys``; the grain stays one row per fact."""
    return facts.join(labels, list(keys), "inner")


def rank_by_mean(df: DataFrame, key: str, value: str, n: int, alias: str = "mean") -> DataFrame:
    """The n keys with the highest unweighted mean of ``value``; ties by ascending key."""
    return (
        df.groupBy(key).agg(F.avg(value).alias(alias))
        .orderBy(F.col(alias).desc(), F.col(key).asc()).limit(n)
    )
