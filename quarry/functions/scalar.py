"""Scalar column functions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, then optionally a point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_decimal(c: Column | str) -> Column:
    """Trim spaces and parse a plain decimal to double; anything else is NULL.

    ``try_cast`` alone would accept forms such as ``5d`` or ``NaN``; the pattern
    guard keeps only ordinary decimal text.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def strip_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """Remove every literal occurrence of each token, in order."""
    out = _col(c)
    for tok in tokens:
        out = F.replace(out, F.lit(tok), F.lit(""))
    return out


def replace_literals(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal (search, replacement) rules in order; each sees the previous result."""
    out = _col(c)
    for search, repl in rules:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def line_amount(qty: Column | str, price: Column | str) -> Column:
    """Parse two decimal texts and multiply them; NULL if either fails to parse."""
    return parse_plain_decimal(qty) * parse_plain_decimal(price)


def inner_path(c: Column | str) -> Column:
    """Inner levels of a '/' path: 'a'→'a', 'a/b'→'b', 'a/b/c'→'b', 'a/b/c/d'→'b/c'.

    With three or more levels the first and last are dropped; with two the
    first is dropped.  NULL stays NULL.
    """
    col = _col(c)
    parts = F.split(col, "/")
    n = F.size(parts)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(n >= 3, F.array_join(F.slice(parts, F.lit(2), n - 2), "/"))
        .when(n == 2, F.element_at(parts, 2))
        .otherwise(col)
    )


def threshold_class(c: Column | str, cuts: Sequence[float]) -> Column:
    """Number of cuts strictly below the value (bins closed on the right).

    A value equal to a cut falls in the lower class; NULL or NaN gives NULL.
    """
    col = _col(c)
    cls = sum((F.when(col > F.lit(float(cut)), 1).otherwise(0) for cut in cuts), F.lit(0))
    return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("int")).otherwise(cls.cast("int"))


def binary_label(c: Column | str, positive: str) -> Column:
    """1 on an exact match with ``positive``, otherwise 0 (NULL gives 0)."""
    return F.when(_col(c) == F.lit(positive), 1).otherwise(0).cast("int")


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, unscale: the NumPy/pandas rounding rule."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd", pattern: str | None = r"^\d{4}-\d{2}-\d{2}$",
               prefix: int | None = None) -> Column:
    """Trim (and optionally cut to a prefix), then parse strictly; failures are NULL."""
    t = F.trim(_col(c))
    if prefix is not None:
        t = F.substring(t, 1, prefix)
    parsed = F.try_to_date(t, fmt)
    if pattern is not None:
        parsed = F.when(t.rlike(pattern), parsed)
    return parsed


def parse_month_text(c: Column | str, sep: str = "/") -> Column:
    """'YYYY<sep>MM' text (spaces trimmed) to the first day of that month."""
    return parse_date(c, fmt=f"yyyy{sep}MM", pattern=rf"^\d{{4}}{sep}\d{{2}}$")


def month_start(c: Column | str, offset: int = 0) -> Column:
    """First day of the value's month, shifted by ``offset`` whole months."""
    m = F.trunc(F.to_date(_col(c)), "month")
    return F.add_months(m, offset) if offset else m


def epoch_seconds(c: Column | str) -> Column:
    """A date as seconds since 1970-01-01 in UTC days; independent of the session zone."""
    return F.unix_date(F.to_date(_col(c))).cast("long") * F.lit(86400)


def rule_hits(df, col: str, rules: Sequence[tuple[str, str]]):
    """(rule_no, search, hits): rows whose text contains each rule's search text, in one pass.

    Each rule is checked against the text as the earlier rules left it, as
    ``replace_literals`` applies them.
    """
    from pyspark.sql import functions as F

    exprs, current = [], F.col(col)
    for i, (search, repl) in enumerate(rules):
        exprs.append(F.count_if(current.contains(F.lit(search))).alias(f"h{i}"))
        current = F.replace(current, F.lit(search), F.lit(repl))
    row = df.agg(*exprs).collect()[0] if exprs else None
    from quarry.context import local_rows

    return local_rows(df.sparkSession, [(i + 1, s, row[f"h{i}"]) for i, (s, _r) in enumerate(rules)],
                      "rule_no int, search string, hits long")


def vector_to_columns(df, col: str, names: Sequence[str], dtype: str = "float32"):
    """Unpack a vector column into named scalar columns (float32 by default)."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    arr = vector_to_array(F.col(col), dtype)
    return df.select(*[c for c in df.columns if c != col], *[arr[i].alias(n) for i, n in enumerate(names)])
