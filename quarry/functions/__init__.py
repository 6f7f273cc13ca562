"""Column expressions: parsing, string reshaping, dates, rounding and classes.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never crosses into Python per row.
"""

from quarry.functions.scalar import (
    binary_label,
    epoch_seconds,
    inner_path,
    line_amount,
    month_start,
    parse_date,
    parse_month_text,
    parse_plain_decimal,
    replace_literals,
    round_half_even,
    strip_tokens,
    threshold_class,
)

__all__ = [
    "binary_label",
    "epoch_seconds",
    "inner_path",
    "line_amount",
    "month_start",
    "parse_date",
    "parse_month_text",
    "parse_plain_decimal",
    "replace_literals",
    "round_half_even",
    "strip_tokens",
    "threshold_class",
]
