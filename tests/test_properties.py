"""Column functions against plain-Python definitions on generated batches of text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import inner_path, parse_plain_decimal, threshold_class

SEGMENT = st.text(alphabet="ab/ .5-", min_size=0, max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _inner(path):
    if path is None:
        return None
    parts = path.split("/")
    if len(parts) >= 3:
        return "/".join(parts[1:-1])
    if len(parts) == 2:
        return parts[1]
    return path


def _decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), SEGMENT), min_size=1, max_size=40))
def test_inner_path_and_decimal_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(inner_path("v").alias("p"), parse_plain_decimal("v").alias("d")).collect()
    assert [r["p"] for r in got] == [_inner(v) for v in values]
    assert [r["d"] for r in got] == [_decimal(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=6, allow_nan=False)), min_size=1,
                max_size=40))
def test_threshold_classes(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(threshold_class(F.col("v"), (3.2, 4.1))).collect()]
    assert got == [None if v is None else (v > 3.2) + (v > 4.1) for v in values]
