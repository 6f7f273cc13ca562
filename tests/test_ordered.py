"""Distributed ordering helpers against plain Python sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators import ordered
from quarry.operators.profiling import ordered_positions


def test_positions_follow_a_total_order_across_partitions(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice([1.0, 2.0, 2.0, 3.0]), rng.choice(["a", "b"])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, price double, key string").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        out = ordered_positions(df, [F.col("key").asc(), F.col("price").asc(), F.col("id").desc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = sorted((r["__pos"], r["id"]) for r in out)
    want = sorted(rows, key=lambda r: (r[2], r[1], -r[0]))
    assert [p for p, _ in got] == list(range(300))
    assert [i for _, i in got] == [r[0] for r in want]


def test_before_totals_over_many_ranges(spark, monkeypatch):
    rng = random.Random(2)
    values = sorted(rng.sample(range(10_000), 500))
    rows = [(float(v), rng.randint(0, 3)) for v in values]
    df = spark.createDataFrame(rows, "s double, w long").repartition(4)
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 37)
    out = {r["s"]: r["w_before"] for r in ordered.before_totals(df, "s", ["w"], rows_per_range=37).collect()}
    running = 0
    for s, w in rows:
        assert out[s] == running
        running += w
