"""Bagged nearest neighbours against a brute-force computation on made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.features import hash_bucket
from quarry.operators.neighbors import PRICE, bag_plan, bagged_knn_accuracy, bagged_knn_predictions


def _vote(labels):
    counts = Counter(labels)
    best = max(counts.values())
    return min(lab for lab, c in counts.items() if c == best)


def test_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    cats = ["a", "b", "c", "d", "e"]
    rows = []
    for i in range(150):
        # Coarse prices make distance ties common; the id must break them.
        rows.append((i + 1, "train" if i < 110 else "test", int(rng.integers(0, 3)),
                     float(np.round(rng.uniform(0, 2), 1)), cats[int(rng.integers(0, 5))]))
    df = spark.createDataFrame(rows, "listing_id bigint, split string, label int, price double, category string")
    fractions, bags, k, seed = [0.3, 0.6], 4, 5, 13
    preds, cached = bagged_knn_predictions(df, fractions, k, bags, seed)
    got = {(r["fraction"], r["listing_id"]): r["prediction"] for r in preds.collect()}
    for c in cached:
        c.unpersist()

    plan = bag_plan(df, fractions, bags, seed).collect()
    sel = {(r["fraction"], r["bag"], r["feature"]): r["selected"] for r in plan}
    combos = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.lit(b).alias("b"))
                                 for f in fractions for b in range(bags)]))
    members = df.where(F.col("split") == "train").select("listing_id", combos.alias("fb")).select(
        "listing_id", "fb.f", "fb.b").where(
        hash_bucket([F.col("listing_id"), F.col("f"), F.col("b")], seed) < (F.col("f") * 10000).cast("int"))
    bag_rows = {}
    for r in members.collect():
        bag_rows.setdefault((r["f"], r["b"]), set()).add(r["listing_id"])
    train = [r for r in rows if r[1] == "train"]
    for f in fractions:
        for q in (r for r in rows if r[1] == "test"):
            votes = []
            for b in range(bags):
                sp = sel[(f, b, PRICE)]
                pool = [t for t in train if t[0] in bag_rows.get((f, b), set())]
                if not pool:
                    continue

                def dist(t):
                    cat = 0 if t[4] == q[4] else sel[(f, b, q[4])] + sel[(f, b, t[4])]
                    return sp * (q[3] - t[3]) ** 2 + cat

                nearest = sorted(pool, key=lambda t: (dist(t), t[0]))[:k]
                votes.append(_vote([t[2] for t in nearest]))
            assert got[(f, q[0])] == (_vote(votes) if votes else None)


def test_accuracy_table_has_one_row_per_fraction(spark):
    rows = [(i, "train" if i % 4 else "test", i % 2, float(i % 7), "x" if i % 3 else "y") for i in range(1, 80)]
    df = spark.createDataFrame(rows, "listing_id bigint, split string, label int, price double, category string")
    out = bagged_knn_accuracy(df, [0.3, 0.5], k=3, bags=3, seed=1).collect()
    assert [r["fraction"] for r in out] == [0.3, 0.5]
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in out)


def test_matches_brute_force_over_many_price_ranges(spark, monkeypatch):
    from quarry.operators import neighbors

    monkeypatch.setattr(neighbors, "ROWS_PER_RANGE", 7)
    test_matches_brute_force(spark)


def test_distributed_search_with_one_shared_price(spark, monkeypatch):
    from quarry.operators import neighbors

    monkeypatch.setattr(neighbors, "ROWS_PER_RANGE", 5)
    rows = [(i, "train" if i % 3 else "test", i % 3, 1.0 if i % 2 else 2.0, "a" if i % 5 else "b")
            for i in range(1, 61)]
    df = spark.createDataFrame(rows, "listing_id bigint, split string, label int, price double, category string")
    preds, cached = neighbors.bagged_knn_predictions(df, [0.6], 3, 2, 7)
    got = {r["listing_id"]: r["prediction"] for r in preds.collect()}
    for c in cached:
        c.unpersist()
    monkeypatch.setattr(neighbors, "ROWS_PER_RANGE", 10_000)
    preds, cached = neighbors.bagged_knn_predictions(df, [0.6], 3, 2, 7)
    want = {r["listing_id"]: r["prediction"] for r in preds.collect()}
    for c in cached:
        c.unpersist()
    assert got == want and len(got) == 20


def test_rows_are_kept_once_for_all_bags(spark):
    """The sorted rows are stored once, not once per fraction and bag."""
    rows = [(i, "train" if i % 4 else "test", i % 2, float(i % 7), "x" if i % 3 else "y") for i in range(1, 80)]
    df = spark.createDataFrame(rows, "listing_id bigint, split string, label int, price double, category string")
    _, cached = bagged_knn_predictions(df, [0.3, 0.5], k=3, bags=10, seed=1)
    held = [c.count() for c in cached]
    for c in cached:
        c.unpersist()
    assert sum(held) <= 3 * 2 * 10  # a row per feature, fraction and bag
