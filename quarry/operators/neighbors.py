"""Exact bagged k-nearest-neighbour classification over [price, one-hot category].

With one numeric feature and one-hot categories, the squared distance
between a query x and a training row t over a bag's selected features is

    s_p·(price_x − price_t)² + [cat_x ≠ cat_t]·(sel(cat_x) + sel(cat_t))

so, besides the price gap, only three category terms exist.  The exact k
nearest rows (ties by listing id) therefore lie among the k nearest by price
of three searches: the query's own category, the pool of selected
categories and the pool of unselected categories (a pool may contain the
query's own category; such rows are at distance ≤ the pool's, so they never
hide a closer row).

All rows are sorted by price once and cut into ranges of equal size, which
serve every bag.  To a query, all rows of cheaper ranges lie in the same
order, and so do all rows of dearer ones: the k nearest of them in each bag and
category are found once per range and handed to it.  A range with these
visitors then answers its own queries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.context import local_rows, small_side, stored_copy
from quarry.operators.features import hash_bucket
from quarry.operators.profiling import ordered_positions

# The price feature's name in the bag plan; the NUL prefix keeps it apart from category text.
PRICE = "\u0000price"



def bag_plan(rows: DataFrame, fractions: Sequence[float], bags: int, seed: int) -> DataFrame:
    """(fraction, bag, feature, selected) for the price feature and every category.

    A bag keeps round(f · m) of the m = 1 + #categories features (at least
    one): those with the smallest md5 of (feature, fraction, bag, seed).
    Derived in Spark from the categories present in ``rows``.
    """
    features = rows.select(F.col("category").alias("feature")).where(F.col("feature").isNotNull()).distinct()
    features = features.unionByName(rows.sparkSession.range(1).select(F.lit(PRICE).alias("feature")))
    combos = F.array(*[
        F.struct(F.lit(float(f)).alias("fraction"), F.lit(b).alias("bag")) for f in fractions for b in range(bags)
    ])
    grid = features.select("feature", F.explode(combos).alias("fb")).select("feature", "fb.fraction", "fb.bag")
    order = F.md5(F.concat_ws("|", "feature", F.col("fraction").cast("string"), F.col("bag").cast("string"),
                              F.lit(str(seed))))
    by_bag = Window.partitionBy("fraction", "bag")
    keep = F.greatest(F.lit(1), F.floor(F.col("fraction") * F.count("*").over(by_bag) + 0.5))
    ranked = grid.withColumn("__rank", F.row_number().over(by_bag.orderBy(order, "feature")))
    return ranked.select("fraction", "bag", "feature", (F.col("__rank") <= keep).cast("int").alias("selected"))


ROWS_PER_RANGE = 50_000
VISITORS = "bag int, category string, selected boolean, listing_id long, price double, label int"
VISITOR_COLUMNS = [field.split()[0] for field in VISITORS.split(", ")]


def first_of_runs(keys: np.ndarray, k: int) -> np.ndarray:
    """Flags the first ``k`` of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys))) < k


def flags(column: pa.ChunkedArray, bags: int) -> np.ndarray:
    """A column of equally long boolean arrays as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(bool).reshape(-1, bags)


def outermost(rows: pa.Table, priced: np.ndarray, k: int) -> pa.Table:
    """Of the training rows of a range: the k nearest of each bag and category to all dearer rows, and to all cheaper ones."""
    rows = rows.filter(pc.equal(rows["split"], "train"))
    drawn, selected = flags(rows["drawn"], len(priced)), flags(rows["selected"], len(priced))
    ids, price = rows["listing_id"].to_numpy(), rows["price"].to_numpy()
    _, category = np.unique(rows["category"].to_numpy().astype(str), return_inverse=True)
    found = []
    for cheaper in (True, False):
        by_price, by_id = np.lexsort((ids, -price if cheaper else price, category)), np.lexsort((ids, category))
        for bag, has_price in enumerate(priced):
            order = by_price if has_price else by_id
            order = order[drawn[order, bag]]
            at = order[first_of_runs(category[order], k)]
            found.append(rows.select(["range", "category", "listing_id", "price", "label"]).take(pa.array(at))
                         .append_column("selected", pa.array(selected[at, bag])).append_column("bag", pa.array(np.full(len(at), bag, np.int32)))
                         .append_column("cheaper", pa.array(np.full(len(at), cheaper))))
    return pa.concat_tables(found).select(["range", "cheaper", *VISITOR_COLUMNS])


def visitors(rows: pa.Table, ranges: int, priced: np.ndarray, k: int) -> pa.Table:
    """For each range, the k nearest rows of each bag among all cheaper ranges and among all dearer ones; ``rows`` are of one category."""
    number, cheaper = rows["range"].to_numpy(), rows["cheaper"].to_numpy()
    bag, ids, price = (rows[c].to_numpy() for c in ("bag", "listing_id", "price"))
    at, to = [], []
    for side, order in ((True, range(ranges)), (False, range(ranges - 1, -1, -1))):
        members = np.flatnonzero(cheaper == side)
        members = members[np.argsort(number[members], kind="stable")]
        begins = np.searchsorted(number[members], np.arange(ranges + 1))
        gap = np.where(priced[bag], -price if side else price, 0)
        best = np.empty(0, np.int64)
        for r in order:
            at.append(best)
            to.append(np.full(len(best), r))
            if begins[r] < begins[r + 1]:
                best = np.concatenate([best, members[begins[r]:begins[r + 1]]])
                best = best[np.lexsort((ids[best], gap[best], bag[best]))]
                best = best[first_of_runs(bag[best], k)]
    found = rows.select(VISITOR_COLUMNS).take(pa.array(np.concatenate(at)))
    return found.add_column(0, "range", pa.array(np.concatenate(to), pa.int64()))


def nearest_labels(train: dict[str, np.ndarray], query: dict[str, np.ndarray], has_price: bool, k: int, labels: int) -> np.ndarray:
    """How often each label occurs among the k nearest training rows of every query, in one bag."""
    weight = float(has_price)
    _, level = np.unique(np.concatenate([train["price"], query["price"]]) * weight, return_inverse=True)
    levels, pools = int(level.max(initial=0)) + 1, int(max(train["category"].max(initial=0), query["category"].max(initial=0))) + 1
    n = len(train["price"])
    # Every training row stands under its category and in one of two pools.
    row = np.tile(np.arange(n), 2)
    key = np.concatenate([train["category"], pools + train["selected"]]) * levels + level[row]
    upward, downward = np.lexsort((train["id"][row], key)), np.lexsort((-train["id"][row], key))
    key = key[upward]
    found = []
    for pool in (query["category"], np.full(len(query["price"]), pools), np.full(len(query["price"]), pools + 1)):
        at = np.searchsorted(key, pool * levels + level[n:])
        begin, end = np.searchsorted(key, pool * levels), np.searchsorted(key, (pool + 1) * levels)
        up, down = at[:, None] + np.arange(k), at[:, None] - 1 - np.arange(k)
        found.append(np.where(up < end[:, None], row[upward[np.minimum(up, 2 * n - 1)]], -1))
        found.append(np.where(down >= begin[:, None], row[downward[np.maximum(down, 0)]], -1))
    near = np.concatenate(found, axis=1)
    apart = (query["category"][:, None] != train["category"][near]) * (query["selected"][:, None].astype(np.int64) + train["selected"][near])
    distance = np.where(near >= 0, weight * (query["price"][:, None] - train["price"][near]) ** 2 + apart, np.inf)
    order = np.lexsort((train["id"][near], distance), axis=1)
    near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
    ids = train["id"][near]
    taken = distance < np.inf
    taken[:, 1:] &= (ids[:, 1:] != ids[:, :-1]) | (distance[:, 1:] != distance[:, :-1])  # found in two searches
    taken &= np.cumsum(taken, axis=1) <= k
    return np.stack([(taken & (train["label"][near] == label)).sum(axis=1) for label in range(labels)], axis=1)


def range_votes(rows: pa.Table, guests: pa.Table, fractions: Sequence[float], priced: np.ndarray, k: int) -> pa.Table:
    """(fraction, listing_id, label, prediction) of the test rows of a range."""
    n, bags = len(rows), len(priced)
    column = lambda name: np.concatenate([rows[name].to_numpy(), guests[name].to_numpy()])
    values, labels = np.unique(column("label"), return_inverse=True)
    _, category = np.unique(column("category").astype(str), return_inverse=True)
    everything = {"id": column("listing_id"), "price": column("price"), "category": category, "label": labels}
    drawn, selected, guest_bag = flags(rows["drawn"], bags), flags(rows["selected"], bags), guests["bag"].to_numpy()
    is_test = rows["split"].to_numpy() == "test"
    test = np.flatnonzero(is_test)
    tallies = np.zeros((len(fractions), len(test), len(values)), np.int64)
    for bag, has_price in enumerate(priced):
        chosen = np.concatenate([selected[:, bag], guests["selected"].to_numpy()])
        at = np.flatnonzero(np.concatenate([drawn[:, bag] & ~is_test, guest_bag == bag]))
        if len(at) and len(test):
            train, query = ({name: c[i] for name, c in (everything | {"selected": chosen}).items()} for i in (at, test))
            votes = nearest_labels(train, query, has_price, k, len(values)).argmax(axis=1)  # the lowest of equal ones
            tallies[bag * len(fractions) // bags, np.arange(len(test)), votes] += 1
    ids, own = rows["listing_id"].take(pa.array(test)), rows["label"].take(pa.array(test))
    return pa.concat_tables([pa.table({
        "fraction": pa.array(np.full(len(test), f)), "listing_id": ids, "label": own,
        "prediction": pa.array(values[tally.argmax(axis=1)] if len(test) else [], pa.int32(), mask=tally.sum(axis=1) == 0),
    }) for f, tally in zip(fractions, tallies)])


def bagged_knn_predictions(rows: DataFrame, fractions: Sequence[float], k: int = 5, bags: int = 10,
                           seed: int = 13) -> tuple[DataFrame, list[DataFrame]]:
    """(predictions, cached inputs): (fraction, listing_id, label, prediction) per test row.

    ``rows`` holds listing_id, split ('train'/'test'), label (int), price and
    category; rows without price or category take no part.  Each bag samples a
    fraction f of training rows (hash of row, fraction, bag and seed) and of
    features; a bag predicts the majority label of its k nearest rows (ties to
    the lower label) and the final class is the majority over bags (ties to the
    lower label).
    """
    fractions = sorted({float(f) for f in fractions})
    plan = bag_plan(rows, fractions, bags, seed).persist()
    priced = np.array([r["selected"] for r in plan.where(F.col("feature") == PRICE).orderBy("fraction", "bag").collect()], bool)
    in_order = F.array_sort(F.collect_list(F.struct("fraction", "bag", "selected")))
    selected = plan.where(F.col("feature") != PRICE).groupBy(F.col("feature").alias("category")).agg(
        F.transform(in_order, lambda x: x["selected"] == 1).alias("selected"))

    used = rows.where(F.col("price").isNotNull() & F.col("category").isNotNull()).select(
        F.col("listing_id").cast("long"), "split", F.col("label").cast("int"), F.col("price").cast("double"), "category")
    placed = ordered_positions(used, [F.col("price"), F.col("listing_id")])
    ranges = placed.count() // ROWS_PER_RANGE + 1
    drawn = F.array(*[hash_bucket([F.col("listing_id"), F.lit(f), F.lit(b)], seed) < int(f * 10000)
                      for f in fractions for b in range(bags)])
    placed = stored_copy(placed.join(small_side(selected), "category").select(
        F.floor(F.col("__pos") / ROWS_PER_RANGE).cast("long").alias("range"), "listing_id", "split", "label", "price", "category",
        "selected", drawn.alias("drawn")), "price-ranges").groupBy("range")
    edges = placed.applyInArrow(lambda t: outermost(t, priced, k), f"range long, cheaper boolean, {VISITORS}")
    guests = edges.groupBy("category").applyInArrow(lambda t: visitors(t, ranges, priced, k), f"range long, {VISITORS}")
    return placed.cogroup(guests.groupBy("range")).applyInArrow(
        lambda own, other: range_votes(own, other, fractions, priced, k),
        "fraction double, listing_id long, label int, prediction int"), [plan]


def bagged_knn_accuracy(rows: DataFrame, fractions: Sequence[float], k: int = 5, bags: int = 10,
                        seed: int = 13) -> DataFrame:
    """(fraction, accuracy) of the bagged k-nearest-neighbour classifier on the test rows."""
    preds, cached = bagged_knn_predictions(rows, fractions, k, bags, seed)
    try:
        acc = preds.groupBy("fraction").agg(
            F.avg(F.coalesce((F.col("prediction") == F.col("label")).cast("double"), F.lit(0.0))).alias("accuracy")
        ).collect()
    finally:
        for df in cached:
            df.unpersist()
    return local_rows(rows.sparkSession, 
        sorted((r["fraction"], r["accuracy"]) for r in acc), "fraction double, accuracy double")
