"""Find groups of nearly equal embeddings through a pivot-permutation index.

A sample of the vectors serves as pivots.  Every vector is described by its nearest
pivots in order, and stands in the inverted lists of those pivots.  Near vectors see
the same pivots first, so two vectors are compared only when they share enough of
them, and every comparison is verified by the exact cosine.  Equal vectors are
indexed once, whatever their number, and long lists are split into blocks that are
compared pair by pair, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import read_corpus, stored
from quarry.llm.vectors import matrix, usable_vectors

NEAREST = 8  # pivots that describe a vector
SHARED = 2  # pivots that two vectors must have in common to be compared
BLOCK = 2000  # vectors of a list compared at once


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # against overflow of the squares
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def describe(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``classes`` with ``near``: the numbers of the nearest pivots, nearest first."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                order = np.argsort(-(unit_rows(matrix(part["vector"])) @ shared.value.T), axis=1, kind="stable")[:, :NEAREST]
                near = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * order.shape[1],
                                                pa.array(order.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, near], [*part.schema.names, "near"])

    kind = classes.schema["vector"].dataType.simpleString()
    id_type = classes.schema["id"].dataType.simpleString()
    return classes.select("id", "vector", "copies").mapInArrow(run, f"id {id_type}, vector {kind}, copies long, near array<int>")


def compare_block(rows: pa.Table, least: float) -> pa.Table:
    """Links inside one block pair: per vector the copies it links to, and the smallest id it reaches here.

    A pair that shares several pivots meets in several lists; it counts only in the
    list of its lowest shared pivot.
    """
    ids, copies = np.asarray(rows["id"]), np.asarray(rows["copies"])
    near, side = matrix(rows["near"]).astype(np.int32), np.asarray(rows["block"])
    x, pivot = unit_rows(matrix(rows["vector"])), rows["pivot"][0].as_py()
    across = rows["lo"][0].as_py() != rows["hi"][0].as_py()
    links, left, right = np.zeros(len(ids), np.int64), [], []
    for begin in range(0, len(ids), 200):
        i, j = np.nonzero(x[begin:begin + 200] @ x.T >= least)
        i = i + begin
        keep = (i < j) & ((side[i] != side[j]) | (not across))
        i, j = i[keep], j[keep]
        for at in range(0, len(i), 50_000):
            a, b = i[at:at + 50_000], j[at:at + 50_000]
            common = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
            lowest = np.where(common, near[a], np.iinfo(np.int32).max).min(axis=1)
            found = (common.sum(axis=1) >= min(SHARED, near.shape[1])) & (lowest == pivot)
            a, b = a[found], b[found]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            left.append(a)
            right.append(b)
    a, b = (np.concatenate(s) if s else np.empty(0, np.int64) for s in (left, right))
    root = ids.copy()
    while len(a):  # spread the smallest id along the links
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if (before == root).all():
            break
    linked = links > 0
    return pa.table({"id": pa.array(ids[linked]), "n": pa.array(links[linked]), "root": pa.array(root[linked])})


def link_vectors(rows: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: id, n_links, component_id, kept.

    ``n_links`` counts the other vectors found with a cosine of ``least`` or more,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks it.
    Vectors that are NULL, zero or hold NULL or non-finite components link with
    nothing and are kept.  Ids must be unique.
    """
    vectors = stored(usable_vectors(rows, id_col, vector_col), "vectors")
    classes = stored(vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    n = classes.count()
    lists = max(NEAREST, math.ceil(4 * math.sqrt(n)))
    drawn = classes.orderBy(F.xxhash64("id"), "id").limit(lists).select("vector").toArrow()
    empty = rows.select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("n"), F.col(id_col).alias("root")).limit(0)
    found = empty
    if n > 1:
        described = stored(describe(classes, unit_rows(matrix(drawn["vector"]))), "pivot-lists")
        listed = described.select("id", "vector", "copies", "near", F.explode("near").alias("pivot"))
        blocks = described.select(F.explode("near").alias("pivot")).groupBy("pivot").agg(
            F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))  # one row per pivot
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        placed = (listed.join(F.broadcast(blocks), "pivot").withColumn("block", block)
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .select("id", "vector", "copies", "near", "pivot", "block", F.least("block", "other").alias("lo"),
                          F.greatest("block", "other").alias("hi")))
        id_type = classes.schema["id"].dataType.simpleString()
        found = stored(placed.groupBy("pivot", "lo", "hi").applyInArrow(
            lambda table: compare_block(table, least), f"id {id_type}, n long, root {id_type}"), "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_class = (classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
                .select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    of_vector = vectors.join(of_class, "vector").select("id", "n_links", "component_id")
    every = rows.select(F.col(id_col).alias("id")).join(of_vector, "id", "left")
    component = F.coalesce("component_id", "id")
    return every.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_corpus(spark, data_dir, "embeddings"))
