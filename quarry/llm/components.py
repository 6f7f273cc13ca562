"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored

HELD_EDGES = 1_000_000  # edges that a task ties together at once


def smallest_members(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to ``n - 1`` the smallest node that the edges ``a``, ``b`` connect it with."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def tied_locally(edges: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` that connect the same nodes, with the edges that meet in a task replaced by stars."""
    def tie(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        u, v = (rows[c].to_numpy() for c in ("u", "v"))
        nodes, codes = np.unique(np.concatenate([u, v]), return_inverse=True)
        root = smallest_members(codes[:len(u)], codes[len(u):], len(nodes))
        leaf = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[leaf], rows.schema.field("u").type), pa.array(nodes[root[leaf]], rows.schema.field("v").type)], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size > HELD_EDGES:
                yield tie(held)
                held, size = [], 0
        if held:
            yield tie(held)

    return edges.mapInArrow(run, edges.schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the edges ``a``, ``b``.

    Alternating star contractions: all larger neighbours of a node, then all smaller
    ones, are tied to the smallest neighbour, until every component is one star.  The
    number of edges never grows, and rounds grow with the logarithm of the nodes.  Each
    round first packs the edges into as few tasks as can hold them, which tie theirs
    together, so the fewer edges are left, the more of them a round settles.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    # The first distinct() also ends the stage that finds the edges, so its Python workers are gone before these start.
    pairs = stored(tied_locally(pairs.distinct()).distinct(), "edges")
    while True:
        pairs = stored(tied_locally(pairs.coalesce(pairs.count() // HELD_EDGES + 1)).distinct(), "edges")
        ends = pairs.select("u", F.lit(1).alias("ups")).union(pairs.select("v", F.lit(0)))
        # In a star forest no node has two smaller neighbours, or a smaller and a larger one.
        if ends.groupBy("u").agg(F.sum("ups").alias("ups"), F.min("ups").alias("least")).where("ups > 1 or ups = 1 and least = 0").isEmpty():
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "edges")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
