"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives a vector a long string of bits, one per random hyperplane, and keeps
the strings sorted.  Vectors that share a prefix with a query stand next to each other.
A query first descends to the longest prefixes it shares in each tree, then all trees
ascend together, one bit at a time, until the prefixes cover enough candidates; their
exact distances decide.

The vectors are dealt evenly to shards, each with a forest of its own, and queries visit
every shard in blocks.  Dense regions and popular vectors therefore spread over all tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus, stored
from quarry.llm.vectors import matrix, usable_vectors

TREES, BITS = 12, 48
SHARD, QUERIES = 20_000, 5_000
#: Trees ascend until their prefixes hold this share of the shard's size together.  Embeddings without clear
#: clusters need it this high for nine true neighbours in ten; clustered ones do with a hundredth.
COVER = 0.8


def hash_strings(x: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The bits of every vector in each tree, as one number per tree (the first bit is the highest)."""
    bits = (x @ planes > 0).reshape(len(x), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def search_shard(points: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest found among the shard's points, for each query of the block."""
    ids, x = np.asarray(points["id"]), matrix(points["vector"])
    query_ids, q = np.asarray(queries["id"]), matrix(queries["vector"])
    out: tuple[list, list, list] = ([], [], [])
    if len(ids) and len(query_ids):
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], x[order]
        # Of equal vectors only the k + 1 with the smallest ids can be an answer.
        _, same = np.unique(x, axis=0, return_inverse=True)
        by_value = np.argsort(same, kind="stable")
        starts = np.searchsorted(same[by_value], same[by_value])
        keep = np.sort(by_value[np.arange(len(ids)) - starts <= k])
        ids, x = ids[keep], x[keep]
        center = x.mean(axis=0)
        planes = np.random.default_rng(1).standard_normal((x.shape[1], TREES * BITS))
        strings, wanted = hash_strings(x - center, planes), hash_strings(q - center, planes)
        trees = [np.argsort(s, kind="stable") for s in strings]
        lo, hi = np.zeros((2, TREES, len(q)), np.int64)
        open_ = np.ones(len(q), bool)
        for free in range(BITS + 1):  # bits below the shared prefix
            for t, tree in enumerate(trees):
                first = wanted[t][open_] >> free << free
                ordered = strings[t][tree]
                lo[t, open_] = np.searchsorted(ordered, first)
                hi[t, open_] = np.searchsorted(ordered, first + (1 << free))
            held = hi - lo  # one tree alone must hold k others, where there are as many
            open_ &= (held.sum(axis=0) < COVER * len(x)) | (held.max(axis=0) < min(k + 1, len(x)))
            if not open_.any():
                break
        norms = (x**2).sum(axis=1)
        for i in range(len(q)):
            held = np.zeros(len(x), bool)
            for t, tree in enumerate(trees):
                held[tree[lo[t, i]:hi[t, i]]] = True
            near = np.flatnonzero(held & (ids != query_ids[i]))
            rough = norms[near] - 2 * (x[near] @ q[i])
            if len(near) > k:  # all that can be among the k nearest, with room for rounding and ties
                near = near[rough <= np.partition(rough, k - 1)[k - 1] + 1e-6 * (norms.max() + q[i] @ q[i])]
            distance = np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distance))[:k]
            out[0].append(np.full(len(best), query_ids[i]))
            out[1].append(ids[near][best])
            out[2].append(distance[best])
    columns = [np.concatenate(c) if c else np.empty(0, t) for c, t in zip(out, (np.int64, np.int64, np.float64))]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query row: query_id, rank, vec_id, score (Euclidean distance).

    ``is_query`` is a condition over ``id``.  A query is never its own neighbour; ties go
    to the smaller id; with fewer than ``k`` other vectors all are returned.  Vectors that
    are NULL, zero or hold NULL or non-finite components take no part.  Ids are long.
    """
    vectors = stored(usable_vectors(rows, id_col, vector_col).withColumn("id", F.col("id").cast("long")), "vectors")
    queries = vectors.where(is_query)
    shards = max(1, math.ceil(vectors.count() / SHARD))
    blocks = max(1, math.ceil(queries.count() / QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    points = vectors.select("id", "vector", dealt(shards).alias("shard"), every(blocks).alias("part"))
    asked = queries.select("id", "vector", dealt(blocks).alias("part"), every(shards).alias("shard"))
    found = points.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(
        lambda a, b: search_shard(a, b, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_corpus(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)
