"""Group documents whose sets of word shingles are nearly equal, by a count-vector R-tree.

A document is the set of its distinct shingles (five neighbouring words).  Two
documents link when the Jaccard similarity of their sets reaches the threshold.

The R-tree hashes the shingles of a document into groups and takes the group counts
as a point.  Two sets cannot share more shingles than the summed minima of their
counts, and two boxes of points no more than the summed minima of their upper corners,
so whole boxes are passed over at once.  Every surviving pair is verified on its sets.

Counts of unrelated texts are alike, so one tree over a whole corpus would prune
little.  Documents with too many shingles of their own, which no other document has,
cannot link and leave first.  Trees are then built over clusters that no link can leave:
similar sets must share one of their rarest shingles, and documents are clustered by
these.  Exact counts tell which are rare, so passages found in many texts tie no clusters
together, however large the corpus is.  Equal sets are compared once, however many documents have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import small_side
from quarry.llm.components import connected_components
from quarry.llm.tables import read_corpus, stored
from quarry.llm.text_blocks import WORD_BYTES, find_words, hash_words, mix, slices, spread, text_bytes

U64 = np.uint64
WORDS = 5
HASH_BITS = 48  # the upper 16 bits hold the number of the document within its slice
HASH_MASK = U64((1 << HASH_BITS) - 1)
GROUPS = 128  # coordinates of a count vector
LEAF = 16
BLOCK = 128  # documents of a cluster that are compared at once, at least
SPLIT = 4  # a cluster of many documents n is compared in blocks of about SPLIT * sqrt(n)
GUESTS = 20_000  # sets that visit the blocks of a cluster together
STRIP_SHINGLES = 1_000_000  # shingles that are counted in one task
RANKED_SHINGLES = 1_000_000  # the same where the counts are sent back
PACK_SHINGLES = 1_000_000  # shingles that are dealt together
PACK_DOCS = 15_000  # and documents; with one more slice of texts, their numbers still fit 16 bits
BLOCK_SHINGLES = 2_000_000  # and of no more shingles than this, unless one document has more


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in a row, sorted per text, and where each text begins, with the end added.

    A text with fewer words has its whole sequence as one shingle.
    """
    data, offsets = text_bytes(texts)
    begins, ends, first = find_words(WORD_BYTES[data], offsets)
    hashed = np.concatenate([hash_words(data, begins, ends) | U64(1), np.zeros(words, U64)])
    n = np.diff(first)
    n = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    at, last = spread(first[:-1], n), np.repeat(first[1:], n)
    total = np.zeros(len(at), U64)
    for k in range(words):
        total = total * U64(0x9E3779B97F4A7C15) + np.where(at + k < last, hashed[at + k], U64(0))
    doc = np.repeat(np.arange(len(n), dtype=U64), n)
    keys = np.sort(doc << U64(HASH_BITS) | mix(total) >> U64(64 - HASH_BITS))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & HASH_MASK, np.searchsorted(keys, np.arange(len(n) + 1, dtype=U64) << U64(HASH_BITS))


def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches with the shingles of their texts."""
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, *shingle_sets(part["text"])


def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Documents in packs of about PACK_SHINGLES shingles: their ids, all their shingles, and the number of the document of each."""
    ids, hashes, docs, count, size = [], [], [], 0, 0
    for part, found, first in sets_of(batches):
        ids.append(part["id"])
        hashes.append(found)
        docs.append(np.repeat(np.arange(count, count + len(part)), np.diff(first)))
        count, size = count + len(part), size + len(found)
        if size > PACK_SHINGLES or count > PACK_DOCS:
            if size:
                yield pa.concat_arrays(ids), np.concatenate(hashes), np.concatenate(docs)
            ids, hashes, docs, count, size = [], [], [], 0, 0
    if size:
        yield pa.concat_arrays(ids), np.concatenate(hashes), np.concatenate(docs)


def dealt(pack: int, ids: pa.Array, sizes: np.ndarray, hashes: np.ndarray, docs: np.ndarray, strips: int) -> pa.RecordBatch:
    """The shingles of a pack by strip: 32 bits of each hash and the steps from document to document.

    The first strip also takes the ids and a number per document, ``sizes``, along.
    """
    strip = (hashes % U64(strips)).astype(np.int64)
    order = np.argsort(strip * (len(ids) + 1) + docs, kind="stable")
    cut, docs = (hashes[order] // U64(strips)).astype(np.uint32), docs[order]
    found, begins = np.unique(strip[order], return_index=True)
    rows = [(cut[a:b].tobytes(), np.diff(docs[a:b], prepend=0).astype(np.uint16).tobytes()) for a, b in zip(begins, [*begins[1:], len(cut)])]
    rest = [None] * (len(found) - 1)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(found), pack)), pa.array(found), pa.array([ids, *rest], pa.list_(ids.type)),
        pa.array([sizes.astype(np.int64).tobytes(), *rest], pa.binary()), *(pa.array(c, pa.binary()) for c in zip(*rows)),
    ], ["pack", "strip", "ids", "sizes", "hashes", "steps"])


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all binary values of a column in a row."""
    return np.frombuffer(b"".join(v.as_buffer() for v in column if v.is_valid), kind)


def strip_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all shingles in a strip: hash, number of the document in its pack and how often the hash occurs; and where each row begins, with the end added."""
    hashes, steps = joined(rows["hashes"], np.uint32), joined(rows["steps"], np.uint16)
    begins = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(rows["hashes"]), np.int64) // 4)])
    # Sums wrap around at 16 bits, and so do their differences, so the numbers come out right.
    docs = np.zeros(len(steps) + 1, np.uint16)
    np.cumsum(steps, dtype=np.uint16, out=docs[1:])
    docs = docs[1:] - np.repeat(docs[begins[:-1]], np.diff(begins))
    keys = hashes.astype(U64)  # changed in place: a strip is large
    keys <<= U64(32)
    keys |= np.arange(len(hashes), dtype=np.uint32)
    keys.sort()
    ordered = hashes[keys.astype(np.uint32)]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    lengths = np.diff(new, append=len(keys))
    times = np.empty(len(keys), np.uint16)
    times[keys.astype(np.uint32)] = np.repeat(np.minimum(lengths, 65_535).astype(np.uint16), lengths)
    return hashes, docs, times, begins


def set_digests(docs: DataFrame) -> DataFrame:
    """Per document: id, n (its shingles) and two numbers, ``one`` and ``two``, that only equal sets share."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, first in sets_of(batches):
            sums = [np.concatenate([[U64(0)], np.cumsum(mix(hashes + U64(salt)))]) for salt in (1, 1 << 50)]
            one, two = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(first), pa.int64()), pa.array(one), pa.array(two)],
                                             ["id", "n", "one", "two"])

    return docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, n long, one long, two long")


def shared_shingles(docs: DataFrame, shingles: int) -> DataFrame:
    """``id`` and ``shared``: how many shingles of a document some other document has too; documents without any are left out.

    ``shingles`` is their total, which sets the number of strips that the hashes are dealt
    into.  A shingle that several texts of a pack share is passed on once, without an owner, and
    only shared shingles are sent back, so what is moved stays in proportion to the texts.
    Hashes are cut to 32 bits, so a few lone shingles pass for shared ones, never the reverse.
    """
    kind, strips = docs.schema["id"].dataType.simpleString(), shingles // STRIP_SHINGLES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, (ids, hashes, owner) in enumerate(packs(batches)):
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], owner[order]
            new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            several = ~new
            several[:-1] |= ~new[1:]
            sizes = np.bincount(owner[several], minlength=len(ids))
            yield dealt(task + number, ids, sizes, hashes[new], np.where(several, len(ids), owner)[new], strips)

    def count(strip: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(strip)
        _, owner, times, begins = strip_counts(rows)
        found = [owner[a:b][times[a:b] > 1].tobytes() for a, b in zip(begins[:-1], begins[1:])]
        yield from rows.select(["pack", "ids", "sizes"]).append_column("docs", pa.array(found, pa.binary())).combine_chunks().to_batches()

    def add(rows: pa.Table) -> pa.Table:
        ids = rows["ids"].combine_chunks().flatten()
        shared = joined(rows["sizes"], np.int64) + np.bincount(joined(rows["docs"], np.uint16), minlength=len(ids) + 1)[:-1]
        return pa.table({"id": ids, "shared": pa.array(shared, pa.int64())}).filter(pa.array(shared > 0))

    strip_rows = docs.mapInArrow(deal, f"pack long, strip long, ids array<{kind}>, sizes binary, hashes binary, steps binary")
    counted = strip_rows.groupBy("strip").applyInArrow(count, f"pack long, ids array<{kind}>, sizes binary, docs binary")
    return counted.groupBy("pack").applyInArrow(add, f"id {kind}, shared long").groupBy("id").agg(F.max("shared").alias("shared"))


def rare_shingles(docs: DataFrame, least: Fraction, shingles: int) -> DataFrame:
    """Per document: id, n (its shingles) and the rare shingles of which a similar set must share one.

    All shingles are counted, however many there are (``shingles``, at most).  The rarest of a
    document are those that no other has; they count among its rare ones but are left out, as are
    documents that have no others.
    """
    kind, strips = docs.schema["id"].dataType.simpleString(), shingles // RANKED_SHINGLES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, (ids, hashes, owner) in enumerate(packs(batches)):
            yield dealt(task + number, ids, np.bincount(owner, minlength=len(ids)), hashes, owner, strips)

    def count(strip: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(strip)
        hashes, owner, times, begins = strip_counts(rows)
        columns = {"hashes": hashes, "docs": owner, "times": times}
        kept = [[c[a:b][times[a:b] > 1].tobytes() for a, b in zip(begins[:-1], begins[1:])] for c in columns.values()]
        rows = rows.select(["pack", "strip", "ids", "sizes"])
        for name, values in zip(columns, kept):
            rows = rows.append_column(name, pa.array(values, pa.binary()))
        yield from rows.combine_chunks().to_batches()

    def choose(rows: pa.Table) -> pa.Table:
        ids, n = rows["ids"].combine_chunks().flatten(), joined(rows["sizes"], np.int64)
        doc, times = joined(rows["docs"], np.uint16), joined(rows["times"], np.uint16)
        strip = np.repeat(rows["strip"].to_numpy(), np.asarray(pc.binary_length(rows["docs"]), np.int64) // 2)
        shingle = strip << 32 | joined(rows["hashes"], np.uint32)
        shingle = shingle[np.lexsort((shingle, times, doc))]
        shared = np.bincount(doc, minlength=len(ids))
        wanted = n - -(-n * least.numerator // least.denominator) + 1
        wanted = np.clip(wanted - (n - shared), 0, shared)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(wanted)]), pa.int32()),
                                         pa.array(shingle[spread(np.cumsum(shared) - shared, wanted)]))
        return pa.table({"id": ids, "n": pa.array(n, pa.int64()), "rare": lists}).filter(pa.array(wanted > 0))

    strip_rows = docs.mapInArrow(deal, f"pack long, strip long, ids array<{kind}>, sizes binary, hashes binary, steps binary")
    counted = strip_rows.groupBy("strip").applyInArrow(
        count, f"pack long, strip long, ids array<{kind}>, sizes binary, hashes binary, docs binary, times binary")
    return counted.groupBy("pack").applyInArrow(choose, f"id {kind}, n long, rare array<long>")


def cluster_edges(sets: DataFrame, least: Fraction) -> DataFrame:
    """Edges ``a``, ``b`` that connect all documents with a common rare shingle and sizes that allow a link.

    Sizes fall into levels so wide that linked sets are at most one level apart.  Each task
    first ties its own documents with the same shingle and level together and passes on
    one of them, so a shingle found everywhere is shuffled once per task, not once per document.
    """
    width = -math.log(least) * 1.01
    kind = sets.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch], tied: bool) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["rare"].flatten())
            if size > 1_000_000:
                yield group(pa.Table.from_batches(held), tied)
                held, size = [], 0
        if held:
            yield group(pa.Table.from_batches(held), tied)

    def group(rows: pa.Table, tied: bool) -> pa.RecordBatch:
        rare = rows["rare"].combine_chunks()
        level = (np.log(np.asarray(rows["n"])) / width).astype(np.int64) if len(rows) else np.empty(0, np.int64)
        doc = np.repeat(np.arange(len(rows)), np.asarray(rare.value_lengths()))
        keys = np.asarray(rare.flatten()) << 8 | level[doc]
        order = np.argsort(keys, kind="stable")
        keys, doc = keys[order], doc[order]
        again = np.concatenate([[False], keys[1:] == keys[:-1]]) if len(keys) else np.empty(0, bool)
        ids = rows["id"].combine_chunks()
        if tied:
            at = np.flatnonzero(again)
            pairs = np.unique(doc[at - 1] * len(rows) + doc[at])
            return pa.RecordBatch.from_arrays([ids.take(pa.array(pairs // len(rows))), ids.take(pa.array(pairs % len(rows)))],
                                              ["a", "b"])
        keys, doc = keys[~again], doc[~again]
        return pa.RecordBatch.from_arrays([pa.array(keys >> 8), pa.array((keys & 255).astype(np.int16)), ids.take(pa.array(doc))],
                                          ["shingle", "level", "a"])

    rows = sets.select("id", "n", "rare")
    within = rows.mapInArrow(lambda b: run(b, True), f"a {kind}, b {kind}")
    order = Window.partitionBy("shingle").orderBy("level", "a")
    across = (rows.mapInArrow(lambda b: run(b, False), f"shingle long, level short, a {kind}")
              .select("a", "level", F.lag("a").over(order).alias("b"), F.lag("level").over(order).alias("before"))
              .where("level - before <= 1 and a <> b").select("a", "b"))
    return within.union(across)


def find_clusters(sets: DataFrame, least: Fraction) -> DataFrame:
    """``id`` and ``cluster`` of every set that may link with another."""
    groups = connected_components(cluster_edges(sets, least))
    return stored(groups.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "clusters")


def refined(clusters: DataFrame, docs: DataFrame, least: Fraction, shingles: int) -> DataFrame:
    """``clusters`` with the large ones divided further.

    Shingles that are common only among the sets of large clusters stand out once these
    are counted alone.  This goes on until the large clusters hold more than half of what
    they held before, as groups of true copies do.
    """
    before = None
    while True:
        large = clusters.groupBy("cluster").count().where(F.col("count") > BLOCK)
        held = large.agg(F.sum("count")).first()[0] or 0
        if held == 0 or before is not None and 2 * held > before:
            return clusters
        before = held
        large = small_side(stored(large.select("cluster"), "large-clusters"))
        rows = docs.join(small_side(clusters.join(large, "cluster", "left_semi").select("id")), "id", "left_semi")
        again = find_clusters(stored(rare_shingles(rows.select("id", "text"), least, shingles), "rare-shingles"), least)
        clusters = stored(clusters.join(large, "cluster", "left_anti").select("id", "cluster").union(again), "clusters")


def group_counts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The count vector of every set."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.bincount(doc * GROUPS + hashes.view(np.int64) % GROUPS, minlength=(len(first) - 1) * GROUPS).reshape(-1, GROUPS)


class CountTree:
    """An R-tree over the count vectors of a block of sets."""

    def __init__(self, counts: np.ndarray, least: Fraction):
        self.n, self.counts, self.least = counts.sum(axis=1), counts, least
        self.order = np.lexsort((self.counts.argmax(axis=1), self.n))  # points of a leaf have like sizes
        starts = np.arange(0, len(self.n), LEAF)
        self.upper = np.maximum.reduceat(self.counts[self.order], starts, axis=0)
        self.smallest = self.n[self.order][starts]

    def enough(self, shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets of sizes ``a`` and ``b`` that share so many shingles reach the threshold."""
        top, bottom = self.least.numerator, self.least.denominator
        return (top + bottom) * shared >= top * (a + b)

    def near(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """The sets among ``wanted`` (a flag per set) that may link with set ``i`` by their counts."""
        point, size = self.counts[i], self.n[i]
        leaves = np.flatnonzero(self.enough(np.minimum(self.upper, point).sum(axis=1), self.smallest, size))
        inside = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        inside = self.order[inside[inside < len(self.n)]]
        near = inside[wanted[inside]]
        return near[self.enough(np.minimum(self.counts[near], point).sum(axis=1), self.n[near], size)]


class SetTree(CountTree):
    """A count tree that verifies what it finds on the sets themselves."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, least: Fraction):
        super().__init__(group_counts(hashes, first), least)
        self.first = first
        distinct, self.codes = np.unique(hashes, return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)

    def linked(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """The sets among ``wanted`` that link with set ``i``."""
        near = self.near(i, wanted)
        if not len(near):
            return near
        own = self.codes[self.first[i]:self.first[i + 1]]
        self.marked[own] = True
        sizes = self.n[near]
        shared = np.add.reduceat(self.marked[self.codes[spread(self.first[near], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
        self.marked[own] = False
        return near[self.enough(shared, sizes, self.n[i])]


def possible_partners(rows: pa.Table, least: Fraction) -> pa.Table:
    """The sets of a block that may link, by their counts, with a guest of another name, and these guests."""
    counts = np.frombuffer(b"".join(c.as_py() for c in rows["counts"]), np.uint32).reshape(-1, GROUPS).astype(np.int64)
    tree = CountTree(counts, least)
    _, names = np.unique(rows["done"].to_numpy(zero_copy_only=False), return_inverse=True)
    found, guest = np.zeros(len(names), bool), np.asarray(rows["guest"])
    only_guests = guest.all()
    for i in np.flatnonzero(guest):
        if only_guests and found[i]:
            continue  # its other partners seek for themselves, and find at least this set
        near = tree.near(i, names != names[i])
        found[near] = True
        found[i] |= len(near) > 0
    return rows.select(["cluster", "part", "id"]).filter(pa.array(found))


def link_block(rows: pa.Table, least: Fraction) -> pa.Table:
    """Links ``a``, ``b`` that connect all sets of the block that are connected.

    ``done`` names what a set is known to be connected with.  Sets of the same name are not
    compared again, and a set once reached is not sought any more.
    """
    lists = rows["shingles"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))]).astype(np.int64)
    tree = SetTree(np.asarray(lists.flatten()), first, least)
    _, names = np.unique(rows["done"].to_numpy(zero_copy_only=False), return_inverse=True)
    guest = np.asarray(rows["guest"])
    left, right = [], []
    if guest.any():  # every guest against all others
        for i in np.flatnonzero(guest):
            found = tree.linked(i, names != names[i])
            left.append(np.full(len(found), i))
            right.append(found)
    else:
        open_ = np.ones(len(names), bool)
        for start in range(len(names)):
            queue = [start] if open_[start] else []
            open_[start] = False
            while queue:
                i = queue.pop()
                found = tree.linked(i, open_)
                open_[found] = False
                queue.extend(found.tolist())
                left.append(np.full(len(found), i))
                right.append(found)
    a, b = (np.concatenate(s).astype(np.int64) if s else np.empty(0, np.int64) for s in (left, right))
    ids = rows["id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})


def verified_links(docs: DataFrame, clusters: DataFrame, least: Fraction) -> DataFrame:
    """Links that connect the sets of each cluster.

    Count vectors go first: only sets that may link by their counts are compared in full.
    A large cluster is compared in blocks.  Two different divisions into blocks connect most
    of it; then only the sets outside its largest group still visit all blocks, in blocks
    of their own, so no task holds more than two blocks.  The work stays in proportion to the cluster unless a large part of it links with little.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, first in sets_of(batches):
            counts = [row.tobytes() for row in group_counts(hashes, first).astype(np.uint32)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(first), pa.int64()), pa.array(counts, pa.binary())],
                                             ["id", "n", "counts"])

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, first in sets_of(batches):
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["id"], lists], ["id", "shingles"])

    texts = lambda ids: docs.join(small_side(ids.select("id").distinct()), "id", "left_semi")
    counted = stored(texts(clusters).mapInArrow(points, f"id {kind}, n long, counts binary"), "count-vectors")
    counted = counted.join(small_side(clusters), "id")
    sizes = counted.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("n").alias("total"))
    parts = F.ceil(F.greatest(F.least(F.sqrt("sets") / SPLIT, F.col("sets") / BLOCK), F.col("total") / BLOCK_SHINGLES)).cast("int")
    large = stored(sizes.select("cluster", parts.alias("parts")).where("parts > 1"), "large-clusters")
    part = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col("parts")).cast("int")
    partners = lambda df: stored(df.groupBy("cluster", "part").applyInArrow(
        lambda t: possible_partners(t, least), f"cluster {kind}, part int, id {kind}"), "possible-partners")
    compare = lambda df: stored(df.select("cluster", "part", "id", "done", "guest", "shingles").groupBy("cluster", "part").applyInArrow(
        lambda t: link_block(t, least), f"a {kind}, b {kind}"), "set-links")

    division = F.when(F.col("parts") > 1, F.array(part(1), -1 - part(2))).otherwise(F.array(F.lit(0)))
    placed = (counted.join(small_side(large), "cluster", "left").withColumn("part", F.explode(division))
              .select("cluster", "part", "id", "counts", F.col("id").alias("done"), F.lit(True).alias("guest")))
    first = partners(placed)
    sets = stored(texts(first).mapInArrow(shingles, f"id {kind}, shingles array<long>"), "compared-sets")
    links = compare(first.join(sets, "id").withColumns({"done": F.col("id"), "guest": F.lit(False)}))
    if large.isEmpty():
        return links

    members = connected_components(links).withColumnRenamed("node", "id")
    named = stored(counted.join(small_side(large), "cluster").join(members, "id", "left")
                   .withColumn("done", F.coalesce("component", "id")).drop("component"), "split-clusters")
    main = (named.groupBy("cluster", "done").count().groupBy("cluster")
            .agg(F.max_by("done", F.struct("count", "done")).alias("main")))
    named = stored(named.join(small_side(main), "cluster").withColumn("guest", F.col("done") != F.col("main")), "named-sets")
    guests = named.where("guest").groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / GUESTS)).cast("int").alias("rounds"))
    # A task compares one block of hosts with one block of guests.  Every set is host in its own block.
    own_round = F.pmod(F.xxhash64("id", F.lit(3)), F.col("rounds")).cast("int")
    place = lambda block, round_, guest: F.struct((block * F.col("rounds") + round_).alias("part"), F.lit(guest).alias("guest"))
    hosts = F.transform(F.sequence(F.lit(0), F.col("rounds") - 1), lambda r: place(part(1), r, False))
    visits = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda b: place(b, own_round, True))
    visiting = (named.join(small_side(guests), "cluster")
                .withColumn("at", F.explode(F.when(F.col("guest"), F.concat(hosts, visits)).otherwise(hosts)))
                .select("cluster", "at.part", "id", "counts", "done", "at.guest"))
    last = partners(visiting).distinct().join(visiting.drop("counts"), ["cluster", "part", "id"])
    more = texts(last).mapInArrow(shingles, f"id {kind}, shingles array<long>")
    return links.union(compare(last.join(more, "id")))


def group_near_copies(docs: DataFrame, least: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id (the smallest id reachable by links, itself included).

    NULL and empty texts, and texts of white space, have no shingles and link with nothing.
    Equal sets always link.  Ids must tell documents apart; a repeated row is listed as often
    as it occurs.  A row without id takes no part and has its own (NULL) component.
    Other columns of ``docs`` are not read.
    """
    share = Fraction(least).limit_denominator(1000)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(set_digests(rows), "shingle-digests")
    digest = ["n", "one", "two"]
    repeated = stored(described.where("n > 0 and id is not null").groupBy(digest).agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
                      .where("copies > 1").drop("copies"), "equal-sets")
    named = described.join(small_side(repeated), digest, "left").withColumn("set_id", F.coalesce("least_id", "id"))
    shared = shared_shingles(rows.where("id is not null"), described.agg(F.sum("n")).first()[0] or 0)
    enough = F.col("shared") * share.denominator >= F.col("n") * share.numerator
    able = stored(named.where("n > 0 and id = set_id").join(shared, "id").where(enough).select("id", "n"), "sets-with-company")
    shingles = able.agg(F.sum("n")).first()[0] or 0
    able = stored(rows.join(small_side(able.select("id").distinct()), "id", "left_semi"), "texts-with-company")
    clusters = find_clusters(stored(rare_shingles(able, share, shingles), "rare-shingles"), share)
    links = verified_links(able, refined(clusters, able, share, shingles), share)
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    return named.select("id", "n", "set_id").join(small_side(stored(groups, "set-groups")), "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "set_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, least: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that have a near copy of smaller id in their group; rows without id or shingles stay.

    Of rows with shingles that repeat an id, one stays.
    """
    groups = group_near_copies(docs, least, id_col, text_col)
    surplus = stored(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), "near-copies")
    kept = docs.join(small_side(surplus), id_col, "left_anti").select(docs.columns)
    repeated = stored(groups.where(F.col(id_col).isNotNull() & (F.col("n_shingles") > 0)).groupBy(id_col).count().where("count > 1").select(id_col),
                      "repeated-ids")
    once = kept.join(small_side(repeated), id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns)
    return kept.join(small_side(repeated), id_col, "left_anti").select(docs.columns).union(once)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 75% or more of their five-word shingles in common."""
    return group_near_copies(read_corpus(spark, data_dir, "documents"))
