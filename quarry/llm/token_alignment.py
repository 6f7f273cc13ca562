"""Align the tokens of two vocabularies, and tell how usual each aligned pair is in the corpus.

Both vocabularies encode the same bytes.  Where a token of each ends at the same byte,
a group of aligned tokens ends, and every token of the first is linked with every token
of the second within the group.  How many documents hold a pair tells usual pairs from
chance.

The first pass over the texts notes in how many of its documents each task saw each
pair.  The distinct pairs get numbers from a minimal perfect hash function
(``pair_index``), and the tasks' counts are added up as dense vectors under these
numbers, first within groups of tasks, then over all.  The second pass aligns the texts
again and looks the counts up.  It takes at most ``PAIRS`` pairs at a time, so what the
executors hold does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_pair_codec import ByteVocabulary, read_vocabulary
from quarry.llm.fragments import Encoder, cut_texts, pairs_within
from quarry.llm.pair_index import FIELDS, SLICE, PairIndex, add_up, build_slice, deal, sum_vectors
from quarry.llm.sentencepiece_codec import MARK, read_model
from quarry.llm.tables import read_corpus, stored
from quarry.llm.text_blocks import slices, spread

PAIRS = 1 << 23  # pairs that a pass looks up, about
LOW = (1 << 32) - 1  # a pair's key holds the token of the first vocabulary above these bits, that of the second in them
ROW = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


@dataclass
class Batch:
    """The aligned fragments of a batch.  Groups and pairs follow the order of the distinct fragments."""

    codes: np.ndarray  # fragments in text order
    first: np.ndarray  # the first fragment of each text
    sound: np.ndarray  # whether a text has tokens: it is not empty, and both vocabularies spell it
    numbers: np.ndarray  # for each distinct fragment: tokens of both vocabularies, groups, links
    sizes: np.ndarray  # pairs of each distinct fragment
    keys: np.ndarray  # the pairs
    links: np.ndarray  # links of each pair within its group
    sides: list[tuple[np.ndarray, np.ndarray]]  # for both vocabularies: the tokens, and how many each group has

    def groups(self) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        def joined(parts: pa.Array, sizes: np.ndarray, between: str) -> pa.Array:
            ends = np.concatenate([[0], np.cumsum(sizes)])
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), between)

        a, b = (joined(pa.array(ids).cast(pa.string()), sizes, ",") for ids, sizes in self.sides)
        fragments = joined(pc.binary_join_element_wise(a, b, "|"), self.numbers[:, 2], ";")
        texts = joined(fragments.take(pa.array(self.codes)), np.diff(self.first), ";")
        return pc.if_else(pa.array(self.sound), texts, "")


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.diff(first, append=len(keys))


class Aligner:
    """Two vocabularies: byte-level pairs (a) and SentencePiece (b)."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.a = ByteVocabulary(vocabulary, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        spelled = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(MARK, " ").encode() for i, name in enumerate(names)]
        self.within = self.a.within | pairs_within(spelled)
        self.sizes = np.array([len(t) for t in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.pieces = Encoder(self.new_pieces)

    def new_pieces(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """SentencePiece ids.  No piece reaches over a line end, so one in front takes the space that the library adds."""
        ids = [own[2:] for own in self.b.encode(["\n" + f.decode() for f in fragments], num_threads=1)]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    def spells(self, fragments: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the pieces of each fragment join to its bytes."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.cumsum(sizes)]
        lengths = np.diff(ends, prepend=0)
        right = lengths == np.asarray(pc.binary_length(fragments))
        own = ids[np.repeat(right, sizes)]
        own = self.bytes[spread(self.starts[own], self.sizes[own])]
        given = np.frombuffer(b"".join(fragments.filter(pa.array(right)).to_pylist()), np.uint8)
        at = np.searchsorted(np.cumsum(lengths[right]), np.flatnonzero(own != given), "right")
        right[np.flatnonzero(right)[at]] = False
        return right

    def align(self, texts: pa.Array) -> Batch:
        """Align all texts of a column, each with a space in front; every distinct fragment once."""
        filled = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0)
        spaced = pc.if_else(filled, pc.binary_join_element_wise(" ", texts, "", null_handling="replace"), "")
        codes, fragments, first = cut_texts(spaced, self.within)
        a, sizes_a = self.a.fragments.encode(fragments)
        b, sizes_b = self.pieces.encode(fragments)
        right = self.spells(fragments, b, sizes_b)
        a, b = a[np.repeat(right, sizes_a)], b[np.repeat(right, sizes_b)]
        sizes_a, sizes_b = sizes_a * right, sizes_b * right

        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.sizes[b])
        is_end = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        is_end[0, ends_a], is_end[1, ends_b] = True, True
        last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        owner = np.repeat(np.arange(len(right)), sizes_a)[last_a]  # the fragment of each group
        in_a, in_b = np.bincount(group_a, minlength=len(owner)), np.bincount(group_b, minlength=len(owner))
        n_groups = np.bincount(owner, minlength=len(right))
        n_links = np.diff(np.concatenate([[0], np.cumsum(in_a * in_b)])[np.cumsum(n_groups)], prepend=0)

        # Tokens that come several times in a group make one pair with several links.
        held_a, times_a = distinct(group_a << 32 | a)
        held_b, times_b = distinct(group_b << 32 | b)
        own_b = np.bincount(held_b >> 32, minlength=len(owner))
        n_pairs = own_b[held_a >> 32]
        partner = spread((np.cumsum(own_b) - own_b)[held_a >> 32], n_pairs)
        keys = np.repeat(held_a & LOW, n_pairs) << 32 | held_b[partner] & LOW
        odd = np.concatenate([[0], np.cumsum(~right[codes])])
        return Batch(codes, first, np.asarray(filled) & (np.diff(odd[first]) == 0), np.stack([sizes_a, sizes_b, n_groups, n_links], 1),
                     np.bincount(np.repeat(owner[held_a >> 32], n_pairs), minlength=len(right)), keys,
                     np.repeat(times_a, n_pairs) * times_b[partner], [(a, in_a), (b, in_b)])


def text_pairs(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a batch, and how many of its texts hold each."""
    text = np.repeat(np.arange(len(batch.sound)), np.diff(batch.first))
    kept = batch.sound[text]
    held, _ = distinct(text[kept] * len(batch.sizes) + batch.codes[kept])  # each fragment once a text
    text, code = held // max(len(batch.sizes), 1), held % max(len(batch.sizes), 1)
    keys, local = np.unique(batch.keys, return_inverse=True)
    starts = np.cumsum(batch.sizes) - batch.sizes
    pairs, _ = distinct(np.repeat(text, batch.sizes[code]) * len(keys) + local[spread(starts[code], batch.sizes[code])])
    counts = np.bincount(pairs % max(len(keys), 1), minlength=len(keys))
    return keys[counts > 0], counts[counts > 0]


def count_pairs(docs: DataFrame, vocabulary: bytes, model: bytes, text_col: str = "text") -> DataFrame:
    """Rows (key, deal, n): in n of a task's texts the pair occurs.  A pair may come in several rows."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, waiting, rows = Aligner(*shared.value), [], 0

        def summed() -> pa.RecordBatch:
            keys, n = (np.concatenate([w[k] for w in waiting]) for k in (0, 1))
            distinct, at = np.unique(keys, return_inverse=True)
            return pa.RecordBatch.from_pydict({"key": distinct, "deal": deal(distinct), "n": np.bincount(at, n, len(distinct)).astype(np.int64)})

        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                waiting.append(text_pairs(aligner.align(part["text"])))
                rows += len(waiting[-1][0])
                if rows > 4_000_000:
                    yield summed()
                    waiting, rows = [], 0
        if rows:
            yield summed()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "key long, deal long, n long")


def look_up(docs: DataFrame, vocabulary: bytes, model: bytes, index: PairIndex, counts: np.ndarray, best: np.ndarray,
            id_col: str, text_col: str) -> DataFrame:
    """Align each text again; add up the counts of its links, as far as ``index`` has their pairs.

    ``best`` is for each pair of ``index`` the highest count among the pairs with the same first token.
    """
    counts, top = np.append(counts, 0), np.append(counts == best, False)  # the last entry is for pairs of other passes
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model, index, counts, top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model, index, counts, top = shared.value
        aligner = Aligner(vocabulary, model)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found = aligner.align(part["text"])
                at = index.find(found.keys)
                weights = np.stack([top[at], counts[at]], 1) * found.links[:, None]
                ends = np.cumsum(found.sizes)
                scores = np.diff(np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(weights, axis=0)])[ends], axis=0, prepend=[[0, 0]])
                values = np.concatenate([found.numbers, scores], axis=1)
                sums = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(values[found.codes], axis=0)])[found.first]
                sums = (np.diff(sums, axis=0) * found.sound[:, None]).T
                yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, sums), found.groups()],
                                                 ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, {ROW}")


def align_texts(docs: DataFrame, vocabulary: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                pairs: int = PAIRS) -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A link's count is the number of documents that hold its pair.  ``count_sum`` adds the counts of
    all links; ``n_best`` counts the links whose pair is the most frequent of its first token, ties
    included.  ``groups_sha256`` is the digest of ``a1,a2|b1;a3|b2,b3``, the ids group by group.  NULL and
    empty texts, and texts that one of the vocabularies cannot spell, have no tokens: zeros
    and an empty digest.  Repeated rows count again.  ``docs`` is read more than once and must not change.
    """
    spark = docs.sparkSession
    seen = stored(count_pairs(docs, vocabulary, model, text_col), "pair-counts")
    keys = stored(seen.select("key", "deal").distinct(), "pairs")
    n_slices = keys.count() // SLICE + 1
    in_slice = (F.col("deal") % n_slices).cast("int").alias("slice")
    functions = stored(keys.select("key", in_slice).groupBy("slice").applyInArrow(build_slice, FIELDS), "pair-index")
    step = max(1, pairs // SLICE)
    passes = [F.col("slice").between(begin, begin + step - 1) for begin in range(0, n_slices, step)]
    best, totals = np.zeros(1 << 20, np.int64), []  # by the id of the first token
    for chosen in passes:
        index = PairIndex(functions.where(chosen).collect(), n_slices)
        totals.append(stored(sum_counts(seen.select("key", "n", in_slice).where(chosen), index), "pair-totals"))
        np.maximum.at(best, index.keys >> 32, counts_of(totals[-1]))
    found = []
    for chosen, total in zip(passes, totals):
        index = PairIndex(functions.where(chosen).collect(), n_slices)
        found.append(look_up(docs, vocabulary, model, index, counts_of(total), best[index.keys >> 32], id_col, text_col)
                     .withColumn("groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")))
    return add_passes(found).withColumnRenamed("id", id_col)


def sum_counts(seen: DataFrame, index: PairIndex) -> DataFrame:
    """The counts of all pairs of ``index``: one dense vector a task, summed within groups of tasks, then over all."""
    shared = seen.sparkSession.sparkContext.broadcast(index)
    vectors = "slice int, counts binary"
    by_task = seen.select("key", "n").mapInArrow(lambda batches: add_up(batches, shared.value), vectors)
    grouped = by_task.groupBy("slice", (F.spark_partition_id() % 64).alias("part"))
    return grouped.applyInArrow(sum_vectors, vectors).groupBy("slice").applyInArrow(sum_vectors, vectors)


def counts_of(total: DataFrame) -> np.ndarray:
    """The counts in the order of the index, for the slices of one pass."""
    rows = sorted(total.collect(), key=lambda r: r["slice"])
    return np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)


def add_passes(found: list[DataFrame]) -> DataFrame:
    """Sum what the passes found for each text.  Rows that are equal in everything are copies: each gets its own share."""
    rows = reduce(DataFrame.unionAll, found)
    same = ["id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    summed = rows.groupBy(*same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"),
                                     (F.count("*") / len(found)).cast("int").alias("copies"))
    share = [(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return (summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("id", "n_a", "n_b", "n_groups", "n_links", *share, F.col("groups").alias("groups_sha256")))


def aligned_groups(docs: DataFrame, vocabulary: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``groups`` as pairs of lists of token ids; empty where ``align_texts`` has zeros."""
    none = PairIndex([], 1), np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = look_up(docs, vocabulary, model, *none, id_col, text_col)

    def ids(group: Column, side: int) -> Column:
        return F.split(F.split(group, r"\|")[side], ",").cast("array<int>")

    groups = F.transform(F.split("groups", ";"), lambda g: F.struct(ids(g, 0).alias("a"), ids(g, 1).alias("b")))
    return found.select(F.col("id").alias(id_col), F.when(F.col("n_a") > 0, groups).otherwise(F.array()).alias("groups"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document."""
    return align_texts(read_corpus(spark, data_dir, "documents"), read_vocabulary(), read_model())
