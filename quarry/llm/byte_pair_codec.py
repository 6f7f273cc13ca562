"""Encode texts with a byte-level byte-pair vocabulary, and decode them again.

Texts are cut where two neighbouring bytes stand together in no token
(``fragments``); each distinct fragment of a batch is merged once, and the ids of a
text are those of its fragments in a row.  The ids equal those of the tokenizers
library for the same file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from quarry.llm.fragments import Encoder, cut_texts, pairs_within
from quarry.llm.tables import read_corpus
from quarry.llm.text_blocks import slices, spread

VOCABULARY_FILE = "byte_bpe_50k.json"
PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")  # most fragments need no splitter
NEVER = np.int64(1 << 40)  # the rank of a pair that does not merge


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


SIGNS = {ord(sign): byte for sign, byte in byte_signs().items()}


class ByteVocabulary:
    """Tokens and merges of a vocabulary file.

    ``special`` tells whether the special tokens' strings inside texts mean these tokens.
    """

    def __init__(self, file: bytes, special: bool = True):
        content = json.loads(file)
        model, splitter = content["model"], content["pre_tokenizer"]
        if (model["type"], splitter["type"], splitter["add_prefix_space"], content["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("not a byte-level byte-pair vocabulary without text changes")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)  # words, numbers, other signs, white space
        ids = model["vocab"]
        self.tokens = {i: token.translate(SIGNS).encode("latin-1") for token, i in ids.items()}
        by_byte = {token[0]: i for i, token in self.tokens.items() if len(token) == 1}
        self.byte_ids = np.array([by_byte[b] for b in range(256)])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        first, second, self.merged = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges]).T
        learned = np.full(len(ids), -1)
        learned[self.merged] = np.arange(len(merges))
        if (np.maximum(learned[first], learned[second]) >= np.arange(len(merges))).any():
            raise ValueError("a merge comes before the merges of its parts")
        self.count = len(ids)
        pairs = first * self.count + second
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.within = pairs_within(self.tokens.values())
        added = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
        self.special = added if special else {}
        self.whole = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if self.special else None
        self.tokens |= {i: token for token, i in added.items()}
        self.sizes = np.zeros(max(self.tokens) + 2, np.int64)  # the last entry, without bytes, is for unknown ids
        for i, token in self.tokens.items():
            self.sizes[i] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.tokens[i] for i in sorted(self.tokens)), np.uint8)
        self.fragments = Encoder(self.encode_new)

    def ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, ``NEVER`` if there is none."""
        pairs = first * self.count + second
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row, and how many each word has: the merge learned first goes first, in all words at once.

        No merge makes a pair that was learned before it, so all places of a word that have
        its lowest rank can merge together; of places that overlap, every second one does.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        rank = np.full(len(ids), NEVER)
        rank[:-1] = np.where(word[:-1] == word[1:], self.ranks(ids[:-1], ids[1:]), NEVER)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(ids)))
            open_ = lowest < NEVER
            done.append((word[~open_], ids[~open_]))
            word, ids, rank, lowest = word[open_], ids[open_], rank[open_], lowest[open_]
            at = np.flatnonzero(rank == lowest)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            word, ids, rank = word[keep], ids[keep], rank[keep]
            at -= np.arange(len(at))
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                same = (right > left) & (word[left] == word[right])
                rank[left] = np.where(same, self.ranks(ids[left], ids[right]), NEVER)
        word, ids = (np.concatenate([part[k] for part in done] or [np.empty(0, np.int64)]) for k in (0, 1))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def split(self, fragment: bytes) -> list[bytes]:
        """Words, numbers, other signs and white space, which merge on their own."""
        if PLAIN_WORD.fullmatch(fragment):
            return [fragment]
        return [word.translate(SIGNS).encode("latin-1") for word, _ in self.splitter.pre_tokenize_str(fragment.decode())]

    def encode_new(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all fragments in a row, and how many each has."""
        words = [[] if f in self.special else self.split(f) for f in fragments]
        ids, sizes = self.merge([w for own in words for w in own])
        last = np.cumsum([len(own) for own in words], dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])[last]
        special = [i for i, own in enumerate(words) if not own]
        ids = np.insert(ids, ends[special], [self.special[fragments[i]] for i in special])
        counts = np.diff(ends, prepend=0)
        counts[special] = 1
        return ids, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text begins, with the end added."""
        codes, fragments, first = cut_texts(texts, self.within, self.whole)
        ids, sizes = self.fragments.encode(fragments)
        starts = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        return ids[spread(starts[codes], sizes[codes])], ends[first]

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that the ids spell; ids outside the vocabulary spell nothing, broken characters U+FFFD."""
        tokens = np.where((tokens < 0) | (tokens >= len(self.sizes)), len(self.sizes) - 1, tokens)
        data = self.bytes[spread(self.starts[tokens], self.sizes[tokens])]
        ends = np.concatenate([[0], np.cumsum(self.sizes[tokens])])[offsets]
        texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def encode_texts(docs: DataFrame, file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``tokens`` (their ids).  NULL and empty texts have no tokens; repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteVocabulary(shared.value)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                tokens, offsets = vocabulary.encode(part["text"])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([part["id"], lists], ["id", "tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, tokens array<int>").withColumnRenamed("id", id_col))


def decode_tokens(encoded: DataFrame, file: bytes, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, ``text``.  NULL and empty ``tokens`` give empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteVocabulary(shared.value)
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.list_value_length(batch["tokens"]), 0), np.int64) + 1
            group = np.cumsum(sizes) // 1_000_000  # about a million tokens at once
            ends = np.flatnonzero(np.diff(group, append=group[-1] + 1 if len(group) else 0)) + 1
            for begin, end in zip([0, *ends[:-1]], ends):
                part = batch.slice(begin, end - begin)
                offsets = np.concatenate([[0], np.cumsum(sizes[begin:end] - 1)])
                tokens = np.asarray(pc.fill_null(part["tokens"].flatten(), -1))
                yield pa.RecordBatch.from_arrays([part["id"], vocabulary.decode(tokens, offsets)], ["id", "text"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), "tokens")
            .mapInArrow(run, f"id {id_type}, text string").withColumnRenamed("id", id_col))


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file's bytes; by default the file ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and digests of their ids and of the text they decode to."""
    file = read_vocabulary()
    encoded = encode_texts(read_corpus(spark, data_dir, "documents"), file)
    row = F.struct("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                   F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"))
    decoded = decode_tokens(encoded.select(row.alias("row"), "tokens"), file, "row")
    return decoded.select("row.*", F.sha2("text", 256).alias("decoded_sha256"))
