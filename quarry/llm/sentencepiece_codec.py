"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

A text is cut before each run of spaces and around line ends; no piece crosses
such a cut, so each marked word has one best segmentation wherever it stands.
The distinct words of a batch are sorted, which puts words with a common start
next to each other: reading them in order walks the trie of all words depth
first, and the Viterbi scores of the shared start are taken over from the word
before instead of being computed again.

The best segmentation has the highest sum of piece scores.  Byte-pair models store
the rank of each piece instead of a log-probability; by Zipf's law the negative
logarithm of the rank stands in for it.  Characters outside the vocabulary are
spelled as bytes, so decoding returns exactly the text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus
from quarry.llm.text_blocks import slices, spread

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space inside pieces
WORDS = re.compile(r"\n| +[^ \n]*|[^ \n]+")
MOST_WORDS = 300_000  # segmented words that a task remembers between batches
UNKNOWN_COST = 10.0  # below the worst piece, as the SentencePiece library has it


class Vocabulary:
    """Pieces, scores and byte pieces of a model file."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        self.byte_ids = [reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not (reader.is_control(i) or reader.is_byte(i) or reader.is_unknown(i))]
        scores = {reader.id_to_piece(i).replace(MARK, " "): (reader.get_score(i), i) for i in plain}
        if any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError("the vocabulary has pieces across spaces")
        if all(score == int(score) for score, _ in scores.values()):
            scores = {piece: (-math.log(2 - rank), i) for piece, (rank, i) in scores.items()}
        self.unknown = min(score for score, _ in scores.values()) - UNKNOWN_COST
        self.trie: dict = {}  # a dictionary per character; "" leads to the score and id of a finished piece
        for piece, found in scores.items():
            node = self.trie
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = found
        self.words: dict[str, bytes] = {}  # segmented words of the batches before, with their ids as 32-bit numbers
        spelled = [b""] * len(ids)
        for piece, (_, i) in scores.items():
            spelled[i] = piece.encode()
        for byte, i in enumerate(self.byte_ids):
            spelled[i] = bytes([byte])
        self.sizes = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def segment(self, words: list[str]) -> dict[str, list[int]]:
        """The best pieces of every word."""
        trie, unknown = self.trie, self.unknown
        found: dict[str, list[int]] = {}
        # For every prefix of the word at hand: its score, its last piece, and the pieces begun but not finished.
        best, came, begun, last = [0.0], [(0, -1)], [[]], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((last, word)))
            del best[shared + 1:], came[shared + 1:], begun[shared + 1:]
            for end in range(shared, len(word)):
                char, going = word[end], []
                top, origin = best[end] + unknown, (end, -1)
                for node, begin in (*begun[end], (trie, end)):
                    node = node.get(char)
                    if node is not None:
                        going.append((node, begin))
                        piece = node.get("")
                        if piece is not None and (score := best[begin] + piece[0]) > top:
                            top, origin = score, (begin, piece[1])
                best.append(top)
                came.append(origin)
                begun.append(going)
            ids, end, last = [], len(word), word
            while end:
                begin, piece = came[end]
                ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[begin:end].encode())]
                end = begin
            found[word] = ids[::-1]
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text begins, with the end added."""
        number: dict[str, int] = {}
        split = [WORDS.findall(" " + text) if text else [] for text in texts]
        codes = np.fromiter((number.setdefault(w, len(number)) for words in split for w in words), np.int64)
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        for word, pieces in self.segment([w for w in number if w not in self.words]).items():
            self.words[word] = array("i", pieces).tobytes()
        ids = [self.words[w] for w in number]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        starts = np.cumsum(sizes) - sizes
        tokens = flat[spread(starts[codes], sizes[codes])]
        word_ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        text_words = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
        return tokens, word_ends[text_words]

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that the ids spell, without the space added in front."""
        data = self.bytes[spread(self.starts[tokens], self.sizes[tokens])]
        ends = np.concatenate([[0], np.cumsum(self.sizes[tokens])])[offsets]
        held = np.diff(ends) > 0
        keep = np.ones(len(data), bool)
        keep[ends[:-1][held]] = False
        shift = np.concatenate([[0], np.cumsum(held)])
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
            None, pa.py_buffer((ends - shift).astype(np.int64)), pa.py_buffer(data[keep].tobytes())]).cast(pa.string())


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``pieces`` (their ids).  NULL text has NULL pieces, empty text none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part["text"].to_pylist()
                tokens, offsets = vocabulary.encode([t or "" for t in texts])
                missing = np.array([t is None for t in texts])
                pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens), mask=pa.array(missing))
                yield pa.RecordBatch.from_arrays([part["id"], pieces], ["id", "pieces"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, pieces array<int>").withColumnRenamed("id", id_col))


def append_pieces(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pieces`` and ``n_pieces`` in place of the text."""
    rest = [c for c in docs.columns if c not in (text_col, "pieces", "n_pieces")]
    encoded = encode_texts(docs.select(F.struct(*rest).alias("row"), F.col(text_col).alias("text")), model, "row", "text")
    return encoded.select("row.*", "pieces", F.size("pieces").cast("long").alias("n_pieces"))


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, ``text``.  NULL pieces have NULL text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                lists = part["pieces"]
                offsets = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))]).astype(np.int64)
                texts = vocabulary.decode(np.asarray(lists.flatten()), offsets)
                texts = pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([part["id"], texts], ["id", "text"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), "pieces")
            .mapInArrow(run, f"id {id_type}, text string").withColumnRenamed("id", id_col))


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the file ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document, and the length and hash of the text they decode to."""
    model = read_model()
    encoded = encode_texts(read_corpus(spark, data_dir, "documents"), model)
    return check_decoding(encoded, model)


def check_decoding(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with the number of pieces and the digest of the decoded text, in one pass over the pieces."""
    both = encoded.select(F.struct(id_col, "pieces").alias("row"), "pieces")
    decoded = decode_pieces(both, model, "row")
    return decoded.select(f"row.{id_col}", "row.pieces", F.size("row.pieces").cast("long").alias("n_pieces"),
                          F.length("text").cast("long").alias("decoded_chars"), F.sha2("text", 256).alias("decoded_sha256"))
