"""Whole-column access to the words of a batch of texts.

Texts arrive from Spark as Arrow string columns: one buffer of UTF-8 bytes with
an offset per text.  Finding and hashing words directly in that buffer costs a
few array operations per batch instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_STEP = U64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = U64(pow(int(_STEP), -1, 2**64))
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: A random 64-bit value per byte; A-Z share those of a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=U64))
BYTE_CODES[65:91] = BYTE_CODES[97:123]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``max_bytes`` of text and at most 50,000 texts, whole texts always."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64) + max_bytes // 50_000 + 1
    piece = np.cumsum(lengths) // max_bytes
    ends = np.flatnonzero(np.diff(piece, append=piece[-1] + 1 if len(piece) else 0)) + 1
    for begin, end in zip([0, *ends[:-1]], ends):
        yield batch.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column, and where each text begins, with the end added.  NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(in_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each maximal run of word bytes, and the number of the first word of each text."""
    n = len(in_word)
    after = np.zeros(n + 1, bool)
    after[1:] = in_word
    after[offsets] = False
    before = np.zeros(n + 1, bool)
    before[:n] = in_word
    before[offsets] = False
    begins = np.flatnonzero(in_word & ~after[:n])
    ends = np.flatnonzero(in_word & ~before[1:]) + 1
    return begins, ends, np.searchsorted(begins, offsets)


def running_powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def powers_of(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64.

    They are products of two short lists, so none are kept: a worker that outlives its task would hold them on.
    """
    small = running_powers(base, 4096)
    large = running_powers(small[-1:] * base, n // 4096 + 1)
    return np.multiply.outer(large, small).ravel()[:n]


def hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands; A-Z count as a-z."""
    n = len(data)
    powers, inverse = (powers_of(base, n + 1) for base in (_STEP, _BACK))
    sums = np.zeros(n + 1, U64)
    np.cumsum(BYTE_CODES[data] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions ``start, start + 1, ...`` of consecutive ranges."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return np.arange(total) + shift if total else np.empty(0, np.int64)
