"""Number distinct 64-bit keys from 0 without gaps, and look numbers up by key.

A minimal perfect hash function needs a few bits a key: keys hash into a bit array,
those alone on their bit are placed there, the others go on to a further array.  A
key's number is how many bits are set before its own.  The keys themselves are kept
in the order of their numbers, so a key that was never indexed is recognised.

Keys are dealt into slices by a hash, and each slice is built on its own in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quarry.llm.text_blocks import U64, mix

SLICE = 1 << 16  # keys of a slice, about
SPACE = 1.5  # bits for each key that is still to be placed
FIELDS = "slice int, sizes array<int>, words binary, keys binary"


def deal(keys: np.ndarray) -> np.ndarray:
    """A number below 2**31 for each key; its remainder by the number of slices is the key's slice."""
    return (mix(keys.astype(U64)) >> U64(33)).astype(np.int64)


def place(keys: np.ndarray, level: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit of each key in the array of a level."""
    return (mix(keys.astype(U64) + U64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> U64(16)).astype(np.int64) % bits


def build_slice(table: pa.Table) -> pa.Table:
    """The bit arrays of one slice (column ``slice``) and its keys by number (column ``key``, distinct)."""
    rest, arrays, ordered = table["key"].to_numpy(), [], []
    while len(rest):
        bits = 64 * (int(SPACE * len(rest)) // 64 + 1)
        at = place(rest, len(arrays), bits)
        alone = np.bincount(at, minlength=bits) == 1
        placed = alone[at]
        ordered.append(rest[placed][np.argsort(at[placed])])
        arrays.append(np.packbits(alone, bitorder="little"))
        rest = rest[~placed]
    return pa.table({"slice": pa.array([table["slice"][0].as_py()], pa.int32()),
                     "sizes": pa.array([[8 * len(a) for a in arrays]], pa.list_(pa.int32())),
                     "words": [np.concatenate(arrays).tobytes()], "keys": [np.concatenate(ordered).astype(np.int64).tobytes()]})


class PairIndex:
    """The function over consecutive slices, from rows as ``build_slice`` returns them."""

    def __init__(self, rows: list, slices: int):
        rows = sorted(rows, key=lambda r: r["slice"])
        self.slices = slices
        self.first = np.full(slices + 1, -1, np.int64)  # the first bit array of each slice
        sizes = [len(r["sizes"]) for r in rows]
        for row, first in zip(rows, np.cumsum(sizes) - sizes):
            self.first[row["slice"]] = first
        self.levels = np.zeros(slices + 1, np.int64)
        self.levels[[r["slice"] for r in rows]] = sizes
        self.bits = np.array([n for r in rows for n in r["sizes"]] or [64], np.int64)
        self.starts = np.cumsum(self.bits) - self.bits
        self.words = np.frombuffer(b"".join(r["words"] for r in rows) or bytes(8), np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not in the index."""
        found = np.full(len(keys), -1, np.int64)
        held, at = deal(keys) % self.slices, np.arange(len(keys))
        for level in range(int(self.levels.max(initial=0))):
            at = at[(found[at] < 0) & (self.levels[held[at]] > level)]
            array = self.first[held[at]] + level
            bit = self.starts[array] + place(keys[at], level, self.bits[array])
            word, shift = self.words[bit >> 6], (bit & 63).astype(U64)
            set_ = (word >> shift & U64(1)).astype(bool)
            below = np.bitwise_count(word & ((U64(1) << shift) - U64(1)))
            found[at[set_]] = (self.before[bit >> 6] + below)[set_]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


def sum_vectors(table: pa.Table) -> pa.Table:
    """One row for rows of vectors (binary, 64-bit numbers) of the same slice: their sum."""
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in table["counts"])
    return pa.table({"slice": pa.array([table["slice"][0].as_py()], pa.int32()), "counts": [total.tobytes()]})


def add_up(batches: Iterator[pa.RecordBatch], index: PairIndex) -> Iterator[pa.RecordBatch]:
    """Add the numbers ``n`` of a task's keys into one dense vector, returned slice by slice."""
    total = np.zeros(len(index.keys), np.int64)
    for batch in batches:
        at = index.find(np.asarray(batch["key"]))
        np.add.at(total, at, np.asarray(batch["n"]))
    held = deal(index.keys) % index.slices
    for begin, end in zip(*slice_borders(held)):
        if total[begin:end].any():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([held[begin]], pa.int32()), "counts": [total[begin:end].tobytes()]})


def slice_borders(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of equal numbers."""
    begins = np.flatnonzero(np.diff(held, prepend=-1))
    return begins, np.append(begins[1:], len(held))
