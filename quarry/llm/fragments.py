"""Cut texts where no token can reach across, and look at each distinct fragment once.

Two neighbouring bytes that stand together in no token of a vocabulary mark a
certain cut: whatever the merges, no token covers both.  Fragments between such
cuts can be encoded on their own.  In a corpus most fragments are words that come
again and again, so a batch has far fewer distinct fragments than fragments.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa

from quarry.llm.text_blocks import spread, text_bytes

#: White space outside ASCII: code points of two and of three bytes.
WHITE_TWO = [0x85, 0xA0]
WHITE_THREE = [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
ASCII_WHITE = np.zeros(256, bool)
ASCII_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def pairs_within(tokens: Iterable[bytes]) -> np.ndarray:
    """For each pair of bytes (first * 256 + second), whether some token holds them side by side."""
    tokens = [t for t in tokens if t]
    data = np.frombuffer(b"".join(tokens), np.uint8).astype(np.uint16)
    pairs = data[:-1] << 8 | data[1:]
    borders = np.cumsum([len(t) for t in tokens])[:-1] - 1
    within = np.zeros(1 << 16, bool)
    within[np.delete(pairs, borders)] = True
    return within


def white_ends(data: np.ndarray) -> np.ndarray:
    """Marks the last byte of every white-space character."""
    white = ASCII_WHITE[data]
    at = np.flatnonzero(data[:-1] == 0xC2)
    white[at[np.isin(data[at + 1], WHITE_TWO)] + 1] = True
    at = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    low = data.astype(np.uint16)[[at, at + 1, at + 2]] if len(at) else np.empty((3, 0), np.uint16)
    white[at[np.isin((low[0] & 15) << 12 | (low[1] & 63) << 6 | low[2] & 63, WHITE_THREE)] + 2] = True
    return white


def cut_texts(texts: pa.Array, within: np.ndarray, whole: re.Pattern | None = None) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The fragments of a column of texts: their codes in text order, the distinct fragments, and each text's first one.

    ``within`` comes from ``pairs_within``.  The cuts also suit a splitter that separates words, numbers
    and other signs before merging, as byte-level vocabularies do: none follows white space, where such a
    splitter looks ahead, and none precedes an apostrophe, where it looks for endings such as ``'s``.
    Matches of ``whole`` are fragments of their own.
    """
    data, offsets = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        begins[1:-1] = ~within[pairs] & ~white_ends(data)[:-1] & (data[1:] & 0xC0 != 0x80) & (data[1:] != 0x27)
    begins[offsets] = True
    for match in whole.finditer(data.tobytes()) if whole else ():
        begin, end = match.span()
        if np.searchsorted(offsets, begin, "right") == np.searchsorted(offsets, end, "left"):  # inside one text
            begins[begin + 1:end] = False
            begins[[begin, end]] = True
    begins = np.flatnonzero(begins)
    fragments = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(data)])
    coded = fragments.dictionary_encode()
    return np.asarray(coded.indices), coded.dictionary, np.searchsorted(begins, offsets)


class Encoder:
    """Encodes distinct fragments, and remembers short ones between batches.

    ``encode_new`` returns the ids of all given fragments in a row, and how many each has.
    """

    most, longest = 300_000, 100  # fragments to remember at most, and their bytes

    def __init__(self, encode_new: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode_new = encode_new
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the fragments in a row, and how many each has."""
        if len(self.places) > self.most:
            self.forget()
        fragments, known = fragments.to_pylist(), len(self.sizes)
        at = np.fromiter(map(self.places.get, fragments, repeat(-1)), np.int64, len(fragments))
        new = np.flatnonzero(at < 0)
        own_ids, own_sizes = self.encode_new([fragments[i] for i in new])
        ids, sizes = np.concatenate([self.ids, own_ids.astype(np.int32)]), np.concatenate([self.sizes, own_sizes])
        at[new] = known + np.arange(len(new))
        short = [i for i in new.tolist() if len(fragments[i]) <= self.longest]
        kept = at[short]
        starts = np.cumsum(sizes) - sizes
        self.places.update(zip([fragments[i] for i in short], range(known, known + len(short))))
        self.sizes = np.concatenate([self.sizes, sizes[kept]])
        self.ids = np.concatenate([self.ids, ids[spread(starts[kept], sizes[kept])]])
        return ids[spread(starts[at], sizes[at])], sizes[at]
