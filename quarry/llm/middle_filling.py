"""Rearrange texts so that a model learns to fill in their middle.

A text is cut in three at two drawn places and written with marks in another order,
so the middle comes last.  Cuts fall between whole units (words or characters).  The
ends of all units of a batch form a sorted set of numbers, held like a Roaring bitmap:
numbers with the same high bits share a container, which lists them, marks them as
bits or notes their runs, whichever is smallest.  The running count of numbers before
each container leads to the container of the n-th end, and a search inside it gives
the offset, so no list of all offsets is kept or walked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus
from quarry.llm.text_blocks import WORD_BYTES, slices, text_bytes

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BITS = np.arange(64, dtype=np.uint64)


class ListContainer:
    """Few numbers, one by one."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.low[ranks].astype(np.int64)


class BitContainer:
    """Many scattered numbers: a bit for each, and how many bits stand before each group of 64."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(CONTAINER, bool)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def select(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, ranks, "right") - 1
        set_ = (self.words[at][:, None] >> BITS & np.uint64(1)).astype(np.uint8)
        inside = np.cumsum(set_, axis=1, dtype=np.int64) > (ranks - self.before[at])[:, None]
        return at * 64 + inside.argmax(axis=1)


class RunContainer:
    """Dense stretches: where each run begins, and how many numbers stand before it."""

    def __init__(self, low: np.ndarray):
        first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        self.begins, self.before = low[first].astype(np.uint16), first.astype(np.int32)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, ranks, "right") - 1
        return self.begins[at].astype(np.int64) + ranks - self.before[at]


def container(low: np.ndarray) -> ListContainer | BitContainer | RunContainer:
    """The smallest container for sorted distinct numbers below ``CONTAINER``."""
    runs = np.count_nonzero(np.diff(low, prepend=-2) != 1)
    sizes = {ListContainer: 2 * len(low), BitContainer: CONTAINER // 8, RunContainer: 6 * runs}
    return min(sizes, key=sizes.get)(low)


class BoundarySet:
    """Sorted distinct offsets, and the n-th of them by container search and local select."""

    def __init__(self, offsets: np.ndarray):
        high, first = np.unique(offsets // CONTAINER, return_index=True)
        self.bases = high * CONTAINER
        self.before = first  # numbers in the containers before
        self.parts = [container(part - base) for part, base in zip(np.split(offsets, first[1:]), self.bases)]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets with these ranks, counted from 0."""
        found = np.empty(len(ranks), np.int64)
        held = np.searchsorted(self.before, ranks, "right") - 1
        order = np.argsort(held, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(held[order])) + 1) if len(order) else ():
            k = held[group[0]]
            found[group] = self.bases[k] + self.parts[k].select(ranks[group] - self.before[k])
        return found


def unit_ends(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Where units end: each word with the white space before it, white space at a text's end, or each character."""
    last = np.zeros(len(data) + 1, bool)
    if unit == "characters":
        last[1:-1] = data[1:] & 0xC0 != 0x80
    else:
        in_word = WORD_BYTES[data]
        last[1:-1] = in_word[:-1] & ~in_word[1:]
    last[offsets[1:][np.diff(offsets) > 0]] = True
    return np.flatnonzero(last)


def draw_cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its two cuts.

    A text of n units is cut after ``first % (n + 1)`` and ``second % (n + 1)`` of them.
    """
    data, offsets = text_bytes(texts)
    ends = unit_ends(data, offsets, unit)
    before = np.searchsorted(ends, offsets[:-1], "right")  # units of the texts before
    n = np.searchsorted(ends, offsets[1:], "right") - before
    boundaries = BoundarySet(ends)
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    for cut in cuts:
        inside = cut > 0
        at = offsets[:-1].copy()
        at[inside] = boundaries.select((before + cut - 1)[inside])
        cut[:] = chars[at] - chars[offsets[:-1]]
    return n, cuts[0], cuts[1]


def draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the document's id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, unit: str = "words",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n (units), form, prefix_chars, middle_chars, output.

    About ``rate`` percent of the texts are rearranged: ``suffix_first`` percent of these as
    suffix, prefix, middle (form ``spm``), the others as prefix, suffix, middle (``psm``).  The rest stays
    as it is (``plain``, without lengths), and so do empty texts and texts that hold one of the marks.
    NULL text is empty.  Equal ids are cut by the same draws; repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n, begin, end = draw_cuts(part["text"], np.asarray(part["h1"]), np.asarray(part["h2"]), unit)
                yield pa.RecordBatch.from_arrays([part["id"], part["text"], part["form"], *map(pa.array, (n, begin, end))],
                                                 ["id", "text", "form", "n", "begin", "end"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    h1, h2, h3, h4 = draws(F.col(id_col), seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (h3 % 100 >= rate), "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm"))
    id_type = docs.schema[id_col].dataType.simpleString()
    cut = (docs.select(F.col(id_col).alias("id"), text.alias("text"), form.alias("form"), h1.alias("h1"), h2.alias("h2"))
           .mapInArrow(run, f"id {id_type}, text string, form string, n long, begin long, end long"))
    prefix, middle, suffix = (F.expr(e) for e in (
        "substring(text, 1, int(begin))", "substring(text, int(begin) + 1, int(end - begin))", "substring(text, int(end) + 1)"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.select(F.col("id").alias(id_col), "n", "form", F.when(moved, F.col("begin")).alias("prefix_chars"),
                      F.when(moved, F.col("end") - F.col("begin")).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged; the marks occur once each, so they tell the parts apart."""
    def part(mark: str, until: str | None) -> Column:
        tail = F.substring_index(output, mark, -1)
        return F.substring_index(tail, until, 1) if until else tail

    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX)))
            .otherwise(output))


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text restored from it."""
    found = fill_in_middle(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
