"""Label the languages of texts, also where one text mixes several.

Each word scores every language by its letter groups (three neighbouring bytes,
word borders included).  The script of a word narrows the languages that can
claim it.  A Viterbi pass then finds the labelling with the best total score,
where every change of language costs a penalty, so single odd words do not cut a
passage into pieces.  The languages and their scores are learned from labelled
texts; nothing about a particular language is built in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus
from quarry.llm.text_blocks import find_words, slices, spread, text_bytes

GROUPS = 1 << 16
UNDETERMINED = "und"
SPANS = "array<struct<start:int,end:int,lang:string>>"

#: Letters as bytes: a-z, A-Z, and every byte of a longer UTF-8 character.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: First bytes of UTF-8 characters by script: 1 Latin, 2 Greek, 3 Cyrillic, 4 Hebrew and Arabic,
#: 5 Indic and other Asian alphabets, 6 kana and Han, 7 Hangul.
SCRIPTS = np.zeros(256, np.int8)
for script, first, last in [(1, 0x41, 0x7A), (1, 0xC3, 0xCA), (2, 0xCD, 0xCF), (3, 0xD0, 0xD3), (4, 0xD6, 0xDF),
                            (5, 0xE0, 0xE1), (6, 0xE3, 0xE9), (7, 0xEA, 0xED)]:
    SCRIPTS[first:last + 1] = script


def letter_groups(texts: pa.Array):
    """Group number of every letter byte, its script, and the words of each text."""
    data, offsets = text_bytes(texts)
    letters = LETTER_BYTES[data]
    begins, ends, first = find_words(letters, offsets)
    low = np.where((data >= 65) & (data <= 90), data + 32, data)
    accented = np.concatenate([[False], data[:-1] == 0xC3]) & (data >= 0x80) & (data <= 0x9E)
    low = np.where(letters, np.where(accented, low + 32, low), 32).astype(np.uint32)
    padded = np.concatenate([[32], low, [32]]).astype(np.uint32)
    padded_at = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    groups = (padded_at * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return groups, SCRIPTS[data], begins, ends, first


def plain_letters(texts: pa.Array) -> np.ndarray:
    """How many of the letters a-z and A-Z each text has."""
    data, offsets = text_bytes(texts)
    return np.diff(np.concatenate([[0], np.cumsum(LETTER_BYTES[data] & (data < 128))])[offsets])


@dataclass
class LanguageModel:
    """Scores per letter group and language, and the scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray  # GROUPS x languages, float32
    scripts: np.ndarray  # scripts x languages, bool

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each word for each language, the words' bytes, and the first word of each text."""
        groups, scripts, begins, ends, first = letter_groups(texts)
        if not len(begins):
            return np.empty((0, len(self.languages)), np.float32), ends - begins, first
        total = np.empty((len(begins), len(self.languages)), np.float32)
        inside = spread(begins, ends - begins)
        starts = np.cumsum(ends - begins) - (ends - begins)
        for k in range(len(self.languages)):
            total[:, k] = np.add.reduceat(self.scores[groups[inside], k], starts)
        script = np.maximum.reduceat(scripts[inside], starts)
        allowed = self.scripts[script]
        total[~allowed & allowed.any(axis=1, keepdims=True)] -= 1000
        return total, ends - begins, first


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word: Viterbi over all texts at once, word by word.

    Texts are ordered by length, so the texts that still have a word at step ``t``
    are the first ones, and each step works on a plain slice.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths[order[0]]) if len(lengths) else 0
    if not longest:
        return np.empty(0, np.int16)
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    begin = np.concatenate([[0], np.cumsum(active)])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    step_of = spread(np.zeros(len(lengths), np.int64), lengths)
    place = begin[step_of] + np.repeat(rank, lengths)
    by_step = np.empty_like(scores)
    by_step[place] = scores
    stay = np.ones(scores.shape, bool)
    top = np.zeros(len(scores), np.int16)  # the best language up to here
    total = by_step[:active[0]].copy()
    top[:active[0]] = total.argmax(axis=1)
    for t in range(1, longest):
        now = slice(begin[t], begin[t + 1])
        total = total[:active[t]]
        switched = total.max(axis=1, keepdims=True) - penalty
        stay[now] = total >= switched
        total = np.maximum(total, switched) + by_step[now]
        top[now] = total.argmax(axis=1)
    labels = np.empty(len(scores), np.int16)
    state = np.empty(0, np.int16)
    for t in range(longest - 1, -1, -1):
        now = slice(begin[t], begin[t + 1])
        state = np.concatenate([state, top[now][len(state):]])
        labels[now] = state
        if t:
            back = slice(begin[t - 1], begin[t - 1] + len(state))
            state = np.where(stay[now][np.arange(len(state)), state], state, top[back])
    return labels[place]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = 20_000) -> LanguageModel:
    """Learn from about ``max_texts`` texts with a language, drawn by the hash of the text's length and start.

    Counting runs on the executors; the driver gets at most one number for each
    letter group and language.  Rows without text or language teach nothing.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = max_texts / max(1, rows.count())
    if share < 1:
        draw = F.pmod(F.xxhash64(F.length(text_col), F.substring(text_col, 1, 200)), F.lit(1_000_000))
        rows = rows.where(draw < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, codes = np.unique(np.asarray(part["lang"].to_pylist(), object), return_inverse=True)
                groups, scripts, begins, ends, first = letter_groups(part["text"])
                lang = np.repeat(np.repeat(codes, np.diff(first)), ends - begins)
                inside = spread(begins, ends - begins)
                keys, n = np.unique(np.concatenate([lang * (GROUPS + 8) + groups[inside],
                                                    lang * (GROUPS + 8) + GROUPS + scripts[inside]]), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(names[keys // (GROUPS + 8)].tolist(), pa.string()),
                    "item": (keys % (GROUPS + 8)).astype(np.int32), "n": n.astype(np.int64)})

    counts = (rows.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
              .mapInArrow(count, "lang string, item int, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((GROUPS + 8, len(languages)))
    table[counts["item"], np.searchsorted(np.array(languages, object), counts["lang"])] = counts["n"]
    grams, scripts = table[:GROUPS] + 0.5, table[GROUPS:]
    scores = np.log(grams / grams.sum(axis=0)) if languages else grams
    # A script belongs to a language that uses it for a hundredth of its letters or more.
    return LanguageModel(languages, scores.astype(np.float32), scripts >= 0.01 * scripts.sum(axis=0))


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                    penalty: float = 12.0, keep_text: bool = False) -> DataFrame:
    """One row per document: id, lang_pred, score, spans, and with ``keep_text`` the ``text``.

    ``spans`` are runs of words (counted from 0, end exclusive) with their language.
    ``lang_pred`` is the language with the most letters and ``score`` its share of
    them; ties go to the alphabetically first.  NULL, empty and letterless texts are
    ``und`` with score 0 and no spans, and so is every text if nothing was learned.
    """
    names = pa.array([*model.languages, UNDETERMINED])
    none = len(model.languages)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # GROUPS x languages numbers

    def label(part: pa.RecordBatch) -> pa.RecordBatch:
        pieces = [(*shared.value.word_scores(piece["text"]), plain_letters(piece["text"])) for piece in slices(part, "text")]
        scores, sizes, ascii_letters = (np.concatenate([piece[k] for piece in pieces]) for k in (0, 1, 3))
        counts, n = np.concatenate([np.diff(piece[2]) for piece in pieces]), len(part)
        first = np.concatenate([[0], np.cumsum(counts)])
        if none and len(scores):
            labels = best_labels(scores, first, penalty)
            doc = np.repeat(np.arange(n), counts)
            weight = np.bincount(doc * none + labels, sizes, n * none).reshape(n, none)
            best, total = weight.argmax(axis=1), weight.sum(axis=1)
            score = weight.max(axis=1) / np.maximum(total, 1)
        else:
            labels, doc, best, total, score = np.empty(0, int), np.empty(0, int), np.zeros(n, int), np.zeros(n), np.zeros(n)
        plain = np.flatnonzero(total > 0)
        for i in plain[ascii_letters[plain] == 0]:  # symbols such as dashes are not letters
            if not any(c.isalpha() for c in part["text"][int(i)].as_py()):
                total[i] = 0
        known = (total > 0)[doc]
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(labels) != 0)]) if len(doc) else [])
        ends = np.append(cut[1:], len(doc))
        cut, ends = cut[known[cut]], ends[known[cut]]
        spans = pa.StructArray.from_arrays(
            [pa.array(cut - first[doc[cut]], pa.int32()), pa.array(ends - first[doc[cut]], pa.int32()),
             names.take(pa.array(labels[cut], pa.int32()))], ["start", "end", "lang"])
        at = np.searchsorted(doc[cut], np.arange(n + 1))
        return pa.RecordBatch.from_arrays(
            [part["id"], names.take(pa.array(np.where(total > 0, best, none), pa.int32())),
             pa.array(np.where(total > 0, score, 0.0)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans)],
            ["id", "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                found = label(part)
                yield found.append_column("text", part["text"]) if keep_text else found

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(run, f"id {id_type}, lang_pred string, score double, spans {SPANS}" + ", text string" * keep_text)
            .withColumnRenamed("id", id_col))


def keep_main_language(docs: DataFrame, model: LanguageModel, least: float = 0.5, text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """The documents with a language that holds the share ``least`` of their letters, noted in ``lang_col``."""
    rest = docs.select(F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    found = label_languages(rest, model, "row", keep_text=True).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least))
    take = {text_col: F.col("text"), lang_col: F.col("lang_pred")}
    return found.select(*[take.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of their id, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def corpus_model(documents: DataFrame) -> LanguageModel:
    """The model of the corpus: learned from its labelled documents outside the held-out quarter."""
    return train(documents.where(~F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    found = label_languages(documents, corpus_model(documents))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
