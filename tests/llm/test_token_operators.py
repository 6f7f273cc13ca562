"""Token ids, rearranged texts and aligned tokens against plain versions.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import byte_pair_codec, middle_filling, pair_index, sentencepiece_codec, token_alignment

DOC = "doc_id long, text string, n int, tokens string"  # with columns that clash with inner names
ODD = [None, "", " ", " \n\t ", "One", "é", "x" * 50_000, "two words", "two words", "a\x00b \x1c c\x85 d\xa0e　f", "it's  ''s 're  \n\n x",
       "<|endoftext|>", "a  <|endoftext|>'s <|endo", "ftext|> b", "漢字かな 😀 ▁ mark", "\r\n", "ab " * 30_000]
PARTS = [" ", "  ", "\n", "the", "'s", "'", "q", "z", "12", "!", "é", "\xa0", "漢", "<|endoftext|>", "<P", "<S>", "x" * 9, " "]


def texts():
    draw = random.Random(2)
    return ODD + ["".join(draw.choices(PARTS, k=draw.randrange(20))) for _ in range(2000)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, i, "c") for i, t in enumerate(rows)], DOC)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_tokens_equal_the_tokenizers_library(spark):
    rows, file = texts(), byte_pair_codec.read_vocabulary()
    library = Tokenizer.from_str(file.decode())
    encoded = byte_pair_codec.encode_texts(documents(spark, rows), file)
    assert [r["tokens"] for r in encoded.orderBy("doc_id").collect()] == [
        e.ids for e in library.encode_batch([t or "" for t in rows], add_special_tokens=False)]
    assert [r["text"] for r in byte_pair_codec.decode_tokens(encoded, file).orderBy("doc_id").collect()] == [t or "" for t in rows]
    assert byte_pair_codec.encode_texts(documents(spark, rows).limit(0), file).count() == 0


def test_broken_and_unknown_ids_decode_as_in_the_library(spark):
    file = byte_pair_codec.read_vocabulary()
    ids = [[50256, 0], [222, 98], [8582, 98], [10**6, 1], [], None]  # parts of characters, and ids that do not exist
    encoded = spark.createDataFrame(list(enumerate(ids)), "doc_id int, tokens array<int>")
    library = Tokenizer.from_str(file.decode())
    assert [r["text"] for r in byte_pair_codec.decode_tokens(encoded, file).orderBy("doc_id").collect()] == [
        library.decode(i or [], skip_special_tokens=False) for i in ids]


def rearranged(doc_id, text):
    """The plain version: split into units, cut, and join again."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha(f"42:{doc_id}")
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    begin, end = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:begin]), "".join(units[begin:end]), "".join(units[end:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_the_plain_version(spark):
    rows = texts()
    found = middle_filling.fill_in_middle(documents(spark, rows))
    restored = found.select("*", middle_filling.restore_text(found["output"], found["form"]).alias("text")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in restored] == [rearranged(i, t) for i, t in enumerate(rows)]
    assert [r["text"] for r in restored] == [t or "" for t in rows]
    assert {r["form"] for r in restored} == {"plain", "spm", "psm"}
    assert middle_filling.fill_in_middle(documents(spark, rows).limit(0)).count() == 0


def test_texts_can_be_cut_between_characters(spark):
    found = middle_filling.fill_in_middle(documents(spark, ["é漢😀x" * 50] * 40), rate=100, unit="characters").collect()
    assert {r["n"] for r in found} == {200} and len({r["prefix_chars"] for r in found}) > 20


@pytest.mark.parametrize("offsets", [
    np.arange(1, 200_000), np.arange(0, 200_000, 2), np.array([5, 65_535, 65_536, 900_000]), np.array([], np.int64),
    np.concatenate([np.arange(70_000), np.arange(80_000, 300_000, 3), np.arange(500_000, 500_010)])])
def test_the_nth_boundary_is_found(offsets):
    assert (middle_filling.BoundarySet(offsets).select(np.arange(len(offsets))[::-1]) == offsets[::-1]).all()


def test_queries_cover_every_document(spark, tiny_dir):
    rows = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).collect()}
    for query in (byte_pair_codec.token_digests, middle_filling.middle_digests):
        found = {r["doc_id"]: r[-1] for r in query(spark, tiny_dir).collect()}
        assert found == {i: sha(t or "") for i, t in rows.items()}


def aligned(rows):
    """The plain version, with both libraries: groups and links of every text, then the counts."""
    library = Tokenizer.from_str(byte_pair_codec.read_vocabulary().decode())
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_codec.read_model())
    signs = byte_pair_codec.byte_signs()
    found = []
    for text in rows:
        a = [(i, bytes(signs[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text)] if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            next_i, next_j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(([t for t, _ in a[i:next_i]], [t for t, _ in b[j:next_j]]))
            i, j = next_i, next_j
        found.append((len(a), len(b), groups, [(x, y) for xs, ys in groups for x in xs for y in ys]))
    counts = Counter(pair for _, _, _, links in found for pair in set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
             sha(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)) if groups else "")
            for n_a, n_b, groups, links in found], [groups for _, _, groups, _ in found]


@pytest.mark.parametrize("pairs,keys", [(token_alignment.PAIRS, pair_index.SLICE), (100, 100)])
def test_aligned_tokens_equal_the_plain_version(spark, monkeypatch, pairs, keys):
    monkeypatch.setattr(token_alignment, "SLICE", keys)  # few keys a slice, and so several passes
    rows = [t[:3000] if t else t for t in texts()[:len(ODD) + (600 if pairs > 100 else 30)]]
    files = byte_pair_codec.read_vocabulary(), sentencepiece_codec.read_model()
    expected, groups = aligned(rows)
    docs = documents(spark, rows)
    found = token_alignment.align_texts(docs.union(docs.where("doc_id = 4")), *files, pairs=pairs * 2).orderBy("doc_id").collect()
    assert len(found) == len(rows) + 1 and found[4] == found[5]  # a repeated row stays
    found = token_alignment.align_texts(docs, *files, pairs=pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected
    if pairs > 100:
        lists = token_alignment.aligned_groups(docs, *files).orderBy("doc_id").collect()
        assert [[tuple(g) for g in r["groups"]] for r in lists] == groups
        assert token_alignment.align_texts(docs.limit(0), *files).count() == 0


def test_keys_are_numbered_without_gaps():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 30_000))
    held = pair_index.deal(keys) % 7
    rows = [pair_index.build_slice(pa.table({"slice": np.full((held == s).sum(), s), "key": keys[held == s]})).to_pylist()[0] for s in range(7)]
    index = pair_index.PairIndex(rows, 7)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.keys[index.find(keys)] == keys).all() and (index.find(keys + (1 << 50)) == -1).all()
