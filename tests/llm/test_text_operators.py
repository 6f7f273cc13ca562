"""Operators on documents, compared with plain Python versions.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_id, license_scan, mixing, personal_data, sentencepiece_codec, shingle_join, text_blocks

DOC = "doc_id long, text string, n int, cluster string"  # with columns that clash with inner names
ODD = [None, "", " \n\t ", "One", "é", "x" * 50_000, "two words"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, i, "c") for i, t in enumerate(texts)], DOC)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "").encode())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets):
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(sets))]


@pytest.mark.parametrize("block", [shingle_join.BLOCK, 10])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "SPLIT", 1 if block == 10 else shingle_join.SPLIT)
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=3))
    base = [word() for _ in range(80)]
    texts = list(ODD) + ["One", "two WORDS"]
    for _ in range(60):  # copies with few to many changed words, on both sides of the threshold
        text = list(base)
        for at in draw.sample(range(80), draw.choice([0, 1, 1, 2, 2, 3])):
            text[at] = word()
        texts.append(" ".join(text))
    texts += [" ".join(word() for _ in range(40)) for _ in range(20)]
    found = shingle_join.group_near_copies(documents(spark, texts)).orderBy("doc_id").collect()
    sets = [shingles(t) for t in texts]
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert [r["component_id"] for r in found] == components(sets)
    kept = shingle_join.drop_near_copies(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "n", "cluster"]
    assert kept.count() == len(set(components(sets)))


def test_near_copies_of_repeated_rows_and_empty_tables(spark):
    rows = documents(spark, ["a b c d e f"] * 2)
    assert shingle_join.group_near_copies(rows.union(rows)).count() == 4
    assert shingle_join.group_near_copies(rows.limit(0)).count() == 0
    assert shingle_join.drop_near_copies(rows.union(rows).union(documents(spark, ["", None]).selectExpr("doc_id + 9 AS doc_id", "text", "n", "cluster"))).count() == 3


def test_shingles_are_counted_exactly_over_packs_and_strips(spark, monkeypatch):
    for name, value in {"STRIP_SHINGLES": 50, "RANKED_SHINGLES": 30, "PACK_SHINGLES": 100}.items():
        monkeypatch.setattr(shingle_join, name, value)
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    passage, texts = " ".join(word() for _ in range(12)), [""]
    for _ in range(15):  # pairs of near copies that all hold one passage
        own = " ".join(word() for _ in range(40))
        texts += [f"{own} {passage}", f"{own} {passage} {word()}"]
    sets = [shingles(t) for t in texts]
    total = sum(map(len, sets))
    docs = documents(spark, texts).selectExpr("doc_id AS id", "text").repartition(3)
    shared = {r["id"]: r["shared"] for r in shingle_join.shared_shingles(docs, total).collect()}
    assert shared == {i: n for i, s in enumerate(sets) if (n := sum(any(x in t for t in sets if t is not s) for x in s))}
    least = Fraction(3, 4)
    rare = shingle_join.rare_shingles(docs, least, total).collect()
    assert {r["id"]: r["n"] for r in rare} == {i: len(s) for i, s in enumerate(sets) if s}
    clusters = shingle_join.find_clusters(shingle_join.stored(shingle_join.rare_shingles(docs, least, total), "rare"), least)
    assert {r["id"]: r["cluster"] for r in clusters.collect()} == {i: i - (i + 1) % 2 for i in range(1, 31)}  # the passage ties no pairs together


def test_counting_a_full_strip_takes_little_memory():
    n = shingle_join.STRIP_SHINGLES
    hashes = (np.arange(n) % (n // 2)).astype(np.uint32)
    rows = pa.table({"hashes": pa.array([hashes.tobytes()], pa.binary()), "steps": pa.array([bytes(2 * n)], pa.binary())})
    tracemalloc.start()
    try:
        *_, times, _ = shingle_join.strip_counts(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (times == 2).all() and peak < 60_000_000


def test_hashing_words_keeps_no_memory():
    data, ends = np.full(1 << 20, 97, np.uint8), np.array([1 << 20])
    tracemalloc.start()
    try:
        assert text_blocks.hash_words(data, ends - 5, ends) == text_blocks.hash_words(data[:5], ends * 0, ends * 0 + 5)
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 1_000_000


def test_like_sets_are_not_all_compared_by_their_counts(monkeypatch):
    near, sought = shingle_join.CountTree.near, []
    monkeypatch.setattr(shingle_join.CountTree, "near", lambda tree, i, wanted: sought.append(i) or near(tree, i, wanted))
    counts = np.ones((301, shingle_join.GROUPS), np.uint32)
    counts[300] = 50  # like no other
    ids = list(range(301))
    rows = pa.table({"cluster": [0] * 301, "part": [0] * 301, "id": ids, "done": ids, "guest": [True] * 301,
                     "counts": [c.tobytes() for c in counts]})
    assert shingle_join.possible_partners(rows, Fraction(3, 4))["id"].to_pylist() == ids[:300]
    assert len(sought) == 2


def test_sets_visit_blocks_in_blocks(spark, monkeypatch):
    for name, value in {"BLOCK": 10, "SPLIT": 1, "GUESTS": 7}.items():
        monkeypatch.setattr(shingle_join, name, value)
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=3))
    passage, texts = [word() for _ in range(60)], []
    for _ in range(30):  # many small groups, tied by a passage that all of them share
        own = [word() for _ in range(40)]
        texts += [" ".join(own[:i] + [word()] + own[i:] + passage) for i in (0, 39, 40)[:draw.choice([1, 2, 3])]]
    found = shingle_join.group_near_copies(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == components([shingles(t) for t in texts])


def test_languages_are_learned_and_mixed_texts_are_cut(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    model = language_id.corpus_model(docs)
    found = language_id.label_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.where(language_id.is_held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    texts = {r["lang"]: r["text"] for r in docs.where("length(text) between 300 and 900").collect()}
    odd = language_id.label_languages(documents(spark, [*ODD, texts["en"] + " " + texts["fr"], "– — 12"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and odd[-1]["lang_pred"] == "und"
    assert {"en", "fr"} <= {s["lang"] for s in odd[-2]["spans"]}
    assert language_id.label_languages(docs.limit(0), model).count() == 0


def test_untrained_model_determines_nothing(spark):
    docs = documents(spark, ["some text"]).withColumn("lang", F.lit(None).cast("string"))
    assert language_id.label_languages(docs, language_id.train(docs)).first()["lang_pred"] == "und"


def test_license_notices_equal_brute_force(spark):
    notices = [n for _, n in license_scan.NOTICES]
    texts = [*ODD, *notices, "Intro.\n" + notices[3] + "\nOutro", notices[4].replace("work", "book"), "All the best"]
    found = {(r["doc_id"], r["line_no"]): r["score"] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}

    def best(passage):
        own = set(license_scan.pairs_of(passage))
        return max((2 * len(own & set(t)) / (len(own) + len(t)) for t in map(license_scan.pairs_of, notices)), default=0)

    expected = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        for at, passage in enumerate([" ".join(lines) if len(lines) > 1 else "", *lines]):
            if license_scan.pairs_of(passage) and best(passage) >= 0.8:
                expected[i, at] = pytest.approx(best(passage))
    assert found == expected


def test_licenses_are_found_within_and_across_lines(spark):
    full = dict(license_scan.FULL_TEXTS)
    wrap = lambda text, width: re.sub(rf"(.{{1,{width}}})(?: |$)", r"\1\n", " ".join(text.split()))
    gpl = next(text for name, text in license_scan.NOTICES if name == "GPL-3.0-or-later")
    texts = ["Copyright 2020 Acme Inc. All rights reserved.", "This library is small and fast. Released under the MIT License.",
             " ".join(full["MIT"].split()), "# Fast sums\n\n" + wrap(full["MIT"], 70), "Copyright\n" + wrap(full["BSD-3-Clause"], 80) + "int main;",
             "A tool.\n" + wrap(gpl, 60) + "More text follows here.", "Some words first.\n" * 40 + full["GPL-3.0"] + "The end.\n" * 3000,
             "Released under the MIT License. Parts are not. Licensed under CC BY 4.0.", full["Apache-2.0"], "The license of the software is free."]
    found = {(r["doc_id"], r["line_no"], r["license"]) for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert {f for f in found if f[1]} == {
        (0, 1, "all-rights-reserved"), (1, 1, "MIT"), (2, 1, "MIT"), (3, 3, "MIT"), (4, 2, "BSD-3-Clause"), (5, 2, "GPL-3.0-or-later"),
        (6, 41, "GPL-3.0"), (7, 1, "MIT"), (7, 1, "CC-BY-4.0"), (8, 2, "Apache-2.0")}


def test_rates_reach_the_targets(spark):
    domains = {"good": ("sun sea sky", 60), "poor": ("buy now cheap", 30), "toxic": ("hate hate rage", 10)}
    rows = [(words * 3, name) for name, (words, n) in domains.items() for _ in range(n)]
    docs = documents(spark, [t for t, _ in rows] + [None, ""])
    labels = spark.createDataFrame([(i, d) for i, (_, d) in enumerate(rows) if i % 2], "doc_id long, domain string")
    found = mixing.mix_documents(docs, labels)
    tokens = F.col("tokens") * F.col("rate")
    shares = found.agg(*[F.sum(tokens * F.element_at("posterior", i + 1)) / F.sum(tokens) for i in range(3)]).first()
    assert list(shares) == pytest.approx([0.95, 0.05, 0.0], abs=0.03)
    assert found.where("rate < 0").isEmpty() and found.count() == 102
    kept = {r["doc_id"] for r in mixing.draw_documents(docs, labels).collect()}
    assert set(range(60)) <= kept and not kept & set(range(90, 100))
    assert mixing.mix_documents(docs.limit(0), labels).count() == 0


def test_rates_are_found_in_few_passes_over_the_documents(spark):
    draw = np.random.default_rng(7)
    rows = [(int(n), p.tolist()) for n, p in zip(draw.integers(1, 900, 400), draw.dirichlet([8, 1, 0.6], 400))]
    predicted = spark.createDataFrame(rows, "tokens long, posterior array<double>").cache()
    predicted.count()
    spark.sparkContext.setJobGroup("rates", "fit the rates")
    mixing.fit_rates(predicted, mixing.TARGETS)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("rates")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 24


def test_unreachable_targets_are_approached_as_a_plain_solver_does(spark):
    draw = np.random.default_rng(6)
    posterior = draw.dirichlet([8, 1, 0.6], 400)
    tokens = draw.integers(1, 900, 400)
    rows = [(int(n), p.tolist()) for n, p in zip(tokens, posterior)]
    predicted = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    _, totals = mixing.fit_rates(predicted, mixing.TARGETS)
    goal, weight = np.array(list(mixing.TARGETS.values())), tokens / tokens.sum()
    wanted = posterior.argmax(axis=1) != 2
    rate = last = wanted.astype(float)
    step = 1 / np.linalg.eigvalsh((posterior * weight[:, None]).T @ posterior)[-1]
    for t in range(60_000):  # plain projected gradient steps with momentum
        ahead = rate + t / (t + 3) * (rate - last)
        last, rate = rate, np.where(wanted, np.maximum(0, ahead - step * (posterior @ ((weight * ahead) @ posterior - goal))), 0)
    best = np.linalg.norm((weight * rate) @ posterior - goal)
    assert np.linalg.norm(totals / tokens.sum() - goal) <= best + 2e-3


def test_unlabelled_good_documents_stay_and_toxic_ones_go(spark):
    draw = random.Random(3)  # made-up prose; the insults are made up for the test too
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.choice([2, 3, 4])))
    prose = lambda: [word() for _ in range(draw.randrange(30, 120))]
    kinds = ["good"] * 280 + ["poor"] * 60 + ["toxic"] * 60
    extra = {"good": [], "poor": ["click!", "here,"], "toxic": ["idiot!", "scum,", "idiot", "scum."]}
    texts = []
    for kind in kinds:
        words = prose() + extra[kind]
        draw.shuffle(words)
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, kind) for i, kind in enumerate(kinds) if i % 2], "doc_id long, domain string")
    kept = {r["doc_id"] for r in mixing.draw_documents(docs, labels).collect()}
    unseen = {kind: {i for i, k in enumerate(kinds) if k == kind and i % 2 == 0} for kind in extra}
    assert unseen["good"] <= kept
    assert not unseen["toxic"] & kept


def test_personal_data_equals_plain_patterns(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    texts = [*ODD, "a@b.com_x@y.zz, é me@x.org.", "1.2.3.4.5.6.7.8 300.1.1.1", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
             "+1 (555) 010-9999 +12 3", "IBAN GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789 and 123-45-6789" + " z" * 60 + " 987-65-4321"]
    found = personal_data.report_spans(documents(spark, texts)).orderBy("doc_id").collect()
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    for row, text in zip(found, texts):
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m[0])]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert "iban" in found[-2]["spans"] and found[-1]["spans"].count("national_id") == 2
    clean = personal_data.redact(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in clean[:7]] == ODD
    assert clean[9]["text"] == "card [CARD] or 4111-1111-1111-1112"


def test_pieces_decode_to_the_text(spark):
    texts = [*ODD, "  two  spaces \n\n line ", "emoji 😀 and ▁ mark", "\r\n\t", "naïve café"]
    model = sentencepiece_codec.read_model()
    encoded = sentencepiece_codec.encode_texts(documents(spark, texts), model)
    decoded = sentencepiece_codec.decode_pieces(encoded, model).orderBy("doc_id").collect()
    assert [r["text"] for r in decoded] == texts
    assert sentencepiece_codec.encode_texts(documents(spark, texts).limit(0), model).count() == 0


def test_shared_prefixes_do_not_change_a_word(spark):
    vocabulary = sentencepiece_codec.Vocabulary(sentencepiece_codec.read_model())
    words = [" the", " then", " thence", " other", " thx", " th"]
    assert vocabulary.segment(words) == {w: vocabulary.segment([w])[w] for w in words}
