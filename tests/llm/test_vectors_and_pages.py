"""Operators on embeddings and web pages, compared with plain versions.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import embedding_dedup, nearest_vectors, url_filter, warc
from quarry.llm.tables import stored

ODD_VECTORS = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] + [0.0] * 6, [float("inf")] * 8]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, near int")


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(3)
    centers = draw.standard_normal((40, 8))
    x = np.concatenate([centers[draw.integers(0, 40, 400)] + 0.1 * draw.standard_normal((400, 8)), draw.standard_normal((200, 8))])
    return np.concatenate([x, x[:20]])


def test_neighbours_reach_nine_in_ten(spark, points):
    found = nearest_vectors.nearest_neighbours(vectors(spark, points.tolist() + ODD_VECTORS), F.col("id") % 10 == 0).collect()
    hits = 0
    for q in range(0, len(points), 10):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(points)), distance))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert [r[2] for r in own] == pytest.approx([distance[r[1]] for r in own])
        hits += len({r[1] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * len(points)


def test_few_vectors_return_all_candidates(spark):
    found = nearest_vectors.nearest_neighbours(vectors(spark, [[1.0], [1.0], [3.0]]), F.col("id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(found)] == [(1, 1, 0.0), (2, 2, 2.0)]
    assert nearest_vectors.nearest_neighbours(vectors(spark, ODD_VECTORS), F.col("id") == 0).count() == 0


def test_linked_embeddings_equal_brute_force(spark, points):
    found = {r["vec_id"]: r for r in embedding_dedup.link_vectors(vectors(spark, points.tolist() + ODD_VECTORS)).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    true = linked.sum() - len(points)
    got = sum(r["n_links"] for r in found.values())
    assert 0.98 * true <= got <= true
    assert all(found[i]["n_links"] <= linked[i].sum() - 1 for i in range(len(points)))
    for i in range(20):
        assert found[600 + i]["component_id"] == found[i]["component_id"]
    for i in range(len(points), len(points) + len(ODD_VECTORS)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_urls_follow_rules_and_the_list(spark):
    urls = {
        "HTTP://Example.NET/en/x?q": ("example.net", "/en/x", "example.net/en/", "allow"),
        "http://a.example.net/fr/": ("a.example.net", "/fr/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://w.example.com/de/1#a": ("w.example.com", "/de/1", "example.com/de/", "block"),
        "http://my.casino.org/fr/a": ("my.casino.org", "/fr/a", "org/fr/", "allow"),
        "http://my.casino.org": ("my.casino.org", "", None, "block"),
        "http://org?x://y": ("org", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)], "page_id long, url string, key string")
    found = url_filter.judge_urls(pages, F.col("key").contains("casino")).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), F.col("key").contains("casino")).count() == 0


def test_the_cascade_makes_no_error(spark):
    keys = stored(spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed")), "keys")
    levels = url_filter.build_cascade(keys)
    assert len(levels) > 1
    assert keys.where(url_filter.is_listed(F.col("key"), levels) != F.col("listed")).isEmpty()


def test_archives_return_every_page(spark, scratch_dir):
    html = [None, "", "short", "short", "é" * 600, "é" * 600, "é" * 600, "x" * 999, "x" * 999]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i}\r\nX: y", t, "p") for i, t in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    archives = stored(warc.write_archives(warc.mark_revisits(pages), scratch_dir), "archives")
    found = {r["page_id"]: r for r in warc.read_archives(archives, scratch_dir).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        keeper = 6 if i in (4, 5) else None
        assert found[i]["payload_digest"] == hashlib.sha1(payload).hexdigest() and found[i]["payload_bytes"] == len(payload)
        assert (found[i]["record_type"], found[i]["refers_to"]) == ("revisit" if keeper else "response", keeper)
        assert found[i]["payload"] == (None if keeper else payload)


def test_damaged_records_are_refused():
    headers = {"WARC-Record-ID": "<urn:page:1>", "WARC-Block-Digest": warc.digest_header(hashlib.sha1(b"text"))}
    packed = warc.frame_record(headers, b"text")
    assert [warc.parse_record(r)[1] for r in warc.members(io.BytesIO(packed * 2))] == [b"text"] * 2
    with pytest.raises(ValueError, match="ends within"):
        list(warc.members(io.BytesIO(packed[:-9])))
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(zlib.decompress(packed, 31).replace(b"\r\n\r\ntext", b"\r\n\r\ntest"))
