"""Sharding, archives and exact search."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import queries, sharding, topk, warc


def test_a_new_shard_only_takes_records(spark):
    rows = spark.range(4000).withColumnRenamed("id", "key")
    old, new = dict.fromkeys(range(7), 1.0), {**dict.fromkeys(range(7), 1.0), 7: 2.0}
    got = rows.select("key", sharding.rendezvous(rows.key, old).alias("a"), sharding.rendezvous(rows.key, new).alias("b")).collect()
    assert all(r.a == r.b or r.b == 7 for r in got)
    assert 0.8 * 4000 / 7 < min(Counter(r.a for r in got).values())
    assert abs(sum(r.b == 7 for r in got) - 4000 * 2 / 9) < 150
    with pytest.raises(ValueError):
        sharding.rendezvous(rows.key, {})


def test_slots_have_no_gaps_with_repeated_and_missing_keys(spark):
    rows = [(k % 50 if k % 3 else None, k % 2, "x") for k in range(600)]
    frame = spark.createDataFrame(rows, "key long, shard int, first string")
    slots = sharding.number_slots(frame, "shard", "key").collect()
    for shard in (0, 1):
        assert sorted(r.slot for r in slots if r.shard == shard) == list(range(300))
    assert sharding.number_slots(frame.limit(0), "shard", "key").count() == 0


def test_document_shards(spark, odd_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.document_shards(spark, odd_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        body = (docs[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 16, zlib.crc32(body))
        assert r.grown_shard in (r.shard, 40) and 0 <= r.shard < 40
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def plain_top(vectors, asked, k):
    def whole(v):
        return [math.floor(256 * float(x)) for x in v]

    good = [(i, whole(v)) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in good:
        if q in asked:
            found = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in good if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(found[:k], 1)]
    return sorted(out)


def test_top_k_equals_all_pairs_with_ties_and_odd_vectors(spark, monkeypatch):
    draw = random.Random(4)
    vectors = [(k, [draw.choice([0.0, 0.0, 0.5, -0.25, 0.0039]) for _ in range(6)]) for k in range(300)]
    vectors += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [1.0] * 6),
                (304, []), (305, [1.0] * 9), (306, [-1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, score int")
    asked = [i for i, _ in vectors if i is not None and i % 7 == 0] + [305]
    want = plain_top([(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v]) for i, v in vectors], asked, 5)
    chosen = frame.where(frame.vec_id.isin(asked))
    assert sorted(map(tuple, topk.top_k(frame, chosen).collect())) == want
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    monkeypatch.setattr(topk, "_SCORES", 500)
    assert sorted(map(tuple, topk.top_k(frame, chosen).collect())) == want
    assert topk.top_k(frame.limit(0), chosen).count() == topk.top_k(frame, chosen.limit(0)).count() == 0
    few = frame.where("vec_id in (7, 8, 9)")
    assert topk.top_k(few, few).count() == 6


def test_nearest_vectors(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    want = plain_top(rows, {i for i, _ in rows if i % 50 == 0}, 5)
    assert sorted(map(tuple, queries.nearest_vectors(spark, odd_dir).collect())) == want


def test_merging_runs_equals_sorting():
    draw = random.Random(5)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(draw.choices(range(30), k=draw.randint(0, 12))) for _ in range(k)]
        merged = list(warc.merge_runs(runs))
        assert merged == [(run, at) for _, run, at in sorted((x, run, at) for run, items in enumerate(runs) for at, x in enumerate(items))]


def test_url_keys():
    assert warc.url_key("https://Blog.Example.com:8080/a/b?q=1#top") == "com,example,blog:8080)/a/b?q=1"
    assert warc.url_key("http://example.com") == "com,example)/"
    assert warc.url_key("urn:page:5") == "urn:page:5"
    assert warc.url_key("http://[broken") == "http://[broken"


def test_archives_with_odd_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_RECORDS", 2)
    long = "é" * 700
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40  # a page that quotes an archive
    pages = [(1, "http://b.org/", long), (2, "http://a.org/x y\r\nz", long), (3, None, long), (4, "", None), (5, "http://a.org/", ""),
             (6, "http://a.org/", "short"), (7, "http://a.org/", "short"), (8, "http://c.org/", tricky), (8, "http://c.org/", tricky), (None, "http://a.org/", "x")]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, stored int")
    rows = warc.archived_captures(frame).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys) and len(rows) == 9
    html = {i: (h or "").encode() for i, _, h in pages}
    for r in rows:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.page_id in (1, 2) else ("response", None))
    assert warc.archived_captures(frame.limit(0)).count() == 0


def test_archived_pages(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    last = {}
    for i, h in sorted(pages.items()):
        last[h] = i
    rows = queries.archived_pages(spark, odd_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        h = pages[r.page_id]
        again = len(h) >= 1000 and last[h] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(h), hashlib.sha1(h).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last[h]) if again else ("response", None))


def test_top_k_of_large_components(spark):
    draw = random.Random(9)
    for size in (30_000, 100_000, 1_000_000, 10.0 ** 9, 10.0 ** 300):
        rows = [(k, [draw.uniform(-size, size) for _ in range(8)]) for k in range(120)]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        asked = [i for i, _ in rows if i % 10 == 0]
        most = (1 << 63) - 1
        want = [(q, rank, i, s) for q, rank, i, s in plain_top(rows, asked, 5)]
        got = sorted(map(tuple, topk.top_k(frame, frame.where("vec_id % 10 = 0")).collect()))
        if max(abs(s) for *_, s in want) <= most:
            assert got == want
        else:  # beyond 64 bits
            assert [s for *_, s in got] == [min(s, most) for *_, s in want]
