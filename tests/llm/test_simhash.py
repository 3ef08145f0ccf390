import random

import numpy as np

from shoplens.llm import queries, simhash
from shoplens.llm.components import connected_components
from tests.llm import brute


def near(a, b):
    return (a ^ b).bit_count() <= 3


def flipped(draw, bits, n):
    for b in draw.sample(range(64), n):
        bits ^= 1 << b
    return bits


def test_every_close_pair_shares_an_upper_pattern():
    draw = random.Random(1)
    masks = [m % (1 << 64) for m in simhash.upper_patterns(3)]
    assert len(masks) == 16 and all(m.bit_count() == 28 for m in masks)
    for _ in range(3000):
        differ = flipped(draw, 0, 3)
        assert any(differ & m == 0 for m in masks)


def test_index_connects_what_all_pairs_connect():
    draw = random.Random(2)
    for size in (1, 2, 5, 70, 900):
        bits = [draw.getrandbits(64) for _ in range(1 + size // 20)]
        while len(set(bits)) < size:
            bits.append(flipped(draw, draw.choice(bits), draw.randint(1, 4)))
        bits = sorted(set(bits))
        links = simhash.group_links(np.array(bits, np.uint64))
        assert len(links) < len(bits)
        assert all(near(bits[a], bits[b]) for a, b in links)
        parts = brute.components(dict(enumerate(bits)), near)
        graph = {k: {k} for k in range(len(bits))}
        for a, b in links:
            merged = graph[a] | graph[b]
            for k in merged:
                graph[k] = merged
        assert {k: min(v) for k, v in graph.items()} == parts


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (2, 1), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(300))
    rows = [(9, None), (8, " \t\n"), (7, "one two"), (6, "ONE  TWO"), (5, text), (4, text), (3, text + " more"), (3, text + " more"),
            (None, text), (2, "alone among these rows here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    marks = {k: brute.simhash(t) for k, (_, t) in enumerate(rows)}
    parts = brute.components(marks, near)
    least = {c: min(rows[k][0] for k in parts if parts[k] == c and rows[k][0] is not None) for c in set(parts.values())}
    assert got == {(rows[k][0], f"{marks[k]:016x}", least[parts[k]]) for k in marks}
    kept = simhash.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 6, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_query_equals_all_pairs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    marks = {r.doc_id: brute.simhash(r.text) for r in docs}
    parts = brute.components(marks, near)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_components(spark, odd_dir).collect()}
    assert got == {k: (f"{marks[k]:016x}", parts[k]) for k in marks}
