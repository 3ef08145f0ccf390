import os

import pandas as pd

from shoplens.llm import decontamination, queries
from tests.llm import brute

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(7, PASSAGE), (8, "Zürich! short, item"), (9, ""), (10, None), (None, PASSAGE), (11, PASSAGE), (11, PASSAGE),
         (12, "again again again again again again again again again again again")]
DOCS = [
    (1, "x " + PASSAGE.upper().replace(" ", ", ") + " y"), (2, "two three four five six seven eight nine ten"),
    (3, "a zürich short item, short ITEM zürich short item"), (4, None), (5, ""), (None, PASSAGE),
    (6, "again " * 40), (7, PASSAGE[:-7] + " and then " + PASSAGE), (7, PASSAGE[:-7] + " and then " + PASSAGE),
    (8, "word " * 30_000 + PASSAGE),
]


def as_rows(frame):
    return sorted((str(r.doc_id), r.matches.n_words, r.matches.n_hit, sorted({i.item_id for i in r.matches["items"]}))
                  for r in frame.collect())


def wanted(docs, items):
    return sorted((str(i), *brute.benchmark_hits([(i, t)], items)[i]) for i, t in docs)


def test_matches_equal_a_plain_search(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = wanted(DOCS, ITEMS)
    assert as_rows(decontamination.match_benchmark(docs, bench)) == want
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)  # a benchmark searched in several passes
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 100)
    assert as_rows(decontamination.match_benchmark(docs, bench)) == want


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "ten eleven twelve, " + PASSAGE + " one two")], "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    (item,) = decontamination.match_benchmark(docs, bench).first().matches["items"]
    assert (item.item_id, item.start, item.words) == ("7", 3, 12)


def test_removal_keeps_columns_and_clean_rows(spark):
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in DOCS], "doc_id long, text string, matches string, item_id long")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, bench)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]
    assert decontamination.remove_contaminated(docs, bench.limit(0)).count() == len(DOCS)
    assert decontamination.remove_contaminated(docs.limit(0), bench).count() == 0


def test_query_on_odd_tables(spark, odd_dir):
    got = queries.benchmark_matches(spark, odd_dir).toPandas().set_index("doc_id")
    docs = pd.read_parquet(os.path.join(odd_dir, "documents.parquet"))
    items = pd.read_parquet(os.path.join(odd_dir, "benchmark.parquet"))
    docs = docs.sort_values("n_chars").head(500)
    want = brute.benchmark_hits(zip(docs.doc_id, docs.text, strict=True), list(zip(items.item_id, items.text, strict=True)))
    for doc_id, (n_words, n_hit, found) in want.items():
        row = got.loc[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert row.items_sha256 == brute.sha256(",".join(found))
