"""Find benchmark passages in training texts, and remove the documents that hold them.

Each batch of documents is one shard of the training text.  A shard gets a
suffix array over its words, every suffix of the benchmark items is looked up
in it by binary search, and matches are extended to their full length.  The
array keeps only suffixes that can match: those whose first words all occur in
the benchmark.  Nothing is shuffled, so common passages and hot sources cost no
more than other text.

Words are runs of digits, letters a-z (A-Z is lower-cased first) and non-ASCII
characters.  A window is ``window`` consecutive words of an item; an item with
fewer words is one window as a whole, and an item without words none.

Null texts have no words and are never contaminated.  Benchmark rows without
an id or without text take no part; repeated ids count once.  An empty benchmark
finds nothing.  Input columns pass through untouched, whatever their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow_text import LOWER, slices, texts

#: Benchmark text held by each task at a time; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 16 << 20

#: Bytes of words stay, lower-cased; all others become blanks.
_WORD_BYTES = bytes(
    LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit", T.BinaryType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("words", T.LongType()),
    ]))),
])


class BenchmarkSuffixes:
    """The suffixes of a block of benchmark items, ready for lookups in suffix arrays."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        words = [(item, text.translate(_WORD_BYTES).split()) for item, text in items]
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for _, ws in words for w in ws}))}
        self.items = [item for item, _ in words]
        places: dict[int, dict[tuple[int, ...], list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for n, (_, ws) in enumerate(words):
            ids = [self.vocabulary[w] for w in ws]
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if size else 0):
                places[size][tuple(ids[start:start + size])].append((n, start))
        # By window size: the sorted distinct windows, and the (item, offset) pairs of each.
        self.windows = []
        for size, found in sorted(places.items()):
            rows = sorted(found)
            pairs = [found[row] for row in rows]
            self.windows.append((
                size,
                _keys(np.array(rows, np.int64).reshape(-1, size)),
                np.cumsum([0, *map(len, pairs)]),
                np.array([p for ps in pairs for p in ps], np.int64).reshape(-1, 2),
            ))


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray((rows + 1).astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def search_shard(shard: list[bytes | None], bench: BenchmarkSuffixes) -> list[tuple[int, np.ndarray, list]]:
    """For each text: its number of words, which of them are hit, and each item's longest match."""
    number = bench.vocabulary.get
    parts, lengths = [], []
    for text in shard:
        words = (text or b"").translate(_WORD_BYTES).split()
        ids = np.full(len(words) + 1, -1, np.int64)  # ends with a gap that no match crosses
        ids[:-1] = [number(w, -1) for w in words]
        parts.append(ids)
        lengths.append(len(words))
    ids = np.concatenate(parts) if parts else np.empty(0, np.int64)
    begins = np.cumsum([0, *(n + 1 for n in lengths)])
    # Known words in a row from each position on.
    gaps = np.flatnonzero(ids < 0)
    known = np.repeat(gaps, np.diff(gaps, prepend=-1)) - np.arange(len(ids))
    edges = np.zeros(len(ids) + 1, np.int64)
    found = []
    for size, tests, bounds, pairs in bench.windows:
        suffixes = np.flatnonzero(known >= size)
        keys = _keys(ids[suffixes[:, None] + np.arange(size)]) if len(suffixes) else np.empty(0, f"S{4 * size}")
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, tests, "left"), np.searchsorted(keys, tests, "right")
        for test in np.flatnonzero(high > low):
            at = suffixes[low[test]:high[test]]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
            for item, offset in pairs[bounds[test]:bounds[test + 1]]:
                found.append(np.stack([np.full(len(at), item), at - offset, at, np.full(len(at), size)]))
    hit = np.cumsum(edges[:-1]) > 0
    longest = _longest(np.concatenate(found, axis=1), begins) if found else {}
    return [
        (n, hit[begins[k]:begins[k] + n], [(bench.items[i], s, w) for i, s, w in longest.get(k, [])])
        for k, n in enumerate(lengths)
    ]


def _longest(found: np.ndarray, begins: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Join matches of one item that follow each other word by word; keep each text's longest per item."""
    item, diagonal, at, size = found[:, np.lexsort((found[2], found[1], found[0]))]
    new = np.ones(len(item), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(item)) - 1
    item, start, words = item[first], at[first], at[last] - at[first] + size[last]
    text = np.searchsorted(begins, start, "right") - 1
    order = np.lexsort((start, -words, item, text))
    text, item, start, words = text[order], item[order], start[order], words[order]
    best = np.ones(len(item), bool)
    best[1:] = (np.diff(item) != 0) | (np.diff(text) != 0)
    out: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for t, i, s, w in zip(*(x[best].tolist() for x in (text, item, start, words)), strict=True):
        out[t].append((i, s - int(begins[t]), w))
    return out


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``, one block on the driver at a time."""
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"), F.col(text).cast("binary").alias("body")
    ).where("item is not null and body is not null")
    held = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    n = 1 + held // BLOCK_BYTES
    for block in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("item", "body"), F.lit(n)) == block)
        yield [(r.item, bytes(r.body)) for r in part.distinct().collect()]


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = 10, matches: str = "matches",
) -> DataFrame:
    """``docs`` with one more column: words, bit map of hit words, and each item's longest match."""
    spark = docs.sparkSession
    schema = T.StructType([*docs.schema.fields, T.StructField(matches, MATCHES)])
    out = docs.withColumn(matches, F.lit(None).cast(MATCHES))
    for items in benchmark_blocks(benchmark, item_id, item_text):
        out = out.mapInArrow(_searcher(spark, BenchmarkSuffixes(items, window), docs.columns.index(text)), schema)
    return out


def _searcher(spark: SparkSession, block: BenchmarkSuffixes, text: int):
    shared = spark.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        for batch in slices(batches, text, SHARD_BYTES):
            rows = []
            for (n, hit, items), before in zip(
                search_shard(texts(batch.column(text)), bench), batch.column(batch.num_columns - 1).to_pylist(), strict=True
            ):
                mask = np.packbits(hit)
                items = [{"item_id": i, "start": s, "words": w} for i, s, w in items]
                if before:
                    mask |= np.frombuffer(before["hit"], np.uint8)
                    items = before["items"] + items
                rows.append({"n_words": n, "n_hit": int(np.bitwise_count(mask).sum()), "hit": mask.tobytes(), "items": items})
            column = pa.array(rows, batch.schema.types[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], schema=batch.schema)

    return search


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a benchmark window."""
    found = "matches"
    while found in docs.columns:
        found += "_"
    return match_benchmark(docs, benchmark, matches=found, **options).where(F.size(f"{found}.items") == 0).drop(found)
