"""Near-duplicate documents by SimHash, found through a hierarchical index in Gray order.

A text's fingerprint has one bit for each bit of a 64-bit hash: set if more than
half of its shingles' hashes have it.  Two fingerprints are linked when at most
three bits differ, and documents in one connected component are near-duplicates.

The index factors out shared bits.  Its uppermost nodes hold fingerprints that agree
in 28 of the 64 bits: three differences leave one of four 16-bit blocks alone, and
one of four 12-bit blocks of the rest, so any linked pair meets in one of 16
such patterns.  These nodes are spread over the cluster.  Inside a node the fingerprints
are sorted by Gray rank, which puts those with few differences side by side, and
every 64 neighbours get a parent holding the bits they share.  The search goes down
pairs of nodes and drops a pair once the shared bits differ in more than three places.

Only links that join two so far separate sets are reported, so a node with ``n``
fingerprints gives fewer than ``n`` links.  Equal fingerprints are one entry of the index.

Null and blank texts have the fingerprint zero and are linked like any other.  A text of
fewer words than a shingle is one shingle.  Documents without an id get a fingerprint and,
as the smallest id reachable, that of the documents they are linked to (null if none has one).
Repeated ids give repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.arrow_text import LOWER, slices, texts
from shoplens.llm.components import connected_components
from shoplens.llm.sharing import shared_when_small
from shoplens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

_FAN_OUT = 64
_SLICE_BYTES = 8 << 20


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    begins = [0, *ends[:n - 1].tolist()]
    last = (ends[shingle_words - 1:] - 1).tolist() if len(words) >= shingle_words else [len(joined)]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.fromiter(
            (digest(joined[a:b], SEED) for a, b in zip(begins[at:at + (1 << 16)], last[at:at + (1 << 16)], strict=True)), ">u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``bits``): each document's fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, _SLICE_BYTES):
            bits = np.array([fingerprint(t, shingle_words) for t in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"doc_id {dict(narrow.dtypes)['doc_id']}, bits bigint")


def upper_patterns(max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks such that two fingerprints within ``max_bits`` of each other agree on one of them at least."""
    blocks = max_bits + 1
    masks = []
    for places in np.array_split(np.arange(64), blocks):
        rest = np.setdiff1d(np.arange(64), places)
        for more in np.array_split(rest, blocks):
            mask = sum(1 << int(k) for k in (*places, *more))
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


class _Sets:
    """Which entries of one node are connected so far, by the number of the set that each is in."""

    def __init__(self, size: int):
        self.of = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            apart = self.of[a] != self.of[b]
            a, b = a[apart], b[apart]
            if len(a):
                self.links.append((int(a[0]), int(b[0])))
                self.of[self.of == self.of[b[0]]] = self.of[a[0]]


def group_links(bits: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Pairs of positions that connect all fingerprints of one node that are within reach of each other.

    ``bits`` is sorted by Gray rank.  Each level of the index keeps, for every 64 nodes of the
    level below, which bits they share and their values.
    """
    levels = [(bits, np.full(len(bits), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        values, shared = levels[-1]
        starts = np.arange(0, len(values), _FAN_OUT)
        ones, zeros = np.bitwise_and.reduceat(values & shared, starts), np.bitwise_and.reduceat(~values & shared, starts)
        levels.append((ones, ones | zeros))
    sets = _Sets(len(bits))
    pairs = [(len(levels) - 1, 0, 0)]
    while pairs:
        level, a, b = pairs.pop()
        span = _FAN_OUT ** level
        first = sets.of[a * span]
        if (sets.of[a * span:(a + 1) * span] == first).all() and (sets.of[b * span:(b + 1) * span] == first).all():
            continue  # all connected already
        values, shared = levels[level - 1]
        below = [np.arange(k * _FAN_OUT, min((k + 1) * _FAN_OUT, len(values))) for k in (a, b)]
        differ = (values[below[0]][:, None] ^ values[below[1]]) & shared[below[0]][:, None] & shared[below[1]]
        x, y = np.nonzero(np.bitwise_count(differ) <= max_bits)
        x, y = below[0][x], below[1][y]
        once = x <= y
        x, y = x[once], y[once]
        if level == 1:
            sets.join(x[x < y], y[x < y])
        else:
            pairs += [(level - 1, int(i), int(j)) for i, j in zip(x, y, strict=True)]
    return sets.links


def fingerprint_links(entries: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between the ``node`` values of entries whose distinct ``bits`` are close.

    Following them connects exactly the entries that are connected by pairs within ``max_bits``.
    """
    masks = upper_patterns(max_bits)
    kind = dict(entries.dtypes)["node"]
    ranked = entries.select("node", "bits", _gray_rank(F.col("bits")).alias("gray"))
    spread = ranked.select(
        "node", "bits", "gray",
        F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "pattern"),
    )
    spread = spread.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "gray")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            mask, pattern = batch.column("mask").to_numpy(), batch.column("pattern").to_numpy()
            cut = np.flatnonzero((mask != mask[-1]) | (pattern != pattern[-1])) if batch.num_rows else []
            if len(cut):  # all but the last node are complete
                yield from _node_links([*held, batch.slice(0, cut[-1] + 1)], max_bits)
                held = [batch.slice(cut[-1] + 1)]
            elif batch.num_rows:
                if held and (held[-1].column("mask")[-1], held[-1].column("pattern")[-1]) != (batch.column("mask")[0], batch.column("pattern")[0]):
                    yield from _node_links(held, max_bits)
                    held = []
                held.append(batch)
        if held:
            yield from _node_links(held, max_bits)

    return spread.select("mask", "pattern", "bits", "node").mapInArrow(run, f"a {kind}, b {kind}")


def _gray_rank(bits):
    """Rank of a 64-bit number in the reflected Gray code: each bit added to all bits above it."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _node_links(batches: list[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (mask, pattern)."""
    table = pa.Table.from_batches(batches)
    mask, pattern, bits = (table.column(k).to_numpy() for k in ("mask", "pattern", "bits"))
    bits = bits.view(np.uint64)
    new = np.ones(len(mask), bool)
    new[1:] = (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(mask)))
    pairs = first[sizes == 2]
    pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits]
    a, b = pairs.tolist(), (pairs + 1).tolist()
    for begin, size in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        for x, y in group_links(bits[begin:begin + size], max_bits):
            a.append(begin + x)
            b.append(begin + y)
    nodes = table.column("node").combine_chunks()
    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(k, pa.int64())) for k in (a, b)], names=["a", "b"])


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) per document: 16 hex digits and the smallest id reachable."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    # Entries are named by their fingerprint, as documents without an id have one too.
    entries = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(entries.select("bits", F.col("bits").alias("node")), max_bits)
    parts = connected_components(links, "a", "b")
    linked = entries.join(parts, entries.bits == parts.node, "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(least, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest id stays.

    Of rows with one id, one stays.  Documents without an id all stay, as nothing can name them.
    """
    found = near_duplicates(docs, doc_id, text, **options)
    later = found.where("doc_id != component_id").select(F.col("doc_id").alias("_later")).distinct().checkpoint()
    first = docs.join(shared_when_small(later), docs[doc_id] == later["_later"], "left_anti")
    place = "_copy"
    while place in docs.columns:
        place += "_"
    same_id = Window.partitionBy(doc_id).orderBy(doc_id)
    return first.withColumn(place, F.row_number().over(same_id)).where(
        (F.col(place) == 1) | F.col(doc_id).isNull()).select(*docs.columns)
