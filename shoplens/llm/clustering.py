"""Exact k-means over whole-number vectors, kept as dictionaries of subvectors.

Each component is turned into the whole number ``floor(scale * x)``.  Vectors are encoded once, in chunks: the
dimensions are cut into blocks, every block keeps the distinct subvectors that occur in the chunk, and a vector
becomes one code for each block.  A round computes the distances of the distinct subvectors to all centroids
and adds them up by code, so a subvector shared by many vectors costs one computation.

Blocks start with one dimension each.  Neighbours are joined as long as their common dictionary stays small
against the chunk, so copies of one vector end up as a single entry.  A chunk never leaves its task: only sums per
centroid are shuffled, and hot values cost less than others.

Vectors that are null, have another number of components, or hold a null or non-finite one take no part.  Vectors
without an id do.  Repeated rows count as often as they occur.  With fewer vectors than centroids asked for,
every vector is a centroid at first.  All arithmetic is exact; a distance beyond 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.scratch import scratch_tables

#: Distances held at a time: vectors of a chunk times centroids.
_DISTANCES = 1 << 22
#: Sums leave a task in pieces of so many bits, which Spark adds up in 64.
_PIECE_BITS = 40
_MOST = (1 << 63) - 1

Block = tuple[np.ndarray, np.ndarray]


class Clusters(NamedTuple):
    """``assigned`` holds (``vec_id``, ``cluster``, ``distance``), the distance squared; ``centroids`` one list each."""

    assigned: DataFrame
    centroids: list[list[int]]


def encode(vectors: np.ndarray) -> list[Block]:
    """Blocks of neighbouring dimensions: the distinct subvectors, and each vector's place among them."""
    blocks = [(entries[:, None], codes) for entries, codes in (np.unique(c, return_inverse=True) for c in vectors.T)]
    joined = True
    while joined and len(blocks) > 1:
        joined, pairs = False, []
        for at in range(0, len(blocks), 2):
            (first, a), *rest = blocks[at:at + 2]
            if rest:
                second, b = rest[0]
                both, codes = np.unique(a * len(second) + b, return_inverse=True)
                entries = np.hstack([first[both // len(second)], second[both % len(second)]])
                if entries.size <= len(codes):
                    pairs.append((entries, codes))
                    joined = True
                    continue
            pairs += blocks[at:at + 2]
        blocks = pairs
    return blocks


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equally near ones the first, and its squared distance."""
    total, at = 0, 0
    for entries, codes in blocks:
        differ = entries - centroids[:, None, at:at + entries.shape[1]]
        total = total + (differ * differ).sum(axis=2)[:, codes]
        at += entries.shape[1]
    cluster = total.argmin(axis=0)
    return cluster, total[cluster, np.arange(len(cluster))]


def cluster_sums(blocks: list[Block], cluster: np.ndarray, k: int) -> np.ndarray:
    """Each cluster's vectors added up."""
    parts = []
    for entries, codes in blocks:
        times = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
        parts.append(times.astype(entries.dtype) @ entries)
    return np.hstack(parts)


def _whole(values: np.ndarray, wide: bool) -> np.ndarray:
    """Whole numbers held as doubles, as 64-bit ones or, if ``wide``, as Python's."""
    if not wide:
        return values.astype(np.int64)
    return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)


def _chunks(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[tuple[pa.Array, list[Block], np.ndarray]]:
    """Ids, blocks and centroids of each chunk, in a type that holds their distances."""
    exact = np.array(centroids, object)
    far = max(abs(x) for c in centroids for x in c)
    for batch in batches:
        ids, held = batch.column("ids"), batch.column("blocks").to_pylist()
        for row, blocks in enumerate(held):
            own = ids[row].values
            entries = [np.frombuffer(b["entries"]).reshape(-1, b["width"]) for b in blocks]
            most = max(far, *(int(np.abs(e).max()) for e in entries))
            wide = len(centroids[0]) * (2 * most) ** 2 > _MOST
            codes = [np.frombuffer(b["codes"], f"u{len(b['codes']) // len(own)}").astype(np.int64) for b in blocks]
            yield (own, [(_whole(e, wide), c) for e, c in zip(entries, codes, strict=True)],
                   exact if wide else exact.astype(np.int64))


def _encoded(vectors: DataFrame, scale: int, most_rows: int) -> DataFrame:
    """One row for each chunk: the ids, and of each block its width, distinct subvectors and codes."""
    blocks = pa.list_(pa.struct([("width", pa.int32()), ("entries", pa.binary()), ("codes", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, most_rows):
                part = batch.slice(begin, most_rows)
                rows = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                coded = [
                    {"width": entries.shape[1], "entries": entries.tobytes(), "codes": codes.astype(np.min_scalar_type(len(entries))).tobytes()}
                    for entries, codes in encode(np.floor(rows * scale))
                ]
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("vec_id"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([coded], blocks)], names=["ids", "blocks"])

    kind = dict(vectors.dtypes)["vec_id"]
    return vectors.mapInArrow(run, f"ids array<{kind}>, blocks array<struct<width: int, entries: binary, codes: binary>>")


def _moved(chunks: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after one round: the floor of each cluster's mean; one without vectors stays."""
    k, dimensions = len(centroids), len(centroids[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 1), object)
        for _, blocks, at in _chunks(batches, centroids):
            cluster, _ = nearest(blocks, at)
            sums[:, :-1] += cluster_sums(blocks, cluster, k)
            sums[:, -1] += np.bincount(cluster, minlength=k)
        pieces = []
        for place, value in enumerate(sums.ravel().tolist()):
            sign, left, piece = (-1 if value < 0 else 1), abs(value), 0
            while left:
                pieces.append((place, piece, sign * (left & ((1 << _PIECE_BITS) - 1))))
                left, piece = left >> _PIECE_BITS, piece + 1
        columns = list(zip(*pieces, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["place", "piece", "value"])

    parts = chunks.mapInArrow(run, "place bigint, piece bigint, value bigint").groupBy("place", "piece").agg(F.sum("value").alias("value"))
    sums = [0] * (k * (dimensions + 1))
    for r in parts.collect():  # a few for each component of a centroid
        sums[r.place] += r.value << (_PIECE_BITS * r.piece)
    rows = [sums[c * (dimensions + 1):(c + 1) * (dimensions + 1)] for c in range(k)]
    return [[x // n for x in total] if n else old for (*total, n), old in zip(rows, centroids, strict=True)]


def _assigned(chunks: DataFrame, centroids: list[list[int]], kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks, at in _chunks(batches, centroids):
            cluster, distance = nearest(blocks, at)
            fits = pa.array([d if d <= _MOST else None for d in distance.tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), fits], names=["vec_id", "cluster", "distance"])

    return chunks.mapInArrow(run, f"vec_id {kind}, cluster int, distance bigint")


def k_means(
    vectors: DataFrame, k: int = 8, rounds: int = 10, *, dimensions: int = 64, seed: int = 3, scale: int = 1024,
    vec_id: str = "vec_id", embedding: str = "embedding",
) -> Clusters:
    """``k`` clusters after ``rounds`` rounds, from the vectors with the smallest SHA-256 of ``<seed>:<id>``."""
    spark = vectors.sparkSession
    usable = (F.size(embedding) == dimensions) & F.forall(
        embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf")))
    kept = vectors.where(usable).select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    kind = dict(kept.dtypes)["vec_id"]
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "vector").limit(k).collect()
    centroids = [[int(x) for x in np.floor(np.array(r.vector) * scale)] for r in first]
    if not centroids:
        return Clusters(spark.createDataFrame([], f"vec_id {kind}, cluster int, distance bigint"), [])
    with scratch_tables(spark, "vector-chunks") as keep:
        chunks = keep(_encoded(kept, scale, max(1, _DISTANCES // k)))
        for _ in range(rounds):
            moved = _moved(chunks, centroids)
            if moved == centroids:  # so would all later rounds leave them
                break
            centroids = moved
        return Clusters(_assigned(chunks, centroids, kind).checkpoint(), centroids)
