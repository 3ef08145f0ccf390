"""Exact nearest vectors by integer inner product, term at a time.

Each component is turned into the whole number ``floor(scale * x)``.  A batch of vectors
is held as postings: for every dimension, the rows with a weight there.  A query walks
through its own dimensions, adding weight times postings into a dense array of scores, and
the best ``k`` of each batch are merged over all tasks.  Every query meets every vector,
so results are exact.

Queries are taken in blocks of bounded size, each shared with all tasks for one pass over the
vectors.  Vectors that are null or hold a null or non-finite component take no part, and
neither do rows without an id.  Vectors of different lengths meet in their common dimensions.
Scores are added up exactly, however large; one beyond 64 bits counts as the largest or smallest such number.
Rows with the query's id are its own and never among its results; equal scores
go to the smaller id first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries shared with every task at a time.
QUERY_BLOCK = 2048
_SCORES = 1 << 22
_MOST = (1 << 63) - 1


def whole_weights(vectors: DataFrame, vec_id: str, embedding: str, scale: int = 256) -> DataFrame:
    """(``id``, ``weights``) of the vectors that take part; the weights' floors are the whole numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & finite).select(
        F.col(vec_id).alias("id"), F.transform(embedding, lambda x: x.cast("double") * scale).alias("weights"))


class Postings:
    """For each dimension: the rows with a weight there, and the weights."""

    def __init__(self, rows: pa.ListArray):
        sizes = np.diff(rows.offsets.to_numpy())
        weights = np.floor(rows.flatten().to_numpy())
        row = np.repeat(np.arange(len(rows)), sizes)
        term = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row, term, weights = (x[weights != 0] for x in (row, term, weights))
        order = np.argsort(term, kind="stable")
        self.size, self.rows, self.weights = len(rows), row[order], weights[order]
        self.most = int(np.abs(weights).max(initial=0.0))
        self.bounds = np.searchsorted(term[order], np.arange(sizes.max(initial=0) + 1))

    def of(self, term: int) -> tuple[np.ndarray | slice, np.ndarray]:
        if term + 1 >= len(self.bounds):
            return slice(0, 0), self.weights[:0]
        at = slice(self.bounds[term], self.bounds[term + 1])
        return slice(None) if at.stop - at.start == self.size else self.rows[at], self.weights[at]


def _whole(weights: np.ndarray, kind: type) -> np.ndarray:
    """Whole numbers held as doubles, in a type that their products fit; Python's own for the largest."""
    return np.array([int(w) for w in weights], object) if kind is object else weights.astype(kind)


def scores(queries: Postings, vectors: Postings) -> np.ndarray:
    """Inner products of all queries (rows) with all vectors (columns)."""
    terms = min(len(queries.bounds), len(vectors.bounds)) - 1
    bound = queries.most * vectors.most * max(terms, 1)
    kind = np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 62 else object
    out = np.zeros((queries.size, vectors.size), kind)
    for term in range(terms):
        (at, own), (to, weights) = queries.of(term), vectors.of(term)
        product = np.multiply.outer(_whole(own, kind), _whole(weights, kind))
        if isinstance(at, slice) and isinstance(to, slice):
            out[at, to] += product
        elif isinstance(at, slice):
            out[:, to] += product
        elif isinstance(to, slice):
            out[at] += product
        else:
            out[np.ix_(at, to)] += product
    return out


def best(found: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest scores; equal scores prefer the earlier column.

    ``own`` marks the (row, column) pairs that do not count.
    """
    k = min(k, found.shape[1])
    lowest = found.min(initial=0) - 1
    found = found.copy()
    found[own[0], own[1]] = lowest
    last = np.partition(found, -k, axis=1)[:, -k, None]
    chosen = found > last
    # Of the scores equal to the last one, as many as are left to choose.
    equal = found == last
    chosen |= equal & (equal.cumsum(axis=1) <= k - chosen.sum(axis=1, keepdims=True))
    return np.nonzero(chosen & (found != lowest))


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, *,
    vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256,
) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` best vectors of each query."""
    spark = vectors.sparkSession
    every = whole_weights(vectors, vec_id, embedding, scale)
    asked = whole_weights(queries, vec_id, embedding, scale)
    kind = dict(every.dtypes)["id"]
    n = 1 + asked.count() // QUERY_BLOCK
    parts = []
    for block in range(n):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(n)) == block).dropDuplicates(["id"]).toArrow()
        parts.append(every.mapInArrow(_search(spark.sparkContext.broadcast(rows), k), f"query_id {kind}, vec_id {kind}, score bigint"))
    found = reduce(DataFrame.union, parts)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value.combine_chunks()
        if not asked.num_rows:
            return
        query_ids = asked.column("id").combine_chunks()
        queries = Postings(asked.column("weights").combine_chunks())
        places = {q: row for row, q in enumerate(query_ids.to_pylist())}
        step = max(k + 1, _SCORES // len(query_ids))
        for batch in batches:
            batch = batch.sort_by("id")
            for begin in range(0, batch.num_rows, step):
                part = batch.slice(begin, step)
                ids = part.column("id")
                own = [(places[i], at) for at, i in enumerate(ids.to_pylist()) if i in places]
                found = scores(queries, Postings(part.column("weights")))
                row, column = best(found, np.array(own, np.int64).reshape(-1, 2).T, k)
                yield pa.RecordBatch.from_arrays(
                    [query_ids.take(pa.array(row)), ids.take(pa.array(column)), pa.array([min(max(s, -_MOST - 1), _MOST) for s in found[row, column].tolist()], pa.int64())],
                    names=["query_id", "vec_id", "score"])

    return run
