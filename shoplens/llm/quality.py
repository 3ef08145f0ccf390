"""Keep documents that read like good ones, by importance resampling.

Two generative models share one set of hashed n-grams: one counts them in documents labelled as good
(the target), the other in the whole corpus (the raw text).  A document's importance is the
log of how much likelier the target model makes it.  Documents are then drawn without replacement in
proportion to their importance: Gumbel noise is added to each log-importance, and the
``k`` highest stay.

``k`` is the number of documents whose log-importance is above the border that best divides the good
and bad among the labelled documents.  The noise is a few units and whole documents differ by
far more, so it decides only between documents near that border.

N-grams are three consecutive bytes of the text, and pairs of neighbouring words reduced to whether the two
are equal, which tells repeated words from running text.  Null and empty texts have no n-grams and an
importance of one.  Equal texts draw equal noise, so copies stay or go together.  Without labels of
both kinds nothing is rejected.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow_text import slices, texts
from shoplens.session import ensure_checkpoint_dir

BUCKETS = 1 << 16
#: Labelled documents that the models and the border are fitted on, at most; chosen by a hash of the id.
LABELLED_ROWS = 20_000

_SLICE_BYTES = 2 << 20
_BINS = 1024


def ngram_buckets(text: bytes) -> np.ndarray:
    """The bucket of each n-gram of a text."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(16)
    words = text.split()
    equal = sum(map(operator.eq, words, words[1:]))
    pairs = np.repeat(np.array([BUCKETS, BUCKETS + 1]), [equal, max(0, len(words) - 1 - equal)])
    return np.concatenate([grams.astype(np.int64), pairs])


@dataclass(frozen=True)
class QualityModel:
    """Log-ratio of target to raw probability for each bucket, and the border on the log-importance."""

    ratios: np.ndarray
    border: float

    def importance(self, text: bytes | None) -> float:
        return float(self.ratios[ngram_buckets(text)].sum()) if text else 0.0


def _noise(text: bytes | None) -> float:
    """Gumbel noise from a hash of the text."""
    return float(-np.log(-np.log(((xxhash.xxh64_intdigest(text or b"", 7) >> 11) + 0.5) / (1 << 53))))


def labelled_sample(labels: DataFrame, doc_id: str, label: str, rows: int) -> DataFrame:
    """(``id``, ``label``) of at most ``rows`` labelled documents, few enough to share with all tasks."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("long").alias("label")).where("id is not null and label is not null")
    return F.broadcast(known.orderBy(F.xxhash64("id"), "id", "label").limit(rows).dropDuplicates(["id"]))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Count n-grams in the target and in all documents, and find the border between good and bad."""
    sample = labelled_sample(labels, doc_id, label, LABELLED_ROWS)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(sample, "id", "left").select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 2), np.int64)
        for batch in slices(batches, 0, _SLICE_BYTES):
            for t, mark in zip(texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                if t:
                    found = np.bincount(ngram_buckets(t), minlength=BUCKETS + 2)
                    counts[0] += found
                    if mark == 1:
                        counts[1] += found
        kind, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(bucket), pa.array(counts[kind, bucket])], names=["kind", "bucket", "n"])

    counts = np.zeros((2, BUCKETS + 2))
    # At most two rows a bucket.
    found = rows.mapInArrow(count, "kind long, bucket long, n long").groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found.kind, found.bucket] = found.n
    chance = (counts + 1) / (counts.sum(axis=1, keepdims=True) + counts.shape[1])
    model = QualityModel(np.log(chance[1]) - np.log(chance[0]), -np.inf)
    marked = weigh(rows.where("label is not null"), model).select("label", "importance").toPandas()
    if marked.label.nunique() < 2:
        return model
    return QualityModel(model.ratios, best_border(marked.importance.to_numpy(), marked.label.to_numpy()))


def best_border(importance: np.ndarray, good: np.ndarray) -> float:
    """The value that misplaces the fewest documents; of a range of such values, the middle."""
    if not len(importance):
        return -np.inf
    order = np.argsort(importance, kind="stable")
    importance, good = importance[order], good[order] == 1
    wrong = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    ends = np.concatenate([[importance[0] - 1], importance, [importance[-1] + 1]])
    width = np.diff(ends)
    at = min(np.flatnonzero(wrong == wrong.min()), key=lambda k: -width[k])
    return float((ends[at] + ends[at + 1]) / 2)


def weigh(docs: DataFrame, model: QualityModel, text: str = "text", importance: str = "importance", draw: str = "draw") -> DataFrame:
    """``docs`` with each document's log-importance, and that with its noise added."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(importance, T.DoubleType()), T.StructField(draw, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at, _SLICE_BYTES):
            found = texts(batch.column(at))
            weights = np.array([shared.value.importance(t) for t in found], np.float64)
            drawn = weights + np.array([_noise(t) for t in found], np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(weights), pa.array(drawn)], names=[*batch.schema.names, importance, draw])

    return docs.mapInArrow(run, schema)


def kth_highest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th highest value, found by counting in ever narrower bins.

    Rows equal to it may make the number at or above it larger than ``k``.
    """
    if k <= 0:
        return np.inf
    low, high, above = *values.agg(F.min(column), F.max(column)).first(), 0
    while low is not None and low < high:
        width = (high - low) / _BINS
        inside = values.where((F.col(column) >= low) & (F.col(column) <= high))
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(_BINS - 1))
        bins = inside.groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if above + b.n >= k:
                low, high = b.low, b.high
                break
            above += b.n
        else:
            return -np.inf
    return -np.inf if low is None else float(low)


def resample(docs: DataFrame, model: QualityModel, text: str = "text") -> tuple[DataFrame, float]:
    """``docs`` with ``importance`` and ``draw``, and the draw from which on documents stay."""
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = weigh(docs.select(F.col(text).alias("text")), model).select("importance", "draw").checkpoint()
    k = drawn.where(F.col("importance") > float(model.border)).count()
    return drawn, kth_highest(drawn, "draw", k)


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``docs`` without those that the resampling leaves out."""
    model = fit(docs, labels, doc_id, text, label)
    _, least = resample(docs, model, text)
    names = ["importance", "draw"]
    while set(names) & set(docs.columns):
        names = [n + "_" for n in names]
    return weigh(docs, model, text, *names).where(F.col(names[1]) >= float(least)).select(*docs.columns)


def quality_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """(``doc_id``, ``importance``, ``kept``) per document."""
    ensure_checkpoint_dir(docs.sparkSession)
    model = fit(docs, labels, doc_id, text, label)
    drawn = weigh(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model).drop("text").checkpoint()
    k = drawn.where(F.col("importance") > float(model.border)).count()
    return drawn.select("doc_id", "importance", (F.col("draw") >= float(kth_highest(drawn, "draw", k))).alias("kept"))
