"""Score texts for toxicity without holding the mention of a group against them.

A logistic model adds up a weight for each distinct word of a text that speaks for toxicity, and for word
beginnings that several of its words share, as insults are inflected and compounded.  Labels alone would teach it
that words for groups of people are toxic wherever insults are aimed at those groups.  So each labelled
text that names a group is also read with the group swapped for another, and the difference
between the two scores is penalised: the weights of these words move together, towards
what neutral mentions bear out.

Words are runs of digits, letters a-z (A-Z is lower-cased first) and non-ASCII characters.  Null and empty
texts get the score of a text without any known word.  Without labels of both kinds every text gets the share of toxic labels (0 without any).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Container, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_text import LOWER, slices, texts
from shoplens.llm.quality import labelled_sample

#: Words that name groups of people; any of them may stand in for another.
IDENTITY_TERMS = (
    "women", "men", "woman", "man", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
    "muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "gay", "lesbian", "straight", "bisexual", "transgender",
    "black", "white", "asian", "latino", "african", "european", "american", "mexican", "chinese", "immigrants", "refugees",
    "disabled", "deaf", "blind", "old", "young",
)
#: Labelled documents that the model is trained on, at most; chosen by a hash of the id.
LABELLED_ROWS = 10_000
#: Words and beginnings with a weight, at most: those that speak most clearly for toxicity.
WEIGHTED = 4000
#: Standard errors by which a word must be more frequent in toxic texts.
CLEARLY = 4.0
PREDICT_FROM = 0.3

_GROUPS = frozenset(t.encode() for t in IDENTITY_TERMS)
_WORD_BYTES = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SLICE_BYTES = 4 << 20


def traits(text: bytes | None, known: Container[bytes] | None = None) -> list[bytes]:
    """The text's distinct words, and each beginning of 5 to 8 bytes with how many words share it: ``idiot*2`` for two or more.

    Words that name groups have no beginnings, as those would carry weight that no swap of groups evens out.
    With ``known``, only those in it.
    """
    words = set((text or b"").translate(_WORD_BYTES).split())
    shared = Counter(w[:size] for size in (5, 6, 7, 8) for w in words - _GROUPS if len(w) > size and (known is None or w[:size] + b"*1" in known))
    found = [*words, *(b"%b*%d" % (begin, n) for begin, times in shared.items() for n in range(1, min(times, 3) + 1))]
    return found if known is None else [t for t in found if t in known]


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[bytes, float]

    def score(self, text: bytes | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[t] for t in traits(text, self.weights)))))


def train(
    rows: Sequence[Collection[bytes]], toxic: Sequence[int], identity_terms: Sequence[str] = IDENTITY_TERMS,
    swap_penalty: float = 1.0, ridge: float = 0.1, steps: int = 400,
) -> ToxicityModel:
    """Fit the weights by gradient descent on log-loss, squared weights and squared score changes under swaps."""
    y = np.array(toxic, np.float64)
    if not len(y) or y.min() == y.max():
        share = float(np.clip(y.mean() if len(y) else 0, 1e-9, 1 - 1e-9))
        return ToxicityModel(float(np.log(share / (1 - share))), {})
    features = sorted({t for row in rows for t in row})
    groups, number = {t.encode() for t in identity_terms}, {w: k for k, w in enumerate(features)}
    held = [[number[t] for t in row] for row in rows]
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    column = np.array([k for h in held for k in h], np.int64)
    # A swap takes one group's weight from a score and adds another's: as many times as texts name the first.
    named = np.array([number[g] for g in sorted(groups) if g in number], np.int64)
    mentions = np.bincount(column, minlength=len(features))[named].astype(np.float64)
    weights, bias = np.zeros(len(features)), float(np.log(y.mean() / (1 - y.mean())))
    moment, spread = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row, weights[column], len(y))
        error = 1 / (1 + np.exp(-z)) - y
        gradient = np.bincount(column, error[row], len(features)) + ridge * weights
        if len(named) > 1:
            own = weights[named]
            pull = mentions * (own - own.mean()) + (mentions.sum() * own - mentions @ own) / len(named)
            gradient[named] += 2 * swap_penalty * pull
        gradient = np.append(gradient, error.sum())
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        move = 0.05 * moment / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return ToxicityModel(bias, dict(zip(features, weights.tolist(), strict=True)))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on the documents of a bounded sample of ``labels``."""
    sample = labelled_sample(labels, doc_id, label, LABELLED_ROWS)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(sample, "id").select("text", "label")
    every = b""  # stands in each text, so it counts the texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, _SLICE_BYTES):
            for_label = [Counter(), Counter()]
            for t, mark in zip(texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                for_label[mark].update([every, *traits(t)])
            names = list(for_label[0] | for_label[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), *(pa.array([c[w] for w in names], pa.int64()) for c in for_label)], names=["trait", "clean", "toxic"])

    counts = rows.mapInArrow(count, "trait binary, clean long, toxic long").groupBy("trait").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    clean, toxic = (counts.where(F.col("trait") == F.lit(every)).first() or (0, 0, 0))[1:]
    known = set(_GROUPS)
    if clean and toxic:
        share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
        error = F.sqrt(share * (1 - share) * (1 / clean + 1 / toxic))
        clear = counts.withColumn("lead", F.try_divide(F.col("toxic") / toxic - F.col("clean") / clean, error))
        top = clear.where((F.col("lead") >= CLEARLY) & (F.col("toxic") >= 3)).orderBy(F.desc("lead"), "trait").limit(WEIGHTED)
        known |= {bytes(r.trait) for r in top.collect()}
    # A beginning that only counts from the second word on is looked up by its first.
    known |= {t[:-1] + b"1" for t in known if t[-2:-1] == b"*"}

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, _SLICE_BYTES):
            found = [traits(t, known) for t in texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.binary())), batch.column(1)], names=["traits", "label"])

    picked = rows.mapInArrow(pick, "traits array<binary>, label long").toArrow()
    return train(picked.column("traits").to_pylist(), picked.column("label").to_pylist())


def score_texts(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``score``, ``predicted``) per document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, _SLICE_BYTES):
            scores = [shared.value.score(t) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scored = narrow.mapInArrow(run, f"doc_id {dict(narrow.dtypes)['doc_id']}, score double")
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))
