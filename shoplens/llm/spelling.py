"""Spelling variants: words one edit apart, grouped under the form that is written most.

Two words are near if one inserted, deleted or replaced code point turns one into the other.  That is so exactly
when their common prefix and common suffix together reach the longer word's length minus one.  Words are laid
out as padded matrices of code points, and whole blocks of them are compared with each other.

Only words that can be near meet in a block.  A word is cut into ``PARTS`` parts; one edit leaves all but one of them
alone, so near words agree in the rest of the word around some part.  Groups of words with the same rest are spread over
the cluster, and a group of more than ``BLOCK`` words is cut into blocks, each pair of which is a task's work of its own.
A pair that agrees around several parts counts at the first of them only.  A task returns for each word how many near
ones it met and the most frequent of them, never the pairs.

Tables grow with the vocabulary, so they are joined by shuffles and none is gathered in Spark's driver to be broadcast.

Null and empty texts have no words.  Repeated rows count again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_text import LOWER, slices, texts
from shoplens.llm.scratch import scratch_tables

PARTS = 3
BLOCK = 512

_SLICE_BYTES = 8 << 20
_COUNTED = 1 << 18
#: Code points compared at a time.
_CELLS = 1 << 22
#: They pad the two sides of a comparison; no text holds them, and they differ.
_PAD, _OTHER_PAD = 0xFFFFFFFF, 0xFFFFFFFE


def count_words(docs: DataFrame, text: str = "text", letters: str = "a-zÀ-ÿ", min_length: int = 7) -> DataFrame:
    """(``word``, ``n``): the runs of ``letters`` of at least ``min_length``, after lower-casing A-Z."""
    runs = re.compile(f"[{letters}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches, 0, _SLICE_BYTES):
            for body in texts(batch.column(0)):
                if body:
                    counts.update(runs.findall(body.translate(LOWER).decode()))
                if len(counts) >= _COUNTED:
                    yield _record(counts)
                    counts.clear()
        yield _record(counts)

    return docs.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _record(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _rests() -> Column:
    """The word without one of its parts, for each part.

    Parts are those of a word of ``base`` letters: this one, or one that lacks a letter of it.  ``limit`` is the
    common suffix from which a pair already agrees around the part before.
    """
    found = []
    for more in (0, 1):
        base = F.char_length("word") - more
        for part in range(PARTS):
            begin, end = (F.floor(base * p / PARTS).cast("int") for p in (part, part + 1))
            rest = F.xxhash64(base, F.lit(part), F.left("word", begin), F.right("word", base - end))
            limit = base - begin if part else base + 2
            found.append(F.struct(rest.alias("rest"), base.alias("base"), limit.cast("int").alias("limit")))
    return F.array(*found)


def _tiles(words: DataFrame, min_length: int) -> DataFrame:
    """Each word once for every pair of blocks in which it can meet near ones: ``tile, crossed, side, base, limit, n, word``."""
    rests = words.select("word", "n", F.explode(_rests()).alias("r")).select("word", "n", "r.*").where(F.col("base") >= min_length)
    groups = rests.groupBy("rest").agg(F.count("*").alias("size")).where("size > 1")
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    placed = rests.join(groups.hint("merge"), "rest").withColumn("blocks", F.ceil(F.col("size") / BLOCK)).withColumn("own", own)
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return met.select(
        F.xxhash64("rest", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
        (F.col("own") > F.col("other")).alias("side"), (F.col("own") != F.col("other")).alias("crossed"),
        "base", "limit", "n", "word",
    )


def _matrix(words: list[str], backwards: bool, width: int) -> np.ndarray:
    """One row of code points for each word, padded to ``width``."""
    body = "".join(w[::-1] for w in words) if backwards else "".join(words)
    out = np.full((len(words), width), _PAD, np.uint32)
    out[np.arange(width) < np.array([len(w) for w in words])[:, None]] = np.frombuffer(body.encode("utf-32-le"), np.uint32)
    return out


def _agree(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many code points from the start each left row has in common with each right row of its tile."""
    right = np.where(right == _PAD, np.uint32(_OTHER_PAD), right)
    return (left[:, :, None] == right[:, None]).argmin(axis=3)


def near_in_tiles(words: list[str], begins: np.ndarray, sizes: np.ndarray, base: np.ndarray, limit: np.ndarray,
                  side: np.ndarray, crossed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word how many near ones it meets, and the first of them (its place in ``words``, or -1).

    A tile is ``sizes`` words from ``begins`` on.
    """
    count, first = np.zeros(len(words), np.int64), np.full(len(words), -1, np.int64)
    # Tiles of like sizes and lengths are compared together.
    steps = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
    order = np.lexsort((base[begins], steps))
    order = order[sizes[order] > 1]
    at = 0
    while at < len(order):
        width = int(base[begins[order[at]]]) + 2
        most = 1 << steps[order[at]]
        together = order[at:at + max(1, _CELLS // (most * most * width))]
        together = together[(steps[together] == steps[order[at]]) & (base[begins[together]] + 2 == width)]
        at += len(together)
        span = int(sizes[together].max())
        place = begins[together][:, None] + np.minimum(np.arange(span), sizes[together][:, None] - 1)
        real = np.arange(span) < sizes[together][:, None]
        picked = [words[k] for k in place.ravel()]
        forwards, backwards = (_matrix(picked, b, width).reshape(*place.shape, width) for b in (False, True))
        length = np.array([len(w) for w in picked]).reshape(place.shape)
        step = max(1, _CELLS // (len(together) * span * width))
        for begin in range(0, span, step):
            rows = slice(begin, begin + step)
            suffix = _agree(backwards[:, rows], backwards)
            longer = np.maximum(length[:, rows, None], length[:, None])
            near = _agree(forwards[:, rows], forwards) + suffix >= longer - 1
            near &= np.minimum(length[:, rows, None], length[:, None]) == width - 2
            near &= (suffix < limit[place][:, rows, None]) & real[:, rows, None] & real[:, None]
            near &= np.where(crossed[place][:, rows, None], side[place][:, rows, None] != side[place][:, None],
                             place[:, rows, None] != place[:, None])
            own = place[:, rows][real[:, rows]]
            count[own] = near.sum(axis=2)[real[:, rows]]
            best = np.take_along_axis(place, near.argmax(axis=2), axis=1)
            first[own] = np.where(near.any(axis=2), best, -1)[real[:, rows]]
    return count, first


def near_words(words: DataFrame, min_length: int = 7) -> DataFrame:
    """(``word``, ``n_near``, ``near``, ``near_n``) of the words that have near ones.

    ``words`` are distinct, with their counts ``n``.  ``near`` is the near word with the largest count, of equal ones the
    smallest in code-point order.
    """
    tiles = _tiles(words, min_length)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", F.desc("n"), "word")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            tile = batch.column("tile").to_numpy()
            last = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            if len(tile) and held and held[-1].column("tile")[-1].as_py() != tile[-1]:
                yield _near(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = [batch.slice(last)]
            elif len(tile) and last:
                yield _near(pa.Table.from_batches([batch.slice(0, last)]))
                held = [batch.slice(last)]
            elif len(tile):
                held.append(batch)
        if held:
            yield _near(pa.Table.from_batches(held))

    met = sorted_tiles.mapInArrow(run, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.near").alias("near"), (-F.col("b.n")).alias("near_n"))


def _near(rows: pa.Table) -> pa.RecordBatch:
    """The words of whole tiles that have near ones there."""
    tile, base, limit, side, crossed, n = (rows.column(c).to_numpy() for c in ("tile", "base", "limit", "side", "crossed", "n"))
    words = rows.column("word").to_pylist()
    begins = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])) if len(tile) else np.zeros(0, int)
    count, first = near_in_tiles(words, begins, np.diff(np.append(begins, len(tile))), base, limit, side, crossed)
    some = np.flatnonzero(count)
    return pa.RecordBatch.from_arrays(
        [pa.array([words[k] for k in some], pa.string()), pa.array(count[some]),
         pa.array([words[k] for k in first[some]], pa.string()), pa.array(n[first[some]], pa.int64())],
        names=["word", "n_near", "near", "near_n"])


def variants(words: DataFrame, *, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """(``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``) of each word of at least that length and count.

    ``words`` are distinct words with their counts ``n``.  A word's ``form`` is its most frequent near word if that is
    written ``times`` as often at least.  ``root`` is where following the forms ends, the word itself if it has none.
    """
    with scratch_tables(words.sparkSession, "spelling") as keep:
        counted = keep(words.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"))
        near = counted.join(near_words(counted, min_length).hint("merge"), "word", "left")
        is_form = F.col("near_n") >= times * F.col("n")
        formed = keep(near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
        roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
        # Each pass doubles the steps taken; counts grow with every step, so there are no circles.
        while True:
            ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
            further = keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
            roots = further.select("word", "root")
            if further.where("moved").isEmpty():
                break
        return formed.join(roots.hint("merge"), "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n").checkpoint()
