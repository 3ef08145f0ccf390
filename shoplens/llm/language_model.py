"""Score texts with a backoff model of words, word pairs and word triples, learnt from the corpus itself.

The model is a weighted automaton.  Its states are contexts: the last two words read, the last one,
the beginning of a text, or none (the root).  A word that followed a context in training has an arc
of its own there.  For any other word the state's failure arc leads to the next shorter context, and
in the end to the root, which has an arc for every word.  One pass over a text from left to right
carries the state along and adds up the log-probabilities of the arcs taken.  As a state is known from the
last two words, a block of texts is read in many places side by side, each from two words before.

With ``c`` for counts in training texts, ``N`` training tokens and ``V`` different ones:

* root arc of w: ``(c(w) + 0.1) / (N + 0.1 (V + 1))``, also for a word never seen
* failure arc of h: ``e(c(h))``, how likely something new follows a context seen that often
* own arc of w in h: ``(1 - e(c(h))) c(h w) / c(h) + e(c(h)) p(w | shorter context)``

so the arcs of each state add up to one.  ``e`` is learnt by leaving each training token out in turn: of those
whose context is then still there ``m`` times, it is the share whose word is not seen after it any more.
Counts of ``m`` are taken together between powers of two, for pairs and triples apart.

A model of a large corpus fits no single machine.  The texts are cut into blocks of about
half a million tokens; each block lists its distinct words, pairs and triples by 64-bit hash, with
their counts; counts are added up for each range of hashes and come back to the blocks
that asked, and each block builds the part of the automaton that its own texts can reach.  A word,
pair or triple is one entry per block however often it occurs, so frequent ones overload no task.

Tokens are words between white space, A-Z lower-cased, then one end token per text.  Null and blank
texts have only the end token.  Texts whose ``training`` flag is null are not learnt from.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_text import LOWER, slices, texts
from shoplens.llm.scratch import scratch_tables
from shoplens.session import arrow_batch_rows, shuffles_freed

BLOCK_TOKENS = 1 << 19
#: Distinct words, pairs or triples that one task adds up, about.
RANGE_KEYS = 1 << 21
#: Tokens that one automaton is built for.
READ_TOKENS = 1 << 16
#: Tokens that are read one after the other in each place.
_STRETCH = 16
#: Words that a state depends on.
_MEMORY = 2
#: Blocks that a task takes at a time to list their keys; each holds several MB.
_BLOCKS_AT_ONCE = 8

_END = b""  # no word is empty
_START = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 4 << 20
#: Powers of two that tell apart how often a context was seen.
_CLASSES = 64


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, as most of them compress well that way."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type | str) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _joined(left: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a context followed by a word."""
    return (left * np.uint64(0xC2B2AE3D27D4EB4F) ^ (word >> np.uint64(29))) * np.uint64(0x165667B19E3779F9) + word


def _before(values: np.ndarray, begins: np.ndarray, first) -> np.ndarray:
    """For each token the value of the one before it; ``first`` where a text begins."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[begins] = first
    return out


def _blocks(batches: Iterator[pa.RecordBatch], most_tokens: int) -> Iterator[pa.RecordBatch]:
    """Blocks of (doc_id, training, text) rows: token numbers, and the hash of each numbered word."""
    made = itertools.count()
    parts: list[pa.RecordBatch] = []
    numbers: dict[bytes, int] = {}
    tokens: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        lists = [pa.array([column.to_pylist()], pa.list_(column.type)) for column in (rows.column(0), rows.column(1))]
        sizes = pa.array([[len(t) for t in tokens]], pa.list_(pa.int64()))
        name = f"{TaskContext.get().partitionId()}-{next(made)}"
        return pa.RecordBatch.from_arrays(
            [pa.array([name]), *lists, sizes, pa.array([_packed(np.concatenate(tokens))]), pa.array([_packed(hashes)])],
            names=["block", "doc_ids", "training", "sizes", "tokens", "words"])

    held = 0
    for batch in slices(batches, 2, _SLICE_BYTES):
        if not numbers:
            numbers = defaultdict(itertools.count().__next__)
        for text in texts(batch.column(2)):
            words = (text or b"").translate(LOWER).split()
            words.append(_END)
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            held += len(words)
        parts.append(batch.select([0, 1]))
        if held >= most_tokens:
            yield block()
            parts, numbers, tokens, held = [], {}, [], 0
    if parts:
        yield block()


class Block:
    """One block's tokens, and the hashes of the words, pairs and triples that end with each."""

    def __init__(self, row: dict):
        self.sizes = np.array(row["sizes"], np.int64)
        self.tokens = _unpacked(row["tokens"], np.int32)
        self.words = _unpacked(row["words"], np.uint64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.training = np.repeat(np.array([bool(t) for t in row["training"]], bool), self.sizes)

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys of that length, and for each token the place of its key among them.

        A text's first token ends no triple; its place is -1.
        """
        if length == 1:
            order = np.argsort(self.words)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            return self.words[order], place[self.tokens]
        hashes = self.words[self.tokens]
        pairs = _joined(_before(hashes, self.begins, _START), hashes)
        if length == 2:
            return np.unique(pairs, return_inverse=True)
        later = np.ones(len(hashes), bool)
        later[self.begins] = False
        triples, found = np.unique(_joined(_before(pairs, self.begins, 0), hashes)[later], return_inverse=True)
        place = np.full(len(hashes), -1)
        place[later] = found
        return triples, place


def _requests(length: int, bits: int):
    """Each block's keys of one length and their training counts, cut into ``2 ** bits`` ranges of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                keys, place = block.keys(length)
                counts = np.bincount(place[block.training & (place >= 0)], minlength=len(keys)).astype(np.uint32)
                parts = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
                used, first = np.unique(parts, return_index=True)
                cuts = list(itertools.pairwise([*first, len(keys)]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(used), length, np.int32)), pa.array(used), pa.array([row["block"]] * len(used), pa.string()),
                    pa.array([_packed(keys[a:b]) for a, b in cuts], pa.binary()),
                    pa.array([_packed(counts[a:b]) for a, b in cuts], pa.binary()),
                ], names=["length", "part", "block", "keys", "counts"])

    return run


def _add_up(group: pa.Table) -> pa.Table:
    """Corpus-wide counts of one range of keys, in the order that each block asked for them."""
    asked = [_unpacked(k, np.uint64) for k in group.column("keys").to_pylist()]
    own = np.concatenate([_unpacked(k, np.uint32) for k in group.column("counts").to_pylist()])
    place, keys = pd.factorize(np.concatenate(asked))
    total = np.bincount(place, own, len(keys)).astype(np.int64)
    ends = np.cumsum([len(k) for k in asked])
    answers = [_packed(total[place[end - len(k):end]]) for k, end in zip(asked, ends, strict=True)]
    once = np.zeros(len(asked), np.int64)
    seen, tokens = once.copy(), once.copy()
    seen[0], tokens[0] = np.count_nonzero(total), total.sum()
    return pa.table({
        "block": group.column("block"), "length": group.column("length"), "part": group.column("part"),
        "totals": pa.array(answers, pa.binary()), "seen": seen, "tokens": tokens,
    })


def _contexts(begins: np.ndarray, counts: list[np.ndarray], n_texts: int) -> list[np.ndarray]:
    """How often the contexts of one and of two words before each token were seen in training."""
    return [_before(counts[0].astype(np.int64), begins, n_texts), _before(counts[1], begins, 0)]


def _counted(n_texts: int):
    """Join a block with the answers to it, and tally what is new after contexts.

    The training counts are those of each numbered word, and of the pair and the triple that end with each token.
    """

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        found: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for order, part, totals in zip(*(answers.column(c).to_pylist() for c in ("length", "part", "totals")), strict=True):
            found[order].append((part, totals))
        block = Block(blocks.to_pylist()[0])
        counts = []
        for length in (1, 2, 3):
            totals = [_unpacked(t, np.int64) for _, t in sorted(found.pop(length, []))]
            counts.append(np.concatenate([*totals, [0]])[block.keys(length)[1]])  # the place -1 has the 0
        tallies = []
        for left, count in zip(_contexts(block.begins, counts, n_texts), counts[1:], strict=True):
            others = np.frexp(np.where(block.training, left - 1, 0).clip(0).astype(np.float64))[1]
            tallies += [np.bincount(others[(others > 0) & (count == 1)], minlength=_CLASSES), np.bincount(others[others > 0], minlength=_CLASSES)]
        by_word = np.zeros(len(block.words), np.int64)
        by_word[block.tokens] = counts[0]
        counts[0] = by_word
        return pa.table({
            **{c: blocks.column(c) for c in ("doc_ids", "training", "sizes", "tokens")},
            "counts": pa.array([[_packed(c.astype(np.min_scalar_type(c.max()))) for c in counts]], pa.list_(pa.binary())),
            "tallies": pa.array([np.concatenate(tallies).tolist()], pa.list_(pa.int64())),
        })

    return run


_ROOT, _BEGINNING, _FIRST_WORD = 0, 1, 2


class Automaton:
    """The states and arcs that some texts can reach; weights are log10 probabilities.

    The root's arcs come first, one for each word.  Those of other states are found by the key
    ``state * n_words + word``; each of these states has a failure arc, too.
    """

    def __init__(self, root: tuple[np.ndarray, ...], own: tuple[np.ndarray, ...], failures: tuple[np.ndarray, ...]):
        """Weights and targets of the root's and of the failure arcs; keys, chances and targets of the other arcs."""
        keys, chances, targets = own
        keys = pd.Index(keys)
        first = ~keys.duplicated()
        self.n_words, self.keys = len(root[0]), keys[first]
        self.weights = np.concatenate([root[0], np.log10(chances[first])])
        self.targets = np.concatenate([root[1], targets[first]])
        self.fail_weights, self.fail_targets = failures

    def read(self, words: np.ndarray) -> np.ndarray:
        """Read each column from the root downwards, all side by side: the sum of the weights of the arcs taken for each word."""
        sums = np.zeros(words.shape)
        state = np.full(words.shape[1], _ROOT)
        for word, total in zip(words, sums, strict=True):
            arc = np.where(state == _ROOT, word, -1)
            waiting = np.flatnonzero(arc < 0)
            while len(waiting):
                own = self.keys.get_indexer(state[waiting] * self.n_words + word[waiting])
                arc[waiting] = np.where(own < 0, -1, own + self.n_words)
                waiting = waiting[own < 0]
                failing = state[waiting]
                total[waiting] += self.fail_weights[failing]
                state[waiting] = shorter = self.fail_targets[failing]
                arc[waiting[shorter == _ROOT]] = word[waiting[shorter == _ROOT]]
                waiting = waiting[shorter != _ROOT]
            total += self.weights[arc]
            state = self.targets[arc]
        return sums


def _read_block(
        tokens: np.ndarray, begins: np.ndarray, counts: list[np.ndarray],
        n: int, v: int, n_texts: int, news: np.ndarray, most_tokens: int) -> np.ndarray:
    """Log10 probability of each token; ``counts`` are as :func:`_counted` has them, ``news`` is ``e`` by length and class.

    The block is read in parts, each with the automaton of its tokens and the two before them, so a text may be of
    any length.  A text's end leads to the beginning of the next.
    """
    n_words, end = len(counts[0]), int(tokens[-1])
    left_words = _before(tokens, begins, -1).astype(np.int64)
    pair_places, pairs = pd.factorize(left_words * n_words + tokens)
    left_pairs = _before(pair_places, begins, -1)
    contexts = _contexts(begins, [counts[0][tokens], counts[1]], n_texts)
    after_root = np.where(counts[0] > 0, np.arange(n_words) + _FIRST_WORD, _ROOT)
    after_root[end] = _BEGINNING
    root_chances = _root_arcs(counts[0], n, v)
    root = np.log10(root_chances), after_root
    n_states = _FIRST_WORD + n_words + len(pairs)
    failures = np.zeros(n_states), np.full(n_states, _ROOT)
    scores = np.empty(len(tokens))
    for at in range(0, len(tokens), most_tokens):
        stop = min(at + most_tokens, len(tokens))
        part = slice(max(0, at - _MEMORY), stop)
        words, left_word, left_pair = tokens[part], left_words[part], left_pairs[part]
        left_one = np.where(left_word < 0, _BEGINNING, left_word + _FIRST_WORD)
        left_two = np.where(left_pair < 0, -1, left_pair + _FIRST_WORD + n_words)  # none before a text's first token
        after = np.where(words == end, _BEGINNING, pair_places[part] + _FIRST_WORD + n_words)
        chance, arcs = root_chances[words], []
        steps = ((contexts[0], counts[1], left_one, np.full(len(words), _ROOT)), (contexts[1], counts[2], left_two, left_one))
        for (context, count, before, shorter), new in zip(steps, news, strict=True):
            left, count = context[part].astype(np.int64), count[part]
            fail = np.where(left > 0, new[np.frexp(left.astype(np.float64))[1]], 1.0)
            chance = (1 - fail) * count / np.maximum(left, 1) + fail * chance
            own, known = count > 0, before >= 0
            arcs.append((before[own] * n_words + words[own], chance[own], after[own]))
            for values, value in zip(failures, (np.log10(fail), shorter), strict=True):
                values[before[known]] = value[known]
        automaton = Automaton(root, tuple(map(np.concatenate, zip(*arcs, strict=True))), failures)
        # Stretches of the part side by side, each after the words that its first state depends on.
        places = np.arange(at, stop, _STRETCH) + np.arange(-_MEMORY, _STRETCH)[:, None]
        stretches = np.where(places < 0, end, tokens[places.clip(0, stop - 1)]).astype(np.int64)
        scores[at:stop] = automaton.read(stretches)[_MEMORY:].T.ravel()[:stop - at]
    return scores


def _root_arcs(counts: np.ndarray, n: int, v: int) -> np.ndarray:
    return (counts + 0.1) / (n + 0.1 * (v + 1))


def _score(n: int, v: int, n_texts: int, news: np.ndarray, most_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            (row,) = one.to_pylist()
            tokens, sizes = _unpacked(row["tokens"], np.int32), np.array(row["sizes"], np.int64)
            begins = np.cumsum(sizes) - sizes
            lengths = (int(tokens.max()) + 1, len(tokens), len(tokens))
            counts = [_unpacked(c, f"u{len(c) // k}") for c, k in zip(row["counts"], lengths, strict=True)]
            scores = _read_block(tokens, begins, counts, n, v, n_texts, news, most_tokens)
            yield pa.RecordBatch.from_pydict({
                "doc_id": one.column("doc_ids").flatten(),
                "training": pa.array(row["training"], pa.bool_()),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((counts[0] > 0)[tokens].astype(np.int64), begins),
                "train_tokens": np.full(len(sizes), n),
                "base_score": np.add.reduceat(np.log10(_root_arcs(counts[0], n, v))[tokens], begins),
                "score": np.add.reduceat(scores, begins),
            })

    return run


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the documents that ``training`` marks, and score all.

    Per document: tokens, those known from training, all training tokens, and the log10
    probability under the root alone (``base_score``) and under the automaton (``score``).
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    kind = dict(narrow.dtypes)["doc_id"]
    held = f"doc_ids array<{kind}>, training array<boolean>, sizes array<bigint>, tokens binary"
    with scratch_tables(docs.sparkSession, "language-model") as keep, shuffles_freed(docs.sparkSession):
        blocks = keep(narrow.mapInArrow(partial(_blocks, most_tokens=BLOCK_TOKENS), f"block string, {held}, words binary"))
        n_texts, n_tokens = blocks.agg(
            F.sum(F.size(F.filter("training", lambda t: t))), F.sum(F.length("tokens") / 4)).first()
        bits = max(0, int(n_tokens or 0) // RANGE_KEYS).bit_length()
        # One length after the other, so that no task holds more than one kind of key.
        with arrow_batch_rows(docs.sparkSession, _BLOCKS_AT_ONCE):
            answers = reduce(DataFrame.unionByName, [
                keep(blocks.mapInArrow(_requests(length, bits), "length int, part bigint, block string, keys binary, counts binary")
                     .groupBy("length", "part").applyInArrow(
                         _add_up, "block string, length int, part bigint, totals binary, seen bigint, tokens bigint"))
                for length in (1, 2, 3)])
        v, n = answers.where("length = 1").agg(F.sum("seen"), F.sum("tokens")).first()
        counted = keep(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            _counted(n_texts or 0), f"{held}, counts array<binary>, tallies array<bigint>"))
        # Two numbers for each length and class: tokens that are new after their context, and all.
        tallies = np.zeros(4 * _CLASSES)
        for at, total in counted.select(F.posexplode("tallies").alias("at", "tally")).groupBy("at").agg(F.sum("tally")).collect():
            tallies[at] = total
        new, seen = tallies.reshape(2, 2, _CLASSES).swapaxes(0, 1)
        with arrow_batch_rows(docs.sparkSession, 1):
            return counted.mapInArrow(
                _score(n or 0, v or 0, n_texts or 0, (new + 0.5) / (seen + 1), READ_TOKENS),
                f"doc_id {kind}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
            ).checkpoint()
