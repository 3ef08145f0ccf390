"""Byte-level BPE: split, encode and decode whole texts.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
encoded on its own.  The merges are compiled into a transducer that reads a
piece byte by byte.  Its state is the last token already fixed and the bytes
read since; a transition is worked out when it is first needed and kept.  A
token is emitted once no continuation can change it, which takes a bounded
look ahead, as no token is longer than the vocabulary's longest.  Pieces of ordinary
length go through it in step, many at a time, with the transitions worked out so far in arrays.

The transducer rests on a property of merges by rank: the encoding of a text's
prefix that ends in token ``t`` is the encoding of what comes before ``t``, then
``t``, and two tokens may be neighbours exactly when encoding their joined bytes
gives back the two.  Tokens that merging can never form are used only for a piece
that equals them, as a lookup of the whole piece comes first.

Null texts encode to no tokens and decode to the empty text.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.arrow_text import slices

#: A contraction; or letters, digits or signs with a blank before them; or white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SLICE_BYTES = 2 << 20
#: Pieces and transitions remembered by a worker; beyond that it starts afresh, with the same results.
REMEMBERED = 250_000
#: Longer pieces go through the transducer on their own.
IN_STEP_BYTES = 48

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)
_NEVER = 1 << 60
_BYTES = [bytes((b,)) for b in range(256)]


@cache
def _classes() -> np.ndarray:
    """The class that the split pattern gives each code point."""
    kinds = np.full(0x110000, _SIGN, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):
        every = "".join(map(chr, range(low, high)))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
            for run in regex.finditer(pattern, every):
                kinds[low + run.start():low + run.end()] = kind
    return kinds


def split_pieces(text: str) -> list[str]:
    """The matches of ``SPLIT_PATTERN`` in a text, found for all characters at once."""
    if not text:
        return []
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = _classes()[points]
    begins = np.empty(len(points), bool)
    begins[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
    # Of white space before other text, the last character stands alone, or joins that text if it is a blank.
    after_space = np.flatnonzero(begins[1:] & (kinds[:-1] == _SPACE)) + 1
    begins[after_space - 1] = True
    begins[after_space[points[after_space - 1] == 32]] = False
    # A quote that begins a piece takes a contraction's letters with it.
    quotes = np.flatnonzero(begins & (points == 39))
    for at in quotes.tolist():
        tail = text[at + 1:at + 3]
        size = 2 if tail in ("re", "ve", "ll") else 1 if tail[:1] in ("s", "t", "m", "d") and tail else 0
        if size:
            begins[at + 1] = False
            if at + 1 + size < len(begins):
                begins[at + 1 + size] = True
    bounds = np.flatnonzero(begins).tolist()
    bounds.append(len(text))
    return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Read lines of base64 token bytes and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Vocabulary:
    """Token bytes and ranks, with the transducer compiled from them on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        #: How merging forms each token: its last two parts (a byte has none).
        self._parts = {t: parts for t in ranks if (parts := self._halves(t)) is not None}
        #: Beginnings of tokens; true for whole tokens.
        self._prefixes = {token[:k]: False for token in self._parts for k in range(1, len(token))}
        self._prefixes.update(dict.fromkeys(self._parts, True))
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._restart()
        self._together = InStep(self)
        self._forget()

    def _halves(self, token: bytes) -> tuple[bytes, ...] | None:
        """Merge a token's bytes, lowest rank first; ``None`` if that does not form the token."""
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == _NEVER:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else ()

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        if not before:
            return True
        fits = self._fits.get((before, token))
        if fits is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            pair = np.array([self.ranks[before]]), np.array([self.ranks[token]])
            fits = self._fits[before, token] = bool(self._together.borders_hold(*pair)[0])
        return fits

    def _restart(self) -> None:
        #: By state: the bytes since the last certain token, the token that ends at each position
        #: among them, and the positions where a token still to come can begin.
        self._states: list[tuple[bytes, tuple[bytes | None, ...], tuple[int, ...]]] = [(b"", (b"",), (0,))]
        self._numbers = {(b"", b""): 0}
        self._steps: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Work out one transition: the next state, and the tokens that have become certain."""
        tail, last, begins = self._states[state]
        tail += _BYTES[byte]
        size, token, live = len(tail), None, []
        for begin in begins:
            since = tail[begin:]
            kind = self._prefixes.get(since)
            if kind is not None:
                live.append(begin)
                if kind and token is None and self._may_follow(last[begin], since):
                    token = since
        last = (*last, token)
        if token is not None:
            live.append(size)
        # Go back from every position where a token can begin until all ways meet.
        meet = live[0]
        for at in live:
            while at != meet:
                if at > meet:
                    at -= len(last[at])
                else:
                    meet -= len(last[meet])
        sure = self._back(last, meet) if meet else ()
        key = (last[meet], tail[meet:])
        number = self._numbers.get(key)
        if number is None:
            number = self._numbers[key] = len(self._states)
            self._states.append((key[1], last[meet:], tuple([k - meet for k in live])))
            self._steps.append({})
        self._steps[state][byte] = number, sure
        return number, sure

    def _back(self, last: tuple[bytes, ...], at: int) -> tuple[int, ...]:
        """The tokens between the last certain one and position ``at``."""
        out = []
        while at > 0:
            out.append(self.ranks[last[at]])
            at -= len(last[at])
        return tuple(reversed(out))

    def transduce(self, piece: bytes) -> tuple[int, ...]:
        """Encode one piece by running the transducer over its bytes."""
        if len(self._states) >= REMEMBERED:
            self._restart()
        state, out = 0, []
        for byte in piece:
            state, sure = self._steps[state].get(byte) or self._step(state, byte)
            if sure:
                out += sure
        tail, last, _ = self._states[state]
        return (*out, *self._back(last, len(tail)))

    def _forget(self) -> None:
        #: Each known piece's number, and by number where its tokens begin in ``_tokens``.
        self._pieces: dict[str, int] = {}
        self._begins = np.zeros(1, np.int64)
        self._tokens = np.empty(0, np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before."""
        short, alone = [], []
        for piece in pieces:
            data = piece.encode()
            if (whole := self.ranks.get(data)) is not None:
                alone.append((piece, (whole,)))
            elif len(data) > IN_STEP_BYTES:
                alone.append((piece, self.transduce(data)))
            else:
                short.append((data, piece))
        # Longest first: in each step the pieces still going are those at the front.
        short.sort(key=lambda item: -len(item[0]))
        order = [piece for piece, _ in alone] + [piece for _, piece in short]
        ids = [np.array([t for _, ts in alone for t in ts], np.int32)]
        counts = [np.array([len(ts) for _, ts in alone], np.int64)]
        for begin in range(0, len(short), 1 << 14):
            some, sizes = self._together.encode([data for data, _ in short[begin:begin + (1 << 14)]])
            ids.append(some)
            counts.append(sizes)
        self._pieces.update(zip(order, range(len(self._pieces), len(self._pieces) + len(order)), strict=True))
        self._begins = np.concatenate([self._begins, self._begins[-1] + np.cumsum(np.concatenate(counts))])
        self._tokens = np.concatenate([self._tokens, *ids])

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts."""
        if len(self._pieces) >= REMEMBERED:
            self._forget()
        known = self._pieces
        split = [split_pieces(text) for text in texts]
        if new := set().union(*split).difference(known):
            self._learn(list(new))
        out = []
        for pieces in split:
            number = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
            begins, sizes = self._begins[number], self._begins[number + 1] - self._begins[number]
            ends = np.cumsum(sizes)
            out.append(self._tokens[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)])
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of one whole text."""
        return self.encode_all([text])[0].tolist()


class InStep:
    """The transducer over many pieces at once.

    A node stands for the longest token beginning that ends at the current byte.  From it follow the tokens that
    can end there, longest first; the first that may follow the token before it is the one.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._nodes = {b"": 0}
        self._names = [b""]
        #: One more than the node that a byte leads to; zero where that has not been worked out.  Rows take memory when first used.
        self._next = np.zeros((len(vocabulary._prefixes) + 1, 256), np.int32)
        self._longest = np.full(len(self._next), -1, np.int32)
        size = max(vocabulary.bytes) + 1
        self._lengths = np.zeros(size, np.int64)
        self._lengths[list(vocabulary.bytes)] = [len(b) for b in vocabulary.bytes.values()]
        self._shorter = np.full(size, -2, np.int32)
        self._edges = [self._edge_steps(side) for side in (0, 1)]
        ranks, parts = vocabulary.ranks, vocabulary._parts
        joined = sorted(
            (ranks[t[:k]] << 32 | ranks[t[k:]], ranks[t]) for t in parts for k in range(1, len(t)) if t[:k] in parts and t[k:] in parts)
        #: Pairs of tokens whose bytes make up a token, and that token's rank.
        self._joined, self._joined_rank = np.array([*joined, (_NEVER, _NEVER)], np.int64).T.copy()
        self._pairs = np.full(1 << 20, -1, np.int64)
        self._pairs_fit = np.zeros(1 << 20, bool)

    def _longest_token(self, data: bytes) -> int:
        return next(self._vocabulary.ranks[data[k:]] for k in range(len(data)) if data[k:] in self._vocabulary._parts)

    def _connect(self, node: int, byte: int) -> None:
        """Work out where a byte leads from a node."""
        data = self._names[node] + _BYTES[byte]
        while data not in self._vocabulary._prefixes:
            data = data[1:]
        if data not in self._nodes:
            number = self._nodes[data] = len(self._names)
            self._names.append(data)
            self._longest[number] = self._longest_token(data)
        self._next[node, byte] = self._nodes[data] + 1

    def _step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        to = self._next[nodes, data]
        if (new := to == 0).any():
            for pair in np.unique(nodes[new].astype(np.int64) << 8 | data[new]).tolist():
                self._connect(pair >> 8, pair & 255)
            to = self._next[nodes, data]
        return to - 1

    def _next_shorter(self, tokens: np.ndarray) -> np.ndarray:
        """For each token, the longest one that ends it without being it."""
        if (self._shorter[tokens] == -2).any():
            for token in np.unique(tokens[self._shorter[tokens] == -2]).tolist():
                self._shorter[token] = self._longest_token(self._vocabulary.bytes[token][1:])
        return self._shorter[tokens]

    def _edge_steps(self, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What stands at each token's left (0) or right (1) edge while it forms, with the rank that ends it.

        The steps of all tokens follow each other; the first array holds where each token's begin.
        """
        ranks, steps = self._vocabulary.ranks, {}
        begins, ids, ends = np.zeros(len(self._lengths), np.int64), [], []
        for token, parts in sorted(self._vocabulary._parts.items(), key=lambda item: len(item[0])):
            earlier = steps[parts[-side]] if parts else []
            steps[token] = [*earlier[:-1], *((t, ranks[token]) for t, _ in earlier[-1:]), (ranks[token], _NEVER)]
            begins[ranks[token]] = len(ids)
            ids += [t for t, _ in steps[token]]
            ends += [e for _, e in steps[token]]
        return begins, np.array(ids, np.int64), np.array(ends, np.int64)

    def borders_hold(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether merging two tokens' bytes together leaves the border between them alone, for each pair."""
        (left, a_ids, a_ends), (right, b_ids, b_ends) = self._edges[1], self._edges[0]
        i, j, at = left[before], right[tokens], np.arange(len(tokens))
        holds = np.zeros(len(tokens), bool)
        while len(at):
            pair = a_ids[i] << 32 | b_ids[j]
            found = np.searchsorted(self._joined, pair)
            across = np.where(self._joined[found] == pair, self._joined_rank[found], _NEVER)
            a, b = a_ends[i], b_ends[j]
            broken = (across < a) & (across <= b)
            done = (a == _NEVER) & (b == _NEVER)
            holds[at[done & ~broken]] = True
            on = ~(broken | done)
            first = a <= b
            i, j, at = (i + first)[on], (j + ~first)[on], at[on]
        return holds

    def _may_follow(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        pairs = before.astype(np.int64) << 32 | tokens
        slots = (pairs * 0x9E3779B1 >> 17) & (len(self._pairs) - 1)
        fits = self._pairs_fit[slots] | (before < 0)
        new = np.flatnonzero((self._pairs[slots] != pairs) & (before >= 0))
        if len(new):
            fits[new] = self.borders_hold(before[new], tokens[new])
            slots, first = np.unique(slots[new], return_index=True)
            self._pairs[slots], self._pairs_fit[slots] = pairs[new[first]], fits[new[first]]
        return fits

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces given longest first, one after the other, and how many each has."""
        sizes = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(p.ljust(sizes[0], b"\0") for p in pieces), np.uint8).reshape(len(pieces), -1).T
        last = np.full((sizes[0] + 1, len(pieces)), -1, np.int32)
        nodes = np.zeros(len(pieces), np.int32)
        for end in range(1, sizes[0] + 1):
            going = np.searchsorted(-sizes, -end, "right")
            nodes = self._step(nodes[:going], data[end - 1, :going])
            tokens, left = self._longest[nodes], np.arange(going)
            while len(left):
                own = tokens[left]
                left = left[~self._may_follow(last[end - self._lengths[own], left], own)]
                tokens[left] = self._next_shorter(tokens[left])
            last[end, :going] = tokens
        # Back from each piece's end, token by token.
        back, at, piece = [], sizes.copy(), np.arange(len(pieces))
        counts = np.zeros(len(pieces), np.int64)
        while len(piece):
            token = last[at[piece], piece]
            back.append((piece, token))
            counts[piece] += 1
            at[piece] -= self._lengths[token]
            piece = piece[at[piece] > 0]
        ends = np.cumsum(counts)
        out = np.empty(ends[-1], np.int32)
        for k, (piece, token) in enumerate(back, 1):
            out[ends[piece] - k] = token
        return out, counts


def decode_stream(token_bytes: dict[int, bytes], ids: list[int]) -> Iterator[str]:
    """Text of token ids, part by part; a character cut between two parts waits for its rest."""
    characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for begin in range(0, len(ids), 4096):
        yield characters.decode(b"".join(map(token_bytes.__getitem__, ids[begin:begin + 4096])))
    yield characters.decode(b"", final=True)


def load_vocabulary(docs: DataFrame, path: str):
    """Read a rank file through Spark, once, and share it with all tasks."""
    lines = [r.value for r in docs.sparkSession.read.text(path).collect()]
    return docs.sparkSession.sparkContext.broadcast(lines)


_LOADED: dict[int, Vocabulary] = {}


def _vocabulary(lines: list[str]) -> Vocabulary:
    """A worker process keeps its latest vocabulary, with all it has learnt, for its next tasks."""
    if (key := hash(tuple(lines))) not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(parse_ranks(lines))
    return _LOADED[key]


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the text column replaced by its token ids, under the name ``ids``."""
    shared, at = load_vocabulary(docs, vocabulary), docs.columns.index(text)
    fields = list(docs.schema.fields)
    fields[at] = T.StructField(ids, T.ArrayType(T.IntegerType(), containsNull=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary(shared.value)
        for batch in slices(batches, at, SLICE_BYTES):
            rows = vocab.encode_all([t or "" for t in batch.column(at).to_pylist()])
            yield _replaced(batch, at, ids, _lists(rows))

    return docs.mapInArrow(run, T.StructType(fields))


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``docs`` with a column of token ids replaced by the text they stand for, under the name ``text``."""
    shared, at = load_vocabulary(docs, vocabulary), docs.columns.index(ids)
    fields = list(docs.schema.fields)
    fields[at] = T.StructField(text, T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in parse_ranks(shared.value).items()}
        for batch in batches:
            column = batch.column(at)
            sizes = np.array(column.value_lengths().fill_null(0))
            ends = np.cumsum(sizes)
            ids = column.flatten().to_numpy()  # without what null rows may hold
            rows = ("".join(decode_stream(token_bytes, ids[end - size:end].tolist())) for end, size in zip(ends, sizes, strict=True))
            yield _replaced(batch, at, text, pa.array(rows, pa.string()))

    return docs.mapInArrow(run, T.StructType(fields))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.empty(0, np.int32)))


def _replaced(batch: pa.RecordBatch, at: int, name: str, column: pa.Array) -> pa.RecordBatch:
    names = list(batch.schema.names)
    names[at] = name
    return pa.RecordBatch.from_arrays([*batch.columns[:at], column, *batch.columns[at + 1:]], names=names)
