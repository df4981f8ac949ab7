"""Byte-level BPE encoding and decoding of whole texts, vectorised with numpy.

Texts are cut into pieces (words with their leading space, digit runs, symbol runs, white space,
English contractions) without a regular expression. Every code point gets a class from a table, and
every character acts as a function on the four states of a small automaton; functions compose
associatively, so long stretches are scanned side by side and joined afterwards. Each distinct piece
is then merged pair by pair once, and kept for later blocks.

Special tokens are never recognised: their names in a text are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from routefold.llm import spans

OTHER, LETTER, DIGIT, WHITE, SPACE = range(5)
FREE, HELD, ONE_LEFT, TWO_LEFT = range(4)  # before a character: what an apostrophe or letter there means
_NONE = np.int32(1 << 30)
_LONG_PIECE = 64
_KEPT_PIECES = 250_000


def _function(*to: int) -> int:
    return sum(t << 2 * i for i, t in enumerate(to))


_PASS, _HOLD = _function(FREE, FREE, FREE, ONE_LEFT), _function(HELD, HELD, HELD, HELD)
_OPEN_ONE, _OPEN_TWO = _function(ONE_LEFT, HELD, ONE_LEFT, ONE_LEFT), _function(TWO_LEFT, HELD, TWO_LEFT, TWO_LEFT)
_STEP = np.array([[f >> 2 * s & 3 for s in range(4)] for f in range(256)], np.uint8)
#: _THEN[f, g] is the function that applies f, then g
_THEN = np.array([sum(_STEP[:, s].astype(int) << 2 * i for i, s in enumerate(f)) for f in _STEP], np.uint8)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", WHITE)):
        for m in regex.finditer(pattern, text):
            table[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    table[0x20] = SPACE
    return table


def _states(functions: np.ndarray) -> np.ndarray:
    """The state before each character, from FREE on: a two-level scan over the characters' functions."""
    n = len(functions)
    rows = max(1, min(4096, n // 16))
    grid = np.full(-(-n // rows) * rows, _function(FREE, HELD, ONE_LEFT, TWO_LEFT), np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, -1).T)
    whole = grid[0]
    for column in grid[1:]:
        whole = _THEN[whole, column]
    state, entry = FREE, np.zeros(rows, np.uint8)
    for i, f in enumerate(whole.tolist()):
        entry[i] = state
        state = f >> 2 * state & 3
    before = np.empty_like(grid)
    for i, column in enumerate(grid):
        before[i] = entry
        entry = _STEP[column, entry]
    return before.T.reshape(-1)[:n]


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The byte at which each piece begins; ``bounds`` are the bytes at which texts begin and end."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero(data & 0xC0 != 0x80)
    cut = np.searchsorted(lead, bounds[:-1][np.diff(bounds) > 0])
    kind = _classes()[points]
    white = kind >= WHITE
    opens = np.zeros(len(kind) + 1, bool)
    opens[cut] = opens[-1] = True
    begins, last = opens[:-1], opens[1:]

    functions = np.where((kind == OTHER) | (kind == SPACE), _HOLD, _PASS).astype(np.uint8)
    ticks = np.flatnonzero((points == 0x27) & ~last)
    if len(ticks):
        # the letters after an apostrophe that make a contraction, none of them in the next text
        padded = np.append(points, [0, 0])
        one, two = padded[ticks + 1], padded[ticks + 2]
        two = np.where(last[np.minimum(ticks + 1, len(last) - 1)], 0, two)
        functions[ticks[np.isin(one, [*map(ord, "stmd")])]] = _OPEN_ONE
        pairs = [(one == ord(p[0])) & (two == ord(p[1])) for p in ("re", "ve", "ll")]
        functions[ticks[np.logical_or.reduce(pairs)]] = _OPEN_TWO
        first = functions[cut]
        functions[cut] = (first & 3) * 0x55  # a text's first character acts as if the state were FREE
        state = _states(functions)
        state[cut] = FREE
    else:
        state = np.zeros(len(kind), np.uint8)

    start = begins.copy()
    before = kind[:-1]
    start[1:] |= np.where(white[1:], ~white[:-1], (before != SPACE) & (before != kind[1:]))
    # of white space before a word the last character stands alone, or a space joins the word
    start[:-1] |= white[:-1] & ~white[1:] & ~last[:-1]
    start &= (state < ONE_LEFT) | begins
    start[1:] |= state[:-1] == ONE_LEFT
    return lead[start]


class _PairRanks:
    """Merge ranks by pair of token ids, in hash tables that numpy can search for many pairs at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        keys, self._levels, self._plain = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64), [], None
        self._all = keys, rank
        salt = 0
        while len(keys):
            salt += 1
            size = max(10, int(2 * len(keys)).bit_length())
            slot = self._slot(keys, salt, size)
            _, first = np.unique(slot, return_index=True)
            table, value = np.full(1 << size, np.iinfo(np.uint64).max), np.full(1 << size, _NONE)
            table[slot[first]], value[slot[first]] = keys[first], rank[first]
            self._levels.append((salt, size, table, value))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, rank = keys[rest], rank[rest]

    @staticmethod
    def _slot(keys: np.ndarray, salt: int, size: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15 ^ salt << 20) >> np.uint64(64 - size)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        out, open_ = np.full(len(keys), _NONE), slice(None)
        for salt, size, table, value in self._levels:
            slot = self._slot(keys, salt, size)
            found = table[slot]
            out[open_] = np.where(found == keys, value[slot], _NONE)
            more = np.flatnonzero((found != keys) & (found != np.iinfo(np.uint64).max))
            if not len(more):
                break
            open_ = more if isinstance(open_, slice) else open_[more]
            keys = keys[more]
        return out

    def one(self, left: int, right: int) -> int | None:
        """The rank of a single pair, for pieces too long to merge side by side."""
        if self._plain is None:
            self._plain = dict(zip(self._all[0].tolist(), self._all[1].tolist()))
        return self._plain.get(left << 32 | right)


class BytePairs:
    """A byte-level BPE vocabulary read from a rank file (``.tiktoken``) or a ``tokenizers`` JSON file."""

    def __init__(self, vocabulary: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray, np.ndarray], made: np.ndarray):
        self.added: dict[bytes, int] = {}  # tokens that are found before all others
        self._byte = np.array([vocabulary[bytes([b])] for b in range(256)], np.int32)
        self._ranks, self._made = _PairRanks(*pairs), made.astype(np.int32)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = token
        self._text = np.frombuffer(b"".join(tokens), np.uint8)
        self._size = np.array([len(t) for t in tokens])
        self._at = np.cumsum(self._size) - self._size
        self._forget()

    def _forget(self) -> None:
        self._known, self._start, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and where each text's ids begin (plus the total)."""
        start = piece_starts(data, bounds)
        end = np.append(start[1:], len(data)).astype(np.int64)
        names, where, piece = np.unique(spans.SpanHasher(data)(start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, names)
        new = np.flatnonzero(np.append(self._known, 0)[at] != names) if len(self._known) else np.arange(len(names))
        if len(new):
            if len(self._known) > _KEPT_PIECES:
                self._forget()
                new = np.arange(len(names))
            ids, count = self._merge(data, start[where[new]], end[where[new]])
            known = np.concatenate([self._known, names[new]])
            starts = np.concatenate([self._start, len(self._ids) + np.cumsum(count) - count])
            order = np.argsort(known)
            self._known, self._start, self._count = known[order], starts[order], np.concatenate([self._count, count])[order]
            self._ids = np.concatenate([self._ids, ids])
            at = np.searchsorted(self._known, names)
        count = self._count[at][piece]
        total = np.concatenate([[0], np.cumsum(count)])
        return self._ids[spans.gather(self._start[at][piece], count)], total[np.searchsorted(start, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the token ids, and where each text's bytes begin (plus the total)."""
        size = self._size[ids]
        return self._text[spans.gather(self._at[ids], size)], np.concatenate([[0], np.cumsum(size)])[bounds]

    def _merge(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct pieces: the lowest-ranked pair of each merges, the leftmost first, until none is left."""
        size, out = end - start, {}
        count = np.zeros(len(size), np.int64)
        short = np.flatnonzero(size <= _LONG_PIECE)
        for i in np.flatnonzero(size > _LONG_PIECE):
            out[i] = self._merge_long(self._byte[data[start[i]:end[i]]].tolist())
        token, piece = self._byte[data[spans.gather(start[short], size[short])]], np.repeat(short.astype(np.int32), size[short])
        rank = self._rank(token, piece)
        done = []
        while len(token):
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            length = np.diff(np.append(first, len(piece)))
            best = np.minimum.reduceat(rank, first)
            over = best == _NONE
            if over.any():
                keep = np.repeat(~over, length)
                done.append((piece[~keep], token[~keep]))
                token, piece, rank, best, length = token[keep], piece[keep], rank[keep], best[~over], length[~over]
                if not len(token):
                    break
            at = np.flatnonzero(rank == np.repeat(best, length))
            at = at[np.append(True, piece[at[1:]] != piece[at[:-1]])]
            token[at] = self._made[rank[at]]
            keep = np.ones(len(token), bool)
            keep[at + 1] = False
            place = np.cumsum(keep)[at] - 1
            token, piece, rank = token[keep], piece[keep], rank[keep]
            for p in (place, place[(place > 0)] - 1):
                inside = p + 1 < len(token)
                q = np.where(inside, p + 1, p)
                rank[p] = np.where(inside & (piece[p] == piece[q]), self._ranks(token[p], token[q]), _NONE)
        done += [(np.full(len(v), i), np.array(v)) for i, v in out.items()]
        piece, token = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        np.add.at(count, piece, 1)
        return token[np.argsort(piece, kind="stable")].astype(np.uint32), count

    def _rank(self, token: np.ndarray, piece: np.ndarray) -> np.ndarray:
        rank = np.full(len(token), _NONE)
        rank[:-1] = np.where(piece[1:] == piece[:-1], self._ranks(token[:-1], token[1:]), _NONE)
        return rank

    def _merge_long(self, token: list[int]) -> list[int]:
        """The same for one long piece, with a queue of pairs: time grows little faster than its length."""
        after, before = [*range(1, len(token)), -1], [-1, *range(len(token) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) >= 0 and (rank := self._ranks.one(token[i], token[j])) is not None:
                heapq.heappush(queue, (rank, i, token[i], token[j]))

        for i in range(len(token)):
            offer(i)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if token[i] != left or j < 0 or token[j] != right:
                continue
            token[i], token[j], after[i] = int(self._made[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [t for t in token if t >= 0]


def encode_with_added(pairs: BytePairs, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``pairs.encode``, but each added token of the vocabulary, such as an end mark, is one id wherever it stands."""
    added = pairs.added
    names = regex.compile(b"|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
    found = [m for m in names.finditer(data.tobytes())] if added else []
    found = [m for m in found if np.searchsorted(bounds, m.start(), "right") == np.searchsorted(bounds, m.end() - 1, "right")]
    if not found:
        return pairs.encode(data, bounds)
    # what is around the added tokens is encoded as texts of their own
    start, end = (np.array([f(m) for m in found]) for f in (lambda m: m.start(), lambda m: m.end()))
    parts = np.unique(np.concatenate([bounds, start, end]))
    ids, at = pairs.encode(data, parts)
    one = np.isin(parts[:-1], start)
    kept = np.where(one, 1, np.diff(at))
    out = ids[spans.gather(at[:-1], np.where(one, np.minimum(np.diff(at), 1), kept))]
    ends = np.concatenate([[0], np.cumsum(kept)])
    out[ends[:-1][one]] = [added[m.group()] for m in found]
    return out, ends[np.searchsorted(parts, bounds)]


@lru_cache(2)
def load(path: str, content: bytes) -> BytePairs:
    """The vocabulary in ``content``; ``path`` tells the format by its ending."""
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shown = printable + [b for b in range(256) if b not in printable]
        byte = {chr(b if i < len(printable) else 256 + i - len(printable)): b for i, b in enumerate(shown)}
        names = {t: i for t, i in model["vocab"].items() if all(c in byte for c in t)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([[names[a], names[b]] for a, b in merges])
        made = np.array([names[a + b] for a, b in merges])
        out = BytePairs({bytes(byte[c] for c in t): i for t, i in names.items()},
                        (pairs[:, 0], pairs[:, 1], np.arange(len(pairs))), made)
        out.added = {t["content"].encode(): t["id"] for t in json.loads(content).get("added_tokens", [])}
        return out
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines()) if t}
    rows = np.array([(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items()
                     for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks])
    return BytePairs(ranks, (rows[:, 0], rows[:, 1], rows[:, 2]), np.arange(max(ranks.values()) + 1))


def read_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file as a broadcast value (about a megabyte); executors need no copy of the file."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast((path, f.read()))


def tokenize(docs: DataFrame, vocabulary: Broadcast, decode: bool = False, end_id: int | None = None) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text); one row out for each row in, no shuffle.

    Returns doc_id and ``tokens``, the ids as little-endian unsigned 32-bit integers. ``decode`` adds
    ``decoded``, the bytes that those ids stand for; ``end_id`` is put after each document's ids.
    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(*vocabulary.value)
        for b in batches:
            for row, end, data, bounds in spans.text_blocks(b.column(1)):
                ids, at = encode_with_added(pairs, data, bounds)
                columns = [b.column(0).slice(row, end - row)]
                if decode:
                    text, cut = pairs.decode(ids, at)
                    decoded = [text[cut[i]:cut[i + 1]].tobytes() for i in range(end - row)]
                if end_id is not None:
                    ids = np.insert(ids, at[1:], end_id)
                    at = at + np.arange(len(at))
                columns.append(pa.array([ids[at[i]:at[i + 1]].astype("<u4").tobytes() for i in range(end - row)], pa.binary()))
                columns += [pa.array(decoded, pa.binary())] if decode else []
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "decoded"][:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens binary" + ", decoded binary" * decode)
