"""Stretches of text that repeat themselves: runs of words with a period, found in linear passes.

A run is a stretch of consecutive words in which words ``q`` apart are identical, ``q`` being the smallest
such period, that no neighbouring word extends and that holds at least ``times`` periods.

1. Periods of up to ``DIRECT`` words are found by comparing each word with the one that far before it.
2. Longer ones are looked for at scales that double. At the scale of periods from p/2 to p, phrases of p
   words are hashed and the smallest hash of every p/2 neighbouring phrases is a minimizer. Inside a run
   these repeat at the distance of its period, and no phrase as long as the period comes back sooner. So
   each run has two consecutive places of one minimizer exactly a period apart.
3. Each such pair is extended both ways by comparing span hashes, and the stretch is then compared word by
   word, so a clash of span hashes changes nothing.
4. A stretch found under a multiple of its period too is reported under the smallest only.

Words are maximal runs of characters other than space and 0x09-0x0D. A null or blank text has no runs.
Rows are handled one by one, so repeated or null ids do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.llm import spans

SHORTEST = 6
TIMES = 4
DIRECT = 8

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _common(hasher: spans.SpanHasher, a: np.ndarray, b: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """How many words on from ``a`` and ``b`` (back, if ``way`` is -1) agree; at most ``room``."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        near = hasher(a, a + half) == hasher(b, b + half) if way > 0 else hasher(a - half, a) == hasher(b - half, b)
        low, high = np.where(near, half, low), np.where(near, high, half - 1)
    return low


def _proposals(words: np.ndarray, hasher: spans.SpanHasher, top: int) -> np.ndarray:
    """Stretches (start, end, period) around minimizers that repeat, for periods over half of ``top``."""
    phrases = np.arange(len(words) - top + 1)
    hashes = hasher(phrases, phrases + top)
    width = top // 2
    least = _slide(hashes, width, np.minimum)
    if not len(least):
        return np.zeros((0, 3), np.int64)
    # a phrase is a minimizer if it is the least of some window over it
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    order = chosen[np.argsort(hashes[chosen], kind="stable")]
    apart = order[1:] - order[:-1]
    pair = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (apart > width) & (apart <= top))
    a, b, period = order[pair], order[pair + 1], apart[pair]
    start = a - _common(hasher, a, b, a, -1)
    end = b + _common(hasher, a, b, len(words) - b, 1)
    return np.unique(np.stack([start, end, period], 1), axis=0)


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int = SHORTEST, times: int = TIMES):
    """Start, length and period of all runs in the texts that begin at ``first``, sorted by place.

    ``words`` has a hash for each word; starts count from the first word of the block.
    """
    if times < 4:
        raise ValueError("runs of fewer than four periods may lack a repeated minimizer")
    texts = len(first) - 1
    # a value of its own after each text keeps runs within it
    gaps = spans.mix(np.arange(texts, dtype=np.uint64) + np.uint64(1 << 40))
    row = np.insert(words, first[1:], gaps)
    found = []
    for period in range(1, min(DIRECT, len(row) - 1) + 1):
        start, end = _stretches(row[period:] == row[:-period])
        found.append(np.stack([start, end + period, np.full(len(start), period)], 1))
    longest, top = int(np.diff(first).max(initial=0)), 2 * DIRECT
    hasher = spans.SpanHasher(row) if longest >= times * (DIRECT + 1) else None
    while times * (top // 2 + 1) <= longest:
        start, end, period = _proposals(row, hasher, top).T
        keep = end - start >= times * period
        start, end, period = start[keep], end[keep], period[keep]
        left = end - start - period
        place = spans.gather(start, left)
        stretch = np.repeat(np.arange(len(start)), left)
        same = row[place] == row[place + period[stretch]]
        # no stretch goes on into the next one
        cut = np.cumsum(left) + np.arange(len(left))
        lo, hi = _stretches(np.insert(same, np.cumsum(left), False))
        owner = np.searchsorted(cut, lo, "right")
        move = start[owner] - (cut - left)[owner]
        found.append(np.stack([lo + move, hi + move + period[owner], period[owner]], 1))
        top *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    start, end, period = runs[(runs[:, 1] - runs[:, 0]) >= np.maximum(shortest, times * runs[:, 2])].T
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    text = np.searchsorted(first[1:] + np.arange(1, texts + 1), start, "right")
    return start - text, end - start, period


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST, times: int = TIMES) -> DataFrame:
    """doc_id, runs, collapsed for every row of ``docs`` (doc_id, text).

    ``runs`` has the start (word number from 0), length and period of every run, by start and period.
    ``collapsed`` has the words, joined by single spaces, without those that a run holds after its first
    period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, end, data, bounds in spans.text_blocks(b.column(1)):
                words, first = spans.word_hashes(data, bounds)
                start, length, period = find_runs(words, first, shortest, times)
                change = np.bincount(start + period, minlength=len(words) + 1)[:len(words) + 1]
                change = change - np.bincount(start + length, minlength=len(words) + 1)[:len(words) + 1]
                keep = np.cumsum(change)[:-1] == 0
                text = np.searchsorted(first, start, "right") - 1
                own = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(length), pa.array(period)], fields=list(RUN))
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)), own)
                kept = []
                for i in range(end - row):
                    all_words = data[bounds[i]:bounds[i + 1]].tobytes().split()
                    stay = keep[first[i]:first[i + 1]]
                    kept.append(b" ".join(all_words if stay.all() else compress(all_words, stay)))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(row, end - row), runs, pa.array(kept, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One summary row per row of ``collapsed``: how many runs, the one with the most periods, two digests.

    Of runs with equally many periods the first counts. Without runs its columns are null.
    """
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(a, b), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
