"""Phrases whose words occur together far more often than apart, per language.

Texts are split into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces and tabs, A-Z in
lower case. Which phrases are frequent enough is found by sampling first:

1. Phrases are mined in a sample of the rows with a lowered threshold, one word longer in each pass. They
   are the proposal.
2. One pass over all rows counts the proposed phrases and their negative border: phrases that are not
   proposed, but whose first words and last words (all but one) are.
3. If phrases of the border turn out frequent, another pass counts all phrases that they could lead to,
   however long, which closes the set: every frequent phrase has been counted, whatever the sample held.
4. Each frequent phrase is known by its first and its last words (all but one), so the counts of all its
   parts follow from joins of frequent phrases. Only the best are read back from the texts.

The proposal travels to the tasks as a bitmap of fixed size. If it fills up, more phrases are counted than
need be, never fewer, so results do not depend on the sample or the bitmap. Phrases are counted by a 61-bit
hash of their words and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routefold.llm import bitmaps, spans
from routefold.session import materialize

MINIMUM = 100
LONGEST = 5
MOST = 2000
SAMPLE = 0.1
#: Tasks pass counts on whenever they hold so many of them.
HELD = 2_000_000
#: Counts are added up in so many groups, by the first bits of the phrase.
SHARD_BITS = 10
SHARDS = 1 << SHARD_BITS
#: What a shard's row has: counts of phrases, then the parts of those that matter. All are 64-bit numbers, cut
#: after so many bytes: what is behind is mostly zero, and takes no room once compressed on its own.
DEALT = {"phrases": 6, "times": 1, "told": 6, "first": 8, "last": 8}
COLUMNS = [name + part for name in DEALT for part in ("", "_high")]
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True


class _Block:
    """The words of some texts and the keys of their phrases."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, salt: np.ndarray):
        self.start, self.end, first = spans.word_spans(data, bounds, _GAPS)
        self._hasher = spans.SpanHasher(spans.SpanHasher(spans.LOWER[data])(self.start, self.end))
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self._salt = salt[self.text]
        self.languages = _keys(np.uint64(0), self._salt, 0)
        piece = np.cumsum(_BREAKS[data])[self.start] if len(data) else self.start
        self._goes_on = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def phrases(self, inside: np.ndarray, longest: int, before: np.ndarray | None = None,
                leap: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(size, places, keys, whether new, whether inside) of all words, then of longer phrases.

        A longer phrase is there if its first words and its last words are ``inside``, or, with ``leap``,
        new. New is what would not be there with ``before`` as the bitmap.
        """
        place, old = np.arange(len(self.start)), np.full(len(self.start), before is not None)
        for size in range(1, longest + 1):
            keys = _keys(self._hasher(place, place + size), self._salt[place], size)
            new, known = ~old[place], bitmaps.has(inside, keys)
            yield size, place, keys, new, known
            grows = place[known | new] if leap and before is not None else place[known]
            place = self._longer(grows, size)
            if before is not None:
                kept = np.flatnonzero(old)
                kept = kept if size > 1 else np.arange(len(self.start))
                hashes = _keys(self._hasher(kept, kept + size), self._salt[kept], size)
                old = np.zeros(len(self.start), bool)
                old[self._longer(kept[bitmaps.has(before, hashes)], size)] = True

    def _longer(self, place: np.ndarray, size: int) -> np.ndarray:
        """Places where phrases of ``size`` words start here and one word on."""
        here = np.zeros(len(self.start) + 1, bool)
        here[place] = True
        both = here[:-1] & here[1:]
        if size == 1:
            both[:-1] &= self._goes_on
        return np.flatnonzero(both)


def _keys(hashes: np.ndarray, salt: np.ndarray, size: int) -> np.ndarray:
    """Keys of phrases of ``size`` words in the language of ``salt``; the last three bits tell the size."""
    return spans.mix(hashes + salt) & ~np.uint64(7) | np.uint64(size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, _Block]]:
    for b in batches:
        salts = b.column(1).to_numpy().view(np.uint64)
        for row, end, data, bounds in spans.text_blocks(b.column(0)):
            yield b, row, data, _Block(data, bounds, salts[row:end])


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("und"))
    return docs.select("text", F.xxhash64(lang).alias("salt"), lang.alias("lang"))


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its times."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(times[order], first)


def _dealt(*arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row per shard with its part of each array in DEALT. Phrases are in order, and travel as their distances."""
    columns = []
    for array, (name, width) in zip(arrays, DEALT.items()):
        if name in ("phrases", "told"):
            cut = np.searchsorted(array >> np.uint64(64 - SHARD_BITS), np.arange(SHARDS + 1, dtype=np.uint64))
            first, phrases = cut[cut < len(array)], array
            array = np.diff(phrases, prepend=np.uint64(0))
            array[first] = phrases[first]
        data = array.view(np.uint8).reshape(-1, 8)
        columns += [(cut, data[:, :width]), (cut, data[:, width:])]
    for shard in range(0, SHARDS, 64):
        out = [pa.array(np.arange(shard, shard + 64, dtype=np.int32))]
        for cut, data in columns:
            cut = cut[shard:shard + 65]
            offsets = pa.py_buffer(((cut - cut[0]) * data.shape[1]).astype(np.int32))
            out.append(pa.Array.from_buffers(pa.binary(), 64, [None, offsets, pa.py_buffer(data[cut[0]:cut[-1]].tobytes())]))
        yield pa.RecordBatch.from_arrays(out, ["shard", *COLUMNS])


def _collected(rows: pa.Table) -> Iterator[np.ndarray]:
    """The arrays that :func:`_dealt` was given, as far as they are in ``rows``; phrases are in order in each row only."""
    for name, width in DEALT.items():
        low, high = rows[name].to_pylist(), rows[name + "_high"].to_pylist()
        count = np.array([len(x) // width for x in low])
        data = np.empty((count.sum(), 8), np.uint8)
        data[:, :width] = np.frombuffer(b"".join(low), np.uint8).reshape(len(data), width)
        data[:, width:] = np.frombuffer(b"".join(high), np.uint8).reshape(len(data), 8 - width)
        array = data.view(np.int64).reshape(-1)
        if name in ("phrases", "told"):
            sums = np.append(0, np.cumsum(array))
            array = sums[1:] - np.repeat(sums[np.cumsum(count) - count], count)
        yield array


def count_phrases(docs: DataFrame, inside: np.ndarray, before: np.ndarray | None, longest: int, leap: bool, minimum: int) -> DataFrame:
    """phrase, n, first, last: how often phrases occur whose first and last words are ``inside``.

    What an earlier pass has counted with ``before`` is left out, and with ``leap``, phrases also grow from
    new ones. ``first`` and ``last`` are the phrases of all words but the last or the first; of single words,
    both stand for their language and its total. They are told once a phrase is known to matter. Other phrases
    are left out if they occur less than ``minimum`` times.

    Most phrases are rare, and a row for each would fill the memory of the tasks that add them up. So counts
    travel as arrays, one for each shard of the phrases.
    """
    packed = [None if bitmap is None else bitmaps.pack(bitmap) for bitmap in (inside, before)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, before = (None if bitmap is None else bitmaps.unpack(bitmap) for bitmap in packed)
        counts, parts, held, past = [], [], 0, np.zeros(0, np.uint64)

        def passed_on() -> Iterator[pa.RecordBatch]:
            keys, first, last = (np.concatenate(x) for x in zip(*parts))
            keys, pick = np.unique(keys, return_index=True)
            new = ~np.isin(keys, past, assume_unique=True)
            yield from _dealt(*_summed(*(np.concatenate(x) for x in zip(*counts))), keys[new], first[pick][new], last[pick][new])
            return np.concatenate([past, keys[new]])

        for _, _, _, block in _blocks(batches):
            found = [block.languages] if before is None else []
            shorter = np.append(block.languages, np.uint64(0))
            for size, place, keys, new, known in block.phrases(inside, longest, before, leap):
                found.append(keys[new])
                told = known if before is None else new | known & ~bitmaps.has(before, keys)
                own, pick = np.unique(keys[told], return_index=True)
                at = place[told][pick]
                parts.append((own, shorter[at], shorter[at + (size > 1)]))
                shorter = np.zeros(len(shorter), np.uint64)
                shorter[place] = keys
            counts.append(np.unique(np.concatenate(found), return_counts=True))
            held += len(counts[-1][0]) + sum(len(x[0]) for x in parts[-longest:])
            if held > HELD:
                past = yield from passed_on()
                counts, parts, held = [], [], 0
        if counts:
            yield from passed_on()

    def merged(rows: pa.Table) -> pa.Table:
        keys, times, told, first, last = _collected(rows)
        told, pick = np.unique(told, return_index=True)
        keys, times = _summed(np.concatenate([keys, told]), np.concatenate([times, np.zeros(len(told), np.int64)]))
        known = np.isin(keys, told, assume_unique=True)
        kept = known | (times >= minimum)
        out = [keys[kept], times[kept]]
        for part in (first, last):
            whole = np.zeros(len(keys), np.int64)
            whole[known] = part[pick]
            out.append(pa.array(whole[kept], mask=~known[kept]))
        return pa.table(out, ["phrase", "n", "first", "last"])

    dealt = _texts(docs).mapInArrow(run, ", ".join(["shard int", *(f"{name} binary" for name in COLUMNS)]))
    return dealt.groupBy("shard").applyInArrow(merged, "phrase long, n long, first long, last long")


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("phrase").agg(F.sum("n").alias("n"), F.max("first").alias("first"), F.max("last").alias("last"))


def frequent_phrases(docs: DataFrame, minimum: int, longest: int = LONGEST, proposed: DataFrame | None = None) -> tuple[DataFrame, np.ndarray]:
    """phrase, n, first, last of every phrase that occurs ``minimum`` times, and a bitmap of them.

    Without ``proposed`` (phrase), phrases get one word longer in each pass. With it there are two passes at
    most; it costs counting where it is wrong.
    """
    inside, before, passes = bitmaps.empty(), None, []
    if proposed is not None:
        inside = bitmaps.with_column(inside, proposed, "phrase")
    while True:
        passes.append(materialize(count_phrases(docs, inside, before, longest, proposed is not None, minimum), "phrases"))
        grown = bitmaps.with_column(inside, passes[-1].filter(f"n >= {minimum} and phrase & 7 > 0"), "phrase")
        if (grown == inside).all() or proposed is not None and before is not None:
            return _total(reduce(DataFrame.unionByName, passes)).filter(F.col("n") >= minimum), grown
        inside, before = grown, inside


def with_part_counts(counts: DataFrame, longest: int) -> list[DataFrame]:
    """Phrases of two words, of three, and so on, with the counts of their parts.

    Columns: phrase, a, first, last, language, n (all words of the language), and for each place where the
    phrase can be cut, ``l`` and ``r``: how often what is before and after it occurs.
    """
    total = counts.filter("phrase & 7 = 0").select(F.col("phrase").alias("language"), F.col("n").alias("all"))
    none = F.array().cast("array<long>")
    levels = [counts.filter("phrase & 7 = 1").withColumnRenamed("first", "language").join(total, "language")
              .select("phrase", F.col("n").alias("a"), "language", F.col("all").alias("n"), none.alias("l"), none.alias("r"))]
    for size in range(2, longest + 1):
        shorter = levels[-1]
        first = shorter.select(F.col("phrase").alias("first"), "language", "n", F.concat("l", F.array("a")).alias("l"))
        last = shorter.select(F.col("phrase").alias("last"), F.concat(F.array("a"), "r").alias("r"))
        own = counts.filter(f"phrase & 7 = {size}").select("phrase", F.col("n").alias("a"), "first", "last")
        levels.append(materialize(own.join(first, "first").join(last, "last"), "phrase-parts"))
    return levels[1:]


def spell_phrases(docs: DataFrame, phrases: DataFrame, inside: np.ndarray, longest: int) -> DataFrame:
    """phrase, lang, text of the given phrases, as the texts have them."""
    packed = [bitmaps.pack(inside), bitmaps.pack(bitmaps.with_column(bitmaps.empty(), phrases, "phrase"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, wanted = map(bitmaps.unpack, packed)
        seen = set()
        for b, row, data, block in _blocks(batches):
            out = []
            for size, place, keys, _, _ in block.phrases(inside, longest):
                hit = bitmaps.has(wanted, keys) & (size > 1)
                keys, pick = np.unique(keys[hit], return_index=True)
                for key, i in zip(keys.view(np.int64).tolist(), place[hit][pick].tolist()):
                    if key not in seen:
                        seen.add(key)
                        words = (spans.LOWER[data[s:e]].tobytes() for s, e in zip(block.start[i:i + size], block.end[i:i + size]))
                        out.append((key, row + int(block.text[i]), b" ".join(words).decode()))
            keys, rows, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), b.column(2).take(pa.array(rows, pa.int64())), pa.array(texts, pa.string())],
                                             ["phrase", "lang", "text"])

    return _texts(docs).mapInArrow(run, "phrase long, lang string, text string").dropDuplicates(["phrase"])


def _best(phrases: DataFrame, most: int, *order) -> DataFrame:
    """The best phrases of each language, with all that tie; ranked in parts first, so no task sorts a language."""
    parts = Window.partitionBy("language", F.pmod("phrase", F.lit(509))).orderBy(*order)
    for window in (parts, Window.partitionBy("language").orderBy(*order)):
        phrases = phrases.withColumn("place", F.rank().over(window)).filter(F.col("place") <= most).drop("place")
    return phrases


def collocations(docs: DataFrame, minimum: int = MINIMUM, most: int = MOST, longest: int = LONGEST, sample: float = SAMPLE) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``most`` best phrases of each language of ``docs`` (text, lang).

    A phrase of 2 to ``longest`` words that occurs a >= ``minimum`` times is cut where 1000 * a * n / (l * r)
    is lowest, l and r being the counts of its parts and n that of all words. Phrases that never occur
    outside a longer one are left out. Ties go to the more frequent phrase, then to the first by its bytes.
    Null texts have no words; rows without a language form one, ``und``.
    """
    proposed, _ = frequent_phrases(docs.sample(sample, seed=1), max(2, int(minimum * sample / 2)), longest)
    counts, inside = frequent_phrases(docs, minimum, longest, proposed.filter("phrase & 7 > 0"))
    levels = with_part_counts(materialize(counts, "frequent-phrases"), longest)
    score = "cast(a * 1000 as decimal(19,0)) * cast(n as decimal(19,0)) div (cast(l[i] as decimal(19,0)) * cast(r[i] as decimal(19,0)))"
    cuts = f"array_min(transform(sequence(0, size(l) - 1), i -> struct({score} as score, i as cut, l[i] as l, r[i] as r)))"
    phrases = reduce(DataFrame.unionByName, levels).withColumn("cut", F.expr(cuts))
    inner = [longer.filter(F.element_at(counts, at) <= F.col("a")).select(F.col(part).alias("phrase"))
             for longer in levels[1:] for part, counts, at in (("first", "l", -1), ("last", "r", 1))]
    alone = phrases.join(reduce(DataFrame.unionByName, inner).distinct(), "phrase", "left_anti") if inner else phrases
    order = [F.desc("score"), F.desc("a")]
    best = materialize(_best(alone.select("phrase", "language", "a", "cut.l", "cut.r", "n", "cut.score"), most, *order), "best-phrases")
    spelled = best.join(spell_phrases(docs, best, inside, longest), "phrase")
    place = Window.partitionBy("language").orderBy(*order, "text")
    return (spelled.withColumn("rank", F.row_number().over(place).cast("long")).filter(F.col("rank") <= most)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
