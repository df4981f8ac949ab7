"""Removal of passages that occur earlier in the corpus, however they are spread over documents.

A window is a run of ``size`` words of one document. Each window has an anchor: the smallest hash of
the short phrases in it. Equal windows have equal anchors, so only anchors that occur twice matter and
consecutive windows with one anchor travel together as a segment.

1. Anchors are counted over the corpus. Those that repeat travel to the tasks as a bitmap of fixed size.
2. Segments whose anchor repeats are found in the texts. Equal segments are reduced to the first of
   them before anything else: of all others every window is a repeat.
3. Shards of the distinct segments, by anchor, are indexed (see ``fm_index``) and searched for windows
   that another segment, or an earlier place in the same one, already has.
4. Words covered by a repeated window go.

An anchor that occurs very often would crowd one shard. Its segments are cut into single windows, for
which step 2 alone gives the whole answer, and left out of step 3. "Earlier" means a smaller doc_id (null ids first), then an
earlier start. Rows that repeat both doc_id and text count as one document; rows that repeat only the
doc_id are ordered by a hash of their text. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.llm import bitmaps, spans
from routefold.llm.fm_index import WordIndex
from routefold.session import materialize

WINDOW = 20
PHRASE = 4
SHARD_WORDS = 400_000
CROWDED = 10_000
BITMAP_BITS = 27


def _segments(data: np.ndarray, bounds: np.ndarray, size: int):
    """Per text of a block: word hashes, and per segment: text, first window, windows and anchor."""
    words, first = spans.word_hashes(data, bounds)
    phrases, at = spans.windows(words, first, PHRASE)
    low, reach, width = phrases, size - PHRASE + 1, 1
    while width < reach:  # the smallest of ``reach`` phrases from each one on
        step = min(width, reach - width)
        low = np.minimum(low, np.append(low[step:], low[-1:].repeat(min(step, len(low)))))
        width += step
    count = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    anchor = low[at[text] + start]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]))) if len(text) else text
    return words, first, phrases, at, text[new], start[new], np.diff(np.append(new, len(text))), anchor[new].view(np.int64)


def repeated_anchors(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the anchors that occur more than once in the corpus, and of those that occur very often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, end, data, bounds in spans.text_blocks(b.column(0)):
                _, _, phrases, at, text, _, _, anchor = _segments(data, bounds, size)
                # how often the anchor's phrase occurs in its own text, which may repeat itself
                salt = spans.mix(np.arange(end - row, dtype=np.uint64))
                keys, times = np.unique(phrases ^ np.repeat(salt, np.diff(at)), return_counts=True)
                own, pick = np.unique(anchor.view(np.uint64) ^ salt[text], return_index=True)
                times = times[np.searchsorted(keys, own)] if len(own) else times[:0]
                # anchors are small hashes, so they are spread anew
                anchors, group = np.unique(spans.mix(anchor[pick].view(np.uint64)), return_inverse=True)
                times = np.bincount(group, times, len(anchors)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(times)], ["anchor", "times"])

    anchors = docs.select("text").mapInArrow(run, "anchor long, times int")
    many = materialize(anchors.groupBy("anchor").agg(F.sum("times").alias("total")).filter("total > 1"), "anchors")
    return (bitmaps.with_column(bitmaps.empty(BITMAP_BITS), many, "anchor"),
            bitmaps.with_column(bitmaps.empty(BITMAP_BITS), many.filter(F.col("total") > CROWDED), "anchor"))


class _Cuts:
    """The segments of a block of texts whose anchors repeat."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, size: int, repeated: np.ndarray, crowded: np.ndarray):
        words, first, phrases, at, text, start, count, anchor = _segments(data, bounds, size)
        spread = spans.mix(anchor.view(np.uint64))
        keep = bitmaps.has(repeated, spread)
        text, start, count, anchor, spread = (x[keep] for x in (text, start, count, anchor, spread))
        reach = count + size - PHRASE
        same = phrases[spans.gather(at[text] + start, reach)] == np.repeat(anchor.view(np.uint64), reach)
        loops = np.bincount(np.repeat(np.arange(len(text)), reach), same, len(text)) > 1
        split = bitmaps.has(crowded, spread)
        pieces = np.where(split, count, 1)
        step = spans.gather(np.zeros(len(text), np.int64), pieces)
        self.text, start, self.anchor, self.loops, self.crowded = (np.repeat(x, pieces) for x in (text, start, anchor, loops, split))
        self.start, self.windows = start + step, np.repeat(np.where(split, 1, count), pieces)
        hasher, self.begin, self.length = spans.SpanHasher(words), first[self.text] + self.start, self.windows + size - 1
        self.content = hasher(self.begin, self.begin + self.length)
        self.version = hasher(first[:-1], first[1:]).view(np.int64)[self.text]
        self.words = words


def cut_segments(docs: DataFrame, repeated: bytes, crowded: bytes, size: int) -> DataFrame:
    """anchor, content, doc_id, version, start, windows, loops, crowded of segments with a repeated anchor.

    ``content`` and ``version`` are hashes of the segment's and the whole text's words; ``loops`` tells
    that the anchor's phrase occurs twice within the segment, which may then repeat itself; ``crowded``
    that the segment is a single window because its anchor occurs very often.
    """
    names = ["anchor", "content", "doc_id", "version", "start", "windows", "loops", "crowded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = bitmaps.unpack(repeated), bitmaps.unpack(crowded)
        for b in batches:
            for row, _, data, bounds in spans.text_blocks(b.column(1)):
                c = _Cuts(data, bounds, size, *anchors)
                yield pa.RecordBatch.from_arrays([
                    pa.array(c.anchor), pa.array(c.content.view(np.int64)), b.column(0).take(pa.array(row + c.text)), pa.array(c.version),
                    pa.array(c.start.astype(np.int32)), pa.array(c.windows.astype(np.int32)), pa.array(c.loops), pa.array(c.crowded)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "anchor long, content long, doc_id long, version long, start int, windows int, loops boolean, crowded boolean")


def segment_words(docs: DataFrame, contents: DataFrame, repeated: bytes, crowded: bytes, size: int) -> DataFrame:
    """content, words: the word hashes of the segments whose ``content`` is asked for, each once."""
    packed = bitmaps.pack(bitmaps.with_column(bitmaps.empty(BITMAP_BITS), contents, "content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, wanted = (bitmaps.unpack(repeated), bitmaps.unpack(crowded)), bitmaps.unpack(packed)
        for b in batches:
            for _, _, data, bounds in spans.text_blocks(b.column(0)):
                c = _Cuts(data, bounds, size, *anchors)
                content, pick = np.unique(c.content, return_index=True)
                keep = bitmaps.has(wanted, content) & ~c.crowded[pick]
                content, pick = content[keep], pick[keep]
                begin, length = c.begin[pick], c.length[pick]
                cuts = np.concatenate([[0], np.cumsum(8 * length)]).astype(np.int32)
                taken = pa.Array.from_buffers(pa.binary(), len(pick), [None, pa.py_buffer(cuts), pa.py_buffer(c.words[spans.gather(begin, length)])])
                yield pa.RecordBatch.from_arrays([pa.array(content.view(np.int64)), taken], ["content", "words"])

    found = docs.select("text").mapInArrow(run, "content long, words binary")
    return found.join(contents.select("content"), "content", "left_semi").groupBy("content").agg(F.first("words").alias("words"))


def _search(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """content, runs: the windows of each distinct segment that occur earlier, as (first, end) pairs."""
    rows = rows.sort_values(["doc_id", "version", "start"], na_position="first")
    length = rows["windows"].to_numpy() + size  # its words and a separator
    begin = np.cumsum(length) - length
    text = np.frombuffer(b"".join(w + bytes(8) for w in rows["words"]), np.uint64)
    place, phrase = WordIndex(text, size).repeated()
    order = np.lexsort((place, phrase))
    place, phrase = place[order], phrase[order]
    later = np.sort(place[1:][phrase[1:] == phrase[:-1]])
    owner = np.searchsorted(begin, later, "right") - 1
    cut = np.flatnonzero(np.append(True, (np.diff(later) > 1) | (np.diff(owner) > 0))) if len(later) else later
    stop = np.append(cut[1:], len(later)) - 1
    runs: dict[int, list[int]] = {}
    for o, lo, hi in zip(owner[cut], later[cut], later[stop] if len(later) else later):
        runs.setdefault(o, []).extend((int(lo - begin[o]), int(hi - begin[o]) + 1))
    contents = rows["content"].to_numpy()
    return pd.DataFrame({"content": [contents[o] for o in runs], "runs": list(runs.values())})


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, gone: per document the windows that occur earlier, as (version, first, end)."""
    anchors = [bitmaps.pack(bitmap) for bitmap in repeated_anchors(docs, size)]
    segments = materialize(cut_segments(docs, *anchors, size), "segments")
    place = F.struct("doc_id", "version", "start")
    firsts = materialize(segments.groupBy("content").agg(
        F.min(place).alias("place"), F.first("anchor").alias("anchor"), F.first("windows").alias("windows"),
        F.first("loops").alias("loops"), F.first("crowded").alias("crowded")), "distinct-segments")
    # a segment that no other distinct one can resemble need not be searched; distinct single windows never do
    longer = firsts.filter("not crowded")
    rivals = longer.groupBy("anchor").agg((F.count("*") > 1).alias("rivals"))
    searched = materialize(longer.join(rivals, "anchor").filter("rivals or loops"), "searched-segments")
    shards = int(searched.agg(F.sum(F.col("windows") + size)).first()[0] or 0) // SHARD_WORDS + 1
    words = segment_words(docs, searched, *anchors, size)
    found = (searched.join(words, "content").select("content", "place.*", "windows", "words", F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
             .groupBy("shard").applyInPandas(lambda rows: _search(rows, size), "content long, runs array<int>"))
    # written first, so that the join below reads two plain shuffles and Spark can split a passage found everywhere
    known = materialize(firsts.select("content", F.col("place").alias("first")).join(found, "content", "left"), "known-segments")
    pairs = F.transform(F.sequence(F.lit(0), (F.size("runs") / 2 - 1).cast("int")), lambda i: F.struct(
        F.col("version"), (F.col("start") + F.col("runs")[(i * 2).cast("int")]).alias("from"),
        (F.col("start") + F.col("runs")[(i * 2 + 1).cast("int")]).alias("to")))
    whole = F.array(F.struct(F.col("version"), F.col("start").alias("from"), (F.col("start") + F.col("windows")).alias("to")))
    gone = F.when(~F.col("first").eqNullSafe(place), whole).when(F.size("runs") > 0, pairs)
    return (segments.join(known, "content").select("doc_id", F.explode(gone).alias("g"))
            .groupBy("doc_id").agg(F.collect_list("g").alias("gone")))


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed, kept_text for every row of ``docs`` (doc_id, text).

    ``kept_text`` has the words that stay, joined by single spaces. Windows are judged on the input,
    not on what is left of it.
    """
    gone = repeated_windows(docs, size).withColumnRenamed("doc_id", "owner")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo in range(0, len(b), 256):
                part, out = b.slice(lo, 256), []
                for text, cuts in zip(part.column(1).fill_null("").to_pylist(), part.column(2).to_pylist()):
                    data = text.encode()
                    words = data.split()
                    keep = np.ones(len(words), bool)
                    if cuts:
                        raw = np.frombuffer(data, np.uint8)
                        hashes = spans.word_hashes(raw, np.array([0, len(raw)]))[0]
                        version = int(spans.SpanHasher(hashes)(np.array([0]), np.array([len(hashes)])).view(np.int64)[0])
                        for c in cuts:
                            if c["version"] == version:
                                keep[c["from"]:c["to"] + size - 1] = False
                    removed = len(words) - int(keep.sum())
                    out.append((len(words), removed, b" ".join(compress(words, keep) if removed else words).decode()))
                n, removed, kept = zip(*out)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.select("doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("owner")), "left").drop("owner")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string"))
