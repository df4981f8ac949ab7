"""Removal of lines that occur earlier in the corpus, exactly or with a few edits.

A line of n bytes is cut into ``EDITS + 1`` segments. If another line is within ``EDITS`` edits, it has one
of the segments unchanged, near the same place; so each line's keys are its own segments and, for every
length a shorter partner may have, the substrings that could be that partner's segments. Lines with a
common key, directly or through others, are compared in families, in tiles of bounded size. Edit
distances are verified bit-parallel between the common start and end of two lines, and given up once
the limit is out of reach.

Of lines that are equal or linked that way the first in the corpus stays (smallest doc_id, null first,
then the earliest line). In lines under ``SHORTEST`` bytes a few edits change the meaning, so only equal
ones are repeats, and blank ones, which part paragraphs, always stay. Edits count UTF-8 bytes. Null texts
have no lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.llm import bitmaps, spans
from routefold.llm.components import connected_components
from routefold.session import materialize

EDITS = 2
SHORTEST = 30
PART_BYTES = 1 << 20
GROUP_BYTES = 1 << 18


def within(a: bytes, b: bytes, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``."""
    if abs(len(a) - len(b)) > edits:
        return False
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        step = 64  # compare long common parts in slices
        while start + step <= most and a[start:start + step] == b[start:start + step]:
            start += step
        start += start < most and a[start] == b[start]
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return len(a) + len(b) <= edits
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)  # where a column rises and falls by one, and its last cell
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(c, 0)
        flat = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(flat | up) & full, up & flat
        distance += bool(rise & top) - bool(fall & top)
        if distance - left > edits:
            return False
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | ~(flat | rise) & full, rise & flat
    return distance <= edits


def _keys(hasher: spans.SpanHasher, start: np.ndarray, size: np.ndarray, edits: int) -> np.ndarray:
    """The keys (lines x keys) under which a line meets every line within ``edits``."""
    parts, out = edits + 1, []
    for shorter in range(edits + 1):
        length = size - shorter
        for i in range(parts):
            base, extra = length // parts, length % parts
            at = i * base + np.maximum(0, i - (parts - extra))
            width = base + (i >= parts - extra)
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                salt = spans.mix((length * parts + i).astype(np.uint64))
                out.append(hasher(start + at + move, start + at + move + width) ^ salt)
    return np.stack(out, 1)


def _lines(data: np.ndarray, bounds: np.ndarray, shortest: int, short: bool = False):
    """Text, number within it, start, size and name of every line of ``shortest`` bytes or more.

    With ``short``, shorter lines that are not blank are there too.
    """
    breaks = np.flatnonzero(data == 0x0A)
    text = np.searchsorted(bounds, breaks, "right") - 1
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    owner = np.sort(np.concatenate([np.arange(len(bounds) - 1), text]), kind="stable")
    first = np.searchsorted(owner, np.arange(len(bounds) - 1))
    number = np.arange(len(owner)) - first[owner]
    end = np.append(start[1:] - 1, bounds[-1])
    last = np.append(owner[1:] != owner[:-1], True)
    end[last] = bounds[owner[last] + 1]
    keep = end - start >= shortest
    if short:
        words = spans.word_spans(data, bounds)[0]
        keep |= np.searchsorted(words, end) > np.searchsorted(words, start)
    hasher = spans.SpanHasher(data)
    return owner[keep], number[keep], start[keep], (end - start)[keep], hasher(start[keep], end[keep]).view(np.int64), hasher


def _scan(docs: DataFrame, shortest: int, what: str, edits: int = EDITS, wanted: bytes = b"") -> DataFrame:
    """Rows of every line: its ``keys``, its ``place`` (doc_id, text_hash, number) or its ``bytes``.

    Only places are told of lines under ``shortest`` bytes. A bitmap ``wanted`` leaves out other keys, or the
    bytes of other lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        asked = bitmaps.unpack(wanted) if wanted else None
        for b in batches:
            for row, _, data, bounds in spans.text_blocks(b.column(1)):
                owner, number, start, size, name, hasher = _lines(data, bounds, shortest, what == "place")
                if what == "place":
                    own = pa.array(row + owner)
                    columns = [pa.array(name), b.column(0).take(own), b.column(2).take(own), pa.array(number.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["line", "doc_id", "text_hash", "number"])
                    continue
                new = np.unique(name, return_index=True)[1]  # a task tells each line once
                if what == "bytes" and asked is not None:
                    new = new[bitmaps.has(asked, name[new].view(np.uint64))]
                new = new[~np.isin(name[new], seen)]
                seen = np.concatenate([seen, name[new]]) if len(seen) < 1_000_000 else name[new]
                if what == "keys":
                    keys = _keys(hasher, start[new], size[new], edits)
                    keys, line = keys.reshape(-1), np.repeat(name[new], keys.shape[1])
                    if asked is not None:
                        met = bitmaps.has(asked, keys)
                        keys, line = keys[met], line[met]
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(line)], ["key", "line"])
                else:
                    lines = [data[s:s + n].tobytes() for s, n in zip(start[new], size[new])]
                    yield pa.RecordBatch.from_arrays([pa.array(name[new]), pa.array(lines, pa.binary())], ["line", "bytes"])

    schema = {"place": "line long, doc_id long, text_hash long, number int", "keys": "key long, line long", "bytes": "line long, bytes binary"}
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, schema[what])


def _compare(rows: pd.DataFrame, edits: int) -> pd.DataFrame:
    """Links between the lines of a tile that are within ``edits``; at most one for each line joined."""
    rows = rows.drop_duplicates("line")
    names, lines = rows["line"].tolist(), rows["bytes"].tolist()
    size = np.array([len(x) for x in lines])
    start = np.cumsum(size) - size
    keys = _keys(spans.SpanHasher(np.frombuffer(b"".join(lines), np.uint8)), start, size, edits)
    label, out = list(range(len(lines))), []
    holders: dict[int, dict[int, list[int]]] = {}  # by key, then by what they are linked to

    def root(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    for i in np.argsort(size, kind="stable").tolist():
        tried = set()
        for key in set(keys[i].tolist()):
            groups = holders.setdefault(key, {})
            for old in [g for g in groups if label[g] != g]:
                groups.setdefault(root(old), []).extend(groups.pop(old))
            for group, members in list(groups.items()):
                if root(group) == root(i):
                    continue
                for j in members:
                    if j not in tried:
                        tried.add(j)
                        if within(lines[i], lines[j], edits):
                            out.append((names[i], names[j]))
                            label[root(i)] = root(j)
                            break
            groups.setdefault(root(i), []).append(i)
    return pd.DataFrame(out, columns=["a", "b"])


def near_lines(docs: DataFrame, edits: int = EDITS, shortest: int = SHORTEST) -> DataFrame:
    """node, component: lines (by the hash of their bytes) that are linked to another line."""
    shared = materialize(_scan(docs, shortest, "keys", edits).groupBy("key").agg(F.min("line").alias("first"), F.max("line").alias("last"))
                         .filter("first != last"), "shared-keys")
    met = bitmaps.pack(bitmaps.with_column(bitmaps.empty(), shared, "key"))  # few keys do, so hardly any are shuffled again
    families = connected_components(_scan(docs, shortest, "keys", edits, met).join(shared, "key").filter("line != first")
                                    .select(F.col("line").alias("a"), F.col("first").alias("b")).distinct())
    wanted = bitmaps.pack(bitmaps.with_column(bitmaps.empty(), families, "node"))
    texts = materialize(_scan(docs, shortest, "bytes", wanted=wanted).join(families.withColumnRenamed("node", "line"), "line")
                        .dropDuplicates(["line"]), "family-lines")
    # a family is cut into parts that grow in number and in size alike; each two of them make a tile
    parts = texts.groupBy("component").agg(F.ceil(F.sqrt(F.sum(F.length("bytes")) / PART_BYTES)).alias("parts"))
    own = F.pmod("line", F.col("parts"))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda p: F.least(own, p) * F.col("parts") + F.greatest(own, p))
    tiled = texts.join(parts, "component").select("component", "line", "bytes", F.explode(tiles).alias("tile"))
    # small families share a group, as each costs a call; lines of different families have no common key
    groups = int(texts.agg(F.sum(F.length("bytes"))).first()[0] or 0) // GROUP_BYTES + 1
    group = F.pmod(F.xxhash64("component", "tile"), F.lit(groups))
    return connected_components(tiled.groupBy(group.alias("group")).applyInPandas(lambda rows: _compare(rows, edits), "a long, b long"))


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, n_lines, n_removed, kept_text for every row of ``docs`` (doc_id, text).

    ``kept_text`` has the lines that stay, with their line breaks. Rows that repeat a doc_id are judged each
    by its own text, and alike if that is the same.
    """
    near = near_lines(docs, edits, shortest)
    places = _scan(docs, shortest, "place").join(near.withColumnRenamed("node", "line"), "line", "left").select(
        F.coalesce("component", "line").alias("group"), F.struct("doc_id", "text_hash", "number").alias("place"))
    first = places.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    gone = (places.join(first, "group").filter("place != first").groupBy(F.col("place.doc_id").alias("owner"), F.col("place.text_hash").alias("version"))
            .agg(F.sort_array(F.collect_set("place.number")).alias("gone")))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    kept = F.filter(F.col("lines"), lambda x, i: ~F.array_contains("gone", i))
    return (docs.select("doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("owner")) & (F.xxhash64("text") == F.col("version")), "left")
            .select("doc_id", F.when(F.col("text").isNull(), F.array().cast("array<string>")).otherwise(lines).alias("lines"), "gone")
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
                    F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept_text")))
