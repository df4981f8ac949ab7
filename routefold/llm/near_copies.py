"""Near-duplicate documents by the share of word shingles they have in common.

1. Documents with equal shingle sets form a class; everything after this works on classes, so large
   groups of copies cost nothing more.
2. Each class has a signature of b-bit MinHash symbols, cut into chunks. By the pigeonhole principle two
   signatures that differ in at most ``chunks * (ERRORS + 1) - 1`` symbols agree on some chunk but for
   ``ERRORS`` symbols, so they share a key when every allowed place of an error is left out in turn.
3. Classes that share keys, directly or through others, form families. A family is compared on its full
   shingle sets: whole in one task, or, above a bound on its size, in tiles of two parts each so that
   every pair still meets. Only links that join something are passed on, never all pairs.
4. Verified links make the components.

The lower the likeness asked for, the more chunks there are, so that the chance that a pair just as
alike shares no key is at most ``MISSED``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.llm import spans
from routefold.llm.components import connected_components
from routefold.session import materialize

LIKENESS = 0.85
SHINGLE_WORDS = 5
CHUNK_SYMBOLS = 6
ERRORS = 1
MISSED = 3e-5
TILE_SHINGLES = 10_000


def chunks_for(likeness: float) -> int:
    """The fewest chunks with which pairs of this likeness are missed no more often than ``MISSED``."""
    agree = sum(comb(CHUNK_SYMBOLS, k) * likeness ** (CHUNK_SYMBOLS - k) * (1 - likeness) ** k for k in range(ERRORS + 1))
    return ceil(log(MISSED) / log(1 - agree)) if agree < 1 else 1


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text, ASCII letters in lower case."""
    for row, end, data, bounds in spans.text_blocks(column):
        hashes, at = spans.windows(*spans.word_hashes(data, bounds, lower=True), size)
        for i in range(end - row):
            yield row + i, np.unique(hashes[at[i]:at[i + 1]])


def _name(shingles: np.ndarray) -> int:
    """A 64-bit name for a shingle set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signature(shingles: np.ndarray, factors: np.ndarray) -> bytes:
    """One 16-bit symbol for each factor: the upper bits of the smallest of all shingles times it."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for lo in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[lo:lo + 4096, None] * factors).min(0))
    return (spans.mix(least) >> np.uint64(48)).astype("<u2").tobytes()


def describe(docs: DataFrame, chunks: int, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, node, signature, text_hash per row; ``node`` names the shingle set, null when it is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = spans.mix(np.arange(1, chunks * CHUNK_SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
        for b in batches:
            rows = [(len(s), _name(s), _signature(s, factors)) if len(s)
                    else (0, None, None) for _, s in _sets(b.column(1), size)]
            n, node, signature = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(signature, pa.binary()),
                                              b.column(2)], ["doc_id", "n_shingles", "node", "signature", "text_hash"])

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(run, "doc_id long, n_shingles long, node long, signature binary, text_hash long"))


def families(classes: DataFrame, chunks: int) -> DataFrame:
    """node, component: classes (node, signature) linked, perhaps through others, by a common key."""
    keys = []
    for chunk in range(chunks):
        for left_out in combinations(range(CHUNK_SYMBOLS), ERRORS):
            symbols = [F.substring("signature", 2 * (chunk * CHUNK_SYMBOLS + i) + 1, 2)
                       for i in range(CHUNK_SYMBOLS) if i not in left_out]
            keys.append(F.xxhash64(F.lit(chunk), *map(F.lit, left_out), *symbols))
    keyed = classes.select("node", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first != last")
    return connected_components(keyed.join(shared, "key").filter("node != first")
                                .select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())


def _postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, where the holders of each begin, and the holders: places in ``sets``."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    distinct, first = np.unique(shingles[order], return_index=True)
    holders = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    return distinct, np.append(first, len(holders)), holders


def _links(nodes: list[int], sets: list[np.ndarray], likeness: float) -> list[tuple[int, int]]:
    """Links that join all sets that are as alike as asked, directly or through others; at most one a set.

    Each set, once reached, is compared with the sets not reached yet. Those leave the index whenever
    they are half of it, so a large group of near copies is not compared pair by pair.
    """
    size = np.array([len(s) for s in sets])
    indexed = np.arange(len(sets))
    distinct, first, holders = _postings(sets)
    waiting, out, queue = np.ones(len(sets), bool), [], []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue.append(seed)
        while queue:
            left = np.flatnonzero(waiting)
            if not len(left):
                return out
            if 2 * len(left) <= len(indexed):
                indexed = left
                distinct, first, holders = _postings([sets[i] for i in left])
            i = queue.pop()
            at = np.minimum(np.searchsorted(distinct, sets[i]), len(distinct) - 1)
            at = at[distinct[at] == sets[i]]
            common = np.bincount(holders[spans.gather(first[at], first[at + 1] - first[at])], minlength=len(indexed))
            near = indexed[common * (1 + likeness) >= likeness * (size[indexed] + size[i]) - 1e-9]
            near = near[waiting[near]]
            waiting[near] = False
            queue += near.tolist()
            out += [(nodes[i], nodes[j]) for j in near]
    return out


def verified_links(docs: DataFrame, members: DataFrame, likeness: float, size: int = SHINGLE_WORDS) -> DataFrame:
    """a, b: enough true links to connect what belongs together within each family.

    ``members`` has doc_id, node, n_shingles and component of the classes to compare. The parts of a
    family grow in number and in size alike, so neither one task nor the copies made of a set get large.
    """
    totals = members.groupBy("component").agg(F.ceil(F.sqrt(F.sum("n_shingles") / TILE_SHINGLES)).alias("parts"))
    chosen = members.join(totals, "component").select(F.col("doc_id").alias("member"), "node", "component", "parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            node, component, parts = (b.column(i).to_pylist() for i in range(1, 4))
            rows = []
            for i, s in _sets(b.column(0), size):
                # a repeated doc_id may bring another text along; its set has another name
                if _name(s) == node[i]:
                    own = node[i] % parts[i]
                    tiles = [min(own, p) * parts[i] + max(own, p) for p in range(parts[i])]
                    rows += [(component[i], t, node[i], s.astype("<u8").tobytes()) for t in tiles]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["component", "tile", "node", "shingles"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        sets = [np.frombuffer(s, "<u8") for s in rows["shingles"]]
        return pd.DataFrame(_links(rows["node"].tolist(), sets, likeness), columns=["a", "b"])

    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("member")))
    return (texts.select("text", "node", "component", "parts")
            .mapInArrow(run, "component long, tile long, node long, shingles binary")
            .groupBy("component", "tile").applyInPandas(compare, "a long, b long"))


def group_near_copies(docs: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every row of ``docs`` (doc_id, text).

    Documents are linked when the shingles they share make up at least ``likeness`` of those that either
    has; component_id is the smallest doc_id that links lead to. A text without words is alone. Null
    ids never name a component unless all of its ids are null. Rows that repeat an id are judged by their text.
    """
    return _judged(docs, likeness).drop("text_hash")


def _judged(docs: DataFrame, likeness: float) -> DataFrame:
    """As ``group_near_copies``, with a hash of each row's text."""
    chunks = chunks_for(likeness)
    described = materialize(describe(docs, chunks), "shingle-sets")
    classes = described.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    members = classes.join(families(classes, chunks), "node").select("doc_id", "node", "n_shingles", "component")
    linked = connected_components(verified_links(docs, members, likeness))
    group = F.coalesce("component", "node")
    least = (classes.join(linked, "node", "left").select("node", "doc_id", group.alias("group")))
    names = least.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = least.join(names, "group").select("node", "component_id")
    out = described.join(named, "node", "left").withColumn(
        "component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")


def drop_near_copies(docs: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """``docs`` with one document of each group, all columns kept; rows without a doc_id always stay.

    Rows that share a doc_id are judged each by its own text.
    """
    gone = _judged(docs, likeness).filter("not kept").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return rows.join(gone, ["doc_id", "text_hash"], "left_anti").select("row.*")
