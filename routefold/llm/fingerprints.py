"""Compact document fingerprints whose agreement estimates how many word shingles two texts share.

One-permutation MinHash: every five-word shingle is hashed once, the hash's upper bits choose a bin
and each bin keeps its smallest value. Empty bins borrow from a filled bin found in a random order of
their own (optimal densification), and only the lowest bits of each bin are stored, packed. The
likeness of two fingerprints corrects for bins that agree by chance.

A text without words (null, empty or blank) has an all-zero fingerprint with a leading mark; it is
like another such text (1.0) and unlike everything else (0.0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.llm import spans

BINS = 256
BITS = 8
SHINGLE_WORDS = 5


def _borrow_order(bins: int) -> np.ndarray:
    """order[i, j]: how late bin i would borrow from bin j; each row is a random order of all bins."""
    keys = spans.mix(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)
    return keys.argsort(1).argsort(1).astype(np.uint16)


_ORDER: dict[int, np.ndarray] = {}


def signatures(column: pa.Array, bins: int = BINS, size: int = SHINGLE_WORDS,
               lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The full bin values (rows x bins, 64 bits) of each text, and whether it has any word."""
    order = _ORDER.setdefault(bins, _borrow_order(bins))
    shift = np.uint64(64 - bins.bit_length() + 1)
    out = np.zeros((len(column), bins), np.uint64)
    filled = np.zeros(len(column), bool)
    for row, end, data, bounds in spans.text_blocks(column):
        hashes, at = spans.windows(*spans.word_hashes(data, bounds, lower), size)
        text = np.repeat(np.arange(end - row), np.diff(at))
        low = np.full((end - row) * bins, np.iinfo(np.uint64).max)
        np.minimum.at(low, text * bins + (hashes >> shift).astype(np.int64), spans.mix(hashes))
        low = low.reshape(-1, bins)
        empty = low == np.iinfo(np.uint64).max
        for i in np.flatnonzero(empty.any(1) & ~empty.all(1)):
            have, lack = np.flatnonzero(~empty[i]), np.flatnonzero(empty[i])
            low[i, lack] = low[i, have[order[lack[:, None], have].argmin(1)]]
        filled[row:end] = ~empty.all(1)
        out[row:end] = np.where(filled[row:end, None], low, np.uint64(0))
    return out, filled


def pack(values: np.ndarray, filled: np.ndarray, bits: int = BITS) -> list[str]:
    """The lowest ``bits`` bits of every bin as base64 text, after a mark for texts with words."""
    low = (values & np.uint64((1 << bits) - 1)).astype(np.uint8)
    rows = np.packbits(np.unpackbits(low[:, :, None], axis=2)[:, :, 8 - bits:].reshape(len(low), -1), axis=1)
    return [("w" if f else "-") + base64.b64encode(r.tobytes()).decode() for r, f in zip(rows, filled)]


def likeness(a: np.ndarray, b: np.ndarray, a_filled: np.ndarray, b_filled: np.ndarray,
             bits: int = BITS) -> np.ndarray:
    """Estimated share of common shingles (0 to 1), with chance agreement of the stored bits removed."""
    mask, chance = np.uint64((1 << bits) - 1), 2.0 ** -bits
    agree = ((a ^ b) & mask == 0).mean(1)
    return np.where(a_filled & b_filled, np.clip((agree - chance) / (1 - chance), 0, 1),
                    (a_filled == b_filled).astype(float))


def fingerprint(docs: DataFrame, bins: int = BINS, bits: int = BITS) -> DataFrame:
    """doc_id, fingerprint of every row of ``docs`` (doc_id, text); no shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(pack(*signatures(b.column(1), bins), bits), pa.string())],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text, bucket, ghost: the rows dealt out so that each one's successor is in its bucket.

    Documents stand in descending doc_id order (null last, ties by text) and the last is followed by
    the first. Buckets are ranges of doc_id cut at ids that occur, so the row that follows a bucket is
    known beforehand and a copy of it (``ghost``) ends the bucket; nothing needs a global sort.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    marks = F.percentile_approx(key, F.array(*[F.lit(i / n) for i in range(1, n)]), 100 * n) if n > 1 else F.array()
    cuts, top = docs.agg(marks, F.max(key)).first()
    cuts = sorted(set(cuts or []) - {top})
    known = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    rows = docs.select("doc_id", "text", key.alias("key"))
    bucket = F.size(F.filter(known, lambda c: c < F.col("key")))
    follows = F.when(F.col("key") == top, 0).when(F.array_contains(known, F.col("key")), bucket + 1)
    # a key that ends the table and one that ends a bucket are never the same: the top is no cut
    place = F.array(F.struct(bucket.alias("bucket"), F.lit(False).alias("ghost")),
                    F.struct(follows.alias("bucket"), F.lit(True).alias("ghost")))
    return (rows.select("doc_id", "text", "key", F.inline(F.filter(place, lambda p: p.bucket.isNotNull())))
            .repartitionById(len(cuts) + 1, F.col("bucket").cast("int"))
            .sortWithinPartitions("bucket", "ghost", F.desc("key"), "text")
            .select("doc_id", "text", "bucket", "ghost"))


def compare_with_edits(docs: DataFrame, bins: int = BINS, bits: int = BITS) -> DataFrame:
    """How fingerprints react when half of each text is replaced by the next document's opening.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (likeness to the edited text and to the next document in descending doc_id order).
    A null text counts as empty; repeated doc_ids follow one another in text order; one row per row.
    """

    def edit(own: str, following: str) -> str:
        half = len(own) // 2
        return own[:len(own) - half] + following[:half]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for b in batches:
            for lo in range(0, len(b), 256):
                part = b.slice(lo, 256)
                ids, texts = part.column(0).to_pylist(), part.column(1).fill_null("").to_pylist()
                buckets, ghosts = part.column(2).to_pylist(), part.column(3).to_pylist()
                values, filled = signatures(pa.array(texts, pa.large_string()), bins)
                if held:
                    ids, texts, buckets, ghosts = ([h, *x] for h, x in zip(held[:4], (ids, texts, buckets, ghosts)))
                    values, filled = np.vstack([held[4], values]), np.append(held[5], filled)
                held = ids[-1], texts[-1], buckets[-1], ghosts[-1], values[-1:], filled[-1:]
                at = [i for i in range(len(ids) - 1) if not ghosts[i]]
                if not at:
                    continue
                edited = [edit(texts[i], texts[i + 1]) for i in at]
                new, new_filled = signatures(pa.array(edited, pa.large_string()), bins)
                nxt = [i + 1 for i in at]
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i] for i in at], pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(pack(values[at], filled[at], bits)), pa.array(pack(new, new_filled, bits)),
                    pa.array(likeness(values[at], new, filled[at], new_filled, bits)),
                    pa.array(likeness(values[at], values[nxt], filled[at], filled[nxt], bits))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_text(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
