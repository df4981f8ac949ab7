"""Sets of 64-bit hashes as bitmaps of fixed size, small enough to travel to every task.

A bitmap never misses a hash it was given, but may have others too, the more the fuller it is. It serves to
leave out early what does not matter; what it lets through must be checked or do no harm.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def empty(bits: int = BITS) -> np.ndarray:
    return np.zeros(1 << bits - 6, np.uint64)


def has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each of the hashes, which should be spread evenly."""
    place = hashes >> np.uint64(59 - len(bitmap).bit_length())
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def with_column(bitmap: np.ndarray, rows: DataFrame, name: str) -> np.ndarray:
    """The bitmap with a column of hashes added. No more than its own size ever comes to the driver."""
    bits = len(bitmap).bit_length() + 5
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{name}`, {64 - bits}) & 63 as int))")
    cells = (rows.select(F.shiftrightunsigned(name, 70 - bits).cast("int").alias("cell"), bit.alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = bitmap.copy()
    out[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return out


def pack(bitmap: np.ndarray) -> bytes:
    """The bitmap as it travels: small as long as it is rather empty."""
    return zlib.compress(bitmap.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint64)
