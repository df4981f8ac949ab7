"""High-dynamic-range histogram bins as Column expressions.

A histogram spec (min, max, significant figures) fixes log-linear bins with bounded relative
error: ``m = ceil(log2(2 * 10^sigfigs))`` sub-bucket bits and ``unit = floor(log2(min))``.
A value ``v`` lands in the bin

    shift = bitlen(v | ((2^m - 1) << unit)) - m
    lo    = (v >> shift) << shift,  width = 1 << shift

Values below 0, or at or above the first power of two ``2^(m + unit + k)`` (k >= 0) that
reaches ``max``, are out of range. Because a bin is a pair of longs, histograms are plain
grouping keys: they aggregate partially map-side, merge by summing counts, and never need a
user-defined type.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HdrSpec:
    min_value: int
    max_value: int
    sigfigs: int

    @property
    def m(self) -> int:
        return math.ceil(math.log2(2 * 10 ** self.sigfigs))

    @property
    def unit(self) -> int:
        return max(0, int(math.floor(math.log2(self.min_value)))) if self.min_value > 0 else 0

    @property
    def ceiling(self) -> int:
        """First value that is out of range."""
        e = self.m + self.unit
        while (1 << e) < self.max_value:
            e += 1
        return 1 << e


# latency defaults: 1 microsecond to 1 hour at 2 significant figures
LATENCY_SPEC = HdrSpec(1, 3_600_000_000, 2)


def in_range(v: Column, spec: HdrSpec) -> Column:
    return (v >= 0) & (v < F.lit(spec.ceiling))


def bin_shift(v: Column, spec: HdrSpec) -> Column:
    mask = ((1 << spec.m) - 1) << spec.unit
    return F.length(F.bin(v.bitwiseOR(F.lit(mask)))) - F.lit(spec.m)


def bin_lo(v: Column, spec: HdrSpec) -> Column:
    s = bin_shift(v, spec)
    return F.call_function("shiftleft", F.call_function("shiftright", v, s), s)


def bin_width(v: Column, spec: HdrSpec) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bin_shift(v, spec))
