"""Skew-proof ordered scans per key: previous row, running sums and forward fill.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so one hot key
(a crash-looping container, a busy client, the busiest endpoint) serialises the job. These
helpers split each key further by a *bucket* column that never decreases along the order
(an hour of event time, a range of sequence numbers). The scan runs inside each
(key, bucket) slice in parallel; a small per-bucket summary, one row per (key, bucket),
carries the state of earlier buckets forward and is joined back. The big side is
partitioned on (key, bucket) once and that partitioning is reused by the join.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefold.session import materialize

_B = "_scan_bucket"
RANGE_ROWS = 250_000


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    out = left.join(right, cond, "left")
    return out.drop(*[right[k] for k in keys])


def keyed_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
              bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same key in ``order``.

    ``order`` must be unique within a key; ``bucket`` must not decrease along ``order``.
    The first row of a key gets nulls.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.withColumn("_scan_first", F.lag(F.lit(1)).over(w).isNull())
    for c in cols:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    last = (d.groupBy(*keys, _B)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_scan_last")))
    carry = (last.withColumn("_scan_carry", F.lag("_scan_last").over(Window.partitionBy(*keys).orderBy(_B)))
             .select(*keys, _B, "_scan_carry"))
    d = _key_join(d, carry, keys + [_B])
    for c in cols:
        d = d.withColumn(prefix + c, F.when(F.col("_scan_first"), F.col("_scan_carry")[c])
                         .otherwise(F.col(prefix + c)))
    return d.drop(_B, "_scan_first", "_scan_carry")


def keyed_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                      bucket: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the key (and this one if inclusive)."""
    keys, order = list(keys), list(order)
    d = df.withColumn(_B, bucket).withColumn("_scan_v", value)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_scan_in", F.coalesce(F.sum("_scan_v").over(w), F.lit(0)))
    totals = d.groupBy(*keys, _B).agg(F.sum("_scan_v").alias("_scan_t"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = (totals.withColumn("_scan_carry", F.coalesce(F.sum("_scan_t").over(wb), F.lit(0)))
             .select(*keys, _B, "_scan_carry"))
    d = _key_join(d, carry, keys + [_B])
    return (d.withColumn(out, F.col("_scan_in") + F.coalesce(F.col("_scan_carry"), F.lit(0)))
            .drop(_B, "_scan_v", "_scan_in", "_scan_carry"))


def keyed_ffill(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the key."""
    keys, order = list(keys), list(order)
    d = df.withColumn(_B, bucket).withColumn("_scan_v", value)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_scan_in", F.last("_scan_v", ignorenulls=True).over(w))
    # one summary row per (key, bucket): its last non-null value, or null if it has none
    lasts = (d.groupBy(*keys, _B)
             .agg(F.max_by("_scan_v", F.when(F.col("_scan_v").isNotNull(), F.struct(*order)))
                  .alias("_scan_t")))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = (lasts.withColumn("_scan_carry", F.last("_scan_t", ignorenulls=True).over(wb))
             .select(*keys, _B, "_scan_carry"))
    d = _key_join(d, carry, keys + [_B])
    return (d.withColumn(out, F.coalesce(F.col("_scan_in"), F.col("_scan_carry")))
            .drop(_B, "_scan_v", "_scan_in", "_scan_carry"))


def global_row_number(df: DataFrame, order: str | Sequence[str], out: str = "n") -> DataFrame:
    """Number all rows 1..N in ``order`` (unique) without funnelling them through one task.

    The rows are written once and counted, then dealt over ranges of ``order`` (boundaries from a
    sample) of about ``RANGE_ROWS`` each, however many there are. A row's place in its sorted range is
    written with it, since a second run of the sampling could draw other boundaries, and shifted by the
    row count of all earlier ranges. Only these counts, one per range, meet in one place (a broadcast).
    """
    order = [order] if isinstance(order, str) else list(order)
    rows = materialize(df, "unnumbered")
    dealt = rows.repartitionByRange(rows.count() // RANGE_ROWS + 1, *order).sortWithinPartitions(*order)
    s = materialize(dealt.withColumn("_place", F.monotonically_increasing_id()), "ranges")
    # the upper bits of the id are the range, the lower 33 the place in it
    s = s.withColumn("_pid", F.shiftright("_place", 33)).withColumn("_rn", F.col("_place").bitwiseAND((1 << 33) - 1) + 1)
    counts = s.groupBy("_pid").agg(F.max("_rn").alias("_c"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (s.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_place", "_pid", "_rn", "_off"))
