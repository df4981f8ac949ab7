"""Histogram operators: build, correct, merge, summarise and read HDR histograms.

A histogram is a DataFrame of rows (keys..., lo, width, n). Building one is a group-by on
(keys, bin) with map-side partial aggregation, so a hot key costs one small hash-map entry
per bin per task. Reading one (quantiles, CDF) runs a window per key over its *bins*, whose
number is bounded by the spec (a few thousand at most) whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefold.functions.hdr import LATENCY_SPEC, HdrSpec, bin_lo, bin_width, in_range

DEFAULT_QUANTILES = [50.0, 75.0, 95.0, 99.0, 99.9]
MAX_CDF_TICKS = 64


def histogram(df: DataFrame, keys: Sequence[str], value: Column, spec: HdrSpec = LATENCY_SPEC,
              weight: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(histogram, rejects): keys, lo, width, n; and keys, value, n for out-of-range values."""
    keys = list(keys)
    w = weight if weight is not None else F.lit(1).cast("bigint")
    d = df.select(*keys, value.alias("_v"), w.alias("_w"))
    ok = in_range(F.col("_v"), spec)
    hist = (d.filter(ok).groupBy(*keys, bin_lo(F.col("_v"), spec).alias("lo"))
            .agg(F.sum("_w").alias("n"))
            .withColumn("width", bin_width(F.col("lo"), spec))
            .select(*keys, "lo", "width", "n"))
    rejects = (d.filter(~ok | F.col("_v").isNull()).groupBy(*keys, F.col("_v").alias("value"))
               .agg(F.sum("_w").alias("n")))
    return hist, rejects


def corrected_histogram(df: DataFrame, keys: Sequence[str], value: Column, interval: int,
                        spec: HdrSpec = LATENCY_SPEC) -> tuple[DataFrame, DataFrame]:
    """Histogram corrected for coordinated omission at an expected ``interval``.

    Each in-range value v is recorded, and when v > interval also v - interval,
    v - 2 * interval, ... while at least ``interval``. Equal values are counted first, so the
    back-fill is generated once per distinct (key, value), weighted by its count.
    """
    keys = list(keys)
    d = df.select(*keys, value.alias("_v"))
    counted = d.filter(in_range(F.col("_v"), spec)).groupBy(*keys, "_v").agg(F.count("*").alias("_w"))
    i = F.lit(interval).cast("bigint")
    fill = F.when(F.col("_v") >= 2 * i, F.sequence(F.col("_v") - i, i, -i)).otherwise(F.array().cast("array<bigint>"))
    values = counted.select(*keys, "_w", F.explode(F.concat(F.array(F.col("_v")), fill)).alias("_x"))
    hist, _ = histogram(values, keys, F.col("_x"), spec, F.col("_w"))
    rejects = d.filter(~in_range(F.col("_v"), spec) | F.col("_v").isNull()) \
        .groupBy(*keys, F.col("_v").alias("value")).agg(F.count("*").alias("n"))
    return hist, rejects


def merge_histograms(hist: DataFrame, keys: Sequence[str], spec: HdrSpec) -> tuple[DataFrame, DataFrame]:
    """Re-record every bin at its ``lo``, weighted by ``n``, into ``spec`` grouped by ``keys``.

    Returns (histogram, dropped) where dropped holds keys and the count that overflowed.
    """
    keys = list(keys)
    merged, rej = histogram(hist, keys, F.col("lo"), spec, F.col("n"))
    dropped = rej.groupBy(*keys).agg(F.sum("n").alias("dropped"))
    return merged, dropped


def summary(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, n, min_us, max_us, mean_us, stddev_us from bins (mid = lo + width / 2)."""
    keys = list(keys)
    mid = F.col("lo") + F.shiftright(F.col("width"), 1)
    h = hist.withColumn("_mid", mid.cast("double"))
    w = Window.partitionBy(*keys)
    h = (h.withColumn("_tot", F.sum("n").over(w))
         .withColumn("_mean", F.sum(F.col("n") * F.col("_mid")).over(w) / F.col("_tot")))
    return (h.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("lo").alias("min_us"), F.max("lo").alias("max_us"),
        F.first("_mean").alias("mean_us"),
        F.sqrt(F.sum(F.col("n") * (F.col("_mid") - F.col("_mean")) ** 2) / F.first("_tot")).alias("stddev_us")))


def _running(hist: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("lo")
    return (hist.withColumn("_cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_prev", F.col("_cum") - F.col("n"))
            .withColumn("_total", F.sum("n").over(Window.partitionBy(*keys))))


def quantiles(hist: DataFrame, keys: Sequence[str], qs: Sequence[float] = DEFAULT_QUANTILES,
              value_name: str = "value_us") -> DataFrame:
    """keys, q, value: the value at each quantile (0..100).

    rank = floor(min(q, 100) / 100 * N + 0.5); the answer is lo + width - 1 of the first bin
    whose running count reaches the rank, and 0 for rank 0.
    """
    keys = list(keys)
    h = _running(hist, keys)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    h = h.select(*keys, "lo", "width", "_cum", "_prev", "_total", F.explode(qarr).alias("q"))
    rank = F.floor(F.least(F.col("q"), F.lit(100.0)) / 100.0 * F.col("_total") + 0.5)
    h = h.withColumn("_rank", rank)
    # the bin that answers: the first whose running count reaches the rank
    hit = h.filter((F.col("_cum") >= F.col("_rank")) & ((F.col("_prev") < F.col("_rank")) | (F.col("_rank") <= 0)))
    return (hit.groupBy(*keys, "q").agg(F.min_by(F.col("lo") + F.col("width") - 1, F.col("lo")).alias("_val"),
                                       F.first("_rank").alias("_rank"))
            .select(*keys, "q", F.when(F.col("_rank") <= 0, F.lit(0).cast("bigint")).otherwise(F.col("_val"))
                    .alias(value_name)))


def cdf(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, tick, count, value_us: cumulative distribution at ticks 100 * (1 - 2^-k).

    Tick k reports the first non-empty bin whose running count reaches
    floor(tick / 100 * N + 0.5) (at least the first bin). Ticks stop after the first one that
    lands in the last bin, and a row with tick 100 for that bin follows.
    """
    keys = list(keys)
    h = _running(hist.filter(F.col("n") > 0), keys)
    ticks = F.array(*[F.lit(k) for k in range(MAX_CDF_TICKS)])
    h = h.select(*keys, "lo", "width", "_cum", "_prev", "_total", F.explode(ticks).alias("_k"))
    tick = F.lit(100.0) * (F.lit(1.0) - F.pow(F.lit(2.0), -F.col("_k").cast("double")))
    h = h.withColumn("tick", tick).withColumn(
        "_rank", F.greatest(F.floor(F.col("tick") / 100.0 * F.col("_total") + 0.5), F.lit(1)))
    hit = h.filter((F.col("_cum") >= F.col("_rank")) & (F.col("_prev") < F.col("_rank")))
    hit = hit.withColumn("_last", F.col("_cum") == F.col("_total"))
    # a window over this key's hits (at most one per tick), so null keys stay their own group
    stop = F.min(F.when(F.col("_last"), F.col("_k"))).over(Window.partitionBy(*keys))
    kept = hit.withColumn("_stop", stop).filter(F.col("_k") <= F.col("_stop"))
    rows = kept.select(*keys, "tick", F.col("_cum").alias("count"), (F.col("lo") + F.col("width") - 1).alias("value_us"))
    final = kept.filter(F.col("_k") == F.col("_stop")).select(
        *keys, F.lit(100.0).alias("tick"), F.col("_cum").alias("count"),
        (F.col("lo") + F.col("width") - 1).alias("value_us"))
    return rows.unionByName(final)


def stats_with_quantiles(df: DataFrame, keys: Sequence[str], value: Column, qs: Sequence[float],
                         extra: dict | None = None, spec: HdrSpec = LATENCY_SPEC,
                         names: Sequence[str] | None = None) -> DataFrame:
    """keys, extra aggregates and one column per quantile, in a single pass over ``df``.

    The rows are grouped once by (keys, bin) -- out-of-range values fall in a null bin that
    counts towards the extras but not the histogram -- and each key's bins are then ranked
    with a running count over the same partitioning, so the input is scanned and shuffled
    once. ``extra`` maps an output name to (first-level aggregate, merge function), for
    example ``{"total": (F.count("*"), F.sum)}``. Quantile columns are named ``names`` (default
    ``p<q>``) and follow :func:`quantiles`.
    """
    keys = list(keys)
    extra = extra or {}
    names = list(names) if names else [f"p{str(q).rstrip('0').rstrip('.').replace('.', '_')}" for q in qs]
    v = value
    b = df.groupBy(*keys, F.when(in_range(v, spec), bin_lo(v, spec)).alias("lo")).agg(
        F.count("*").alias("_n"), *[expr.alias(name) for name, (expr, _) in extra.items()])
    hn = F.when(F.col("lo").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    b = (b.withColumn("_hn", hn)
         .withColumn("_N", F.sum("_hn").over(Window.partitionBy(*keys)))
         .withColumn("_cum", F.sum("_hn").over(Window.partitionBy(*keys).orderBy(F.col("lo").asc_nulls_last())
                                               .rowsBetween(Window.unboundedPreceding, 0))))
    hi = F.col("lo") + bin_width(F.col("lo"), spec) - 1
    aggs = [merge(F.col(name)).alias(name) for name, (_, merge) in extra.items()]
    for q, name in zip(qs, names):
        rank = F.floor(F.least(F.lit(float(q)), F.lit(100.0)) / 100.0 * F.col("_N") + 0.5)
        hit = F.min(F.when(F.col("lo").isNotNull() & (F.col("_cum") >= rank), hi))
        aggs.append(F.when(F.max(rank) <= 0, F.when(F.max("_N") > 0, F.lit(0).cast("bigint"))).otherwise(hit)
                    .alias(name))
    return b.groupBy(*keys).agg(*aggs)
