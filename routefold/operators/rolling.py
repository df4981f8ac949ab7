"""Rolling event-time windows over the attempt log: trailing counts, failure rates, quantiles.

Counts are first aggregated per (key, bucket); trailing sums then run as range windows over
a key's buckets. The bucket count per key is bounded by the time span divided by the bucket
size (about ten thousand minutes per week), whatever the request volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefold.functions.hdr import LATENCY_SPEC, HdrSpec
from routefold.operators import histograms

WINDOW_PARTS = 400


def bucket_index(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / seconds)


def rolling_counts(df: DataFrame, key: str, ts: Column, bucket_seconds: int, buckets: int) -> DataFrame:
    """key, bucket, n, rolling: per-bucket counts and the sum over the trailing ``buckets``."""
    per = df.groupBy(key, bucket_index(ts, bucket_seconds).alias("_b")).agg(F.count("*").alias("n"))
    w = Window.partitionBy(key).orderBy("_b").rangeBetween(-(buckets - 1), 0)
    return per.select(key, F.timestamp_seconds(F.col("_b") * bucket_seconds).alias("bucket"), "n",
                      F.sum("n").over(w).alias("rolling"))


def rolling_failure_rate(df: DataFrame, key: str, ts: Column, is_error: Column, bucket_seconds: int,
                         buckets: int) -> DataFrame:
    """key, bucket, rate, ready over the trailing ``buckets`` (current bucket included).

    ready: counting from the key's first bucket, buckets with failures plus buckets with
    successes (a bucket with both counts twice) reach ``buckets``.
    """
    per = df.groupBy(key, bucket_index(ts, bucket_seconds).alias("_b")).agg(
        F.count_if(is_error).alias("_f"), F.count_if(~is_error).alias("_o"))
    w = Window.partitionBy(key).orderBy("_b")
    trailing = w.rangeBetween(-(buckets - 1), 0)
    seen = (F.col("_f") > 0).cast("int") + (F.col("_o") > 0).cast("int")
    fails, oks = F.sum("_f").over(trailing), F.sum("_o").over(trailing)
    return per.select(key, F.timestamp_seconds(F.col("_b") * bucket_seconds).alias("bucket"),
                      (fails / (fails + oks)).cast("double").alias("rate"),
                      (F.sum(seen).over(w.rowsBetween(Window.unboundedPreceding, 0)) >= buckets).alias("ready"))


def rolling_quantiles(df: DataFrame, key: str, ts: Column, value: Column, slot_seconds: int, slots: int,
                      qs: Sequence[float], spec: HdrSpec = LATENCY_SPEC) -> DataFrame:
    """key, slot, quantiles: HDR quantiles over each slot with traffic and the ``slots - 1`` before it.

    Per-slot histograms are built once and each is added into the ``slots`` windows that
    contain it (an explode of a short constant array), then merged by a group-by. These copies are
    dealt once, over ``WINDOW_PARTS`` tasks: chosen by the size of what they are made from, tasks would
    be too few to hold them. A slot whose values are all out of range reads 0.
    """
    d = df.withColumn("_s", bucket_index(ts, slot_seconds))
    hist, _ = histograms.histogram(d, [key, "_s"], value, spec)
    fan = hist.select(key, "lo", "width", "n",
                      F.explode(F.array(*[F.col("_s") + k for k in range(slots)])).alias("_s"))
    merged = fan.repartition(WINDOW_PARTS, key, "_s").groupBy(key, "_s", "lo", "width").agg(F.sum("n").alias("n"))
    live = d.select(key, "_s").distinct()
    q = histograms.quantiles(merged, [key, "_s"], qs)
    asked = live.select(key, "_s", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    q = asked.join(q, [key, "_s", "q"], "left").fillna(0, ["value_us"])
    return q.withColumn("slot", F.timestamp_seconds(F.col("_s") * slot_seconds)).drop("_s")
