"""Per-key activity sessions, TTL counters and in-flight concurrency.

All three are ordered scans per key (client or endpoint) split by hour of event time, so
that the busiest client or endpoint spreads over many tasks: sessions use one two-level scan
of their own, the concurrency sweep the running sum of :mod:`routefold.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefold.operators.ordered import keyed_running_sum

HOUR = 3600


def _hour(t: Column) -> Column:
    return F.floor(t / HOUR)


def sessionize(df: DataFrame, key: str, t: Column, order: Sequence[str], gap_seconds: int,
               with_running: bool = False) -> DataFrame:
    """Add t (whole epoch seconds), session_start (seconds) and optionally running.

    A row opens a new session when ``t - previous t >= gap_seconds`` (a gap of exactly the
    TTL starts anew, as an expiry at ``t_prev + ttl <= t`` means the counter is dead).

    One two-level scan: rows are split by (key, hour); inside a slice, window functions find
    the starts and counts that the slice decides by itself; a one-row-per-slice summary,
    scanned per key over its hours, supplies what the first rows of a slice inherit (the open
    session's start and count) and is joined back. ``key`` must not be null.
    """
    order = ["_t", *order]
    d = df.withColumn("_t", t).withColumn("_b", _hour(F.col("_t")))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("_t") - F.lag("_t").over(w)
    d = (d.withColumn("_rn", F.row_number().over(w))
         .withColumn("_new", F.coalesce(gap >= gap_seconds, F.lit(False))))
    d = d.withColumn("_ls", F.max(F.when(F.col("_new"), F.struct(F.col("_rn").alias("rn"), F.col("_t").alias("t"))))
                     .over(run))
    slices = d.groupBy(key, "_b").agg(
        F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t"), F.count("*").alias("_n"),
        F.max(F.when(F.col("_new"), F.struct(F.col("_rn").alias("rn"), F.col("_t").alias("t")))).alias("_ls_b"))
    wb = Window.partitionBy(key).orderBy("_b")
    slices = (slices.withColumn("_first_start", F.lag("_last_t").over(wb).isNull()
                                | ((F.col("_first_t") - F.lag("_last_t").over(wb)) >= gap_seconds))
              .withColumn("_cum_n", F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, 0))))
    # state at the end of a slice that itself opens a session: its start and count so far
    own_start = F.when(F.col("_ls_b").isNotNull(), F.col("_ls_b.t")).when(F.col("_first_start"), F.col("_first_t"))
    own_cnt = F.when(F.col("_ls_b").isNotNull(), F.col("_n") - F.col("_ls_b.rn") + 1) \
        .when(F.col("_first_start"), F.col("_n"))
    slices = slices.withColumn("_own", F.when(own_start.isNotNull(), F.struct(
        own_start.alias("start"), (own_cnt - F.col("_cum_n")).alias("offset"))))
    # a slice without a start continues the last one: count = offset + running total of rows
    prev = wb.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_in", F.last("_own", ignorenulls=True).over(prev)) \
        .withColumn("_in_cnt", F.col("_in.offset") + F.col("_cum_n") - F.col("_n"))
    carry = slices.select(key, "_b", "_first_start", "_first_t", F.col("_in.start").alias("_in_start"), "_in_cnt")
    cond = (d[key] == carry[key]) & (d["_b"] == carry["_b"])
    j = d.join(carry, cond, "left").drop(carry[key]).drop(carry["_b"])
    start = (F.when(F.col("_ls").isNotNull(), F.col("_ls.t"))
             .when(F.col("_first_start"), F.col("_first_t")).otherwise(F.col("_in_start")))
    j = j.withColumn("session_start", start)
    if with_running:
        running = (F.when(F.col("_ls").isNotNull(), F.col("_rn") - F.col("_ls.rn") + 1)
                   .when(F.col("_first_start"), F.col("_rn")).otherwise(F.col("_in_cnt") + F.col("_rn")))
        j = j.withColumn("running", running.cast("bigint"))
    return (j.drop("_b", "_rn", "_new", "_ls", "_first_start", "_first_t", "_in_start", "_in_cnt")
            .withColumnRenamed("_t", "t"))


def ttl_counters(df: DataFrame, key: str, ts: str, order: Sequence[str], ttl_seconds: int) -> DataFrame:
    """Rows with session_start (timestamp) and running count within the key's current run."""
    t = F.floor(F.unix_micros(F.col(ts)) / 1_000_000)
    s = sessionize(df, key, t, [ts, *order], ttl_seconds, with_running=True)
    return s.withColumn("session_start", F.timestamp_seconds("session_start"))


def sessions(df: DataFrame, key: str, ts: str, order: Sequence[str], gap_seconds: int) -> DataFrame:
    """key, started, last_seen, attempts: one row per run with no gap of ``gap_seconds`` or more."""
    t = F.floor(F.unix_micros(F.col(ts)) / 1_000_000)
    s = sessionize(df, key, t, [ts, *order], gap_seconds)
    return (s.groupBy(key, "session_start").agg(F.max("t").alias("_last"), F.count("*").alias("attempts"))
            .select(key, F.timestamp_seconds("session_start").alias("started"),
                    F.timestamp_seconds("_last").alias("last_seen"), "attempts"))


def concurrency(df: DataFrame, key: str, start: Column, duration_us: Column, tie: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with ``open``: intervals of the same key in flight at this row's start.

    Each row occupies [start, start + duration). Counted as open: others with
    start < ts < end, and those starting exactly at ts that come earlier in ``tie`` order; an
    interval ending at ts is closed. This is a sweep over +1 start and -1 end edges; at one
    instant ends come first, then starts in ``tie`` order, then ends of zero-length intervals.
    """
    tie = list(tie)
    d = df.withColumn("_s", F.unix_micros(start)).withColumn("_e", F.col("_s") + duration_us)
    starts = d.select(key, *tie, F.col("_s").alias("_at"), F.lit(1).alias("_kind"), F.lit(1).alias("_delta"),
                      F.lit(True).alias("_is_start"))
    ends = d.select(key, *tie, F.col("_e").alias("_at"),
                    F.when(F.col("_e") == F.col("_s"), 2).otherwise(0).alias("_kind"), F.lit(-1).alias("_delta"),
                    F.lit(False).alias("_is_start"))
    edges = starts.unionByName(ends)
    edges = keyed_running_sum(edges, [key], ["_at", "_kind", *tie], F.col("_delta"),
                              F.floor(F.col("_at") / F.lit(HOUR * 1_000_000)), "open", inclusive=False)
    opened = edges.filter("_is_start").select(key, *tie, F.col("open").cast("bigint").alias("open"))
    return d.drop("_s", "_e").join(opened, [key, *tie])
