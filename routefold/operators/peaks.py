"""The highest rates that clients reached, over spans that may start at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A client's attempts are counted in slices of so many seconds, which spreads a busy client over tasks.
SLICE_SECONDS = 600


def client_peaks(attempts: DataFrame, spans: tuple[int, ...] = (1, 60)) -> DataFrame:
    """location_id, attempts, clients, then peak_<n>s and client_<n>s for each span of n seconds.

    ``attempts`` has location_id, client and ts, one row per attempt. A peak is the most attempts of one
    client in any span, its end excluded. It is reached by a span that ends just after an attempt, so each
    attempt counts those before it; a slice also holds the end of the slice before it for that.
    """
    if max(spans) > SLICE_SECONDS:
        raise ValueError(f"spans may last up to {SLICE_SECONDS} seconds")
    second = 1_000_000
    at, this = F.unix_micros("ts"), F.floor(F.unix_micros("ts") / (SLICE_SECONDS * second))
    near_end = at >= (this + 1) * SLICE_SECONDS * second - max(spans) * second
    rows = attempts.select("location_id", "client", at.alias("at"), this.alias("own"),
                           F.explode(F.when(near_end, F.array(this, this + 1)).otherwise(F.array(this))).alias("slice"))
    by_time = Window.partitionBy("location_id", "client", "slice").orderBy("at")
    for n in spans:
        rows = rows.withColumn(f"n_{n}", F.count("*").over(by_time.rangeBetween(1 - n * second, 0)))
    per_client = rows.filter("slice = own").groupBy("location_id", "client").agg(
        F.count("*").alias("n"), *[F.max(f"n_{n}").alias(f"n_{n}") for n in spans])
    peaks = [c for n in spans for c in (
        F.max(f"n_{n}").alias(f"peak_{n}s"), F.min_by("client", F.struct(-F.col(f"n_{n}"), "client")).alias(f"client_{n}s"))]
    return per_client.groupBy("location_id").agg(F.sum("n").alias("attempts"), F.count("*").alias("clients"), *peaks)
