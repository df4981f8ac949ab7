"""Periods in which registered endpoints were alive, from the heartbeats in a catalog log.

A heartbeat sets an endpoint's key with a time to live and so extends its lease. All scans are per key in
log order and split by ranges of the log, so an endpoint that beats all the time spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.operators.ordered import keyed_ffill, keyed_lag
from routefold.sources.catalog import ENDPOINT_KEY, distinct_log

#: Log rows are scanned in ranges of so many revisions.
LOG_RANGE = 1_000_000


def uptime(kv_log: DataFrame) -> DataFrame:
    """One row per period of uptime: first_index, upstream, endpoint, started, ended, beats, url, closed_by, down_seconds.

    A heartbeat goes on with a period if it was written before the lease of the one before it ran out and
    the key was neither deleted nor expired in between. ``down_seconds`` lasts until the key's next period.
    """
    beat = F.col("action").isin("create", "set") & (F.col("ttl") >= 1) & F.col("expiration").isNotNull()
    rows = (distinct_log(kv_log).filter(F.col("key").rlike(ENDPOINT_KEY))
            .withColumn("beat", F.coalesce(beat, F.lit(False))).filter(F.col("beat") | F.col("action").isin("delete", "expire"))
            .select("modified_index", "action", "key", "value", "beat", F.unix_micros("expiration").alias("until"), (
                F.unix_micros("expiration") - F.col("ttl") * 1_000_000).alias("written")))
    log_range = F.floor(F.col("modified_index") / LOG_RANGE)
    rows = keyed_lag(rows, ["key"], ["modified_index"], ["beat", "until"], log_range)
    renews = F.coalesce(F.col("prev_beat") & (F.col("written") < F.col("prev_until")), F.lit(False))
    rows = keyed_ffill(rows, ["key"], ["modified_index"], F.when(F.col("beat") & ~renews, F.col("modified_index")), log_range, "first_index")
    # a delete belongs to the period before it, as the next heartbeat starts another
    last = F.max_by(F.struct("until", "value"), F.when(F.col("beat"), F.col("modified_index")))
    periods = (rows.filter("first_index is not null").groupBy("key", "first_index")
               .agg(F.min_by("written", "modified_index").alias("started"), last.alias("last"), F.count_if("beat").alias("beats"),
                    F.max(F.col("action") == "delete").alias("deleted")).withColumn("back", -F.col("first_index")))
    periods = keyed_lag(periods, ["key"], ["back"], ["started"], F.floor(F.col("back") / LOG_RANGE))  # that of the next period
    pause = F.expr("greatest(floor((prev_started - last.until) / 1000000), 0)")
    return periods.select(
        "first_index", F.regexp_extract("key", ENDPOINT_KEY, 1).alias("upstream"), F.regexp_extract("key", ENDPOINT_KEY, 2).alias("endpoint"),
        F.timestamp_micros("started").alias("started"), F.timestamp_micros("last.until").alias("ended"), "beats", F.col("last.value").alias("url"),
        F.when(F.col("deleted"), "delete").otherwise("expiry").alias("closed_by"),
        F.when(F.col("prev_started").isNotNull(), pause).cast("long").alias("down_seconds"))
