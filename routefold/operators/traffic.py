"""Traffic statistics over the request attempt log.

All of these are aggregations: Spark combines partial counts map-side, so the busiest host
or endpoint costs one hash-map entry per task, not one task. Ratios with a zero denominator
are 0. The application-error ratio is status 500 alone over 2xx; it may exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefold.functions.requests import client_ip

GRAINS = ("endpoint_id", "location_id", "upstream_id")
WEEK_SECONDS = 604_800


def ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def counters(status: Column | None = None, net_error: Column | None = None) -> list[Column]:
    status = F.col("status") if status is None else status
    net_error = F.col("net_error") if net_error is None else net_error
    return [F.count("*").alias("total"),
            F.count_if(net_error).alias("net_errors"),
            F.count_if(status == 500).alias("n500"),
            F.count_if((status >= 200) & (status < 300)).alias("n2xx")]


def with_ratios(df: DataFrame) -> DataFrame:
    return (df.withColumn("net_error_ratio", ratio(F.col("net_errors"), F.col("total")))
            .withColumn("app_error_ratio", ratio(F.col("n500"), F.col("n2xx"))))


def traffic_stats(attempts: DataFrame, grains: Sequence[str] = GRAINS, period_seconds: int = WEEK_SECONDS) -> DataFrame:
    """grain, id, total, net_errors, n500, n2xx, net_error_ratio, app_error_ratio, rps.

    Counts are first combined per (endpoint, location, upstream) triple, which is small,
    and then rolled up to each grain, so the log is scanned and shuffled once.
    """
    grains = list(grains)
    names = ["total", "net_errors", "n500", "n2xx"]
    base = attempts.groupBy(*grains).agg(*counters())
    # one row per (grain, id) of each triple; the explode keeps the log to one scan and one shuffle
    fan = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.col(g).alias("id")) for g in grains]))
    out = (base.select(fan.alias("k"), *names).filter(F.col("k.id").isNotNull())
           .groupBy(F.col("k.grain").alias("grain"), F.col("k.id").alias("id"))
           .agg(*[F.sum(c).alias(c) for c in names]))
    out = with_ratios(out).withColumn("rps", F.col("total") / F.lit(float(period_seconds)))
    return out.select("grain", "id", "total", "net_errors", "n500", "n2xx", "net_error_ratio",
                      "app_error_ratio", "rps")


def status_counts(attempts: DataFrame, keys: Sequence[str] = ("endpoint_id",)) -> DataFrame:
    """keys, status, n: attempts per response status; attempts with no response left out."""
    return attempts.filter(F.col("status").isNotNull()).groupBy(*keys, "status").agg(F.count("*").alias("n"))


def status_ratio(attempts: DataFrame, keys: Sequence[str], a: tuple[int, int], b: tuple[int, int]) -> DataFrame:
    """keys, in_a, in_b, ratio for two half-open status ranges."""
    s = F.col("status")
    agg = attempts.groupBy(*keys).agg(F.count_if((s >= a[0]) & (s < a[1])).alias("in_a"),
                                      F.count_if((s >= b[0]) & (s < b[1])).alias("in_b"))
    return agg.withColumn("ratio", ratio(F.col("in_a"), F.col("in_b")))


def retry_outcomes(attempts: DataFrame) -> DataFrame:
    """upstream_id, requests, retried, recovered.

    Per request (rows sharing request_id): the upstream of its first attempt, its number of
    attempts, and whether the final attempt got a status below 500 without network error.
    """
    per_req = attempts.groupBy("request_id").agg(
        F.min_by("upstream_id", "attempt_no").alias("upstream_id"),
        F.count("*").alias("n"),
        F.max_by(F.struct("status", "net_error"), "attempt_no").alias("final"))
    ok = (F.col("final.status") < 500) & ~F.coalesce(F.col("final.net_error"), F.lit(False))
    return (per_req.filter(F.col("upstream_id").isNotNull()).groupBy("upstream_id")
            .agg(F.count("*").alias("requests"), F.count_if(F.col("n") > 1).alias("retried"),
                 F.count_if((F.col("n") > 1) & F.coalesce(ok, F.lit(False))).alias("recovered")))


def busiest_clients(attempts: DataFrame, top: int = 3) -> DataFrame:
    """host, rank, client, attempts: the ``top`` clients per host by attempts.

    Counting per (host, client) is a partial aggregation; the ranking window then runs on
    the counted pairs, and Spark applies the rank limit before the window's shuffle
    (window group limit), so a host with many clients ships only its top candidates.
    """
    counts = attempts.groupBy("host", client_ip(F.col("remote_addr")).alias("client")).agg(
        F.count("*").alias("attempts"))
    w = Window.partitionBy("host").orderBy(F.col("attempts").desc(), F.col("client").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("host", F.col("rank").cast("int").alias("rank"), "client", "attempts"))


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def approx_quantiles(attempts: DataFrame, keys: Sequence[str], value: Column, qs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """keys, q, value_us: approximate quantiles with rank error about 1/accuracy (mergeable sketch)."""
    pa = F.percentile_approx(value, list(qs), accuracy)
    agg = attempts.groupBy(*keys).agg(pa.alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    z = agg.select(*keys, F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("v"))).alias("_p"))
    return z.select(*keys, F.col("_p.q").alias("q"), F.col("_p.v").alias("value_us"))


def approx_distinct(attempts: DataFrame, keys: Sequence[str], value: Column, rsd: float = 0.01) -> DataFrame:
    """keys, clients: HyperLogLog++ distinct estimate (relative standard deviation ``rsd``)."""
    return attempts.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias("clients"))
