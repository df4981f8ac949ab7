"""Endpoint health: median/MAD outliers, verdicts, worst-first rankings and alert episodes.

Outlier tests run on per-endpoint statistics grouped by upstream, never on raw requests, so exact
medians over a window per group are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefold.operators.ordered import global_row_number

RATIO_THRESHOLD, RATIO_SENTINEL = 1.5, 0.0
LATENCY_THRESHOLD, LATENCY_SENTINEL = 2.0, 0.0


def _median(value: str, group: str, sentinel: Column) -> Column:
    """Median of ``value`` in ``group``, an even count made odd by one more value, ``sentinel``.

    The extra value lands between the two middle ones or is held to the nearer of them; with an odd
    count these are the same value.
    """
    lower, upper = (F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}` {way}) OVER (PARTITION BY `{group}`)")
                    for way in ("ASC", "DESC"))
    return F.greatest(lower, F.least(upper, sentinel))


def mad_tests(df: DataFrame, group: str, tests: list[tuple[str, str, float, float]]) -> DataFrame:
    """Add a column per test (out, value, threshold, sentinel): is value > (median + MAD) * threshold?

    Medians are taken over the non-null values of ``group``; an even-sized group gets one extra
    ``sentinel`` value before both. Every row gets two numbers per test, however large its group.
    """
    d = df.withColumns({f"_value_{out}": F.col(value).cast("double") for out, value, _, _ in tests})
    d = d.withColumns({f"_median_{out}": _median(f"_value_{out}", group, F.lit(float(s))) for out, _, _, s in tests})
    d = d.withColumns({f"_far_{out}": F.abs(F.col(f"_value_{out}") - F.col(f"_median_{out}")) for out, *_ in tests})
    d = d.withColumns({f"_spread_{out}": _median(f"_far_{out}", group, F.abs(F.lit(float(s)) - F.col(f"_median_{out}")))
                       for out, _, _, s in tests})
    d = d.withColumns({out: F.col(f"_value_{out}") > (F.col(f"_median_{out}") + F.col(f"_spread_{out}")) * F.lit(float(t))
                       for out, _, t, _ in tests})
    return d.drop(*[f"_{part}_{out}" for out, *_ in tests for part in ("value", "median", "far", "spread")])


def outliers(df: DataFrame, group: str, value: str, threshold: float, sentinel: float,
             out: str = "bad") -> DataFrame:
    """Flag rows whose ``value`` exceeds (median + MAD) * threshold within ``group``."""
    return mad_tests(df, group, [(out, value, threshold, sentinel)])


def latency_ratio(latency: Column, group: str, precision_us: int = 1000) -> Column:
    """(v div p + 1) / (max div p + 1), the group maximum taken over its non-null latencies."""
    p = F.lit(precision_us)
    top = F.max(latency).over(Window.partitionBy(group))
    return (F.floor(latency / p) + 1).cast("double") / (F.floor(top / p) + 1).cast("double")


def latency_outliers(df: DataFrame, group: str, latency: str, precision_us: int = 1000,
                     out: str = "bad") -> DataFrame:
    """Quantise latencies to ``precision_us``, scale by the group maximum, then test with t = 2."""
    r = df.withColumn("_ratio", latency_ratio(F.col(latency), group, precision_us))
    return outliers(r, group, "_ratio", LATENCY_THRESHOLD, LATENCY_SENTINEL, out).drop("_ratio")


def verdicts(report: DataFrame) -> DataFrame:
    """upstream_id, endpoint_id, codes: 1 median latency, 2 network errors, 3 app errors.

    ``report`` has upstream_id, endpoint_id, p50_us, net_error_ratio and app_error_ratio.
    A group in which any endpoint lacks a median latency is left unmarked. All three tests
    share one partitioning by upstream.
    """
    return with_verdicts(report).select("upstream_id", "endpoint_id", "codes")


def with_verdicts(report: DataFrame) -> DataFrame:
    """``report`` with a ``codes`` column added (see :func:`verdicts`)."""
    g = "upstream_id"
    d = report.withColumn("_ratio", latency_ratio(F.col("p50_us"), g))
    d = mad_tests(d, g, [("_slow", "_ratio", LATENCY_THRESHOLD, LATENCY_SENTINEL),
                         ("_net", "net_error_ratio", RATIO_THRESHOLD, RATIO_SENTINEL),
                         ("_app", "app_error_ratio", RATIO_THRESHOLD, RATIO_SENTINEL)])
    missing = F.count_if(F.col("p50_us").isNull()).over(Window.partitionBy(g)) > 0
    codes = F.when(missing, F.array().cast("array<int>")).otherwise(F.array_compact(F.array(
        F.when(F.col("_slow"), F.lit(1)), F.when(F.col("_net"), F.lit(2)), F.when(F.col("_app"), F.lit(3)))))
    return d.withColumn("codes", codes).drop("_ratio", "_slow", "_net", "_app")


def worst_first(df: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Rank by network-error ratio, app-error ratio, median latency and total (all descending),
    then id; keep ``limit`` rows (all when limit <= 0). A global top-k: Spark keeps the best
    ``limit`` rows per task and merges them (take-ordered), never sorting everything."""
    order = [F.col("net_error_ratio").desc(), F.col("app_error_ratio").desc(), F.col("p50_us").desc_nulls_last(),
             F.col("total").desc(), F.col(id_col).asc()]
    if limit <= 0:
        key = F.struct(F.col("net_error_ratio") * -1, F.col("app_error_ratio") * -1,
                       F.coalesce(F.col("p50_us"), F.lit(-1)) * -1, F.col("total") * -1, F.col(id_col))
        ranked = global_row_number(df.withColumn("_k", key), "_k", "rank").drop("_k")
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def alert_episodes(windows: DataFrame, key: str | list[str], holds: Column, window_seconds: int,
                   measure: str | None = None) -> DataFrame:
    """key, started, ended, windows: maximal runs of adjacent windows where ``holds`` is true.

    With a ``measure`` column, its highest value in each run is added as ``peak``.

    ``windows`` has one row per (key, window_start) with traffic; a window without traffic
    or where the condition fails ends an episode. Gaps and islands: adjacent holding windows
    share (window index - running count of holding windows).
    """
    keys = [key] if isinstance(key, str) else key
    peak = [F.max(measure).alias("peak")] if measure else []
    idx = F.floor(F.unix_seconds("window_start") / window_seconds)
    h = windows.filter(holds).withColumn("_i", idx)
    h = h.withColumn("_g", F.col("_i") - F.row_number().over(Window.partitionBy(*keys).orderBy("_i")))
    return (h.groupBy(*keys, "_g").agg(F.min("window_start").alias("started"),
                                       F.max("window_start").alias("_last"), F.count("*").alias("windows"), *peak)
            .select(*keys, "started", F.timestamp_seconds(F.unix_seconds("_last") + window_seconds).alias("ended"),
                    "windows", *(["peak"] if measure else [])))
