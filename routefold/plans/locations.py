"""Jobs over the location catalog and its traffic: quotas, alerts and a health report of the whole proxy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routefold.functions.requests import client_ip
from routefold.operators import health, histograms, quotas, traffic
from routefold.sources.tables import distinct_attempts, load_attempts, read_table

RATE_LIMIT = "Variable string, PeriodSeconds long, Requests long, Burst long, RateVar string"
HEADER = "request.header."
ALERT_SECONDS = 60
SLOW_MS = 50.0
TOO_MANY = 0.5
GRAINS = ("location", "upstream", "endpoint")
STATS = ("total", "net_error_ratio", "app_error_ratio", "p50_us")


# ---------------------------------------------------------------- quotas

def rate_limits(locations: DataFrame) -> DataFrame:
    """location_id, variable, rate_var, rate of the locations with a usable rate limit.

    A limit needs a period, a number of requests and a burst above 0 and at least a nanosecond for each
    request; it counts by client address, host or a header.
    """
    limit = F.from_json("rate_limit", RATE_LIMIT)
    period = F.try_multiply(F.col("r.PeriodSeconds"), F.lit(quotas.NS))
    known = F.col("r.Variable").isin("client.ip", "request.host") | F.col("r.Variable").rlike(r"^request\.header\..")
    usable = (F.col("r.PeriodSeconds") > 0) & (F.col("r.Requests") > 0) & (F.col("r.Burst") > 0) & (period >= F.col("r.Requests"))
    return (locations.select("location_id", limit.alias("r")).filter(known & usable)
            .select("location_id", F.col("r.Variable").alias("variable"), F.col("r.RateVar").alias("rate_var"),
                    quotas.rate(F.col("r.PeriodSeconds"), F.col("r.Requests"), F.col("r.Burst")).alias("rate")))


def _header_named(variable: Column) -> Column:
    """First value of the header that a variable such as ``request.header.X-Account-Id`` names."""
    name = F.when(variable.startswith(HEADER), F.substring(variable, len(HEADER) + 1, 1 << 30))
    return F.try_element_at(F.try_element_at(F.col("headers"), name), F.lit(1))


def flag_by_location(attempts: DataFrame, locations: DataFrame) -> DataFrame:
    """request_id, attempt_no, location_id, key, wait_ns, flagged for attempts at locations with a rate limit.

    Every location keeps buckets of its own for each of its keys. Attempts without the header that a
    location counts by share the key ''.
    """
    variable = F.col("variable")
    keyed = attempts.join(rate_limits(locations), "location_id").select(
        "request_id", "attempt_no", "ts", "location_id",
        F.when(variable == "client.ip", client_ip(F.col("remote_addr"))).when(variable == "request.host", F.col("host"))
        .otherwise(F.coalesce(_header_named(variable), F.lit(""))).alias("key"),
        quotas.rates_column(_header_named(F.col("rate_var")), F.array("rate")).alias("rates"))
    own = F.to_json(F.struct("location_id", "key"))
    flags = quotas.flag_over_quota(keyed, own, F.col("ts"), ["request_id", "attempt_no"], F.col("rates"), keep=["location_id", "key"])
    return flags.select("request_id", "attempt_no", "location_id", "key", "wait_ns", "flagged")


def quota_flags_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, attempt_no, location_id, key, wait_ns, flagged: attempts judged by their location's rate limit."""
    columns = ["request_id", "attempt_no", "ts", "host", "location_id", "remote_addr", "headers"]
    log = (read_table(spark, data_dir, "attempts").select(*columns)
           .unionByName(read_table(spark, data_dir, "surge_attempts").select(*columns)))
    return flag_by_location(distinct_attempts(log), read_table(spark, data_dir, "locations"))


# ---------------------------------------------------------------- alerts

def breaker_episodes(attempts: DataFrame) -> DataFrame:
    """location_id, condition, started, ended, windows, peak: when locations were slow or failing.

    Per minute with traffic: ``latency`` is the median in whole milliseconds, ``network`` the share of
    attempts with a network error, ``status`` that of 5xx among statuses under 600.
    """
    s = F.col("status")
    extra = {"total": (F.count("*"), F.sum), "net_errors": (F.count_if("net_error"), F.sum),
             "n5xx": (F.count_if(s.between(500, 599)), F.sum), "answers": (F.count_if(s.between(0, 599)), F.sum)}
    minutes = histograms.stats_with_quantiles(
        attempts.filter("location_id is not null").withColumn("window_start", traffic.utc_floor(F.col("ts"), ALERT_SECONDS)),
        ["location_id", "window_start"], F.col("latency_us"), [50.0], extra, names=["p50_us"])
    measures = [("latency", F.expr("coalesce(p50_us, 0) div 1000").cast("double"), SLOW_MS),
                ("network", traffic.ratio(F.col("net_errors"), F.col("total")), TOO_MANY),
                ("status", traffic.ratio(F.col("n5xx"), F.col("answers")), TOO_MANY)]
    each = F.array(*[F.struct(F.lit(name).alias("condition"), value.alias("measure"), F.lit(limit).alias("limit"))
                     for name, value, limit in measures])
    measured = minutes.select("location_id", "window_start", F.inline(each))
    return health.alert_episodes(measured, ["location_id", "condition"], F.col("measure") > F.col("limit"), ALERT_SECONDS, "measure")


def location_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """location_id, condition, started, ended, windows, peak: when a circuit breaker would have found fault."""
    return breaker_episodes(load_attempts(spark, data_dir, ["location_id", "ts", "status", "net_error", "latency_us"]))


# ---------------------------------------------------------------- health of the catalog

def traffic_by_grain(attempts: DataFrame) -> DataFrame:
    """grain, id, upstream_id, total, ratios and p50_us of every location, upstream and endpoint in the log."""
    ids = F.array(*[F.struct(F.lit(g).alias("grain"), F.col(f"{g}_id").alias("id")) for g in GRAINS])
    rows = attempts.select("upstream_id", "status", "net_error", "latency_us", F.inline(ids)).filter("id is not null")
    s = F.col("status")
    extra = {"total": (F.count("*"), F.sum), "net_errors": (F.count_if("net_error"), F.sum), "n500": (F.count_if(s == 500), F.sum),
             "n2xx": (F.count_if(s.between(200, 299)), F.sum), "upstream_id": (F.max("upstream_id"), F.max)}
    stats = histograms.stats_with_quantiles(rows, ["grain", "id"], F.col("latency_us"), [50.0], extra, names=["p50_us"])
    return traffic.with_ratios(stats).select("grain", "id", "upstream_id", *STATS)


def health_report(locations: DataFrame, endpoints: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per location and endpoint of its upstream, with the traffic, rank and verdicts of each level.

    Ranks are worst first: locations within their host and within their upstream, endpoints within their
    upstream. What the catalog lists without traffic has zeros; what only the log has is left out. A location
    without endpoints has one row, in which all that describes an endpoint is null.
    """
    stats = traffic_by_grain(attempts)

    def level(grain: str) -> DataFrame:
        return stats.filter(F.col("grain") == grain).select(F.col("id").alias(f"{grain}_id"), *[F.col(c).alias(f"{grain}_{c}") for c in STATS])

    def known(table: DataFrame, grain: str) -> DataFrame:
        """``table`` with the stats of its ``grain``, zeros where there was no traffic."""
        return table.join(level(grain), f"{grain}_id", "left").fillna(0, [f"{grain}_{c}" for c in STATS])

    def rank(grain: str, within: str) -> Column:
        worst = [F.desc(f"{grain}_{c}") for c in ("net_error_ratio", "app_error_ratio", "p50_us", "total")]
        return F.row_number().over(Window.partitionBy(within).orderBy(*worst, f"{grain}_id"))

    judged = health.verdicts(stats.filter("grain = 'endpoint' and upstream_id is not null").withColumnRenamed("id", "endpoint_id"))
    ends = (known(endpoints, "endpoint").join(judged.select("endpoint_id", "codes"), "endpoint_id", "left")
            .withColumn("codes", F.coalesce("codes", F.array().cast("array<int>"))).withColumn("endpoint_rank", rank("endpoint", "upstream_id")))
    places = (known(known(locations.select("hostname", "location_id", "upstream_id"), "location"), "upstream")
              .withColumn("location_host_rank", rank("location", "hostname"))
              .withColumn("location_upstream_rank", rank("location", "upstream_id")))
    return places.join(ends, "upstream_id", "left").select("hostname", "location_id", "upstream_id", "endpoint_id", "url", *[f"{g}_{c}" for g in GRAINS for c in STATS],
                         "location_host_rank", "location_upstream_rank", "endpoint_rank", "codes")


def nest_report(report: DataFrame) -> DataFrame:
    """host, locations: the report as one nested row per host, locations and endpoints worst first."""
    endpoint = F.when(F.col("endpoint_id").isNotNull(), F.struct(
        F.col("endpoint_rank").alias("rank"), "endpoint_id", "url", *[F.col(f"endpoint_{c}").alias(c) for c in STATS], "codes"))
    location = ["hostname", "location_id", "location_host_rank", "upstream_id", "location_upstream_rank",
                *[f"{g}_{c}" for g in GRAINS[:2] for c in STATS]]
    upstream = F.struct("upstream_id", *[F.col(f"upstream_{c}").alias(c) for c in STATS], "endpoints")
    return (report.groupBy(*location).agg(F.sort_array(F.collect_list(endpoint)).alias("endpoints"))
            .groupBy(F.col("hostname").alias("host")).agg(F.sort_array(F.collect_list(F.struct(
                F.col("location_host_rank").alias("rank"), "location_id", *[F.col(f"location_{c}").alias(c) for c in STATS],
                upstream.alias("upstream")))).alias("locations")))


def catalog_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog with traffic, ranks and verdicts: one row per location and endpoint."""
    columns = ["location_id", "upstream_id", "endpoint_id", "status", "net_error", "latency_us"]
    return health_report(read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "endpoints"),
                         load_attempts(spark, data_dir, columns))


def run_catalog_health_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the report nested by host, location, upstream and endpoint."""
    nest_report(catalog_health_report(spark, data_dir)).write.mode("overwrite").parquet(f"{out_dir}/catalog_health")
