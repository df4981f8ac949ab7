"""Request-log jobs: traffic statistics, histograms, health verdicts, windows and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefold.functions.hdr import LATENCY_SPEC, HdrSpec
from routefold.functions.requests import client_ip, header
from routefold.operators import health, histograms, quotas, requests, rolling, sessions, traffic
from routefold.sources.tables import load_attempts, read_table

CORRECTION_INTERVAL_US = 100_000
HOURLY_MERGE_SPEC = HdrSpec(1, 60_000_000, 1)
TOP_UPSTREAM = "up-checkout-000"


def _attempts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_attempts(spark, data_dir, list(columns) or None)


def traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """grain, id, total, net_errors, n500, n2xx, ratios, rps per endpoint, location and upstream."""
    return traffic.traffic_stats(_attempts(spark, data_dir, "endpoint_id", "location_id", "upstream_id", "status", "net_error"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, status, n: attempts per response status (no-response attempts left out)."""
    return traffic.status_counts(_attempts(spark, data_dir, "endpoint_id", "status"), ["endpoint_id"])


def status_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """upstream_id, in_a, in_b, ratio: 5xx responses over 2xx responses per upstream."""
    a = _attempts(spark, data_dir, "upstream_id", "status").filter(F.col("upstream_id").isNotNull())
    return traffic.status_ratio(a, ["upstream_id"], (500, 600), (200, 300))


def _latency_hist(spark: SparkSession, data_dir: str, keys=("endpoint_id",)):
    return histograms.histogram(_attempts(spark, data_dir, *keys, "latency_us"), list(keys), F.col("latency_us"), LATENCY_SPEC)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, lo, width, n: HDR latency histogram per endpoint (1 us to 1 h, 2 figures)."""
    return _latency_hist(spark, data_dir)[0]


def run_latency_histogram(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the latency histogram and the rejected (out-of-range) values per endpoint."""
    hist, rejects = _latency_hist(spark, data_dir)
    hist.write.mode("overwrite").parquet(f"{out_dir}/latency_histogram")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/latency_rejects")


def corrected_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, lo, width, n: latency histogram back-filled for stalls at a 100 ms interval."""
    a = _attempts(spark, data_dir, "endpoint_id", "latency_us")
    return histograms.corrected_histogram(a, ["endpoint_id"], F.col("latency_us"),
                                          CORRECTION_INTERVAL_US, LATENCY_SPEC)[0]


def _hourly_merge(spark: SparkSession, data_dir: str):
    a = _attempts(spark, data_dir, "upstream_id", "endpoint_id", "ts", "latency_us").filter(F.col("upstream_id").isNotNull()) \
        .withColumn("hour", traffic.utc_floor(F.col("ts"), 3600))
    hourly, _ = histograms.histogram(a, ["upstream_id", "endpoint_id", "hour"], F.col("latency_us"), LATENCY_SPEC)
    return histograms.merge_histograms(hourly, ["upstream_id"], HOURLY_MERGE_SPEC)


def merge_hourly_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """upstream_id, lo, width, n: hourly endpoint histograms rolled up per upstream at 1 figure."""
    return _hourly_merge(spark, data_dir)[0]


def run_merge_hourly_histograms(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the rolled-up histograms and the count dropped as overflow per upstream."""
    merged, dropped = _hourly_merge(spark, data_dir)
    merged.write.mode("overwrite").parquet(f"{out_dir}/upstream_histogram")
    dropped.write.mode("overwrite").parquet(f"{out_dir}/upstream_histogram_dropped")


def histogram_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, n, min_us, max_us, mean_us, stddev_us read from each endpoint's bins."""
    return histograms.summary(latency_histogram(spark, data_dir), ["endpoint_id"])


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, q, value_us for q in 50, 75, 95, 99 and 99.9."""
    return histograms.quantiles(latency_histogram(spark, data_dir), ["endpoint_id"])


def histogram_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, tick, count, value_us: cumulative distribution at halving ticks, then 100."""
    return histograms.cdf(latency_histogram(spark, data_dir), ["endpoint_id"])


def _counter_extras() -> dict:
    s = F.col("status")
    return {"total": (F.count("*"), F.sum), "net_errors": (F.count_if(F.col("net_error")), F.sum),
            "n500": (F.count_if(s == 500), F.sum), "n2xx": (F.count_if((s >= 200) & (s < 300)), F.sum)}


def _report(a: DataFrame) -> DataFrame:
    """Per-endpoint counts, ratios and latency quantiles from one grouping of the log."""
    e = a.filter(F.col("endpoint_id").isNotNull())
    extra = {**_counter_extras(), "upstream_id": (F.max("upstream_id"), F.max)}
    r = histograms.stats_with_quantiles(e, ["endpoint_id"], F.col("latency_us"), [50.0, 95.0, 99.0], extra,
                                        names=["p50_us", "p95_us", "p99_us"])
    return traffic.with_ratios(r).select("endpoint_id", "upstream_id", "total", "net_error_ratio", "app_error_ratio",
                                         "p50_us", "p95_us", "p99_us")


def endpoint_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, upstream_id, total, ratios and p50/p95/p99 latency: one row per endpoint."""
    return _report(_attempts(spark, data_dir, "endpoint_id", "upstream_id", "status", "net_error", "latency_us"))


def run_endpoint_traffic_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the per-endpoint traffic report."""
    endpoint_traffic_report(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/endpoint_report")


def ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """upstream_id, endpoint_id, value, bad: network-error ratios that stand out in their upstream."""
    r = endpoint_traffic_report(spark, data_dir).filter(F.col("upstream_id").isNotNull())
    v = r.select("upstream_id", "endpoint_id", F.col("net_error_ratio").alias("value"))
    return health.outliers(v, "upstream_id", "value", health.RATIO_THRESHOLD, health.RATIO_SENTINEL)


def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """upstream_id, endpoint_id, p50_us, bad: median latencies that stand out in their upstream."""
    r = endpoint_traffic_report(spark, data_dir).filter(F.col("upstream_id").isNotNull() & F.col("p50_us").isNotNull())
    return health.latency_outliers(r.select("upstream_id", "endpoint_id", "p50_us"), "upstream_id", "p50_us")


def endpoint_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """upstream_id, endpoint_id, codes: 1 latency, 2 network errors, 3 app errors."""
    r = endpoint_traffic_report(spark, data_dir).filter(F.col("upstream_id").isNotNull())
    return health.verdicts(r)


def top_endpoints(spark: SparkSession, data_dir: str, upstream: str = TOP_UPSTREAM, limit: int = 5) -> DataFrame:
    """rank, endpoint_id, total, ratios, p50_us, codes: worst endpoints of one upstream first."""
    r = endpoint_traffic_report(spark, data_dir).filter(F.col("upstream_id") == upstream)
    ranked = health.worst_first(health.with_verdicts(r), "endpoint_id", limit)
    return ranked.select("rank", "endpoint_id", "total", "net_error_ratio", "app_error_ratio", "p50_us", "codes")


def top_locations(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """rank, location_id, total, ratios, p50_us: the worst locations first, limited to ``limit``."""
    a = _attempts(spark, data_dir, "location_id", "status", "net_error", "latency_us").filter(F.col("location_id").isNotNull())
    r = histograms.stats_with_quantiles(a, ["location_id"], F.col("latency_us"), [50.0], _counter_extras(),
                                        names=["p50_us"])
    ranked = health.worst_first(traffic.with_ratios(r), "location_id", limit)
    return ranked.select("rank", "location_id", "total", "net_error_ratio", "app_error_ratio", "p50_us")


def minute_windows(a: DataFrame) -> DataFrame:
    """endpoint_id, window_start, share of 5xx among responses, per 60 s window with traffic."""
    s = F.col("status")
    w = (a.filter(F.col("endpoint_id").isNotNull())
         .groupBy("endpoint_id", traffic.utc_floor(F.col("ts"), 60).alias("window_start"))
         .agg(F.count_if((s >= 500) & (s < 600)).alias("n5xx"), F.count(s).alias("responses")))
    return w.withColumn("share", traffic.ratio(F.col("n5xx"), F.col("responses")))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, started, ended, windows: runs of minutes whose 5xx share exceeds one half."""
    w = minute_windows(_attempts(spark, data_dir, "endpoint_id", "ts", "status"))
    return health.alert_episodes(w, "endpoint_id", F.col("share") > 0.5, 60)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """upstream_id, day, q, value_us: approximate p50, p90, p99 latency per upstream and day."""
    a = (_attempts(spark, data_dir, "upstream_id", "ts", "latency_us").filter(F.col("upstream_id").isNotNull())
         .withColumn("day", traffic.utc_day(F.col("ts"))))
    return traffic.approx_quantiles(a, ["upstream_id", "day"], F.col("latency_us"), [0.5, 0.9, 0.99])


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, day, clients: approximate distinct client addresses per host and day."""
    a = read_table(spark, data_dir, "attempts").withColumn("day", traffic.utc_day(F.col("ts")))
    return traffic.approx_distinct(a, ["host", "day"], client_ip(F.col("remote_addr")))


def busiest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, rank, client, attempts: the three busiest client addresses per host."""
    return traffic.busiest_clients(_attempts(spark, data_dir, "host", "remote_addr"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """upstream_id, requests, retried, recovered: how requests that needed a retry ended."""
    return traffic.retry_outcomes(_attempts(spark, data_dir, "upstream_id", "status", "net_error"))


def rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, bucket, n, rolling: attempts per minute and over the trailing ten minutes."""
    a = _attempts(spark, data_dir, "endpoint_id", "ts").filter(F.col("endpoint_id").isNotNull())
    return rolling.rolling_counts(a, "endpoint_id", F.col("ts"), 60, 10)


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, bucket, rate, ready: network-error share over the trailing ten minutes."""
    a = _attempts(spark, data_dir, "endpoint_id", "ts", "net_error").filter(F.col("endpoint_id").isNotNull())
    return rolling.rolling_failure_rate(a, "endpoint_id", F.col("ts"), F.col("net_error"), 60, 10)


def rolling_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """upstream_id, slot, p50_us, p99_us over the trailing hour, every ten minutes."""
    a = _attempts(spark, data_dir, "upstream_id", "ts", "latency_us").filter(F.col("upstream_id").isNotNull())
    q = rolling.rolling_quantiles(a, "upstream_id", F.col("ts"), F.col("latency_us"), 600, 6, [50.0, 99.0])
    return q.groupBy("upstream_id", "slot").agg(
        *[F.max(F.when(F.col("q") == v, F.col("value_us"))).alias(f"p{int(v)}_us") for v in (50.0, 99.0)])


def hourly_endpoint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, hour, attempts, errors, p50_us: hourly load for capacity planning."""
    a = (_attempts(spark, data_dir, "endpoint_id", "ts", "net_error", "status", "latency_us")
         .filter(F.col("endpoint_id").isNotNull()).withColumn("hour", traffic.utc_floor(F.col("ts"), 3600)))
    extra = {"attempts": (F.count("*"), F.sum),
             "errors": (F.count_if(F.col("net_error") | (F.col("status") >= 500)), F.sum)}
    return histograms.stats_with_quantiles(a, ["endpoint_id", "hour"], F.col("latency_us"), [50.0], extra,
                                           names=["p50_us"]).select("endpoint_id", "hour", "attempts", "errors", "p50_us")


def key_requests(spark: SparkSession, data_dir: str, by: str = "request.username") -> DataFrame:
    """request_id, attempt_no, key: attempts keyed for quotas or grouping (rows without a key rejected)."""
    return requests.key_requests(_attempts(spark, data_dir), by)[0]


def run_key_requests(spark: SparkSession, data_dir: str, out_dir: str, by: str = "request.username") -> None:
    """Write keyed attempts and the rejected ones with their reason."""
    keyed, rejects = requests.key_requests(_attempts(spark, data_dir), by)
    keyed.write.mode("overwrite").parquet(f"{out_dir}/keyed_requests")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/keyed_request_rejects")


def audit_retryable_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, attempt_no, status, retryable, too_big under the default retry predicate."""
    return requests.audit_attempts(_attempts(spark, data_dir, "status", "net_error", "method", "body_bytes"))


def match_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, matched_location_id, logged_location_id, agrees for first attempts."""
    reqs = requests.first_attempts(_attempts(spark, data_dir, "host", "location_id", "url"))
    return requests.match_locations(reqs, read_table(spark, data_dir, "locations"))


def rewrite_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, location_id, old_url, new_url, redirect for first attempts with a rewrite rule."""
    reqs = requests.first_attempts(_attempts(spark, data_dir))
    return requests.rewrite_urls(reqs, read_table(spark, data_dir, "locations"))


def _concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _attempts(spark, data_dir, "endpoint_id", "location_id", "ts", "latency_us").filter(F.col("endpoint_id").isNotNull())
    c = sessions.concurrency(a.select("request_id", "attempt_no", "endpoint_id", "location_id", "ts", "latency_us"),
                             "endpoint_id", F.col("ts"), F.col("latency_us"), ["request_id", "attempt_no"])
    limits = read_table(spark, data_dir, "locations").select("location_id", "conn_limit")
    return c.join(limits, "location_id", "left")


def concurrency_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, attempt_no, endpoint_id, open, flagged: arrivals that find the connection limit reached."""
    c = _concurrency(spark, data_dir).filter(F.col("conn_limit").isNotNull())
    return c.select("request_id", "attempt_no", "endpoint_id", "open", (F.col("open") >= F.col("conn_limit")).alias("flagged"))


def endpoint_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """endpoint_id, peak_in_flight: the most attempts in flight at once per endpoint."""
    return _concurrency(spark, data_dir).groupBy("endpoint_id").agg((F.max("open") + 1).alias("peak_in_flight"))


def run_concurrency_flags(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the concurrency flags and the peak in-flight count per endpoint."""
    c = _concurrency(spark, data_dir)
    c.filter(F.col("conn_limit").isNotNull()).select(
        "request_id", "attempt_no", "endpoint_id", "open", (F.col("open") >= F.col("conn_limit")).alias("flagged")) \
        .write.mode("overwrite").parquet(f"{out_dir}/concurrency_flags")
    c.groupBy("endpoint_id").agg((F.max("open") + 1).alias("peak_in_flight")) \
        .write.mode("overwrite").parquet(f"{out_dir}/endpoint_peak_concurrency")


def ttl_counters(spark: SparkSession, data_dir: str, ttl_seconds: int = 60) -> DataFrame:
    """request_id, attempt_no, client, session_start, running: per-client counters with a 60 s TTL."""
    a = _attempts(spark, data_dir, "remote_addr", "ts").withColumn("client", client_ip(F.col("remote_addr")))
    t = sessions.ttl_counters(a.select("request_id", "attempt_no", "client", "ts"), "client", "ts",
                              ["request_id", "attempt_no"], ttl_seconds)
    return t.select("request_id", "attempt_no", "client", "session_start", "running")


def client_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """client, started, last_seen, attempts: activity runs without a 30-minute gap."""
    a = _attempts(spark, data_dir, "remote_addr", "ts").withColumn("client", client_ip(F.col("remote_addr")))
    return sessions.sessions(a.select("request_id", "attempt_no", "client", "ts"), "client", "ts",
                             ["request_id", "attempt_no"], gap_seconds)


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what
# some of the jobs above return; the test suite compares the Spark jobs with it.

STATUS_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, status FROM attempts)
SELECT endpoint_id, status, count(*)::BIGINT AS n
FROM a WHERE status IS NOT NULL GROUP BY endpoint_id, status
"""

STATUS_RATIO_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, upstream_id, status FROM attempts),
c AS (SELECT upstream_id,
             count(*) FILTER (WHERE status >= 500 AND status < 600)::BIGINT AS in_a,
             count(*) FILTER (WHERE status >= 200 AND status < 300)::BIGINT AS in_b
      FROM a WHERE upstream_id IS NOT NULL GROUP BY upstream_id)
SELECT upstream_id, in_a, in_b, CASE WHEN in_b = 0 THEN 0.0 ELSE in_a::DOUBLE / in_b END AS ratio FROM c
"""

TRAFFIC_STATS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, location_id, upstream_id, status, net_error
           FROM attempts),
g AS (
  SELECT 'endpoint_id' AS grain, endpoint_id AS id, * FROM a WHERE endpoint_id IS NOT NULL
  UNION ALL SELECT 'location_id', location_id, * FROM a WHERE location_id IS NOT NULL
  UNION ALL SELECT 'upstream_id', upstream_id, * FROM a WHERE upstream_id IS NOT NULL),
c AS (SELECT grain, id, count(*)::BIGINT AS total,
             count(*) FILTER (WHERE net_error)::BIGINT AS net_errors,
             count(*) FILTER (WHERE status = 500)::BIGINT AS n500,
             count(*) FILTER (WHERE status >= 200 AND status < 300)::BIGINT AS n2xx
      FROM g GROUP BY grain, id)
SELECT grain, id, total, net_errors, n500, n2xx,
       CASE WHEN total = 0 THEN 0.0 ELSE net_errors::DOUBLE / total END AS net_error_ratio,
       CASE WHEN n2xx = 0 THEN 0.0 ELSE n500::DOUBLE / n2xx END AS app_error_ratio,
       total / 604800.0 AS rps
FROM c
"""

RETRY_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, upstream_id, status, net_error FROM attempts),
r AS (SELECT request_id, arg_min_null(upstream_id, attempt_no) AS upstream_id, count(*) AS n,
             arg_max_null(status, attempt_no) AS final_status, arg_max_null(net_error, attempt_no) AS final_net
      FROM a GROUP BY request_id)
SELECT upstream_id, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE n > 1)::BIGINT AS retried,
       count(*) FILTER (WHERE n > 1 AND final_status < 500 AND NOT coalesce(final_net, false))::BIGINT AS recovered
FROM r WHERE upstream_id IS NOT NULL GROUP BY upstream_id
"""

BUSIEST_CLIENTS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, host, remote_addr FROM attempts),
c AS (SELECT host, regexp_extract(remote_addr, '^(.*):[^:]*$', 1) AS client, count(*)::BIGINT AS attempts
      FROM a GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY attempts DESC, client ASC) AS rank FROM c)
SELECT host, rank::INTEGER AS rank, client, attempts FROM r WHERE rank <= 3
"""

AUDIT_RETRYABLE_ATTEMPTS_SQL = """
SELECT DISTINCT request_id, attempt_no, coalesce(status, 0)::INTEGER AS status,
       (attempt_no < 2 AND net_error AND method = 'GET') AS retryable,
       (body_bytes > 1048576) AS too_big
FROM attempts
"""


DEFAULT_QUOTA = [(1, 20, 40)]   # 20 requests per second, burst 40


def quota_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, attempt_no, wait_ns, flagged: token-bucket quota marks per client address."""
    a = _attempts(spark, data_dir)
    rates = quotas.rates_column(header(F.col("headers"), "X-Rate-Override"), DEFAULT_QUOTA)
    return quotas.flag_over_quota(a, client_ip(F.col("remote_addr")), F.col("ts"), ["request_id", "attempt_no"], rates)

ROLLING_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, ts FROM attempts WHERE endpoint_id IS NOT NULL),
b AS (SELECT endpoint_id, floor(epoch_us(ts) / 60000000)::BIGINT AS b, count(*)::BIGINT AS n FROM a GROUP BY 1, 2)
SELECT endpoint_id, make_timestamp(b * 60000000) AS bucket, n,
       sum(n) OVER (PARTITION BY endpoint_id ORDER BY b RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)::BIGINT AS rolling
FROM b
"""

ALERT_EPISODES_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, ts, status FROM attempts WHERE endpoint_id IS NOT NULL),
w AS (SELECT endpoint_id, floor(epoch_us(ts) / 60000000)::BIGINT AS i,
             count(*) FILTER (WHERE status >= 500 AND status < 600) AS n5, count(status) AS nr
      FROM a GROUP BY 1, 2),
h AS (SELECT endpoint_id, i FROM w WHERE (CASE WHEN nr = 0 THEN 0.0 ELSE n5::DOUBLE / nr END) > 0.5),
g AS (SELECT endpoint_id, i, i - row_number() OVER (PARTITION BY endpoint_id ORDER BY i) AS grp FROM h)
SELECT endpoint_id, make_timestamp(min(i) * 60000000) AS started, make_timestamp((max(i) + 1) * 60000000) AS ended,
       count(*)::BIGINT AS windows
FROM g GROUP BY endpoint_id, grp
"""

CLIENT_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, remote_addr, ts FROM attempts),
c AS (SELECT regexp_extract(remote_addr, '^(.*):[^:]*$', 1) AS client, floor(epoch_us(ts) / 1000000)::BIGINT AS t,
             epoch_us(ts) AS us, request_id, attempt_no FROM a),
l AS (SELECT *, lag(t) OVER (PARTITION BY client ORDER BY t, us, request_id, attempt_no) AS pt FROM c),
s AS (SELECT *, sum(CASE WHEN pt IS NULL OR t - pt >= 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY client ORDER BY t, us, request_id, attempt_no ROWS UNBOUNDED PRECEDING) AS sid
      FROM l)
SELECT client, make_timestamp(min(t) * 1000000) AS started, make_timestamp(max(t) * 1000000) AS last_seen,
       count(*)::BIGINT AS attempts
FROM s GROUP BY client, sid
"""

LATENCY_HISTOGRAM_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, latency_us AS v FROM attempts),
b AS (SELECT endpoint_id, v, length(bin(v | 255)) - 8 AS s FROM a WHERE v >= 0 AND v < 4294967296)
SELECT endpoint_id, (v >> s) << s AS lo, (1::BIGINT << s) AS width, count(*)::BIGINT AS n
FROM b GROUP BY endpoint_id, lo, width
"""

HISTOGRAM_QUANTILES_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, latency_us AS v FROM attempts),
b AS (SELECT endpoint_id, v, length(bin(v | 255)) - 8 AS s FROM a WHERE v >= 0 AND v < 4294967296),
h AS (SELECT endpoint_id, (v >> s) << s AS lo, (1::BIGINT << s) AS width, count(*) AS n
      FROM b GROUP BY endpoint_id, lo, width),
c AS (SELECT *, sum(n) OVER (PARTITION BY endpoint_id ORDER BY lo ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY endpoint_id) AS total FROM h),
q AS (SELECT unnest([50.0, 75.0, 95.0, 99.0, 99.9]::DOUBLE[]) AS q),
r AS (SELECT c.*, q.q, floor(least(q.q, 100.0::DOUBLE) / 100.0::DOUBLE * total::DOUBLE + 0.5) AS rank
      FROM c JOIN q ON true)
SELECT endpoint_id, q,
       (CASE WHEN min(rank) <= 0 THEN 0 ELSE min(lo + width - 1) FILTER (WHERE cum >= rank) END)::BIGINT AS value_us
FROM r GROUP BY endpoint_id, q
"""

HISTOGRAM_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, latency_us AS v FROM attempts),
b AS (SELECT endpoint_id, v, length(bin(v | 255)) - 8 AS s FROM a WHERE v >= 0 AND v < 4294967296),
h AS (SELECT endpoint_id, (v >> s) << s AS lo, (1::BIGINT << s) AS width, count(*) AS n
      FROM b GROUP BY endpoint_id, lo, width),
m AS (SELECT endpoint_id, sum(n) AS total, min(lo) AS min_us, max(lo) AS max_us,
             sum(n * (lo + (width >> 1)))::DOUBLE / sum(n) AS mean_us FROM h GROUP BY endpoint_id)
SELECT m.endpoint_id, m.total::BIGINT AS n, m.min_us, m.max_us, m.mean_us,
       sqrt(sum(h.n * power((h.lo + (h.width >> 1))::DOUBLE - m.mean_us, 2)) / m.total) AS stddev_us
FROM h JOIN m ON h.endpoint_id IS NOT DISTINCT FROM m.endpoint_id
GROUP BY m.endpoint_id, m.total, m.min_us, m.max_us, m.mean_us
"""

ROLLING_FAILURE_RATE_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, ts, net_error FROM attempts
           WHERE endpoint_id IS NOT NULL),
b AS (SELECT endpoint_id, floor(epoch_us(ts) / 60000000)::BIGINT AS b,
             count(*) FILTER (WHERE net_error) AS f, count(*) FILTER (WHERE NOT net_error) AS o
      FROM a GROUP BY 1, 2),
w AS (SELECT endpoint_id, b,
             sum(f) OVER (PARTITION BY endpoint_id ORDER BY b RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS fs,
             sum(o) OVER (PARTITION BY endpoint_id ORDER BY b RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS os,
             sum((f > 0)::INTEGER + (o > 0)::INTEGER) OVER (PARTITION BY endpoint_id ORDER BY b
                                                           ROWS UNBOUNDED PRECEDING) AS seen
      FROM b)
SELECT endpoint_id, make_timestamp(b * 60000000) AS bucket, fs::DOUBLE / (fs + os) AS rate, seen >= 10 AS ready
FROM w
"""

ENDPOINT_TRAFFIC_REPORT_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, upstream_id, status, net_error, latency_us AS v
           FROM attempts WHERE endpoint_id IS NOT NULL),
s AS (SELECT endpoint_id, max(upstream_id) AS upstream_id, count(*) AS total,
             count(*) FILTER (WHERE net_error) AS ne, count(*) FILTER (WHERE status = 500) AS n500,
             count(*) FILTER (WHERE status >= 200 AND status < 300) AS n2xx FROM a GROUP BY endpoint_id),
b AS (SELECT endpoint_id, v, length(bin(v | 255)) - 8 AS sh FROM a WHERE v >= 0 AND v < 4294967296),
h AS (SELECT endpoint_id, (v >> sh) << sh AS lo, (1::BIGINT << sh) AS width, count(*) AS n
      FROM b GROUP BY endpoint_id, lo, width),
c AS (SELECT *, sum(n) OVER (PARTITION BY endpoint_id ORDER BY lo ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY endpoint_id) AS tot FROM h),
q AS (SELECT endpoint_id,
             min(lo + width - 1) FILTER (WHERE cum >= floor(50.0::DOUBLE / 100.0 * tot + 0.5)) AS p50,
             min(lo + width - 1) FILTER (WHERE cum >= floor(95.0::DOUBLE / 100.0 * tot + 0.5)) AS p95,
             min(lo + width - 1) FILTER (WHERE cum >= floor(99.0::DOUBLE / 100.0 * tot + 0.5)) AS p99
      FROM c GROUP BY endpoint_id)
SELECT s.endpoint_id, s.upstream_id, s.total::BIGINT AS total,
       CASE WHEN s.total = 0 THEN 0.0 ELSE s.ne::DOUBLE / s.total END AS net_error_ratio,
       CASE WHEN s.n2xx = 0 THEN 0.0 ELSE s.n500::DOUBLE / s.n2xx END AS app_error_ratio,
       q.p50::BIGINT AS p50_us, q.p95::BIGINT AS p95_us, q.p99::BIGINT AS p99_us
FROM s LEFT JOIN q ON s.endpoint_id = q.endpoint_id
"""

HOURLY_ENDPOINT_LOAD_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, ts, status, net_error, latency_us AS v
           FROM attempts WHERE endpoint_id IS NOT NULL),
t AS (SELECT *, (epoch_us(ts) // 3600000000) AS hr FROM a),
s AS (SELECT endpoint_id, hr, count(*)::BIGINT AS attempts,
             count(*) FILTER (WHERE net_error OR status >= 500)::BIGINT AS errors FROM t GROUP BY endpoint_id, hr),
b AS (SELECT endpoint_id, hr, v, length(bin(v | 255)) - 8 AS sh FROM t WHERE v >= 0 AND v < 4294967296),
h AS (SELECT endpoint_id, hr, (v >> sh) << sh AS lo, (1::BIGINT << sh) AS width, count(*) AS n
      FROM b GROUP BY endpoint_id, hr, lo, width),
c AS (SELECT *, sum(n) OVER (PARTITION BY endpoint_id, hr ORDER BY lo ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY endpoint_id, hr) AS tot FROM h),
q AS (SELECT endpoint_id, hr,
             min(lo + width - 1) FILTER (WHERE cum >= floor(50.0::DOUBLE / 100.0 * tot + 0.5)) AS p50
      FROM c GROUP BY endpoint_id, hr)
SELECT s.endpoint_id, make_timestamp(s.hr * 3600000000) AS hour, s.attempts, s.errors, q.p50::BIGINT AS p50_us
FROM s LEFT JOIN q ON s.endpoint_id = q.endpoint_id AND s.hr = q.hr
"""

CORRECTED_LATENCY_HISTOGRAM_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, latency_us AS v FROM attempts),
d AS (SELECT endpoint_id, v, count(*) AS w FROM a WHERE v >= 0 AND v < 4294967296 GROUP BY endpoint_id, v),
x AS (SELECT endpoint_id, w, v AS x FROM d
      UNION ALL
      SELECT endpoint_id, w, unnest(generate_series(v - 100000, 100000, -100000)) AS x FROM d WHERE v >= 200000),
b AS (SELECT endpoint_id, w, x, length(bin(x | 255)) - 8 AS sh FROM x)
SELECT endpoint_id, (x >> sh) << sh AS lo, (1::BIGINT << sh) AS width, sum(w)::BIGINT AS n
FROM b GROUP BY endpoint_id, lo, width
"""

RATIO_OUTLIERS_SQL = f"""
WITH r AS ({ENDPOINT_TRAFFIC_REPORT_SQL}),
g AS (SELECT upstream_id, list(net_error_ratio) AS vals FROM r WHERE upstream_id IS NOT NULL GROUP BY upstream_id),
p AS (SELECT upstream_id, CASE WHEN len(vals) % 2 = 0 THEN list_append(vals, 0.0::DOUBLE) ELSE vals END AS pv
      FROM g),
m AS (SELECT upstream_id, pv, list_sort(pv)[len(pv) // 2 + 1] AS med FROM p),
d AS (SELECT upstream_id, med, list_sort(list_transform(pv, lambda x: abs(x - med)))[len(pv) // 2 + 1] AS mad
      FROM m)
SELECT r.upstream_id, r.endpoint_id, r.net_error_ratio AS value,
       r.net_error_ratio > (d.med + d.mad) * 1.5::DOUBLE AS bad
FROM r JOIN d ON r.upstream_id = d.upstream_id
"""

LATENCY_OUTLIERS_SQL = f"""
WITH r0 AS ({ENDPOINT_TRAFFIC_REPORT_SQL}),
r AS (SELECT *, ((p50_us // 1000) + 1)::DOUBLE
                / ((max(p50_us) OVER (PARTITION BY upstream_id) // 1000) + 1)::DOUBLE AS ratio
      FROM r0 WHERE upstream_id IS NOT NULL AND p50_us IS NOT NULL),
g AS (SELECT upstream_id, list(ratio) AS vals FROM r GROUP BY upstream_id),
p AS (SELECT upstream_id, CASE WHEN len(vals) % 2 = 0 THEN list_append(vals, 0.0::DOUBLE) ELSE vals END AS pv
      FROM g),
m AS (SELECT upstream_id, pv, list_sort(pv)[len(pv) // 2 + 1] AS med FROM p),
d AS (SELECT upstream_id, med, list_sort(list_transform(pv, lambda x: abs(x - med)))[len(pv) // 2 + 1] AS mad
      FROM m)
SELECT r.upstream_id, r.endpoint_id, r.p50_us, r.ratio > (d.med + d.mad) * 2.0::DOUBLE AS bad
FROM r JOIN d ON r.upstream_id = d.upstream_id
"""

ENDPOINT_VERDICTS_SQL = f"""
WITH r0 AS ({ENDPOINT_TRAFFIC_REPORT_SQL}),
r AS (SELECT *, ((p50_us // 1000) + 1)::DOUBLE
                / ((max(p50_us) OVER (PARTITION BY upstream_id) // 1000) + 1)::DOUBLE AS lat
      FROM r0 WHERE upstream_id IS NOT NULL),
g AS (SELECT upstream_id, list(lat) FILTER (WHERE lat IS NOT NULL) AS l1, list(net_error_ratio) AS l2,
             list(app_error_ratio) AS l3, count(*) FILTER (WHERE p50_us IS NULL) AS missing
      FROM r GROUP BY upstream_id),
p AS (SELECT upstream_id, missing,
             CASE WHEN len(l1) % 2 = 0 THEN list_append(l1, 0.0::DOUBLE) ELSE l1 END AS p1,
             CASE WHEN len(l2) % 2 = 0 THEN list_append(l2, 0.0::DOUBLE) ELSE l2 END AS p2,
             CASE WHEN len(l3) % 2 = 0 THEN list_append(l3, 0.0::DOUBLE) ELSE l3 END AS p3 FROM g),
m AS (SELECT *, list_sort(p1)[len(p1) // 2 + 1] AS m1, list_sort(p2)[len(p2) // 2 + 1] AS m2,
             list_sort(p3)[len(p3) // 2 + 1] AS m3 FROM p),
d AS (SELECT upstream_id, missing, m1, m2, m3,
             list_sort(list_transform(p1, lambda x: abs(x - m1)))[len(p1) // 2 + 1] AS d1,
             list_sort(list_transform(p2, lambda x: abs(x - m2)))[len(p2) // 2 + 1] AS d2,
             list_sort(list_transform(p3, lambda x: abs(x - m3)))[len(p3) // 2 + 1] AS d3 FROM m)
SELECT r.upstream_id, r.endpoint_id,
       CASE WHEN d.missing > 0 THEN []::INTEGER[]
            ELSE list_filter([CASE WHEN r.lat > (d.m1 + d.d1) * 2.0::DOUBLE THEN 1 END,
                              CASE WHEN r.net_error_ratio > (d.m2 + d.d2) * 1.5::DOUBLE THEN 2 END,
                              CASE WHEN r.app_error_ratio > (d.m3 + d.d3) * 1.5::DOUBLE THEN 3 END]::INTEGER[],
                             lambda x: x IS NOT NULL) END AS codes
FROM r JOIN d ON r.upstream_id = d.upstream_id
"""

TOP_LOCATIONS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, location_id, status, net_error, latency_us AS v
           FROM attempts WHERE location_id IS NOT NULL),
s AS (SELECT location_id, count(*) AS total, count(*) FILTER (WHERE net_error) AS ne,
             count(*) FILTER (WHERE status = 500) AS n500,
             count(*) FILTER (WHERE status >= 200 AND status < 300) AS n2xx FROM a GROUP BY location_id),
b AS (SELECT location_id, v, length(bin(v | 255)) - 8 AS sh FROM a WHERE v >= 0 AND v < 4294967296),
h AS (SELECT location_id, (v >> sh) << sh AS lo, (1::BIGINT << sh) AS width, count(*) AS n
      FROM b GROUP BY location_id, lo, width),
c AS (SELECT *, sum(n) OVER (PARTITION BY location_id ORDER BY lo ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY location_id) AS tot FROM h),
q AS (SELECT location_id, min(lo + width - 1) FILTER (WHERE cum >= floor(50.0::DOUBLE / 100.0 * tot + 0.5)) AS p50
      FROM c GROUP BY location_id),
t AS (SELECT s.location_id, s.total::BIGINT AS total,
             CASE WHEN s.total = 0 THEN 0.0 ELSE s.ne::DOUBLE / s.total END AS net_error_ratio,
             CASE WHEN s.n2xx = 0 THEN 0.0 ELSE s.n500::DOUBLE / s.n2xx END AS app_error_ratio,
             q.p50::BIGINT AS p50_us
      FROM s LEFT JOIN q ON s.location_id = q.location_id),
k AS (SELECT *, row_number() OVER (ORDER BY net_error_ratio DESC, app_error_ratio DESC, p50_us DESC NULLS LAST,
                                   total DESC, location_id ASC) AS rank FROM t)
SELECT rank::INTEGER AS rank, location_id, total, net_error_ratio, app_error_ratio, p50_us FROM k WHERE rank <= 10
"""

TOP_ENDPOINTS_SQL = f"""
WITH r AS ({ENDPOINT_TRAFFIC_REPORT_SQL}),
v AS ({ENDPOINT_VERDICTS_SQL}),
k AS (SELECT r.*, v.codes,
             row_number() OVER (ORDER BY r.net_error_ratio DESC, r.app_error_ratio DESC, r.p50_us DESC NULLS LAST,
                                r.total DESC, r.endpoint_id ASC) AS rank
      FROM r JOIN v ON r.endpoint_id = v.endpoint_id WHERE r.upstream_id = 'up-checkout-000')
SELECT rank::INTEGER AS rank, endpoint_id, total, net_error_ratio, app_error_ratio, p50_us, codes
FROM k WHERE rank <= 5
"""

MERGE_HOURLY_HISTOGRAMS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, upstream_id, endpoint_id, ts, latency_us AS v
           FROM attempts WHERE upstream_id IS NOT NULL),
b AS (SELECT upstream_id, endpoint_id, epoch_us(ts) // 3600000000 AS hr, v, length(bin(v | 255)) - 8 AS sh
      FROM a WHERE v >= 0 AND v < 4294967296),
h AS (SELECT upstream_id, endpoint_id, hr, (v >> sh) << sh AS lo, count(*) AS n FROM b GROUP BY 1, 2, 3, 4),
m AS (SELECT upstream_id, lo AS x, n, length(bin(lo | 31)) - 5 AS sh FROM h WHERE lo < 67108864)
SELECT upstream_id, (x >> sh) << sh AS lo, (1::BIGINT << sh) AS width, sum(n)::BIGINT AS n
FROM m GROUP BY upstream_id, lo, width
"""

HISTOGRAM_CDF_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, endpoint_id, latency_us AS v FROM attempts),
b AS (SELECT endpoint_id, v, length(bin(v | 255)) - 8 AS sh FROM a WHERE v >= 0 AND v < 4294967296),
h AS (SELECT endpoint_id, (v >> sh) << sh AS lo, (1::BIGINT << sh) AS width, count(*) AS n
      FROM b GROUP BY endpoint_id, lo, width),
c AS (SELECT *, sum(n) OVER (PARTITION BY endpoint_id ORDER BY lo ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY endpoint_id) AS total FROM h),
t AS (SELECT unnest(range(0, 64)) AS k),
r AS (SELECT c.*, t.k, 100.0::DOUBLE * (1.0::DOUBLE - pow(2.0::DOUBLE, -t.k::DOUBLE)) AS tick FROM c JOIN t ON true),
hit AS (SELECT * FROM r WHERE cum >= greatest(floor(tick / 100.0::DOUBLE * total + 0.5), 1)
                           AND cum - n < greatest(floor(tick / 100.0::DOUBLE * total + 0.5), 1)),
st AS (SELECT endpoint_id, min(k) FILTER (WHERE cum = total) AS stop FROM hit GROUP BY endpoint_id),
j AS (SELECT hit.* , st.stop FROM hit JOIN st ON hit.endpoint_id IS NOT DISTINCT FROM st.endpoint_id)
SELECT endpoint_id, tick, cum::BIGINT AS count, lo + width - 1 AS value_us FROM j WHERE k <= stop
UNION ALL
SELECT endpoint_id, 100.0::DOUBLE AS tick, cum::BIGINT AS count, lo + width - 1 AS value_us FROM j WHERE k = stop
"""

ROLLING_LATENCY_QUANTILES_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, upstream_id, ts, latency_us AS v FROM attempts
           WHERE upstream_id IS NOT NULL),
s AS (SELECT upstream_id, epoch_us(ts) // 600000000 AS slot, v FROM a),
live AS (SELECT DISTINCT upstream_id, slot FROM s),
b AS (SELECT upstream_id, slot, v, length(bin(v | 255)) - 8 AS sh FROM s WHERE v >= 0 AND v < 4294967296),
h AS (SELECT upstream_id, slot, (v >> sh) << sh AS lo, (1::BIGINT << sh) AS width, count(*) AS n
      FROM b GROUP BY 1, 2, 3, 4),
f AS (SELECT upstream_id, slot + unnest(range(0, 6)) AS target, lo, width, n FROM h),
m AS (SELECT f.upstream_id, f.target AS slot, lo, width, sum(n) AS n FROM f
      JOIN live ON f.upstream_id = live.upstream_id AND f.target = live.slot GROUP BY 1, 2, 3, 4),
c AS (SELECT *, sum(n) OVER (PARTITION BY upstream_id, slot ORDER BY lo ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY upstream_id, slot) AS tot FROM m)
SELECT upstream_id, make_timestamp(slot * 600000000) AS slot,
       min(lo + width - 1) FILTER (WHERE cum >= floor(50.0::DOUBLE / 100.0 * tot + 0.5))::BIGINT AS p50_us,
       min(lo + width - 1) FILTER (WHERE cum >= floor(99.0::DOUBLE / 100.0 * tot + 0.5))::BIGINT AS p99_us
FROM c GROUP BY upstream_id, slot
"""

KEY_REQUESTS_SQL = """
WITH a AS (SELECT DISTINCT ON (request_id, attempt_no) request_id, attempt_no,
                  headers['Authorization'][1] AS auth FROM attempts),
b AS (SELECT request_id, attempt_no, CASE WHEN starts_with(auth, 'Basic ') THEN substr(auth, 7) END AS b64 FROM a),
d AS (SELECT request_id, attempt_no,
             CASE WHEN regexp_full_match(b64, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                  THEN try(decode(from_base64(b64))) END AS txt FROM b)
SELECT request_id, attempt_no, split_part(txt, ':', 1) AS key FROM d WHERE strpos(txt, ':') > 0
"""

MATCH_LOCATIONS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, host, location_id, url FROM attempts WHERE attempt_no = 1),
c AS (SELECT a.request_id, l.location_id AS lid, length(l.path) AS plen
      FROM a JOIN locations l ON l.hostname = a.host
      WHERE regexp_full_match(split_part(a.url, '?', 1), l.path)),
b AS (SELECT request_id, lid AS matched,
             row_number() OVER (PARTITION BY request_id ORDER BY plen DESC, lid ASC) AS rn FROM c)
SELECT a.request_id, b.matched AS matched_location_id, a.location_id AS logged_location_id,
       (b.matched IS NOT DISTINCT FROM a.location_id) AS agrees
FROM a LEFT JOIN b ON a.request_id = b.request_id AND b.rn = 1
"""

REWRITE_REQUEST_URLS_SQL = r"""
WITH a AS (SELECT DISTINCT ON (request_id, attempt_no) request_id, attempt_no, location_id, url, headers
           FROM attempts WHERE attempt_no = 1),
j AS (SELECT a.request_id, a.location_id, a.url, a.headers, l.rewrite_regexp AS rx,
             regexp_extract(coalesce(l.rewrite_replacement, ''), '\{\{\.Request\.Header\.Get "([^"]*)"\}\}', 1) AS hn,
             coalesce(l.rewrite_replacement, '') AS rep, l.rewrite_redirect
      FROM a JOIN locations l ON a.location_id = l.location_id WHERE l.rewrite_regexp IS NOT NULL),
r AS (SELECT *, replace(rep, '{{.Request.Header.Get "' || hn || '"}}', coalesce(headers[hn][1], '')) AS filled FROM j)
SELECT request_id, location_id, url AS old_url,
       regexp_replace(url, rx, regexp_replace(filled, '\$([0-9])', '\\\1', 'g')) AS new_url,
       rewrite_redirect AS redirect
FROM r
"""

TTL_COUNTERS_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt_no, remote_addr, ts FROM attempts),
c AS (SELECT request_id, attempt_no, regexp_extract(remote_addr, '^(.*):[^:]*$', 1) AS client,
             epoch_us(ts) AS us, epoch_us(ts) // 1000000 AS t FROM a),
l AS (SELECT *, lag(t) OVER (PARTITION BY client ORDER BY t, us, request_id, attempt_no) AS pt FROM c),
s AS (SELECT *, sum(CASE WHEN pt IS NULL OR t - pt >= 60 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY client ORDER BY t, us, request_id, attempt_no ROWS UNBOUNDED PRECEDING) AS sid
      FROM l),
r AS (SELECT *, min(t) OVER (PARTITION BY client, sid) AS st,
             row_number() OVER (PARTITION BY client, sid ORDER BY t, us, request_id, attempt_no) AS running FROM s)
SELECT request_id, attempt_no, client, make_timestamp(st * 1000000) AS session_start, running::BIGINT AS running
FROM r
"""
