"""Catalog jobs: decode the key-value log, read stored layouts back, audit and assemble."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefold.operators import leases, traffic
from routefold.plans import routing
from routefold.sources import catalog as cat
from routefold.sources.tables import load_attempts, read_table

LEASE_AT = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)


def catalog_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """modified_index, kind, change, host, location, upstream, endpoint, value."""
    return cat.decode_catalog_log(read_table(spark, data_dir, "kv_log"))


def catalog_log_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """kind, name, modified_index, value: the present catalog keys."""
    return cat.catalog_state(read_table(spark, data_dir, "kv_log"))


def run_catalog_log_state(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed change table and the current state partitioned by kind."""
    kv = read_table(spark, data_dir, "kv_log")
    cat.decode_catalog_log(kv).write.mode("overwrite").parquet(f"{out_dir}/catalog_changes")
    st = cat.catalog_state(kv)
    st.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/catalog_state")


def normalize_endpoint_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """modified_index, raw, valid, scheme, address, port, url, fingerprint for endpoint values."""
    return cat.endpoint_urls(read_table(spark, data_dir, "kv_log")).drop("reason")


def run_normalize_endpoint_urls(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write normalised endpoint URLs and the rejected ones with their reason."""
    u = cat.endpoint_urls(read_table(spark, data_dir, "kv_log"))
    u.filter("valid").drop("reason").write.mode("overwrite").parquet(f"{out_dir}/endpoint_urls")
    u.filter(~F.col("valid")).select("modified_index", "raw", "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/endpoint_url_rejects")


def list_store_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """key, host, pos, url: routes read back from the stored list layout."""
    return cat.parse_list_store(read_table(spark, data_dir, "list_store"))["routes"]


def run_list_store_hosts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write routes, hosts and rejects read back from the list store."""
    p = cat.parse_list_store(read_table(spark, data_dir, "list_store"))
    for name in ("routes", "hosts", "rejects"):
        p[name].write.mode("overwrite").parquet(f"{out_dir}/list_store_{name}")


def catalog_doc_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, host, pos, endpoint_id, url: routes of each host document's first location."""
    return cat.parse_host_docs(read_table(spark, data_dir, "host_docs"))["routes"]


def run_catalog_doc_hosts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write routes, hosts and rejects flattened from the host documents."""
    p = cat.parse_host_docs(read_table(spark, data_dir, "host_docs"))
    for name in ("routes", "hosts", "rejects"):
        p[name].write.mode("overwrite").parquet(f"{out_dir}/host_doc_{name}")


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """kind, subject: planted and accidental catalog faults."""
    return cat.audit_catalog(read_table(spark, data_dir, "kv_log"))


def live_leases(spark: SparkSession, data_dir: str, at: dt.datetime = LEASE_AT) -> DataFrame:
    """upstream, endpoint, url, expiration: endpoints whose heartbeat lease is alive at ``at``."""
    return cat.live_leases(read_table(spark, data_dir, "kv_log"), F.lit(at).cast("timestamp"))


def endpoint_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each registered endpoint was alive, how they ended and how long it then stayed away."""
    return leases.uptime(read_table(spark, data_dir, "kv_log"))


def routes_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, url, desired, stored: where the container feed and the list store disagree."""
    desired = routing.container_routes_now(spark, data_dir).select("host", "url", F.col("copies").alias("desired"))
    stored = list_store_hosts(spark, data_dir).groupBy("host", "url").agg(F.count("*").alias("stored"))
    j = desired.join(stored, ["host", "url"], "full")
    d, s = F.coalesce("desired", F.lit(0)), F.coalesce("stored", F.lit(0))
    return j.filter(d != s).select("host", "url", d.cast("bigint").alias("desired"), s.cast("bigint").alias("stored"))


def assemble_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, locations: each present host with its locations, upstream and endpoints nested,
    and endpoint traffic stats attached where the request log has them."""
    kv = read_table(spark, data_dir, "kv_log")
    st = cat.catalog_state(kv)
    parts = F.split(F.col("name"), "/")
    hosts = st.filter(F.col("kind") == "host").select(F.get(parts, 1).alias("host"))
    cur = cat.current_keys(kv).filter(~F.col("action").isin("delete", "expire"))
    sub = lambda suffix, col: (cur.filter(F.col("name").rlike(rf"^hosts/[^/]+/locations/[^/]+/{suffix}\z"))
                               .select(F.get(F.split("name", "/"), 1).alias("host"),
                                       F.get(F.split("name", "/"), 3).alias("location"),
                                       F.col("value").alias(col)))
    locs = (st.filter(F.col("kind") == "location")
            .select(F.get(parts, 1).alias("host"), F.get(parts, 3).alias("location"),
                    F.get_json_object("value", "$.Path").alias("json_path"),
                    F.get_json_object("value", "$.Upstream").alias("json_upstream"))
            .join(sub("upstream", "key_upstream"), ["host", "location"], "left")
            .join(sub("path", "key_path"), ["host", "location"], "left")
            .select("host", "location", F.coalesce("key_path", "json_path").alias("path"),
                    F.coalesce("key_upstream", "json_upstream").alias("upstream_id")))
    eps = st.filter(F.col("kind") == "endpoint").select(F.get(parts, 1).alias("upstream_id"),
                                                         F.get(parts, 3).alias("endpoint_id"),
                                                         F.col("value").alias("url"))
    stats = (traffic.traffic_stats(load_attempts(spark, data_dir)).filter(F.col("grain") == "endpoint_id")
             .select(F.col("id").alias("endpoint_id"), "total", "net_error_ratio", "app_error_ratio"))
    eps = eps.join(stats, "endpoint_id", "left")
    per_up = eps.groupBy("upstream_id").agg(F.sort_array(F.collect_list(
        F.struct("endpoint_id", "url", "total", "net_error_ratio", "app_error_ratio"))).alias("endpoints"))
    locs = locs.join(per_up, "upstream_id", "left")
    per_host = locs.groupBy("host").agg(F.sort_array(F.collect_list(
        F.struct("location", "path", "upstream_id",
                 F.coalesce("endpoints", F.array().cast(per_up.schema["endpoints"].dataType)).alias("endpoints")))
    ).alias("locations"))
    return hosts.join(per_host, "host", "left").select(
        "host", F.coalesce("locations", F.array().cast(per_host.schema["locations"].dataType)).alias("locations"))


# Reference SQL (DuckDB dialect) for the current catalog state.

CATALOG_LOG_STATE_SQL = """
WITH k AS (SELECT DISTINCT modified_index, action, key, value FROM kv_log WHERE starts_with(key, '/proxy/')),
l AS (SELECT key, arg_max(action, modified_index) AS action, arg_max_null(value, modified_index) AS value,
             max(modified_index) AS modified_index FROM k GROUP BY key),
n AS (SELECT substr(key, 8) AS name, action, value, modified_index FROM l WHERE action NOT IN ('delete', 'expire')),
t AS (SELECT CASE WHEN regexp_full_match(name, 'hosts/[^/]+') THEN 'host'
                  WHEN regexp_full_match(name, 'hosts/[^/]+/locations/[^/]+') THEN 'location'
                  WHEN regexp_full_match(name, 'upstreams/[^/]+') THEN 'upstream'
                  WHEN regexp_full_match(name, 'upstreams/[^/]+/endpoints/[^/]+') THEN 'endpoint'
                  WHEN regexp_full_match(name, 'hosts/[^/]+/locations/[^/]+/middlewares/[^/]+/[^/]+') THEN 'middleware'
             END AS kind, name, modified_index, value FROM n)
SELECT kind, name, modified_index, value FROM t WHERE kind IS NOT NULL
"""


CATALOG_CHANGE_EVENTS_SQL = """
WITH k AS (SELECT DISTINCT modified_index, action, key, value FROM kv_log WHERE starts_with(key, '/proxy/')),
t AS (SELECT *, CASE
        WHEN regexp_matches(key, '/hosts/([^/]+)(?:/options)?$') THEN 'host'
        WHEN regexp_matches(key, '/hosts/([^/]+)/keypair') THEN 'keypair'
        WHEN regexp_matches(key, '/hosts/([^/]+)/listeners/([^/]+)') THEN 'listener'
        WHEN regexp_matches(key, '/hosts/([^/]+)/locations/([^/]+)$') THEN 'location'
        WHEN regexp_matches(key, '/hosts/([^/]+)/locations/([^/]+)/upstream') THEN 'location_upstream'
        WHEN regexp_matches(key, '/hosts/([^/]+)/locations/([^/]+)/options') THEN 'location_options'
        WHEN regexp_matches(key, '/hosts/([^/]+)/locations/([^/]+)/path') THEN 'location_path'
        WHEN regexp_matches(key, '/upstreams/([^/]+)$') THEN 'upstream'
        WHEN regexp_matches(key, '/upstreams/([^/]+)/endpoints/([^/]+)') THEN 'endpoint'
        WHEN regexp_matches(key, '/upstreams/([^/]+)/options') THEN 'upstream_options'
        WHEN regexp_matches(key, '/hosts/([^/]+)/locations/([^/]+)/middlewares/([^/]+)') THEN 'middleware'
      END AS kind FROM k),
c AS (SELECT *, CASE WHEN action IN ('delete', 'expire') THEN 'deleted'
                     WHEN action = 'set' AND kind IN ('location_upstream', 'location_options', 'upstream_options',
                                                      'location_path', 'middleware') THEN 'updated'
                     WHEN action IN ('create', 'set') THEN 'added' END AS change FROM t)
SELECT modified_index, kind, change,
       CASE WHEN kind IN ('host', 'keypair', 'listener', 'location', 'location_upstream', 'location_options',
                          'location_path', 'middleware') THEN regexp_extract(key, '/hosts/([^/]+)', 1) END AS host,
       CASE WHEN kind IN ('location', 'location_upstream', 'location_options', 'location_path', 'middleware')
            THEN regexp_extract(key, '/hosts/[^/]+/locations/([^/]+)', 1) END AS location,
       CASE WHEN kind IN ('upstream', 'endpoint', 'upstream_options')
            THEN regexp_extract(key, '/upstreams/([^/]+)', 1) END AS upstream,
       CASE WHEN kind = 'endpoint' THEN regexp_extract(key, '/upstreams/[^/]+/endpoints/([^/]+)', 1) END AS endpoint,
       value
FROM c WHERE kind IS NOT NULL AND change IS NOT NULL
"""

LIST_STORE_HOSTS_SQL = r"""
WITH f AS (SELECT key, items FROM list_store WHERE starts_with(key, 'frontend:') AND len(items) > 0),
i AS (SELECT key, items[1] AS host, unnest(generate_series(2, len(items))) AS idx, items FROM f),
p AS (SELECT key, host, (idx - 1)::INTEGER AS pos, items[idx] AS raw,
             regexp_extract(items[idx], '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?([^/?#@:]*)(:?)([^/?#@]*)(?:[/?#].*)?\z',
                            ['scheme', 'address', 'colon', 'port']) AS u,
             regexp_matches(items[idx], '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?([^/?#@:]*)(:?)([^/?#@]*)(?:[/?#].*)?\z') AS shaped
      FROM i)
SELECT key, host, pos, lower(u.scheme) || '://' || u.address || ':' || CAST(CAST(u.port AS HUGEINT) AS BIGINT) AS url
FROM p
WHERE shaped AND u.colon = ':' AND NOT regexp_matches(u.address, '[\[\] ]')
  AND regexp_full_match(u.port, '[0-9]+') AND length(ltrim(u.port, '0')) <= 10
  AND CAST(u.port AS HUGEINT) <= 4294967295
"""

AUDIT_CATALOG_SQL = f"""
WITH st AS ({CATALOG_LOG_STATE_SQL}),
cur AS (SELECT substr(key, 8) AS name, arg_max(action, modified_index) AS action,
               arg_max_null(value, modified_index) AS value
        FROM (SELECT DISTINCT modified_index, action, key, value FROM kv_log WHERE starts_with(key, '/proxy/'))
        GROUP BY key),
hosts AS (SELECT split_part(name, '/', 2) AS host FROM st WHERE kind = 'host'),
ups AS (SELECT split_part(name, '/', 2) AS upstream FROM st WHERE kind = 'upstream'),
lu AS (SELECT split_part(name, '/', 2) AS host, split_part(name, '/', 4) AS location, value AS key_upstream
       FROM cur WHERE action NOT IN ('delete', 'expire')
         AND regexp_full_match(name, 'hosts/[^/]+/locations/[^/]+/upstream')),
locs AS (SELECT l.host, l.location, coalesce(lu.key_upstream, l.json_upstream) AS upstream
         FROM (SELECT split_part(name, '/', 2) AS host, split_part(name, '/', 4) AS location,
                      json_extract_string(value, '$.Upstream') AS json_upstream FROM st WHERE kind = 'location') l
         LEFT JOIN lu ON l.host = lu.host AND l.location = lu.location),
eps AS (SELECT split_part(name, '/', 2) AS upstream, split_part(name, '/', 4) AS endpoint, value AS url
        FROM st WHERE kind = 'endpoint'),
used AS (SELECT DISTINCT upstream FROM locs WHERE upstream IS NOT NULL)
SELECT DISTINCT kind, subject FROM (
  SELECT 'location_without_host' AS kind, host || '/' || location AS subject FROM locs
    WHERE host NOT IN (SELECT host FROM hosts)
  UNION ALL SELECT 'location_without_upstream', host || '/' || location FROM locs
    WHERE upstream IS NULL OR upstream NOT IN (SELECT upstream FROM ups)
  UNION ALL SELECT 'upstream_in_use', upstream FROM ups WHERE upstream IN (SELECT upstream FROM used)
  UNION ALL SELECT 'upstream_unused', upstream FROM ups WHERE upstream NOT IN (SELECT upstream FROM used)
  UNION ALL SELECT 'endpoint_without_upstream', upstream || '/' || endpoint FROM eps
    WHERE upstream NOT IN (SELECT upstream FROM ups)
  UNION ALL SELECT 'duplicate_endpoint_url', upstream || '/' || url FROM eps
    GROUP BY upstream, url HAVING count(*) > 1)
"""

LIVE_LEASES_SQL = r"""
WITH k AS (SELECT DISTINCT modified_index, action, key, value, ttl, expiration FROM kv_log
           WHERE regexp_matches(key, '/upstreams/([^/]+)/endpoints/([^/]+)$')
             AND ttl IS NOT NULL AND expiration IS NOT NULL),
t AS (SELECT * FROM k WHERE epoch_us(expiration) // 1000000 - ttl <= epoch_us(TIMESTAMPTZ '2026-03-03 12:00:00+00') // 1000000),
l AS (SELECT key, arg_max(action, modified_index) AS action, arg_max(value, modified_index) AS value,
             arg_max(expiration, modified_index) AS expiration FROM t GROUP BY key)
SELECT regexp_extract(key, '/upstreams/([^/]+)/endpoints/([^/]+)$', 1) AS upstream,
       regexp_extract(key, '/upstreams/([^/]+)/endpoints/([^/]+)$', 2) AS endpoint, value AS url,
       expiration AT TIME ZONE 'UTC' AS expiration
FROM l WHERE action IN ('create', 'set')
  AND epoch_us(expiration) // 1000000 > epoch_us(TIMESTAMPTZ '2026-03-03 12:00:00+00') // 1000000
"""
