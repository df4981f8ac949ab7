"""Compare jobs with their reference SQL run by DuckDB over the same Parquet tables."""
import os

import duckdb
import pandas as pd
import pytest

from routefold.plans import catalog, routing, traffic

CASES = [
    (routing.classify_lifecycle, routing.CLASSIFY_LIFECYCLE_SQL, ["seq"]),
    (routing.ingest_container_feed, routing.INGEST_CONTAINER_FEED_SQL, ["seq"]),
    (routing.container_feed_quality, routing.CONTAINER_FEED_QUALITY_SQL, ["metric"]),
    (routing.crash_loop_containers, routing.CRASH_LOOP_CONTAINERS_SQL, ["id", "hour"]),
    (routing.seed_routes_from_listing, routing.SEED_ROUTES_FROM_LISTING_SQL, ["container_id", "pos"]),
    (routing.container_env_attributes, routing.CONTAINER_ENV_ATTRIBUTES_SQL,
     ["container_id", "observed_at", "key", "value"]),
    (routing.port_inventory, routing.PORT_INVENTORY_SQL,
     ["container_id", "observed_at", "private_port", "protocol", "host_ip", "public_port"]),
    (routing.container_endpoints, routing.CONTAINER_ENDPOINTS_SQL, ["container_id", "observed_at", "pos", "url"]),
    (traffic.rolling_counts, traffic.ROLLING_COUNTS_SQL, ["endpoint_id", "bucket"]),
    (traffic.rolling_latency_quantiles, traffic.ROLLING_LATENCY_QUANTILES_SQL, ["upstream_id", "slot"]),
    (traffic.alert_episodes, traffic.ALERT_EPISODES_SQL, ["endpoint_id", "started"]),
    (traffic.client_sessions, traffic.CLIENT_SESSIONS_SQL, ["client", "started"]),
    (traffic.ttl_counters, traffic.TTL_COUNTERS_SQL, ["request_id", "attempt_no"]),
    (catalog.catalog_log_state, catalog.CATALOG_LOG_STATE_SQL, ["name"]),
    (catalog.catalog_change_events, catalog.CATALOG_CHANGE_EVENTS_SQL, ["modified_index"]),
    (catalog.list_store_hosts, catalog.LIST_STORE_HOSTS_SQL, ["key", "pos"]),
    (catalog.audit_catalog, catalog.AUDIT_CATALOG_SQL, ["kind", "subject"]),
    (catalog.live_leases, catalog.LIVE_LEASES_SQL, ["upstream", "endpoint"]),
    (traffic.traffic_stats, traffic.TRAFFIC_STATS_SQL, ["grain", "id"]),
    (traffic.latency_histogram, traffic.LATENCY_HISTOGRAM_SQL, ["endpoint_id", "lo"]),
    (traffic.histogram_quantiles, traffic.HISTOGRAM_QUANTILES_SQL, ["endpoint_id", "q"]),
    (traffic.histogram_summary, traffic.HISTOGRAM_SUMMARY_SQL, ["endpoint_id"]),
    (traffic.histogram_cdf, traffic.HISTOGRAM_CDF_SQL, ["endpoint_id", "tick", "count"]),
    (traffic.endpoint_traffic_report, traffic.ENDPOINT_TRAFFIC_REPORT_SQL, ["endpoint_id"]),
    (traffic.hourly_endpoint_load, traffic.HOURLY_ENDPOINT_LOAD_SQL, ["endpoint_id", "hour"]),
    (traffic.ratio_outliers, traffic.RATIO_OUTLIERS_SQL, ["endpoint_id"]),
    (traffic.latency_outliers, traffic.LATENCY_OUTLIERS_SQL, ["endpoint_id"]),
    (traffic.endpoint_verdicts, traffic.ENDPOINT_VERDICTS_SQL, ["endpoint_id"]),
    (traffic.top_locations, traffic.TOP_LOCATIONS_SQL, ["rank"]),
    (traffic.top_endpoints, traffic.TOP_ENDPOINTS_SQL, ["rank"]),
    (traffic.merge_hourly_histograms, traffic.MERGE_HOURLY_HISTOGRAMS_SQL, ["upstream_id", "lo"]),
    (traffic.corrected_latency_histogram, traffic.CORRECTED_LATENCY_HISTOGRAM_SQL, ["endpoint_id", "lo"]),
    (traffic.rolling_failure_rate, traffic.ROLLING_FAILURE_RATE_SQL, ["endpoint_id", "bucket"]),
    (traffic.status_counts, traffic.STATUS_COUNTS_SQL, ["endpoint_id", "status"]),
    (traffic.status_ratio, traffic.STATUS_RATIO_SQL, ["upstream_id"]),
    (traffic.retry_outcomes, traffic.RETRY_OUTCOMES_SQL, ["upstream_id"]),
    (traffic.busiest_clients, traffic.BUSIEST_CLIENTS_SQL, ["host", "rank"]),
    (traffic.key_requests, traffic.KEY_REQUESTS_SQL, ["request_id", "attempt_no"]),
    (traffic.match_locations, traffic.MATCH_LOCATIONS_SQL, ["request_id"]),
    (traffic.rewrite_request_urls, traffic.REWRITE_REQUEST_URLS_SQL, ["request_id"]),
    (traffic.audit_retryable_attempts, traffic.AUDIT_RETRYABLE_ATTEMPTS_SQL, ["request_id", "attempt_no"]),
]


def _plain(df):
    """Array cells as tuples, so that frames with list columns compare by value."""
    for c in df.columns:
        if df[c].map(lambda x: hasattr(x, "__len__") and not isinstance(x, str)).any():
            df[c] = df[c].map(lambda x: tuple(int(v) for v in x) if x is not None else None)
    return df


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("container_events", "kv_log", "attempts", "list_store", "inspections", "locations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.sql(sql).df()


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, key, scale):
    d = os.path.join(data_root, scale)
    got = _plain(job(spark, d).toPandas())
    exp = _plain(_duck(d, sql))
    assert list(got.columns) == list(exp.columns)
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(key, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, exp, check_dtype=False, check_exact=False, rtol=1e-12)
