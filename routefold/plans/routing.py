"""End-to-end routing jobs: container feed and route files to change logs, routes and layouts.

Every ``*(spark, data_dir)`` function reads the input tables under ``data_dir`` and returns
one DataFrame; ``run_*`` functions write all outputs of a job under an output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefold.operators import folds, layouts, lifecycle, merge, snapshots
from routefold.operators.ordered import global_row_number
from routefold.session import materialize
from routefold.sources import container_feed as feed
from routefold.sources.route_files import parse_route_files
from routefold.sources.tables import read_table

UTC = dt.timezone.utc
RESTART_AT = dt.datetime(2026, 3, 5, tzinfo=UTC)
MERGED_ORD = "struct<ts:timestamp,src:int,seq:bigint,path:string,version:bigint,phase:int,line:bigint,pos:int>"
SEQ_BUCKET = lifecycle.SEQ_BUCKET


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- container feed

def ingest_container_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, id, status, image, event_time: the clean lifecycle event table."""
    return feed.clean_feed(read_table(spark, data_dir, "container_events"))


def run_ingest_container_feed(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the clean event table and the counts of dropped rows."""
    raw = read_table(spark, data_dir, "container_events")
    feed.clean_feed(raw).write.mode("overwrite").parquet(f"{out_dir}/container_events_clean")
    feed.feed_quality(raw).write.mode("overwrite").parquet(f"{out_dir}/container_feed_quality")


def container_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """metric, n: rows read, zero-time rows, delivery copies and replays dropped, events kept."""
    return feed.feed_quality(read_table(spark, data_dir, "container_events"))


def classify_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, id, status, op: each clean event labelled add, remove or null."""
    return feed.classify_lifecycle(ingest_container_feed(spark, data_dir))


def container_changes(spark: SparkSession, data_dir: str, written: bool = False) -> DataFrame:
    """The container change log with its order column ``ord`` = (seq, pos).

    With ``written``, the log is first written below the checkpoint root and read back, for
    jobs that read it more than once (a fold aggregates it and joins it back).
    """
    clean = ingest_container_feed(spark, data_dir)
    ins = read_table(spark, data_dir, "inspections")
    ch = lifecycle.lifecycle_changes(clean, ins)
    if written:
        ch = materialize(ch, "container-changes")
    return ch.withColumn("ord", F.struct("seq", "pos"))


def container_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, pos, op, host, url: the ordered add/remove log of the container source."""
    return container_changes(spark, data_dir).select("seq", "pos", "op", "host", "url")


def run_container_route_changes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the container change log (with event times and container ids)."""
    container_changes(spark, data_dir).drop("ord").write.mode("overwrite").parquet(f"{out_dir}/container_changes")


def container_routes_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, url, copies, first_seq: the bag fold of the container change log."""
    r = folds.bag_fold(container_changes(spark, data_dir, written=True))
    return r.select("host", "url", "copies", F.col("first_ord.seq").alias("first_seq"))


def run_container_routes_now(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write routes, hosts (drained hosts included) and the list layout."""
    ch = container_changes(spark, data_dir, written=True)
    r = folds.bag_fold(ch).select("host", "url", "copies", F.col("first_ord.seq").alias("first_seq"))
    r.write.mode("overwrite").parquet(f"{out_dir}/routes")
    lists = folds.host_lists(ch)
    lists.select("host", "n").write.mode("overwrite").parquet(f"{out_dir}/hosts")
    layouts.list_layout(lists).write.mode("overwrite").parquet(f"{out_dir}/list_layout")


def host_endpoint_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, endpoints, n: one list per host, drained hosts with []."""
    return folds.host_lists(container_changes(spark, data_dir, written=True))


def list_layout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """key, items: the list layout of the current container routes."""
    return layouts.list_layout(host_endpoint_lists(spark, data_dir))


def routes_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, url, endpoint_id, last_seq: the set fold of the container change log."""
    r = folds.set_fold(container_changes(spark, data_dir))
    return r.select("host", "url", "endpoint_id", F.col("last_ord.seq").alias("last_seq"))


def catalog_layout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, url, upstream_id, location_id, path, endpoint_id of the catalog layout."""
    return layouts.catalog_layout(routes_set(spark, data_dir))


def run_catalog_layout(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the catalog layout as host, location, upstream and endpoint tables."""
    changes = container_changes(spark, data_dir, written=True)
    hosts = folds.hosts_ever_added(folds.accepted(changes))
    for name, df in layouts.catalog_tables(layouts.catalog_layout(folds.set_fold(changes)), hosts).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/catalog_{name}")


def store_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, pos, step, layout, command, key, value: write commands replaying the log."""
    ch = container_changes(spark, data_dir, written=True)
    m = layouts.list_mutations(ch).unionByName(layouts.catalog_mutations(ch))
    return m.select(F.col("ord.seq").alias("seq"), F.col("ord.pos").alias("pos"), "step", "layout",
                    "command", "key", "value")


def container_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """container_id, observed_at, pos, host, port, url: each distinct inspection fanned out to its hostnames."""
    return feed.container_endpoints(read_table(spark, data_dir, "inspections"))


def container_env_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """container_id, observed_at, key, value, as_int, as_bool: typed env entries, last duplicate winning."""
    return feed.env_attributes(read_table(spark, data_dir, "inspections"))


def port_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """container_id, observed_at, private_port, protocol, host_ip, public_port: one row per port binding."""
    return feed.port_inventory(read_table(spark, data_dir, "inspections"))


def seed_routes_from_listing(spark: SparkSession, data_dir: str, at: dt.datetime = RESTART_AT) -> DataFrame:
    """container_id, pos, host, url, op: the initial load of a restart at ``at``."""
    return feed.seed_changes(read_table(spark, data_dir, "inspections"), _ts(at))


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, url, valid_from, valid_to, opened_seq: validity intervals of container routes."""
    ch = container_changes(spark, data_dir, written=True)
    h = folds.route_history(ch.withColumnRenamed("event_time", "ts"),
                            F.floor(F.col("seq") / F.lit(SEQ_BUCKET)))
    return h.select("host", "url", "valid_from", "valid_to", F.col("opened_ord.seq").alias("opened_seq"))


def daily_probes(first: dt.date, last: dt.date, hour: int = 12) -> list[dt.datetime]:
    """Instants at ``hour`` UTC on every day from ``first`` to ``last``."""
    days = (last - first).days
    return [dt.datetime(first.year, first.month, first.day, hour, tzinfo=UTC) + dt.timedelta(days=i)
            for i in range(days + 1)]


def routes_at_times(spark: SparkSession, data_dir: str, probes: list | None = None) -> DataFrame:
    """probe, host, url: what the status report said at each probe instant."""
    p = probes or daily_probes(dt.date(2026, 3, 2), dt.date(2026, 3, 8))
    return folds.routes_at(route_history(spark, data_dir), p)


def host_churn_daily(spark: SparkSession, data_dir: str, flapping_adds: int = 10) -> DataFrame:
    """day, adds, removes, hosts, flapping_containers per UTC day of change."""
    ch = container_changes(spark, data_dir, written=True).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")))
    per_c = (ch.filter(F.col("op") == "add").groupBy("day", "id").agg(F.count("*").alias("n"))
             .filter(F.col("n") >= flapping_adds).groupBy("day").agg(F.count("*").alias("flapping_containers")))
    per_day = ch.groupBy("day").agg(F.count_if(F.col("op") == "add").alias("adds"),
                                    F.count_if(F.col("op") == "remove").alias("removes"),
                                    F.countDistinct("host").alias("hosts"))
    return (per_day.join(per_c, "day", "left")
            .select("day", "adds", "removes", "hosts",
                    F.coalesce("flapping_containers", F.lit(0)).cast("bigint").alias("flapping_containers")))


def crash_loop_containers(spark: SparkSession, data_dir: str, min_dies: int = 10) -> DataFrame:
    """id, hour, dies, image: containers dying at least ``min_dies`` times in a UTC hour."""
    c = ingest_container_feed(spark, data_dir).withColumn(
        "hour", F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600))
    return (c.groupBy("id", "hour")
            .agg(F.count_if(F.col("status") == "die").alias("dies"),
                 F.min_by("image", F.when(F.col("image").isNotNull(), F.col("seq"))).alias("image"))
            .filter(F.col("dies") >= min_dies))


# ---------------------------------------------------------------- route files

def _files(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return parse_route_files(read_table(spark, data_dir, "route_files"))


def route_file_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, version, line, pos, host, url: one row per valid URL field of every version."""
    return _files(spark, data_dir)["snapshots"].select("path", "version", "line", "pos", "host", "url")


def run_route_file_snapshots(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write snapshot rows, rejects (bad URLs, unreadable versions) and the versions table."""
    f = _files(spark, data_dir)
    f["snapshots"].write.mode("overwrite").parquet(f"{out_dir}/route_snapshots")
    f["rejects"].write.mode("overwrite").parquet(f"{out_dir}/route_rejects")
    f["versions"].write.mode("overwrite").parquet(f"{out_dir}/route_versions")


def route_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, version, line, pos, host, raw, reason: bad URLs and unreadable route file versions."""
    return _files(spark, data_dir)["rejects"]


def file_changes(spark: SparkSession, data_dir: str, written: bool = False) -> DataFrame:
    """The file watcher's change log (see :func:`snapshots.snapshot_changes`), optionally written once."""
    f = _files(spark, data_dir)
    ch = snapshots.snapshot_changes(f["versions"], f["snapshots"])
    return materialize(ch, "file-changes") if written else ch


def route_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, version, phase, line, pos, op, host, url: the file watcher's change log."""
    return file_changes(spark, data_dir).select("path", "version", "phase", "line", "pos", "op", "host", "url")


def route_file_routes_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, url, copies, last_path: the bag fold of the file change log."""
    r = folds.bag_fold(file_changes(spark, data_dir, written=True), carry=("path",))
    return r.select("host", "url", "copies", F.col("path").alias("last_path"))


def run_route_file_routes_now(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the file routes and the hosts table (drained hosts included)."""
    ch = file_changes(spark, data_dir)
    r = folds.bag_fold(ch, carry=("path",)).select("host", "url", "copies", F.col("path").alias("last_path"))
    r.write.mode("overwrite").parquet(f"{out_dir}/file_routes")
    folds.host_lists(ch).select("host", "n").write.mode("overwrite").parquet(f"{out_dir}/file_hosts")


def route_file_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, version, host, url, change, n: the net effect of each reload against the previous version."""
    f = _files(spark, data_dir)
    return snapshots.reload_diff(f["versions"], f["snapshots"])


# ---------------------------------------------------------------- merged

def merged_log(spark: SparkSession, data_dir: str, written: bool = False) -> DataFrame:
    """The container and file change logs in one total order (optionally written once)."""
    m = merge.merge_changes(merge.container_log(container_changes(spark, data_dir)),
                            merge.file_log(file_changes(spark, data_dir)))
    return materialize(m, "merged-changes") if written else m


def merge_change_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, ts, source, seq, path, version, phase, line, pos, op, host, url in total order.

    The rank ``n`` needs a global order: Spark deals the log over ranges of it (sampling the
    boundaries), sorts each range in parallel and numbers rows with per-range offsets.
    """
    ranked = global_row_number(merged_log(spark, data_dir).drop("ord"), merge.MERGED_ORDER, "n")
    return ranked.select("n", *merge.MERGED_COLUMNS)


def merged_routes_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, url, copies, source: the bag fold of the merged log."""
    r = folds.bag_fold(merged_log(spark, data_dir, written=True), carry=("source",))
    return r.select("host", "url", "copies", "source")


def status_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, report: the status report of the merged routes, drained hosts with []."""
    return layouts.status_report(folds.host_lists(merged_log(spark, data_dir, written=True)))


def status_report_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, html: the status report as escaped HTML list items, one per host."""
    return layouts.status_report_html(folds.host_lists(merged_log(spark, data_dir, written=True)))


def run_merged_routes_now(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write merged routes, hosts and the status report."""
    m = merged_log(spark, data_dir)
    folds.bag_fold(m, carry=("source",)).select("host", "url", "copies", "source") \
        .write.mode("overwrite").parquet(f"{out_dir}/merged_routes")
    lists = folds.host_lists(m)
    lists.select("host", "n").write.mode("overwrite").parquet(f"{out_dir}/merged_hosts")
    layouts.status_report(lists).write.mode("overwrite").parquet(f"{out_dir}/status_report")


def refresh_log(spark: SparkSession, data_dir: str, restart: dt.datetime = RESTART_AT) -> DataFrame:
    """The log a restart at ``restart`` replays: seeds, base file versions, then later changes."""
    at = _ts(restart)
    ins = read_table(spark, data_dir, "inspections")
    listing = feed.listing_at(ins, at).filter(F.col("running"))
    seeds = (listing.select("container_id", F.posexplode("hosts").alias("pos", "host"), "url")
             .select(F.lit("add").alias("op"), "host", "url",
                     F.struct(F.lit(0).alias("phase"), F.lit(None).cast(MERGED_ORD).alias("m"),
                              F.col("container_id").alias("c"), F.lit(0).cast("bigint").alias("line"),
                              F.col("pos").cast("bigint").alias("p")).alias("ord")))
    f = _files(spark, data_dir)
    base = (snapshots.base_versions(f["versions"], f["snapshots"], at)
            .select(F.lit("add").alias("op"), "host", "url",
                    F.struct(F.lit(1).alias("phase"), F.lit(None).cast(MERGED_ORD).alias("m"),
                             F.col("path").alias("c"), F.col("line"), F.col("pos").cast("bigint").alias("p")).alias("ord")))
    clean = ingest_container_feed(spark, data_dir).filter(F.col("event_time") > at)
    initial = listing.select(F.col("container_id").alias("id"), F.struct("hosts", "url").alias("payload"))
    later_c = lifecycle.lifecycle_changes(clean, ins, initial=initial)
    later_f = snapshots.snapshot_changes(f["versions"], f["snapshots"]).filter(F.col("ts") > at)
    later = merge.merge_changes(merge.container_log(later_c), merge.file_log(later_f))
    later = later.select("op", "host", "url",
                         F.struct(F.lit(2).alias("phase"), F.col("ord").alias("m"),
                                  F.lit(None).cast("string").alias("c"), F.lit(None).cast("bigint").alias("line"),
                                  F.lit(None).cast("bigint").alias("p")).alias("ord"))
    return seeds.unionByName(base).unionByName(later)


def full_refresh_routes(spark: SparkSession, data_dir: str, restart: dt.datetime = RESTART_AT) -> DataFrame:
    """host, url, copies: routes rebuilt from scratch at a restart, then brought up to date."""
    log = materialize(refresh_log(spark, data_dir, restart), "refresh-log")
    return folds.bag_fold(log).select("host", "url", "copies")


def run_full_refresh_routes(spark: SparkSession, data_dir: str, out_dir: str,
                            restart: dt.datetime = RESTART_AT) -> None:
    """Overwrite the routes and hosts tables with the state rebuilt at a restart."""
    log = refresh_log(spark, data_dir, restart)
    folds.bag_fold(log).select("host", "url", "copies").write.mode("overwrite").parquet(f"{out_dir}/routes")
    folds.host_lists(log).select("host", "n").write.mode("overwrite").parquet(f"{out_dir}/hosts")


# Reference SQL (DuckDB dialect) for the feed rules; the test suite compares the jobs with it.

CLASSIFY_LIFECYCLE_SQL = """
WITH k AS (SELECT min(seq) AS seq, id, status FROM container_events WHERE time <> 0
           GROUP BY id, status, time)
SELECT seq, id, status,
       CASE WHEN status IN ('start', 'restart') THEN 'add'
            WHEN status IN ('die', 'stop', 'kill') THEN 'remove' END AS op
FROM k
"""

CRASH_LOOP_CONTAINERS_SQL = """
WITH e AS (SELECT id, status, time, min(seq) AS seq, arg_min_null(image, seq) AS image
           FROM container_events WHERE time <> 0 GROUP BY id, status, time)
SELECT id, make_timestamp((time // 3600) * 3600 * 1000000) AS hour,
       count(*) FILTER (WHERE status = 'die')::BIGINT AS dies,
       arg_min(image, seq) FILTER (WHERE image IS NOT NULL) AS image
FROM e GROUP BY id, time // 3600 HAVING count(*) FILTER (WHERE status = 'die') >= 10
"""

CONTAINER_ENDPOINTS_SQL = r"""
WITH i AS (SELECT DISTINCT container_id, observed_at, name, image, running, ip, env, to_json(ports) AS pj
           FROM inspections),
v AS (SELECT container_id, observed_at, ip,
             list_filter(env, lambda x: starts_with(x, 'WEB_HOSTNAME='))[-1] AS hv,
             list_filter(env, lambda x: starts_with(x, 'WEB_PORT='))[-1] AS pv FROM i),
p AS (SELECT *, string_split(substr(hv, 14), '|') AS hosts, trim(substr(pv, 10), ' ' || chr(9)) AS pt FROM v),
q AS (SELECT *, CASE WHEN pv IS NULL THEN 80
                     WHEN NOT regexp_full_match(pt, '[+-]?[0-9]+') OR TRY_CAST(pt AS BIGINT) IS NULL
                          OR TRY_CAST(pt AS BIGINT) < 1 THEN 80
                     ELSE TRY_CAST(pt AS BIGINT) % 4294967296 END AS port FROM p)
SELECT container_id, observed_at AT TIME ZONE 'UTC' AS observed_at,
       (generate_subscripts(hosts, 1) - 1)::INTEGER AS pos, unnest(hosts) AS host, port::BIGINT AS port,
       'http://' || ip || ':' || CAST(port AS VARCHAR) AS url
FROM q WHERE hv IS NOT NULL
"""

PORT_INVENTORY_SQL = """
WITH i AS (SELECT DISTINCT container_id, observed_at, name, image, running, ip, env, to_json(ports) AS pj, ports
           FROM inspections),
e AS (SELECT container_id, observed_at, unnest(map_entries(ports)) AS en FROM i WHERE ports IS NOT NULL),
p AS (SELECT container_id, observed_at, split_part(en.key, '/', 1) AS private_port,
             CASE WHEN strpos(en.key, '/') > 0 THEN split_part(en.key, '/', -1) ELSE 'tcp' END AS protocol,
             en.value AS bindings FROM e),
u AS (SELECT container_id, observed_at, private_port, protocol, unnest(bindings) AS b
      FROM p WHERE bindings IS NOT NULL AND len(bindings) > 0)
SELECT container_id, observed_at AT TIME ZONE 'UTC' AS observed_at, private_port, protocol,
       b.host_ip AS host_ip, b.host_port AS public_port FROM u
UNION ALL
SELECT container_id, observed_at AT TIME ZONE 'UTC', private_port, protocol, NULL, private_port
FROM p WHERE bindings IS NULL OR len(bindings) = 0
"""

CONTAINER_ENV_ATTRIBUTES_SQL = r"""
WITH i AS (SELECT DISTINCT container_id, observed_at, name, image, running, ip, env, to_json(ports) AS pj
           FROM inspections WHERE env IS NOT NULL),
n AS (SELECT *, row_number() OVER () AS iid FROM i),
e AS (SELECT iid, container_id, observed_at, unnest(env) AS entry, generate_subscripts(env, 1) AS idx FROM n),
k AS (SELECT *, split_part(entry, '=', 1) AS key, substr(entry, strpos(entry, '=') + 1) AS value,
             trim(substr(entry, strpos(entry, '=') + 1), ' ' || chr(9)) AS tv
      FROM e WHERE strpos(entry, '=') > 0),
l AS (SELECT *, row_number() OVER (PARTITION BY iid, key ORDER BY idx DESC) AS rn FROM k)
SELECT container_id, observed_at AT TIME ZONE 'UTC' AS observed_at, key, value,
       CASE WHEN regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS BIGINT) IS NOT NULL
            THEN TRY_CAST(tv AS BIGINT) ELSE -1 END AS as_int,
       lower(tv) NOT IN ('', '0', 'no', 'false', 'none') AS as_bool
FROM l WHERE rn = 1
"""

SEED_ROUTES_FROM_LISTING_SQL = r"""
WITH i AS (SELECT * FROM inspections WHERE observed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY observed_at DESC, ip DESC) AS rn FROM i),
v AS (SELECT container_id, ip,
             list_filter(env, lambda x: starts_with(x, 'WEB_HOSTNAME='))[-1] AS hv,
             list_filter(env, lambda x: starts_with(x, 'WEB_PORT='))[-1] AS pv
      FROM r WHERE rn = 1 AND running),
p AS (SELECT *, string_split(substr(hv, 14), '|') AS hosts, trim(substr(pv, 10), ' ' || chr(9)) AS pt FROM v),
q AS (SELECT *, CASE WHEN pv IS NULL THEN 80
                     WHEN NOT regexp_full_match(pt, '[+-]?[0-9]+') OR TRY_CAST(pt AS BIGINT) IS NULL
                          OR TRY_CAST(pt AS BIGINT) < 1 THEN 80
                     ELSE TRY_CAST(pt AS BIGINT) % 4294967296 END AS port FROM p)
SELECT container_id, (generate_subscripts(hosts, 1) - 1)::INTEGER AS pos, unnest(hosts) AS host,
       'http://' || ip || ':' || CAST(port AS VARCHAR) AS url, 'add' AS op
FROM q WHERE hv IS NOT NULL
"""

INGEST_CONTAINER_FEED_SQL = """
WITH k AS (SELECT id, status, time, min(seq) AS seq, arg_min_null(image, seq) AS image
           FROM container_events WHERE time <> 0 GROUP BY id, status, time)
SELECT seq, id, status, image, make_timestamp(time * 1000000) AS event_time FROM k
"""

CONTAINER_FEED_QUALITY_SQL = """
WITH nz AS (SELECT * FROM container_events WHERE time <> 0),
s AS (SELECT DISTINCT seq, id, status, time FROM nz),
e AS (SELECT DISTINCT id, status, time FROM s)
SELECT 'rows_read' AS metric, (SELECT count(*) FROM container_events)::BIGINT AS n
UNION ALL SELECT 'zero_time_dropped', (SELECT count(*) FROM container_events WHERE time = 0)::BIGINT
UNION ALL SELECT 'copies_dropped', ((SELECT count(*) FROM nz) - (SELECT count(*) FROM s))::BIGINT
UNION ALL SELECT 'replays_dropped', ((SELECT count(*) FROM s) - (SELECT count(*) FROM e))::BIGINT
UNION ALL SELECT 'events_kept', (SELECT count(*) FROM e)::BIGINT
"""
