"""The container lifecycle feed: cleaning, quality counts and inspection helpers.

Feed rules: rows whose ``time`` is 0 are broken and dropped; rows equal in ``seq`` are
delivery copies; after a reconnect the feed replays the events of the last second it saw
with new ``seq`` values, so rows equal in (id, status, time) are one event and the one with
the lowest ``seq`` is kept, together with its image.

Deduplication is a plain aggregation on (id, status, time): partial aggregation collapses
copies map-side and groups are tiny, so it does not suffer from hot containers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routefold.functions import env as envf
from routefold.operators.ordered import global_row_number

ADD_STATUSES = ["start", "restart"]
REMOVE_STATUSES = ["die", "stop", "kill"]


def clean_feed(events: DataFrame) -> DataFrame:
    """seq, id, status, image, event_time: one row per real event."""
    kept = (events.filter(F.col("time") != 0)
            .groupBy("id", "status", "time")
            .agg(F.min(F.struct("seq", "image")).alias("k")))
    return kept.select(F.col("k.seq").alias("seq"), "id", "status", F.col("k.image").alias("image"),
                       F.timestamp_seconds("time").alias("event_time"))


def feed_quality(events: DataFrame) -> DataFrame:
    """Counts (metric, n): rows read, zero-time rows, delivery copies and replays dropped, events kept."""
    nonzero = events.filter(F.col("time") != 0)
    per_seq = nonzero.groupBy("seq").agg(F.count("*").alias("n"), F.first("id").alias("id"),
                                         F.first("status").alias("status"), F.first("time").alias("time"))
    per_event = per_seq.groupBy("id", "status", "time").agg(F.count("*").alias("seqs"),
                                                            F.sum("n").alias("rows"))
    totals = events.agg(F.count("*").alias("rows_read"),
                        F.count_if(F.col("time") == 0).alias("zero_time_dropped"))
    ev = per_event.agg(F.sum(F.col("rows") - F.col("seqs")).alias("copies_dropped"),
                       F.sum(F.col("seqs") - 1).alias("replays_dropped"),
                       F.count("*").alias("events_kept"))

    def long(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in df.columns]),
            F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in df.columns]))).alias("metric", "n"))

    return long(totals).unionByName(long(ev))


def classify(status: Column) -> Column:
    """'add' for start and restart, 'remove' for die, stop and kill, else null (exact match)."""
    return (F.when(status.isin(*ADD_STATUSES), F.lit("add"))
            .when(status.isin(*REMOVE_STATUSES), F.lit("remove")))


def classify_lifecycle(clean: DataFrame) -> DataFrame:
    return clean.select("seq", "id", "status", classify(F.col("status")).alias("op"))


def distinct_inspections(inspections: DataFrame) -> DataFrame:
    """Inspections equal in all columns count once (maps compared through their JSON text)."""
    cols = [c for c in inspections.columns if c != "ports"]
    return (inspections.withColumn("_ports_key", F.to_json("ports"))
            .dropDuplicates(cols + ["_ports_key"]).drop("_ports_key"))


def endpoint_payload(inspections: DataFrame) -> DataFrame:
    """Adds hosts (array), port and url derived from each inspection's env and IP."""
    port = envf.web_port(F.col("env"))
    return (inspections
            .withColumn("hosts", F.coalesce(envf.web_hosts(F.col("env")), F.array().cast("array<string>")))
            .withColumn("port", port)
            .withColumn("url", F.concat(F.lit("http://"), F.col("ip"), F.lit(":"), port.cast("string"))))


def container_endpoints(inspections: DataFrame) -> DataFrame:
    """container_id, observed_at, pos, host, port, url: one row per distinct inspection and host."""
    p = endpoint_payload(distinct_inspections(inspections))
    return p.select("container_id", "observed_at", F.posexplode("hosts").alias("pos", "host"), "port", "url") \
        .select("container_id", "observed_at", F.col("pos").cast("int").alias("pos"), "host", "port", "url")


def env_attributes(inspections: DataFrame) -> DataFrame:
    """container_id, observed_at, key, value, as_int, as_bool: one typed row per env key."""
    d = distinct_inspections(inspections).select("container_id", "observed_at",
                                                  F.explode(envf.env_entries(F.col("env"))).alias("e"))
    return d.select("container_id", "observed_at", F.col("e.key").alias("key"), F.col("e.value").alias("value"),
                    envf.as_int(F.col("e.value")).alias("as_int"), envf.as_bool(F.col("e.value")).alias("as_bool"))


def port_inventory(inspections: DataFrame) -> DataFrame:
    """One row per port binding of every distinct inspection; unbound ports show their number."""
    d = distinct_inspections(inspections).select("container_id", "observed_at",
                                                  F.explode("ports").alias("port_key", "bindings"))
    private = F.substring_index("port_key", "/", 1)
    proto = F.when(F.instr("port_key", "/") > 0, F.substring_index("port_key", "/", -1)).otherwise("tcp")
    bindings = F.when(F.coalesce(F.size("bindings"), F.lit(0)) > 0, F.col("bindings")).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("host_ip"), private.alias("host_port"))))
    d = d.select("container_id", "observed_at", private.alias("private_port"), proto.alias("protocol"),
                 F.explode(bindings).alias("b"))
    return d.select("container_id", "observed_at", "private_port", "protocol",
                    F.col("b.host_ip").alias("host_ip"), F.col("b.host_port").alias("public_port"))


def listing_at(inspections: DataFrame, at: Column) -> DataFrame:
    """Each container's latest inspection at ``at`` (ties: greatest ip), with its endpoint payload."""
    p = endpoint_payload(inspections.filter(F.col("observed_at") <= at))
    order = F.struct("observed_at", "ip", F.xxhash64(F.to_json(F.struct("name", "image", "running", "env"))))
    latest = p.groupBy("container_id").agg(
        F.max_by(F.struct("running", "hosts", "url", "observed_at"), order).alias("i"))
    return latest.select("container_id", "i.running", "i.hosts", "i.url", "i.observed_at")


def seed_changes(inspections: DataFrame, at: Column) -> DataFrame:
    """container_id, pos, host, url, op='add': the initial load at a restart at ``at``."""
    latest = listing_at(inspections, at).filter(F.col("running"))
    return (latest.select("container_id", F.posexplode("hosts").alias("pos", "host"), "url")
            .select("container_id", F.col("pos").cast("int").alias("pos"), "host", "url",
                    F.lit("add").alias("op")))


# wire names of the lifecycle feed's JSON lines (the image is sent as "from")
FEED_JSON_SCHEMA = "status string, id string, `from` string, time long"


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read lifecycle feed captures written as JSON lines into the container_events shape.

    Each file is one capture in arrival order. Files are read whole (one row per file, so the
    work scales with the number of files), split into lines, and ``seq`` numbers the lines in
    (file path, line) order across all files with a distributed global numbering. Lines that
    are not valid JSON objects are dropped.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    lines = files.select("file", F.posexplode(F.split(F.col("value"), "\r?\n")).alias("line", "text"))
    lines = lines.filter(F.trim("text") != "")
    parsed = lines.withColumn("e", F.from_json("text", FEED_JSON_SCHEMA))
    parsed = parsed.filter(F.col("e").isNotNull() & F.col("e.id").isNotNull())
    numbered = global_row_number(parsed.withColumn("_o", F.struct("file", "line")), "_o", "seq")
    return numbered.select("seq", F.col("e.time").alias("time"), F.col("e.status").alias("status"),
                           F.col("e.id").alias("id"), F.col("e.from").alias("image"))
