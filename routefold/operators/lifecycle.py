"""Container lifecycle events to route changes (the container source of the routing daemon).

Semantics, per container in ``seq`` order:

- start and restart are adds. An add takes the container's latest inspection observed at or
  before the event time (ties at one instant: the greatest IP); with none the add fails and
  is dropped. An add emits one ``add`` per advertised hostname, without retracting what an
  earlier add published.
- die, stop and kill are removes. A remove emits ``remove`` rows for the hostnames and URL of
  the previous kept event, and only when that event is an add, so ``kill, die, stop``
  retracts once.

Both steps are ordered scans per container. The as-of lookup is a forward fill over the union
of inspections and add events; the previous-event lookup is a lag. Both use the skew-proof
scans of :mod:`routefold.operators.ordered`, bucketed by day of event time and by ranges of
``seq`` respectively, so a crash-looping container does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefold.operators.ordered import keyed_ffill, keyed_lag
from routefold.sources.container_feed import classify, endpoint_payload

DAY_US = 86_400 * 1_000_000
SEQ_BUCKET = 1 << 20


def day_bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(DAY_US))


def url_address(url: Column) -> Column:
    """What stands between ``://`` and the last ``:`` of a container's URL."""
    return F.regexp_extract(url, r"(?s)^.*?://(.*):", 1)


def attach_inspection(adds: DataFrame, inspections: DataFrame) -> DataFrame:
    """As-of join: each add gets ``payload`` = struct(hosts, url) of the latest inspection
    of its container observed at or before ``event_time`` (null when there is none)."""
    ins = endpoint_payload(inspections).select(
        F.col("container_id").alias("id"), F.col("observed_at").alias("t"),
        F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("seq"),
        F.col("ip").alias("tie"),
        F.xxhash64(F.to_json(F.struct("name", "image", "running", "env"))).alias("tie2"),
        F.struct("hosts", "url").alias("payload"))
    ev = adds.select("id", F.col("event_time").alias("t"), F.lit(1).alias("kind"), "seq",
                     F.lit(None).cast("string").alias("tie"), F.lit(None).cast("bigint").alias("tie2"),
                     F.lit(None).cast("struct<hosts:array<string>,url:string>").alias("payload"))
    u = ins.unionByName(ev)
    # at one instant inspections sort before events, the greatest ip last among inspections
    u = keyed_ffill(u, ["id"], ["t", "kind", "tie", "tie2", "seq"], F.col("payload"),
                    day_bucket(F.col("t")), "found")
    return u.filter(F.col("kind") == 1).select("id", "seq", F.col("t").alias("event_time"),
                                               F.col("found").alias("payload"))


def kept_events(clean: DataFrame, inspections: DataFrame) -> DataFrame:
    """id, seq, event_time, op, payload: every remove, and every add with the inspection that it took."""
    ev = clean.withColumn("op", classify(F.col("status"))).filter(F.col("op").isNotNull())
    adds = ev.filter(F.col("op") == "add")
    found = attach_inspection(adds.select("id", "seq", "event_time"), inspections)
    kept_adds = (found.filter(F.col("payload").isNotNull())
                 .select("id", "seq", "event_time", F.lit("add").alias("op"), "payload"))
    removes = ev.filter(F.col("op") == "remove").select(
        "id", "seq", "event_time", "op",
        F.lit(None).cast("struct<hosts:array<string>,url:string>").alias("payload"))
    return kept_adds.unionByName(removes)


def live_containers(clean: DataFrame, inspections: DataFrame) -> DataFrame:
    """id, hosts, url, ip of the containers whose last kept event is an add, as that add found them."""
    last = kept_events(clean, inspections).groupBy("id").agg(F.max_by(F.struct("op", "payload"), "seq").alias("last"))
    return last.filter("last.op = 'add'").select("id", "last.payload.*", url_address(F.col("last.payload.url")).alias("ip"))


def misdirected(routes: DataFrame, live: DataFrame) -> DataFrame:
    """host, url, copies, reason, holders of ``routes`` that no container of ``live`` stands behind.

    The reason is ``taken`` where the route's address now belongs to the live containers ``holders``, which
    publish another host or port, and ``dead`` where it belongs to none. Without an address nothing is reached.
    """
    reachable = live.filter("ip <> ''")
    wrong = routes.join(reachable.select("url", F.explode("hosts").alias("host")), ["host", "url"], "left_anti")
    holders = reachable.groupBy("ip").agg(F.sort_array(F.collect_set("id")).alias("holders"))
    return (wrong.withColumn("ip", url_address(F.col("url"))).join(holders, "ip", "left")
            .select("host", "url", "copies", F.when(F.col("holders").isNull(), "dead").otherwise("taken").alias("reason"),
                    F.coalesce("holders", F.array().cast("array<string>")).alias("holders")))


def lifecycle_changes(clean: DataFrame, inspections: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """seq, pos, op, host, url (plus event_time and id): the ordered route change log.

    ``initial`` (id, payload) optionally seeds a container's state as if an add with that
    payload preceded all of ``clean``; the seed itself emits nothing here.
    """
    log = kept_events(clean, inspections)
    if initial is not None:
        seeds = initial.select("id", F.lit(None).cast("bigint").alias("seq"),
                               F.lit(None).cast("timestamp").alias("event_time"),
                               F.lit("seed").alias("op"), "payload")
        log = log.unionByName(seeds)
    # seeds (null seq) sort first within their container
    log = keyed_lag(log, ["id"], ["seq"], ["op", "payload"],
                    F.coalesce(F.floor(F.col("seq") / F.lit(SEQ_BUCKET)), F.lit(-1)))
    log = log.filter(F.col("op") != "seed")
    emitted = F.when(F.col("op") == "add", F.col("payload")).when(
        F.col("prev_op").isin("add", "seed"), F.col("prev_payload"))
    out = log.withColumn("emit", emitted).filter(F.col("emit").isNotNull())
    return (out.select("id", "seq", "event_time", "op", F.posexplode("emit.hosts").alias("pos", "host"),
                       F.col("emit.url").alias("url"))
            .select("seq", F.col("pos").cast("int").alias("pos"), "op", "host", "url", "event_time", "id"))
