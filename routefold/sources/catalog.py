"""Routing catalog sources: the key-value change log, host documents and the list store.

The key-value log holds one row per store revision (``modified_index``). Keys under
``/proxy/`` describe hosts, their locations (path, upstream, options, middlewares), key
pairs and listeners, upstreams and their endpoints (heartbeat leases with a TTL).

Decoding is per row (``regexp_extract`` over an ordered list of key patterns, first match
wins); the current state of each key is a ``max_by`` aggregation, which partially
aggregates map-side, so a key rewritten millions of times costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routefold.functions.urls import with_endpoint

PREFIX = "/proxy/"

# (kind, key pattern, group names) tried in this order; first match wins
KEY_PATTERNS = [
    ("host", r"/hosts/([^/]+)(?:/options)?\z", ["host"]),
    ("keypair", r"/hosts/([^/]+)/keypair", ["host"]),
    ("listener", r"/hosts/([^/]+)/listeners/([^/]+)", ["host", None]),
    ("location", r"/hosts/([^/]+)/locations/([^/]+)\z", ["host", "location"]),
    ("location_upstream", r"/hosts/([^/]+)/locations/([^/]+)/upstream", ["host", "location"]),
    ("location_options", r"/hosts/([^/]+)/locations/([^/]+)/options", ["host", "location"]),
    ("location_path", r"/hosts/([^/]+)/locations/([^/]+)/path", ["host", "location"]),
    ("upstream", r"/upstreams/([^/]+)\z", ["upstream"]),
    ("endpoint", r"/upstreams/([^/]+)/endpoints/([^/]+)", ["upstream", "endpoint"]),
    ("upstream_options", r"/upstreams/([^/]+)/options", ["upstream"]),
    ("middleware", r"/hosts/([^/]+)/locations/([^/]+)/middlewares/([^/]+)", ["host", "location", None]),
]
# kinds whose 'set' is an update rather than an addition
UPDATED_ON_SET = ["location_upstream", "location_options", "upstream_options", "location_path", "middleware"]

# current-state kinds: exact key shapes below the prefix
STATE_SHAPES = [
    ("host", r"^hosts/[^/]+\z"),
    ("location", r"^hosts/[^/]+/locations/[^/]+\z"),
    ("upstream", r"^upstreams/[^/]+\z"),
    ("endpoint", r"^upstreams/[^/]+/endpoints/[^/]+\z"),
    ("middleware", r"^hosts/[^/]+/locations/[^/]+/middlewares/[^/]+/[^/]+\z"),
]
ENDPOINT_KEY = r"/upstreams/([^/]+)/endpoints/([^/]+)\z"


def distinct_log(kv_log: DataFrame) -> DataFrame:
    """One row per store revision; redelivered changes are exact copies."""
    return kv_log.dropDuplicates(["modified_index"])


def _kind(key: Column) -> Column:
    expr = None
    for kind, pattern, _ in KEY_PATTERNS:
        expr = (F.when(key.rlike(pattern), F.lit(kind)) if expr is None
                else expr.when(key.rlike(pattern), F.lit(kind)))
    return expr


def _part(key: Column, kind: Column, name: str) -> Column:
    out = None
    for k, pattern, groups in KEY_PATTERNS:
        if name in groups:
            v = F.regexp_extract(key, pattern, groups.index(name) + 1)
            out = F.when(kind == k, v) if out is None else out.when(kind == k, v)
    return out


def decode_catalog_log(kv_log: DataFrame) -> DataFrame:
    """modified_index, kind, change, host, location, upstream, endpoint, value: typed changes."""
    d = distinct_log(kv_log).filter(F.col("key").startswith(PREFIX))
    d = d.withColumn("kind", _kind(F.col("key")))
    act = F.col("action")
    change = (F.when(act.isin("delete", "expire"), F.lit("deleted"))
              .when((act == "set") & F.col("kind").isin(*UPDATED_ON_SET), F.lit("updated"))
              .when(act.isin("create", "set"), F.lit("added")))
    d = d.withColumn("change", change).filter(F.col("kind").isNotNull() & F.col("change").isNotNull())
    return d.select("modified_index", "kind", "change",
                    *[_part(F.col("key"), F.col("kind"), n).alias(n) for n in ("host", "location", "upstream", "endpoint")],
                    "value")


def current_keys(kv_log: DataFrame) -> DataFrame:
    """name (key below the prefix), modified_index, action, value: the latest row per key, however often delivered."""
    d = kv_log.filter(F.col("key").startswith(PREFIX))
    last = d.groupBy("key").agg(F.max_by(F.struct("modified_index", "action", "value"), "modified_index").alias("l"))
    return last.select(F.col("key").substr(F.lit(len(PREFIX) + 1), F.length("key")).alias("name"),
                       F.col("l.modified_index").alias("modified_index"), F.col("l.action").alias("action"),
                       F.col("l.value").alias("value"))


def catalog_state(kv_log: DataFrame) -> DataFrame:
    """kind, name, modified_index, value: present hosts, locations, upstreams, endpoints, middlewares."""
    return state_from_current(current_keys(kv_log))


def state_from_current(current: DataFrame) -> DataFrame:
    """Typed present keys from the latest row per key (name, modified_index, action, value)."""
    cur = current.filter(~F.col("action").isin("delete", "expire"))
    kind = None
    for k, shape in STATE_SHAPES:
        kind = F.when(F.col("name").rlike(shape), F.lit(k)) if kind is None else kind.when(F.col("name").rlike(shape), F.lit(k))
    return (cur.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("kind", "name", "modified_index", "value"))


def endpoint_urls(kv_log: DataFrame) -> DataFrame:
    """modified_index, raw, valid, scheme, address, port, url, fingerprint, reason for endpoint values."""
    d = distinct_log(kv_log).filter(F.col("key").rlike(ENDPOINT_KEY) & F.col("value").isNotNull())
    d = with_endpoint(d.select("modified_index", F.col("value").alias("raw")), F.col("raw"))
    return d.select(
        "modified_index", "raw", F.col("ep.valid").alias("valid"), F.col("ep.scheme").alias("scheme"),
        F.col("ep.address").alias("address"), F.col("ep.port").alias("port"), F.col("ep.url").alias("url"),
        F.col("ep.fingerprint").alias("fingerprint"), F.col("ep.reason").alias("reason"))


def live_leases(kv_log: DataFrame, at: Column) -> DataFrame:
    """upstream, endpoint, url, expiration: endpoint leases alive at ``at``.

    A row's modification time is ``expiration - ttl``; rows without a TTL carry no time and
    are skipped. Per key the latest row modified at or before ``at`` decides; the lease is
    alive when that row is a create or set and its expiration, in whole seconds, is after ``at``.
    """
    d = distinct_log(kv_log).filter(F.col("key").rlike(ENDPOINT_KEY) & F.col("ttl").isNotNull()
                                    & F.col("expiration").isNotNull())
    at_s = F.unix_seconds(at)
    d = d.filter(F.unix_seconds("expiration") - F.col("ttl") <= at_s)
    last = d.groupBy("key").agg(F.max_by(F.struct("action", "value", "expiration"), "modified_index").alias("l"))
    alive = last.filter(F.col("l.action").isin("create", "set") & (F.unix_seconds(F.col("l.expiration")) > at_s))
    return alive.select(F.regexp_extract("key", ENDPOINT_KEY, 1).alias("upstream"),
                        F.regexp_extract("key", ENDPOINT_KEY, 2).alias("endpoint"),
                        F.col("l.value").alias("url"), F.col("l.expiration").alias("expiration"))


def audit_catalog(kv_log: DataFrame) -> DataFrame:
    """kind, subject: catalog faults found with semi and anti joins on the current state."""
    st = catalog_state(kv_log)
    parts = F.split(F.col("name"), "/")
    hosts = st.filter(F.col("kind") == "host").select(F.get(parts, 1).alias("host"))
    ups = st.filter(F.col("kind") == "upstream").select(F.get(parts, 1).alias("upstream"))
    locs = st.filter(F.col("kind") == "location").select(
        F.get(parts, 1).alias("host"), F.get(parts, 3).alias("location"),
        F.get_json_object("value", "$.Upstream").alias("json_upstream"))
    loc_up_keys = (current_keys(kv_log).filter(~F.col("action").isin("delete", "expire")
                                               & F.col("name").rlike(r"^hosts/[^/]+/locations/[^/]+/upstream\z"))
                   .select(F.get(F.split("name", "/"), 1).alias("host"), F.get(F.split("name", "/"), 3).alias("location"),
                           F.col("value").alias("key_upstream")))
    locs = (locs.join(loc_up_keys, ["host", "location"], "left")
            .withColumn("upstream", F.coalesce("key_upstream", "json_upstream")))
    eps = st.filter(F.col("kind") == "endpoint").select(F.get(parts, 1).alias("upstream"), F.get(parts, 3).alias("endpoint"),
                                                         F.col("value").alias("url"))
    subject_loc = F.concat_ws("/", "host", "location")
    f1 = locs.join(hosts, "host", "left_anti").select(F.lit("location_without_host").alias("kind"),
                                                      subject_loc.alias("subject"))
    f2 = locs.join(ups, "upstream", "left_anti").select(F.lit("location_without_upstream").alias("kind"),
                                                        subject_loc.alias("subject"))
    used = locs.select("upstream").filter(F.col("upstream").isNotNull()).distinct()
    f3 = ups.join(used, "upstream", "left_semi").select(F.lit("upstream_in_use").alias("kind"),
                                                       F.col("upstream").alias("subject"))
    f4 = ups.join(used, "upstream", "left_anti").select(F.lit("upstream_unused").alias("kind"),
                                                       F.col("upstream").alias("subject"))
    f5 = eps.join(ups, "upstream", "left_anti").select(F.lit("endpoint_without_upstream").alias("kind"),
                                                      F.concat_ws("/", "upstream", "endpoint").alias("subject"))
    f6 = (eps.groupBy("upstream", "url").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
          .select(F.lit("duplicate_endpoint_url").alias("kind"), F.concat_ws("/", "upstream", "url").alias("subject")))
    return f1.unionByName(f2).unionByName(f3).unionByName(f4).unionByName(f5).unionByName(f6).distinct()


# ---------------------------------------------------------------- host documents

_ENDPOINT = T.StructType([T.StructField("Id", T.StringType()), T.StructField("Url", T.StringType()),
                          T.StructField("UpstreamId", T.StringType())])
_UPSTREAM = T.StructType([T.StructField("Id", T.StringType()),
                          T.StructField("Endpoints", T.ArrayType(_ENDPOINT))])
_LOCATION = T.StructType([T.StructField("Hostname", T.StringType()), T.StructField("Path", T.StringType()),
                          T.StructField("Id", T.StringType()), T.StructField("Upstream", _UPSTREAM)])
HOST_DOC = T.StructType([T.StructField("Name", T.StringType()),
                         T.StructField("Locations", T.ArrayType(_LOCATION)),
                         T.StructField("_corrupt", T.StringType())])


def parse_host_docs(host_docs: DataFrame) -> dict[str, DataFrame]:
    """Flatten host documents (first location only) into ``routes``, ``hosts`` and ``rejects``."""
    d = host_docs.withColumn("doc", F.from_json("body", HOST_DOC, {"columnNameOfCorruptRecord": "_corrupt"}))
    bad_doc = d.filter(F.col("doc").isNull() | F.col("doc._corrupt").isNotNull())
    ok = d.filter(F.col("doc").isNotNull() & F.col("doc._corrupt").isNull()
                  & (F.coalesce(F.size("doc.Locations"), F.lit(0)) > 0))
    first = ok.select("name", F.get(F.col("doc.Locations"), 0).alias("loc"))
    hosts = first.select("name", F.col("loc.Hostname").alias("host"))
    eps = first.select("name", F.col("loc.Hostname").alias("host"),
                       F.posexplode(F.col("loc.Upstream.Endpoints")).alias("pos", "e"))
    eps = with_endpoint(eps, F.col("e.Url"))
    routes = eps.filter("ep.valid").select("name", "host", F.col("pos").cast("int").alias("pos"),
                                           F.col("e.Id").alias("endpoint_id"), F.col("ep.url").alias("url"))
    rejects = (eps.filter(~F.col("ep.valid"))
               .select("name", F.col("pos").cast("int").alias("pos"), F.col("e.Url").alias("raw"),
                       F.col("ep.reason").alias("reason"))
               .unionByName(bad_doc.select("name", F.lit(None).cast("int").alias("pos"), F.col("body").alias("raw"),
                                           F.lit("invalid_document").alias("reason"))))
    return {"routes": routes, "hosts": hosts, "rejects": rejects}


# ---------------------------------------------------------------- list store

def parse_list_store(list_store: DataFrame) -> dict[str, DataFrame]:
    """Read the list layout back: ``routes`` (key, host, pos, url), ``hosts`` and ``rejects``."""
    fr = list_store.filter(F.col("key").startswith("frontend:") & (F.size("items") > 0))
    hosts = fr.select("key", F.get(F.col("items"), 0).alias("host"))
    items = fr.select("key", F.get(F.col("items"), 0).alias("host"),
                      F.posexplode(F.slice("items", F.lit(2), F.size("items"))).alias("p", "raw"))
    items = with_endpoint(items, F.col("raw")).withColumn("pos", (F.col("p") + 1).cast("int"))
    routes = items.filter("ep.valid").select("key", "host", "pos", F.col("ep.url").alias("url"))
    rejects = items.filter(~F.col("ep.valid")).select("key", "host", "pos", "raw", F.col("ep.reason").alias("reason"))
    return {"routes": routes, "hosts": hosts, "rejects": rejects}
