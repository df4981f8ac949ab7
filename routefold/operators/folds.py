"""Folding a route change log into the current routes, host lists and route history.

A change log has columns ``op`` ('add' or 'remove'), ``host``, ``url`` and an orderable
``ord`` column (a long or a struct) that totally orders the log.

Two folds exist and neither is a sum of +1 and -1:

- **bag** (list layout): an add appends a copy; a remove deletes every copy. The state of a
  (host, url) is therefore the adds after its last remove. This is computed as one
  aggregation (the last remove per key, partially aggregated map-side), one join back to the
  adds (AQE splits a hot key), and one aggregation of the surviving adds.
- **set** (catalog layout): adds are idempotent and the last operation per key wins; a single
  ``max_by`` aggregation.

In both, a remove never creates a host and a host whose endpoints all went keeps existing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefold.functions.urls import fingerprint
from routefold.operators.ordered import keyed_lag, keyed_running_sum
from routefold.session import materialize

KEY = ["host", "url"]


def surviving_adds(changes: DataFrame) -> DataFrame:
    """The add rows that survive the bag fold: those after the last remove of their key."""
    cut = (changes.filter(F.col("op") == "remove").groupBy(*KEY)
           .agg(F.max("ord").alias("_cut")))
    adds = changes.filter(F.col("op") == "add")
    return (adds.join(cut, KEY, "left")
            .filter(F.col("_cut").isNull() | (F.col("ord") > F.col("_cut"))).drop("_cut"))


def bag_fold(changes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """host, url, copies, first_ord, last_ord (+ ``carry`` columns of the latest surviving add)."""
    s = surviving_adds(changes)
    aggs = [F.count("*").alias("copies"), F.min("ord").alias("first_ord"), F.max("ord").alias("last_ord")]
    if carry:
        aggs.append(F.max_by(F.struct(*carry), F.col("ord")).alias("_carry"))
    out = s.groupBy(*KEY).agg(*aggs)
    for c in carry:
        out = out.withColumn(c, F.col("_carry")[c])
    return out.drop("_carry") if carry else out


def hosts_ever_added(changes: DataFrame) -> DataFrame:
    """Every host that received at least one add (drained hosts included)."""
    return changes.filter(F.col("op") == "add").select("host").distinct()


def host_lists(changes: DataFrame) -> DataFrame:
    """host, endpoints (one url per surviving copy, in insertion order), n.

    A drained host has ``[]``; a host that was only ever removed is absent.
    """
    per_host = (surviving_adds(changes).groupBy("host")
                .agg(F.sort_array(F.collect_list(F.struct("ord", "url"))).alias("_c")))
    lists = per_host.select("host", F.transform("_c", lambda x: x["url"]).alias("endpoints"))
    out = hosts_ever_added(changes).join(lists, "host", "left")
    endpoints = F.coalesce(F.col("endpoints"), F.array().cast("array<string>"))
    return out.select("host", endpoints.alias("endpoints"), F.size(endpoints).cast("bigint").alias("n"))


def accepted(changes: DataFrame) -> DataFrame:
    """``changes`` without those of the set fold that are refused: an empty host, a URL without a scheme."""
    return changes.filter((F.col("host") != "") & F.col("url").rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"))


def set_fold(changes: DataFrame) -> DataFrame:
    """host, url, endpoint_id, last_ord: routes whose last accepted operation is an add.

    Changes with an empty host or a URL without a scheme are refused and skipped.
    """
    last = (accepted(changes).groupBy(*KEY)
            .agg(F.max_by("op", "ord").alias("_op"), F.max("ord").alias("last_ord")))
    return (last.filter(F.col("_op") == "add")
            .select("host", "url",
                    F.concat(F.col("host"), F.lit("_ep_"), fingerprint(F.col("url"))).alias("endpoint_id"),
                    "last_ord"))


def route_edges(changes: DataFrame, bucket: Column, *keep: str) -> DataFrame:
    """host, url, ord, edge and ``keep``: changes that give a route its first copy (edge 1) or take all (edge 0).

    An add does so if the previous change of the key is not an add, a remove if it is one. The previous
    change comes from a skew-proof lag per key; ``bucket``, kept as ``_rb``, must not decrease along
    ``ord`` (for example a range of sequence numbers).
    """
    d = changes.select(*KEY, "op", "ord", *keep, bucket.alias("_rb"))
    d = keyed_lag(d, KEY, ["ord"], ["op"], F.col("_rb"))
    adds, had_copies = F.col("op") == "add", F.coalesce(F.col("prev_op") == "add", F.lit(False))
    return d.filter(adds != had_copies).withColumn("edge", adds.cast("int")).drop("op", "prev_op")


def intervals(edges: DataFrame, keys: list[str], *keep: Column | str) -> DataFrame:
    """keys, valid_from, valid_to and ``keep`` of the opening edge, for edges that alternate per key.

    ``edges`` has ``ord``, ``t``, ``_rb`` and ``edge``: 1 opens an interval, 0 closes it. A last interval
    without a close has a null ``valid_to``; a close without an open before it is passed over.
    """
    edges = edges.withColumn("_from", F.struct("edge", F.col("t").alias("valid_from"), *keep))
    edges = keyed_lag(edges, keys, ["ord"], ["_from"], F.col("_rb"), prefix="p")
    closed = (edges.filter("edge = 0 and p_from.edge = 1")
              .select(*keys, "p_from.*", F.col("t").alias("valid_to")))
    running = (edges.groupBy(*keys).agg(F.max_by("_from", "ord").alias("_from")).filter("_from.edge = 1")
               .select(*keys, "_from.*", F.lit(None).cast("timestamp").alias("valid_to")))
    return closed.unionByName(running).drop("edge")


def route_history(changes: DataFrame, bucket: Column, ts_col: str = "ts") -> DataFrame:
    """host, url, valid_from, valid_to, opened_ord: validity intervals of each route.

    An interval opens when a key goes from 0 to 1 copy and closes at the next remove that finds
    copies; ``bucket`` is that of :func:`route_edges`.
    """
    edges = route_edges(changes.withColumn("t", F.col(ts_col)), bucket, "t")
    return (intervals(edges, KEY, F.col("ord").alias("opened_ord"))
            .select(*KEY, "valid_from", "valid_to", "opened_ord"))


def host_outages(changes: DataFrame, bucket: Column, *cause: str) -> DataFrame:
    """host, started, ended and ``cause``: periods in which a host that had endpoints was left without any.

    Hosts are judged once all changes of one ``ts`` are made, so a reload that restores routes is no outage.
    The ``cause`` columns are those of the last change of that instant that deleted a copy. ``bucket`` must
    not decrease along ``ts``; it cuts the scans of a busy host.
    """
    keep = [c for c in cause if c != "ord"]
    edges = route_edges(changes.withColumn("t", F.col("ts")), bucket, "t", *keep)
    steps = edges.groupBy("host", "t", "_rb").agg(F.sum(2 * F.col("edge") - 1).alias("step"),
                                                  F.max(F.when(F.col("edge") == 0, F.struct("ord", *keep))).alias("cause"))
    # most instants only renew routes; the others are read several times, so they are written once
    steps = materialize(steps.filter("step <> 0"), "host-steps")
    served = keyed_running_sum(steps, ["host"], ["t"], F.col("step"), F.col("_rb"), "urls")
    is_served, was_served = F.col("urls") > 0, F.col("urls") > F.col("step")
    turns = (served.filter(is_served != was_served)
             .select("host", "t", F.col("t").alias("ord"), "_rb", "cause", was_served.cast("int").alias("edge")))
    return intervals(turns, ["host"], "cause").select(
        "host", F.col("valid_from").alias("started"), F.col("valid_to").alias("ended"), *[f"cause.{c}" for c in cause])


def routes_at(history: DataFrame, probes: list) -> DataFrame:
    """probe, host, url for each probe instant inside a validity interval.

    ``probes`` is a short list of instants (a parameter, not a table): each interval keeps
    the probes it covers and explodes them, so nothing is joined or shuffled.
    """
    arr = F.array(*[F.lit(p).cast("timestamp") for p in probes])
    hit = F.filter(arr, lambda p: (p >= F.col("valid_from"))
                   & (F.col("valid_to").isNull() | (p < F.col("valid_to"))))
    return history.select(F.explode(hit).alias("probe"), "host", "url")
