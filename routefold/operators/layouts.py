"""Store layouts: writing routes as list rows, catalog tables, write commands and reports.

- list layout: key ``frontend:<host>`` holding the host, then one URL per copy in insertion
  order (a drained host is a one-item list);
- catalog layout: per host an upstream ``<host>_up``, a catch-all location ``<host>_loc`` with
  path ``/.*`` and one endpoint ``<host>_ep_<crc32 of url>`` per URL;
- status report: per host a JSON array of {Scheme, Address, Port} objects, one per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.functions.urls import split_canonical


def list_layout(host_lists: DataFrame) -> DataFrame:
    """key, items from host, endpoints."""
    return host_lists.select(F.concat(F.lit("frontend:"), F.col("host")).alias("key"),
                             F.concat(F.array(F.col("host")), F.col("endpoints")).alias("items"))


def catalog_layout(set_routes: DataFrame) -> DataFrame:
    """host, url, upstream_id, location_id, path, endpoint_id from set-fold routes."""
    return set_routes.select(
        "host", "url",
        F.concat(F.col("host"), F.lit("_up")).alias("upstream_id"),
        F.concat(F.col("host"), F.lit("_loc")).alias("location_id"),
        F.lit("/.*").alias("path"), "endpoint_id")


def catalog_tables(layout: DataFrame, hosts: DataFrame) -> dict[str, DataFrame]:
    """The host, location, upstream and endpoint tables of the catalog layout.

    ``hosts`` (host) names every host that ever had an endpoint: taking its last one away leaves the
    host, its location and its upstream in place.
    """
    names = hosts.select("host", F.concat("host", F.lit("_up")).alias("upstream_id"),
                         F.concat("host", F.lit("_loc")).alias("location_id"), F.lit("/.*").alias("path"))
    return {
        "hosts": names.select(F.col("host").alias("name")),
        "locations": names.select("host", "location_id", "path", "upstream_id"),
        "upstreams": names.select("upstream_id"),
        "endpoints": layout.select("upstream_id", "endpoint_id", "url"),
    }


def status_report(host_lists: DataFrame) -> DataFrame:
    """host, report: JSON text of [{"Scheme", "Address", "Port"}] per copy, in insertion order."""
    objs = F.transform("endpoints", lambda u: split_canonical(u))
    return host_lists.select("host", F.to_json(objs).alias("report"))


def status_report_html(host_lists: DataFrame) -> DataFrame:
    """host, html: an escaped HTML list item per host with one nested item per copy."""
    def esc(c):
        return F.replace(F.replace(F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                                             F.lit(">"), F.lit("&gt;")), F.lit('"'), F.lit("&quot;")), F.lit("'"), F.lit("&#39;"))
    items = F.array_join(F.transform("endpoints", lambda u: F.concat(F.lit("<li>"), esc(u), F.lit("</li>\n"))), "")
    html = F.concat(F.lit("<li>"), esc(F.col("host")), F.lit("\n<ul>\n"), items, F.lit("</ul>\n</li>\n"))
    return host_lists.select("host", html.alias("html"))


def list_mutations(changes: DataFrame) -> DataFrame:
    """Ordered write commands that replay a change log on the list layout.

    The first add of a host creates its list (with the host as item 0) before appending;
    an add appends; a remove deletes every equal item. One row per command:
    ord, step, command ('create', 'append', 'remove_all'), key, value.
    """
    first_add = (changes.filter(F.col("op") == "add").groupBy("host")
                 .agg(F.min("ord").alias("_first")))
    d = changes.join(first_add, "host", "left")
    key = F.concat(F.lit("frontend:"), F.col("host"))
    cmds = F.when(
        (F.col("op") == "add") & (F.col("ord") == F.col("_first")),
        F.array(F.struct(F.lit(0).alias("step"), F.lit("create").alias("command"), F.col("host").alias("value")),
                F.struct(F.lit(1).alias("step"), F.lit("append").alias("command"), F.col("url").alias("value"))),
    ).when(F.col("op") == "add",
           F.array(F.struct(F.lit(0).alias("step"), F.lit("append").alias("command"), F.col("url").alias("value")))
           ).otherwise(
        F.array(F.struct(F.lit(0).alias("step"), F.lit("remove_all").alias("command"), F.col("url").alias("value"))))
    # a remove for a host that never had an add touches nothing: it must not create the key
    d = d.filter(F.col("_first").isNotNull() & ((F.col("op") == "add") | (F.col("ord") > F.col("_first"))))
    return d.select("ord", key.alias("key"), F.explode(cmds).alias("c")).select(
        "ord", F.col("c.step").alias("step"), F.lit("list").alias("layout"), F.col("c.command").alias("command"),
        "key", F.col("c.value").alias("value"))


def catalog_mutations(changes: DataFrame) -> DataFrame:
    """Ordered write commands that replay a change log on the catalog layout.

    An accepted add upserts the host, its upstream, its location and the endpoint (four
    writes); a remove deletes the endpoint. Empty hosts and URLs without a scheme are refused.
    """
    ok = (F.col("host") != "") & F.col("url").rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
    up = F.concat(F.col("host"), F.lit("_up"))
    loc = F.concat(F.col("host"), F.lit("_loc"))
    ep = F.concat(F.col("host"), F.lit("_ep_"), F.crc32(F.col("url")).cast("string"))

    def cmd(step, command, key, value):
        return F.struct(F.lit(step).alias("step"), F.lit(command).alias("command"), key.alias("key"),
                        value.alias("value"))

    adds = F.array(cmd(0, "upsert_host", F.col("host"), F.col("host")),
                   cmd(1, "upsert_upstream", up, up),
                   cmd(2, "upsert_location", F.concat(F.col("host"), F.lit("/"), loc), F.lit("/.*")),
                   cmd(3, "upsert_endpoint", F.concat(up, F.lit("/"), ep), F.col("url")))
    removes = F.array(cmd(0, "delete_endpoint", F.concat(up, F.lit("/"), ep), F.col("url")))
    d = changes.filter(ok).select("ord", F.explode(F.when(F.col("op") == "add", adds).otherwise(removes)).alias("c"))
    return d.select("ord", F.col("c.step").alias("step"), F.lit("catalog").alias("layout"),
                    F.col("c.command").alias("command"), F.col("c.key").alias("key"), F.col("c.value").alias("value"))
