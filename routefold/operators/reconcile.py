"""The fewest writes that bring stored routing lists in line with current routes.

Only hosts and URLs that differ are written, so that a store keeps serving while it is mended; a
restart would wipe and refill it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = "frontend:"

#: Commands in the order in which they are safe to apply.
COMMANDS = ("drop", "create", "remove", "append")


def stored_lists(list_store: DataFrame) -> DataFrame:
    """host, items of the store's routing lists, unchecked; keys of other tools are left out."""
    return (list_store.filter(F.col("key").startswith(PREFIX))
            .select(F.substring("key", len(PREFIX) + 1, 1 << 30).alias("host"), "items"))


def reconcile(hosts: DataFrame, routes: DataFrame, lists: DataFrame) -> DataFrame:
    """host, command, url, times: writes that turn ``lists`` into the lists of ``hosts`` and ``routes``.

    ``drop`` deletes the list of a host that is not wanted or whose first item is not the host; ``create``
    starts one with the host as its only item. ``remove`` deletes every copy of a URL that is stored more
    often than in ``routes`` (host, url, copies), and ``append`` adds the copies still missing.
    """
    named = F.try_element_at("items", F.lit(1)).eqNullSafe(F.col("host"))
    both = (hosts.select("host", F.lit(True).alias("wanted"))
            .join(lists.select("host", named.alias("named")), "host", "full"))
    stays = F.col("wanted") & F.col("named")
    whole = F.array(F.when(F.col("named").isNotNull(), F.lit("drop")), F.when(F.col("wanted"), F.lit("create")))
    by_host = (both.filter(~F.coalesce(stays, F.lit(False))).select("host", F.explode(F.array_compact(whole)).alias("command"))
               .select("host", "command", F.lit(None).cast("string").alias("url"), F.lit(1).cast("long").alias("times")))

    stored = (lists.filter(named).join(hosts, "host", "left_semi")
              .select("host", F.explode(F.slice("items", F.lit(2), F.size("items"))).alias("url"))
              .groupBy("host", "url").agg(F.count("*").alias("stored")))
    has, wants = F.coalesce("stored", F.lit(0)), F.coalesce("copies", F.lit(0))
    writes = F.array(F.struct(F.lit("remove").alias("command"), F.when(has > wants, has).otherwise(0).alias("times")),
                     F.struct(F.lit("append").alias("command"), F.when(has > wants, wants).otherwise(wants - has).alias("times")))
    by_url = (stored.join(routes.select("host", "url", "copies"), ["host", "url"], "full")
              .select("host", "url", F.inline(writes)).filter("times > 0"))
    return by_host.unionByName(by_url)


def in_safe_order(plan: DataFrame) -> DataFrame:
    """``plan`` with its ``step`` (0 to 3), sorted by it: apply one step after the other, each in any order."""
    step = F.array_position(F.array(*map(F.lit, COMMANDS)), F.col("command")) - 1
    return plan.withColumn("step", step.cast("int")).orderBy("step", "host", "url")
