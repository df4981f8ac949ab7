"""Merging change logs of several sources into one totally ordered log.

Changes carry no source identity in the routing store, so the merged log is folded as one:
a remove from one source also deletes an identical route added by another. The order is
(time, source, the source's own order); it is expressed as one struct column ``ord`` so
that folds take maxima and minima instead of sorting the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_RANK = {"container": 0, "file": 1}

MERGED_COLUMNS = ["ts", "source", "seq", "path", "version", "phase", "line", "pos", "op", "host", "url"]

# the total order as columns, for sorts; the names of the sources sort like their ranks
MERGED_ORDER = ["ts", "source", "seq", "path", "version", "phase", "line", "pos"]


def container_log(changes: DataFrame, *keep: Column) -> DataFrame:
    """Container changes (seq, pos, op, host, url, event_time) in the merged shape, with ``keep`` besides."""
    return changes.select(
        F.col("event_time").alias("ts"), F.lit("container").alias("source"), "seq",
        F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("version"),
        F.lit(None).cast("int").alias("phase"), F.lit(None).cast("bigint").alias("line"),
        "pos", "op", "host", "url", *keep)


def file_log(changes: DataFrame) -> DataFrame:
    """File changes (path, version, phase, line, pos, op, host, url, ts) in the merged shape."""
    return changes.select("ts", F.lit("file").alias("source"), F.lit(None).cast("bigint").alias("seq"),
                          "path", "version", "phase", "line", "pos", "op", "host", "url")


def merge_changes(*logs: DataFrame) -> DataFrame:
    """Union all logs, keep adds and removes, and add the total order ``ord``.

    A column that only some logs have is null in the rows of the others.
    """
    u = logs[0]
    for other in logs[1:]:
        u = u.unionByName(other, allowMissingColumns=True)
    rank = F.when(F.col("source") == "container", 0).otherwise(1)
    return (u.filter(F.col("op").isin("add", "remove"))
            .withColumn("ord", F.struct("ts", rank.alias("src"), "seq", "path", "version", "phase",
                                        "line", "pos")))
