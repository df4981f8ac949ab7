"""Streaming upkeep of the proxy catalog: hosts, locations, upstreams and endpoints.

Container changes and route file changes meet in one stream. For each route the change that comes last in
the merged order wins, whichever arrives first, so a streaming aggregation holds all the state there is: per
(host, url) the last operation and whether there ever was an add. It lives in Spark's state store as typed
columns and needs no watermark. After every batch the routes it touched are written under the batch's
number; a batch that is run again after a failure overwrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefold.functions.urls import fingerprint
from routefold.operators import folds, layouts, merge
from routefold.streaming import common, feed

FILE_CHANGE_SCHEMA = ("path string, version long, phase int, line long, pos int, op string, host string, url string, "
                      "ts timestamp")


def last_changes_stream(container_changes: DataFrame, file_changes: DataFrame) -> DataFrame:
    """host, url, op, added per route that a batch changed; refused changes do nothing."""
    merged = merge.merge_changes(merge.container_log(container_changes), merge.file_log(file_changes))
    return folds.accepted(merged).groupBy("host", "url").agg(
        F.max_by("op", "ord").alias("op"), F.max(F.col("op") == "add").alias("added"))


def run_catalog_upkeep(container_changes: DataFrame, file_changes: DataFrame, out: str, available_now: bool = True) -> str:
    """Keep the last change of every route at ``out/routes`` as both change logs stream in."""

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/routes/batch={number}")

    stream = last_changes_stream(container_changes, file_changes).writeStream.outputMode("update").foreachBatch(write)
    stream = stream.option("checkpointLocation", f"{out}/_checkpoints/routes")
    query = (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")).start()
    if available_now:
        query.awaitTermination()
    return f"{out}/routes"


def current_layout(spark: SparkSession, routes: str) -> DataFrame:
    """host, url, upstream_id, location_id, endpoint_id; a drained host has one row with no url and endpoint."""
    last = (spark.read.parquet(routes).groupBy("host", "url")
            .agg(F.max_by(F.struct("op", "added"), "batch").alias("r")).select("host", "url", "r.*").filter("added"))
    endpoint = F.concat(F.col("host"), F.lit("_ep_"), fingerprint(F.col("url")))
    kept = layouts.catalog_layout(last.filter("op = 'add'").select("host", "url", endpoint.alias("endpoint_id"))).drop("path")
    hosts = last.select("host").distinct().select(
        "host", F.concat("host", F.lit("_up")).alias("upstream_id"), F.concat("host", F.lit("_loc")).alias("location_id"))
    return hosts.join(kept.select("host", "url", "endpoint_id"), "host", "left").select(
        "host", "url", "upstream_id", "location_id", "endpoint_id")


def write_catalog(layout: DataFrame, out: str) -> None:
    """Write the host, location, upstream and endpoint tables; drained hosts keep theirs but for endpoints."""
    tables = layouts.catalog_tables(layout.filter("url is not null"), layout.select("host").distinct())
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/catalog_{name}")


def change_streams(spark: SparkSession, container_log: str, file_log: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The change logs that the container job and the route file job write, as streams."""
    return (common.folder_stream(spark, container_log, feed.CHANGE_SCHEMA, max_files),
            common.folder_stream(spark, file_log, FILE_CHANGE_SCHEMA, max_files))
