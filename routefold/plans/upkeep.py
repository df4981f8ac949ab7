"""Jobs for those who run the routing store: where routes come from, what failed, and how to mend the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefold.operators import folds, lifecycle, merge, reconcile
from routefold.operators.ordered import global_row_number
from routefold.plans import routing
from routefold.session import materialize
from routefold.sources.tables import read_table


def traced_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged change log with the ``container_id`` behind each container change."""
    containers = merge.container_log(routing.container_changes(spark, data_dir), F.col("id").alias("container_id"))
    return merge.merge_changes(containers, merge.file_log(routing.file_changes(spark, data_dir)))


def route_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current copy of a route, with the container start or file line that published it.

    ``stale`` marks copies whose container has caused a later change: it no longer stands behind them.
    """
    log = global_row_number(traced_log(spark, data_dir).drop("ord"), merge.MERGED_ORDER, "n")
    copies = folds.surviving_adds(log.withColumn("ord", F.col("n")))
    events = routing.ingest_container_feed(spark, data_dir).select("seq", "image")
    latest = log.filter("source = 'container'").groupBy("container_id").agg(F.max("seq").alias("latest"))
    published = copies.filter("source = 'container'").join(events, "seq").join(latest, "container_id")
    both = published.unionByName(copies.filter("source = 'file'"), allowMissingColumns=True)
    return both.select("n", "host", "url", "source", F.col("ts").alias("added_at"), "container_id", "image", "path", "version", "line",
                       F.coalesce(F.col("latest") > F.col("seq"), F.lit(False)).alias("stale"))


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, started, ended, source, container_id, path, version: hosts left without endpoints, and by what."""
    log = materialize(traced_log(spark, data_dir).select("ts", "op", "host", "url", "container_id", "ord"), "traced-changes")
    # a month of one host's changes is little for a task, and its summaries are few
    month = F.floor(lifecycle.day_bucket(F.col("ts")) / 30)
    return folds.host_outages(log, month, "container_id", "ord").select(
        "host", "started", "ended", F.when(F.col("ord.src") == 0, "container").otherwise("file").alias("source"),
        "container_id", "ord.path", "ord.version")


def misdirected_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, url, copies, reason, holders: container routes that lead nowhere or to the wrong container."""
    live = lifecycle.live_containers(routing.ingest_container_feed(spark, data_dir), read_table(spark, data_dir, "inspections"))
    return lifecycle.misdirected(routing.merged_routes_now(spark, data_dir).filter("source = 'container'"), live)


def store_reconcile_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """host, command, url, times: the writes that bring the stored lists in line with current routes."""
    log = routing.merged_log(spark, data_dir, written=True)
    return reconcile.reconcile(folds.hosts_ever_added(log), folds.bag_fold(log),
                               reconcile.stored_lists(read_table(spark, data_dir, "list_store")))


def run_store_reconcile_plan(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the plan with the step of each write, sorted in an order that is safe to apply."""
    reconcile.in_safe_order(store_reconcile_plan(spark, data_dir)).write.mode("overwrite").parquet(f"{out_dir}/store_plan")
