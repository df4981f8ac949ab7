"""Jobs over single requests: the request log, traffic that reached no location, and peak rates of clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefold.functions.requests import client_ip
from routefold.operators import peaks, requests
from routefold.sources.tables import read_table


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client request, with its attempts in order and its final answer."""
    return requests.request_records(read_table(spark, data_dir, "attempts"))


def run_request_log(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the request log in one folder per UTC day of ``started``.

    Each task writes a range of time, so a busy day has several files and a day never has one of every task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("started") / 86_400).cast("int"))
    (request_log(spark, data_dir).withColumn("day", day).repartitionByRange("started", "request_id")
     .write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/request_log"))


def unrouted_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """host_name, reason, attempts, clients, first_seen, last_seen: why attempts reached no location."""
    return requests.unrouted(read_table(spark, data_dir, "attempts"), read_table(spark, data_dir, "locations"))


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """location_id, attempts, clients, peaks of one client in 1 and 60 seconds, and who reached them."""
    log = [read_table(spark, data_dir, t).select("request_id", "attempt_no", "location_id", client_ip(F.col("remote_addr")).alias("client"), "ts")
           for t in ("attempts", "surge_attempts")]
    return peaks.client_peaks(log[0].unionByName(log[1]).filter("location_id is not null").distinct())
