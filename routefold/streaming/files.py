"""Streaming route files: apply each new file version against the last applied one.

Runs as ``foreachBatch``: each micro-batch's versions are parsed with the batch parser, and
every version newer than the last one applied for its path is applied in order (retract the
previous version's routes, add its own). Versions that are not newer are rejected. The last
applied version and its snapshot rows are kept per path as a small state table written per
batch (``state/batch=N``), and every output partition is keyed by the batch id and
overwritten on retry, so a restarted batch repeats its writes exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routefold.operators import folds, snapshots
from routefold.session import materialize
from routefold.sources.route_files import parse_route_files

SNAP_COLS = ["path", "version", "written_at", "line", "pos", "host", "url"]
SNAP_SCHEMA = "path string, version long, written_at timestamp, line long, pos int, host string, url string"
APPLIED_SCHEMA = "path string, version long, written_at timestamp"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jp.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jp)


def _latest_state(spark: SparkSession, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(applied versions, their snapshot rows) as of the batches committed before ``batch_id``.

    Each batch writes state only for the paths it touched, partitioned by batch id; the state
    of a path is its entry from the latest earlier batch.
    """
    if not path_exists(spark, f"{root}/state/applied"):
        return spark.createDataFrame([], APPLIED_SCHEMA), spark.createDataFrame([], SNAP_SCHEMA)
    applied = spark.read.parquet(f"{root}/state/applied").filter(F.col("batch") < batch_id)
    w = Window.partitionBy("path").orderBy(F.col("batch").desc())
    latest = applied.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    snaps = spark.read.parquet(f"{root}/state/snapshots").join(latest.select("path", "batch"), ["path", "batch"])
    return latest.drop("batch"), snaps.select(*SNAP_COLS)


def apply_versions(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Apply one micro-batch of route file versions (the body of the ``foreachBatch``)."""
    applied, current = _latest_state(spark, root, batch_id)
    incoming = batch.dropDuplicates(["path", "version"]).persist()
    last = applied.select("path", F.col("version").alias("_last"))
    judged = incoming.join(last, "path", "left").withColumn(
        "_new", F.col("_last").isNull() | (F.col("version") > F.col("_last")))
    judged.filter(~F.col("_new")).select("path", "version", "written_at", F.lit("stale_version").alias("reason")) \
        .write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
    accepted = judged.filter("_new").drop("_last", "_new")
    parsed = parse_route_files(accepted)
    versions = (applied.withColumn("_base", F.lit(True))
                .unionByName(parsed["versions"].select("path", "version", "written_at").withColumn("_base", F.lit(False))))
    # parsing is most of the work, and both the changes and the new state need its rows
    rows = materialize(parsed["snapshots"].select(*SNAP_COLS), "file-snapshots")
    snaps = current.select(*SNAP_COLS).unionByName(rows)
    changes = snapshots.snapshot_changes(versions.drop("_base"), snaps)
    base = applied.select("path", F.col("version").alias("_bv"))
    changes = (changes.join(base, "path", "left")
               .filter(F.col("_bv").isNull() | (F.col("version") > F.col("_bv"))).drop("_bv"))
    changes.drop("ord").write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
    newest = versions.groupBy("path").agg(F.max_by(F.struct("version", "written_at"), "version").alias("v")) \
        .select("path", "v.version", "v.written_at")
    touched = accepted.select("path").distinct()
    newest = newest.join(touched, "path", "left_semi")
    snaps.join(newest.select("path", "version"), ["path", "version"]).select(*SNAP_COLS) \
        .write.mode("overwrite").parquet(f"{root}/state/snapshots/batch={batch_id}")
    newest.write.mode("overwrite").parquet(f"{root}/state/applied/batch={batch_id}")
    incoming.unpersist()


def file_routes(spark: SparkSession, root: str) -> DataFrame:
    """host, url, copies: the bag fold of every change applied so far."""
    ch = spark.read.parquet(f"{root}/changes")
    ch = ch.withColumn("ord", F.struct("ts", "path", "version", "phase", "line", "pos"))
    return folds.bag_fold(ch).select("host", "url", "copies")
