"""Route file versions to change logs and reload diffs.

A file watcher that reloads a file retracts every route of the previous version and then
adds every route of the new one, even unchanged routes (which resets their order and copy
count). An unreadable version counts as empty. The previous version of each version comes
from a window over the versions table (one row per version, never per route), and the
retractions are a join of the previous version's snapshot rows to that mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def next_versions(versions: DataFrame) -> DataFrame:
    """path, version, next_version, next_written_at for every version (nulls for the last)."""
    w = Window.partitionBy("path").orderBy("version")
    return versions.select("path", "version",
                           F.lead("version").over(w).alias("next_version"),
                           F.lead("written_at").over(w).alias("next_written_at"))


def snapshot_changes(versions: DataFrame, snapshots: DataFrame, on_error: str = "retract") -> DataFrame:
    """path, version, phase, line, pos, op, host, url, ts, ord: the file watcher's change log.

    An unreadable version counts as empty (``on_error="retract"``: it retracts the previous
    version's routes, as the watcher does) or is skipped (``on_error="keep"``: the versions
    around it are compared directly). ``versions`` needs a ``readable`` column for "keep".

    Version v removes the rows of its previous version (phase 0) and adds its own (phase 1);
    ``ts`` is the written_at of v and ``ord`` = (ts, path, version, phase, line, pos). Each
    snapshot row is read once and yields its add and, when a later version exists, its
    removal by that version; the version mapping has one row per version and is broadcast
    when small enough.
    """
    if on_error == "keep":
        versions = versions.filter(F.col("readable"))
    elif on_error != "retract":
        raise ValueError(f"on_error must be 'retract' or 'keep', not {on_error!r}")
    nxt = next_versions(versions).filter(F.col("next_version").isNotNull())
    j = snapshots.join(nxt, ["path", "version"], "left")
    add = F.struct(F.col("version").alias("version"), F.lit(1).alias("phase"), F.lit("add").alias("op"),
                   F.col("written_at").alias("ts"))
    rem = F.struct(F.col("next_version").alias("version"), F.lit(0).alias("phase"), F.lit("remove").alias("op"),
                   F.col("next_written_at").alias("ts"))
    both = F.when(F.col("next_version").isNull(), F.array(add)).otherwise(F.array(add, rem))
    log = j.select("path", "line", "pos", "host", "url", F.explode(both).alias("c")).select(
        "path", F.col("c.version").alias("version"), F.col("c.phase").alias("phase"), "line", "pos",
        F.col("c.op").alias("op"), "host", "url", F.col("c.ts").alias("ts"))
    return log.withColumn("ord", F.struct("ts", "path", "version", "phase", "line", "pos"))


def diff_routes(old: DataFrame, new: DataFrame, keys: tuple[str, ...] = ("host", "url")) -> DataFrame:
    """keys, change ('added', 'removed', 'kept'), n between two route multisets with ``copies``.

    One full outer join on the keys; rows with n = 0 are left out. Used for the net effect of
    a reload and for drift between the routes a feed implies and those a store holds.
    """
    keys = list(keys)
    j = (old.select(*keys, F.col("copies").alias("_old"))
         .join(new.select(*keys, F.col("copies").alias("_new")), keys, "full"))
    n_new, n_old = F.coalesce("_new", F.lit(0)), F.coalesce("_old", F.lit(0))
    changes = F.array(
        F.struct(F.lit("added").alias("change"), (n_new - n_old).alias("n")),
        F.struct(F.lit("removed").alias("change"), (n_old - n_new).alias("n")),
        F.struct(F.lit("kept").alias("change"), F.least(n_new, n_old).alias("n")))
    return (j.select(*keys, F.explode(changes).alias("c")).filter(F.col("c.n") > 0)
            .select(*keys, F.col("c.change").alias("change"), F.col("c.n").cast("bigint").alias("n")))


def reload_diff(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """path, version, host, url, change ('added', 'removed', 'kept'), n for every reload.

    Each version's rows are a multiset of (host, url); version v is compared with the
    previous version of its path. Counts are aggregated before the comparison, so only one
    row per (version, host, url) takes part in the full outer join.
    """
    counts = snapshots.groupBy("path", "version", "host", "url").agg(F.count("*").alias("n"))
    nxt = next_versions(versions).filter(F.col("next_version").isNotNull())
    before = (counts.join(nxt, ["path", "version"])
              .select("path", F.col("next_version").alias("version"), "host", "url", F.col("n").alias("n_old")))
    firsts = versions.groupBy("path").agg(F.min("version").alias("version"))
    after = counts.join(firsts, ["path", "version"], "left_anti").withColumnRenamed("n", "n_new")
    j = after.join(before, ["path", "version", "host", "url"], "full")
    n_new, n_old = F.coalesce("n_new", F.lit(0)), F.coalesce("n_old", F.lit(0))
    changes = F.array(
        F.struct(F.lit("added").alias("change"), (n_new - n_old).alias("n")),
        F.struct(F.lit("removed").alias("change"), (n_old - n_new).alias("n")),
        F.struct(F.lit("kept").alias("change"), F.least(n_new, n_old).alias("n")))
    return (j.select("path", "version", "host", "url", F.explode(changes).alias("c"))
            .filter(F.col("c.n") > 0)
            .select("path", "version", "host", "url", F.col("c.change").alias("change"),
                    F.col("c.n").cast("bigint").alias("n")))


def base_versions(versions: DataFrame, snapshots: DataFrame, at) -> DataFrame:
    """Snapshot rows of each file's latest version written at or before ``at`` (as adds)."""
    latest = (versions.filter(F.col("written_at") <= at).groupBy("path")
              .agg(F.max("version").alias("version")))
    return snapshots.join(latest, ["path", "version"])
