"""Fixed schemas of the input tables and a loader that enforces them.

Reading with an explicit schema means no inference pass over the data and a stable
contract for every downstream job; Parquet still prunes columns and pushes filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PORT_BINDING = T.StructType([T.StructField("host_ip", S), T.StructField("host_port", S)])

SCHEMAS: dict[str, T.StructType] = {
    # container lifecycle feed, as captured
    "container_events": _schema(("seq", L), ("time", L), ("status", S), ("id", S), ("image", S)),
    # container descriptions taken at starts and in listings
    "inspections": _schema(
        ("container_id", S), ("observed_at", TS), ("name", S), ("image", S), ("running", B),
        ("ip", S), ("env", T.ArrayType(S)),
        ("ports", T.MapType(S, T.ArrayType(PORT_BINDING)))),
    # versions of headerless CSV route files
    "route_files": _schema(("path", S), ("version", L), ("written_at", TS), ("body", S)),
    # key-value catalog change log
    "kv_log": _schema(("modified_index", L), ("action", S), ("key", S), ("value", S),
                      ("ttl", L), ("expiration", TS)),
    # stored list layout
    "list_store": _schema(("key", S), ("items", T.ArrayType(S))),
    # catalog host documents
    "host_docs": _schema(("name", S), ("body", S)),
    # location catalog
    "locations": _schema(
        ("location_id", S), ("hostname", S), ("path", S), ("upstream_id", S),
        ("rewrite_regexp", S), ("rewrite_replacement", S), ("rewrite_redirect", B),
        ("rate_limit", S), ("conn_limit", I)),
    # endpoint catalog
    "endpoints": _schema(("endpoint_id", S), ("upstream_id", S), ("url", S)),
    # attempts of short traffic surges, logged apart
    "surge_attempts": _schema(
        ("request_id", L), ("attempt_no", I), ("ts", TS), ("host", S), ("location_id", S),
        ("remote_addr", S), ("headers", T.MapType(S, T.ArrayType(S)))),
    # proxy request log, one row per attempt
    "attempts": _schema(
        ("request_id", L), ("attempt_no", I), ("ts", TS), ("host", S), ("location_id", S),
        ("upstream_id", S), ("endpoint_id", S), ("method", S), ("url", S), ("remote_addr", S),
        ("headers", T.MapType(S, T.ArrayType(S))), ("body_bytes", L), ("status", I),
        ("net_error", B), ("latency_us", L)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with delivery copies removed: a (request_id, attempt_no) pair counts once.

    Copies are exact repeats, so keeping any one of them is exact.
    """
    return attempts.dropDuplicates(["request_id", "attempt_no"])


def load_attempts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Attempts without delivery copies, optionally only ``columns``.

    With plain columns (no map), the copies are removed by grouping on all of them, which
    Spark runs as a hash aggregation with map-side combining; copies are identical rows, so
    this equals keeping one row per (request_id, attempt_no).
    """
    a = read_table(spark, data_dir, "attempts")
    if columns:
        keep = list(dict.fromkeys(["request_id", "attempt_no", *columns]))
        if not any(isinstance(a.schema[c].dataType, T.MapType) for c in keep):
            return a.select(*keep).distinct()
        a = a.select(*keep)
    return distinct_attempts(a)
