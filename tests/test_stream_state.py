"""Streams keep the state of many keys together, so their work does not grow by a call for every key."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from routefold.sources.route_files import parse_route_files
from routefold.streaming import  files

KEYS = 40
AT = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def test_route_files_are_parsed_once(spark, tmp_path, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def seen(line):
        parsed.add(1)
        return line

    def parse(batch):
        out = parse_route_files(batch)
        return out | {"snapshots": out["snapshots"].withColumn("line", F.udf(seen, "long").asNondeterministic()("line"))}

    monkeypatch.setattr(files, "parse_route_files", parse)
    versions = [("a.csv", v, AT + dt.timedelta(hours=v), f"a.example,http://10.0.0.{v}:80\n") for v in (1, 2)]
    batch = spark.createDataFrame(versions, "path string, version long, written_at timestamp, body string")
    files.apply_versions(spark, batch, 0, str(tmp_path))
    assert [tuple(r) for r in files.file_routes(spark, str(tmp_path)).collect()] == [("a.example", "http://10.0.0.2:80", 1)]
    assert parsed.value == 2
