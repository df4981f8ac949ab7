"""Global numbering and the jobs built on it hold a bounded number of narrow rows per task."""
from pyspark.sql import functions as F

from routefold.operators import folds, ordered
from routefold.plans import upkeep


def _written(monkeypatch, module):
    """The frames that ``module`` writes from now on."""
    frames, write = [], ordered.materialize

    def kept(df, name):
        frames.append(write(df, name))
        return frames[-1]

    monkeypatch.setattr(module, "materialize", kept)
    return frames


def test_ranges_stay_small(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 100, raising=False)
    frames = _written(monkeypatch, ordered)
    df = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), F.lit("x").alias("b"))
    got = ordered.global_row_number(df.repartition(3), ["a", "b"]).collect()
    assert sorted((r.n, r.a or 0) for r in got) == [(i + 1, i) for i in range(2000)]
    assert frames[-1].groupBy(F.shiftright("_place", 33)).count().agg(F.max("count")).first()[0] < 400


def test_provenance_numbers_no_column_twice(spark, sf001, monkeypatch):
    frames = _written(monkeypatch, ordered)
    assert upkeep.route_provenance(spark, sf001).count()
    assert frames and not any("ord" in df.columns for df in frames)


def test_outages_write_only_instants_that_change_a_host(spark, monkeypatch):
    import datetime as dt

    t = [dt.datetime(2026, 3, 2, 0, i) for i in range(50)]
    # a file that is read again and again, and at last without the route
    log = [(t[0], "add")] + [(at, op) for at in t[1:49] for op in ("remove", "add")] + [(t[49], "remove")]
    df = spark.createDataFrame([(i, at, op, "a", "u", f"change {i}") for i, (at, op) in enumerate(log)],
                               "ord long, ts timestamp, op string, host string, url string, why string")
    frames = _written(monkeypatch, folds)
    assert [tuple(r) for r in folds.host_outages(df, F.lit(0), "why").collect()] == [("a", t[49], None, "change 97")]
    assert [f.count() for f in frames] == [2]
