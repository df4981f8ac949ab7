import math
import random

from pyspark.sql import functions as F

from routefold.functions.hdr import HdrSpec
from routefold.operators import histograms


def _exact(values, q):
    """The value at rank ceil(q % of n), at least the first."""
    return sorted(values)[max(0, math.ceil(q / 100 * len(values)) - 1)]


def test_quantiles_and_summary_keep_their_precision(spark):
    rng = random.Random(11)
    values = [int(rng.lognormvariate(8, 2)) + 1 for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in values], "k string, v long")
    h = histograms.histogram(df, ["k"], F.col("v"), HdrSpec(1, 10 ** 9, 3))[0].cache()
    for r in histograms.quantiles(h, ["k"], [10, 50, 90, 99.5]).collect():
        assert math.isclose(r.value_us, _exact(values, r.q), rel_tol=2e-3, abs_tol=1)
    s = histograms.summary(h, ["k"]).first()
    assert s.n == len(values)
    assert math.isclose(s.max_us, max(values), rel_tol=2e-3)
    assert math.isclose(s.mean_us, sum(values) / len(values), rel_tol=2e-3)
    last = 0
    for r in sorted(histograms.cdf(h, ["k"]).collect(), key=lambda r: r.tick):
        assert r["count"] >= max(last, r.tick / 100 * len(values) - 1)
        last = r["count"]
    assert last == len(values)


def test_merged_histograms_equal_one_over_all_rows(spark):
    spec = HdrSpec(1, 5000, 3)
    df = spark.range(3000).select(F.lit("a").alias("k"), F.pmod(F.col("id") * 37, F.lit(4001)).alias("v"))
    parts = [histograms.histogram(df.filter(F.col("v") % 3 == m), ["k"], F.col("v"), spec)[0] for m in range(3)]
    merged, dropped = histograms.merge_histograms(parts[0].unionByName(parts[1]).unionByName(parts[2]), ["k"], spec)
    whole = histograms.histogram(df, ["k"], F.col("v"), spec)[0]
    assert {tuple(r) for r in merged.select("k", "lo", "width", "n").collect()} == {tuple(r) for r in whole.select("k", "lo", "width", "n").collect()}
    assert dropped.count() == 0


def test_corrected_and_rejects(spark):
    spec = HdrSpec(1, 100_000, 3)
    for v, filled in [(40, [40]), (730, [730, 580, 430, 280])]:  # one stall, back-filled every 150
        df = spark.createDataFrame([("a", v)], "k string, v long")
        h, _ = histograms.corrected_histogram(df, ["k"], F.col("v"), 150, spec)
        assert sorted(r.lo for r in h.collect()) == sorted(filled)
    df = spark.createDataFrame([("a", -1), ("a", 1 << 17), ("a", 5)], "k string, v long")
    h, rej = histograms.histogram(df, ["k"], F.col("v"), spec)
    assert h.agg(F.sum("n")).first()[0] + rej.agg(F.sum("n")).first()[0] == 3
    assert sorted(r.value for r in rej.collect()) == [-1, 1 << 17]


def test_empty_rank_is_zero(spark):
    df = spark.createDataFrame([("a", 5), ("a", 7)], "k string, v long")
    h, _ = histograms.histogram(df, ["k"], F.col("v"), HdrSpec(1, 1000, 2))
    assert histograms.quantiles(h, ["k"], [0.0]).first().value_us == 0


def test_single_pass_quantiles_match_histogram_path(spark):
    import random
    rnd = random.Random(3)
    rows = [(f"k{rnd.randint(0, 5)}", rnd.choice([rnd.randint(0, 5000), rnd.randint(0, 10 ** 9), -3, 1 << 33]))
            for _ in range(3000)] + [("only_bad", -1)]
    df = spark.createDataFrame(rows, "k string, v long")
    spec = HdrSpec(1, 3_600_000_000, 2)
    qs = [0.0, 50.0, 75.0, 99.9, 100.0]
    h, _ = histograms.histogram(df, ["k"], F.col("v"), spec)
    exp = {(r.k, r.q): r.value_us for r in histograms.quantiles(h, ["k"], qs).collect()}
    got = histograms.stats_with_quantiles(df, ["k"], F.col("v"), qs, {"n": (F.count("*"), F.sum)}, spec,
                                          names=[f"q{i}" for i in range(len(qs))]).collect()
    for r in got:
        for i, q in enumerate(qs):
            assert r[f"q{i}"] == exp.get((r.k, q)), (r.k, q)
    assert sum(r.n for r in got) == len(rows)
