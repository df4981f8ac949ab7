import random

from pyspark.sql import functions as F

from routefold.operators import health

def _stand_out(values, threshold):
    """The plain rule: above (median + median distance to it) x threshold; a zero evens the count."""
    padded = sorted(values + [0.0] * (len(values) % 2 == 0))
    median = padded[len(padded) // 2]
    spread = sorted(abs(v - median) for v in padded)[len(padded) // 2]
    return {v for v in values if v > (median + spread) * threshold}


def test_ratio_outliers(spark):
    rng = random.Random(8)
    groups = [[rng.choice([0.0, rng.random() / 50, rng.random()]) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    df = spark.createDataFrame([(g, v) for g, vals in enumerate(groups) for v in vals], "g int, v double")
    bad = {(r.g, r.v) for r in health.outliers(df, "g", "v", 1.5, 0.0).collect() if r.bad}
    assert bad == {(g, v) for g, vals in enumerate(groups) for v in _stand_out(vals, 1.5)}
    assert bad


def test_latency_outliers(spark):
    rng = random.Random(9)
    groups = [[rng.choice([5, 60, 900]) * rng.randint(300, 3000) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    df = spark.createDataFrame([(g, v) for g, vals in enumerate(groups) for v in vals], "g int, v long")
    bad = {(r.g, r.v) for r in health.latency_outliers(df, "g", "v").collect() if r.bad}
    expected = set()
    for g, vals in enumerate(groups):
        scaled = {v: (v // 1000 + 1) / (max(vals) // 1000 + 1) for v in vals}
        out = _stand_out([scaled[v] for v in vals], 2.0)
        expected |= {(g, v) for v in vals if scaled[v] in out}
    assert bad == expected and bad


def test_verdicts(spark):
    rng = random.Random(10)
    rows = [(f"u{g}", f"e{i}", rng.choice([2, 3, 40]) * rng.randint(900, 1100) if g % 9 or i else None,
             rng.choice([0.0, 0.01, 0.4]) * rng.random(), rng.choice([0.0, 0.02, 3.0]) * rng.random())
            for g in range(50) for i in range(rng.randint(1, 8))]
    df = spark.createDataFrame(rows, "upstream_id string, endpoint_id string, p50_us long, "
                                     "net_error_ratio double, app_error_ratio double")
    expected = {}
    for upstream in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == upstream]
        if any(r[2] is None for r in group):
            expected |= {r[:2]: [] for r in group}
            continue
        slow = {r: (r[2] // 1000 + 1) / (max(x[2] for x in group) // 1000 + 1) for r in group}
        tests = [(slow, 2.0), ({r: r[3] for r in group}, 1.5), ({r: r[4] for r in group}, 1.5)]
        bad = [_stand_out(list(values.values()), limit) for values, limit in tests]
        expected |= {r[:2]: [i + 1 for i, (values, _) in enumerate(tests) if values[r] in bad[i]] for r in group}
    got = {(r.upstream_id, r.endpoint_id): r.codes for r in health.verdicts(df).collect()}
    assert got == expected and {c for codes in got.values() for c in codes} == {1, 2, 3}


def test_alert_episodes(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("e", t0 + dt.timedelta(minutes=m), share) for m, share in
            [(0, 0.9), (1, 0.6), (2, 0.1), (3, 0.7), (5, 0.8), (6, 0.51)]]
    df = spark.createDataFrame(rows, "endpoint_id string, window_start timestamp, share double")
    ep = sorted((r.started, r.ended, r.windows) for r in
                health.alert_episodes(df, "endpoint_id", F.col("share") > 0.5, 60).collect())
    m = lambda k: (t0 + dt.timedelta(minutes=k)).replace(tzinfo=None)
    assert [(a.replace(tzinfo=None), b.replace(tzinfo=None), n) for a, b, n in ep] == \
        [(m(0), m(2), 2), (m(3), m(4), 1), (m(5), m(7), 2)]
