import datetime as dt

from pyspark.sql import functions as F

from routefold.operators import rolling, sessions

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _at(s):
    return T0 + dt.timedelta(seconds=s)


def test_rolling_failure_rate_example(spark):
    rows = [(0, False), (1, True), (2, True), (3, True), (3, False), (3, False), (5, False)]
    df = spark.createDataFrame([("e", _at(s), f) for s, f in rows], "k string, ts timestamp, err boolean")
    got = {int((r.bucket.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): r.rate
           for r in rolling.rolling_failure_rate(df, "k", F.col("ts"), F.col("err"), 1, 3).collect()}
    assert abs(got[2] - 2 / 3) < 1e-12 and abs(got[3] - 3 / 5) < 1e-12 and abs(got[5] - 1 / 4) < 1e-12
    rows = [(0, False), (1, True), (101, True)]
    df = spark.createDataFrame([("e", _at(s), f) for s, f in rows], "k string, ts timestamp, err boolean")
    got = {int((r.bucket.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): r.rate
           for r in rolling.rolling_failure_rate(df, "k", F.col("ts"), F.col("err"), 1, 2).collect()}
    assert got[1] == 0.5 and got[101] == 1.0


def test_ttl_counters(spark):
    rows = [("c", _at(0), 1, 1), ("c", _at(1), 2, 1), ("d", _at(0), 3, 1), ("d", _at(0), 4, 1),
            ("e", _at(0), 5, 1), ("e", _at(59.9), 6, 1), ("e", _at(120), 7, 1), ("e", _at(121), 8, 1)]
    df = spark.createDataFrame(rows, "client string, ts timestamp, request_id long, attempt_no int")
    got = {r.request_id: (r.running, r.session_start) for r in
           sessions.ttl_counters(df, "client", "ts", ["request_id", "attempt_no"], 1).collect()}
    assert got[1][0] == 1 and got[2][0] == 1          # a gap of exactly the TTL starts anew
    assert got[3][0] == 1 and got[4][0] == 2
    got60 = {r.request_id: r.running for r in
             sessions.ttl_counters(df, "client", "ts", ["request_id", "attempt_no"], 60).collect()}
    assert [got60[i] for i in (5, 6, 7, 8)] == [1, 2, 1, 2]


def test_concurrency_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(200):
        s = rnd.randint(0, 50) * 1_000_000
        d = rnd.choice([0, 1, 2, 5, 10]) * 1_000_000
        rows.append(("e" if i % 3 else "f", i, 1, _at(s / 1e6), d))
    df = spark.createDataFrame(rows, "k string, request_id long, attempt_no int, ts timestamp, lat long")
    got = {r.request_id: r.open for r in
           sessions.concurrency(df, "k", F.col("ts"), F.col("lat"), ["request_id", "attempt_no"]).collect()}
    for k, rid, _, ts, lat in rows:
        s = ts.timestamp()
        exp = 0
        for k2, rid2, _, ts2, lat2 in rows:
            if k2 != k or rid2 == rid:
                continue
            s2, e2 = ts2.timestamp(), ts2.timestamp() + lat2 / 1e6
            if (s2 < s < e2) or (s2 == s and rid2 < rid):
                exp += 1
        assert got[rid] == exp, (rid, got[rid], exp)


def test_sessions(spark):
    rows = [("c", _at(0), 1, 1), ("c", _at(1799), 2, 1), ("c", _at(3599), 3, 1), ("c", _at(3600), 4, 1)]
    df = spark.createDataFrame(rows, "client string, ts timestamp, request_id long, attempt_no int")
    got = sorted((r.attempts,) for r in sessions.sessions(df, "client", "ts", ["request_id", "attempt_no"], 1800).collect())
    assert got == [(2,), (2,)]  # 0 and 1799 share a run; 3599 opens one (gap 1800)


def test_rolling_quantiles_match_a_plain_walk(spark):
    import random
    rng = random.Random(32)
    rows = [(rng.choice("ab"), _at(rng.randrange(60)), rng.randrange(200)) for _ in range(80)] + [("c", _at(3), 1 << 40)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v long")
    got = {(r.k, int((r.slot.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())): r.value_us
           for r in rolling.rolling_quantiles(df, "k", F.col("ts"), F.col("v"), 5, 3, [100.0]).collect()}
    slot = lambda t: int((t - T0).total_seconds()) // 5
    assert got == {(k, slot(t) * 5): max([v for k2, t2, v in rows if k2 == k and slot(t) - 3 < slot(t2) <= slot(t) and v < 1 << 32], default=0)
                   for k, t, _ in rows}


def test_rolling_counts_trailing_window(spark):
    rows = [("e", _at(s)) for s in (0, 30, 60, 600, 601)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = {int((r.bucket.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): (r.n, r.rolling)
           for r in rolling.rolling_counts(df, "k", F.col("ts"), 60, 10).collect()}
    assert got == {0: (2, 2), 60: (1, 3), 600: (2, 3)}


def test_sessions_across_hour_slices_match_model(spark):
    import random
    rnd = random.Random(11)
    rows, rid = [], 0
    for client in ("a", "b", "c"):
        t = 0
        for _ in range(150):
            t += rnd.choice([0, 1, 5, 59, 60, 61, 900, 3599, 3600, 7300])
            rid += 1
            rows.append((client, _at(t), rid, 1))
    df = spark.createDataFrame(rows, "client string, ts timestamp, request_id long, attempt_no int")
    got = {r.request_id: (r.running, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()))
           for r in sessions.ttl_counters(df, "client", "ts", ["request_id", "attempt_no"], 60).collect()}
    for client in ("a", "b", "c"):
        prev, start, n = None, None, 0
        for c, ts, r, _ in sorted((x for x in rows if x[0] == client), key=lambda x: (x[1], x[2])):
            t = int(ts.timestamp())
            if prev is None or t - prev >= 60:
                start, n = t, 0
            n += 1
            prev = t
            assert got[r] == (n, start), (client, r)


def test_rolling_windows_are_dealt_once(spark):
    df = spark.createDataFrame([("a", 1, 5)], "k string, t long, v long").withColumn("ts", F.timestamp_seconds("t"))
    q = rolling.rolling_quantiles(df, "k", F.col("ts"), F.col("v"), 5, 3, [50.0])
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {rolling.WINDOW_PARTS})") == 1
