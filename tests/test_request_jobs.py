"""Jobs over single requests against plain models of the attempt log."""
import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from routefold.operators import peaks
from routefold.plans import requests
from routefold.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def _attempts(spark, d, *tables):
    return list({(r.request_id, r.attempt_no): r for t in tables for r in read_table(spark, d, t).collect()}.values())


def _micros(delta):
    return delta // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("scale", SCALES)
def test_request_log(spark, data_root, scale, tmp_path):
    d = f"{data_root}/{scale}"
    tries = defaultdict(list)
    for r in sorted(_attempts(spark, d, "attempts"), key=lambda r: r.attempt_no):
        tries[r.request_id].append(r)
    expected = {}
    for i, rows in tries.items():
        a, z = rows[0], rows[-1]
        expected[i] = (i, a.ts, a.host, a.method, a.url, a.location_id, a.remote_addr.rpartition(":")[0], len(rows),
                       [r.endpoint_id for r in rows], z.status, z.net_error, _micros(z.ts - a.ts) + z.latency_us)
    got = requests.request_log(spark, d).collect()
    assert len(got) == len(expected) and {r.request_id: tuple(r) for r in got} == expected
    requests.run_request_log(spark, d, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/request_log").collect()
    assert len(written) == len(got) and all(r.day == r.started.date() for r in written)


@pytest.mark.parametrize("scale", SCALES)
def test_unrouted_traffic(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    patterns = defaultdict(list)
    for r in read_table(spark, d, "locations").collect():
        patterns[r.hostname].append(re.compile(r.path))
    lost = defaultdict(list)
    for r in _attempts(spark, d, "attempts"):
        if r.location_id is None:
            name = re.sub(r":[0-9]+\Z", "", re.sub("[A-Z]", lambda m: m[0].lower(), r.host))
            path = r.url.split("?")[0]
            fits = lambda host: any(p.fullmatch(path) for p in patterns.get(host, []))
            reason = ("routable" if fits(r.host) else "host_spelling" if fits(name) else "path" if name in patterns else "unknown_host")
            lost[name, reason].append(r)
    expected = {k: (*k, len(rows), len({r.remote_addr.rpartition(":")[0] for r in rows}), min(r.ts for r in rows), max(r.ts for r in rows))
                for k, rows in lost.items()}
    got = requests.unrouted_traffic(spark, d).collect()
    assert len(got) == len(expected) and {(r.host_name, r.reason): tuple(r) for r in got} == expected and len(got) > 3


def _peaks(log):
    """location to its expected row, from (location, client, microseconds)."""
    times = defaultdict(lambda: defaultdict(list))
    for location, client, at in log:
        times[location][client].append(at)
    out = {}
    for location, clients in times.items():
        row = [location, sum(map(len, clients.values())), len(clients)]
        for span in (10 ** 6, 60 * 10 ** 6):
            best = {}
            for client, at in clients.items():
                at.sort()
                first = most = 0
                for last, t in enumerate(at):
                    while t - at[first] >= span:
                        first += 1
                    most = max(most, last - first + 1)
                best[client] = most
            row += min((-n, c.encode()) for c, n in best.items())
        out[location] = (*row[:3], -row[3], row[4].decode(), -row[5], row[6].decode())
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_client_peak_rates(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    zero = dt.datetime(2026, 1, 1)
    log = [(r.location_id, r.remote_addr.rpartition(":")[0], _micros(r.ts - zero)) for r in _attempts(spark, d, "attempts", "surge_attempts")
           if r.location_id is not None]
    got = {r.location_id: tuple(r) for r in requests.client_peak_rates(spark, d).collect()}
    assert got == _peaks(log) and max(r[5] for r in got.values()) > 10


def test_peaks_across_slices(spark, monkeypatch):
    monkeypatch.setattr(peaks, "SLICE_SECONDS", 60)
    rng, zero = random.Random(8), dt.datetime(1970, 1, 1)
    log = [(rng.choice("ab"), rng.choice("xyz"), rng.randrange(-200, 1200) * 250_000) for _ in range(900)]
    df = spark.createDataFrame([(a, c, zero + dt.timedelta(microseconds=t)) for a, c, t in log], "location_id string, client string, ts timestamp")
    assert {r.location_id: tuple(r) for r in peaks.client_peaks(df).collect()} == _peaks(log)
