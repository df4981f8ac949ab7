"""Jobs over locations against plain models that go through the log in order."""
import json
from collections import defaultdict

import pytest

from routefold.plans import locations, traffic
from routefold.sources.tables import distinct_attempts, read_table

NS = 10 ** 9


def _valid(rate, burst_above=0):
    try:
        period, requests, burst = rate["PeriodSeconds"], rate["Requests"], rate.get("Burst") or 0
    except (TypeError, KeyError, AttributeError):
        return None
    if not all(isinstance(x, int) for x in (period, requests, burst)) or period <= 0 or requests <= 0 or burst < burst_above:
        return None
    return (period * NS, period * NS // requests, burst or requests) if requests <= period * NS < 2 ** 63 else None


def _json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _flags(log, limits):
    """Every attempt judged in order, with buckets {period: [tokens, refilled]} per location and key."""
    buckets, out = defaultdict(dict), {}
    for r in sorted(log, key=lambda r: (r.ts, r.request_id, r.attempt_no)):
        limit = _json(limits.get(r.location_id))
        own = _valid(limit, 1) if isinstance(limit, dict) else None
        if own is None:
            continue
        first = lambda name: next(iter(r.headers.get(name[len("request.header."):]) or []), None)
        if limit["Variable"] == "client.ip":
            key = r.remote_addr.rpartition(":")[0]
        else:
            key = r.host if limit["Variable"] == "request.host" else first(limit["Variable"]) or ""
        other = _json(first(limit["RateVar"]))
        other = [_valid(x) for x in other] if isinstance(other, list) else []
        rates = other if other and all(other) else [own]
        now, held = round(r.ts.timestamp() * 10 ** 6) * 1000, buckets[r.location_id, key]
        for period in set(held) - {p for p, _, _ in rates}:
            del held[period]
        wait = 0
        for period, each, burst in rates:
            tokens, since = held.get(period, (burst, now))
            tokens = min(tokens, burst)
            if (now - since) // each:
                tokens, since = min(burst, tokens + (now - since) // each), now
            held[period] = [tokens, since]
            wait = max(wait, (1 - tokens) * each)
        if not wait:
            for bucket in held.values():
                bucket[0] -= 1
        out[r.request_id, r.attempt_no] = (r.location_id, key, wait, wait > 0)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quotas_by_location(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    limits = {r.location_id: r.rate_limit for r in read_table(spark, d, "locations").collect()}
    columns = ["request_id", "attempt_no", "ts", "host", "location_id", "remote_addr", "headers"]
    log = distinct_attempts(read_table(spark, d, "attempts").select(*columns).union(read_table(spark, d, "surge_attempts").select(*columns)))
    got = {(r.request_id, r.attempt_no): tuple(r)[2:] for r in locations.quota_flags_by_location(spark, d).collect()}
    expected = _flags(log.collect(), limits)
    assert got == expected and sum(f for *_, f in got.values()) > 10


def _median_us(latencies):
    """The upper end of the bin that the middle latency falls in; bins have 8 significant bits."""
    fit = sorted(v for v in latencies if 0 <= v < 2 ** 32)
    rank = len(fit) // 2 + len(fit) % 2
    if not fit:
        return 0
    shift = max((fit[rank - 1] | 255).bit_length() - 8, 0)
    return ((fit[rank - 1] >> shift) + 1 << shift) - 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_location_alerts(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    minutes = defaultdict(list)
    for r in distinct_attempts(read_table(spark, d, "attempts")).filter("location_id is not null").collect():
        minutes[r.location_id, int(r.ts.timestamp()) // 60].append(r)
    holds = {}
    for (location, minute), rows in minutes.items():
        answers = [r.status for r in rows if r.status is not None and 0 <= r.status < 600]
        for condition, value, limit in (("latency", _median_us([r.latency_us for r in rows]) // 1000, 50),
                                        ("network", sum(bool(r.net_error) for r in rows) / len(rows), 0.5),
                                        ("status", sum(s >= 500 for s in answers) / len(answers) if answers else 0, 0.5)):
            if value > limit:
                holds[location, condition, minute] = value
    expected = set()
    for location, condition, minute in holds:
        if (location, condition, minute - 1) not in holds:
            n = 1
            while (location, condition, minute + n) in holds:
                n += 1
            expected.add((location, condition, minute * 60, (minute + n) * 60, n, float(max(holds[location, condition, minute + i] for i in range(n)))))
    got = {(r.location_id, r.condition, int(r.started.timestamp()), int(r.ended.timestamp()), r.windows, r.peak)
           for r in locations.location_alerts(spark, d).collect()}
    assert got == expected and {c for _, c, *_ in got} == {"latency", "network", "status"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_health_report(spark, data_root, scale, tmp_path):
    d = f"{data_root}/{scale}"
    seen = defaultdict(list)
    for r in distinct_attempts(read_table(spark, d, "attempts")).collect():
        for grain in ("location_id", "upstream_id", "endpoint_id"):
            seen[grain, r[grain]].append(r)

    def stats(grain, name):
        rows = seen.get((grain, name), [])
        good = sum(200 <= (r.status or 0) < 300 for r in rows)
        return (len(rows), sum(bool(r.net_error) for r in rows) / len(rows) if rows else 0.0,
                sum(r.status == 500 for r in rows) / good if good else 0.0, _median_us([r.latency_us for r in rows]))

    def place(grain, name, peers):
        worst = lambda n: (lambda t, net, app, p50: (-net, -app, -p50, -t, n))(*stats(grain, n))
        return sorted(peers, key=worst).index(name) + 1

    places, ends = read_table(spark, d, "locations").collect(), read_table(spark, d, "endpoints").collect()
    codes = {r.endpoint_id: r.codes for r in traffic.endpoint_verdicts(spark, d).collect()}
    expected = {}
    for p in places:
        head = (p.hostname, p.location_id, p.upstream_id)
        ranks = (place("location_id", p.location_id, [q.location_id for q in places if q.hostname == p.hostname]),
                 place("location_id", p.location_id, [q.location_id for q in places if q.upstream_id == p.upstream_id]))
        above = stats("location_id", p.location_id) + stats("upstream_id", p.upstream_id)
        own = [e for e in ends if e.upstream_id == p.upstream_id]
        for e in own:
            expected[p.location_id, e.endpoint_id] = (*head, e.endpoint_id, e.url, *above, *stats("endpoint_id", e.endpoint_id), *ranks,
                                                      place("endpoint_id", e.endpoint_id, [x.endpoint_id for x in own]), codes.get(e.endpoint_id, []))
        if not own:
            expected[p.location_id, None] = (*head, None, None, *above, None, None, None, None, *ranks, None, None)
    got = {(r.location_id, r.endpoint_id): tuple(r) for r in locations.catalog_health_report(spark, d).collect()}
    assert got == expected
    locations.run_catalog_health_report(spark, d, str(tmp_path))
    nested = spark.read.parquet(f"{tmp_path}/catalog_health").collect()
    assert {(loc.location_id, e.endpoint_id) for h in nested for loc in h.locations for e in loc.upstream.endpoints} == {k for k in got if k[1]}
    assert all([loc["rank"] for loc in h.locations] == list(range(1, len(h.locations) + 1)) for h in nested)
