"""Endpoint uptime against a walk through the log, on the tables and on an invented log with every odd case."""
import datetime as dt
import random

import pytest

from routefold.operators import leases
from routefold.plans import catalog
from routefold.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _micros(t):
    return None if t is None else round(t.timestamp() * 1_000_000)


def _periods(log):
    """Rows as (first_index, upstream, endpoint, started, ended, beats, url, closed_by, down_seconds)."""
    out, last = [], {}
    for r in sorted({r.modified_index: r for r in log}.values(), key=lambda r: r.modified_index):
        parts = r.key.split("/")
        if len(parts) < 5 or parts[-4] != "upstreams" or parts[-2] != "endpoints" or not parts[-1] or not parts[-3]:
            continue
        period = last.get(r.key)
        if r.action in ("create", "set") and (r.ttl or 0) >= 1 and r.expiration:
            written, until = _micros(r.expiration) - r.ttl * 1_000_000, _micros(r.expiration)
            if period is None or period["over"] or written >= period["row"][4]:
                if period:
                    period["row"][8] = max((written - period["row"][4]) // 1_000_000, 0)
                period = last[r.key] = {"over": False, "row": [r.modified_index, parts[-3], parts[-1], written, until, 0, None, "expiry", None]}
                out.append(period["row"])
            period["row"][4:7] = [until, period["row"][5] + 1, r.value]
        elif period and r.action in ("delete", "expire"):
            period["over"] = True
            if r.action == "delete":
                period["row"][7] = "delete"
    return sorted(map(tuple, out))


def _got(df):
    return sorted((r[0], r[1], r[2], _micros(r[3]), _micros(r[4]), *r[5:]) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_uptime_of_the_tables(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = _got(catalog.endpoint_uptime(spark, d))
    assert got == _periods(read_table(spark, d, "kv_log").collect()) and len(got) > 10


def test_uptime_across_ranges_of_the_log(spark, monkeypatch):
    monkeypatch.setattr(leases, "LOG_RANGE", 7)
    rng, rows, now = random.Random(4), [], T0
    for i in range(600):
        now += dt.timedelta(milliseconds=rng.choice([0, 500, 1000, 2000, 3500, 60_000]))
        action = rng.choice(["set"] * 8 + ["create", "delete", "expire", "update", "compareAndSwap"])
        ttl = rng.choice([0, 1, 2, 2, 3, None])
        until = now + dt.timedelta(seconds=ttl) if ttl is not None and rng.random() < 0.95 else None
        key = rng.choice(["/proxy/upstreams/u/endpoints/a", "/other/upstreams/u/endpoints/a", "/proxy/upstreams/u/endpoints/b", "/proxy/upstreams/u"])
        rows.append((i, action, key, rng.choice(["http://a:1", "not a url", None]), ttl, until))
    log = spark.createDataFrame(rows + rows[100:200], SCHEMAS["kv_log"])
    assert _got(leases.uptime(log.repartition(5))) == _periods(log.collect())
