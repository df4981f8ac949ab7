"""Jobs on routing store upkeep against a model that applies every change in order."""
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from routefold.operators import folds, reconcile
from routefold.plans import routing, upkeep
from routefold.sources.tables import read_table

SCALES = ["sf0.01", "odd"]
_logs = {}


def _log(spark, d):
    """All merged changes in order, with the container behind each."""
    if d not in _logs:
        ids = {r.seq: (r.id, r.image) for r in routing.ingest_container_feed(spark, d).collect()}
        log = sorted(routing.merge_change_logs(spark, d).collect(), key=lambda r: r.n)
        _logs[d] = [(r, *ids.get(r.seq, (None, None))) for r in log]
    return _logs[d]


@pytest.mark.parametrize("scale", SCALES)
def test_provenance_of_every_copy(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    copies, latest = defaultdict(list), {}
    for r, container, image in _log(spark, d):
        if r.source == "container":
            latest[container] = max(latest.get(container, 0), r.seq)
        if r.op == "add":
            copies[r.host, r.url].append((r, container, image))
        else:
            copies[r.host, r.url] = []
    expected = {r.n: (r.n, r.host, r.url, r.source, r.ts, container, image, r.path, r.version, r.line,
                      container is not None and latest[container] > r.seq)
                for rows in copies.values() for r, container, image in rows}
    got = upkeep.route_provenance(spark, d).collect()
    assert len(got) == len(expected) and {r.n: tuple(r) for r in got} == expected
    assert {r.stale for r in got} == {True, False}


def _outages(log):
    """(host, started) to (ended, source, container_id, path, version), from (ts, op, host, url, cause) in order."""
    copies, served, running, cause, out = defaultdict(Counter), set(), {}, {}, {}

    def judge(now, hosts):
        for h in hosts:
            if copies[h].total():
                served.add(h)
                if h in running:
                    out[h, running.pop(h)][0] = now
            elif h in served:
                served.remove(h)
                running[h] = now
                out[h, now] = [None, *cause[h]]

    now, touched = None, set()
    for ts, op, host, url, why in log:
        if ts != now:
            judge(now, touched)
            now, touched = ts, set()
        touched.add(host)
        if op == "add":
            copies[host][url] += 1
        elif copies[host].pop(url, 0):
            cause[host] = why
    judge(now, touched)
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_host_outages(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = _outages([(r.ts, r.op, r.host, r.url, (r.source, container, r.path, r.version)) for r, container, _ in _log(spark, d)])
    got = upkeep.host_outages(spark, d).collect()
    assert len(got) == len(expected) and {(r.host, r.started): tuple(r)[2:] for r in got} == expected
    assert {r.ended is None for r in got} == {True, False}


def test_outages_of_changes_at_one_instant(spark):
    t = [dt.datetime(2026, 3, 2, 0, i) for i in range(6)]
    log = [(t[0], "add", "a", "u"), (t[0], "add", "a", "v"), (t[1], "remove", "a", "u"), (t[2], "remove", "a", "v"), (t[2], "remove", "a", "w"),
           (t[3], "add", "a", "u"), (t[4], "remove", "a", "u"), (t[4], "add", "a", "u"), (t[5], "remove", "a", "u"),
           (t[0], "remove", "", "u"), (t[1], "add", "", "u"), (t[1], "remove", "", "u"), (t[2], "add", "", "u"), (t[3], "remove", "", "u")]
    rows = [(i, *r, f"change {i}") for i, r in enumerate(log)]
    df = spark.createDataFrame(rows, "ord long, ts timestamp, op string, host string, url string, why string")
    in_order = sorted((ts, i, op, host, url, why) for i, ts, op, host, url, why in rows)
    expected = _outages([(ts, op, host, url, (why,)) for ts, _, op, host, url, why in in_order])
    for minutes in (1, 100):
        got = folds.host_outages(df, F.floor(F.unix_seconds("ts") / (60 * minutes)), "why").collect()
        assert {(r.host, r.started): tuple(r)[2:] for r in got} == expected and len(got) == 3


def _apply(plan, lists):
    """The stored lists after all writes of ``plan``."""
    for r in sorted(plan, key=lambda r: reconcile.COMMANDS.index(r.command)):
        if r.command == "drop":
            del lists[r.host]
        elif r.command == "create":
            assert r.host not in lists
            lists[r.host] = [r.host]
        elif r.command == "remove":
            head, *urls = lists[r.host]
            assert urls.count(r.url) == r.times
            lists[r.host] = [head, *(u for u in urls if u != r.url)]
        else:
            lists[r.host] = lists[r.host] + [r.url] * r.times
    return {h: (items[0], Counter(items[1:])) for h, items in lists.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_reconcile_plan_leaves_the_wanted_lists(spark, data_root, scale, tmp_path):
    d = f"{data_root}/{scale}"
    wanted = defaultdict(Counter)
    for r, _, _ in _log(spark, d):
        if r.op == "add":
            wanted[r.host][r.url] += 1
        elif r.host in wanted:
            wanted[r.host].pop(r.url, None)
    lists = {r.key.removeprefix("frontend:"): r["items"] for r in read_table(spark, d, "list_store").collect() if r.key.startswith("frontend:")}
    upkeep.run_store_reconcile_plan(spark, d, str(tmp_path))
    plan = spark.read.parquet(f"{tmp_path}/store_plan").collect()
    assert _apply(plan, lists) == {h: (h, urls) for h, urls in wanted.items()}
    assert all(r.step == reconcile.COMMANDS.index(r.command) for r in plan) and {r.command for r in plan} >= {"drop", "create"}


def test_reconcile_writes_no_more_than_needed(spark):
    lists = spark.createDataFrame([("same", ["same", "u", "u"]), ("less", ["less", "u", "u", "u", "v"]), ("more", ["more", "u"]), ("empty", []),
                                   ("Case", ["case", "u"]), ("gone", ["gone", "u"])], "host string, items array<string>")
    routes = [("same", "u", 2), ("less", "u", 1), ("less", "v", 1), ("more", "u", 3), ("more", "w", 1), ("Case", "u", 1)]
    hosts = spark.createDataFrame([(h,) for h in ("same", "less", "more", "empty", "Case", "new")], "host string")
    plan = reconcile.reconcile(hosts, spark.createDataFrame(routes, "host string, url string, copies long"), lists)
    assert sorted(map(tuple, plan.collect()), key=str) == sorted([
        ("less", "remove", "u", 3), ("less", "append", "u", 1), ("more", "append", "u", 2), ("more", "append", "w", 1),
        ("empty", "drop", None, 1), ("empty", "create", None, 1), ("Case", "drop", None, 1), ("Case", "create", None, 1),
        ("Case", "append", "u", 1), ("gone", "drop", None, 1), ("new", "create", None, 1)], key=str)
