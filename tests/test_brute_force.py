"""End-to-end jobs against sequential models written in plain Python over the same tables."""
import datetime as dt
import os
import re

import pandas as pd
import pytest

from routefold.plans import routing, upkeep

R = pd.Timestamp("2026-03-05 00:00:00", tz="UTC")


def _env(env):
    m = {}
    for e in env if env is not None else []:
        if "=" in e:
            k, v = e.split("=", 1)
            m[k] = v
    return m


def _payload(row):
    m = _env(row["env"])
    hosts = m["WEB_HOSTNAME"].split("|") if "WEB_HOSTNAME" in m else []
    port = 80
    if "WEB_PORT" in m:
        t = m["WEB_PORT"].strip(" \t")
        n = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -2 ** 63 <= int(t) < 2 ** 63 else -1
        port = 80 if n < 1 else n % 2 ** 32
    return hosts, f"http://{row['ip']}:{port}"


def _clean(ev):
    ev = ev[ev.time != 0].sort_values("seq").drop_duplicates("seq")
    return ev.drop_duplicates(["id", "status", "time"], keep="first")


def _lifecycle(ev, ins, initial=None):
    """Sequential model: (seq, pos, op, host, url, ts) in seq order per container."""
    by_c = {c: g.sort_values(["observed_at", "ip"]) for c, g in ins.groupby("container_id")}
    out = []
    for cid, g in ev.groupby("id"):
        prev = ("add", initial[cid]) if initial and cid in initial else None
        for r in g.sort_values("seq").itertuples():
            ts = pd.Timestamp(r.time, unit="s", tz="UTC")
            if r.status in ("start", "restart"):
                gi = by_c.get(cid)
                cand = gi[gi.observed_at <= ts] if gi is not None else []
                if len(cand) == 0:
                    continue
                pl = _payload(cand.iloc[-1])
                out += [(r.seq, i, "add", h, pl[1], ts) for i, h in enumerate(pl[0])]
                prev = ("add", pl)
            elif r.status in ("die", "stop", "kill"):
                if prev is not None and prev[0] == "add":
                    out += [(r.seq, i, "remove", h, prev[1][1], ts) for i, h in enumerate(prev[1][0])]
                prev = ("remove", None)
    return out


def _fold(log):
    """Bag fold of (order, op, host, url, tag) rows: {(host, url): (copies, tag of latest add)}."""
    state = {}
    for _, op, host, url, tag in sorted(log, key=lambda x: x[0]):
        if op == "add":
            state.setdefault((host, url), []).append(tag)
        else:
            state.pop((host, url), None)
    return {k: (len(v), v[-1]) for k, v in state.items() if v}


@pytest.fixture(scope="module")
def tables(sf001):
    ev = pd.read_parquet(os.path.join(sf001, "container_events.parquet"))
    ins = pd.read_parquet(os.path.join(sf001, "inspections.parquet"))
    return _clean(ev), ins


def _file_log(spark, sf001):
    ch = routing.file_changes(spark, sf001).select("ts", "path", "version", "phase", "line", "pos", "op", "host", "url")
    df = ch.toPandas()
    df["ts"] = pd.to_datetime(df["ts"]).dt.tz_localize("UTC")   # the test session runs in UTC
    return df


def test_merged_routes_match_model(spark, sf001, tables):
    ev, ins = tables
    log = [((ts, 0, seq, "", 0, 0, 0, pos), op, h, u, "container") for seq, pos, op, h, u, ts in _lifecycle(ev, ins)]
    for r in _file_log(spark, sf001).itertuples():
        log.append(((r.ts, 1, 0, r.path, r.version, r.phase, r.line, r.pos), r.op, r.host, r.url, "file"))
    exp = _fold(log)
    got = {(r.host, r.url): (r.copies, r.source) for r in routing.merged_routes_now(spark, sf001).collect()}
    assert got == exp


def test_full_refresh_matches_model(spark, sf001, tables):
    ev, ins = tables
    listing = {}
    for cid, g in ins[ins.observed_at <= R].groupby("container_id"):
        top = g.sort_values(["observed_at", "ip"]).iloc[-1]
        if top["running"]:
            listing[cid] = _payload(top)
    log = []
    for cid, (hosts, url) in listing.items():
        log += [((0, cid, i), "add", h, url, "") for i, h in enumerate(hosts)]
    fl = _file_log(spark, sf001)
    vers = spark.read.parquet(os.path.join(sf001, "route_files.parquet")).select("path", "version", "written_at") \
        .dropDuplicates().toPandas()
    vers["written_at"] = pd.to_datetime(vers["written_at"]).dt.tz_localize("UTC")
    base = vers[vers.written_at <= R].groupby("path").version.max()
    adds = fl[(fl.op == "add")]
    for r in adds.itertuples():
        if base.get(r.path) == r.version:
            log.append(((1, r.path, r.line * 100000 + r.pos), "add", r.host, r.url, ""))
    later_c = _lifecycle(ev[ev.time > int(R.timestamp())], ins, initial=listing)
    for seq, pos, op, h, u, ts in later_c:
        log.append(((2, (ts, 0, seq, "", 0, 0, 0, pos)), op, h, u, ""))
    for r in fl[fl.ts > R].itertuples():
        log.append(((2, (r.ts, 1, 0, r.path, r.version, r.phase, r.line, r.pos)), r.op, r.host, r.url, ""))
    exp = {k: v[0] for k, v in _fold(log).items()}
    got = {(r.host, r.url): r.copies for r in routing.full_refresh_routes(spark, sf001).collect()}
    assert got == exp


def test_feed_quality_counts(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "container_events.parquet"))
    nz = raw[raw.time != 0]
    seqs = nz.drop_duplicates("seq")
    events = seqs.drop_duplicates(["id", "status", "time"])
    exp = {"rows_read": len(raw), "zero_time_dropped": int((raw.time == 0).sum()),
           "copies_dropped": len(nz) - len(seqs), "replays_dropped": len(seqs) - len(events),
           "events_kept": len(events)}
    got = {r.metric: r.n for r in routing.container_feed_quality(spark, sf001).collect()}
    assert got == exp


def test_container_changes_and_routes_match_model(spark, sf001, tables):
    ev, ins = tables
    model = _lifecycle(ev, ins)
    got = sorted((r.seq, r.pos, r.op, r.host, r.url) for r in routing.container_route_changes(spark, sf001).collect())
    assert got == sorted((s, p, o, h, u) for s, p, o, h, u, _ in model)
    state = {}
    for s, p, o, h, u, _ in sorted(model):
        if o == "add":
            state.setdefault(h, []).append((s, p, u))
        else:
            state[h] = [x for x in state.get(h, []) if x[2] != u]
    lists = {r.host: r.endpoints for r in routing.host_endpoint_lists(spark, sf001).collect()}
    assert lists == {h: [u for _, _, u in v] for h, v in state.items()}
    routes = {(r.host, r.url): (r.copies, r.first_seq) for r in routing.container_routes_now(spark, sf001).collect()}
    exp = {}
    for h, v in state.items():
        for s, _, u in v:
            c, f = exp.get((h, u), (0, s))
            exp[(h, u)] = (c + 1, min(f, s))
    assert routes == exp


def _live(ev, ins):
    """{id: (ip, hosts, url)} of containers whose last kept event is an add."""
    by_c, live = {c: g.sort_values(["observed_at", "ip"]) for c, g in ins.groupby("container_id")}, {}
    for r in ev.sort_values("seq").itertuples():
        if r.status in ("start", "restart") and r.id in by_c:
            seen = by_c[r.id][by_c[r.id].observed_at <= pd.Timestamp(r.time, unit="s", tz="UTC")]
            if len(seen):
                live[r.id] = (seen.iloc[-1]["ip"], *_payload(seen.iloc[-1]))
        elif r.status in ("die", "stop", "kill"):
            live.pop(r.id, None)
    return live


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_misdirected_routes_match_model(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    live = _live(_clean(pd.read_parquet(f"{d}/container_events.parquet")), pd.read_parquet(f"{d}/inspections.parquet"))
    expected = {}
    for r in routing.merged_routes_now(spark, d).filter("source = 'container'").collect():
        address = r.url.split("://", 1)[1].rpartition(":")[0]
        if not address or not any(url == r.url and r.host in hosts for _, hosts, url in live.values()):
            holders = sorted(i for i, (ip, _, _) in live.items() if address and ip == address)
            expected[r.host, r.url] = (r.copies, "taken" if holders else "dead", holders)
    got = upkeep.misdirected_routes(spark, d).collect()
    assert len(got) == len(expected) and {(r.host, r.url): tuple(r)[2:] for r in got} == expected and len(got) > 3
