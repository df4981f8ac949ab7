import datetime as dt
import json

from pyspark.sql import functions as F

from routefold.operators import layouts
from routefold.sources import catalog as cat

KV = "modified_index long, action string, key string, value string, ttl long, expiration timestamp"


def _kv(spark, rows):
    return spark.createDataFrame([r + (None, None) if len(r) == 4 else r for r in rows], KV)


def test_decode_catalog_log(spark):
    rows = [(1, "create", "/proxy/hosts/h1", "{}"), (2, "set", "/proxy/hosts/h1/options", "{}"),
            (3, "set", "/proxy/hosts/h1/keypair", "k"), (4, "create", "/proxy/hosts/h1/listeners/l1", "{}"),
            (5, "create", "/proxy/hosts/h1/locations/a", "{}"), (6, "set", "/proxy/hosts/h1/locations/a/upstream", "u1"),
            (7, "set", "/proxy/hosts/h1/locations/a/path", "/x"), (8, "set", "/proxy/hosts/h1/locations/a/options", "{}"),
            (9, "create", "/proxy/upstreams/u1", "{}"), (10, "set", "/proxy/upstreams/u1/endpoints/e1", "http://a:1"),
            (11, "expire", "/proxy/upstreams/u1/endpoints/e1", None), (12, "set", "/proxy/upstreams/u1/options", "{}"),
            (13, "create", "/proxy/hosts/h1/locations/a/middlewares/rl/r1", "{}"),
            (14, "set", "/proxy/hosts/h1/locations/a/middlewares/rl/r1", "{}"),
            (15, "compareAndSwap", "/proxy/hosts/h1/locations/a/options", "{}"), (16, "create", "/other/x", "1"),
            (16, "create", "/other/x", "1"), (17, "delete", "/proxy/hosts/h1", None)]
    got = {r.modified_index: (r.kind, r.change, r.host, r.location, r.upstream, r.endpoint)
           for r in cat.decode_catalog_log(_kv(spark, rows)).collect()}
    assert got[1] == ("host", "added", "h1", None, None, None)
    assert got[2] == ("host", "added", "h1", None, None, None)
    assert got[3][:2] == ("keypair", "added") and got[4][:2] == ("listener", "added")
    assert got[5] == ("location", "added", "h1", "a", None, None)
    assert got[6][:2] == ("location_upstream", "updated") and got[7][:2] == ("location_path", "updated")
    assert got[8][:2] == ("location_options", "updated") and got[9][:2] == ("upstream", "added")
    assert got[10] == ("endpoint", "added", None, None, "u1", "e1")
    assert got[11][:2] == ("endpoint", "deleted") and got[12][:2] == ("upstream_options", "updated")
    assert got[13][:2] == ("middleware", "added") and got[14][:2] == ("middleware", "updated")
    assert 15 not in got and 16 not in got
    assert got[17][:2] == ("host", "deleted")


def test_state_audit_and_leases(spark):
    t = lambda s: dt.datetime(2026, 3, 3, 12, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    rows = [(1, "create", "/proxy/hosts/h1", "{}", None, None),
            (2, "create", "/proxy/hosts/h1/locations/a", '{"Upstream": "u1"}', None, None),
            (3, "create", "/proxy/hosts/h2/locations/b", '{"Upstream": "u9"}', None, None),
            (4, "create", "/proxy/upstreams/u1", "{}", None, None), (5, "create", "/proxy/upstreams/u2", "{}", None, None),
            (6, "set", "/proxy/upstreams/u1/endpoints/e1", "http://a:1", 30, t(10)),
            (7, "set", "/proxy/upstreams/u1/endpoints/e2", "http://a:1", 5, t(-1)),
            (8, "set", "/proxy/upstreams/u3/endpoints/e3", "http://b:1", 30, t(0)),
            (9, "set", "/proxy/upstreams/u1/endpoints/e1", "http://a:1", 30, t(40)),
            (10, "delete", "/proxy/hosts/h3", None, None, None)]
    kv = _kv(spark, rows)
    state = {r.name: r.kind for r in cat.catalog_state(kv).collect()}
    assert state["hosts/h1"] == "host" and state["hosts/h1/locations/a"] == "location" and "hosts/h3" not in state
    found = {(r.kind, r.subject) for r in cat.audit_catalog(kv).collect()}
    assert ("location_without_host", "h2/b") in found and ("location_without_upstream", "h2/b") in found
    assert ("upstream_in_use", "u1") in found and ("upstream_unused", "u2") in found
    assert ("endpoint_without_upstream", "u3/e3") in found and ("duplicate_endpoint_url", "u1/http://a:1") in found
    alive = {(r.upstream, r.endpoint) for r in cat.live_leases(kv, F.lit(t(0)).cast("timestamp")).collect()}
    # e1 renewed at -20 s with 30 s TTL (expires +10); e2 expired; e3 expires exactly at the instant
    assert alive == {("u1", "e1")}


def test_list_store_and_host_docs(spark):
    ls = spark.createDataFrame([("frontend:a", ["A", "http://1.1.1.1:80", "bad", "http://x:1/p"]),
                                ("frontend:e", []), ("frontend:o", ["o"]), ("dead:x", ["x", "http://y:1"])],
                               "key string, items array<string>")
    p = cat.parse_list_store(ls)
    assert sorted((r.host, r.pos, r.url) for r in p["routes"].collect()) == [("A", 1, "http://1.1.1.1:80"),
                                                                              ("A", 3, "http://x:1")]
    assert sorted(r.host for r in p["hosts"].collect()) == ["A", "o"]
    assert [r.raw for r in p["rejects"].collect()] == ["bad"]
    # made-up host documents for the test; n4 is deliberately truncated
    docs = spark.createDataFrame([
        ("n1", '{"Name": "n1", "Locations": [{"Hostname": "h1", "Upstream": {"Id": "u", "Endpoints": '
               '[{"Id": "e1", "Url": "http://a:1"}, {"Id": "e2", "Url": "nope"}]}}, '
               '{"Hostname": "h2", "Upstream": {"Endpoints": [{"Id": "e3", "Url": "http://b:2"}]}}]}'),
        ("n2", '{"Name": "n2"}'), ("n3", '{"Name": "n3", "Locations": []}'), ("n4", '{"Name": "n4", "Locat')],
        "name string, body string")
    p = cat.parse_host_docs(docs)
    assert [(r.name, r.host, r.pos, r.endpoint_id, r.url) for r in p["routes"].collect()] == \
        [("n1", "h1", 0, "e1", "http://a:1")]
    assert sorted(r.name for r in p["hosts"].collect()) == ["n1"]
    assert sorted((r.name, r.reason) for r in p["rejects"].collect()) == [("n1", "not_a_url"),
                                                                           ("n4", "invalid_document")]


def test_layouts(spark):
    lists = spark.createDataFrame([("a", ["http://10.0.0.1:80", "http://10.0.0.1:80"]), ("d", [])],
                                  "host string, endpoints array<string>")
    rep = {r.host: r.report for r in layouts.status_report(lists).collect()}
    assert rep["d"] == "[]"
    assert rep["a"] == ('[{"Scheme":"http","Address":"10.0.0.1","Port":80},'
                        '{"Scheme":"http","Address":"10.0.0.1","Port":80}]')
    rows = {r.key: r.items for r in layouts.list_layout(lists).collect()}
    assert rows == {"frontend:a": ["a", "http://10.0.0.1:80", "http://10.0.0.1:80"], "frontend:d": ["d"]}
    sets = spark.createDataFrame([("a", "http://10.0.0.1:80")], "host string, url string") \
        .withColumn("endpoint_id", F.concat(F.col("host"), F.lit("_ep_"), F.crc32("url").cast("string")))
    r = layouts.catalog_layout(sets).first()
    assert (r.upstream_id, r.location_id, r.path, r.endpoint_id) == ("a_up", "a_loc", "/.*", "a_ep_4054948493")
    tables = layouts.catalog_tables(layouts.catalog_layout(sets), lists.select("host"))
    assert {k: t.count() for k, t in tables.items()} == {"hosts": 2, "locations": 2, "upstreams": 2, "endpoints": 1}


def test_feed_json_reader(spark, tmp_path):
    from routefold.sources.container_feed import clean_feed, read_feed_json
    # invented feed lines: a broken line, a blank one and a zero time
    def line(seconds, **event):
        return json.dumps(event | {"time": seconds})

    day = 1_772_409_600
    (tmp_path / "a.json").write_text("\n".join([
        line(day + 5, status="start", id="web-7", **{"from": "shop/web:4"}), "{broken", "",
        line(day + 9, status="oom", id="web-7", **{"from": "shop/web:4"}),
        line(day + 9, status="die", id="web-7", **{"from": "shop/web:4"})]) + "\n")
    (tmp_path / "b.json").write_text(line(0, status="start", id="job-1") + "\n")
    ev = read_feed_json(spark, str(tmp_path))
    rows = sorted((r.seq, r.status, r.id, r.image) for r in ev.collect())
    assert rows == [(1, "start", "web-7", "shop/web:4"), (2, "oom", "web-7", "shop/web:4"),
                    (3, "die", "web-7", "shop/web:4"), (4, "start", "job-1", None)]
    assert sorted(r.status for r in clean_feed(ev).collect()) == ["die", "oom", "start"]
