import datetime as dt
import random
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from routefold.operators import folds, lifecycle, snapshots
from routefold.sources.route_files import parse_route_files

LOG = "seq long, op string, host string, url string"


def _log(spark, ops):
    rows = [(i, "add" if o[0] == "+" else "remove", "h", o[1:]) for i, o in enumerate(ops)]
    return spark.createDataFrame(rows, LOG).withColumn("ord", F.col("seq"))


def _bag_model(changes):
    state, ever = {}, set()
    for seq, op, host, url in sorted(changes):
        if op == "add":
            state.setdefault(host, []).append((seq, url))
            ever.add(host)
        elif host in state:
            state[host] = [(s, u) for s, u in state[host] if u != url]
    return {h: [u for _, u in sorted(v)] for h, v in state.items() if h in ever}


def test_bag_and_set_fold_table(spark):
    cases = [("+x +y +x".split(), ["x", "y", "x"], {"x", "y"}),
             ("+x +x -x".split(), [], set()),
             ("+x +y -x +x".split(), ["y", "x"], {"x", "y"}),
             ("-x".split(), None, None)]
    for ops, bag, sett in cases:
        log = _log(spark, ops).withColumn("url", F.concat(F.lit("http://"), "url", F.lit(":1")))
        lists = {r.host: [u[7:-2] for u in r.endpoints] for r in folds.host_lists(log).collect()}
        if bag is None:
            assert lists == {}
        else:
            assert lists == {"h": bag}
            got_set = {r.url[7:-2] for r in folds.set_fold(log).collect()}
            assert got_set == sett


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["add", "remove"]), st.sampled_from(["a", "b", ""]),
                          st.sampled_from(["u1", "u2", "u3"])), max_size=25))
def test_bag_fold_matches_sequential_model(spark, ops):
    rows = [(i, op, h, u) for i, (op, h, u) in enumerate(ops)]
    random.shuffle(rows)  # physical order must not matter
    df = spark.createDataFrame(rows, LOG).withColumn("ord", F.col("seq")).repartition(3)
    got = {r.host: r.endpoints for r in folds.host_lists(df).collect()}
    assert got == _bag_model(rows)


def _events(spark, rows):
    return spark.createDataFrame(rows, "seq long, id string, status string, event_time timestamp")


def _ins(spark, rows):
    return spark.createDataFrame(rows, "container_id string, observed_at timestamp, name string, image string, "
                                       "running boolean, ip string, env array<string>")


def test_lifecycle_cases(spark):
    t = lambda s: dt.datetime(2026, 3, 2, 0, 0, s, tzinfo=dt.timezone.utc)
    env = ["WEB_HOSTNAME=h"]
    ins = _ins(spark, [("c1", t(0), "n", "i", True, "1.1.1.1", env), ("c2", t(0), "n", "i", True, "1.1.1.1", env),
                       ("c3", t(0), "n", "i", True, "1.1.1.1", env), ("c3", t(15), "n", "i", True, "2.2.2.2", env),
                       ("c5", t(0), "n", "i", True, "1.1.1.1", env)])
    ev = _events(spark, [
        (1, "c1", "start", t(1)), (2, "c1", "kill", t(2)), (3, "c1", "die", t(3)), (4, "c1", "stop", t(4)),
        (5, "c2", "start", t(1)), (6, "c2", "restart", t(2)), (7, "c2", "die", t(3)),
        (8, "c3", "start", t(10)), (9, "c3", "restart", t(20)), (10, "c3", "die", t(30)),
        (11, "c4", "start", t(1)), (12, "c4", "die", t(2)),
        (13, "c5", "create", t(1)), (14, "c5", "pause", t(2)), (15, "c5", "destroy", t(3)), (16, "c5", "die", t(4)),
    ])
    got = sorted((r.seq, r.op, r.url) for r in lifecycle.lifecycle_changes(ev, ins).collect())
    x, y = "http://1.1.1.1:80", "http://2.2.2.2:80"
    assert got == [(1, "add", x), (2, "remove", x), (5, "add", x), (6, "add", x), (7, "remove", x),
                   (8, "add", x), (9, "add", y), (10, "remove", y)]


def test_route_file_versions(spark):
    w = lambda d: dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc)
    # made-up route files for the test, including deliberately broken CSV
    rows = [("f", 1, w(2), "a,http://x:1,http://y:2\r\nb\n\nc,bad,http://z:3\n"),
            ("f", 2, w(3), 'a,"http://y:2"\n'),
            ("f", 3, w(4), 'a,"http://y:2\n'),
            ("g", 1, w(2), None), ("g", 2, w(3), 'q,"http://k:1,x",http://m:2\n'),
            ("g", 2, w(3), 'q,"http://k:1,x",http://m:2\n'), ("g", 3, w(4), 'q,ab"c,http://m:2')]
    df = spark.createDataFrame(rows, "path string, version long, written_at timestamp, body string")
    p = parse_route_files(df)
    snap = sorted((r.path, r.version, r.line, r.pos, r.host, r.url) for r in p["snapshots"].collect())
    assert snap == [("f", 1, 1, 1, "a", "http://x:1"), ("f", 1, 1, 2, "a", "http://y:2"),
                    ("f", 1, 3, 2, "c", "http://z:3"), ("f", 2, 1, 1, "a", "http://y:2"),
                    ("g", 2, 1, 2, "q", "http://m:2")]
    readable = {(r.path, r.version): r.readable for r in p["versions"].collect()}
    assert readable == {("f", 1): True, ("f", 2): True, ("f", 3): False, ("g", 1): False, ("g", 2): True,
                        ("g", 3): False}
    reasons = sorted((r.path, r.version, r.reason) for r in p["rejects"].collect())
    assert ("f", 1, "not_a_url") in reasons and ("f", 3, "csv_syntax_error") in reasons
    assert ("g", 1, "unreadable_version") in reasons and ("g", 3, "csv_syntax_error") in reasons
    ch = snapshots.snapshot_changes(p["versions"], p["snapshots"])
    f_changes = sorted((r.version, r.phase, r.op, r.host, r.url) for r in ch.filter("path = 'f'").collect())
    assert f_changes == [(1, 1, "add", "a", "http://x:1"), (1, 1, "add", "a", "http://y:2"),
                         (1, 1, "add", "c", "http://z:3"),
                         (2, 0, "remove", "a", "http://x:1"), (2, 0, "remove", "a", "http://y:2"),
                         (2, 0, "remove", "c", "http://z:3"), (2, 1, "add", "a", "http://y:2"),
                         (3, 0, "remove", "a", "http://y:2")]
    lists = {r.host: r.endpoints for r in folds.host_lists(ch.filter("path = 'f'")).collect()}
    assert lists == {"a": [], "c": []}


def _go_like_csv(body):
    """A character-level RFC 4180 reader used as the brute-force model (None on syntax error)."""
    if body is None:
        return None
    text = body.replace("\r\n", "\n")
    records, i, n = [], 0, len(text)
    while i < n:
        if text[i] == "\n":          # blank line
            i += 1
            continue
        fields = []
        while True:
            if i < n and text[i] == '"':
                i += 1
                buf = []
                while True:
                    if i >= n:
                        return None
                    if text[i] == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    buf.append(text[i])
                    i += 1
                fields.append("".join(buf))
                if i < n and text[i] not in ",\n":
                    return None
            else:
                j = i
                while j < n and text[j] not in ",\n":
                    if text[j] == '"':
                        return None
                    j += 1
                fields.append(text[i:j])
                i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            i += 1   # line end or end of input
            break
        records.append(fields)
    return records


def test_csv_parsing_matches_brute_force(spark, sf001):
    import pandas as pd
    import os
    rf = pd.read_parquet(os.path.join(sf001, "route_files.parquet")).drop_duplicates(["path", "version"])
    # made-up odd bodies for the test
    extra = ["a,http://x:1,\n", 'a,"http://x:1\nb",http://y:2\r\nc', "h,\r,x\n\n\nq", "", "\n\n", '"a""b",c']
    rows = [(r.path, int(r.version), r.written_at.to_pydatetime(), r.body) for r in rf.itertuples()]
    rows += [(f"/x/{i}", 1, rows[0][2], b) for i, b in enumerate(extra)]
    df = spark.createDataFrame(rows, "path string, version long, written_at timestamp, body string")
    p = parse_route_files(df)
    got = sorted((r.path, r.version, r.line, r.pos, r.host, r.raw) for r in p["fields"].collect())
    readable = {(r.path, r.version): r.readable for r in p["versions"].collect()}
    exp, exp_readable = [], {}
    for path, version, _, body in rows:
        recs = _go_like_csv(body)
        exp_readable[(path, version)] = recs is not None
        for li, rec in enumerate(recs or [], start=1):
            for pos, raw in enumerate(rec[1:], start=1):
                exp.append((path, version, li, pos, rec[0], raw))
    assert readable == exp_readable
    assert got == sorted(exp)


def test_unreadable_version_keep_mode_and_html(spark):
    from routefold.operators import layouts
    w = lambda d: dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc)
    # made-up versions for the test; version 2 is deliberately broken CSV
    rows = [("f", 1, w(2), "a,http://x:1\n"), ("f", 2, w(3), 'a,"broken\n'), ("f", 3, w(4), "a,http://x:1\n")]
    p = parse_route_files(spark.createDataFrame(rows, "path string, version long, written_at timestamp, body string"))
    keep = snapshots.snapshot_changes(p["versions"], p["snapshots"], on_error="keep")
    assert sorted((r.version, r.op) for r in keep.collect()) == [(1, "add"), (3, "add"), (3, "remove")]
    retract = snapshots.snapshot_changes(p["versions"], p["snapshots"])
    assert sorted((r.version, r.op) for r in retract.collect()) == [(1, "add"), (2, "remove"), (3, "add")]
    lists = spark.createDataFrame([("<b>", ["http://a:1"])], "host string, endpoints array<string>")
    assert layouts.status_report_html(lists).first().html == \
        "<li>&lt;b&gt;\n<ul>\n<li>http://a:1</li>\n</ul>\n</li>\n"


def test_route_history_and_probes(spark):
    t = lambda h: dt.datetime(2026, 3, 2, h, tzinfo=dt.timezone.utc)
    rows = [(1, "add", "h", "u", t(1)), (2, "add", "h", "u", t(2)), (3, "remove", "h", "u", t(3)),
            (4, "remove", "h", "u", t(4)), (5, "add", "h", "u", t(5)), (6, "remove", "g", "v", t(6))]
    df = spark.createDataFrame(rows, "seq long, op string, host string, url string, ts timestamp") \
        .withColumn("ord", F.col("seq"))
    h = sorted((r.valid_from, r.valid_to, r.opened_ord) for r in
               folds.route_history(df, F.floor(F.col("seq") / 2)).collect())
    naive = lambda x: x.replace(tzinfo=None) if x else None
    assert [(naive(a), naive(b), o) for a, b, o in h] == [(naive(t(1)), naive(t(3)), 1), (naive(t(5)), None, 5)]
    hist = folds.route_history(df, F.floor(F.col("seq") / 2))
    probes = [t(0), t(2), t(3), t(9)]
    got = sorted((naive(r.probe), r.host) for r in folds.routes_at(hist, probes).collect())
    assert got == [(naive(t(2)), "h"), (naive(t(9)), "h")]


def test_reload_diff_and_mutations(spark):
    from routefold.operators import layouts
    w = lambda d: dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc)
    rows = [("f", 1, w(2), "a,http://x:1,http://x:1,http://y:2\n"), ("f", 2, w(3), "a,http://x:1,http://z:3\n")]
    p = parse_route_files(spark.createDataFrame(rows, "path string, version long, written_at timestamp, body string"))
    d = sorted((r.version, r.url, r.change, r.n) for r in snapshots.reload_diff(p["versions"], p["snapshots"]).collect())
    assert d == [(2, "http://x:1", "kept", 1), (2, "http://x:1", "removed", 1), (2, "http://y:2", "removed", 1),
                 (2, "http://z:3", "added", 1)]
    log = spark.createDataFrame([(1, "remove", "h", "http://a:1"), (2, "add", "h", "http://a:1"),
                                 (3, "add", "h", "http://b:2"), (4, "remove", "h", "http://a:1")],
                                "seq long, op string, host string, url string").withColumn("ord", F.col("seq"))
    m = sorted((r.ord, r.step, r.command, r.value) for r in layouts.list_mutations(log).collect())
    assert m == [(2, 0, "create", "h"), (2, 1, "append", "http://a:1"), (3, 0, "append", "http://b:2"),
                 (4, 0, "remove_all", "http://a:1")]
    c = [(r.ord, r.command) for r in layouts.catalog_mutations(log).orderBy("ord", "step").collect()]
    assert c[:4] == [(1, "delete_endpoint"), (2, "upsert_host"), (2, "upsert_upstream"), (2, "upsert_location")]


def test_route_file_folder_reader(spark, tmp_path):
    from routefold.sources.route_files import read_route_file_folder
    (tmp_path / "routes.csv.v1").write_text("a,http://x:1\n")
    (tmp_path / "routes.csv.v2").write_text("a,http://y:2\n")
    rf = read_route_file_folder(spark, str(tmp_path))
    got = sorted((r.path.rsplit("/", 1)[-1], r.version) for r in rf.collect())
    assert got == [("routes.csv", 1), ("routes.csv", 2)]
    p = parse_route_files(rf)
    ch = snapshots.snapshot_changes(p["versions"], p["snapshots"])
    assert sorted((r.version, r.op, r.url) for r in ch.collect()) == [
        (1, "add", "http://x:1"), (2, "add", "http://y:2"), (2, "remove", "http://x:1")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["add", "remove"]), st.sampled_from(["a", ""]),
                          st.sampled_from(["http://u:1", "u:1", "ftp://v:2"])), max_size=25))
def test_set_fold_matches_sequential_model(spark, ops):
    rows = [(i, op, h, u) for i, (op, h, u) in enumerate(ops)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, LOG).withColumn("ord", F.col("seq")).repartition(3)
    state = {}
    for seq, op, h, u in sorted(rows):
        if h == "" or not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", u):
            continue    # refused: empty host or no scheme
        state[(h, u)] = (op, seq)
    exp = {k: s for k, (op, s) in state.items() if op == "add"}
    got = {(r.host, r.url): r.last_ord for r in folds.set_fold(df).collect()}
    assert got == exp


def test_diff_routes(spark):
    old = spark.createDataFrame([("h", "a", 2), ("h", "b", 1)], "host string, url string, copies long")
    new = spark.createDataFrame([("h", "a", 1), ("h", "c", 3)], "host string, url string, copies long")
    got = sorted((r.url, r.change, r.n) for r in snapshots.diff_routes(old, new).collect())
    assert got == [("a", "kept", 1), ("a", "removed", 1), ("b", "removed", 1), ("c", "added", 3)]


def test_merged_log_numbers_every_change(spark, sf001):
    from routefold.plans import routing
    files = routing.route_file_changes(spark, sf001).count()
    containers = routing.container_route_changes(spark, sf001).count()
    numbers = sorted(r.n for r in routing.merge_change_logs(spark, sf001).select("n").collect())
    assert numbers == list(range(1, files + containers + 1))


def test_route_file_with_a_very_long_line(spark):
    from routefold.sources import route_files
    import datetime as dt
    body = "long.test," + ",".join(f"http://10.0.{i // 250}.{i % 250}:80" for i in range(20_000)) + "\n"
    df = spark.createDataFrame([("p", 1, dt.datetime(2026, 3, 2), body)], "path string, version long, written_at timestamp, body string")
    assert route_files.parse_route_files(df)["snapshots"].count() == 20_000
