import base64
import random

from pyspark.sql import functions as F

from routefold.functions import env as envf
from routefold.functions.urls import parse_endpoint


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_endpoint_urls(spark):
    cases = ["http://10.0.0.1:80", "http://10.0.0.2:8080", "http://u:p@a_b:080/x?y=1", "http://a:70000",
             "http://:80", "http://a", "a:80", "http://a:", "http://a:4294967296", "http://[::1]:80",
             " http://a:80", "HTTP://A:00080#frag", None]
    got = _one(spark, [(c,) for c in cases], "url string", parse_endpoint(F.col("url")))
    by = dict(zip(cases, got))
    assert by["http://10.0.0.1:80"]["fingerprint"] == "4054948493"
    assert by["http://10.0.0.2:8080"]["fingerprint"] == "1761378795"
    assert by["http://u:p@a_b:080/x?y=1"]["url"] == "http://a_b:80"
    assert by["http://a:70000"]["valid"] and by["http://:80"]["valid"]
    assert by["http://a"]["reason"] == "missing_port"
    assert by["a:80"]["reason"] == "not_a_url"
    for bad in ["http://a:", "http://a:4294967296", "http://[::1]:80", " http://a:80"]:
        assert not by[bad]["valid"], bad
        assert by[bad]["url"] is None
    assert by["HTTP://A:00080#frag"]["url"] == "http://A:80"
    assert by[None]["reason"] == "null_url"


def _number(text):
    """The integer that a value holds between spaces and tabs, -1 if there is none of 64 bits."""
    text = text.strip(" \t")
    digits = text[1:] if text[:1] in "+-" else text
    return int(text) if digits.isascii() and digits.isdigit() and -2 ** 63 <= int(text) < 2 ** 63 else -1


def _values():
    """Invented variable values: numbers, words and mixtures, padded or not."""
    rng = random.Random(21)
    parts = ["", " ", "\t", "+", "-", "0", "7", "451", "9007", "4294967296", "18446744073709551616", "nO", "fAlSe", "NONE", "yes", "é"]
    return sorted({"".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(200)})


def test_env_typed_values(spark):
    values = _values()
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        envf.as_int(F.col("v")).alias("i"), envf.as_bool(F.col("v")).alias("b")).collect()
    assert [r.i for r in got] == [_number(v) for v in values]
    assert [r.b for r in got] == [v.strip(" \t").lower() not in ("", "0", "no", "false", "none") for v in values]


def test_env_ports_and_hosts(spark):
    rng = random.Random(22)
    rows = [None, []] + [[f"{rng.choice(['WEB_PORT', 'WEB_HOSTNAME', 'web_port', 'OTHER'])}={v}" for v in rng.choices(_values() + ["shop.test|", "|", "a|b|a"], k=3)]
                         + ["WITHOUT_VALUE"] for _ in range(150)]
    got = spark.createDataFrame([(r,) for r in rows], "env array<string>").select(
        envf.web_port(F.col("env")).alias("p"), envf.web_hosts(F.col("env")).alias("h")).collect()
    for row, r in zip(rows, got):
        env = dict(e.split("=", 1) for e in row or [] if "=" in e)
        port = _number(env.get("WEB_PORT", ""))
        assert r.p == (port % 2 ** 32 if port >= 1 else 80), row
        assert r.h == (env["WEB_HOSTNAME"].split("|") if "WEB_HOSTNAME" in env else []), row


def test_env_entries_last_wins(spark):
    df = spark.createDataFrame([(["A=1", "B=x=y", "A=2", "C"],)], "env array<string>")
    got = df.select(F.explode(envf.env_entries(F.col("env"))).alias("e")).select("e.key", "e.value").collect()
    assert sorted((r.key, r.value) for r in got) == [("A", "2"), ("B", "x=y")]
