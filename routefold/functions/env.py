"""Container environment (``KEY=VALUE`` array) parsing as Column expressions.

Entries split at the first ``=``; entries without ``=`` are ignored; when a key repeats, the
last entry wins. Integers are trimmed of spaces and tabs and read as signed 64-bit decimals
(-1 on failure); booleans are false for empty, ``0``, ``no``, ``false`` and ``none`` in any
case. ``WEB_HOSTNAME`` holds ``|``-separated hosts and ``WEB_PORT`` the published port.

All of this runs per row inside whole-stage code generation; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT64_SHAPE = r"^[+-]?[0-9]+\z"
FALSE_WORDS = ["", "0", "no", "false", "none"]


def env_entries(env: Column) -> Column:
    """Array of struct(pos, key, value), one per entry holding '=', last duplicate kept.

    ``pos`` is the 0-based place of the entry in the original array.
    """
    parsed = F.filter(
        F.transform(env, lambda e, i: F.struct(
            i.alias("pos"),
            F.substring_index(e, "=", 1).alias("key"),
            e.substr(F.instr(e, "=") + 1, F.length(e)).alias("value"),
            (F.instr(e, "=") > 0).alias("has_eq"))),
        lambda s: s["has_eq"])
    # keep an entry only if no later entry has the same key (arrays are short)
    return F.transform(
        F.filter(parsed, lambda s: ~F.exists(parsed, lambda o: (o["key"] == s["key"]) & (o["pos"] > s["pos"]))),
        lambda s: F.struct(s["pos"].alias("pos"), s["key"].alias("key"), s["value"].alias("value")))


def env_get(env: Column, key: str) -> Column:
    """Value of ``key`` (last entry wins), or null when absent or env is null."""
    hit = F.try_element_at(F.filter(env, lambda e: e.startswith(key + "=")), F.lit(-1))
    return hit.substr(F.lit(len(key) + 2), F.length(hit))


def as_int(value: Column) -> Column:
    """Signed 64-bit decimal after trimming spaces and tabs, else -1."""
    t = F.btrim(value, F.lit(" \t"))
    return F.coalesce(F.when(t.rlike(INT64_SHAPE), t.try_cast("bigint")), F.lit(-1).cast("bigint"))


def as_bool(value: Column) -> Column:
    """False for empty, 0, no, false and none in any case (after trimming spaces and tabs)."""
    t = F.lower(F.btrim(value, F.lit(" \t")))
    return ~t.isin(*FALSE_WORDS)


def web_hosts(env: Column) -> Column:
    """Advertised hostnames: ``WEB_HOSTNAME`` split on '|' untrimmed; absent gives []."""
    v = env_get(env, "WEB_HOSTNAME")
    return F.when(v.isNull(), F.array().cast("array<string>")).otherwise(F.split(v, r"\|", -1))


def web_port(env: Column) -> Column:
    """Published port: 80 when absent, unparsable or below 1, else the value modulo 2^32."""
    v = env_get(env, "WEB_PORT")
    n = as_int(v)
    return (F.when(v.isNull() | (n < 1), F.lit(80).cast("bigint"))
            .otherwise(F.pmod(n, F.lit(4294967296))))
