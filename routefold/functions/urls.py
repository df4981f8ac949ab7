"""Endpoint URL validation, splitting and fingerprinting as Column expressions.

An endpoint URL is ``scheme://authority`` optionally followed by ``/``, ``?`` or ``#`` and
anything. The authority must contain a colon; user info up to the last ``@`` is dropped and
the rest splits at its *first* colon into an address (possibly empty, without brackets or
spaces, so IPv6 literals are refused) and an unsigned 32-bit decimal port (leading zeros
allowed). The canonical form is ``lower(scheme)://address:port`` and the fingerprint is the
unsigned decimal CRC-32 (IEEE) of the canonical form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# scheme :// [user info up to the last '@'] address [':'] port-text [/?# rest]; \z (not $)
# so a trailing newline is not accepted
URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?([^/?#@:]*)(:?)([^/?#@]*)(?:[/?#].*)?\z"
SEP = "\u0000"
MAX_PORT = 4294967295


def parse_endpoint(url: Column) -> Column:
    """Struct(valid, reason, scheme, address, port, url, fingerprint) for a URL column.

    ``reason`` is null for valid URLs and one of ``null_url``, ``not_a_url``,
    ``missing_port``, ``bad_address`` or ``bad_port`` otherwise; the other fields are null
    for invalid URLs. One regular-expression pass splits the URL into its parts.
    """
    parts = F.split(F.regexp_replace(url, URL_PARTS, f"$1{SEP}$2{SEP}$3{SEP}$4"), SEP)
    shaped = (F.size(parts) == 4) & ~url.contains(SEP)
    scheme, address, colon, port_text = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)
    digits = port_text.rlike(r"^[0-9]+\z")
    port_num = F.when(digits, port_text.try_cast("decimal(38,0)"))
    port_ok = digits & port_num.isNotNull() & (port_num <= F.lit(MAX_PORT))
    port_val = F.when(port_ok, port_num.cast("bigint"))
    addr_ok = ~address.rlike(r"[\[\] ]")
    reason = (F.when(url.isNull(), F.lit("null_url"))
              .when(~shaped, F.lit("not_a_url"))
              .when(colon != ":", F.lit("missing_port"))
              .when(~addr_ok, F.lit("bad_address"))
              .when(~port_ok, F.lit("bad_port")))
    valid = reason.isNull()
    canon_scheme = F.lower(scheme)
    canonical = F.concat(canon_scheme, F.lit("://"), address, F.lit(":"), port_val.cast("string"))
    return F.struct(
        valid.alias("valid"),
        reason.alias("reason"),
        F.when(valid, canon_scheme).alias("scheme"),
        F.when(valid, address).alias("address"),
        F.when(valid, port_val).alias("port"),
        F.when(valid, canonical).alias("url"),
        F.when(valid, F.crc32(canonical).cast("string")).alias("fingerprint"),
    )


def fingerprint(url: Column) -> Column:
    """Unsigned decimal CRC-32 (IEEE) of a canonical URL, as used in endpoint ids."""
    return F.crc32(url).cast("string")


def split_canonical(url: Column) -> Column:
    """Struct(Scheme, Address, Port) of a canonical URL: split at '://' and its last ':'."""
    scheme = F.substring_index(url, "://", 1)
    rest = url.substr(F.length(scheme) + 4, F.length(url))
    port = F.substring_index(rest, ":", -1)
    address = rest.substr(F.lit(1), F.length(rest) - F.length(port) - 1)
    return F.struct(scheme.alias("Scheme"), address.alias("Address"),
                    port.cast("bigint").alias("Port"))


def with_endpoint(df: DataFrame, url: Column, out: str = "ep") -> DataFrame:
    """Add ``out`` = :func:`parse_endpoint` of ``url``, evaluating each regular expression once.

    The split and the validity reason are materialised as intermediate columns, which the
    optimizer does not inline into their several uses because they are not cheap.
    """
    parts = F.split(F.regexp_replace(url, URL_PARTS, f"$1{SEP}$2{SEP}$3{SEP}$4"), SEP)
    d = df.withColumn("_ep_url", url).withColumn("_ep_parts", parts)
    p = F.col("_ep_parts")
    shaped = (F.size(p) == 4) & ~F.col("_ep_url").contains(SEP)
    port_text = F.get(p, 3)
    digits = port_text.rlike(r"^[0-9]+\z")
    d = d.withColumn("_ep_port", F.when(shaped & digits, port_text.try_cast("decimal(38,0)")))
    port_ok = F.col("_ep_port").isNotNull() & (F.col("_ep_port") <= F.lit(MAX_PORT))
    reason = (F.when(F.col("_ep_url").isNull(), F.lit("null_url"))
              .when(~shaped, F.lit("not_a_url"))
              .when(F.get(p, 2) != ":", F.lit("missing_port"))
              .when(F.get(p, 1).rlike(r"[\[\] ]"), F.lit("bad_address"))
              .when(~port_ok, F.lit("bad_port")))
    d = d.withColumn("_ep_reason", reason)
    valid = F.col("_ep_reason").isNull()
    d = d.withColumn("_ep_canon", F.when(valid, F.concat(F.lower(F.get(p, 0)), F.lit("://"), F.get(p, 1), F.lit(":"),
                                                         F.col("_ep_port").cast("bigint").cast("string"))))
    d = d.withColumn(out, F.struct(
        valid.alias("valid"), F.col("_ep_reason").alias("reason"),
        F.when(valid, F.lower(F.get(p, 0))).alias("scheme"), F.when(valid, F.get(p, 1)).alias("address"),
        F.when(valid, F.col("_ep_port").cast("bigint")).alias("port"), F.col("_ep_canon").alias("url"),
        F.crc32(F.col("_ep_canon")).cast("string").alias("fingerprint")))
    return d.drop("_ep_url", "_ep_parts", "_ep_port", "_ep_reason", "_ep_canon")
