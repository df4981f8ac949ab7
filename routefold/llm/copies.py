"""Exact duplicate removal that stays even when one text makes up a large share of the corpus.

Texts are compared by the SHA-256 of their normalised form (each run of white space is one space;
null counts as empty). A Misra-Gries style frequency sketch names the digests that may be frequent,
an exact count over them decides which row of each stays, and those few winners are broadcast: the
other copies are settled where they are read. Only the remaining rows are shuffled by digest.

Of equal texts the row with the smallest doc_id stays (null ids come last). Rows that repeat that id
too are told apart at random: exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefold.session import materialize

#: The sketch tracks this many digests, which also bounds the broadcast table of winners.
FREQUENT = 1000


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of a text with each run of ASCII white space replaced by one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_winners(digests: DataFrame, most: int = FREQUENT) -> DataFrame:
    """digest, winner, copies: exact for each of the at most ``most`` digests that the sketch names."""
    named = (digests.select(F.expr(f"approx_top_k(digest, {most}, {10 * most})").alias("top"))
             .select(F.inline("top")).filter("count > 1").select(F.col("item").alias("digest")))
    return (digests.join(F.broadcast(named), "digest")
            .groupBy("digest").agg(F.min("doc_id").alias("winner"), F.count("*").alias("copies")))


def _settle(rows: DataFrame, winners: DataFrame) -> tuple[DataFrame, Column]:
    """The rows with their frequent winner, if any, and whether that alone shows that a row goes."""
    return (rows.join(F.broadcast(winners), "digest", "left"),
            F.col("winner").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("winner"))))


def mark_copies(docs: DataFrame, most: int = FREQUENT) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of ``docs`` (doc_id, text)."""
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    rows, goes = _settle(digests, frequent_winners(digests, most))
    by_text = Window.partitionBy("digest")
    order = by_text.orderBy(F.asc_nulls_last("doc_id"))
    settled = rows.filter(goes).select("doc_id", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
                                       F.lit(False).alias("kept"), F.col("digest").alias("text_sha256"))
    rest = rows.filter(~goes).select(
        "doc_id", F.min("doc_id").over(by_text).alias("keep_id"),
        F.coalesce("copies", F.count(F.lit(1)).over(by_text)).alias("group_size"),
        (F.row_number().over(order) == 1).alias("kept"), F.col("digest").alias("text_sha256"))
    return rest.unionByName(settled)


def drop_copies(docs: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; copies of frequent texts are never shuffled."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_digest(F.col("text")).alias("digest"))
    winners = frequent_winners(materialize(rows.select("doc_id", "digest"), "digests"), most)
    rows, goes = _settle(rows, winners)
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    return rows.filter(~goes).withColumn("place", F.row_number().over(order)).filter("place = 1").select("row.*")
