"""Passages of a set of test items found in a corpus, with an inverted index of word positions.

1. ``index_words`` stores where the corpus has each word that the items use.
2. Items are cut into windows of ``size`` words. A window's places are looked for from its rarest word on:
   each position of that word, less its offset in the window, is a place where the window may begin. The
   second rarest word's positions thin these out, those of all other words decide.
3. A window occurs where each of its words has a position exactly where it belongs, and nearly occurs where
   each has one at most ``slack`` words from there, as seen from the rarest word.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case. Items of
fewer than ``size`` words, but not none, are one window; null texts have no words. Everything is joins and
aggregations on hashes and numbers, so no word, passage or document is gathered in one task. Rows of the
corpus that repeat a doc_id are told apart by their text; equal rows are answered alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefold.session import materialize

WINDOW = 10
SLACK = 1
#: Tables of words or windows are sent to all tasks only up to so many rows, and joined by shuffles beyond.
BROADCAST_ROWS = 200_000
#: Texts that may hold a window are told apart from others by so many slots, which bounds what is broadcast.
TEXT_SLOTS = 1 << 20
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END = ""  # no word is empty, so this stands for the end of a text


def words_of(text: Column) -> Column:
    """The words of a text as an array."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _GAPS), "")


def _bounded(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcasting if it is small."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def cut_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """window, words, item_ids: each distinct window of ``items`` (item_id, text), and the items that have it."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (rows.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
            .select(F.xxhash64("words").alias("window"), "words", "item_ids"))


def index_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """text_id, doc_id, word, position: where ``docs`` has the given ``words`` (a column ``word``), by hash.

    A last row for each text has a null word and the number of its words as the position; only these rows
    have a doc_id.
    """
    wanted = words.select(F.col("word").alias("wanted")).unionByName(words.sparkSession.createDataFrame([(_END,)], "wanted string"))
    rows = (docs.select(F.xxhash64("doc_id", "text").alias("text_id"), "doc_id",
                        F.concat(words_of(F.col("text")), F.array(F.lit(_END))).alias("terms"))
            .select("text_id", "doc_id", F.posexplode("terms").alias("position", "term")))
    end = F.col("term") == _END
    return rows.join(_bounded(wanted), F.col("term") == F.col("wanted")).select(
        "text_id", F.when(end, F.col("doc_id")).alias("doc_id"),
        F.when(~end, F.xxhash64("term")).alias("word"), "position")


def _by_rarity(windows: DataFrame, index: DataFrame) -> DataFrame:
    """window, size, words: the distinct words (word, offset) of each window that can occur, rarest first."""
    often = index.filter("word is not null").groupBy("word").agg(F.count("*").alias("n"))
    placed = windows.select("window", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term"))
    known = (placed.withColumn("word", F.xxhash64("term")).join(often, "word")
             .groupBy("window", "size").agg(F.sort_array(F.collect_list(F.struct("n", "word", "offset"))).alias("words")))
    return known.filter("size(words) = size")


def find_windows(index: DataFrame, windows: DataFrame, slack: int = SLACK) -> DataFrame:
    """text_id, start, window, size, exact: all places where a window occurs or nearly does."""
    ranked = materialize(_by_rarity(windows, index), "window-words")
    postings = index.filter("word is not null").select("text_id", "word", "position")
    rarest = ranked.select(F.col("words")[0]["word"].alias("word"), F.col("words")[0]["offset"].alias("offset"), "window")
    begin = F.col("position") - F.col("offset")
    places = postings.join(_bounded(rarest), "word").select("text_id", begin.alias("start"), "window")

    def near(places: DataFrame, words: Column, own: DataFrame) -> DataFrame:
        """Places with the wanted words' positions that are near enough: offset and distance of each."""
        moves = F.array(*[F.lit(m) for m in range(-slack, slack + 1)])
        wanted = (places.join(_bounded(ranked), "window").select("text_id", "start", "window", "size", F.explode(words).alias("w"))
                  .select("*", F.explode(moves).alias("move"))
                  .select("text_id", "start", "window", "size", F.col("w.offset").alias("offset"), F.abs("move").alias("away"),
                          F.col("w.word").alias("word"), (F.col("start") + F.col("w.offset") + F.col("move")).alias("position")))
        return wanted.join(own, ["text_id", "word", "position"])

    second = ranked.filter("size > 1").select(F.col("words")[1]["word"].alias("word")).distinct()
    thinned = near(places, F.slice("words", 2, 1), postings.join(_bounded(second), "word", "left_semi"))
    thinned = materialize(thinned.select("text_id", "start", "window").distinct(), "window-places")
    slot = F.pmod("text_id", F.lit(TEXT_SLOTS))
    chosen = postings.join(F.broadcast(thinned.select(slot.alias("slot")).distinct()), slot == F.col("slot"), "left_semi")
    met = near(thinned, F.slice("words", 2, 1 << 30), chosen)
    whole = (met.groupBy("text_id", "start", "window", "size", "offset").agg(F.min("away").alias("away"))
             .groupBy("text_id", "start", "window", "size").agg(F.count("*").alias("met"), F.max("away").alias("away"))
             .filter("met = size - 1").select("text_id", "start", "window", "size", (F.col("away") == 0).alias("exact")))
    single = places.join(_bounded(ranked.filter("size = 1").select("window", "size")), "window")
    return whole.unionByName(single.select("text_id", "start", "window", "size", F.lit(True).alias("exact")).distinct())


def mark_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids, n_near for every row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any exact occurrence of a window of ``items`` (item_id, text), and
    ``item_ids`` has the items with such windows, sorted as strings. ``n_near`` is the number of items with
    windows that occur exactly or nearly. Items without an id mark words but are not told.
    """
    windows = materialize(cut_windows(items, size), "windows")
    index = materialize(index_words(docs, windows.select(F.explode("words").alias("word")).distinct()), "word-index")
    places = materialize(find_windows(index, windows, slack), "found-windows")
    end = F.col("start") + F.col("size")
    before = Window.partitionBy("text_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest("start", F.max(end).over(before))  # null in a text's first row has no say
    hits = (places.filter("exact").select("text_id", F.greatest(fresh, F.lit(0)).alias("fresh"))
            .groupBy("text_id").agg(F.sum("fresh").alias("n_hit")))
    found = (places.groupBy("text_id", "window").agg(F.max("exact").alias("exact"))
             .join(_bounded(windows.select("window", "item_ids")), "window")
             .select("text_id", F.explode("item_ids").alias("item_id"), "exact")
             .groupBy("text_id", "item_id").agg(F.max("exact").alias("exact"))
             .groupBy("text_id").agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
                                     F.count("*").alias("n_near")))
    texts = index.filter("word is null").select("text_id", "doc_id", F.col("position").cast("long").alias("n_words"))
    return texts.join(hits, "text_id", "left").join(found, "text_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))
