"""Passages of test items in a corpus against a search of every text for every window."""
import random
import re

import pytest

from routefold.llm import inverted_index

DOCS = "doc_id long, text string, window string, word int"  # the last two clash with names in use
ITEMS = "item_id long, text string, position int"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def _tables():
    """Invented items and texts that hold them whole, in part, with other marks and with a word put in."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeÉé9", k=rng.randint(1, 4))) for _ in range(120)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 3, 9, 10, 11, 25, 40)]
    items += ["the " * 14, "a b a b a b a b a b a b", None, " .,! ", items[5], "never seen before in any of these texts at all ok"]
    texts = [None, "", " ?! ", "the " * 300, "A-b " * 40, "x" * 50_000]
    for i in range(60):
        part = _words(items[i % 9])
        lo = rng.randrange(len(part))
        part = part[lo:lo + rng.randint(1, 30)]
        if i % 3 == 0:
            part.insert(len(part) // 2, "extra")
        words = rng.choices(vocabulary, k=rng.randint(0, 40)) + part + rng.choices(vocabulary, k=rng.randint(0, 40))
        texts.append(rng.choice([" ", ", ", "\n"]).join(words).upper() if i % 2 else " ".join(words))
    return items, texts + texts[-1:]


def _expected(text, items, size):
    words, hit, found = _words(text), set(), set()
    for i, item in enumerate(items):
        own = _words(item)
        for lo in range(max(len(own) - size + 1, min(len(own), 1))):
            window = own[lo:lo + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(i))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("size", [10, 3])
def test_passages(spark, size):
    items, texts = _tables()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)] + [(None, "only without an id", 0)], ITEMS)
    got = {r.doc_id: r for r in inverted_index.mark_passages(docs, table, size).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n_words, n_hit, found = _expected(text, items, size)
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (n_words, n_hit, found), (i, text)
        assert got[i].n_near >= len(found)


def test_a_word_put_in_is_a_near_match(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [item, item.replace("six", "six or"), item.replace("six", "six or not"), item.replace("six", "6")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1)] * 2 + [(0, "other", "x", 1)], DOCS)
    got = sorted(tuple(r)[:3] + (len(r.item_ids), r.n_near) for r in inverted_index.mark_passages(
        docs, spark.createDataFrame([(7, item, 0)], ITEMS)).fillna(-1).collect())
    assert got == [(-1, 10, 10, 1, 1), (-1, 10, 10, 1, 1), (0, 1, 0, 0, 0), (0, 10, 10, 1, 1),
                   (1, 11, 0, 0, 1), (2, 12, 0, 0, 0), (3, 10, 0, 0, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "x", 1)], DOCS)
    items = spark.createDataFrame([(1, "some text", 0)], ITEMS)
    assert inverted_index.mark_passages(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in inverted_index.mark_passages(docs, items.limit(0)).collect()] == [(1, 2, 0, [], 0)]
