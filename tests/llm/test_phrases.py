"""Collocations against exact counts of every phrase."""
import random
import re
from collections import Counter

import pytest

from routefold.llm import bitmaps, phrases

SCHEMA = "doc_id long, text string, lang string, n string, phrase int"  # the last two clash with names in use
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _rows():
    """Invented sentences of common words, with set phrases mixed in, in two languages and none."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdÉé'", k=rng.randint(1, 3))) for _ in range(60)]
    sets = [rng.choices(vocabulary, k=n) for n in (2, 3, 4, 5, 6)]
    out = [(0, None, "x", "n", 1), (1, " \n.,", "x", "n", 1), (2, "go " * 3000, "x", "n", 1)]
    for i in range(400):
        words = []
        for _ in range(rng.randint(1, 12)):
            words += rng.choice(sets) if rng.random() < 0.3 else [rng.choice(vocabulary)]
            words[-1] += rng.choice(["", "", "", ".", ",", "\r\n", "\t"])
        text = "  ".join(words)
        out.append((i + 3, text.upper() if i % 3 else text, ("x", "y", None)[i % 7 % 3], "n", 1))
    return out + out[-3:]


def _expected(rows, minimum, most, longest=5):
    out = []
    for lang in sorted({r[2] or "und" for r in rows}):
        count, n = Counter(), 0
        for _, text, own, *_ in rows:
            if (own or "und") == lang:
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    count.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= minimum}
        found = []
        for p, a in often.items():
            if any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, t.decode(), -a, left, right, n, -s) for i, (s, a, t, left, right) in enumerate(sorted(found)[:most])]
    return out


@pytest.mark.parametrize("minimum,most,sample", [(5, 2000, 0.3), (12, 7, 0.01), (3, 50, 1.0)])
def test_collocations(spark, minimum, most, sample):
    rows = _rows()
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), minimum, most, sample=sample).collect()
    assert sorted(map(tuple, got)) == _expected(rows, minimum, most)


def test_a_full_bitmap_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(bitmaps.empty, "__defaults__", (7,))
    rows = _rows()
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 12, 50).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 12, 50)


def test_counts_of_rare_phrases_take_no_rows(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 500)  # tasks pass counts on many times
    docs = spark.createDataFrame([(f"often w{i}. rare{i}", "x") for i in range(3000)], "text string, lang string").coalesce(2)
    words = phrases.count_phrases(docs, bitmaps.empty(), None, 2, False, 100).collect()
    assert sorted((r.phrase & 7, r.n, r.first) for r in words) == [(0, 9000, None), (1, 3000, None)]
    every = ~bitmaps.empty()  # now all phrases matter, so each is told with its parts
    told = phrases.count_phrases(docs, every, None, 2, False, 100).filter("phrase & 7 > 0").collect()
    count = {r.phrase: r.n for r in told}
    assert len(told) == len(count) == 9001 and sum(count.values()) == 12000
    assert sorted({(count[r.first], count[r.last]) for r in told if r.phrase & 7 == 2}) == [(3000, 1)]


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
