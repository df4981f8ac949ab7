"""Runs of repeated words against a search that tries every start and period."""
import random

import numpy as np
import pytest

from routefold.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, start int"  # the last two clash with names in use


def _runs(words, shortest=6, times=4):
    out, n = {}, len(words)
    for q in range(1, n // times + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, times * q):
                out.setdefault((i, j + q - i), q)  # periods rise, so the smallest comes first
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in out.items())


def _texts():
    """Invented word sequences with runs of many periods, nested, adjacent and in very long texts."""
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "é\x0bé é\té é é", "x " * 5000, "a b " * 3 + "a", "ab ab ab ab a b a b a b a b"]
    for size in [*range(1, 40), 63, 64, 65, 100, 257]:
        block = [rng.choice("abcd") * rng.randint(1, 2) for _ in range(size)]
        noise = [[rng.choice("abcde") for _ in range(rng.randint(0, 9))] for _ in range(2)]
        times = rng.choice([3, 4, 5, 9])
        texts.append(" ".join(noise[0] + (block * (times + 1))[:size * times + rng.randint(-1, 1)] + noise[1]))
    inner = (["p", "q"] * 5 + ["r"]) * 6
    texts.append(" ".join(inner + inner[:3] + ["s"] * 7 + inner))
    parity = [bin(i).count("1") % 2 for i in range(1 << 13)]  # without any run, but spans of it upset weak hashes
    texts.append(" ".join("ab"[b] for b in parity))
    texts += [" ".join(rng.choice("ab") for _ in range(300)) for _ in range(20)]
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = _texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("\x0b", " ").split()
        runs = _runs(words) if len(words) < 8000 else []
        assert [tuple(r) for r in got[i].runs] == runs, (i, text)
        gone = {w for start, length, q in runs for w in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_summary_takes_the_run_with_most_periods(spark):
    texts = ["a a a a a a b c b c b c b c b c b c", "a b a b a b a b x c c c c c c c c", "none here", None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1)], SCHEMA)
    got = {r.doc_id: r for r in periodic_runs.describe_runs(periodic_runs.collapse_runs(docs)).collect()}
    assert (got[0].n_runs, got[0].start, got[0].length, got[0].period, got[0].exponent_milli) == (2, 0, 6, 1, 6000)
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 9, 8, 1, 8000)
    assert got[2][1:6] == got[3][1:6] == (0, None, None, None, None)
    assert got[2].runs_sha256 == got[3].runs_sha256 and got[None][1:] == got[0][1:]


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fewer_periods_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.zeros(3, np.uint64), np.array([0, 3]), times=3)
