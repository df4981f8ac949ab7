"""Rows that share an id, columns with clashing names and vocabularies with added tokens."""
import os
import random

import numpy as np
from tokenizers import Tokenizer

from routefold.llm import byte_pairs, lines, near_copies, personal

WORDS = [f"w{i}" for i in range(300)]


def test_near_copies_are_dropped_by_text_not_by_id(spark):
    rng = random.Random(1)
    first, unique = rng.choices(WORDS, k=80), rng.choices(WORDS, k=80)
    rows = [(1, " ".join(first), "a"), (2, " ".join(first[:-1]), "b"), (2, " ".join(unique), "c"), (None, " ".join(first), "d"), (3, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.gone for r in kept.collect()) == ["a", "c", "d", "e"]


def test_lines_are_removed_by_text_not_by_id(spark):
    line, other = "the same line stands in several of these texts", "only here and nowhere else, though the id comes twice"
    rows = [(1, f"{line}\nx"), (2, f"{line}\ny"), (2, f"{other}\nz"), (2, f"{line}\ny")]
    got = sorted(tuple(r) for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted([(1, 2, 0, rows[0][1]), (2, 2, 1, "y"), (2, 2, 0, rows[2][1]), (2, 2, 1, "y")])


def test_families_of_every_size_in_shared_groups(spark):
    rng = random.Random(2)
    bases = [" ".join(rng.choices(WORDS, k=12)) for _ in range(40)]
    rows = [(i, bases[i % 40][:i % 30] + "xy"[:i // 40 % 3] + bases[i % 40][i % 30:]) for i in range(200)]
    got = {r.doc_id: r.n_removed for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: int(i >= 40) for i in range(200)}


def test_redaction_keeps_clashing_columns(spark):
    # an address made up for the test
    docs = spark.createDataFrame([(1, "write to jo@example.test now", "s", "l", 5)], "doc_id long, text string, strict string, loose string, n_chars long")
    assert [tuple(r) for r in personal.redact(docs).collect()] == [(1, "write to [email] now", "s", "l", 20)]


def test_ids_equal_those_of_the_library_with_added_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        pairs = byte_pairs.load(path, f.read())
    mark = next(iter(pairs.added)).decode()
    texts = [f"{mark} x", "", f"a {mark}{mark} b\n", mark, "plain text", f"{mark[:-1]} {mark[1:]}", mark[:4], mark[4:], f"é{mark}é"]
    data = "".join(texts).encode()
    bounds = np.cumsum([0] + [len(t.encode()) for t in texts])
    ids, at = byte_pairs.encode_with_added(pairs, np.frombuffer(data, np.uint8), bounds)
    assert [ids[at[i]:at[i + 1]].tolist() for i in range(len(texts))] == [library.encode(t, add_special_tokens=False).ids for t in texts]
