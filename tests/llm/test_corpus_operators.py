"""Every corpus operator against a plain model of it, on small made-up tables with odd rows."""
import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from routefold.llm import archives, byte_pairs, copies, fingerprints, fm_index, lines, near_copies, packing, personal, quality, repeats

SCHEMA = "doc_id long, text string, n_chars long, kept string, row string"  # the last two clash with names in use
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts():
    """Invented texts: shared passages, near and exact copies, nulls, blanks and one very long word."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    base = [rng.choices(vocabulary, k=90) for _ in range(6)]
    out = [None, "", " \n\t ", "one", "One  TWO\nthree", "One TWO three", "x" * 70_000, "don't  stop 'll\n\n5's"]
    for i in range(30):
        words = list(base[i % 6])
        for _ in range(i % 4):
            words[rng.randrange(90)] = rng.choice(vocabulary)
        out.append(" ".join(words[:rng.choice([25, 90, 90])]) + "\n" * (i % 2))
    return out + [out[-1], "again " * 60]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    return [(i, t, len(t or ""), "a", "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_ids(spark, rows):
    """The same texts with a null id and a row that is there twice."""
    return spark.createDataFrame([*rows[4:12], rows[9], (None, "One TWO three", 13, "a", "b")], SCHEMA)


def test_exact_copies(docs, rows, odd_ids):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in copies.mark_copies(docs).collect()} == expected
    stay = copies.drop_copies(docs)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.collect()} == {ids[0] for ids in groups.values()}
    assert copies.drop_copies(odd_ids).count() == copies.mark_copies(odd_ids).filter("kept").count() == 7


def test_near_copies(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = {tuple(r) for r in near_copies.group_near_copies(docs).collect()}
    assert found == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_training_texts_share_less_than_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles; the copies have 90 / 110 and 88 / 112 of all in common
    texts = [words, words[:94] + [f"x{i}" for i in range(10)], [f"y{i}" for i in range(12)] + words[12:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").orderBy("doc_id").collect()] == [0, 2]


def test_fewer_than_three_in_100000_pairs_are_missed():
    for likeness, chunks in ((0.85, 7), (0.8, 10), (1, 1)):
        assert near_copies.chunks_for(likeness) == chunks


def test_links_join_what_all_pairs_would():
    """Chains and clusters of sets, joined as a comparison of all pairs joins them."""
    rng = np.random.default_rng(3)
    pool = [np.unique(rng.integers(0, 2**63, 40).astype(np.uint64)) for _ in range(8)]
    sets = []
    for i in range(120):
        own = pool[i % 8] = np.unique(np.append(pool[i % 8][rng.integers(0, 4):], rng.integers(0, 2**63, 2).astype(np.uint64)))
        sets.append(own)

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    all_pairs = [(a, b) for b in range(len(sets)) for a in range(b)
                 if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
    links = near_copies._links(list(range(len(sets))), sets, 0.85)
    assert groups(links) == groups(all_pairs) and len(links) < len(sets)
    assert set(map(frozenset, links)) <= set(map(frozenset, all_pairs))


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_repeated_passages(docs, rows, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    seen, expected = set(), {}
    for i, t, *_ in rows:
        words = (t or "").encode().split()
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        expected[i] = len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode()
    assert {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()} == expected


@pytest.mark.parametrize("size", [1, 20, 33, 50, 90])
def test_index_finds_phrases_of_any_size(size):
    rng = np.random.default_rng(1)
    blocks = [rng.integers(1, 4, 45) for _ in range(3)]
    text = np.concatenate([np.append(blocks[rng.integers(3)], [0] * (rng.random() < 0.1)) for _ in range(60)] + [[0]]).astype(np.uint64)
    phrases = {i: text[i:i + size].tobytes() for i in range(len(text) - size + 1) if text[i:i + size].all()}
    times = Counter(phrases.values())
    place, phrase = fm_index.WordIndex(text, size).repeated()
    assert sorted(place) == [i for i, p in phrases.items() if times[p] > 1]
    assert len(set(phrase)) == len({phrases[i] for i in place}) == len({(p, phrases[i]) for i, p in zip(place, phrase)})


def test_passages_around_frequent_phrases_need_no_search(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 1)
    monkeypatch.setattr(repeats, "_search", None)
    words = [f"w{i}" for i in range(60)]
    texts = [words, [*words[:30], "x", *words[31:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {tuple(r) for r in repeats.remove_repeats(docs).collect()} == {(0, 60, 0, " ".join(words)), (1, 60, 59, "x")}


def _distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return last[-1]


def test_edit_limit():
    rng = random.Random(2)
    for _ in range(2000):
        a, b = (bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(2))
        assert [lines.within(a, b, k) for k in range(4)] == [_distance(a, b) <= k for k in range(4)]


def test_repeated_lines(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randint(28, 44))) for _ in range(8)]

    def edited(x):
        for _ in range(rng.randint(0, 3)):
            k = rng.randrange(len(x))
            x = x[:k] + rng.choice(["", "z", "zz"]) + x[k + 1:]
        return x

    rows = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randint(0, 5)))) for i in range(30)] + [(40, None)]
    all_lines = [(i, n, x.encode()) for i, t in rows for n, x in enumerate((t or "").split("\n")) if x.strip()]
    group = list(range(len(all_lines)))
    for a in range(len(all_lines)):
        for b in range(a):
            x, y = all_lines[a][2], all_lines[b][2]
            edits = lines.EDITS if min(len(x), len(y)) >= lines.SHORTEST else 0
            if group[a] != group[b] and _distance(x, y) <= edits:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    gone = {all_lines[a][:2] for a, g in enumerate(group) if g != a}
    expected = {i: "\n".join(x for n, x in enumerate((t or "").split("\n")) if (i, n) not in gone) for i, t in rows}
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept_text for r in found} == expected


def test_short_lines_repeat_only_exactly(spark):
    rows = [(1, "All rights reserved.\n\nYes\n \r\né"), (2, "\nAll rights reserved.\n \r\nNo\n\né"), (3, "All rights reserved!\nYes\n")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 5, 0, rows[0][1]), (2, 6, 2, "\n \r\nNo\n"), (3, 3, 1, "All rights reserved!\n")}


def test_tokens_match_the_public_library(spark, docs, rows):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.tokenize(docs, byte_pairs.read_vocabulary(spark, path), decode=True).collect():
        text = rows[r.doc_id][1] or ""
        ids = known.encode_ordinary(text)
        assert [int.from_bytes(r.tokens[k:k + 4], "little") for k in range(0, len(r.tokens), 4)] == ids
        assert bytes(r.decoded) == text.encode()


def test_packing():
    rng = random.Random(1)
    for low, high in ((1, 40), (20, 45), (30, 50), (100, 100)):
        sizes = [rng.randint(low, high) for _ in range(400)]
        packed = packing.complete_bins(sizes, 100)
        assert Counter(s for p in packed for s in p) == Counter(sizes)
        assert max(map(sum, packed)) <= 100
        assert len(packed) <= len(packing.best_fit(sizes, 100))


def test_packed_documents(spark, docs, rows):
    words = byte_pairs.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(packing.cut_documents(docs, words)).toPandas().sort_values(["sequence_id", "offset"])
    assert set(packed.doc_id) == {r[0] for r in rows}
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= packing.CAPACITY
    whole = packed.sort_values(["doc_id", "piece"])
    assert (whole.groupby("doc_id").length.cumsum() - whole.length == whole.start).all()


def test_fingerprints(docs, rows):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(found) == len(rows)
    for i, t, *_ in rows:
        own, following = t or "", rows[i - 1][1] or ""
        half = len(own) // 2
        assert found[i].edited_sha256 == hashlib.sha256((own[:len(own) - half] + following[:half]).encode()).hexdigest()
    assert found[0].fingerprint == found[1].fingerprint == found[2].fingerprint
    assert found[len(rows) - 2].fingerprint == found[len(rows) - 3].fingerprint


def test_personal_data(spark):
    # invented addresses and numbers; the card number is a well-known test number
    texts = [None, "", "é a@b.c_x@d.e z@@y.z 1.2.3.4.5 300.1.1.1", "4111 1111 1111 1111 x 4111-1111-1111-1112", "call +49 (30) 1234-567 .", "7" * 3000]
    found = personal.report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in found.collect()} == {
        0: "", 1: "", 2: "email:2:7,email:7:13,ip:21:28", 3: "card:0:19", 4: "phone:5:22", 5: ""}
    clean = personal.redact(spark.createDataFrame([(1, texts[2], 0), (2, None, 0)], "doc_id long, text string, n_chars long"))
    assert {tuple(r) for r in clean.collect()} == {(1, "é [email][email] z@@y.z [ip].5 300.1.1.1", 40), (2, None, 0)}


def test_archives(spark):
    pages = [(1, "http://a.test/", "same"), (2, "http://b.test/\r\nx", "same"), (3, None, None), (4, "u", ""), (5, "u", "é" * 90_000), (None, "u", "same")]
    records = archives.read_records(archives.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    assert len(records) == len(pages)
    assert {(r.page_id, r.record_type, r.refers_to) for r in records} == {
        (1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None), (None, "revisit", 2)}
    for r in records:
        payload = (next(h for p, _, h in pages if p == r.page_id) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())


def test_quality_on_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    unseen = quality.score(docs, labels).filter("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in unseen) >= 0.95 * len(unseen)


def test_empty_tables(spark, docs, sf001):
    none = docs.limit(0)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").limit(0)
    for result in (copies.mark_copies(none), near_copies.group_near_copies(none), repeats.remove_repeats(none),
                   lines.remove_repeated_lines(none), personal.report(none), fingerprints.compare_with_edits(none),
                   quality.score(none, labels)):
        assert result.count() == 0


def test_repeated_and_null_ids(odd_ids):
    n = odd_ids.count()
    for result in (near_copies.group_near_copies(odd_ids), repeats.remove_repeats(odd_ids), lines.remove_repeated_lines(odd_ids),
                   personal.report(odd_ids), fingerprints.compare_with_edits(odd_ids)):
        assert result.count() == n
