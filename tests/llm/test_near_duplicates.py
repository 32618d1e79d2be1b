"""Near-duplicate classes against all pairs by brute force."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from countypulse.llm import near_duplicates
from countypulse.llm.arrays import shingles
from countypulse.llm.components import connected_components
from countypulse.llm.near_duplicates import document_classes, near_duplicate_classes
from countypulse.llm.prob_minhash import signatures
from countypulse.llm.shared import stored
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def weights(text):
    w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 5, 0) + 1)) if w else Counter()


def similarity(x, y):
    both = sum((x & y).values())
    return both / (sum(x.values()) + sum(y.values()) - both)


def brute(texts):
    own = [(i, weights(t)) for i, t in texts]
    root = {i: i for i, _ in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_shingle = {}
    for i, (k, w) in enumerate(own):
        for other in {j for s in w for j in by_shingle.get(s, ())}:
            a, b = find(k), find(own[other][0])
            if a != b and similarity(w, own[other][1]) >= 0.8:
                root[max(a, b)] = min(a, b)
        for s in w:
            by_shingle.setdefault(s, []).append(i)
    return {i: find(i) for i in root}


def test_registers_agree_with_probability_jaccard():
    a = " ".join(f"w{i}" for i in range(400)) + " x y z u v" * 30
    b = " ".join(f"w{i}" for i in range(100, 460)) + " x y z u v" * 10
    [(_, n, keys, counts)] = shingles(pa.array([a, b, "", "one"]), 5)
    s = signatures(keys, counts, n, 4000)
    x, y = weights(a), weights(b)
    want = sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x.keys() & y.keys())
    assert abs((s[0] == s[1]).mean() - want) < 0.03
    assert len(set(s[3])) == 1


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (8, 7), (7, 20), (20, 21), (30, 30), (5, 1)] + [(100, i) for i in range(101, 150)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a int, b int")).collect()))
    assert got == {2: 1, 3: 1, 4: 1, 5: 1, 8: 7, 9: 7, 20: 7, 21: 7} | {i: 100 for i in range(101, 150)}


def test_made_up_texts(spark):
    r = np.random.default_rng(5)
    words = [f"w{i}" for i in range(5000)]
    base = [r.choice(words, 200).tolist() for _ in range(3)]
    texts = [" ".join(b) for b in base]
    for k in range(40):  # copies with one or two words changed
        copy = list(base[k % 2])
        copy[int(r.integers(200))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base[0][:100] + r.choice(words, 100).tolist()) for _ in range(12)]  # half of it in common
    texts += [None, "", "!?", "one two", "One, two!", "one two three", " ".join(base[2]).upper()]
    rows = list(enumerate(texts, 1))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(1, texts[0], "x"), (None, texts[0], "x"), (None, None, "x")], "doc_id int, text string, class_id string")
    got = near_duplicate_classes(docs).collect()
    assert len(got) == len(rows) + 3
    want = brute(rows)
    assert {r.doc_id: r.class_id for r in got if r.doc_id} == want
    assert {(r.class_id, r.class_size) for r in got if r.doc_id is None} == {(want[1], Counter(want.values())[want[1]] + 2), (None, 1)}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_original_between_its_copies(spark):
    # Made-up copies: each is similar to the original, but not to the other copies.
    r = np.random.default_rng(7)
    original = [f"w{i}" for i in range(200)]
    texts = []
    for k in range(200):
        copy = list(original)
        for i in r.choice(np.arange(5, 195, 5), 4, replace=False):
            copy[i] = f"new{k}x{i}"
        texts.append(" ".join(copy))
    texts.insert(100, " ".join(original))
    rows = list(enumerate(texts, 1))
    assert set(brute(rows).values()) == {1}
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.class_id, r.class_size) for r in got} == {(1, 201)}


def test_work_grows_with_the_group(spark, monkeypatch):
    # Made-up copies of one text, each with one word changed.
    rows = {}
    for size in (500, 2000):
        texts = [" ".join(f"new{k}" if i == k % 190 else f"w{i}" for i in range(200)) for k in range(size)]
        steps = Counter()

        def counted(df, name, steps=steps):
            out = stored(df, name)
            steps[name] += out.count()
            return out

        monkeypatch.setattr(near_duplicates, "stored", counted)
        got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
        assert {(r.class_id, r.class_size) for r in got} == {(0, size)}
        rows[size] = steps
    for step in ("pairs", "links", "buckets"):
        assert rows[2000][step] < 6 * rows[500][step], (step, rows)


def test_group_of_almost_similar_texts(spark, monkeypatch):
    # Made-up copies of one text: most pairs share a band and are just too different, some are similar.
    r = np.random.default_rng(3)
    texts = []
    for k in range(250):
        changed = set(r.choice(np.arange(10, 190, 10), 3, replace=False).tolist())
        texts.append(" ".join(f"new{k}x{i}" if i in changed else f"w{i}" for i in range(200)))
    steps = Counter()

    def counted(df, name):
        out = stored(df, name)
        steps[name] += out.count()
        return out

    monkeypatch.setattr(near_duplicates, "stored", counted)
    monkeypatch.setattr(near_duplicates, "BLOCK", 10_000, raising=False)
    rows = list(enumerate(texts))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == brute(rows)
    # At most one pair for each text and band, although nearly all of the 31,125 pairs share one.
    assert steps["pairs"] <= 250 * near_duplicates.BANDS


def test_all_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()
    want = brute(sorted((d.doc_id, d.text) for d in docs))
    got = {r.doc_id: r.class_id for r in document_classes(spark, data_dir("sf0.01")).collect()}
    assert sum(got[i] != want[i] for i in want) <= 2
