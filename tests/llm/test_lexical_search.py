"""Ranked search against a plain evaluation of every query on every document."""

import math
import re
from collections import Counter

import numpy as np

from countypulse.llm import lexical_search
from countypulse.llm.lexical_search import benchmark_documents, search
from countypulse.llm.shared_terms import share_sums
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, queries, most=50):
    counts = [(i, Counter(words(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, having = sum(n for *_, n in counts), Counter(t for _, c, _ in counts for t in c)
    terms = {}
    for q, text in queries:
        terms.setdefault(q, set()).update(words(text))
    out = []
    for q, own in terms.items():
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * having[t] + 1))) for t in own}
        scores = []
        for i, c, n in counts:
            m = 100 - 50 + (50 * n * len(counts)) // total
            scores.append((-sum(weight[t] * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c), i))
        ranked = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:most]
        out += [(q, k, i, -s) for k, (s, i) in enumerate(ranked, 1)]
    return sorted(out, key=str)


def test_shared_sums_add_up():
    r = np.random.default_rng(3)
    sets = [set(r.choice(60, int(r.integers(1, 25)), replace=False).tolist()) for _ in range(50)] + [set()]
    sums, parts = share_sums(sets, 60)
    holds = [{t} for t in range(60)]
    for a, b in sums:
        assert not holds[a] & holds[b]
        holds.append(holds[a] | holds[b])
    assert [set().union(*(holds[p] for p in own)) for own in parts] == sets
    assert sum(map(len, parts)) + len(sums) < sum(map(len, sets)) * 0.8


def test_made_up_texts(spark, monkeypatch):
    r = np.random.default_rng(1)
    known = [f"w{i}" for i in range(30)] + ["É", "l'eau", "W3"]
    docs = [(i, " ".join(r.choice(known, int(r.integers(1, 60))))) for i in range(400)]
    docs += [(i, "same W1 w2") for i in range(900, 700, -1)] + [(5, "w1 w1"), (5, "w1 w1"), (None, "w1"), (1000, None), (1001, " .. "), (1002, "w9 " * 200_000)]
    queries = [(str(k), " ".join(r.choice(known, 8))) for k in range(20)] + [("20", "same"), ("20", "w1"), (None, "w2 nowhere"), ("21", None), ("22", "?"), ("23", "nowhere")]
    table = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "0 AS score", "0 AS item_id").repartition(5)
    items = spark.createDataFrame(queries, "item_id string, text string")
    want = brute(docs, queries)
    assert sorted(map(tuple, search(table, items).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "BLOCK", 7)
    assert sorted(map(tuple, search(table, items).collect()), key=str) == want
    assert search(table, items.limit(0)).count() == search(table.limit(0), items).count() == 0


def test_all_documents(spark):
    docs, items = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    want = brute([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])
    got = benchmark_documents(spark, data_dir("sf0.01"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == want
