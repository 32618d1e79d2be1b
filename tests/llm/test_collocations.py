"""Collocations against direct counts of all phrases."""

import re
from collections import Counter

from countypulse.llm.collocations import document_collocations, phrase_collocations
from tests.conftest import data_dir


def brute(rows, least=10, share=50, most=2000):
    """Count every phrase in the texts, score all cuts and drop what longer phrases cover."""
    counts, sizes = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = []
        for p, a in own.items():
            if len(p) == 1 or a < least:
                continue
            cuts = [(1000000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            found.append((p, a, left, right, score))
        covered = {q for p, a, *_ in found if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= share * own[q]}
        ranked = sorted((-s, -a, " ".join(p).encode(), left, right) for p, a, left, right, s in found if p not in covered)
        out += [(lang, k, p.decode(), -a, left, right, sizes[lang], -s) for k, (s, a, p, left, right) in enumerate(ranked[:most], 1)]
    return sorted(out)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_made_up_texts(spark):
    # Made-up texts with one very common pair, repeats within a phrase and odd rows.
    texts = [(f"Of the w{i % 7} x. of the W{i} y{i % 3}, a a a a\tb b; é à {'of the' if i % 2 else 'the of'}", "en") for i in range(60)]
    texts += [("new york city\nnew york city: new york!", None), ("new york", None)] * 6
    texts += [(None, "fr"), ("", "fr"), (" .,\t\n", None), ("only once", "fr"), ("lone " * 40, "de")] + [("z  q", "en")] * 12
    docs = spark.createDataFrame(texts, "text string, lang string").selectExpr("text", "lang", "1 AS n", "'x' AS phrase")
    assert rows_of(phrase_collocations(docs)) == brute(texts)
    assert rows_of(phrase_collocations(docs, most=3)) == brute(texts, most=3)
    assert phrase_collocations(docs.limit(0)).count() == 0


def test_large_counts_stay_exact(spark):
    # One long text: its counts multiply to more than 64 bits.
    texts = [("p q " * 3_000_000, "en"), ("p, q, " * 999, "en")]
    [row] = [r for r in phrase_collocations(spark.createDataFrame(texts, "text string, lang string")).collect() if r.phrase == "p q p"]
    p, pq, qp, a = 3_000_999, 3_000_000, 2_999_999, 2_999_999
    assert (row.a, row.score) == (a, min(1000000 * a * a // (p * qp), 1000000 * a * a // (pq * p)))


def test_all_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = rows_of(document_collocations(spark, data_dir("sf0.01")))
    assert got == brute([(r.text, r.lang) for r in docs.collect()]) and len(got) > 1000
