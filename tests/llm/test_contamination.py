"""Contamination against a brute-force search over all windows."""

import hashlib
import re

from countypulse.llm.contamination import contaminated_documents, find_contamination
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute(text, items, size=10):
    own, hit, found = WORD.findall(lowered(text)), set(), set()
    for item, other in items:
        w = WORD.findall(lowered(other))
        windows = {tuple(w[i : i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set()
        for part in windows:
            for i in range(len(own) - len(part) + 1):
                if tuple(own[i : i + len(part)]) == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


ITEMS = [(1, "one Two three four five six seven eight nine ten eleven twelve"), (12, "Short é item"), (3, "..."), (4, None), (5, "three four five six seven eight nine ten eleven twelve 13"), (6, "a a a a a a a a a a a"), (None, "x y")]
TEXTS = [
    None, "", "?!", "short É item short é item", "x ONE, two; three-four five six seven eight nine ten! eleven twelve 13 é",
    "a " * 40, "é" * 3 + " short é\nitem", "one two three four five six seven eight nine", "preshort é item", "x y",
]


def test_made_up_texts_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id int, text string, items int")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    got = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    known = [i for i in ITEMS if i[0] is not None]
    for i, text in enumerate(TEXTS):
        assert (got[i].n_words, got[i].n_hit, got[i].items) == brute(text, known), text
        for s in got[i].spans:
            assert WORD.fullmatch(lowered(text[s.start])) and WORD.fullmatch(lowered(text[s.end - 1]))
    assert [TEXTS[3][s.start : s.end] for s in got[3].spans] == ["short é item"]
    assert {r.n_hit for r in find_contamination(docs, items.limit(0)).collect()} == {0}


def test_all_documents_match_brute_force(spark):
    folder = data_dir("sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    rows = contaminated_documents(spark, folder).collect()
    assert len(rows) == len(docs) and any(r.contaminated for r in rows)
    for r in rows:
        n, hit, found = brute(docs[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
