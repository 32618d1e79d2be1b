"""Language identification: held-out accuracy, exact forward-backward, switched texts, odd rows."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from countypulse.llm.crf import _chains, _forward_backward, _label, _messages, letter_spans
from countypulse.llm.language import document_languages, fit_languages, identify_languages
from tests.conftest import data_dir


def test_forward_backward_matches_all_paths():
    r = np.random.default_rng(2)
    evidence, moves, lengths = r.normal(size=(3, 5, 3)), r.normal(size=(3, 3)), np.array([5, 3, 1])
    both, expected = _forward_backward(evidence, lengths, moves)
    pairs, ones = np.zeros((3, 3)), np.ones((3, 3), np.float32)
    for k, n in enumerate(lengths):
        paths = list(itertools.product(range(3), repeat=int(n)))
        mass = np.exp([sum(evidence[k, t, p[t]] for t in range(n)) + sum(moves[p[t - 1], p[t]] for t in range(1, n)) for p in paths])
        mass /= mass.sum()
        for t in range(n):
            want = [sum(m for m, p in zip(mass, paths, strict=True) if p[t] == c) for c in range(3)]
            assert np.allclose(both[k, t], want)
            assert np.allclose(_label(evidence.astype(np.float32), lengths, moves, ones, ones)[k, t], want, atol=1e-4)
            for m, p in zip(mass, paths, strict=True):
                if t:
                    pairs[p[t - 1], p[t]] += m
    assert np.allclose(expected, pairs)


def test_chains_know_the_whole_text():
    r = np.random.default_rng(4)
    texts = [r.normal(size=(n, 3)) for n in (1, 64, 65, 300, 129, 0, 5)]
    moves = r.normal(size=(3, 3)) + 3 * np.eye(3)
    sizes = np.array([len(t) for t in texts])
    padded, lengths, chain, place = _chains(np.concatenate(texts).astype(np.float32), sizes)
    got = _label(padded, lengths, moves, *_messages(padded, lengths, moves, -(-sizes // 64)))[chain, place]
    want = np.concatenate([_forward_backward(t[None], np.array([len(t)]), moves)[0][0] for t in texts if len(t)])
    assert np.allclose(got, want, atol=1e-4)


def test_long_runs_of_letters_are_read_whole():
    texts = ["日本語の文章" * 50, "a" * 48 + "bc", "", "é" * 24 + "é x", "x" + "é" * 30]
    raw = [t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.r_[0, np.cumsum(list(map(len, raw)))]
    starts, ends, bounds = letter_spans(data, offsets)
    words = [data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)]
    assert all(len(w.encode()) <= 51 for w in words) and len(words) == bounds[-1]
    assert ["".join(words[a:b]) for a, b in itertools.pairwise(bounds)] == [t.replace(" ", "") for t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


def test_held_out_accuracy(spark, docs):
    rows = document_languages(spark, data_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id").collect()
    judged = [r for r in rows if r.held_out and r.lang_pred != "und"]
    assert len(rows) == docs.count() and 0.15 < len(judged) / len(rows) < 0.35
    assert np.mean([r.lang_pred == r.lang for r in judged]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_switched_text_and_odd_rows(spark, docs):
    model = fit_languages(docs)
    one, two = (docs.where(f"lang = '{k}' AND length(text) BETWEEN 300 AND 3000").orderBy("doc_id").first().text for k in ("en", "de"))
    [(_, _, _, _, each)] = model.label_words(pa.array([" ".join(one.split()[:30] + two.split()[:30])]))
    labels = [model.languages[k] for k in each.argmax(axis=1)]
    assert labels[:25].count("en") > 22 and labels[35:].count("de") > 20
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — 3!"), (4, one), (4, one), (None, two)], "doc_id int, text string").selectExpr("*", "'x' AS score")
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(odd, model).collect())
    assert got == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    none = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(odd, none).collect()} == {"und"}
    assert identify_languages(odd.limit(0), model).count() == 0
