"""Token stores: exact ids against whole-text encoding, exact round trips, odd rows."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from countypulse.llm.grammar import compress, expand, expansion_lengths
from countypulse.llm.token_store import read_id_range, read_token_store, token_file_digest, write_token_store
from tests.conftest import data_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Two made-up texts whose letters follow the parity of bits in their place. Simple sums over them are equal.
TWINS = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(2048)) for k in (0, 1)]
#: Made-up texts with odd spacing, signs and scripts.
ODD = ["", None, "  a  b\n\n c\t d . , x.y,z 's 'tis l'été, où É. × , ×. ÷, a×,b", "<|endoftext|> \"x\"", "é. ≠ .̸ Á ,́", "x!\x1c y ?\x1f\n z", "ΑΣ ΣΑΣ. ß İ", "the " * 3000, "\U0001f600 ok.", "hello <|startoftext|> world  <|endoftext|>, x<|endoftext|>y <|endoftext", *TWINS]


def expected(texts, end_id=1):
    t = Tokenizer.from_file(WORDS)
    return [[*t.encode(x or "", add_special_tokens=False).ids, end_id] for x in texts]


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_grammar_round_trip_and_ranges(n):
    ids = np.random.default_rng(1).integers(0, 5, n)
    ids[n // 3 : n // 2] = 3
    symbols, rules = compress(ids, 10)
    lengths = expansion_lengths(rules, 10)
    assert expand(symbols, rules, lengths, 10).tolist() == ids.tolist()
    assert expand(symbols, rules, lengths, 10, 7, 1234).tolist() == ids[7:1234].tolist()
    assert n < 100 or len(symbols) < n / 2


def test_store_of_odd_rows(spark, scratch):
    rows = [(5 * i, t, "extra") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (5, "again", "x"), (10, ODD[2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    path = f"{scratch}/store"
    write_token_store(docs, path, WORDS, end_id=1, shard_tokens=500)
    got = read_token_store(spark, path).orderBy("start").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = expected([r[1] for r in order])
    assert [r.doc_id for r in got] == [r[0] for r in order]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in got] == want
    assert [r.start for r in got] == [sum(map(len, want[:i])) for i in range(len(want))]


def test_any_range_of_ids(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i} of the day, " * (i % 40)) for i in range(300)], "doc_id long, text string")
    write_token_store(docs.repartition(4), f"{scratch}/ranges", WORDS, end_id=1, shard_tokens=700)
    ids = [i for r in read_token_store(spark, f"{scratch}/ranges").orderBy("start").collect() for i in np.frombuffer(r.tokens, "<u4").tolist()]
    for start, stop in ((0, 1), (699, 2105), (5, 5), (len(ids) - 3, len(ids) + 9), (0, len(ids))):
        parts = read_id_range(spark, f"{scratch}/ranges", start, stop).orderBy("start").collect()
        assert [i for r in parts for i in np.frombuffer(r.tokens, "<u4").tolist()] == ids[start:stop]
        assert not parts or parts[0].start == start


def test_long_repeats_become_few_symbols():
    ids = np.tile(np.random.default_rng(6).permutation(500), 40)
    symbols, rules = compress(ids, 1000)
    assert len(symbols) < len(ids) / 15 and expansion_lengths(rules, 1000).max() >= 16
    assert expand(symbols, rules, expansion_lengths(rules, 1000), 1000).tolist() == ids.tolist()


def test_empty_table(spark, scratch):
    write_token_store(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", WORDS, end_id=1)
    assert read_token_store(spark, f"{scratch}/none").count() == 0


def test_digest_matches_whole_text_encoding(spark):
    folder = data_dir("sf0.001")
    got = token_file_digest(spark, folder).orderBy("doc_id").collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    want = expected([d.text for d in docs])
    assert [r.doc_id for r in got] == [d.doc_id for d in docs]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in want]
    assert [r.start for r in got] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert [r.n_tokens for r in got] == list(map(len, want))
