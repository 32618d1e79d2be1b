"""Packed sequences: every id once, no gaps, bounded length, little padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from countypulse.llm.differencing import fill, partition
from countypulse.llm.packing import pack_documents, packed_pieces
from tests.conftest import data_dir

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows, texts, capacity, end_id=0):
    t = Tokenizer.from_file(BYTES)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append((r.start, np.frombuffer(r.tokens, "<u4").tolist(), r.doc_tokens, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(docs) == set(texts)
    for i, pieces in docs.items():
        want = [*t.encode(texts[i] or "", add_special_tokens=False).ids, end_id]
        got = []
        for start, ids, total, length in sorted(pieces):
            assert (start, total, length) == (len(got), len(want), len(ids))
            got += ids
        assert got == want
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert 0 < end <= capacity
    return len(sequences)


def test_differencing_balances_better_than_dealing_in_turn():
    sizes = np.random.default_rng(3).integers(1, 1000, 200)
    parts, sums = partition(sizes, 20)
    assert np.bincount(parts, sizes, 20).tolist() == sums.tolist()
    assert np.ptp(sums) < np.ptp(np.bincount(np.arange(200) % 20, sizes, 20)) / 10


@pytest.mark.parametrize("sizes", [[], [5], [100], [60, 60, 60], [1] * 250, [99, 99, 2]])
def test_fill_uses_fewest_parts(sizes):
    pieces = fill(np.array(sizes, np.int64), 100)
    assert sum(p[2] for p in pieces) == sum(sizes)
    assert len({p[3] for p in pieces}) == -(-sum(sizes) // 100)


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "word " * 5000, 4: "é\n\nè  é .", 5: "a b", None: "no id"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, length int")
    check(pack_documents(docs, BYTES, end_id=0, capacity=64).collect(), texts, 64)
    assert pack_documents(docs.limit(0), BYTES, end_id=0).count() == 0


def test_all_documents_with_little_padding(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = pack_documents(docs, BYTES, end_id=0).collect()
    n = check(rows, {r.doc_id: r.text for r in docs.collect()}, 1024)
    assert n * 1024 < 1.02 * sum(r.length for r in rows)
    assert packed_pieces(spark, data_dir("sf0.001")).columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
