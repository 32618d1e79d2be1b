"""Benchmark contamination: word windows of test items found in documents.

All windows of all items go into one Aho-Corasick automaton, which reads each
normalised document once. Normalising turns a text into its lower-cased words
with single spaces between them, so a match's end gives the word it ends at,
and word numbers lead back to places in the original text.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.llm.arrays import LOWER, WORD_BYTES
from countypulse.llm.shared import id_schema

WINDOW = 10
_PLAIN = bytes(np.where(WORD_BYTES, LOWER, 32).astype(np.uint8))
RESULT = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>"


def words(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def build_automaton(items: list[tuple[str, str | None]], window: int = WINDOW) -> ahocorasick.Automaton:
    """One automaton for (item id, text) pairs; each window leads to its length and its items."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - window, 0) + 1 if own else 0):
            part = own[i : i + window]
            found.setdefault(b" ".join(part), (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, (length, ids) in found.items():
        # Latin-1 gives one character per byte, so matching is exact on UTF-8.
        automaton.add_word(f" {key.decode('latin-1')} ", (length, sorted(ids)))
    automaton.make_automaton()
    return automaton


def hits(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """(number of words, runs of words inside any window's occurrence, items found)."""
    own = words(text)
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    if own and len(automaton):
        line = f" {b' '.join(own).decode('latin-1')} "
        ends: list[int] | None = None
        for at, (length, ids) in automaton.iter(line):
            if ends is None:  # where each word's following space lies
                ends = np.cumsum([len(w) + 1 for w in own]).tolist()
            last = bisect.bisect_left(ends, at) + 1
            items.update(ids)
            # Matches come in order of their ends; a longer one may begin before earlier runs.
            first = last - length
            while runs and runs[-1][1] >= first:
                first = min(first, runs.pop()[0])
            runs.append((first, last))
    return len(own), runs, items


def character_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where runs of words lie in the original text, in code points."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    member = np.r_[False, WORD_BYTES[data], False]
    starts, ends = np.flatnonzero(member[1:-1] & ~member[:-2]), np.flatnonzero(member[1:-1] & ~member[2:]) + 1
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return [(int(points[starts[a]]), int(points[ends[b - 1]])) for a, b in runs]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: its id, words, words hit, item ids found and the hit places.

    ``spans`` are code point ranges of the original text. The benchmark is a
    query set of bounded size and is held by every worker. Null and empty texts
    have no words; an item without words or without an id is never found;
    repeated rows are judged again; empty tables give no rows or no hits.
    """
    spark = docs.sparkSession
    known = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    items = [tuple(r) for r in known.dropna(subset=["id", "text"]).distinct().collect()]
    shared = spark.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value, window)
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for text in batch.column("text"):
                plain = text.as_py()
                n, runs, found = hits(plain, automaton)
                for column, value in zip(out, (n, sum(b - a for a, b in runs), sorted(found), [{"start": a, "end": b} for a, b in character_spans(plain, runs)] if runs else []), strict=True):
                    column.append(value)
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(out, types, strict=True))], ["id", "n_words", "n_hit", "items", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, id_schema(docs, id_col, RESULT)).withColumnRenamed("id", id_col)


_built: dict[str, ahocorasick.Automaton] = {}


def _automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """This worker's automaton, kept between tasks."""
    key = hashlib.md5(repr((window, sorted(items))).encode()).hexdigest()
    if key not in _built:
        _built.clear()
        _built[key] = build_automaton(items, window)
    return _built[key]


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents against all benchmark items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_contamination(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
