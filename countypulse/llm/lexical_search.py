"""The best documents for each of many queries, ranked by the words they share.

Queries overlap: most of their words are in other queries as well. So they are
answered together.

1. One pass over the texts keeps, per document, its length and how often it has
   each word of any query.
2. Sets of words that several queries share are mined from the queries
   (``shared_terms``). Sums build on one another and form a directed graph.
3. A second pass over these counts computes each shared sum once for a block of
   documents and adds the sums up to the scores of all queries.
4. Every task keeps the best documents of each query, and the best of those win.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.llm.arrays import LOWER, text_slices, word_spans
from countypulse.llm.shared import stored
from countypulse.llm.shared_terms import share_sums
from countypulse.llm.words import number_words
from countypulse.operators.ordering import cap_per_group

MOST = 50
#: Queries are answered in blocks of at most so many, which bounds what every worker holds.
BLOCK = 5000
#: Numbers in memory while a block of documents is scored.
_CELLS = 1 << 23


def query_terms(text: str | None) -> set[str]:
    """Distinct words: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    return {data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)}


def _count_terms(terms: list[str]):
    """Per document: number of words, and the numbers and counts of the terms it has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size = pa.array(terms, pa.string()), len(terms)
        for batch in batches:
            for row, offsets, data in text_slices(batch.column("text"), 1 << 23):
                low = LOWER[data]
                starts, ends, bounds = word_spans(low, offsets)
                numbers, words = number_words(low, starts, ends)
                term = pc.index_in(words, value_set=known).fill_null(-1).to_numpy()[numbers].astype(np.int64)
                texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                found, counts = np.unique((texts * size + term)[term >= 0], return_counts=True)
                cuts = np.searchsorted(found, np.arange(len(bounds)) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(v)) for v in ((found % max(size, 1)).astype(np.int32), counts)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(cuts) - 1), pa.array(np.diff(bounds)), *lists], ["id", "n", "terms", "counts"])

    return count


class _Best:
    """The ``most`` best documents of each query so far: highest score, then smallest id."""

    def __init__(self, queries: int, most: int):
        self.most, self.least = most, np.ones(queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, at = np.nonzero(scores >= self.least[:, None])
        self.new.append(np.stack([query, -scores[query, at], ids[at]]))
        self.waiting += len(query)
        if self.waiting > len(self.least) * self.most:
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, self.new, self.waiting = rows[:, place < self.most], [], 0
        last = rows[:, place == self.most - 1]
        self.least[last[0]] = -last[1]
        return self.rows


def _score(weights: np.ndarray, sums: list[tuple[int, int]], parts: list[list[int]], documents: int, words: int, most: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, terms = _Best(len(parts), most), len(weights)
        block = max(_CELLS // (terms + len(sums) + len(parts) + 1), 16)
        for batch in batches:
            for i in range(0, batch.num_rows, block):
                rows = batch.slice(i, block)
                n = rows.column("n").to_numpy()
                length = 50 + np.array([50 * k * documents // words for k in n.tolist()], np.int64)
                lists = rows.column("terms")
                at = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
                term, tf = lists.flatten().to_numpy(), rows.column("counts").flatten().to_numpy()
                sheet = np.zeros((terms + len(sums), len(n)), np.int64)
                sheet[term, at] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[at]))
                for k, (a, b) in enumerate(sums, terms):
                    np.add(sheet[a], sheet[b], out=sheet[k])
                scores = np.stack([sheet[own].sum(axis=0) for own in parts])
                best.add(scores, rows.column("id").to_numpy())
        query, score, doc = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(doc), pa.array(-score)], ["query", "id", "score"])

    return rank


def search(docs: DataFrame, queries: DataFrame, most: int = MOST, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``most`` best documents of every query: query id, ``rank``, document id and ``score``.

    A word counts more the fewer documents have it, and less the longer the
    document is; repeats add ever less. All arithmetic after the weights of the
    words is on whole numbers, so equal documents get equal scores; the smaller
    id comes first then. Documents without a word of the query are left out.

    Document ids are whole numbers. A document without an id counts for the
    weights and is never returned; repeated rows are ranked one by one. Null
    texts have no words. Rows with the same query id are one query with the words
    of all; a query without words has no result. Empty tables give no rows.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_col).alias("query_id"), F.col(query_text_col).alias("text"))
    blocks = math.ceil(asked.select("query_id").distinct().count() / BLOCK)
    found = []
    for k in range(blocks):
        own: dict = {}
        for r in asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == k).collect():
            own.setdefault(r.query_id, set()).update(query_terms(r.text))
        ids = sorted((i for i in own if own[i]), key=lambda i: (i is not None, i))
        if ids:
            names = spark.createDataFrame(list(enumerate(ids)), f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}")
            found.append(_answer(docs, [own[i] for i in ids], most, id_col, text_col).join(F.broadcast(names), "query"))
    if not found:
        found = [asked.limit(0).select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("score"))]
    columns = [F.col("query_id").alias(query_col), "rank", F.col("id").alias(id_col), "score"]
    result = found[0].select(*columns)
    for more in found[1:]:
        result = result.union(more.select(*columns))
    return result


def _answer(docs: DataFrame, queries: list[set[str]], most: int, id_col: str, text_col: str) -> DataFrame:
    terms = sorted(set().union(*queries))
    number = {t: k for k, t in enumerate(terms)}
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    counted = stored(texts.mapInArrow(_count_terms(terms), "id bigint, n bigint, terms array<int>, counts array<bigint>"), "term-counts").where("n > 0")
    documents, words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * having.get(k, 0) + 1))) for k in range(len(terms))], np.int64)
    sums, parts = share_sums([[number[t] for t in q] for q in queries], len(terms))
    scored = counted.where("id IS NOT NULL").mapInArrow(_score(weights, sums, parts, documents, words, most), "query int, id bigint, score bigint")
    return cap_per_group(scored, ["query"], [F.desc("score"), "id"], most, "rank")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best of all documents for every benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, benchmark)
