"""Phrases whose words occur together more often than their parts suggest.

The words of a language form a weighted de Bruijn graph. Its nodes are runs of
two words; a run of three words is an edge from its first two to its last two.

1. Every word of a text starts exactly one run: an edge, or a shorter run where
   its piece ends first. Only these are counted.
2. Shorter phrases are not counted in the texts again. A phrase occurs as often
   as all edges that begin with it, plus the shorter runs at the ends of pieces.
3. Where at least a given share of a node's occurrences passes through one edge,
   the node is compacted into that edge, so the longer phrase stands for both.
4. Each remaining phrase is scored by its weakest cut into two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.llm.arrays import LOWER, text_slices, word_spans
from countypulse.llm.shared import stored
from countypulse.llm.words import number_words
from countypulse.operators.ordering import cap_per_group

LEAST, SHARE, MOST = 10, 50, 2000
_STOP, _WORD = np.zeros(256, np.int32), np.ones(256, bool)
_STOP[[*b".,;:!?", 10, 11, 12, 13]] = 1
_WORD[[*b".,;:!? \t", 10, 11, 12, 13]] = False
#: So many runs are counted at a time, or fewer if their words have too many numbers for three to fit into 64 bits.
_RUNS, _BITS = 1 << 22, np.uint64(21)
#: Rows that leave a worker at once.
_ROWS = 1 << 17
#: A node with more than this share of a sample's runs is spread over ``_PARTS`` groups.
_CROWDED, _PARTS = 0.001, 64
_RUN = "lang string, node string, next string, n bigint"


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of up to three words from every word on: node, next word and count within a slice of texts."""
    for batch in batches:
        column = batch.column("lang").dictionary_encode()
        for row, offsets, data in text_slices(batch.column("text"), 12 << 20):
            low = LOWER[data]
            starts, ends, bounds = word_spans(low, offsets, _WORD)
            texts = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
            pieces = np.cumsum(_STOP[low], dtype=np.int32)[starts] if len(starts) else starts
            goes_on = np.zeros(len(starts) + 2, bool)
            goes_on[: max(len(starts) - 1, 0)] = (pieces[1:] == pieces[:-1]) & (texts[1:] == texts[:-1])
            langs = column.indices.to_numpy()[row + texts]
            at, n = 0, 0
            while (at := at + n) < len(starts):
                n = min(_RUNS, len(starts) - at)
                while len((numbered := number_words(low, starts[at : at + n + 2], ends[at : at + n + 2]))[1]) >= (1 << 21) - 1:
                    n //= 2
                numbers, words = numbered
                numbers = np.r_[numbers + 1, 0, 0].astype(np.uint64)  # 0: no word
                second = np.where(goes_on[at : at + n], numbers[1 : n + 1], 0)
                third = np.where(goes_on[at : at + n] & goes_on[at + 1 : at + n + 1], numbers[2 : n + 2], 0)
                keys = (numbers[:n] << _BITS | second) << _BITS | third
                for lang in np.unique(langs[at : at + n]):
                    found, sizes = np.unique(keys[langs[at : at + n] == lang], return_counts=True)
                    for k in range(0, len(found), _ROWS):
                        runs, counts = found[k : k + _ROWS], sizes[k : k + _ROWS]
                        first, second, third = (_words(words, runs >> (_BITS * np.uint64(back))) for back in (2, 1, 0))
                        node = pc.binary_join_element_wise(first, second, " ", null_handling="skip")
                        name = column.dictionary.take(pa.array(np.full(len(runs), lang)))
                        yield pa.RecordBatch.from_arrays([name, node, third, pa.array(counts)], ["lang", "node", "next", "n"])


def _words(words: pa.Array, numbers: np.ndarray) -> pa.Array:
    numbers = (numbers & np.uint64((1 << 21) - 1)).astype(np.int64) - 1
    return words.take(pa.array(numbers, mask=numbers < 0))


def _graph(texts: DataFrame, least: int) -> DataFrame:
    """Words, nodes and edges with their counts: ``words`` says how many words a phrase has.

    Phrases of two and three words are left out below ``least``. A node that was
    spread over several groups has one row for each.
    """
    # The sample decides only which nodes are spread over more groups, never what is counted.
    sample = texts.sample(0.01, 7).mapInArrow(_count_runs, _RUN).groupBy("node").agg(F.sum("n").alias("n"))
    total = sample.agg(F.sum("n")).first()[0] or 0
    crowded = [r.node for r in sample.where(F.col("n") > max(total * _CROWDED, 100)).collect()]
    part = F.when(F.col("node").isin([*crowded, ""]), F.pmod(F.hash("next"), F.lit(_PARTS)) + 1).otherwise(0)
    # Rows of a node meet in one partition, so the three counts below share one shuffle.
    placed = texts.mapInArrow(_count_runs, _RUN).withColumn("part", part).repartition("lang", "node", "part")
    runs = placed.groupBy("lang", "node", "part", "next").agg(F.sum("n").alias("n"))
    # A filter on the key columns would move below the shuffle, which would then serve this count alone.
    edges = runs.where(F.col("n") >= least).withColumn("words", F.when(F.col("next").isNull(), 0).otherwise(3))
    flows = placed.groupBy("lang", "node", "part").agg(F.sum("n").alias("n"), F.count("next").alias("edges"))
    flows = flows.where("edges >= 0")  # always so; it keeps the column, and with it the shuffle that all counts share
    words = flows.groupBy("lang", F.substring_index("node", " ", 1).alias("phrase")).agg(F.sum("n").alias("n"))
    return (
        edges.select("lang", F.concat_ws(" ", "node", "next").alias("phrase"), "n", "words")
        .union(flows.where(F.when(F.col("part") == 0, F.col("n") >= least).otherwise(True)).select("lang", "node", "n", F.when(F.contains("node", F.lit(" ")), 2).otherwise(0)))
        .union(words.select("lang", "phrase", "n", F.lit(1)))
    )


def phrase_collocations(docs: DataFrame, least: int = LEAST, share: int = SHARE, most: int = MOST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two or three words of every language.

    Pieces of text end at ``. , ; : ! ?`` and line breaks, words at spaces and
    tabs, and the case of A-Z does not count. A phrase must occur ``least``
    times, and no longer phrase around it may have ``share`` percent of its
    occurrences. ``a``, ``l`` and ``r`` count the phrase and the two parts of its
    weakest cut, ``n`` all words of the language; the score is the millionfold of
    ``a * a / (l * r)``. Equal scores are ordered by count, then by phrase.

    A null text is empty and a null language is ``und``. Repeated rows count
    again. An empty table gives no rows. Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    graph = stored(_graph(texts, least), "phrases")
    edges = graph.where("words = 3").select("lang", "phrase", "n")
    nodes = graph.where("words = 2").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = graph.where("words = 1").select("lang", "phrase", "n")

    through = edges.select("lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "n")
    strongest = through.groupBy("lang", "phrase").agg(F.max("n").alias("through"))
    apart = nodes.join(strongest, ["lang", "phrase"], "left").where(F.coalesce(F.col("through") * 100 < F.col("n") * share, F.lit(True)))

    left, right = (F.substring_index("phrase", " ", k) for k in (1, -1))
    cuts = apart.select("lang", "phrase", "n", F.lit(1).alias("cut"), left.alias("left"), right.alias("right")).union(
        edges.select("lang", "phrase", "n", F.lit(1), left, F.substring_index("phrase", " ", -2))
    ).union(edges.select("lang", "phrase", "n", F.lit(2), F.substring_index("phrase", " ", 2), right))
    counts = nodes.union(words.where(F.col("n") >= least))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (f"cast({c} as decimal(15,0))" for c in ("n", "l", "r"))  # products pass 64 bits
    scored = cuts.withColumn("score", F.expr(f"cast(1000000 as decimal(7,0)) * ({a} * {a}) div ({l} * {r})"))
    weakest = scored.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    best = cap_per_group(weakest.select("lang", "phrase", "a", "at.l", "at.r", "at.score"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], most, "rank")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language of all documents."""
    return phrase_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
