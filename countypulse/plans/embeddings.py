"""Short vectors for communities, learned from who visits them.

Authors and communities form a sparse matrix of visits. Its strongest common
patterns are found by randomised subspace iteration: start from random vectors
of the communities, carry them over to the authors and back, and repeat. Each
pass is two joins and two sums over the visits; only small square matrices, a
few dozen numbers wide, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.session import cut_lineage
from countypulse.sources.tables import Tables

SIZE = 8
#: So many more directions are followed than are kept, which makes few passes enough.
SPARE = 16
#: The search ends once a pass explains less than this share more.
GAIN, PASSES = 0.0005, 30


def visit_weights(residents: DataFrame, links: DataFrame) -> DataFrame:
    """``author_id, community_id, weight``: ln(1 + weeks) in which an author's residents link to a community.

    Repeated links count once; links without a resident are left out.
    """
    weekly = links.where("grain = 'week'").select("resident_id", "community_id", "year", "period")
    visits = weekly.join(residents.select("resident_id", "author_id"), "resident_id")
    weeks = visits.select("author_id", "community_id", "year", "period").distinct().groupBy("author_id", "community_id")
    return weeks.agg(F.log1p(F.count("*").cast("double")).alias("weight"))


def _carry(weights: DataFrame, vectors: DataFrame, to: str, columns: list[str]) -> DataFrame:
    """Weighted sums of one side's vectors for every member of the other side."""
    side = "community_id" if to == "author_id" else "author_id"
    return cut_lineage(weights.join(vectors, side).groupBy(to).agg(*(F.sum(F.col("weight") * F.col(c)).alias(c) for c in columns)))


def _products(vectors: DataFrame, columns: list[str]) -> np.ndarray:
    """Sums of products of all pairs of columns."""
    n = len(columns)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n))
        for batch in batches:
            own = np.stack([batch.column(c).to_numpy() for c in columns])
            total += own @ own.T
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n * n)), pa.array(total.ravel())], ["place", "value"])

    summed = vectors.select(*columns).mapInArrow(multiply, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(n * n)
    for r in summed.collect():
        out[r.place] = r.value
    return out.reshape(n, n)


def _turn(vectors: DataFrame, key: str, columns: list[str], matrix: np.ndarray) -> DataFrame:
    """Every row's vector times a small matrix."""
    turned = [sum((F.col(c) * float(m) for c, m in zip(columns[1:], column[1:], strict=True)), F.col(columns[0]) * float(column[0])) for column in matrix.T]
    return vectors.select(key, *(v.alias(c) for v, c in zip(turned, columns, strict=False)))


def embed_communities(weights: DataFrame, size: int = SIZE, seed: int = 7) -> DataFrame:
    """``community_id, visitors, vector``: every community's visits projected on the ``size`` strongest directions.

    ``weights`` has one row per author and community. Vectors explain at least 99
    percent of what any ``size`` directions could. Only lengths and inner products
    carry meaning. With fewer patterns than elements, the last elements are 0.
    """
    weights = cut_lineage(weights)
    columns = [f"v{k}" for k in range(size + SPARE)]
    start = [F.when(F.xxhash64(F.lit(seed), F.lit(k), "community_id") % 2 == 0, 1.0).otherwise(-1.0).alias(c) for k, c in enumerate(columns)]
    known = weights.groupBy("community_id").agg(F.count("*").alias("visitors"))
    vectors, before = known.select("community_id", *start), 0.0
    for _ in range(PASSES):
        authors = _carry(weights, vectors, "author_id", columns)
        # Directions of equal length at right angles: the authors' vectors times this matrix.
        lengths, turn = np.linalg.eigh(_products(authors, columns))
        kept = lengths > max(lengths.max(initial=0.0), 1e-300) * 1e-12
        upright = np.where(kept, turn / np.sqrt(np.where(kept, lengths, 1.0)), 0.0)
        vectors = cut_lineage(_turn(_carry(weights, authors, "community_id", columns), "community_id", columns, upright))
        strength, axes = np.linalg.eigh(_products(vectors, columns))
        explained = float(strength[::-1][:size].sum())
        if explained - before <= GAIN * explained:
            break
        before = explained
    best = _turn(vectors, "community_id", columns, axes[:, ::-1][:, :size])
    # What rounding leaves of missing patterns is cleared.
    real = strength[::-1][:size] > strength.max() * 1e-12
    elements = [F.col(c) if ok else F.lit(0.0) for c, ok in zip(columns[:size], real, strict=True)]
    return known.join(best, "community_id").select("community_id", "visitors", F.array(*elements).alias("vector"))


def community_embedding_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for every community that weekly residents link to."""
    t = Tables(spark, data_dir)
    return embed_communities(visit_weights(t.residents, t.links))


def write_community_embeddings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    community_embedding_build(spark, data_dir).write.mode("overwrite").parquet(out_dir)
