"""Order-dependent operators: gap-free numbering, per-group caps and chunking.

A global ``row_number()`` over an unpartitioned window runs in one task.
:func:`dense_index` instead range-partitions the rows on their ordering key,
numbers rows inside each partition, and adds offsets computed from
per-partition counts. The only large shuffle is the range exchange. The
offset table holds one row per (partition, group), at most partitions +
groups rows because each group spans a contiguous run of partitions; it is
broadcast back when it is known to be small and shuffle-joined otherwise.
The numbered partitions are checkpointed once, because range bounds come
from a sample and a second evaluation could cut the partitions elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countypulse.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id(): partition id above, record number below


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def dense_index(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 0..n-1 within each ``by`` group in ``order``, with no gaps.

    ``by`` + ``order`` must identify a row (break ties with an id), so the
    numbering is deterministic. Rows are range-partitioned on
    ``by + order`` and sorted within partitions; a row's number is its
    group's offset from earlier partitions plus its position among the
    group's rows in its own partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = list(by)
    keys = _cols(by) + _cols(order)
    pos_mask = (1 << _POSITION_BITS) - 1
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _POSITION_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(pos_mask)))
    )
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # Rows without a group are a group of their own, so the join treats nulls as equal.
    offsets = offsets.select("_off", "_first", *[F.col(k).alias(f"_own_{i}") for i, k in enumerate(["_pid", *by])])
    same = [F.col(k).eqNullSafe(F.col(f"_own_{i}")) for i, k in enumerate(["_pid", *by])]
    return (
        ranged.join(offsets, same)
        .withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_first")).cast("long"))
        .select(*df.columns, name)
    )


def chunk(
    df: DataFrame,
    size: int,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "chunk",
) -> DataFrame:
    """Consecutive groups of ``size`` rows within each ``by`` group; the last may be short."""
    idx = f"_{name}_idx"
    return (
        dense_index(df, order, by, idx)
        .withColumn(name, F.floor(F.col(idx) / F.lit(size)).cast("long"))
        .drop(idx)
    )


def cap_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int | None,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group in ``order`` (all rows when ``n`` is None).

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so a hot group sends at most ``n`` rows per map task. Spark
    does so up to ``spark.sql.optimizer.windowGroupLimitThreshold`` rows only.
    For a larger cap every group is first cut into as many parts as there are
    shuffle partitions: each part keeps its own first ``n`` rows, and only
    those meet in one task.
    """
    if n is None and rank_col is None:
        return df
    conf = df.sparkSession.conf
    if n is not None and n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        parts = int(conf.get("spark.sql.shuffle.partitions"))
        spread = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
        within = Window.partitionBy(*keys, "_part").orderBy(*_cols(order))
        df = spread.withColumn("_rank", F.row_number().over(within)).filter(F.col("_rank") <= n).drop("_rank", "_part")
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    col = rank_col or "_rank"
    out = df.withColumn(col, F.row_number().over(w))
    if n is not None:
        out = out.filter(F.col(col) <= n)
    return out if rank_col else out.drop(col)


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank from 1.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps k rows);
    only the k survivors are ranked.
    """
    top = df.orderBy(*_cols(order)).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def seeded_order(seed: int | str, *cols: str) -> Column:
    """A pseudo-random sort key fixed by ``seed`` and the row's values alone."""
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in cols])
