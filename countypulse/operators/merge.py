"""Keyed table merges for tables without MERGE or UPDATE.

Each operator returns the new table as a DataFrame; the caller writes it as
a new snapshot or overwrites the partitions it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countypulse.operators.ordering import dense_index


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``INSERT IGNORE``: stored rows win, then the first new row per key in ``order``.

    Merging the same rows again changes nothing.
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy(*[F.col(c) if isinstance(c, str) else c for c in order])
    first = rows.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
    fresh = first.join(target.select(*key).distinct(), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def update_from(target: DataFrame, changes: DataFrame, key: str, cols: list[str], order: str) -> DataFrame:
    """Keyed overwrite: the last change per key (by ``order``) replaces ``cols``; unknown keys are ignored."""
    latest = changes.groupBy(key).agg(
        *[F.max_by(c, order).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit")
    )
    out = target.join(latest, key, "left")
    for c in cols:
        out = out.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.drop("_hit", *[f"_new_{c}" for c in cols])


def append_with_ids(new: DataFrame, stored_ids: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Give ``new`` rows ids ``max(stored) + 1, + 2, ...`` in ``order``, with no gaps."""
    base = stored_ids.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return dense_index(new, order, name="_i").withColumn(id_col, (F.col("_i") + base + 1).cast("long")).drop("_i")


def bump_visits(table: DataFrame, visited: DataFrame, key: str) -> DataFrame:
    """Add one visit per row of ``visited`` to the matching rows of ``table``."""
    n = visited.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (
        table.join(n, key, "left")
        .withColumn("visits", (F.col("visits") + F.coalesce("_n", F.lit(0))).cast("long"))
        .drop("_n")
    )
