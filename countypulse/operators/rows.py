"""Helpers for one-row summary results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Place the columns of several one-row aggregates in one row.

    The frames are stacked with missing columns as null and folded with one
    ``max`` per column, which picks each frame's single value. This avoids a
    cartesian product and keeps every input a partial-then-final aggregate.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
