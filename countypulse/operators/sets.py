"""Set operations over listings, with nulls comparing equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_seen_once(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that occur exactly once across both bags.

    Both inputs are pooled and grouped by all columns (grouping treats nulls
    as equal), so rows repeated within one listing vanish and rows found only
    in ``old`` appear too. One partial-then-final aggregation.
    """
    cols = list(cols)
    pooled = old.select(*cols).unionByName(new.select(*cols))
    return pooled.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n = 1").drop("_n")


def new_rows(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``new`` that ``old`` lacks (``EXCEPT DISTINCT``; nulls equal)."""
    cols = list(cols)
    return new.select(*cols).subtract(old.select(*cols))
