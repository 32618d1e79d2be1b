"""Activity records: deduplication, identified authors and time-window scans.

The archive returns some records twice: an exact copy, or a later copy whose
author has been deleted since. Every job reads records through
:func:`distinct_records`, which keeps the earliest-retrieved copy of each id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countypulse.functions.columns import strip_prefix
from countypulse.functions.periods import utc_date, week_of, week_year


def copy_order() -> list[Column]:
    """How copies of one record rank, first wins.

    The earliest-retrieved copy; among those, one with an author id (the
    greatest); then the record's own time, kind and community break any
    remaining tie, so the choice does not depend on the order rows arrive in.
    """
    return [
        F.col("retrieved_at").asc_nulls_last(), F.col("author_id").desc_nulls_last(),
        F.col("ts").asc_nulls_last(), F.col("kind").asc_nulls_last(), F.col("community_id").asc_nulls_last(),
    ]


def earliest_copies(rows: DataFrame, key: str = "activity_id") -> DataFrame:
    """One row per ``key``: the copy that :func:`copy_order` ranks first.

    ``row_number() = 1`` over a window per id: Spark plans a partial
    per-group limit before the shuffle, so each map task sends at most one
    copy of an id, and an id copied into a third of all rows cannot land
    whole in one task. Catalyst prunes the columns later steps do not read.
    """
    w = Window.partitionBy(key).orderBy(*copy_order())
    return rows.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def distinct_records(activity: DataFrame) -> DataFrame:
    """One row per ``activity_id``: its earliest-retrieved copy."""
    return earliest_copies(activity)


def with_periods(records: DataFrame) -> DataFrame:
    """Add the UTC ``date``, the collection ``year``/``week`` and the ``day`` of year."""
    return (
        records.withColumn("date", utc_date("ts"))
        .withColumn("year", week_year("date").cast("int"))
        .withColumn("week", week_of("date"))
        .withColumn("cal_year", F.year("date").cast("int"))
        .withColumn("day", F.dayofyear("date").cast("int"))
    )


def identified(records: DataFrame) -> DataFrame:
    """Records of identified authors, with both ids stripped of their type prefix."""
    return (
        records.filter(F.col("author_id").isNotNull())
        .withColumn("author_id", strip_prefix("author_id"))
        .withColumn("community_id", strip_prefix("community_id"))
    )


def newest_first() -> list[Column]:
    """Order in which an archive search returns records: newest first, then higher id."""
    return [F.col("ts").desc(), F.col("activity_id").desc()]


def scan_window(
    activity: DataFrame,
    kind: str,
    start,
    end,
    communities: DataFrame | Iterable[str] | None = None,
    authors: DataFrame | Iterable[str] | None = None,
) -> DataFrame:
    """Records of one kind with ``start <= ts < end`` for a set of communities or authors.

    Ids in the key set are compared with the records' ids after their
    3-character prefix is removed. A key set given as a DataFrame (one string
    column) is applied with a semi join; a small Python list becomes an
    ``IN`` filter. Ids keep their stored form in the output.
    """
    if (communities is None) == (authors is None):
        raise ValueError("give exactly one of communities or authors")
    recs = distinct_records(activity).filter(
        (F.col("kind") == kind) & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    )
    key_col, keys = ("community_id", communities) if communities is not None else ("author_id", authors)
    recs = recs.withColumn("_key", strip_prefix(key_col))
    if isinstance(keys, DataFrame):
        k = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
        recs = recs.join(k, "_key", "left_semi")
    else:
        recs = recs.filter(F.col("_key").isin(list(keys)))
    return recs.select("activity_id", "ts", "author_id", "author", "community_id", "community")
