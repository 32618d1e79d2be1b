"""Shared folders for tables that an operator writes and reads back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from countypulse.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder, which all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it from there.

    Later steps start from the files, so nothing before them runs twice and a
    lost executor costs only its own tasks.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_schema(df: DataFrame, id_col: str, others: str) -> T.StructType:
    """Schema of a result that hands ``id_col`` of ``df`` through as ``id``, whatever its type."""
    return T.StructType([T.StructField("id", df.schema[id_col].dataType), *T.StructType.fromDDL(others).fields])
