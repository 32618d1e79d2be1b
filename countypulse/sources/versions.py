"""Partitioned tables whose changes appear all at once.

New rows of the changed partitions go to files of their own version. A manifest
then names the version that holds each partition now. It is one small file per
change, so readers see either all of a change or nothing of it. A run that stops
halfway leaves files that no manifest names; running it again replaces them.
Files of earlier versions stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_version(rows: DataFrame, path: str, version: int, by: Sequence[str]) -> None:
    """Write the rows of changed partitions; readers do not see them yet."""
    marked = rows.withColumn("version", F.lit(version).cast("long"))
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version", *by).parquet(f"{path}/rows")


def publish_version(changed: DataFrame, path: str, version: int, by: Sequence[str]) -> None:
    """Let ``version`` replace all earlier rows of the ``changed`` partitions."""
    entries = changed.select(*by).distinct().withColumn("version", F.lit(version).cast("long"))
    entries.coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def read_current(spark: SparkSession, path: str, by: Sequence[str]) -> DataFrame | None:
    """The rows that the manifest names, or None before the first change; other files are not read."""
    manifest, rows = table_or_none(spark, f"{path}/manifest"), table_or_none(spark, f"{path}/rows")
    if manifest is None or rows is None:
        return None
    current = manifest.groupBy(*by).agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(current), [*by, "version"], "left_semi").drop("version")
