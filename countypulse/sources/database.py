"""Reading panel tables from, and appending them to, a relational database over JDBC.

Reads are split into parallel range scans on a numeric key so no single task
pulls a whole table; writes append in batches per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_db_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """A database table as a DataFrame, read in ``num_partitions`` ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_db_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000
) -> None:
    """Append a DataFrame to a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
