"""Typed CSV tables and the delimited dumps of the stored panel.

CSV is read with an explicit schema (codes stay text, so leading zeros
survive) and never with inference. Dumps written by a spreadsheet or a
dataframe library often start with an unnamed index column; it is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column layouts of the four ';'-separated panel dumps.
DUMP_SCHEMAS = {
    "county": "county_id BIGINT, county_name STRING, state STRING, fips STRING",
    "community": "community_id STRING, name STRING, url STRING, county_id BIGINT, "
                 "volume_mean DOUBLE, volume_var DOUBLE",
    "residents": "resident_id BIGINT, author_id STRING, author STRING, year INT, period INT, home_id STRING",
    "links": "community_id STRING, resident_id BIGINT",
}


def read_csv_table(
    spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",", index_column: bool = False
) -> DataFrame:
    """Typed scan of a CSV file or folder with a header row.

    ``index_column`` marks a leading unnamed index column, which is read and
    dropped. Empty fields are null.
    """
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if index_column:
        st = T.StructType([T.StructField("_index", T.StringType())] + list(st.fields))
    df = spark.read.schema(st).option("header", True).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    return df.drop("_index") if index_column else df


def write_csv_table(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a table as CSV with a header row (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def read_dumps(spark: SparkSession, folder: str, index_column: bool = True) -> dict[str, DataFrame]:
    """The four ';'-separated weekly panel dumps (``<name>.csv``) as typed frames.

    Residents and links get ``grain = 'week'``; links get year and period from
    their resident, and residents ``visits = 0`` (the dumps carry no counts).
    """
    t = {n: read_csv_table(spark, f"{folder}/{n}.csv", s, ";", index_column) for n, s in DUMP_SCHEMAS.items()}
    residents = t["residents"].withColumn("grain", F.lit("week")).withColumn("visits", F.lit(0).cast("long"))
    links = t["links"].join(residents.select("resident_id", "grain", "year", "period"), "resident_id", "left")
    community = t["community"].withColumn("visits", F.lit(0).cast("long"))
    return {"county": t["county"], "community": community, "residents": residents, "links": links}
