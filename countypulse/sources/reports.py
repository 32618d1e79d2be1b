"""Daily case report files and per-state case timelines.

Report files are named ``MM-DD-YYYY.csv`` and changed their header twice:
state-level files without FIPS (with and later without latitude/longitude),
then county-level files with FIPS, Admin2 and a combined key. One
``read.csv`` over mixed headers would assign columns by position, so raw
folders are read one header layout at a time and stacked by column name.
Timelines arrive as one JSON array per state and fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countypulse.functions.columns import pad_fips

REPORT_DATE_PATTERN = r"(\d{2}-\d{2}-\d{4})\.csv$"

# Raw header names of the three layouts mapped to the stacked column names.
REPORT_COLUMN_NAMES = {
    "FIPS": "fips",
    "Admin2": "admin2",
    "Province/State": "province_state",
    "Province_State": "province_state",
    "Country/Region": "country_region",
    "Country_Region": "country_region",
    "Last Update": "last_update",
    "Last_Update": "last_update",
    "Latitude": "lat",
    "Lat": "lat",
    "Longitude": "long",
    "Long_": "long",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
    "Active": "active",
    "Combined_Key": "combined_key",
}

REPORT_TYPES = {
    "lat": T.DoubleType(), "long": T.DoubleType(), "confirmed": T.LongType(),
    "deaths": T.LongType(), "recovered": T.LongType(), "active": T.LongType(),
}

STACKED_COLUMNS = [
    "file_name", "fips", "admin2", "province_state", "country_region", "last_update",
    "lat", "long", "confirmed", "deaths", "recovered", "active", "combined_key",
]


def report_date(file_name_col) -> F.Column:
    """Report date parsed from a ``MM-DD-YYYY.csv`` file name."""
    return F.to_date(F.regexp_extract(file_name_col, REPORT_DATE_PATTERN, 1), "MM-dd-yyyy")


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(header, file_path, file_name) of each ``*.csv`` report file under ``folder``.

    A distributed text scan takes the first line of each file; a byte-order mark
    is ignored. A file with an unknown header is an error that names it.
    """
    lines = spark.read.text(f"{folder.rstrip('/')}/*.csv").select(
        F.regexp_replace("value", "^\ufeff", "").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    first = lines.where(F.col("start") == 0).groupBy("file_path", "file_name").agg(F.min_by("line", "line_id").alias("line"))
    first = first.select(F.regexp_replace("line", "\r$", "").alias("header"), "file_path", "file_name")
    known = F.col("header").rlike("^(FIPS|Province/State|Province_State),")
    message = F.concat(F.lit("unknown header in report file "), F.col("file_name"))
    return first.withColumn("header", F.when(known, F.col("header")).otherwise(F.raise_error(message)))


def read_daily_reports(
    spark: SparkSession, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Stack the raw report CSV files of ``folder`` dated in ``[start, end]``, by column name.

    Files are grouped by header line and each group is read with an
    all-string schema of its own header, renamed to the stacked names and
    cast; columns a layout lacks are null. The file list per header is small
    (one entry per report day). Quoted commas and empty counts are handled by
    the CSV reader; ``file_name`` holds the base name.
    """
    heads = report_headers(spark, folder).withColumn("d", report_date(F.col("file_name")))
    if start is not None:
        heads = heads.filter(F.col("d") >= F.to_date(F.lit(start)))
    if end is not None:
        heads = heads.filter(F.col("d") <= F.to_date(F.lit(end)))
    groups: dict[str, list[str]] = {}
    for row in heads.select("header", "file_path").collect():
        groups.setdefault(row["header"], []).append(row["file_path"])
    frames = []
    for header_line, files in sorted(groups.items()):
        header = [h.strip() for h in header_line.split(",")]
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        df = spark.read.schema(schema).option("header", True).csv(sorted(files))
        cols = [
            F.col(f"c{i}").cast(REPORT_TYPES.get(REPORT_COLUMN_NAMES[h], T.StringType()))
            .alias(REPORT_COLUMN_NAMES[h])
            for i, h in enumerate(header) if h in REPORT_COLUMN_NAMES
        ]
        frames.append(df.select(F.col("_metadata.file_name").alias("file_name"), *cols))
    if not frames:
        raise ValueError(f"no report files in {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    for c in STACKED_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(REPORT_TYPES.get(c, T.StringType())))
    return out.select(*STACKED_COLUMNS)


def stack_reports(reports: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stacked report rows dated by file name, with padded FIPS and a county-level flag."""
    df = reports.withColumn("report_date", report_date(F.col("file_name")))
    if start is not None:
        df = df.filter(F.col("report_date") >= F.to_date(F.lit(start)))
    if end is not None:
        df = df.filter(F.col("report_date") <= F.to_date(F.lit(end)))
    fips = pad_fips("fips")
    return df.select(
        "report_date", fips.alias("fips"), "admin2", "province_state",
        F.col("confirmed").cast("long"), F.col("deaths").cast("long"), F.col("recovered").cast("long"),
        F.coalesce(F.length(fips) == 5, F.lit(False)).alias("county_level"),
    )


def county_rows(reports: DataFrame) -> DataFrame:
    """One (fips, report_date) row with the greatest confirmed and deaths counts, nulls as 0."""
    stacked = stack_reports(reports).filter("county_level")
    return stacked.groupBy("fips", "report_date").agg(
        F.max(F.coalesce("confirmed", F.lit(0))).cast("long").alias("confirmed"),
        F.max(F.coalesce("deaths", F.lit(0))).cast("long").alias("deaths"),
    )


TIMELINE_SCHEMA = T.ArrayType(
    T.StructType([
        T.StructField("county", T.StringType()),
        T.StructField("timeline", T.StructType([
            T.StructField("cases", T.MapType(T.StringType(), T.LongType())),
            T.StructField("deaths", T.MapType(T.StringType(), T.LongType())),
        ])),
    ])
)


def latest_fetch(timelines: DataFrame) -> DataFrame:
    """Each state's payload from its latest fetch."""
    return timelines.groupBy("state").agg(F.max_by("payload", "fetched_on").alias("payload"))


def flatten_timelines(timelines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """(state, county, metric, date, value) rows from the latest payload of each state.

    ``from_json`` parses the array natively; each element's two maps are
    exploded separately, since they may hold different dates. A county
    repeated within a state keeps the larger value per metric and date. With
    ``keep_empty``, a map without dates gives one row with a null date and value.
    """
    # One row per state, each a large payload: spread them over the cluster's
    # cores by state so no single task parses every state (a fixed partition
    # count, which adaptive execution keeps rather than merging small rows).
    cores = timelines.sparkSession.sparkContext.defaultParallelism
    el = latest_fetch(timelines).repartition(cores, "state").select(
        "state", F.explode(F.from_json("payload", TIMELINE_SCHEMA)).alias("e")
    )
    metrics = el.select(
        "state",
        F.col("e.county").alias("county"),
        F.explode(F.array(
            F.struct(F.lit("cases").alias("metric"), F.col("e.timeline.cases").alias("m")),
            F.struct(F.lit("deaths").alias("metric"), F.col("e.timeline.deaths").alias("m")),
        )).alias("x"),
    )
    explode = F.explode_outer if keep_empty else F.explode
    points = metrics.select("state", "county", F.col("x.metric").alias("metric"),
                            explode("x.m").alias("k", "value"))
    return (
        points.withColumn("date", F.to_date("k", "M/d/yy"))
        .groupBy("state", "county", "metric", "date")
        .agg(F.max("value").cast("long").alias("value"))
    )
