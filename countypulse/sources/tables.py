"""Typed readers for the panel's input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with
an explicit schema avoids inference and pins the types the jobs rely on;
Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEASURES = (
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
)
"""The six mobility measures, in feature-vector order."""

MEASURE_COLUMNS = tuple(f"{m}_percent_change_from_baseline" for m in MEASURES)

SCHEMAS: dict[str, T.StructType] = {
    "activity": _schema(
        ("activity_id", L), ("kind", S), ("ts", T.TimestampType()),
        ("retrieved_at", T.TimestampType()), ("author_id", S), ("author", S),
        ("community_id", S), ("community", S),
    ),
    "residents": _schema(
        ("resident_id", L), ("author_id", S), ("author", S), ("home_id", S),
        ("grain", S), ("year", I), ("period", I), ("visits", L),
    ),
    "links": _schema(
        ("resident_id", L), ("community_id", S), ("grain", S), ("year", I), ("period", I),
    ),
    "community": _schema(
        ("community_id", S), ("name", S), ("url", S), ("county_id", L),
        ("volume_mean", D), ("volume_var", D), ("visits", L), ("topic_vec", T.ArrayType(D)),
    ),
    "county": _schema(("county_id", L), ("county_name", S), ("state", S), ("fips", S)),
    "place_directory": _schema(("position", L), ("state", S), ("url", S), ("name", S)),
    "geo_hits": _schema(("query", S), ("rank", I), ("place_id", L)),
    "geo_places": _schema(("place_id", L), ("county", S)),
    "timelines": _schema(("state", S), ("fetched_on", T.DateType()), ("payload", S)),
    "case_reports": _schema(
        ("file_name", S), ("fips", S), ("admin2", S), ("province_state", S),
        ("country_region", S), ("last_update", S), ("lat", D), ("long", D),
        ("confirmed", L), ("deaths", L), ("recovered", L), ("active", L), ("combined_key", S),
    ),
    "mobility": _schema(
        ("country_region_code", S), ("country_region", S), ("sub_region_1", S),
        ("sub_region_2", S), ("metro_area", S), ("iso_3166_2_code", S),
        ("census_fips_code", S), ("place_id", S), ("date", T.DateType()),
        *[(c, D) for c in MEASURE_COLUMNS],
    ),
    "adjacency": _schema(
        ("county_name", S), ("fipscounty", S), ("neighbor_name", S), ("fipsneighbor", S),
    ),
    "directory_pages": _schema(("page_id", L), ("url", S), ("html", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
