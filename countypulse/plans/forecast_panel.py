"""One county-week table of activity, mobility and cases for training case forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countypulse.functions.columns import pad_fips
from countypulse.functions.periods import week_of, week_year
from countypulse.plans.panel_reports import COUNTY_WEEK_ACTIVITY_SQL, county_week_counts
from countypulse.plans.series import COUNTY_REPORT_ROWS_SQL, MOBILITY_FEATURE_VECTORS_SQL, PAD_SQL, feature_vector
from countypulse.sources.reports import county_rows
from countypulse.sources.tables import MEASURE_COLUMNS, Tables

YEAR, WEEKS = 2020, 53


def _by_week(df: DataFrame, date: str) -> DataFrame:
    return df.where(week_year(date) == YEAR).groupBy("fips", week_of(date).alias("week"))


def forecast_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county code and week of 2020: links, mean mobility, new cases, neighbours' new cases and the next week's.

    Every input is reduced to one row per code and week before the joins. New
    cases are null where this or the previous week has no report; neighbours
    without a count add 0.
    """
    t = Tables(spark, data_dir)
    codes = t.county.select("county_id", pad_fips("fips").alias("fips")).where("fips IS NOT NULL")
    grid = codes.select("fips").distinct().withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))))

    counts = county_week_counts(t.residents, t.links, t.community).where(F.col("year") == YEAR)
    links = counts.groupBy("county_id", "week").agg(F.sum("links").alias("links")).join(codes, "county_id")
    links = links.groupBy("fips", "week").agg(F.sum("links").alias("links"))

    measures = range(len(MEASURE_COLUMNS))
    moves = t.mobility.select(pad_fips("census_fips_code").alias("fips"), "date", feature_vector().alias("v"))
    moves = _by_week(moves, "date").agg(F.array(*[F.avg(F.col("v")[i]) for i in measures]).alias("mobility"))

    totals = _by_week(county_rows(t.case_reports), "report_date").agg(F.max("confirmed").alias("total"))
    weeks = Window.partitionBy("fips").orderBy("week")
    cases = grid.join(totals, ["fips", "week"], "left").select("fips", "week", (F.col("total") - F.lag("total").over(weeks)).alias("new_cases"))
    cases = cases.withColumn("target", F.lead("new_cases").over(weeks))

    pairs = t.adjacency.select(pad_fips("fipscounty").alias("fips"), pad_fips("fipsneighbor").alias("other"))
    pairs = pairs.union(pairs.select("other", "fips")).where("fips != other").distinct()
    near = pairs.join(cases.select(F.col("fips").alias("other"), "week", "new_cases"), "other")
    near = near.groupBy("fips", "week").agg(F.sum("new_cases").alias("neighbor_cases"))

    joined = cases.join(links, ["fips", "week"], "left").join(moves, ["fips", "week"], "left").join(near, ["fips", "week"], "left")
    return joined.select(
        "fips", "week", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("mobility", F.array(*[F.lit(0.0) for _ in measures])).alias("mobility"),
        "new_cases", F.coalesce("neighbor_cases", F.lit(0)).alias("neighbor_cases"), "target",
    )


def write_forecast_panel(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the table partitioned by week."""
    panel = forecast_panel_build(spark, data_dir)
    panel.repartition("week").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("week").parquet(out_dir)


_WEEK_SQL = "date_diff('day', DATE '2020-01-01', {d}::DATE) // 7 + 1"
_YEAR_SQL = "{d} >= DATE '2020-01-01' AND {d} < DATE '2021-01-06'"

FORECAST_PANEL_BUILD_SQL = f"""
WITH codes AS (SELECT county_id, {PAD_SQL.format(x='fips')} AS fips FROM county),
grid AS (SELECT DISTINCT fips, unnest(range(1, 54)) AS week FROM codes WHERE fips IS NOT NULL),
l AS (
  SELECT fips, week, sum(links) AS links FROM ({COUNTY_WEEK_ACTIVITY_SQL}) JOIN codes USING (county_id)
  WHERE year = 2020 GROUP BY ALL
),
m AS (
  SELECT fips, {_WEEK_SQL.format(d='date')} AS week,
         [{', '.join(f'avg(features[{i + 1}])' for i in range(len(MEASURE_COLUMNS)))}] AS mobility
  FROM ({MOBILITY_FEATURE_VECTORS_SQL}) WHERE {_YEAR_SQL.format(d='date')} GROUP BY ALL
),
totals AS (
  SELECT fips, {_WEEK_SQL.format(d='report_date')} AS week, max(confirmed) AS total
  FROM ({COUNTY_REPORT_ROWS_SQL}) WHERE {_YEAR_SQL.format(d='report_date')} GROUP BY ALL
),
cases AS (
  SELECT grid.fips, grid.week, a.total - b.total AS n FROM grid
  LEFT JOIN totals a ON a.fips = grid.fips AND a.week = grid.week
  LEFT JOIN totals b ON b.fips = grid.fips AND b.week = grid.week - 1
),
sides AS (
  SELECT {PAD_SQL.format(x='fipscounty')} AS a, {PAD_SQL.format(x='fipsneighbor')} AS b FROM adjacency
),
pairs AS (SELECT a, b FROM sides WHERE a <> b UNION SELECT b, a FROM sides WHERE a <> b),
near AS (SELECT a AS fips, week, sum(n) AS n FROM pairs JOIN cases ON cases.fips = b GROUP BY ALL)
SELECT c.fips, c.week::INTEGER AS week, coalesce(l.links, 0)::BIGINT AS links,
       coalesce(m.mobility, [0, 0, 0, 0, 0, 0]::DOUBLE[]) AS mobility, c.n AS new_cases,
       coalesce(near.n, 0)::BIGINT AS neighbor_cases, later.n AS target
FROM cases c
LEFT JOIN l ON l.fips = c.fips AND l.week = c.week
LEFT JOIN m ON m.fips = c.fips AND m.week = c.week
LEFT JOIN near ON near.fips = c.fips AND near.week = c.week
LEFT JOIN cases later ON later.fips = c.fips AND later.week = c.week + 1
"""
