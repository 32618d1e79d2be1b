"""Case-count and mobility series per county.

Per-state timelines are flattened to one row per county, metric and date and
rolled up into collection weeks; daily report files give per-county daily
counts; mobility rows become six-measure feature vectors. Weekly targets are
aligned to the county index used by the activity matrices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.functions.columns import name_key, pad_fips
from countypulse.functions.periods import week_of, week_year
from countypulse.operators.ordering import dense_index
from countypulse.session import cut_lineage
from countypulse.sources.reports import county_rows, flatten_timelines, stack_reports
from countypulse.sources.tables import MEASURE_COLUMNS, Tables


def timeline_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state, county, metric and date from each state's latest timeline fetch."""
    return flatten_timelines(Tables(spark, data_dir).timelines).select(
        "state", "county", "metric", "date", "value"
    )


# Each state's latest payload, parsed and exploded to (state, county, metric, date, value).
TIMELINE_POINTS_SQL = """
latest AS (
  SELECT state, arg_max(payload, fetched_on) AS payload FROM timelines GROUP BY 1
),
el AS (
  SELECT state, unnest(from_json(payload,
    '[{"county":"VARCHAR","timeline":{"cases":"MAP(VARCHAR, BIGINT)","deaths":"MAP(VARCHAR, BIGINT)"}}]')) AS e
  FROM latest
),
pts AS (
  SELECT state, e.county AS county, 'cases' AS metric, unnest(map_entries(e.timeline.cases)) AS kv FROM el
  UNION ALL
  SELECT state, e.county AS county, 'deaths' AS metric, unnest(map_entries(e.timeline.deaths)) AS kv FROM el
),
series AS (
  SELECT state, county, metric, CAST(strptime(kv.key, '%m/%d/%y') AS DATE) AS date, max(kv.value) AS value
  FROM pts GROUP BY ALL
)
"""

TIMELINE_FLATTEN_SQL = "WITH " + TIMELINE_POINTS_SQL + """
SELECT state, county, metric, date, value::BIGINT AS value FROM series ORDER BY ALL
"""


def weekly_rollup(series: DataFrame, year: int = 2020, weeks: int = 52) -> DataFrame:
    """Per state, county and week 1..``weeks`` of ``year``: the largest cumulative cases and deaths.

    Values are floored at 0 and a week without dates is 0 (not carried
    forward). One pass over the series: maxima per (county, week), then one
    row per county holding a week-to-maxima map (at most ``weeks`` entries),
    from which the full week grid is generated, so every county of the series
    appears even without dates in range.
    """
    in_range = (week_year("date") == year) & (week_of("date") <= weeks)
    per_week = series.groupBy("state", "county", F.when(in_range, week_of("date")).alias("week")).agg(
        F.max(F.when(F.col("metric") == "cases", F.col("value"))).alias("c"),
        F.max(F.when(F.col("metric") == "deaths", F.col("value"))).alias("d"),
    )
    per_county = per_week.groupBy("state", "county").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("week").isNotNull(), F.struct("week", F.struct("c", "d"))))
        ).alias("m")
    )
    grid = per_county.select("state", "county", "m", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    v = F.element_at(F.col("m"), F.col("week"))
    return grid.select(
        "state", "county", F.col("week").cast("int"),
        F.greatest(F.coalesce(v["c"], F.lit(0)), F.lit(0)).cast("long").alias("cases"),
        F.greatest(F.coalesce(v["d"], F.lit(0)), F.lit(0)).cast("long").alias("deaths"),
    )


def weekly_case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly maximum cumulative cases and deaths per state and county, weeks 1-52 of 2020."""
    return weekly_rollup(flatten_timelines(Tables(spark, data_dir).timelines, keep_empty=True))


def write_weekly_case_rollup(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the flattened daily series and the weekly rollup beside it."""
    series = flatten_timelines(Tables(spark, data_dir).timelines, keep_empty=True)
    series.where("date IS NOT NULL").write.mode("overwrite").partitionBy("metric").parquet(f"{out_dir}/series")
    weekly_rollup(series).write.mode("overwrite").parquet(f"{out_dir}/weekly")


WEEKLY_ROLLUP_SQL = TIMELINE_POINTS_SQL + """,
sw AS (
  SELECT *, date_diff('day', DATE '2020-01-01', date) // 7 + 1 AS week FROM series
  WHERE date >= DATE '2020-01-01' AND date < DATE '2020-12-30'
),
pw AS (
  SELECT state, county, week,
         max(value) FILTER (WHERE metric = 'cases') AS c, max(value) FILTER (WHERE metric = 'deaths') AS d
  FROM sw GROUP BY ALL
),
grid AS (SELECT DISTINCT state, e.county AS county, unnest(range(1, 53)) AS week FROM el),
weekly AS (
  SELECT g.state, g.county, g.week::INTEGER AS week,
         greatest(coalesce(pw.c, 0), 0)::BIGINT AS cases, greatest(coalesce(pw.d, 0), 0)::BIGINT AS deaths
  FROM grid g LEFT JOIN pw USING (state, county, week)
)
"""

WEEKLY_CASE_ROLLUP_SQL = "WITH " + WEEKLY_ROLLUP_SQL + """
SELECT * FROM weekly ORDER BY ALL
"""


def case_report_stack(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """All stacked report rows of a date range (default: all), dated by file name."""
    return stack_reports(Tables(spark, data_dir).case_reports, start, end)


# FIPS text to a 5-character code (see countypulse.functions.columns.pad_fips).
PAD_SQL = (
    "CASE WHEN NOT regexp_matches(coalesce({x}, ''), '[0-9]') THEN NULL "
    "WHEN length(regexp_replace(trim({x}), '\\.0$', '')) >= 5 THEN regexp_replace(trim({x}), '\\.0$', '') "
    "ELSE lpad(regexp_replace(trim({x}), '\\.0$', ''), 5, '0') END"
)
REPORT_DATE_SQL = "CAST(strptime(regexp_extract(file_name, '(\\d{2}-\\d{2}-\\d{4})', 1), '%m-%d-%Y') AS DATE)"

CASE_REPORT_STACK_SQL = f"""
SELECT {REPORT_DATE_SQL} AS report_date, {PAD_SQL.format(x='fips')} AS fips, admin2, province_state,
       confirmed::BIGINT AS confirmed, deaths::BIGINT AS deaths, recovered::BIGINT AS recovered,
       coalesce(length({PAD_SQL.format(x='fips')}) = 5, false) AS county_level
FROM case_reports
ORDER BY ALL
"""


def county_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily county-level confirmed and deaths per padded FIPS code and report date."""
    return county_rows(Tables(spark, data_dir).case_reports).select(
        "fips", "report_date", "confirmed", "deaths"
    )


COUNTY_REPORT_ROWS_SQL = f"""
WITH s AS (SELECT {REPORT_DATE_SQL} AS report_date, {PAD_SQL.format(x='fips')} AS fips, confirmed, deaths
           FROM case_reports)
SELECT fips, report_date, max(coalesce(confirmed, 0))::BIGINT AS confirmed,
       max(coalesce(deaths, 0))::BIGINT AS deaths
FROM s WHERE length(fips) = 5 GROUP BY ALL ORDER BY ALL
"""


def feature_vector(scale: float = 100.0) -> F.Column:
    """The six mobility measures in order, nulls as 0, divided by ``scale``."""
    return F.array(*[(F.coalesce(F.col(c), F.lit(0.0)) / F.lit(scale)) for c in MEASURE_COLUMNS])


def mobility_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per mobility row that carries a county code."""
    m = Tables(spark, data_dir).mobility.filter(F.col("census_fips_code").isNotNull())
    return m.select(pad_fips("census_fips_code").alias("fips"), "date", feature_vector().alias("features"))


MOBILITY_FEATURE_VECTORS_SQL = f"""
SELECT {PAD_SQL.format(x='census_fips_code')} AS fips, date,
       [{', '.join(f'coalesce({c}, 0) / 100.0' for c in MEASURE_COLUMNS)}]::DOUBLE[] AS features
FROM mobility WHERE census_fips_code IS NOT NULL
ORDER BY ALL
"""


def county_index(county: DataFrame) -> DataFrame:
    """Distinct non-null padded county FIPS codes numbered from 0 ascending: ``fips``, ``row``."""
    codes = county.select(pad_fips("fips").alias("fips")).filter(F.col("fips").isNotNull()).distinct()
    return dense_index(codes, ["fips"], name="row")


def loose_key(c) -> F.Column:
    """County name for comparison: without case, accents, apostrophes and surrounding spaces."""
    return name_key(F.regexp_replace(c, "'", ""), trim=True)


def weekly_cases_by_fips(county: DataFrame, timelines: DataFrame, weeks: int = 52) -> DataFrame:
    """Weekly maximum cumulative cases and deaths per padded FIPS code, weeks 1-``weeks`` of 2020.

    Crosswalk rows match timeline counties of the same state by name
    (ignoring case, accents, apostrophes and surrounding spaces); a code's
    values add up over the distinct timeline counties its rows match. Codes
    without a match are absent. Result: ``fips, week, cases, deaths``.
    """
    # Counties x weeks rows (a fixed-size table): materialised once for its two uses.
    weekly = cut_lineage(weekly_rollup(flatten_timelines(timelines), weeks=weeks))
    rows = county.select(pad_fips("fips").alias("fips"), "state", loose_key(F.col("county_name")).alias("_k"))
    tl = weekly.select("state", "county").distinct().withColumn("_k", loose_key(F.col("county")))
    matches = rows.join(tl, ["state", "_k"]).select("fips", "state", "county").distinct()
    return (
        matches.join(weekly, ["state", "county"])
        .groupBy("fips", "week")
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    )


def county_week_targets(spark: SparkSession, data_dir: str, weeks: int = 52) -> DataFrame:
    """Weekly case and death targets per county-index row, weeks 1-52 of 2020.

    Crosswalk rows match timeline counties of the same state by name
    (ignoring case, accents, apostrophes and surrounding spaces). A code's
    targets add up over the distinct timeline counties its rows match; a
    code without a match gets 0 for every week.
    """
    t = Tables(spark, data_dir)
    per = weekly_cases_by_fips(t.county, t.timelines, weeks)
    idx = county_index(t.county)
    grid = idx.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return grid.join(per, ["fips", "week"], "left").select(
        "row", "fips", F.col("week").cast("int"),
        F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
        F.coalesce("deaths", F.lit(0)).cast("long").alias("deaths"),
    )


# Name key ignoring case, accents, apostrophes and surrounding spaces.
LOOSE_SQL = "lower(strip_accents(trim(replace({x}, '''', ''))))"

COUNTY_WEEK_TARGETS_SQL = "WITH " + WEEKLY_ROLLUP_SQL + f""",
idx AS (
  SELECT fips, (row_number() OVER (ORDER BY fips) - 1)::BIGINT AS row
  FROM (SELECT DISTINCT {PAD_SQL.format(x='fips')} AS fips FROM county) WHERE fips IS NOT NULL
),
rows AS (SELECT {PAD_SQL.format(x='fips')} AS fips, state, {LOOSE_SQL.format(x='county_name')} AS k FROM county),
tl AS (SELECT DISTINCT state, county, {LOOSE_SQL.format(x='county')} AS k FROM weekly),
m AS (SELECT DISTINCT rows.fips, tl.state, tl.county FROM rows JOIN tl USING (state, k)),
per AS (
  SELECT m.fips, w.week, sum(w.cases) AS cases, sum(w.deaths) AS deaths
  FROM m JOIN weekly w USING (state, county) GROUP BY ALL
)
SELECT idx.row, idx.fips, g.week::INTEGER AS week, coalesce(per.cases, 0)::BIGINT AS cases,
       coalesce(per.deaths, 0)::BIGINT AS deaths
FROM idx, (SELECT unnest(range(1, 53)) AS week) g
LEFT JOIN per ON per.fips = idx.fips AND per.week = g.week
ORDER BY 1, 3
"""
