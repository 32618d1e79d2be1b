"""Exposure of each county's residents to counties where cases are rising.

Residents who are active in communities local to other places carry a
county's online attention there. This job measures, per home county and
collection week, how much of that away-from-home attention lands in
communities whose county has a rising case count that week.

A county's case count is *rising* in a week when its new cases that week
exceed those of the week before. New cases are the growth of the running
maximum of the weekly cumulative counts (cumulative counts never drop, so a
week without reports repeats the last known value). Week 1 is never rising.
Counties without a FIPS code or without a matching case series are never
rising; links into them, and into communities without a county, still count
in the denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countypulse.functions.columns import pad_fips
from countypulse.plans.collection import local_communities
from countypulse.plans.panel_reports import county_week_counts
from countypulse.plans.series import LOOSE_SQL, PAD_SQL, WEEKLY_ROLLUP_SQL, weekly_cases_by_fips
from countypulse.sources.tables import Tables


def rising_weeks(per_fips: DataFrame) -> DataFrame:
    """``fips, week, rising`` from weekly cumulative ``cases`` per code.

    The window is one partition per code with one row per week, so its size
    is fixed by the calendar, not by the data.
    """
    w = Window.partitionBy("fips").orderBy("week")
    cum = F.max("cases").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    new = F.col("_cum") - F.coalesce(F.lag("_cum").over(w), F.lit(0))
    return (
        per_fips.select("fips", "week", cum.alias("_cum"))
        .select("fips", "week", new.alias("_new"))
        .select("fips", "week", F.coalesce(F.col("_new") > F.lag("_new").over(w), F.lit(False)).alias("rising"))
    )


def county_rising(county: DataFrame, timelines: DataFrame, weeks: int = 53) -> DataFrame:
    """``county_id, week, rising`` for every county row whose code has a case series."""
    rising = rising_weeks(weekly_cases_by_fips(county, timelines, weeks))
    ids = county.select("county_id", pad_fips("fips").alias("fips")).filter(F.col("fips").isNotNull())
    return ids.join(rising, "fips").select("county_id", "week", "rising")


def exposure(
    residents: DataFrame,
    links: DataFrame,
    community: DataFrame,
    county: DataFrame,
    timelines: DataFrame,
    year: int = 2020,
    weeks: int = 53,
) -> DataFrame:
    """Per home county and week: away links, links into rising counties and their share.

    Starts from the county-week link counts (already aggregated per visited
    community), so the joins that follow see one row per county, week and
    community, not one per link. The community catalog and the county-week
    status are dimension-sized and joined by Spark's size-based choice.
    """
    counts = county_week_counts(residents, links, community).filter(
        (F.col("year") == year) & (F.col("week") <= weeks)
    )
    target = local_communities(community).select("community_id", F.col("county_id").alias("target_county"))
    status = county_rising(county, timelines, weeks).select(
        F.col("county_id").alias("target_county"), "week", "rising"
    )
    joined = counts.join(target, "community_id", "left").join(status, ["target_county", "week"], "left")
    return (
        joined.groupBy("county_id", "year", "week")
        .agg(
            F.sum("links").alias("away_links"),
            F.sum(F.when(F.col("rising"), F.col("links")).otherwise(F.lit(0))).alias("rising_links"),
        )
        .select(
            "county_id", F.col("year").cast("int"), F.col("week").cast("int"),
            F.col("away_links").cast("long"), F.col("rising_links").cast("long"),
            (F.col("rising_links") / F.col("away_links")).alias("exposure"),
        )
    )


def county_exposure_index(spark: SparkSession, data_dir: str, year: int = 2020, weeks: int = 53) -> DataFrame:
    """Share of each county's weekly away-from-home links that go to counties with rising cases."""
    t = Tables(spark, data_dir)
    return exposure(t.residents, t.links, t.community, t.county, t.timelines, year, weeks)


# The weekly rollup stops after week 52; the panel year has a 53rd.
WEEKLY_53_SQL = WEEKLY_ROLLUP_SQL.replace("2020-12-30", "2021-01-06").replace("range(1, 53)", "range(1, 54)")

COUNTY_EXPOSURE_INDEX_SQL = "WITH " + WEEKLY_53_SQL + f""",
crow AS (SELECT {PAD_SQL.format(x='fips')} AS fips, state, {LOOSE_SQL.format(x='county_name')} AS k FROM county),
tl AS (SELECT DISTINCT state, county, {LOOSE_SQL.format(x='county')} AS k FROM weekly),
m AS (SELECT DISTINCT crow.fips, tl.state, tl.county FROM crow JOIN tl USING (state, k)),
per AS (SELECT m.fips, w.week, sum(w.cases) AS cases FROM m JOIN weekly w USING (state, county) GROUP BY ALL),
cum AS (
  SELECT fips, week, max(cases) OVER (PARTITION BY fips ORDER BY week ROWS UNBOUNDED PRECEDING) AS c FROM per
),
growth AS (
  SELECT fips, week, c - coalesce(lag(c) OVER (PARTITION BY fips ORDER BY week), 0) AS n FROM cum
),
rising AS (
  SELECT fips, week, coalesce(n > lag(n) OVER (PARTITION BY fips ORDER BY week), false) AS rising FROM growth
),
county_rising AS (
  SELECT c.county_id, r.week, r.rising
  FROM county c JOIN rising r ON r.fips = {PAD_SQL.format(x='c.fips')}
),
counts AS (
  SELECT c.county_id, r.year, r.period AS week, l.community_id, count(*) AS links
  FROM links l
  JOIN residents r ON l.resident_id = r.resident_id AND l.year = r.year AND l.period = r.period
  JOIN community c ON c.community_id = r.home_id
  WHERE l.grain = 'week' AND r.grain = 'week' AND c.county_id IS NOT NULL AND l.community_id <> r.home_id
  GROUP BY ALL
)
SELECT counts.county_id::BIGINT AS county_id, counts.year::INTEGER AS year, counts.week::INTEGER AS week,
       sum(counts.links)::BIGINT AS away_links,
       sum(CASE WHEN cr.rising THEN counts.links ELSE 0 END)::BIGINT AS rising_links,
       sum(CASE WHEN cr.rising THEN counts.links ELSE 0 END) / sum(counts.links) AS exposure
FROM counts
LEFT JOIN community v ON v.community_id = counts.community_id AND v.county_id IS NOT NULL
LEFT JOIN county_rising cr ON cr.county_id = v.county_id AND cr.week = counts.week
WHERE counts.year = 2020 AND counts.week <= 53
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""
