"""Online activity beside case counts: does one lead the other, and where?

Both reports start from *new cases* per county row and collection week: the
largest cumulative count dated in the week less that of the week before. A
week without dated counts is unknown, and so are the new cases of the week
after it. They may be negative where a source corrected itself.

A third report compares the two case sources, to show where they disagree or
lack data before either of them serves as a target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countypulse.functions.columns import pad_fips
from countypulse.functions.periods import week_of, week_year
from countypulse.plans.panel_reports import county_week_counts
from countypulse.plans.series import LOOSE_SQL, PAD_SQL, REPORT_DATE_SQL, TIMELINE_POINTS_SQL, loose_key
from countypulse.sources.reports import county_rows, flatten_timelines
from countypulse.sources.tables import Tables


def new_cases(county: DataFrame, timelines: DataFrame, year: int = 2020) -> DataFrame:
    """``county_id, week, new_cases`` for all weeks of ``year`` where they are known.

    The series is reduced to one row per timeline county and week before it
    meets the county table.
    """
    weekly = (
        flatten_timelines(timelines)
        .where((F.col("metric") == "cases") & (week_year("date") == year))
        .groupBy("state", "county", week_of("date").alias("week"))
        .agg(F.max("value").alias("total"))
        .select("state", loose_key(F.col("county")).alias("key"), "week", "total")
    )
    rows = county.select("county_id", "state", loose_key(F.col("county_name")).alias("key"))
    totals = rows.join(weekly, ["state", "key"]).groupBy("county_id", "week").agg(F.max("total").alias("total"))
    return _change(totals, "total", "new_cases").where("new_cases IS NOT NULL")


def _change(df: DataFrame, value: str, name: str) -> DataFrame:
    """Difference to the week before in the same county, null if that week has no row."""
    weeks = Window.partitionBy("county_id").orderBy("week")
    change = F.when(F.lag("week").over(weeks) == F.col("week") - 1, F.col(value) - F.lag(value).over(weeks))
    return df.withColumn(name, change)


def activity_case_lag(
    county: DataFrame, activity: DataFrame, cases: DataFrame, max_lag: int = 4
) -> DataFrame:
    """Correlation of ``activity`` (county_id, week, links) with new cases 0 to ``max_lag`` weeks later.

    One row per county row and lag; ``weeks`` counts the pairs. A week
    without activity counts 0 links. The correlation is null where either
    side is constant, which includes fewer than two pairs.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    pairs = (
        cases.select("county_id", F.col("week").alias("case_week"), F.col("new_cases").cast("double").alias("y"), lags)
        .withColumn("week", F.col("case_week") - F.col("lag"))
        .where("week >= 1")
        .join(activity, ["county_id", "week"], "left")
        .withColumn("x", F.coalesce("links", F.lit(0)).cast("double"))
    )
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    found = pairs.groupBy("county_id", "lag").agg(
        F.count("*").alias("weeks"), F.when(varies, F.try_divide(F.covar_pop("x", "y"), spread)).alias("correlation")
    )
    return county.select("county_id", lags).join(found, ["county_id", "lag"], "left").select(
        "county_id", "lag", F.coalesce("weeks", F.lit(0)).cast("long").alias("weeks"), "correlation"
    )


def county_activity_case_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, how strongly weekly away-from-home activity goes along with new cases 0 to 4 weeks later."""
    t = Tables(spark, data_dir)
    counts = county_week_counts(t.residents, t.links, t.community).where("year = 2020")
    activity = counts.groupBy("county_id", "week").agg(F.sum("links").alias("links"))
    return activity_case_lag(t.county, activity, new_cases(t.county, t.timelines))


NEW_CASES_SQL = TIMELINE_POINTS_SQL + f""",
totals AS (
  SELECT c.county_id, date_diff('day', DATE '2020-01-01', s.date) // 7 + 1 AS week, max(s.value) AS total
  FROM series s JOIN county c
    ON c.state = s.state AND {LOOSE_SQL.format(x='c.county_name')} = {LOOSE_SQL.format(x='s.county')}
  WHERE s.metric = 'cases' AND s.date >= DATE '2020-01-01' AND s.date < DATE '2021-01-06'
  GROUP BY ALL
),
new_cases AS (
  SELECT a.county_id, a.week, a.total - b.total AS n
  FROM totals a JOIN totals b ON a.county_id = b.county_id AND a.week = b.week + 1
  WHERE a.total IS NOT NULL AND b.total IS NOT NULL
),
visits AS (
  SELECT c.county_id, r.period AS week, l.community_id
  FROM links l
  JOIN residents r ON l.resident_id = r.resident_id AND l.year = r.year AND l.period = r.period
  JOIN community c ON c.community_id = r.home_id
  WHERE l.grain = 'week' AND r.grain = 'week' AND c.county_id IS NOT NULL AND l.community_id <> r.home_id
    AND r.year = 2020
)
"""

COUNTY_ACTIVITY_CASE_LAG_SQL = "WITH " + NEW_CASES_SQL + """,
activity AS (SELECT county_id, week, count(*) AS links FROM visits GROUP BY ALL),
lags AS (SELECT unnest(range(0, 5)) AS lag),
pairs AS (
  SELECT n.county_id, lag, coalesce(a.links, 0) AS x, n.n AS y
  FROM new_cases n CROSS JOIN lags
  LEFT JOIN activity a ON a.county_id = n.county_id AND a.week = n.week - lag
  WHERE n.week - lag >= 1
)
SELECT c.county_id, lags.lag::INTEGER AS lag, count(p.y) AS weeks,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM county c CROSS JOIN lags LEFT JOIN pairs p ON p.county_id = c.county_id AND p.lag = lags.lag
GROUP BY ALL
"""


def community_lift(visits: DataFrame, cases: DataFrame, community: DataFrame) -> DataFrame:
    """How much more a community is visited from counties with rising new cases than from calm ones.

    ``visits`` has ``county_id, week, community_id, links``. A county-week is
    rising if its new cases exceed those of the week before; it is left out
    if either is unknown. ``lift`` is null where a divisor would be 0.
    """
    status = _change(cases, "new_cases", "growth").where("growth IS NOT NULL")
    kept = visits.join(status.select("county_id", "week", (F.col("growth") > 0).alias("rising")), ["county_id", "week"])
    per = kept.groupBy("community_id").agg(
        F.sum(F.when(F.col("rising"), F.col("links")).otherwise(0)).alias("rising_links"),
        F.sum(F.when(F.col("rising"), 0).otherwise(F.col("links"))).alias("calm_links"),
    )
    # One row of totals, which every community is set against.
    totals = per.agg(F.sum("rising_links").alias("all_rising"), F.sum("calm_links").alias("all_calm"))
    shares = [F.try_divide(F.col(f"{x}_links"), F.col(f"all_{x}")) for x in ("rising", "calm")]
    return per.join(F.broadcast(totals)).join(community.select("community_id", "name"), "community_id", "left").select(
        "community_id", "name", "rising_links", "calm_links", F.try_divide(*shares).alias("lift")
    )


def outbreak_community_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities that residents visit more while their county's new cases are rising."""
    t = Tables(spark, data_dir)
    visits = county_week_counts(t.residents, t.links, t.community).where("year = 2020")
    return community_lift(visits, new_cases(t.county, t.timelines), t.community)


OUTBREAK_COMMUNITY_LIFT_SQL = "WITH " + NEW_CASES_SQL + """,
status AS (
  SELECT a.county_id, a.week, a.n > b.n AS rising
  FROM new_cases a JOIN new_cases b ON a.county_id = b.county_id AND a.week = b.week + 1
),
per AS (
  SELECT community_id, count(*) FILTER (WHERE rising) AS r, count(*) FILTER (WHERE NOT rising) AS c
  FROM visits JOIN status USING (county_id, week) GROUP BY 1
)
SELECT per.community_id, k.name, r AS rising_links, c AS calm_links,
       (r / nullif((SELECT sum(r) FROM per), 0)) / nullif(c / nullif((SELECT sum(c) FROM per), 0), 0) AS lift
FROM per LEFT JOIN community k USING (community_id)
"""


def _largest(metric: str) -> F.Column:
    return F.coalesce(F.max(F.when(F.col("metric") == metric, F.col("value"))), F.lit(0)).alias(f"timeline_{metric}")


def _codes(county: DataFrame) -> DataFrame:
    codes = county.select("state", loose_key(F.col("county_name")).alias("key"), pad_fips("fips").alias("fips"))
    return codes.where("fips IS NOT NULL").distinct()


def reconcile_cases(county: DataFrame, timelines: DataFrame, reports: DataFrame) -> DataFrame:
    """Counts of both sources per county code and date, with a ``status`` of their agreement.

    A date with only one timeline metric counts 0 for the other. Timeline
    counties without a code are not part of this; see :func:`uncoded_counties`.
    """
    points = flatten_timelines(timelines).withColumn("key", loose_key(F.col("county")))
    ours = points.join(_codes(county), ["state", "key"]).groupBy("fips", "date").agg(_largest("cases"), _largest("deaths"))
    theirs = county_rows(reports).select(
        "fips", F.col("report_date").alias("date"),
        F.col("confirmed").alias("report_cases"), F.col("deaths").alias("report_deaths"),
    )
    same = (F.col("timeline_cases") == F.col("report_cases")) & (F.col("timeline_deaths") == F.col("report_deaths"))
    status = (
        F.when(F.col("report_cases").isNull(), "timeline_only")
        .when(F.col("timeline_cases").isNull(), "report_only")
        .when(same, "equal")
        .otherwise("different")
    )
    return ours.join(theirs, ["fips", "date"], "full").select(
        "fips", "date", "timeline_cases", "report_cases", "timeline_deaths", "report_deaths", status.alias("status")
    )


def uncoded_counties(county: DataFrame, timelines: DataFrame) -> DataFrame:
    """Timeline counties (state, county) that match no county code."""
    names = flatten_timelines(timelines, keep_empty=True).select("state", "county").distinct()
    return names.withColumn("key", loose_key(F.col("county"))).join(_codes(county), ["state", "key"], "left_anti").drop("key")


def case_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day comparison of the two sources of county case counts."""
    t = Tables(spark, data_dir)
    return reconcile_cases(t.county, t.timelines, t.case_reports)


def write_case_source_reconciliation(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the comparison, and beside it the timeline counties that match no code."""
    t = Tables(spark, data_dir)
    case_source_reconciliation(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/comparison")
    uncoded_counties(t.county, t.timelines).write.mode("overwrite").parquet(f"{out_dir}/uncoded_counties")


CASE_SOURCE_RECONCILIATION_SQL = "WITH " + TIMELINE_POINTS_SQL + f""",
codes AS (
  SELECT DISTINCT state, {LOOSE_SQL.format(x='county_name')} AS k, {PAD_SQL.format(x='fips')} AS fips FROM county
),
a AS (
  SELECT fips, date, coalesce(max(value) FILTER (WHERE metric = 'cases'), 0) AS tc,
         coalesce(max(value) FILTER (WHERE metric = 'deaths'), 0) AS td
  FROM series s JOIN codes ON codes.state = s.state AND k = {LOOSE_SQL.format(x='s.county')}
  WHERE fips IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT {PAD_SQL.format(x='fips')} AS fips, {REPORT_DATE_SQL} AS date,
         max(coalesce(confirmed, 0)) AS rc, max(coalesce(deaths, 0)) AS rd
  FROM case_reports WHERE length({PAD_SQL.format(x='fips')}) = 5 GROUP BY ALL
)
SELECT fips, date, tc AS timeline_cases, rc AS report_cases, td AS timeline_deaths, rd AS report_deaths,
       CASE WHEN rc IS NULL THEN 'timeline_only' WHEN tc IS NULL THEN 'report_only'
            WHEN tc = rc AND td = rd THEN 'equal' ELSE 'different' END AS status
FROM a FULL JOIN b USING (fips, date)
"""
