"""The next collection pass over the whole weekly panel, least visited authors first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.operators.ordering import dense_index
from countypulse.sources.tables import Tables


def plan_searches(residents: DataFrame, links: DataFrame, cohort_size: int = 5) -> DataFrame:
    """One search per author, year and week, ranked and cut into cohorts within the week.

    An author's homes share one search. Authors without links stay in the
    plan. The order is by visits, links found so far and author id, all
    ascending. Links are counted per resident before they meet the residents,
    and ranks come from a range partitioning, so no week is a single task.
    """
    found = links.groupBy("resident_id").agg(F.count("*").alias("links"))
    weekly = residents.where("grain = 'week'").groupBy("author_id", "year", "period", "resident_id").agg(F.sum("visits").alias("visits"))
    searches = weekly.join(found, "resident_id", "left").groupBy("year", F.col("period").alias("week"), "author_id").agg(
        F.sum("visits").alias("visits"), F.coalesce(F.sum("links"), F.lit(0)).alias("links")
    )
    ranked = dense_index(searches, ["visits", "links", "author_id"], ["year", "week"], "place")
    return ranked.select(
        "year", "week", "author_id", "visits", "links", (F.col("place") + 1).alias("rank"),
        F.floor(F.col("place") / cohort_size).cast("long").alias("cohort"),
    )


def collection_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored weekly resident's next search, least visited first."""
    t = Tables(spark, data_dir)
    return plan_searches(t.residents, t.links)


COLLECTION_PLAN_SQL = """
WITH found AS (SELECT resident_id, count(*) AS links FROM links GROUP BY 1),
weekly AS (
  SELECT author_id, year, period, resident_id, sum(visits) AS visits FROM residents WHERE grain = 'week' GROUP BY ALL
),
searches AS (
  SELECT year, period AS week, author_id, sum(visits)::BIGINT AS visits, coalesce(sum(links), 0)::BIGINT AS links
  FROM weekly LEFT JOIN found USING (resident_id) GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, week ORDER BY visits, links, author_id) AS rank FROM searches
)
SELECT *, (rank - 1) // 5 AS cohort FROM ranked
"""
