"""Budgeted refresh rounds over all weeks of the weekly panel.

Each week, a budget of ``k`` stored residents is chosen, least visited first
(then fewest links) or by a seeded shuffle. Their comments of that week are
collected with author cohorts sharing one capped search, the links found are
merged into the link table where absent, and every chosen resident gains a
visit, whether or not anything new was found. All weeks are processed in one
pass: per-week choices are one windowed top-k, not a loop over weeks.

Rounds build on one another. What a round did goes to a log, one row per chosen
resident and new link, and appears there all at once. A round that stops halfway
therefore never happened, and the next run repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countypulse.operators.ordering import seeded_order
from countypulse.plans.cohorts import comment_links_by_cohort
from countypulse.operators.merge import bump_visits
from countypulse.plans.ranking import residents_with_links
from countypulse.sources.tables import Tables
from countypulse.sources.versions import publish_version, read_current, write_version

LINK_COLUMNS = ["resident_id", "community_id", "grain", "year", "period"]


def choose_candidates(
    residents: DataFrame, links: DataFrame, k: int, policy: str = "least_visited", seed: int = 42,
    include_empty: bool = False,
) -> DataFrame:
    """Up to ``k`` weekly residents per (year, week) under a policy; returns their resident rows.

    The least visited are chosen among residents with links, or among all with ``include_empty``.
    """
    weekly = residents.filter(F.col("grain") == "week")
    if policy == "least_visited":
        cand = residents_with_links(weekly, links, keep_unlinked=include_empty)
        order = [F.col("visits"), F.col("links"), F.col("resident_id")]
    elif policy == "random":
        cand = weekly.withColumn("_h", seeded_order(seed, "resident_id"))
        order = [F.col("_h"), F.col("resident_id")]
    else:
        raise ValueError(f"unknown policy {policy!r}")
    w = Window.partitionBy("year", "period").orderBy(*order)
    return cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select(*weekly.columns)


def visit(
    residents: DataFrame,
    links: DataFrame,
    activity: DataFrame,
    k: int = 50,
    cohort_size: int = 5,
    cap: int | None = None,
    policy: str = "least_visited",
    seed: int = 42,
    include_empty: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(chosen residents, links that one pass adds)."""
    chosen = choose_candidates(residents, links, k, policy, seed, include_empty)
    found = comment_links_by_cohort(activity, chosen, cohort_size, cap).select(
        "resident_id", "community_id", F.lit("week").alias("grain"), F.col("year").cast("int"),
        F.col("week").cast("int").alias("period"),
    ).distinct()
    return chosen, found.join(links.select(*LINK_COLUMNS), LINK_COLUMNS, "left_anti")


def refresh(residents: DataFrame, links: DataFrame, activity: DataFrame, k: int = 50, **options) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new links, merged link table, residents with bumped visits) after one pass; options as in ``visit``."""
    chosen, new = visit(residents, links, activity, k, **options)
    merged = links.select(*LINK_COLUMNS).unionByName(new)
    return new, merged, bump_visits(residents, chosen.select("resident_id"), "resident_id")


def refresh_round(spark: SparkSession, data_dir: str, k: int = 50, policy: str = "least_visited") -> DataFrame:
    """Links a refresh pass adds to the stored link table."""
    t = Tables(spark, data_dir)
    return visit(t.residents, t.links, t.activity, k=k, policy=policy)[1]


def refreshed_tables(spark: SparkSession, data_dir: str, log_path: str) -> tuple[DataFrame, DataFrame]:
    """(residents, links) as they are after all finished rounds in the log."""
    t = Tables(spark, data_dir)
    log = read_current(spark, log_path, ["round"])
    if log is None:
        return t.residents, t.links.select(*LINK_COLUMNS)
    visits = log.select("round", "resident_id").distinct()
    added = log.where(F.col("community_id").isNotNull()).select(*LINK_COLUMNS)
    return bump_visits(t.residents, visits, "resident_id"), t.links.select(*LINK_COLUMNS).unionByName(added)


def run_refresh_round(
    spark: SparkSession, data_dir: str, log_path: str, k: int = 50, policy: str = "least_visited", seed: int = 42, **options
) -> int:
    """Run the round that follows the finished ones in the log, and return its number.

    Random rounds draw anew each time. Other options are those of ``visit``.
    """
    log = read_current(spark, log_path, ["round"])
    number = 1 if log is None else log.agg(F.max("round")).first()[0] + 1
    residents, links = refreshed_tables(spark, data_dir, log_path)
    chosen, new = visit(residents, links, Tables(spark, data_dir).activity, k, policy=policy, seed=seed + number, **options)
    visited = chosen.select("resident_id", F.lit(None).cast("string").alias("community_id"), "grain", "year", "period")
    done = visited.unionByName(new).withColumn("round", F.lit(number))
    write_version(done, log_path, number, ["round"])
    publish_version(spark.range(1).select(F.lit(number).alias("round")), log_path, number, ["round"])
    return number
