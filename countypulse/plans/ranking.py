"""Candidate ranking for collection rounds.

Collectors revisit the residents and communities they know least about.
Each query ranks one period's candidates and keeps the first k with a
distributed top-k; :func:`bump_visits` records which candidates a round
visited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countypulse.operators.merge import bump_visits
from countypulse.operators.ordering import top_k
from countypulse.sources.tables import Tables


def _period_residents(residents: DataFrame, grain: str, year: int, period: int | None) -> DataFrame:
    res = residents.filter((F.col("grain") == grain) & (F.col("year") == year))
    if period is not None:
        res = res.filter(F.col("period") == period)
    return res


def residents_with_links(residents: DataFrame, links: DataFrame, keep_unlinked: bool = False) -> DataFrame:
    """Residents with their number of link rows (joined on resident_id, repeats count)."""
    per = (
        links.select("resident_id")
        .join(residents.select("resident_id"), "resident_id", "left_semi")
        .groupBy("resident_id").agg(F.count(F.lit(1)).alias("links"))
    )
    if keep_unlinked:
        return residents.join(per, "resident_id", "left").withColumn(
            "links", F.coalesce("links", F.lit(0)).cast("long")
        )
    return residents.join(per, "resident_id")


def least_visited_residents(
    spark: SparkSession, data_dir: str, year: int = 2020, week: int = 1, k: int = 50
) -> DataFrame:
    """The k linked weekly residents of a week visited least, then with fewest links."""
    t = Tables(spark, data_dir)
    cand = residents_with_links(_period_residents(t.residents, "week", year, week), t.links)
    return top_k(cand, ["visits", "links", "resident_id"], k).select(
        "resident_id", "author", "visits", "links", "rank"
    )


LEAST_VISITED_RESIDENTS_SQL = """
WITH r AS (SELECT * FROM residents WHERE grain = 'week' AND year = 2020 AND period = 1),
     c AS (SELECT r.resident_id, r.author, r.visits, count(*) AS links
           FROM r JOIN links l ON l.resident_id = r.resident_id GROUP BY ALL)
SELECT resident_id, author, visits::BIGINT AS visits, links::BIGINT AS links,
       row_number() OVER (ORDER BY visits, links, resident_id)::INTEGER AS rank
FROM c ORDER BY rank LIMIT 50
"""


def least_linked_residents(
    spark: SparkSession, data_dir: str, year: int = 2020, week: int = 1, k: int = 50
) -> DataFrame:
    """The k linked weekly residents of a week with fewest links, then fewest visits."""
    t = Tables(spark, data_dir)
    cand = residents_with_links(_period_residents(t.residents, "week", year, week), t.links)
    return top_k(cand, ["links", "visits", "resident_id"], k).select(
        "resident_id", "author", "visits", "links", "rank"
    )


LEAST_LINKED_RESIDENTS_SQL = """
WITH r AS (SELECT * FROM residents WHERE grain = 'week' AND year = 2020 AND period = 1),
     c AS (SELECT r.resident_id, r.author, r.visits, count(*) AS links
           FROM r JOIN links l ON l.resident_id = r.resident_id GROUP BY ALL)
SELECT resident_id, author, visits::BIGINT AS visits, links::BIGINT AS links,
       row_number() OVER (ORDER BY links, visits, resident_id)::INTEGER AS rank
FROM c ORDER BY rank LIMIT 50
"""


def sparsest_daily_residents(
    spark: SparkSession, data_dir: str, year: int = 2020, day: int | None = None, k: int = 100
) -> DataFrame:
    """The k daily residents with the lowest joined link-row score.

    The score counts rows of a left join to links, so a resident with no
    link scores 1 like one with a single link; ``links`` is the true count.
    """
    t = Tables(spark, data_dir)
    cand = residents_with_links(_period_residents(t.residents, "day", year, day), t.links, True)
    cand = cand.withColumn("score", F.greatest(F.col("links"), F.lit(1)).cast("long"))
    return top_k(cand, ["score", "resident_id"], k).select(
        "resident_id", "author", "score", "links", "rank"
    )


SPARSEST_DAILY_RESIDENTS_SQL = """
WITH r AS (SELECT * FROM residents WHERE grain = 'day' AND year = 2020),
     c AS (SELECT r.resident_id, r.author, count(*) AS score, count(l.resident_id) AS links
           FROM r LEFT JOIN links l ON l.resident_id = r.resident_id GROUP BY ALL)
SELECT resident_id, author, score::BIGINT AS score, links::BIGINT AS links,
       row_number() OVER (ORDER BY score, resident_id)::INTEGER AS rank
FROM c ORDER BY rank LIMIT 100
"""


def least_visited_communities(
    spark: SparkSession, data_dir: str, year: int = 2020, day: int = 1, k: int = 30
) -> DataFrame:
    """The k home communities of a day with fewest visits, then fewest daily residents."""
    t = Tables(spark, data_dir)
    homes = (
        _period_residents(t.residents, "day", year, day)
        .groupBy(F.col("home_id").alias("community_id"))
        .agg(F.count(F.lit(1)).alias("residents"))
    )
    cand = homes.join(t.community.select("community_id", "visits"), "community_id", "left").withColumn(
        "visits", F.coalesce("visits", F.lit(0)).cast("long")
    )
    return top_k(cand, ["visits", "residents", "community_id"], k).select(
        "community_id", "visits", "residents", "rank"
    )


LEAST_VISITED_COMMUNITIES_SQL = """
WITH h AS (SELECT home_id AS community_id, count(*) AS residents FROM residents
           WHERE grain = 'day' AND year = 2020 AND period = 1 GROUP BY 1),
     c AS (SELECT h.community_id, coalesce(c.visits, 0) AS visits, h.residents
           FROM h LEFT JOIN community c ON c.community_id = h.community_id)
SELECT community_id, visits::BIGINT AS visits, residents::BIGINT AS residents,
       row_number() OVER (ORDER BY visits, residents, community_id)::INTEGER AS rank
FROM c ORDER BY rank LIMIT 30
"""


def chosen_per_week(residents: DataFrame, links: DataFrame, year: int, weeks, k: int) -> DataFrame:
    """Resident ids that :func:`least_visited_residents` picks in each of ``weeks``, in one pass.

    One window partitioned by week with ``row_number() <= k``, which Spark
    plans as a per-week limit applied before the shuffle.
    """
    res = residents.filter(
        (F.col("grain") == "week") & (F.col("year") == year) & F.col("period").isin(list(weeks))
    )
    cand = residents_with_links(res, links)
    w = Window.partitionBy("period").orderBy("visits", "links", "resident_id")
    return cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select("resident_id")


def visit_count_bump(spark: SparkSession, data_dir: str, year: int = 2020, k: int = 50) -> DataFrame:
    """Resident visits after a round that visited each week's least-visited residents."""
    t = Tables(spark, data_dir)
    visited = chosen_per_week(t.residents, t.links, year, range(1, 54), k)
    return bump_visits(t.residents, visited, "resident_id").select("resident_id", "visits")


def write_visit_snapshot(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the full resident table with bumped visits as a new snapshot."""
    t = Tables(spark, data_dir)
    visited = chosen_per_week(t.residents, t.links, 2020, range(1, 54), 50)
    bump_visits(t.residents, visited, "resident_id").write.mode("overwrite").partitionBy(
        "grain", "year"
    ).parquet(out_path)


VISIT_COUNT_BUMP_SQL = """
WITH r AS (SELECT * FROM residents WHERE grain = 'week' AND year = 2020 AND period BETWEEN 1 AND 53),
     c AS (SELECT r.resident_id, r.period, r.visits, count(*) AS links
           FROM r JOIN links l ON l.resident_id = r.resident_id GROUP BY ALL),
     chosen AS (SELECT resident_id FROM c
                QUALIFY row_number() OVER (PARTITION BY period ORDER BY visits, links, resident_id) <= 50),
     n AS (SELECT resident_id, count(*) AS n FROM chosen GROUP BY 1)
SELECT r.resident_id, (r.visits + coalesce(n.n, 0))::BIGINT AS visits
FROM residents r LEFT JOIN n USING (resident_id)
ORDER BY 1
"""
