"""How alike neighbouring counties' online activity is, week by week.

Each county's weekly away-from-home link counts per visited community form a
sparse vector (counties sharing a FIPS code add up). For every pair of
adjacent counties in the adjacency list, and every week in which both have
links, the cosine similarity of their vectors says how much their residents
gather in the same communities. It can weight the spatial edges of the
county graph.

Only adjacent pairs are compared: a county's entries are copied once per
neighbour (a degree of a few), then matched on (neighbour, week, community),
so the work grows with links x degree and never with all county pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.functions.columns import pad_fips
from countypulse.plans.graph import adjacent_pairs
from countypulse.plans.panel_reports import county_week_counts
from countypulse.plans.series import PAD_SQL
from countypulse.sources.tables import Tables


def fips_week_vectors(counts: DataFrame, county: DataFrame) -> DataFrame:
    """``fips, year, week, community_id, links`` from county-week link counts."""
    codes = county.select("county_id", pad_fips("fips").alias("fips")).filter(F.col("fips").isNotNull())
    return (
        counts.join(codes, "county_id")
        .groupBy("fips", "year", "week", "community_id")
        .agg(F.sum("links").alias("links"))
    )


def neighbor_pairs(adjacency: DataFrame) -> DataFrame:
    """Distinct unordered adjacent pairs ``fips < neighbor_fips`` (self pairs dropped)."""
    p = adjacent_pairs(adjacency)
    lo = F.least("fips", "neighbor_fips")
    hi = F.greatest("fips", "neighbor_fips")
    return p.filter(F.col("fips") != F.col("neighbor_fips")).select(
        lo.alias("fips"), hi.alias("neighbor_fips")
    ).distinct()


def similarity(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cosine similarity per adjacent pair and week in which both have links.

    Result: ``fips, neighbor_fips, year, week, shared_communities, similarity``.
    """
    norms = vectors.groupBy("fips", "year", "week").agg(
        F.sqrt(F.sum(F.col("links").cast("double") * F.col("links"))).alias("norm")
    )
    mine = vectors.join(pairs, "fips").select(
        "fips", "neighbor_fips", "year", "week", "community_id", F.col("links").alias("a")
    )
    theirs = vectors.select(
        F.col("fips").alias("neighbor_fips"), "year", "week", "community_id", F.col("links").alias("b")
    )
    dots = (
        mine.join(theirs, ["neighbor_fips", "year", "week", "community_id"])
        .groupBy("fips", "neighbor_fips", "year", "week")
        .agg(F.sum(F.col("a").cast("double") * F.col("b")).alias("dot"), F.count(F.lit(1)).alias("shared"))
    )
    both = (
        pairs.join(norms, "fips")
        .join(
            norms.select(F.col("fips").alias("neighbor_fips"), "year", "week", F.col("norm").alias("norm_b")),
            ["neighbor_fips", "year", "week"],
        )
    )
    return both.join(dots, ["fips", "neighbor_fips", "year", "week"], "left").select(
        "fips", "neighbor_fips", F.col("year").cast("int"), F.col("week").cast("int"),
        F.coalesce("shared", F.lit(0)).cast("long").alias("shared_communities"),
        (F.coalesce("dot", F.lit(0.0)) / (F.col("norm") * F.col("norm_b"))).alias("similarity"),
    )


def neighbor_activity_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cosine similarity of adjacent counties' away-from-home community links."""
    t = Tables(spark, data_dir)
    vectors = fips_week_vectors(county_week_counts(t.residents, t.links, t.community), t.county)
    return similarity(vectors, neighbor_pairs(t.adjacency))


NEIGHBOR_ACTIVITY_SIMILARITY_SQL = f"""
WITH counts AS (
  SELECT c.county_id, r.year, r.period AS week, l.community_id, count(*) AS links
  FROM links l
  JOIN residents r ON l.resident_id = r.resident_id AND l.year = r.year AND l.period = r.period
  JOIN community c ON c.community_id = r.home_id
  WHERE l.grain = 'week' AND r.grain = 'week' AND c.county_id IS NOT NULL AND l.community_id <> r.home_id
  GROUP BY ALL
),
codes AS (SELECT county_id, {PAD_SQL.format(x='fips')} AS fips FROM county),
v AS (
  SELECT codes.fips, year, week, community_id, sum(links) AS links
  FROM counts JOIN codes USING (county_id) WHERE codes.fips IS NOT NULL GROUP BY ALL
),
raw AS (
  SELECT {PAD_SQL.format(x='fipscounty')} AS a, {PAD_SQL.format(x='fipsneighbor')} AS b FROM adjacency
),
pairs AS (
  SELECT DISTINCT least(a, b) AS fips, greatest(a, b) AS neighbor_fips
  FROM raw WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
),
norms AS (SELECT fips, year, week, sqrt(sum(links::DOUBLE * links)) AS norm FROM v GROUP BY ALL),
dots AS (
  SELECT p.fips, p.neighbor_fips, x.year, x.week, sum(x.links::DOUBLE * y.links) AS dot, count(*) AS shared
  FROM pairs p
  JOIN v x ON x.fips = p.fips
  JOIN v y ON y.fips = p.neighbor_fips AND y.year = x.year AND y.week = x.week AND y.community_id = x.community_id
  GROUP BY ALL
)
SELECT p.fips, p.neighbor_fips, na.year::INTEGER AS year, na.week::INTEGER AS week,
       coalesce(d.shared, 0)::BIGINT AS shared_communities,
       coalesce(d.dot, 0.0) / (na.norm * nb.norm) AS similarity
FROM pairs p
JOIN norms na ON na.fips = p.fips
JOIN norms nb ON nb.fips = p.neighbor_fips AND nb.year = na.year AND nb.week = na.week
LEFT JOIN dots d ON d.fips = p.fips AND d.neighbor_fips = p.neighbor_fips AND d.year = na.year AND d.week = na.week
ORDER BY 1, 2, 3, 4
"""
