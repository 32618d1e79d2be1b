"""Finding residents and links in the activity archive.

Whoever posts (or comments) in a local community during a period counts as
living in that community's county for the period; the communities the same
author comments in during that period are the resident's links. These jobs
replace per-community and per-author archive searches with joins and
aggregations over the whole archive at once, for every period together.

Searches read newest first (ties: higher id first), and a capped search keeps
only its first n records before deleted authors and repeats are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.functions.columns import strip_prefix
from countypulse.operators.ordering import cap_per_group
from countypulse.sources.activity import distinct_records, newest_first, scan_window, with_periods
from countypulse.sources.tables import Tables


def local_communities(community: DataFrame) -> DataFrame:
    """Catalog communities that have a county: ``community_id``, ``county_id``."""
    return community.filter(F.col("county_id").isNotNull()).select("community_id", "county_id")


def records(activity: DataFrame) -> DataFrame:
    """Deduplicated records with periods and a prefix-free ``cid`` (community) and ``aid`` (author)."""
    return (
        with_periods(distinct_records(activity))
        .withColumn("cid", strip_prefix("community_id"))
        .withColumn("aid", strip_prefix("author_id"))
    )


def identified_author_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identified authors with the communities they were seen in, prefixes removed."""
    a = Tables(spark, data_dir).activity
    return (
        a.filter(F.col("author_id").isNotNull())
        .select(
            strip_prefix("author_id").alias("author_id"), "author",
            strip_prefix("community_id").alias("community_id"), "community",
        )
        .distinct()
    )


IDENTIFIED_AUTHOR_PROJECTION_SQL = """
SELECT DISTINCT substr(author_id, 4) AS author_id, author, substr(community_id, 4) AS community_id, community
FROM activity WHERE author_id IS NOT NULL
ORDER BY ALL
"""

# Records as a search sees them: one row per activity_id (its earliest-retrieved
# copy), with the UTC date, the collection week (Wednesday starts; week 1 of a
# year begins on its first Wednesday) and prefix-free ids.
DEDUP_SQL = """
dedup AS (
  SELECT * FROM activity
  QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY retrieved_at, author_id DESC NULLS LAST) = 1
),
rec0 AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS d FROM dedup
),
rec1 AS (
  SELECT *, make_date(year(d), 1, 1) AS j1, make_date(year(d) - 1, 1, 1) AS j0 FROM rec0
),
rec AS (
  SELECT *, j1 + ((10 - isodow(j1)) % 7)::INTEGER AS fw1, j0 + ((10 - isodow(j0)) % 7)::INTEGER AS fw0,
         substr(community_id, 4) AS cid, substr(author_id, 4) AS aid
  FROM rec1
),
recw AS (
  SELECT *, CASE WHEN d >= fw1 THEN year(d) ELSE year(d) - 1 END AS wy,
         date_diff('day', CASE WHEN d >= fw1 THEN fw1 ELSE fw0 END, d) // 7 + 1 AS wk
  FROM rec
)
"""


def author_community_counts(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Each identified author's posts and comments per community, optionally since a time."""
    recs = distinct_records(Tables(spark, data_dir).activity)
    if since is not None:
        recs = recs.filter(F.col("ts") >= F.lit(since))
    return (
        recs.filter(F.col("author_id").isNotNull())
        .groupBy(strip_prefix("author_id").alias("author_id"), "kind",
                 strip_prefix("community_id").alias("community_id"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


AUTHOR_COMMUNITY_COUNTS_SQL = "WITH " + DEDUP_SQL + """
SELECT aid AS author_id, kind, cid AS community_id, count(*)::BIGINT AS records
FROM rec WHERE author_id IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


def capped_search_results(
    spark: SparkSession, data_dir: str, kind: str = "comment", n: int = 500
) -> DataFrame:
    """The first ``n`` records of every community-week search, with their rank."""
    recs = records(Tables(spark, data_dir).activity).filter(F.col("kind") == kind)
    return cap_per_group(
        recs, ["community_id", "year", "week"], newest_first(), n, rank_col="rank"
    ).select("activity_id", "community_id", "year", "week", F.col("rank").cast("int"))


CAPPED_SEARCH_RESULTS_SQL = "WITH " + DEDUP_SQL + """
, ranked AS (
  SELECT activity_id, community_id, wy::INTEGER AS year, wk::INTEGER AS week,
         row_number() OVER (PARTITION BY community_id, wy, wk ORDER BY ts DESC, activity_id DESC)::INTEGER AS rank
  FROM recw WHERE kind = 'comment')
SELECT * FROM ranked WHERE rank <= 500 ORDER BY activity_id
"""


def activity_window_scan(
    spark: SparkSession,
    data_dir: str,
    kind: str = "post",
    start: str = "2020-01-01 00:00:00+00:00",
    end: str = "2021-01-01 00:00:00+00:00",
    communities=None,
    authors=None,
) -> DataFrame:
    """Records of one kind in ``[start, end)`` for a set of communities or authors.

    Without an explicit key set, the search covers every local community of
    the catalog, which is what a collection round searches.
    """
    t = Tables(spark, data_dir)
    if communities is None and authors is None:
        communities = local_communities(t.community).select("community_id")
    return scan_window(
        t.activity, kind, F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end)), communities, authors
    )


ACTIVITY_WINDOW_SCAN_SQL = "WITH " + DEDUP_SQL + """
SELECT activity_id, ts, author_id, author, community_id, community
FROM rec
WHERE kind = 'post' AND ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2021-01-01 00:00:00+00'
  AND cid IN (SELECT community_id FROM community WHERE county_id IS NOT NULL)
ORDER BY activity_id
"""


def commenter_residents(activity: DataFrame, community: DataFrame, cap: int | None = None) -> DataFrame:
    """Distinct identified authors among each local community-week's first ``cap`` comments."""
    local = local_communities(community).select(F.col("community_id").alias("cid"))
    recs = records(activity).filter(F.col("kind") == "comment").join(local, "cid", "left_semi")
    kept = cap_per_group(recs, ["cid", "year", "week"], newest_first(), cap)
    return (
        kept.filter(F.col("author_id").isNotNull())
        .select(F.col("aid").alias("author_id"), F.col("cid").alias("home_id"),
                F.col("year").cast("int"), F.col("week").cast("int"))
        .distinct()
    )


def local_commenter_residents(spark: SparkSession, data_dir: str, cap: int | None = None) -> DataFrame:
    """Residents found from the comments of each local community and week."""
    t = Tables(spark, data_dir)
    return commenter_residents(t.activity, t.community, cap)


LOCAL_COMMENTER_RESIDENTS_SQL = "WITH " + DEDUP_SQL + """
SELECT DISTINCT aid AS author_id, cid AS home_id, wy::INTEGER AS year, wk::INTEGER AS week
FROM recw
WHERE kind = 'comment' AND author_id IS NOT NULL
  AND cid IN (SELECT community_id FROM community WHERE county_id IS NOT NULL)
ORDER BY ALL
"""


def comment_links(activity: DataFrame, residents: DataFrame, cap: int | None = None) -> DataFrame:
    """One link per (stored weekly resident, kept comment of its author in its week).

    Comments are capped per author and week before the join, so a prolific
    author sends at most ``cap`` rows per week into the shuffle.
    """
    res = residents.filter(F.col("grain") == "week").select(
        "resident_id", "author_id", "year", F.col("period").alias("week")
    )
    comments = records(activity).filter(
        (F.col("kind") == "comment") & F.col("author_id").isNotNull()
    ).select(F.col("aid").alias("author_id"), "year", "week", "activity_id", "cid", "ts")
    comments = comments.join(res.select("author_id", "year", "week").distinct(),
                             ["author_id", "year", "week"], "left_semi")
    kept = cap_per_group(comments, ["author_id", "year", "week"], newest_first(), cap)
    return kept.join(res, ["author_id", "year", "week"]).select(
        "resident_id", "activity_id", F.col("cid").alias("community_id")
    )


def resident_comment_links(spark: SparkSession, data_dir: str, cap: int | None = None) -> DataFrame:
    """Links of every stored weekly resident to the communities of its author's comments."""
    t = Tables(spark, data_dir)
    return comment_links(t.activity, t.residents, cap)


RESIDENT_COMMENT_LINKS_SQL = "WITH " + DEDUP_SQL + """
SELECT r.resident_id, c.activity_id, c.cid AS community_id
FROM residents r JOIN recw c
  ON c.kind = 'comment' AND c.author_id IS NOT NULL AND substr(c.author_id, 4) = r.author_id
 AND c.wy = r.year AND c.wk = r.period
WHERE r.grain = 'week'
ORDER BY 1, 2
"""


def post_residents(recs: DataFrame, community: DataFrame, period: str) -> DataFrame:
    """Distinct (author, home, year, period) of identified authors posting in local communities."""
    local = local_communities(community).withColumnRenamed("community_id", "cid")
    return (
        recs.filter((F.col("kind") == "post") & F.col("author_id").isNotNull())
        .join(local, "cid")
        .groupBy(F.col("aid").alias("author_id"), F.col("cid").alias("home_id"), "county_id",
                 "year", period)
        .agg(F.min("author").alias("author"))
    )


def author_period_activity(recs: DataFrame, community: DataFrame, period: str, year_col: str = "year") -> DataFrame:
    """Per identified author and period: the local homes posted in and the communities commented in.

    One pass over the deduplicated records: a partial-then-final count per
    (author, period, community) shrinks a prolific author or a busy
    community to one row per community before the second shuffle, which
    groups each author-period. Each group holds at most one entry per
    community the author touched in that period.
    """
    local = local_communities(community).withColumnRenamed("community_id", "cid")
    per = (
        recs.filter(F.col("author_id").isNotNull())
        .groupBy("aid", F.col(year_col).alias("year"), period, "cid")
        .agg(
            F.count_if(F.col("kind") == "post").alias("posts"),
            F.count_if(F.col("kind") == "comment").alias("comments"),
            F.min(F.when(F.col("kind") == "post", F.col("author"))).alias("author"),
        )
        .join(local, "cid", "left")
    )
    is_home = (F.col("posts") > 0) & F.col("county_id").isNotNull()
    return per.groupBy(F.col("aid").alias("author_id"), "year", period).agg(
        F.collect_list(F.when(is_home, F.struct(
            F.col("cid").alias("home_id"), "county_id", "author"))).alias("homes"),
        F.collect_list(F.when(F.col("comments") > 0, F.struct(
            F.col("cid").alias("community_id"), "comments"))).alias("visits"),
    )


def panel_rows(recs: DataFrame, community: DataFrame, period: str, year_col: str = "year") -> DataFrame:
    """Residents from posts with each community they commented in during the same period.

    Every home an author posted in is paired with every community of the
    author's comments that period (the required output); a resident without
    comments keeps one row with a null community.
    """
    grouped = author_period_activity(recs, community, period, year_col)
    homes = grouped.select("author_id", "year", period, F.explode("homes").alias("h"), "visits")
    return homes.select(
        "author_id", F.col("h.author").alias("author"), F.col("h.home_id").alias("home_id"),
        F.col("h.county_id").alias("county_id"), "year", period, F.explode_outer("visits").alias("v"),
    ).select(
        "author_id", "author", "home_id", "county_id", "year", period,
        F.col("v.community_id").alias("community_id"), F.col("v.comments").alias("comments"),
    )


def weekly_panel(activity: DataFrame, community: DataFrame) -> DataFrame:
    """Weekly residents of local communities from posts, with the communities they commented in."""
    rows = panel_rows(records(activity), community, "week")
    return rows.select(
        "author_id", "author", "home_id", "county_id", F.col("year").cast("int"),
        F.col("week").cast("int"), "community_id", F.col("comments").cast("long"),
    )


def weekly_panel_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly resident-community rows found in the archive (no caps)."""
    t = Tables(spark, data_dir)
    return weekly_panel(t.activity, t.community)


PANEL_SQL_TEMPLATE = "WITH " + DEDUP_SQL + """
, res AS (
  SELECT aid AS author_id, cid AS home_id, c.county_id, {year} AS year, {period} AS period, min(author) AS author
  FROM recw JOIN community c ON c.community_id = recw.cid
  WHERE kind = 'post' AND author_id IS NOT NULL AND c.county_id IS NOT NULL
  GROUP BY ALL),
vis AS (
  SELECT aid AS author_id, {year} AS year, {period} AS period, cid AS community_id, count(*) AS comments
  FROM recw WHERE kind = 'comment' AND author_id IS NOT NULL GROUP BY ALL)
"""

WEEKLY_PANEL_COLLECTION_SQL = PANEL_SQL_TEMPLATE.format(year="wy", period="wk") + """
SELECT res.author_id, res.author, res.home_id, res.county_id::BIGINT AS county_id, res.year::INTEGER AS year,
       res.period::INTEGER AS week, vis.community_id, vis.comments::BIGINT AS comments
FROM res LEFT JOIN vis USING (author_id, year, period)
ORDER BY ALL
"""


def daily_panel(activity: DataFrame, community: DataFrame) -> DataFrame:
    """Daily residents of local communities from posts, with the communities they commented in."""
    rows = panel_rows(records(activity), community, "day", year_col="cal_year")
    return rows.select(
        "author_id", "home_id", "county_id", F.col("year").cast("int"), F.col("day").cast("int"),
        "community_id", F.col("comments").cast("long"),
    )


def daily_panel_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily resident-community rows found in the archive (no caps)."""
    t = Tables(spark, data_dir)
    return daily_panel(t.activity, t.community)


DAILY_PANEL_COLLECTION_SQL = PANEL_SQL_TEMPLATE.format(year="year(d)", period="dayofyear(d)") + """
SELECT res.author_id, res.home_id, res.county_id::BIGINT AS county_id, res.year::INTEGER AS year,
       res.period::INTEGER AS day, vis.community_id, vis.comments::BIGINT AS comments
FROM res LEFT JOIN vis USING (author_id, year, period)
ORDER BY ALL
"""


def approx_weekly_commenters(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct identified commenters per local community and week.

    A DataSketches HLL sketch per group (``2**lg_k`` buckets, about 0.8%
    standard error at the default) is built map-side and merged after the
    shuffle, so no group ever holds its author list. Small groups stay in the
    sketch's exact list mode.
    """
    t = Tables(spark, data_dir)
    local = local_communities(t.community).select(F.col("community_id").alias("cid"))
    recs = (
        records(t.activity)
        .filter((F.col("kind") == "comment") & F.col("author_id").isNotNull())
        .join(local, "cid", "left_semi")
    )
    return recs.groupBy(F.col("cid").alias("community_id"), F.col("year").cast("int"),
                        F.col("week").cast("int")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("aid", lg_k)).cast("double").alias("commenters")
    )


def approx_link_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of link rows per weekly resident, per week."""
    t = Tables(spark, data_dir)
    res = t.residents.filter(F.col("grain") == "week").select("resident_id", "year", "period")
    per = (
        t.links.select("resident_id")
        .join(res.select("resident_id"), "resident_id", "left_semi")
        .groupBy("resident_id").agg(F.count(F.lit(1)).alias("n"))
    )
    counts = res.join(per, "resident_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (
        counts.groupBy(F.col("year").cast("int").alias("year"), F.col("period").cast("int").alias("week"))
        .agg(F.count(F.lit(1)).alias("residents"), q.alias("q"))
        .select("year", "week", "residents", F.col("q")[0].cast("long").alias("p50"),
                F.col("q")[1].cast("long").alias("p90"))
    )
