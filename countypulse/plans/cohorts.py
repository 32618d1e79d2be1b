"""Collection cohorts: batching communities and authors under shared search caps.

A collection run searches groups of communities (or authors) at once, and
one cap bounds each group's search per period. These jobs form the groups
(fixed-size chunks in id order, seeded shuffles, or next-fit packing by
expected volume), run the capped group searches over the archive for all
periods together and summarise the work done.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countypulse.functions.columns import daily_size
from countypulse.operators.merge import update_from
from countypulse.operators.ordering import cap_per_group, chunk, dense_index, seeded_order
from countypulse.plans.collection import local_communities, records
from countypulse.session import cut_lineage
from countypulse.sources.activity import newest_first
from countypulse.sources.tables import Tables


def community_cohorts(community: DataFrame, size: int = 30) -> DataFrame:
    """Local communities in id order cut into cohorts of ``size``: ``cid, cohort_id``."""
    local = local_communities(community).select(F.col("community_id").alias("cid"))
    return chunk(local, size, ["cid"], name="cohort_id")


def cohort_posts(activity: DataFrame, community: DataFrame, size: int = 30, cap: int | None = 500) -> DataFrame:
    """Posts kept by each community cohort's capped weekly search (any author)."""
    cohorts = community_cohorts(community, size)
    posts = records(activity).filter(F.col("kind") == "post").join(cohorts, "cid")
    return cap_per_group(posts, ["cohort_id", "year", "week"], newest_first(), cap)


def post_residents_by_cohort(
    activity: DataFrame, community: DataFrame, size: int = 30, cap: int | None = 500
) -> DataFrame:
    """Residents found by capped cohort post searches: ``author_id, home_id, year, week, cohort_id``."""
    kept = cohort_posts(activity, community, size, cap)
    return (
        kept.filter(F.col("author_id").isNotNull())
        .select(F.col("aid").alias("author_id"), F.col("cid").alias("home_id"),
                F.col("year").cast("int"), F.col("week").cast("int"), "cohort_id")
        .distinct()
    )


def cohort_post_residents(spark: SparkSession, data_dir: str, cap: int = 500, size: int = 30) -> DataFrame:
    """Weekly residents found from posts, one cap shared by each cohort of 30 local communities."""
    t = Tables(spark, data_dir)
    return post_residents_by_cohort(t.activity, t.community, size, cap)


# Local communities in id order, cut into cohorts of 30.
COHORTS_SQL = """
cohorts AS (
  SELECT community_id AS cid, ((row_number() OVER (ORDER BY community_id) - 1) // 30) AS cohort_id
  FROM community WHERE county_id IS NOT NULL
)
"""


def _dedup_sql() -> str:
    from countypulse.plans.collection import DEDUP_SQL

    return DEDUP_SQL


COHORT_POSTS_SQL = "WITH " + _dedup_sql() + "," + COHORTS_SQL + """,
kept_posts AS (
  SELECT recw.*, cohorts.cohort_id FROM recw JOIN cohorts USING (cid)
  WHERE kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY cohort_id, wy, wk ORDER BY ts DESC, activity_id DESC) <= 500
),
post_res AS (
  SELECT DISTINCT aid AS author_id, cid AS home_id, wy::INTEGER AS year, wk::INTEGER AS week,
         cohort_id::BIGINT AS cohort_id
  FROM kept_posts WHERE author_id IS NOT NULL
)
"""

COHORT_POST_RESIDENTS_SQL = COHORT_POSTS_SQL + "SELECT * FROM post_res ORDER BY ALL"


def author_cohorts(residents: DataFrame, size: int = 5) -> DataFrame:
    """Per (year, week), stored weekly residents' distinct authors in order of first
    appearance (lowest resident id), cut into cohorts of ``size``."""
    res = residents.filter(F.col("grain") == "week").select(
        "resident_id", "author_id", "year", F.col("period").alias("week")
    )
    first = res.groupBy("year", "week", "author_id").agg(F.min("resident_id").alias("first_id"))
    return chunk(first, size, ["first_id", "author_id"], ["year", "week"], name="cohort")


def cohort_comment_search(
    activity: DataFrame, residents: DataFrame, size: int = 5, cap: int | None = 500
) -> DataFrame:
    """Comments kept by each author cohort's capped weekly search."""
    cohorts = author_cohorts(residents, size).select("year", "week", "author_id", "cohort")
    comments = records(activity).filter(
        (F.col("kind") == "comment") & F.col("author_id").isNotNull()
    ).select(F.col("aid").alias("author_id"), "year", "week", "activity_id", "cid", "ts")
    joined = comments.join(cohorts, ["author_id", "year", "week"])
    return cap_per_group(joined, ["year", "week", "cohort"], newest_first(), cap)


def comment_links_by_cohort(
    activity: DataFrame, residents: DataFrame, size: int = 5, cap: int | None = 500
) -> DataFrame:
    """Every kept comment linked to every resident row of its author in that week."""
    return links_from_kept(cohort_comment_search(activity, residents, size, cap), residents)


def links_from_kept(kept: DataFrame, residents: DataFrame) -> DataFrame:
    """Links from kept cohort comments to every weekly resident row of their author."""
    res = residents.filter(F.col("grain") == "week").select(
        "resident_id", "author_id", "year", F.col("period").alias("week")
    )
    return kept.join(res, ["author_id", "year", "week"]).select(
        "resident_id", "activity_id", F.col("cid").alias("community_id"), "year", "week"
    )


def cohort_comment_links(spark: SparkSession, data_dir: str, size: int = 5, cap: int = 500) -> DataFrame:
    """Links of stored weekly residents collected in author cohorts sharing one comment cap."""
    t = Tables(spark, data_dir)
    return comment_links_by_cohort(t.activity, t.residents, size, cap).select(
        "resident_id", "activity_id", "community_id"
    )


COHORT_COMMENTS_SQL = """
wres AS (SELECT resident_id, author_id, year, period AS week FROM residents WHERE grain = 'week'),
firsts AS (SELECT year, week, author_id, min(resident_id) AS first_id FROM wres GROUP BY ALL),
acoh AS (
  SELECT *, (row_number() OVER (PARTITION BY year, week ORDER BY first_id, author_id) - 1) // 5 AS cohort
  FROM firsts
),
kept_comments AS (
  SELECT recw.activity_id, recw.cid, acoh.author_id, acoh.year, acoh.week, acoh.cohort
  FROM recw JOIN acoh ON recw.aid = acoh.author_id AND recw.wy = acoh.year AND recw.wk = acoh.week
  WHERE recw.kind = 'comment' AND recw.author_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY acoh.year, acoh.week, acoh.cohort
                             ORDER BY recw.ts DESC, recw.activity_id DESC) <= 500
),
clinks AS (
  SELECT wres.resident_id, k.activity_id, k.cid AS community_id, k.year, k.week
  FROM kept_comments k JOIN wres USING (author_id, year, week)
)
"""

COHORT_COMMENT_LINKS_SQL = "WITH " + _dedup_sql() + "," + COHORT_COMMENTS_SQL + """
SELECT resident_id, activity_id, community_id FROM clinks ORDER BY 1, 2
"""


def collection_stats(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Per week of ``year``: cohorts searched with posts, residents found, comments read, links found.

    Each capped search is read by one aggregation. Post search: distinct
    (author, community) residents per cohort, then cohorts and their sum per
    week (a community belongs to one cohort, so the sum counts each resident
    once). Comment search: kept comments per author and week, joined to the
    author's number of weekly resident rows, since every kept comment links
    to each of them.
    """
    t = Tables(spark, data_dir)
    posts = cohort_posts(t.activity, t.community).filter(F.col("year") == year)
    per_cohort = posts.groupBy("year", "week", "cohort_id").agg(
        F.countDistinct(F.when(F.col("author_id").isNotNull(), F.struct("aid", "cid"))).alias("residents")
    )
    searched = per_cohort.groupBy("year", "week").agg(
        F.count(F.lit(1)).alias("cohorts"), F.sum("residents").alias("residents")
    )
    kept = cohort_comment_search(t.activity, t.residents).filter(F.col("year") == year)
    per_author = kept.groupBy("year", "week", "author_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = (
        t.residents.filter((F.col("grain") == "week") & (F.col("year") == year))
        .groupBy("author_id", "year", F.col("period").alias("week"))
        .agg(F.count(F.lit(1)).alias("_r"))
    )
    read = (
        per_author.join(rows, ["author_id", "year", "week"], "left")
        .groupBy("year", "week")
        .agg(F.sum("_n").alias("comments"), F.sum(F.col("_n") * F.coalesce("_r", F.lit(0))).alias("links"))
    )
    keys = ["year", "week"]
    out = searched.join(read, keys, "full")
    cols = ["cohorts", "residents", "comments", "links"]
    return out.select(
        F.col("year").cast("int"), F.col("week").cast("int"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols],
    ).filter(" + ".join(cols) + " > 0")


COLLECTION_STATS_SQL = COHORT_POSTS_SQL + "," + COHORT_COMMENTS_SQL + """,
c1 AS (SELECT wy AS year, wk AS week, count(DISTINCT cohort_id) AS cohorts FROM kept_posts GROUP BY 1, 2),
c2 AS (SELECT year, week, count(*) AS residents FROM post_res GROUP BY 1, 2),
c3 AS (SELECT year, week, count(*) AS comments FROM kept_comments GROUP BY 1, 2),
c4 AS (SELECT year, week, count(*) AS links FROM clinks GROUP BY 1, 2),
wk AS (SELECT year, week FROM c1 UNION SELECT year, week FROM c2 UNION SELECT year, week FROM c3
       UNION SELECT year, week FROM c4)
SELECT wk.year::INTEGER AS year, wk.week::INTEGER AS week,
       coalesce(c1.cohorts, 0)::BIGINT AS cohorts, coalesce(c2.residents, 0)::BIGINT AS residents,
       coalesce(c3.comments, 0)::BIGINT AS comments, coalesce(c4.links, 0)::BIGINT AS links
FROM wk LEFT JOIN c1 USING (year, week) LEFT JOIN c2 USING (year, week)
LEFT JOIN c3 USING (year, week) LEFT JOIN c4 USING (year, week)
WHERE wk.year = 2020
ORDER BY 1, 2
"""


def random_community_cohorts(spark: SparkSession, data_dir: str, size: int = 10, seed: int = 42) -> DataFrame:
    """Local communities shuffled by a seeded hash and cut into cohorts of ``size``."""
    local = local_communities(Tables(spark, data_dir).community).select("community_id")
    shuffled = local.withColumn("_h", seeded_order(seed, "community_id"))
    return chunk(shuffled, size, ["_h", "community_id"], name="cohort_id").select("community_id", "cohort_id")


def random_resident_cohorts(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    days: list[int] | None = None,
    size: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Daily residents of a set of days (default: every day of ``year``), shuffled and cut into cohorts."""
    res = Tables(spark, data_dir).residents.filter((F.col("grain") == "day") & (F.col("year") == year))
    if days is not None:
        res = res.filter(F.col("period").isin(list(days)))
    shuffled = res.select("resident_id").withColumn("_h", seeded_order(seed, "resident_id"))
    return chunk(shuffled, size, ["_h", "resident_id"], name="cohort_id").select("resident_id", "cohort_id")


def throughput(
    activity: DataFrame, community: DataFrame, year: int = 2020, weeks=range(1, 6), cap: int = 500
) -> DataFrame:
    """Mean and sample variance of each local community's capped weekly comment counts."""
    weeks = list(weeks)
    local = local_communities(community).select(F.col("community_id").alias("cid"))
    counts = (
        records(activity)
        .filter((F.col("kind") == "comment") & (F.col("year") == year) & F.col("week").isin(weeks))
        .join(local, "cid", "left_semi")
        .groupBy("cid", "week").agg(F.count(F.lit(1)).alias("n"))
    )
    grid = local.withColumn("week", F.explode(F.array(*[F.lit(w) for w in weeks])))
    n = F.least(F.coalesce(F.col("n"), F.lit(0)), F.lit(cap)).cast("double")
    return (
        grid.join(counts, ["cid", "week"], "left")
        .groupBy(F.col("cid").alias("community_id"))
        .agg(F.avg(n).alias("volume_mean"), F.var_samp(n).alias("volume_var"))
    )


def weekly_throughput_estimate(spark: SparkSession, data_dir: str, year: int = 2020, cap: int = 500) -> DataFrame:
    """Weekly comment volume estimates (weeks 1-5) for every local community."""
    t = Tables(spark, data_dir)
    return throughput(t.activity, t.community, year, range(1, 6), cap)


def communities_with_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community table with volume_mean and volume_var replaced for local communities."""
    t = Tables(spark, data_dir)
    est = weekly_throughput_estimate(spark, data_dir).withColumn("_o", F.lit(0))
    return update_from(t.community, est, "community_id", ["volume_mean", "volume_var"], "_o")


def write_throughput(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the community table with its volume estimates brought up to date."""
    communities_with_throughput(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/community.parquet")


WEEKLY_THROUGHPUT_ESTIMATE_SQL = "WITH " + _dedup_sql() + """,
loc AS (SELECT community_id AS cid FROM community WHERE county_id IS NOT NULL),
cnt AS (
  SELECT cid, wk, count(*) AS n FROM recw
  WHERE kind = 'comment' AND wy = 2020 AND wk BETWEEN 1 AND 5 AND cid IN (SELECT cid FROM loc)
  GROUP BY 1, 2
),
grid AS (SELECT cid, unnest(range(1, 6)) AS wk FROM loc),
v AS (SELECT grid.cid, least(coalesce(cnt.n, 0), 500)::DOUBLE AS n FROM grid LEFT JOIN cnt USING (cid, wk))
SELECT cid AS community_id, avg(n) AS volume_mean, var_samp(n) AS volume_var FROM v GROUP BY 1 ORDER BY 1
"""


def pack_next_fit(
    items: DataFrame, capacity: float = 450.0, solo: float = 0.85, max_members: int = 30
) -> DataFrame:
    """Next-fit packing of ``items`` (``community_id``, ``size``) in id order, computed in parallel.

    Rules: an item above ``solo * capacity`` is a cohort of its own, closed at
    once, and leaves the open cohort alone; otherwise the open cohort closes
    when the item would push it above ``capacity`` or it already holds
    ``max_members``, and the item opens the next one. Cohorts are numbered
    from 0 in closing order; the last open cohort closes at the end.

    A cohort holds at most ``max_members`` items, so where a cohort starting
    at item j ends depends only on the next ``max_members`` items: that is a
    bounded self-join with running sums in walk order. Which items start
    cohorts is the chain 0 -> end(0) -> end(end(0)) ..., found with
    pointer doubling (log2(n) rounds of joins, each checkpointed), so no step
    walks the sequence in one task.
    """
    is_solo = F.col("size") > F.lit(solo * capacity)
    regular = dense_index(items.filter(~is_solo), ["community_id"], name="k")
    m = int(regular.agg(F.count(F.lit(1)).alias("m")).first()["m"])
    sizes = regular.select("k", "size", "community_id")

    # End of the cohort that starts at each regular item j: the first later item
    # that does not fit, or j + max_members, or m at the end of the sequence.
    span = sizes.select(F.col("k").alias("j")).withColumn(
        "d", F.explode(F.sequence(F.lit(0), F.lit(max_members)))
    ).withColumn("k", F.col("j") + F.col("d"))
    run = span.join(sizes.select("k", "size"), "k").withColumn(
        "total", F.sum("size").over(Window.partitionBy("j").orderBy("d").rowsBetween(Window.unboundedPreceding, 0))
    )
    breaks = run.filter((F.col("d") >= 1) & ((F.col("total") > F.lit(capacity)) | (F.col("d") == max_members)))
    ends = (
        sizes.select(F.col("k").alias("j"))
        .join(breaks.groupBy("j").agg(F.min("k").alias("nxt")), "j", "left")
        .select("j", F.coalesce("nxt", F.lit(m)).cast("long").alias("nxt"))
    )
    ends = cut_lineage(ends)
    # Pointer doubling from item 0, one table per round: `to` is the 2**r-th
    # successor of j (m past the end) and `hit` says whether j is among the
    # first 2**r cohort starts. Both are updated from one self-join.
    state = ends.select("j", F.col("nxt").alias("to"), (F.col("j") == 0).alias("hit"))
    found = 1
    for _ in range(max(1, math.ceil(math.log2(m + 1)))):
        hop = state.select(F.col("j").alias("to"), F.col("to").alias("to2"))
        reached = (
            state.filter(F.col("hit") & (F.col("to") < m)).select(F.col("to").alias("j"))
            .distinct().withColumn("new_hit", F.lit(True))
        )
        state = cut_lineage(
            state.join(hop, "to", "left").join(reached, "j", "left").select(
                "j",
                F.coalesce("to2", F.lit(m)).cast("long").alias("to"),
                (F.col("hit") | F.coalesce("new_hit", F.lit(False))).alias("hit"),
            )
        )
        now = state.filter("hit").count()
        if now == found:
            break
        found = now
    starts = state.filter("hit").select("j")

    # Each start s covers regular items s .. end(s)-1 and closes when item end(s)
    # arrives, or after the last item; a solo item closes when it arrives.
    # Close events are ordered by the arriving item's id (the walk order), the
    # final close last.
    cohorts = starts.join(ends, "j").join(
        sizes.select(F.col("k").alias("nxt"), F.col("community_id").alias("close_at")), "nxt", "left"
    ).select("j", "nxt", F.col("close_at").isNull().alias("at_end"), F.coalesce("close_at", F.lit("")).alias("close_at"))
    members = cohorts.withColumn("k", F.explode(F.sequence(F.col("j"), F.col("nxt") - 1))).join(
        sizes.select("k", "community_id", "size"), "k"
    ).select("community_id", "size", "at_end", "close_at")
    solos = items.filter(is_solo).select(
        "community_id", "size", F.lit(False).alias("at_end"), F.col("community_id").alias("close_at")
    )
    closes = members.select("at_end", "close_at").unionByName(solos.select("at_end", "close_at")).distinct()
    numbered = dense_index(closes, ["at_end", "close_at"], name="cohort_id")
    return members.unionByName(solos).join(numbered, ["at_end", "close_at"]).select(
        "community_id", "cohort_id", "size"
    )


def cohort_packing(
    spark: SparkSession, data_dir: str, capacity: float = 450.0, solo: float = 0.85, max_members: int = 30
) -> DataFrame:
    """Local communities packed into collection cohorts by expected daily volume."""
    c = Tables(spark, data_dir).community.filter(F.col("county_id").isNotNull())
    items = c.select("community_id", daily_size("volume_mean", "volume_var").alias("size"))
    return pack_next_fit(items, capacity, solo, max_members)


COHORT_PACKING_SQL = """
WITH RECURSIVE items AS (
  SELECT community_id, (coalesce(volume_mean, 0) + 2 * sqrt(coalesce(volume_var, 0))) / 7 AS size,
         row_number() OVER (ORDER BY community_id) AS i
  FROM community WHERE county_id IS NOT NULL
),
walk(i, total, cnt, g, solo) AS (
  SELECT 0::BIGINT, 0.0::DOUBLE, 0::BIGINT, 0::BIGINT, false
  UNION ALL
  SELECT it.i,
         CASE WHEN it.size > 382.5 THEN w.total
              WHEN w.total + it.size > 450 OR w.cnt = 30 THEN it.size ELSE w.total + it.size END,
         CASE WHEN it.size > 382.5 THEN w.cnt
              WHEN w.total + it.size > 450 OR w.cnt = 30 THEN 1 ELSE w.cnt + 1 END,
         CASE WHEN it.size <= 382.5 AND (w.total + it.size > 450 OR w.cnt = 30) THEN w.g + 1 ELSE w.g END,
         it.size > 382.5
  FROM walk w JOIN items it ON it.i = w.i + 1
),
placed AS (SELECT it.community_id, it.size, it.i, w.g, w.solo FROM walk w JOIN items it USING (i)),
group_first AS (SELECT g, min(i) AS first_i FROM placed WHERE NOT solo GROUP BY 1),
closes AS (
  SELECT p.community_id, p.size,
         CASE WHEN p.solo THEN p.i
              ELSE coalesce((SELECT first_i FROM group_first f WHERE f.g = p.g + 1),
                            (SELECT count(*) + 1 FROM items)) END AS close_at
  FROM placed p
)
SELECT community_id, (dense_rank() OVER (ORDER BY close_at) - 1)::BIGINT AS cohort_id, size
FROM closes ORDER BY 1
"""
