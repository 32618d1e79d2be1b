"""Reports over the stored resident and link tables.

A *resident* is an author living in a home community for one period (a year,
week or day); a *link* says that a resident was active in a community during
that period. These reports count links per county, community and period and
summarise the panel. Each report is a DataFrame function plus a job that reads
the tables of a data folder; ``*_SQL`` constants state the same result in SQL
over tables registered under their names, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.functions.columns import ratio4
from countypulse.functions.periods import week_of, week_start, week_year
from countypulse.operators.ordering import chunk, dense_index
from countypulse.operators.rows import side_by_side
from countypulse.sources.tables import Tables


def _grain(df: DataFrame, grain: str) -> DataFrame:
    return df.filter(F.col("grain") == grain)


def resident_counties(residents: DataFrame, community: DataFrame, grain: str) -> DataFrame:
    """Residents of one grain with the county of their home community.

    Residents whose home is missing from the catalog or has no county are
    dropped. The catalog side is projected to two columns of local
    communities only, so it is small enough for a broadcast hash join.
    """
    homes = community.filter(F.col("county_id").isNotNull()).select(
        F.col("community_id").alias("home_id"), "county_id"
    )
    return _grain(residents, grain).join(homes, "home_id")


def county_week_counts(residents: DataFrame, links: DataFrame, community: DataFrame) -> DataFrame:
    """Links per home county, week and visited community, home community left out.

    One star join and one aggregation for all counties and weeks at once. The
    link rows are joined to their resident on (resident_id, year, period),
    the resident's own home is filtered out, and the count is partially
    aggregated before the shuffle on the output key.
    """
    res = resident_counties(residents, community, "week").select(
        "resident_id", "year", "period", "home_id", "county_id"
    )
    lk = _grain(links, "week").select("resident_id", "year", "period", "community_id")
    return (
        lk.join(res, ["resident_id", "year", "period"])
        .filter(F.col("community_id") != F.col("home_id"))
        .groupBy("county_id", "year", F.col("period").alias("week"), "community_id")
        .agg(F.count(F.lit(1)).alias("links"))
        .select("county_id", "year", "week", "community_id", "links")
    )


def county_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: weekly away-from-home links per county and community."""
    t = Tables(spark, data_dir)
    return county_week_counts(t.residents, t.links, t.community)


COUNTY_WEEK_ACTIVITY_SQL = """
SELECT c.county_id::BIGINT AS county_id, r.year::INTEGER AS year, r.period::INTEGER AS week,
       l.community_id AS community_id, count(*)::BIGINT AS links
FROM links l
JOIN residents r ON l.resident_id = r.resident_id AND l.year = r.year AND l.period = r.period
JOIN community c ON c.community_id = r.home_id
WHERE l.grain = 'week' AND r.grain = 'week' AND c.county_id IS NOT NULL
  AND l.community_id <> r.home_id
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 3, 4
"""


def county_totals(
    residents: DataFrame, links: DataFrame, community: DataFrame, county_id: int | None = None
) -> DataFrame:
    """Away-from-home yearly links per county and visited community name, over all years.

    Link rows count as stored (repeats included); links to communities missing
    from the catalog are left out.
    """
    res = resident_counties(residents, community, "year").select("resident_id", "home_id", "county_id")
    if county_id is not None:
        res = res.filter(F.col("county_id") == county_id)
    names = community.select("community_id", "name")
    return (
        _grain(links, "year").select("resident_id", "community_id")
        .join(res, "resident_id")
        .filter(F.col("community_id") != F.col("home_id"))
        .join(names, "community_id")
        .groupBy("county_id", "name")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def county_activity_totals(spark: SparkSession, data_dir: str, county_id: int | None = None) -> DataFrame:
    """Yearly away-from-home links per county and community name (all counties by default)."""
    t = Tables(spark, data_dir)
    return county_totals(t.residents, t.links, t.community, county_id)


COUNTY_ACTIVITY_TOTALS_SQL = """
SELECT c.county_id::BIGINT AS county_id, v.name AS name, count(*)::BIGINT AS links
FROM links l
JOIN residents r ON l.resident_id = r.resident_id
JOIN community c ON c.community_id = r.home_id
JOIN community v ON v.community_id = l.community_id
WHERE l.grain = 'year' AND r.grain = 'year' AND c.county_id IS NOT NULL
  AND l.community_id <> r.home_id
GROUP BY 1, 2
ORDER BY 1, 2
"""


def county_resident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly residents per county table row, 0 for counties nobody lives in."""
    t = Tables(spark, data_dir)
    per_county = (
        resident_counties(t.residents, t.community, "year")
        .groupBy("county_id")
        .agg(F.count(F.lit(1)).alias("residents"))
    )
    return (
        t.county.select("county_id", "county_name", "state")
        .join(per_county, "county_id", "left")
        .select("county_id", "county_name", "state",
                F.coalesce("residents", F.lit(0)).cast("long").alias("residents"))
    )


COUNTY_RESIDENT_COUNTS_SQL = """
SELECT k.county_id::BIGINT AS county_id, k.county_name AS county_name, k.state AS state,
       coalesce(n.residents, 0)::BIGINT AS residents
FROM county k
LEFT JOIN (
  SELECT c.county_id, count(*) AS residents
  FROM residents r JOIN community c ON c.community_id = r.home_id
  WHERE r.grain = 'year' AND c.county_id IS NOT NULL
  GROUP BY 1
) n ON n.county_id = k.county_id
ORDER BY 1
"""


def link_counts_by_name(links: DataFrame, community: DataFrame, grain: str = "week") -> DataFrame:
    """Link rows of one grain per community name, home links and repeats included."""
    per_id = (
        _grain(links, grain).groupBy("community_id").agg(F.count(F.lit(1)).alias("links"))
    )
    return (
        per_id.join(community.select("community_id", "name"), "community_id")
        .groupBy("name")
        .agg(F.sum("links").cast("long").alias("links"))
    )


def community_link_counts(spark: SparkSession, data_dir: str, grain: str = "week") -> DataFrame:
    """Number of stored links per community name."""
    t = Tables(spark, data_dir)
    return link_counts_by_name(t.links, t.community, grain)


COMMUNITY_LINK_COUNTS_SQL = """
SELECT c.name AS name, count(*)::BIGINT AS links
FROM links l JOIN community c ON c.community_id = l.community_id
WHERE l.grain = 'week'
GROUP BY 1
ORDER BY 1
"""


def communities_above_threshold(
    spark: SparkSession, data_dir: str, threshold: int = 5, grain: str = "week"
) -> DataFrame:
    """How many community names have more than ``threshold`` links, and how many have any."""
    t = Tables(spark, data_dir)
    counts = link_counts_by_name(t.links, t.community, grain)
    return counts.agg(
        F.count_if(F.col("links") > threshold).cast("long").alias("above"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


COMMUNITIES_ABOVE_THRESHOLD_SQL = """
SELECT count(*) FILTER (WHERE links > 5)::BIGINT AS above, count(*)::BIGINT AS total
FROM (
  SELECT c.name, count(*) AS links
  FROM links l JOIN community c ON c.community_id = l.community_id
  WHERE l.grain = 'week'
  GROUP BY 1
)
"""

LINK_COLUMNS = ["resident_id", "community_id", "grain", "year", "period"]


def duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows stored more than once, with their number of copies."""
    t = Tables(spark, data_dir)
    return (
        t.links.groupBy(*LINK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


DUPLICATE_LINKS_SQL = """
SELECT resident_id, community_id, grain, year, period, count(*)::BIGINT AS copies
FROM links GROUP BY ALL HAVING count(*) > 1
ORDER BY 1, 2, 3, 4, 5
"""


def dedupe_links(links: DataFrame) -> DataFrame:
    """Each stored link once; orphan links are kept. Idempotent."""
    return links.select(*LINK_COLUMNS).distinct()


def link_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link table with each stored link once."""
    return dedupe_links(Tables(spark, data_dir).links)


def write_deduped_links(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the deduplicated link table as a new table, partitioned by grain and year."""
    link_dedupe(spark, data_dir).write.mode("overwrite").partitionBy("grain", "year").parquet(out_path)


LINK_DEDUPE_SQL = """
SELECT DISTINCT resident_id, community_id, grain, year, period FROM links
ORDER BY 1, 2, 3, 4, 5
"""


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents, links, communities and links per resident of the yearly panel, as one row."""
    t = Tables(spark, data_dir)
    users = _grain(t.residents, "year").agg(F.count(F.lit(1)).alias("users"))
    links = _grain(t.links, "year").agg(F.count(F.lit(1)).alias("links"))
    comms = t.community.agg(F.count(F.lit(1)).alias("communities"))
    return side_by_side(users, links, comms).select(
        "users", "links", "communities", ratio4("links", "users").alias("ratio")
    )


YEARLY_SUMMARY_SQL = """
WITH u AS (SELECT count(*) AS users FROM residents WHERE grain = 'year'),
     l AS (SELECT count(*) AS links FROM links WHERE grain = 'year'),
     c AS (SELECT count(*) AS communities FROM community)
SELECT users::BIGINT AS users, links::BIGINT AS links, communities::BIGINT AS communities,
       round(links::DECIMAL(38,10) / nullif(users, 0), 4)::DOUBLE AS ratio
FROM u, l, c
"""


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the weekly panel and how links spread over linked residents."""
    t = Tables(spark, data_dir)
    res = _grain(t.residents, "week")
    lk = _grain(t.links, "week")
    head = res.agg(
        F.count(F.lit(1)).alias("residents"), F.countDistinct("author_id").alias("authors")
    )
    nlinks = lk.agg(F.count(F.lit(1)).alias("links"))
    comms = t.community.agg(F.count(F.lit(1)).alias("communities"))
    per_res = (
        lk.groupBy("resident_id").agg(F.count(F.lit(1)).alias("n"))
        .join(res.select("resident_id"), "resident_id")
        .agg(F.max("n").alias("max_links"), F.avg("n").alias("mean_links"))
    )
    return side_by_side(head, nlinks, comms, per_res).select(
        "residents", "authors", "links", "communities",
        ratio4("links", "residents").alias("ratio"),
        F.col("max_links").cast("long").alias("max_links"),
        F.col("mean_links").cast("double").alias("mean_links"),
    )


PANEL_SUMMARY_SQL = """
WITH r AS (SELECT * FROM residents WHERE grain = 'week'),
     l AS (SELECT * FROM links WHERE grain = 'week'),
     per AS (SELECT l.resident_id, count(*) AS n FROM l
             WHERE l.resident_id IN (SELECT resident_id FROM r) GROUP BY 1)
SELECT (SELECT count(*) FROM r)::BIGINT AS residents,
       (SELECT count(DISTINCT author_id) FROM r)::BIGINT AS authors,
       (SELECT count(*) FROM l)::BIGINT AS links,
       (SELECT count(*) FROM community)::BIGINT AS communities,
       round((SELECT count(*) FROM l)::DECIMAL(38,10) / nullif((SELECT count(*) FROM r), 0), 4)::DOUBLE AS ratio,
       (SELECT max(n) FROM per)::BIGINT AS max_links,
       (SELECT avg(n) FROM per)::DOUBLE AS mean_links
"""


def growth_summary(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2020, cutoff_week: int = 27
) -> DataFrame:
    """Growth of the weekly panel since the snapshot taken before a cutoff week."""
    t = Tables(spark, data_dir)
    before = (F.col("year") < cutoff_year) | (
        (F.col("year") == cutoff_year) & (F.col("period") < cutoff_week)
    )
    res = _grain(t.residents, "week").select(
        F.lit(1).alias("n"), before.cast("int").alias("b")
    )
    lk = _grain(t.links, "week").select("community_id", before.alias("b"))
    rc = res.agg(F.count(F.lit(1)).alias("r_cur"), F.sum("b").alias("r_base"))
    lc = lk.agg(
        F.count(F.lit(1)).alias("l_cur"),
        F.count_if("b").alias("l_base"),
        F.countDistinct("community_id").alias("c_cur"),
        F.countDistinct(F.when(F.col("b"), F.col("community_id"))).alias("c_base"),
    )

    def dec_ratio(a, b):
        return F.round(F.try_divide(F.col(a).cast("decimal(38,10)"), F.col(b)), 4)

    return (
        side_by_side(rc, lc)
        .select(
            (F.col("l_cur") - F.col("l_base")).cast("long").alias("new_links"),
            (F.col("c_cur") - F.col("c_base")).cast("long").alias("new_communities"),
            dec_ratio("l_cur", "r_cur").alias("cur"),
            dec_ratio("l_base", "r_base").alias("base"),
        )
        .select(
            "new_links", "new_communities",
            F.col("cur").cast("double").alias("current_ratio"),
            F.col("base").cast("double").alias("baseline_ratio"),
            (F.col("cur") - F.col("base")).cast("double").alias("ratio_change"),
        )
    )


GROWTH_SUMMARY_SQL = """
WITH r AS (SELECT *, (year < 2020 OR (year = 2020 AND period < 27)) AS b FROM residents WHERE grain = 'week'),
     l AS (SELECT *, (year < 2020 OR (year = 2020 AND period < 27)) AS b FROM links WHERE grain = 'week'),
     s AS (
       SELECT (SELECT count(*) FROM r) AS r_cur, (SELECT count(*) FROM r WHERE b) AS r_base,
              (SELECT count(*) FROM l) AS l_cur, (SELECT count(*) FROM l WHERE b) AS l_base,
              (SELECT count(DISTINCT community_id) FROM l) AS c_cur,
              (SELECT count(DISTINCT community_id) FROM l WHERE b) AS c_base),
     q AS (
       SELECT *, round(l_cur::DECIMAL(38,10) / nullif(r_cur, 0), 4) AS cur,
                 round(l_base::DECIMAL(38,10) / nullif(r_base, 0), 4) AS base FROM s)
SELECT (l_cur - l_base)::BIGINT AS new_links, (c_cur - c_base)::BIGINT AS new_communities,
       cur::DOUBLE AS current_ratio, base::DOUBLE AS baseline_ratio, (cur - base)::DOUBLE AS ratio_change
FROM q
"""


def residents_per_week(spark: SparkSession, data_dir: str, year: int = 2020, weeks: int = 9) -> DataFrame:
    """One wide row: weekly resident rows in each of weeks 1..``weeks`` of a year."""
    res = _grain(Tables(spark, data_dir).residents, "week").filter(F.col("year") == year)
    return res.agg(
        *[F.count_if(F.col("period") == w).cast("long").alias(f"week_{w}") for w in range(1, weeks + 1)]
    )


RESIDENTS_PER_WEEK_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE period = {w})::BIGINT AS week_{w}" for w in range(1, 10)
) + " FROM residents WHERE grain = 'week' AND year = 2020"


def linked_community_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every community some stored link points to, with its catalog name (null if unknown)."""
    t = Tables(spark, data_dir)
    ids = t.links.select("community_id").distinct()
    return ids.join(t.community.select("community_id", "name"), "community_id", "left")


LINKED_COMMUNITY_LIST_SQL = """
SELECT i.community_id AS community_id, c.name AS name
FROM (SELECT DISTINCT community_id FROM links) i
LEFT JOIN community c ON c.community_id = i.community_id
ORDER BY 1
"""


def co_activity(
    residents: DataFrame, links: DataFrame, community: DataFrame, county_id: int
) -> DataFrame:
    """Away-from-home communities of one county's yearly residents, weighted by link totals.

    A resident's weight is its total number of yearly link rows; each of its
    links to a community other than its home adds that weight to the
    community's name. One aggregation per resident replaces the quadratic
    self-join of links by resident.
    """
    res = (
        resident_counties(residents, community, "year")
        .filter(F.col("county_id") == county_id)
        .select("resident_id", "home_id")
    )
    lk = _grain(links, "year").select("resident_id", "community_id").join(res, "resident_id")
    totals = lk.groupBy("resident_id").agg(F.count(F.lit(1)).alias("total"))
    return (
        lk.filter(F.col("community_id") != F.col("home_id"))
        .join(totals, "resident_id")
        .join(community.select("community_id", "name"), "community_id")
        .groupBy("name")
        .agg(F.sum("total").cast("long").alias("weight"))
        .filter(F.col("weight") != 0)
    )


def busiest_county(residents: DataFrame, community: DataFrame) -> DataFrame:
    """The county with the most yearly residents (lowest id on ties), as a one-row frame."""
    return (
        resident_counties(residents, community, "year")
        .groupBy("county_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "county_id").limit(1).select("county_id")
    )


def co_activity_weights(spark: SparkSession, data_dir: str, county_id: int | None = None) -> DataFrame:
    """Co-activity weights for one county; by default the county with most yearly residents."""
    t = Tables(spark, data_dir)
    if county_id is None:
        row = busiest_county(t.residents, t.community).first()
        if row is None:
            return spark.createDataFrame([], "name string, weight bigint")
        county_id = row["county_id"]
    return co_activity(t.residents, t.links, t.community, county_id)


CO_ACTIVITY_WEIGHTS_SQL = """
WITH yr AS (SELECT r.resident_id, r.home_id, c.county_id FROM residents r
            JOIN community c ON c.community_id = r.home_id
            WHERE r.grain = 'year' AND c.county_id IS NOT NULL),
     pick AS (SELECT county_id FROM yr GROUP BY 1 ORDER BY count(*) DESC, county_id LIMIT 1),
     res AS (SELECT * FROM yr WHERE county_id = (SELECT county_id FROM pick)),
     lk AS (SELECT l.resident_id, l.community_id, res.home_id FROM links l
            JOIN res ON res.resident_id = l.resident_id WHERE l.grain = 'year'),
     tot AS (SELECT resident_id, count(*) AS total FROM lk GROUP BY 1)
SELECT c.name AS name, sum(tot.total)::BIGINT AS weight
FROM lk JOIN tot USING (resident_id) JOIN community c ON c.community_id = lk.community_id
WHERE lk.community_id <> lk.home_id
GROUP BY 1 HAVING sum(tot.total) <> 0
ORDER BY 1
"""


def community_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free index 0..N-1 over every linked community, in id order, with its name."""
    t = Tables(spark, data_dir)
    ids = t.links.select("community_id").distinct()
    indexed = dense_index(ids, ["community_id"])
    return indexed.join(t.community.select("community_id", "name"), "community_id", "left").select(
        "community_id", "idx", "name"
    )


COMMUNITY_INDEX_SQL = """
SELECT i.community_id AS community_id, (row_number() OVER (ORDER BY i.community_id) - 1)::BIGINT AS idx,
       c.name AS name
FROM (SELECT DISTINCT community_id FROM links) i
LEFT JOIN community c ON c.community_id = i.community_id
ORDER BY 2
"""


def resident_chunking(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Consecutive chunks of ``size`` residents per (grain, year, period), in id order."""
    res = Tables(spark, data_dir).residents.select("resident_id", "grain", "year", "period")
    return chunk(res, size, ["resident_id"], ["grain", "year", "period"]).select(
        "resident_id", "grain", "year", "period", "chunk"
    )


RESIDENT_CHUNKING_SQL = """
SELECT resident_id, grain, year, period,
       ((row_number() OVER (PARTITION BY grain, year, period ORDER BY resident_id) - 1) // 5)::BIGINT AS chunk
FROM residents
ORDER BY 1
"""


def county_flows(residents: DataFrame, links: DataFrame, community: DataFrame) -> DataFrame:
    """Weekly links from residents of one county into local communities of another county.

    The county-to-county network of online activity: per (home county,
    target county, year, week), the stored week-grain link rows whose
    resident lives in the home county and whose visited community is local
    to a different county. Repeated link rows count each time.
    """
    res = resident_counties(residents, community, "week").select(
        "resident_id", "year", "period", F.col("county_id").alias("home_county_id")
    )
    targets = community.filter(F.col("county_id").isNotNull()).select(
        "community_id", F.col("county_id").alias("target_county_id")
    )
    return (
        _grain(links, "week").select("resident_id", "year", "period", "community_id")
        .join(res, ["resident_id", "year", "period"])
        .join(targets, "community_id")
        .filter(F.col("home_county_id") != F.col("target_county_id"))
        .groupBy("home_county_id", "target_county_id", "year", F.col("period").alias("week"))
        .agg(F.count(F.lit(1)).alias("links"))
    )


def community_cross_county_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly link counts between counties: residents of one visiting local forums of another."""
    t = Tables(spark, data_dir)
    return county_flows(t.residents, t.links, t.community).select(
        "home_county_id", "target_county_id", "year", "week", "links"
    )


COMMUNITY_CROSS_COUNTY_FLOWS_SQL = """
SELECT h.county_id::BIGINT AS home_county_id, v.county_id::BIGINT AS target_county_id,
       r.year::INTEGER AS year, r.period::INTEGER AS week, count(*)::BIGINT AS links
FROM links l
JOIN residents r ON l.resident_id = r.resident_id AND l.year = r.year AND l.period = r.period
JOIN community h ON h.community_id = r.home_id
JOIN community v ON v.community_id = l.community_id
WHERE l.grain = 'week' AND r.grain = 'week' AND h.county_id IS NOT NULL AND v.county_id IS NOT NULL
  AND h.county_id <> v.county_id
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 3, 4
"""


def retention(residents: DataFrame) -> DataFrame:
    """Per home community and week: distinct resident authors and how many return the next week.

    The next week is the collection week that starts seven days later, so
    the last week of a year is followed by week 1 of the next. One self-join
    on (author, home, next week) over distinct keys.
    """
    keys = residents.filter(F.col("grain") == "week").select(
        "author_id", "home_id", "year", F.col("period").alias("week")
    ).distinct()
    nxt_start = F.date_add(week_start("year", "week"), 7)
    with_next = keys.withColumn("next_year", week_year(nxt_start).cast("int")).withColumn(
        "next_week", week_of(nxt_start)
    )
    later = keys.select(
        "author_id", "home_id", F.col("year").alias("next_year"), F.col("week").alias("next_week"),
        F.lit(1).alias("_back"),
    )
    return (
        with_next.join(later, ["author_id", "home_id", "next_year", "next_week"], "left")
        .groupBy("home_id", "year", "week")
        .agg(F.count(F.lit(1)).alias("residents"), F.count("_back").alias("returning"))
        .select("home_id", F.col("year").cast("int"), F.col("week").cast("int"), "residents", "returning",
                ratio4("returning", "residents").alias("retention"))
    )


def resident_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week retention of each home community's weekly residents."""
    return retention(Tables(spark, data_dir).residents)


RESIDENT_RETENTION_SQL = """
WITH k AS (SELECT DISTINCT author_id, home_id, year, period AS week FROM residents WHERE grain = 'week'),
n AS (
  SELECT *, make_date(year, 1, 1) + ((10 - isodow(make_date(year, 1, 1))) % 7)::INTEGER
            + ((week - 1) * 7 + 7)::INTEGER AS nd FROM k
),
n2 AS (
  SELECT *, make_date(year(nd), 1, 1) + ((10 - isodow(make_date(year(nd), 1, 1))) % 7)::INTEGER AS fw1,
            make_date(year(nd) - 1, 1, 1) + ((10 - isodow(make_date(year(nd) - 1, 1, 1))) % 7)::INTEGER AS fw0
  FROM n
),
n3 AS (
  SELECT *, CASE WHEN nd >= fw1 THEN year(nd) ELSE year(nd) - 1 END AS ny,
         date_diff('day', CASE WHEN nd >= fw1 THEN fw1 ELSE fw0 END, nd) // 7 + 1 AS nw
  FROM n2
)
SELECT n3.home_id, n3.year::INTEGER AS year, n3.week::INTEGER AS week, count(*)::BIGINT AS residents,
       count(b.author_id)::BIGINT AS returning,
       round(count(b.author_id)::DECIMAL(38,10) / count(*), 4)::DOUBLE AS retention
FROM n3 LEFT JOIN k b ON b.author_id = n3.author_id AND b.home_id = n3.home_id AND b.year = n3.ny AND b.week = n3.nw
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""
