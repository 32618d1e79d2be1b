"""End-to-end panel builds that write their tables.

Each build is one Spark job over the whole archive: the yearly panel (one
home per author, by directory order), the weekly county-by-community
matrices with their index tables, and the weekly and daily panels with
surrogate ids. Writers overwrite only the partitions a run touches, so a
rerun or a resumed run leaves every other partition as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.functions.columns import pad_fips
from countypulse.operators.ordering import dense_index
from countypulse.plans.collection import daily_panel, panel_rows, records, weekly_panel
from countypulse.plans.geography import resolve_ids
from countypulse.plans.maintenance import new_communities, stored_table
from countypulse.plans.series import county_index
from countypulse.session import cut_lineage
from countypulse.sources.tables import Tables

# ---------------------------------------------------------------- yearly panel


def yearly_homes(activity: DataFrame, community: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(comments, homes): distinct (author, year, community) comments and each author's home.

    An author is sampled in a directory community in a year when they
    commented there. The home is the lowest-position directory community
    among those of the earliest sampled year, and it is kept afterwards.
    """
    comments = (
        records(activity)
        .filter((F.col("kind") == "comment") & F.col("author_id").isNotNull())
        .select(F.col("aid").alias("author_id"), F.col("cal_year").cast("int").alias("year"),
                F.col("cid").alias("community_id"))
        .distinct()
    )
    listed = resolve_ids(directory, community).groupBy("community_id").agg(F.min("position").alias("position"))
    sampled = comments.join(listed, "community_id")
    # One aggregation per author: the smallest (year, position, id) is the
    # earliest sampled year's first directory community (ties: lowest id).
    first = F.min(F.struct("year", "position", "community_id"))
    homes = sampled.groupBy("author_id").agg(first.alias("_h")).select(
        "author_id", F.col("_h.year").alias("home_year"), F.col("_h.community_id").alias("home_id")
    )
    return comments, homes


def yearly_panel(activity: DataFrame, community: DataFrame, directory: DataFrame) -> DataFrame:
    """(author_id, year, home_id, community_id, is_home) for every year from the author's home year."""
    comments, homes = yearly_homes(activity, community, directory)
    return (
        comments.join(homes, "author_id")
        .filter(F.col("year") >= F.col("home_year"))
        .select("author_id", "year", "home_id", "community_id",
                (F.col("community_id") == F.col("home_id")).alias("is_home"))
    )


def yearly_panel_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly residents with one home by directory order, and their distinct yearly links."""
    t = Tables(spark, data_dir)
    return yearly_panel(t.activity, t.community, t.place_directory)


YEARLY_PANEL_COLLECTION_SQL = """
WITH {dedup},
cm AS (
  SELECT DISTINCT aid AS author_id, year(d)::INTEGER AS year, cid AS community_id FROM rec
  WHERE kind = 'comment' AND author_id IS NOT NULL
),
listed AS (
  SELECT c.community_id, min(p.position) AS position FROM place_directory p
  JOIN community c ON lower(c.name) = lower(regexp_extract(p.url, '([^/]+)/*$', 1))
  GROUP BY 1
),
sampled AS (SELECT cm.*, listed.position FROM cm JOIN listed USING (community_id)),
firsts AS (SELECT author_id, min(year) AS home_year FROM sampled GROUP BY 1),
homes AS (
  SELECT s.author_id, f.home_year, arg_min(s.community_id, (s.position, s.community_id)) AS home_id
  FROM sampled s JOIN firsts f ON f.author_id = s.author_id AND s.year = f.home_year
  GROUP BY 1, 2
)
SELECT cm.author_id, cm.year, h.home_id, cm.community_id, cm.community_id = h.home_id AS is_home
FROM cm JOIN homes h USING (author_id)
WHERE cm.year >= h.home_year
ORDER BY 1, 2, 4
"""


def write_yearly_panel(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Insert new yearly residents (stored homes win) and their links, unique per author, community, year."""
    t = Tables(spark, data_dir)
    comments, homes = yearly_homes(t.activity, t.community, t.place_directory)
    stored, stored_links = (stored_table(spark, f"{out_dir}/{name}") for name in ("residents", "links"))
    if stored is not None:
        homes = stored.unionByName(homes.join(stored.select("author_id"), "author_id", "left_anti"))
    homes = cut_lineage(homes)
    links = comments.join(homes, "author_id").filter(F.col("year") >= F.col("home_year")).select(
        "author_id", "community_id", F.col("year").cast("int").alias("year")
    ).distinct()
    if stored_links is not None:
        # Only years with new links are written again, with the links they had.
        earlier = stored_links.select(*links.columns)
        new = cut_lineage(links.join(earlier, links.columns, "left_anti"))
        links = cut_lineage(earlier.join(F.broadcast(new.select("year").distinct()), "year", "left_semi").unionByName(new))
    homes.write.mode("overwrite").parquet(f"{out_dir}/residents")
    links.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{out_dir}/links")


# ---------------------------------------------------------------- weekly matrices


def weekly_links(activity: DataFrame, community: DataFrame) -> DataFrame:
    """Distinct (author, home, county, year, week, community) links of residents found from posts."""
    rows = panel_rows(records(activity), community, "week")
    return rows.filter(F.col("community_id").isNotNull()).select(
        "author_id", "home_id", "county_id", "year", "week", "community_id"
    )


def county_week_matrices(
    activity: DataFrame, community: DataFrame, county: DataFrame, weeks: int = 52
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cells, county index, community index) of the weekly away-from-home link matrices.

    Rows are padded county FIPS codes (counties sharing a code add up),
    columns are every linked community in id order. Cells are partially
    aggregated before the shuffle on (year, week, row, col).
    """
    links = cut_lineage(weekly_links(activity, community))
    c_index = county_index(county)
    m_index = dense_index(links.select("community_id").distinct(), ["community_id"], name="col")
    home_code = county.select("county_id", pad_fips("fips").alias("fips")).filter(F.col("fips").isNotNull())
    cells = (
        links.filter((F.col("community_id") != F.col("home_id")) & (F.col("week") <= weeks))
        .join(home_code, "county_id")
        .join(c_index, "fips")
        .join(m_index, "community_id")
        .groupBy(F.col("year").cast("int").alias("year"), F.col("week").cast("int").alias("week"), "row", "col")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return cells, c_index, m_index


def county_week_matrix_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse weekly county-by-community cells of residents' away-from-home links."""
    t = Tables(spark, data_dir)
    cells, _, _ = county_week_matrices(t.activity, t.community, t.county)
    return cells


def write_county_week_matrices(spark: SparkSession, data_dir: str, out_dir: str, weeks: int = 52) -> None:
    """Write both index tables, the cells partitioned by year and week, and a shape per week.

    The shape table lists every week 1..``weeks`` of every year that has a cell,
    empty weeks included, with the matrix dimensions and its stored cell count.
    """
    t = Tables(spark, data_dir)
    cells, c_index, m_index = county_week_matrices(t.activity, t.community, t.county, weeks)
    cells = cut_lineage(cells)
    c_index.select(F.col("row").alias("index"), "fips").write.mode("overwrite").parquet(f"{out_dir}/county_index")
    m_index.join(t.community.select("community_id", "name"), "community_id", "left").select(
        F.col("col").alias("index"), "community_id", "name"
    ).write.mode("overwrite").parquet(f"{out_dir}/community_index")
    cells.write.mode("overwrite").partitionBy("year", "week").parquet(f"{out_dir}/cells")
    n_rows = c_index.agg(F.count(F.lit(1))).scalar()
    n_cols = m_index.agg(F.count(F.lit(1))).scalar()
    years = cells.select("year").distinct()
    grid = years.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    nnz = cells.groupBy("year", "week").agg(F.count(F.lit(1)).alias("cells"))
    grid.join(nnz, ["year", "week"], "left").select(
        "year", "week", n_rows.alias("rows"), n_cols.alias("cols"),
        F.coalesce("cells", F.lit(0)).alias("cells"),
    ).write.mode("overwrite").parquet(f"{out_dir}/shape")


COUNTY_WEEK_MATRIX_BUILD_SQL = """
WITH {dedup},
res AS (
  SELECT DISTINCT aid AS author_id, cid AS home_id, c.county_id, wy AS year, wk AS week
  FROM recw JOIN community c ON c.community_id = recw.cid
  WHERE kind = 'post' AND author_id IS NOT NULL AND c.county_id IS NOT NULL
),
vis AS (
  SELECT DISTINCT aid AS author_id, wy AS year, wk AS week, cid AS community_id FROM recw
  WHERE kind = 'comment' AND author_id IS NOT NULL
),
lk AS (SELECT * FROM res JOIN vis USING (author_id, year, week)),
cidx AS (
  SELECT fips, (row_number() OVER (ORDER BY fips) - 1) AS row
  FROM (SELECT DISTINCT {pad} AS fips FROM county) WHERE fips IS NOT NULL
),
midx AS (
  SELECT community_id, (row_number() OVER (ORDER BY community_id) - 1) AS col
  FROM (SELECT DISTINCT community_id FROM lk)
),
codes AS (SELECT county_id, {pad} AS fips FROM county)
SELECT lk.year::INTEGER AS year, lk.week::INTEGER AS week, cidx.row::BIGINT AS row, midx.col::BIGINT AS col,
       count(*)::BIGINT AS count
FROM lk JOIN codes USING (county_id) JOIN cidx USING (fips) JOIN midx USING (community_id)
WHERE lk.community_id <> lk.home_id AND lk.week <= 52
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 3, 4
"""

# ---------------------------------------------------------------- weekly and daily panels


def _surrogate_residents(rows: DataFrame, key: list[str], stored: DataFrame | None) -> DataFrame:
    """Residents with ids and visits: stored ones keep theirs, new ones are numbered after the largest."""
    residents = rows.select(*key).distinct().withColumn("visits", F.lit(0).cast("long"))
    base, kept = 0, None
    if stored is not None:
        base = stored.agg(F.max("resident_id")).first()[0] or 0
        kept = cut_lineage(stored.select(*key, "visits", "resident_id").join(residents, key, "left_semi"))
        residents = residents.join(kept, key, "left_anti")
    new = dense_index(residents, key, name="_i").withColumn("resident_id", (F.col("_i") + base + 1).cast("long")).drop("_i")
    return new if kept is None else new.unionByName(kept)


def write_weekly_panel(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write weekly residents (surrogate ids), distinct links and newly seen communities.

    Residents and links are partitioned by (year, week) and written with
    dynamic partition overwrite, so a rerun or a resumed run rewrites only
    the weeks it computes. Stored residents keep their ids; new ones continue
    after the largest stored id in the order of (year, week, home, author).
    """
    t = Tables(spark, data_dir)
    rows = cut_lineage(weekly_panel(t.activity, t.community))
    key = ["year", "week", "home_id", "author_id"]
    residents = _surrogate_residents(rows, key, stored_table(spark, f"{out_dir}/residents"))
    authors = rows.groupBy("author_id").agg(F.min("author").alias("author"))
    residents.join(authors, "author_id").select(
        "resident_id", "author_id", "author", "home_id", F.lit("week").alias("grain"), "year",
        F.col("week").alias("period"), "visits", "week",
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "week").parquet(f"{out_dir}/residents")
    rows.filter(F.col("community_id").isNotNull()).join(residents, key).select(
        "resident_id", "community_id", F.lit("week").alias("grain"), "year",
        F.col("week").alias("period"), "week",
    ).distinct().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "week").parquet(f"{out_dir}/links")
    new_communities(t.community, t.activity).write.mode("overwrite").parquet(f"{out_dir}/new_communities")


def write_daily_panel(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write daily residents with surrogate ids and their distinct links, by (year, day)."""
    t = Tables(spark, data_dir)
    rows = cut_lineage(daily_panel(t.activity, t.community))
    key = ["year", "day", "home_id", "author_id"]
    residents = _surrogate_residents(rows, key, stored_table(spark, f"{out_dir}/residents"))
    residents.select(
        "resident_id", "author_id", "home_id", F.lit("day").alias("grain"), "year",
        F.col("day").alias("period"), "visits", "day",
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "day").parquet(f"{out_dir}/residents")
    rows.filter(F.col("community_id").isNotNull()).join(residents, key).select(
        "resident_id", "community_id", F.lit("day").alias("grain"), "year", F.col("day").alias("period"), "day",
    ).distinct().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "day").parquet(f"{out_dir}/links")


def _sql(text: str) -> str:
    from countypulse.plans.collection import DEDUP_SQL
    from countypulse.plans.series import PAD_SQL

    return text.replace("{dedup}", DEDUP_SQL).replace("{pad}", PAD_SQL.format(x="fips"))


YEARLY_PANEL_COLLECTION_SQL = _sql(YEARLY_PANEL_COLLECTION_SQL)
COUNTY_WEEK_MATRIX_BUILD_SQL = _sql(COUNTY_WEEK_MATRIX_BUILD_SQL)
