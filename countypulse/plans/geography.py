"""Placing local communities in counties.

A scraped directory lists local forums under state headings. Each entry is
resolved to a catalog community by its url slug and to a county through
stored gazetteer search results ("<link text> <state>", best hit first).
The counties found form the county dimension, which is matched to the county
crosswalk for FIPS codes. All inputs here are fixed-size dimensions; joins
are equi-joins on normalised keys that Spark can broadcast by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countypulse.functions.columns import clean_county_name, name_key, pad_fips, url_slug
from countypulse.operators.merge import update_from
from countypulse.operators.ordering import dense_index
from countypulse.session import cut_lineage
from countypulse.sources.tables import Tables


def state_rows(directory: DataFrame, county: DataFrame) -> DataFrame:
    """Directory rows whose heading is a state of the county crosswalk."""
    states = county.select(F.col("state").alias("_s")).distinct()
    return directory.join(states, directory["state"] == states["_s"], "left_semi")


def best_hits(hits: DataFrame, places: DataFrame) -> DataFrame:
    """Per query, the lowest-rank hit's place and that place's county text."""
    best = hits.groupBy("query").agg(F.min_by("place_id", "rank").alias("place_id"))
    return best.join(places.select("place_id", "county"), "place_id", "left")


def geocode(directory: DataFrame, hits: DataFrame, places: DataFrame) -> DataFrame:
    """Directory rows with their query, best place and county text (null when unresolved)."""
    q = directory.withColumn("query", F.concat_ws(" ", "name", "state"))
    return q.join(best_hits(hits, places), "query", "left")


def resolve_ids(directory: DataFrame, community: DataFrame) -> DataFrame:
    """Directory rows whose url slug names a catalog community (case ignored); others dropped."""
    names = community.select("community_id", F.lower("name").alias("_slug"))
    return directory.withColumn("_slug", F.lower(url_slug("url"))).join(names, "_slug").drop("_slug")


def directory_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each directory row's query, best gazetteer place and county text."""
    t = Tables(spark, data_dir)
    return geocode(t.place_directory, t.geo_hits, t.geo_places).select(
        "position", "query", "place_id", "county"
    )


BEST_HIT_SQL = """
best AS (
  SELECT h.query, arg_min(h.place_id, h.rank) AS place_id FROM geo_hits h GROUP BY 1
),
geo AS (
  SELECT d.*, d.name || ' ' || d.state AS query, b.place_id, p.county
  FROM place_directory d
  LEFT JOIN best b ON b.query = d.name || ' ' || d.state
  LEFT JOIN geo_places p ON p.place_id = b.place_id
)
"""

DIRECTORY_GEOCODE_SQL = "WITH " + BEST_HIT_SQL + """
SELECT position, query, place_id, county FROM geo ORDER BY position
"""


def directory_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory rows resolved to community ids through their url slug."""
    t = Tables(spark, data_dir)
    return resolve_ids(t.place_directory, t.community).select("position", "state", "name", "community_id")


# Last non-empty path segment of a url.
SLUG_SQL = "lower(regexp_extract(url, '([^/]+)/*$', 1))"

DIRECTORY_ID_RESOLUTION_SQL = f"""
SELECT d.position, d.state, d.name, c.community_id
FROM place_directory d JOIN community c ON lower(c.name) = {SLUG_SQL.replace('url,', 'd.url,')}
ORDER BY 1
"""


def resume_from(directory: DataFrame, marker: str) -> DataFrame:
    """Rows from the first one (by position) whose slug equals ``marker`` ignoring case, inclusive."""
    slug = F.lower(url_slug("url"))
    first = directory.filter(slug == F.lower(F.lit(marker))).agg(F.min("position").alias("_start"))
    return (
        directory.join(first, F.col("position") >= F.col("_start"))
        .select("position", "state", "url", "name")
    )


def directory_resume(spark: SparkSession, data_dir: str, marker: str) -> DataFrame:
    """Restart a directory walk at the row of community ``marker``."""
    return resume_from(Tables(spark, data_dir).place_directory, marker)


def directory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """States, places, located places and distinct state-county pairs of the directory."""
    t = Tables(spark, data_dir)
    g = geocode(state_rows(t.place_directory, t.county), t.geo_hits, t.geo_places)
    located = F.col("county").isNotNull()
    return g.agg(
        F.countDistinct("state").alias("states"),
        F.count(F.lit(1)).alias("places"),
        F.count_if(located).alias("located"),
        F.countDistinct(F.when(located, F.struct("state", "county"))).alias("pairs"),
    )


DIRECTORY_SUMMARY_SQL = "WITH " + BEST_HIT_SQL + """
, kept AS (SELECT * FROM geo WHERE state IN (SELECT state FROM county))
SELECT count(DISTINCT state)::BIGINT AS states, count(*)::BIGINT AS places,
       count(county)::BIGINT AS located,
       (SELECT count(*) FROM (SELECT DISTINCT state, county FROM kept WHERE county IS NOT NULL))::BIGINT AS pairs
FROM kept
"""


def number_counties(pairs: DataFrame, name_col: str = "county_name") -> DataFrame:
    """Give distinct (state, name) pairs ids from 1, comparing names ignoring case and accents.

    The spelling kept for a pair is the smallest in binary order; ids follow
    (state, spelling). Returns ``state, _key, county_name, county_id``.
    """
    groups = pairs.groupBy("state", name_key(name_col).alias("_key")).agg(
        F.min(F.collate(F.col(name_col), "UTF8_BINARY")).alias("county_name")
    )
    numbered = dense_index(groups, ["state", "county_name", "_key"], name="county_id")
    return numbered.withColumn("county_id", F.col("county_id") + 1)


def county_dimension(directory: DataFrame, hits: DataFrame, places: DataFrame, county: DataFrame) -> DataFrame:
    """County dimension from the cleaned county texts found for directory places."""
    g = geocode(state_rows(directory, county), hits, places).filter(F.col("county").isNotNull())
    pairs = g.select("state", clean_county_name("county").alias("county_name"))
    return number_counties(pairs).select("county_id", "state", "county_name")


def county_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the county dimension from the directory's gazetteer matches."""
    t = Tables(spark, data_dir)
    return county_dimension(t.place_directory, t.geo_hits, t.geo_places, t.county)


# Cleaned county text: no apostrophes, no trailing ' County' or ' Parish'.
CLEAN_SQL = "regexp_replace(replace({x}, '''', ''), ' (County|Parish)$', '')"
# Comparison key ignoring case and accents.
KEY_SQL = "lower(strip_accents({x}))"

COUNTY_DIMENSION_BUILD_SQL = "WITH " + BEST_HIT_SQL + f"""
, kept AS (
  SELECT state, {CLEAN_SQL.format(x='county')} AS county_name FROM geo
  WHERE state IN (SELECT state FROM county) AND county IS NOT NULL
),
grp AS (
  SELECT state, {KEY_SQL.format(x='county_name')} AS k, min(county_name) AS county_name FROM kept GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY state, county_name, k))::BIGINT AS county_id, state, county_name
FROM grp ORDER BY 1
"""


def attach_fips(county: DataFrame) -> DataFrame:
    """County rows with 5-character FIPS codes and whether another row shares the code."""
    padded = county.select("county_id", "county_name", "state", pad_fips("fips").alias("fips"))
    shared = (
        padded.filter(F.col("fips").isNotNull())
        .groupBy("fips").agg(F.count(F.lit(1)).alias("_n"))
    )
    return padded.join(shared, "fips", "left").select(
        "county_id", "county_name", "state", "fips", F.coalesce(F.col("_n") > 1, F.lit(False)).alias("shared")
    )


def county_fips_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county crosswalk with normalised FIPS codes and a shared-code flag."""
    return attach_fips(Tables(spark, data_dir).county)


# FIPS text to a 5-character code: drop a trailing '.0', left-pad with zeros,
# never cut; null when there is no digit.
PAD_SQL = (
    "CASE WHEN NOT regexp_matches(coalesce({x}, ''), '[0-9]') THEN NULL "
    "WHEN length(regexp_replace(trim({x}), '\\.0$', '')) >= 5 THEN regexp_replace(trim({x}), '\\.0$', '') "
    "ELSE lpad(regexp_replace(trim({x}), '\\.0$', ''), 5, '0') END"
)

COUNTY_FIPS_ATTACH_SQL = f"""
WITH p AS (SELECT county_id, county_name, state, {PAD_SQL.format(x='fips')} AS fips FROM county)
SELECT county_id::BIGINT AS county_id, county_name, state, fips,
       (fips IS NOT NULL AND count(*) OVER (PARTITION BY fips) > 1) AS shared
FROM p ORDER BY 1
"""


def _loose_key(c) -> F.Column:
    """Name key ignoring case, accents and apostrophes."""
    return name_key(F.regexp_replace(c, "'", ""))


def assign_locations(
    directory: DataFrame, community: DataFrame, hits: DataFrame, places: DataFrame, county: DataFrame
) -> DataFrame:
    """One row per directory community: state, cleaned county name, county id and FIPS.

    A community listed several times takes its lowest-position row. County
    ids number the distinct (state, name) pairs found, names compared
    ignoring case, accents and apostrophes. The FIPS code comes from the
    crosswalk rows with the same state and name; it is null when none match
    or their codes disagree.
    """
    rows = resolve_ids(state_rows(directory, county), community)
    w = Window.partitionBy("community_id").orderBy("position")
    first = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    g = geocode(first, hits, places).withColumn("county_name", clean_county_name("county"))
    g = g.withColumn("_key", _loose_key(F.col("county_name")))
    ids = g.filter(F.col("county_name").isNotNull()).groupBy("state", "_key").agg(F.count("*").alias("_n")).drop("_n")
    ids = dense_index(ids, ["state", "_key"], name="county_id").withColumn("county_id", F.col("county_id") + 1)
    codes = (
        county.select("state", _loose_key(F.col("county_name")).alias("_key"),
                      pad_fips("fips").alias("fips"))
        .groupBy("state", "_key")
        .agg(F.countDistinct("fips").alias("_codes"), F.max("fips").alias("_fips"))
        .select("state", "_key", F.when(F.col("_codes") == 1, F.col("_fips")).alias("fips"))
    )
    return (
        g.join(ids, ["state", "_key"], "left")
        .join(codes, ["state", "_key"], "left")
        .select("community_id", "state", "county_name", "county_id", "fips", "position")
    )


def location_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory communities placed in numbered counties with FIPS codes."""
    t = Tables(spark, data_dir)
    return assign_locations(t.place_directory, t.community, t.geo_hits, t.geo_places, t.county).drop(
        "position"
    )


def write_location_assignment(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the numbered counties and the community table that refers to them.

    ``county`` has one row per county found, named as most of its communities'
    rows name it (ties: the first spelling). In ``community`` only ``county_id``
    changes. Communities that the directory does not place get none, as their
    old ids would name other counties.
    """
    t = Tables(spark, data_dir)
    placed = cut_lineage(assign_locations(t.place_directory, t.community, t.geo_hits, t.geo_places, t.county))
    names = placed.where(F.col("county_id").isNotNull()).groupBy("county_id", "state", "county_name", "fips").agg(F.count("*").alias("_n"))
    best = Window.partitionBy("county_id").orderBy(F.col("_n").desc(), "county_name")
    counties = names.withColumn("_r", F.row_number().over(best)).where("_r = 1").drop("_n", "_r")
    counties.write.mode("overwrite").parquet(f"{out_dir}/county.parquet")
    community = t.community
    community.drop("county_id").join(placed.select("community_id", "county_id"), "community_id", "left").select(
        *community.columns
    ).write.mode("overwrite").parquet(f"{out_dir}/community.parquet")


LOOSE_KEY_SQL = "lower(strip_accents(replace({x}, '''', '')))"

LOCATION_ASSIGNMENT_SQL = "WITH " + BEST_HIT_SQL.replace("FROM place_directory d", "FROM first_rows d") .replace(
    "best AS (", f"""kept AS (
  SELECT d.*, c.community_id FROM place_directory d
  JOIN community c ON lower(c.name) = {SLUG_SQL.replace('url,', 'd.url,')}
  WHERE d.state IN (SELECT state FROM county)
),
first_rows AS (
  SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY community_id ORDER BY position) = 1
),
best AS (""", 1) + f"""
, g AS (
  SELECT community_id, state, {CLEAN_SQL.format(x='county')} AS county_name FROM geo
),
g2 AS (SELECT *, {LOOSE_KEY_SQL.format(x='county_name')} AS k FROM g),
ids AS (
  SELECT state, k, row_number() OVER (ORDER BY state, k) AS county_id
  FROM g2 WHERE county_name IS NOT NULL GROUP BY 1, 2
),
codes AS (
  SELECT state, {LOOSE_KEY_SQL.format(x='county_name')} AS k,
         CASE WHEN count(DISTINCT {PAD_SQL.format(x='fips')}) = 1 THEN max({PAD_SQL.format(x='fips')}) END AS fips
  FROM county GROUP BY 1, 2
)
SELECT g2.community_id, g2.state, g2.county_name, ids.county_id::BIGINT AS county_id, codes.fips
FROM g2 LEFT JOIN ids USING (state, k) LEFT JOIN codes USING (state, k)
ORDER BY 1
"""


def county_changes(
    directory: DataFrame, community: DataFrame, hits: DataFrame, places: DataFrame, county: DataFrame
) -> DataFrame:
    """(community_id, county_id, position) changes from every resolved directory row.

    The county id is that of the crosswalk row with the same state and name
    (ignoring case, accents and apostrophes; the lowest id if several match).
    Rows without a match give no change.
    """
    rows = resolve_ids(state_rows(directory, county), community)
    g = geocode(rows, hits, places).withColumn(
        "_key", _loose_key(clean_county_name("county"))
    )
    crosswalk = (
        county.select("state", _loose_key(F.col("county_name")).alias("_key"), "county_id")
        .groupBy("state", "_key").agg(F.min("county_id").alias("county_id"))
    )
    return g.join(crosswalk, ["state", "_key"]).select("community_id", "county_id", "position")


def community_county_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community catalog with counties overwritten from the directory's placements."""
    t = Tables(spark, data_dir)
    changes = county_changes(t.place_directory, t.community, t.geo_hits, t.geo_places, t.county)
    base = t.community.drop("topic_vec")
    return update_from(base, changes, "community_id", ["county_id"], "position").select(
        "community_id", "name", "url", "county_id", "volume_mean", "volume_var", "visits"
    )


COMMUNITY_COUNTY_UPDATE_SQL = "WITH " + BEST_HIT_SQL.replace("FROM place_directory d", "FROM kept d").replace(
    "best AS (", f"""kept AS (
  SELECT d.*, c.community_id FROM place_directory d
  JOIN community c ON lower(c.name) = {SLUG_SQL.replace('url,', 'd.url,')}
  WHERE d.state IN (SELECT state FROM county)
),
best AS (""", 1) + f"""
, cw AS (
  SELECT state, {LOOSE_KEY_SQL.format(x='county_name')} AS k, min(county_id) AS county_id FROM county GROUP BY 1, 2
),
ch AS (
  SELECT geo.community_id, cw.county_id, geo.position FROM geo
  JOIN cw ON cw.state = geo.state AND cw.k = {LOOSE_KEY_SQL.format(x=CLEAN_SQL.format(x='geo.county'))}
),
latest AS (SELECT community_id, arg_max(county_id, position) AS county_id FROM ch GROUP BY 1)
SELECT c.community_id, c.name, c.url,
       (CASE WHEN l.community_id IS NOT NULL THEN l.county_id ELSE c.county_id END)::BIGINT AS county_id,
       c.volume_mean, c.volume_var, c.visits::BIGINT AS visits
FROM community c LEFT JOIN latest l USING (community_id)
ORDER BY 1
"""


def directory_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, ord, heading, href, text) of the links under each h5 heading's table, per page."""
    from countypulse.sources.pages import directory_links

    return directory_links(Tables(spark, data_dir).directory_pages)
