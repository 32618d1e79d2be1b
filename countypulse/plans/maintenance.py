"""Loading and maintaining the stored panel tables.

Plain Parquet tables have no MERGE or UPDATE, so every maintenance job
computes the new table (or only the partitions it changes) as a DataFrame
and writes it as a new snapshot or with dynamic partition overwrite. Merged
rows are checkpointed before a write that replaces partitions the same job
read, so no plan overwrites its own input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.functions.columns import pad_fips, strip_prefix
from countypulse.functions.periods import utc_date
from countypulse.operators.merge import append_with_ids
from countypulse.plans.collection import local_communities, records
from countypulse.session import cut_lineage
from countypulse.sources.activity import earliest_copies
from countypulse.sources.tables import SCHEMAS, Tables

# ---------------------------------------------------------------- activity ingest

INGEST_COLUMNS = [
    "activity_id", "kind", "ts", "date", "author_id", "author", "community_id", "community",
]


def invalid_reason() -> F.Column:
    """Why an activity row cannot be loaded, or null when it can."""
    return (
        F.when(~F.coalesce(F.col("kind").isin("post", "comment"), F.lit(False)), F.lit("bad kind"))
        .when(F.col("ts").isNull(), F.lit("missing ts"))
        .when(F.col("community_id").isNull(), F.lit("missing community_id"))
    )


def split_activity(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``) of a batch of fetched records."""
    tagged = raw.withColumn("reason", invalid_reason())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def clean_activity(raw: DataFrame) -> DataFrame:
    """Valid records, one per id, with prefix-free ids, the UTC date and the fetch time."""
    valid, _ = split_activity(raw)
    return earliest_copies(valid).select(
        "activity_id", "kind", "ts", utc_date("ts").alias("date"),
        strip_prefix("author_id").alias("author_id"), "author",
        strip_prefix("community_id").alias("community_id"), "community", "retrieved_at",
    )


def activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean activity table built from every fetched record."""
    return clean_activity(Tables(spark, data_dir).activity).select(*INGEST_COLUMNS)


ACTIVITY_INGEST_SQL = """
WITH valid AS (
  SELECT * FROM activity
  WHERE kind IN ('post', 'comment') AND ts IS NOT NULL AND community_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY retrieved_at, author_id DESC NULLS LAST) = 1
)
SELECT activity_id, kind, ts, CAST(timezone('UTC', ts) AS DATE) AS date, substr(author_id, 4) AS author_id,
       author, substr(community_id, 4) AS community_id, community
FROM valid ORDER BY activity_id
"""


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_increment(
    spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str, batch_id: str
) -> None:
    """Merge a batch of fetched records into the date-partitioned clean table.

    Invalid rows go to ``quarantine_path/batch_id=<id>`` with their reason.
    Only the dates the batch touches are rewritten: the batch's own dates and
    the dates of stored copies of its ids, so the earliest-retrieved copy of
    every id wins across increments. Loading the same batch again, or a
    table in several increments, gives the same table.
    """
    valid, bad = split_activity(raw)
    bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        quarantine_path
    )
    new = clean_activity(valid)
    stored = stored_table(spark, table_path)
    if stored is not None:
        hit_ids = new.select("activity_id").distinct()
        touched = (
            new.select("date")
            .unionByName(stored.join(hit_ids, "activity_id", "left_semi").select("date"))
            .distinct()
        )
        old = stored.join(touched, "date", "left_semi")
        merged = earliest_copies(old.unionByName(new.select(*old.columns)))
    else:
        merged = new
    merged = cut_lineage(merged)
    # An earlier copy may carry another date. Dates that lose their last row that way
    # get no new partition, so they are overwritten with an empty one.
    emptied = []
    if stored is not None:
        emptied = [r.date for r in touched.join(merged.select("date").distinct(), "date", "left_anti").dropna().collect()]
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path)
    for date in emptied:
        merged.limit(0).drop("date").write.mode("overwrite").parquet(f"{table_path}/date={date}")


# ---------------------------------------------------------------- snapshot load

def _keyed(df: DataFrame, key: str) -> DataFrame:
    """Rows with a reason when their key is null or repeated (every copy of a repeated key)."""
    n = df.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    return df.join(n, key, "left").withColumn(
        "reason",
        F.when(F.col(key).isNull(), F.lit(f"missing {key}")).when(F.col("_k") > 1, F.lit(f"repeated {key}")),
    ).drop("_k")


def _refers(df: DataFrame, col: str, parent: DataFrame, parent_key: str, label: str, nullable: bool) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias("_ref")).distinct().withColumn("_found", F.lit(True))
    out = df.join(keys, df[col] == keys["_ref"], "left")
    missing = F.col("_found").isNull() & (F.col(col).isNotNull() if nullable else F.lit(True))
    return out.withColumn("reason", F.coalesce(F.col("reason"), F.when(missing, F.lit(label)))).drop(
        "_ref", "_found"
    )


def validate_snapshot(t: Tables) -> dict[str, DataFrame]:
    """Each dump with a ``reason`` column: null for rows that load, else why they are quarantined.

    References are checked against the parent rows that load, in load order
    county, community, residents, links, as the database would enforce them.
    """
    county = _keyed(t.county, "county_id").withColumn("fips", pad_fips("fips"))
    ok_county = county.filter(F.col("reason").isNull())
    community = _refers(_keyed(t.community, "community_id"), "county_id", ok_county, "county_id",
                        "unknown county_id", True)
    ok_comm = community.filter(F.col("reason").isNull())
    residents = _refers(_keyed(t.residents, "resident_id"), "home_id", ok_comm, "community_id",
                        "unknown home_id", False)
    ok_res = residents.filter(F.col("reason").isNull())
    links = t.links.withColumn("reason", F.lit(None).cast("string"))
    links = _refers(links, "resident_id", ok_res, "resident_id", "unknown resident_id", False)
    links = _refers(links, "community_id", ok_comm, "community_id", "unknown community_id", False)
    return {"county": county, "community": community, "residents": residents, "links": links}


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, loaded and quarantined for each of the four dumps."""
    checked = validate_snapshot(Tables(spark, data_dir))
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
            F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
        )
        for name, df in checked.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the four typed tables and one quarantine table with reasons."""
    checked = validate_snapshot(Tables(spark, data_dir))
    for name, df in checked.items():
        df.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out_dir}/{name}")
    bad = [
        df.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("row")
        )
        for name, df in checked.items()
    ]
    reduce(DataFrame.unionByName, bad).write.mode("overwrite").partitionBy("table_name").parquet(
        f"{out_dir}/quarantine"
    )


SNAPSHOT_LOAD_SQL = """
WITH ck AS (SELECT county_id, count(*) OVER (PARTITION BY county_id) AS n FROM county),
okc AS (SELECT DISTINCT county_id FROM ck WHERE county_id IS NOT NULL AND n = 1),
cm AS (SELECT community_id, county_id, count(*) OVER (PARTITION BY community_id) AS n FROM community),
cmr AS (SELECT *, community_id IS NOT NULL AND n = 1
                  AND (county_id IS NULL OR county_id IN (SELECT county_id FROM okc)) AS ok FROM cm),
okm AS (SELECT DISTINCT community_id FROM cmr WHERE ok),
rs AS (SELECT resident_id, home_id, count(*) OVER (PARTITION BY resident_id) AS n FROM residents),
rsr AS (SELECT *, resident_id IS NOT NULL AND n = 1 AND home_id IN (SELECT community_id FROM okm) AS ok FROM rs),
okr AS (SELECT DISTINCT resident_id FROM rsr WHERE ok),
lk AS (SELECT resident_id IN (SELECT resident_id FROM okr)
              AND community_id IN (SELECT community_id FROM okm) AS ok FROM links)
SELECT 'county' AS table_name, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE county_id IS NOT NULL AND n = 1)::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE NOT (county_id IS NOT NULL AND n = 1))::BIGINT AS rows_quarantined FROM ck
UNION ALL
SELECT 'community', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM cmr
UNION ALL
SELECT 'residents', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM rsr
UNION ALL
SELECT 'links', count(*), count(*) FILTER (WHERE coalesce(ok, false)),
       count(*) FILTER (WHERE NOT coalesce(ok, false)) FROM lk
ORDER BY 1
"""

# ---------------------------------------------------------------- merges and appends

YEARLY_LINK_COLUMNS = ["resident_id", "community_id", "grain", "year", "period"]


def merge_yearly_links(links: DataFrame, residents: DataFrame, activity: DataFrame) -> DataFrame:
    """Stored yearly links plus each absent (resident, community, year) found in comments, once.

    Stored rows stay as they are, repeats included; merging the same input
    again adds nothing.
    """
    target = links.filter(F.col("grain") == "year").select(*YEARLY_LINK_COLUMNS)
    res = residents.filter(F.col("grain") == "year").select("resident_id", "author_id", "year")
    comments = (
        records(activity)
        .filter((F.col("kind") == "comment") & F.col("author_id").isNotNull())
        .select(F.col("aid").alias("author_id"), F.col("cal_year").alias("year"), F.col("cid").alias("community_id"))
        .distinct()
    )
    found = res.join(comments, ["author_id", "year"]).select("resident_id", "community_id", "year").distinct()
    new = found.join(target.select("resident_id", "community_id", "year"),
                     ["resident_id", "community_id", "year"], "left_anti")
    return target.unionByName(
        new.select("resident_id", "community_id", F.lit("year").alias("grain"), F.col("year").cast("int"),
                   F.lit(1).cast("int").alias("period"))
    )


def yearly_link_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly link table after inserting the links found in the archive where absent."""
    t = Tables(spark, data_dir)
    return merge_yearly_links(t.links, t.residents, t.activity)


YEARLY_LINK_MERGE_SQL = """
WITH """ + "{dedup}" + """,
target AS (SELECT resident_id, community_id, grain, year, period FROM links WHERE grain = 'year'),
found AS (
  SELECT DISTINCT r.resident_id, c.cid AS community_id, r.year
  FROM residents r JOIN rec c ON c.aid = r.author_id AND year(c.d) = r.year
  WHERE r.grain = 'year' AND c.kind = 'comment' AND c.author_id IS NOT NULL
)
SELECT * FROM target
UNION ALL
SELECT f.resident_id, f.community_id, 'year' AS grain, f.year::INTEGER AS year, 1 AS period FROM found f
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.resident_id = f.resident_id
                  AND t.community_id = f.community_id AND t.year = f.year)
ORDER BY ALL
"""


def write_yearly_link_merge(spark: SparkSession, data_dir: str, links_path: str) -> None:
    """Replace the yearly partition of a link table partitioned by grain with the merged rows."""
    merged = cut_lineage(yearly_link_merge(spark, data_dir))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("grain").parquet(links_path)


def new_weekly_residents(residents: DataFrame, activity: DataFrame, community: DataFrame) -> DataFrame:
    """Weekly residents found from posts that no stored week-grain resident has yet."""
    local = local_communities(community).select(F.col("community_id").alias("cid"))
    found = (
        records(activity).filter((F.col("kind") == "post") & F.col("author_id").isNotNull())
        .join(local, "cid", "left_semi")
        .select(F.col("aid").alias("author_id"), F.col("cid").alias("home_id"),
                F.col("year").cast("int"), F.col("week").cast("int").alias("period"))
        .distinct()
    )
    stored = residents.filter(F.col("grain") == "week").select("author_id", "home_id", "year", "period")
    return found.join(stored, ["author_id", "home_id", "year", "period"], "left_anti")


def resident_id_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly found weekly residents under ids that continue the stored ones."""
    t = Tables(spark, data_dir)
    new = new_weekly_residents(t.residents, t.activity, t.community)
    out = append_with_ids(new, t.residents.select("resident_id"), "resident_id",
                          ["year", "period", "home_id", "author_id"])
    return out.select(
        "resident_id", "author_id", "home_id", F.lit("week").alias("grain"), "year", "period",
        F.lit(0).cast("long").alias("visits"),
    )


RESIDENT_ID_APPEND_SQL = """
WITH """ + "{dedup}" + """,
found AS (
  SELECT DISTINCT aid AS author_id, cid AS home_id, wy::INTEGER AS year, wk::INTEGER AS period FROM recw
  WHERE kind = 'post' AND author_id IS NOT NULL
    AND cid IN (SELECT community_id FROM community WHERE county_id IS NOT NULL)
),
new AS (
  SELECT * FROM found f WHERE NOT EXISTS (
    SELECT 1 FROM residents r WHERE r.grain = 'week' AND r.author_id = f.author_id
      AND r.home_id = f.home_id AND r.year = f.year AND r.period = f.period)
)
SELECT ((SELECT coalesce(max(resident_id), 0) FROM residents)
        + row_number() OVER (ORDER BY year, period, home_id, author_id))::BIGINT AS resident_id,
       author_id, home_id, 'week' AS grain, year, period, 0::BIGINT AS visits
FROM new ORDER BY 1
"""


def new_communities(community: DataFrame, activity: DataFrame) -> DataFrame:
    """Communities seen in activity that the catalog lacks, named by their earliest record."""
    seen = activity.select(
        strip_prefix("community_id").alias("community_id"), "community", "ts", "activity_id", "retrieved_at"
    )
    first = seen.groupBy("community_id").agg(
        F.min_by("community", F.struct("ts", "activity_id", "retrieved_at")).alias("name")
    )
    fresh = first.join(community.select("community_id"), "community_id", "left_anti")
    return fresh.select(
        "community_id", "name", F.col("name").alias("url"), F.lit(None).cast("long").alias("county_id"),
        F.lit(None).cast("double").alias("volume_mean"), F.lit(None).cast("double").alias("volume_var"),
        F.lit(0).cast("long").alias("visits"),
        F.lit(None).cast(SCHEMAS["community"]["topic_vec"].dataType).alias("topic_vec"),
    )


def new_community_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities first seen in activity, ready to append to the catalog."""
    t = Tables(spark, data_dir)
    return new_communities(t.community, t.activity).select("community_id", "name", "url", "county_id", "visits")


def register_communities(community: DataFrame, activity: DataFrame) -> DataFrame:
    """The catalog with new communities appended; running it on its own output adds nothing."""
    return community.unionByName(new_communities(community, activity))


NEW_COMMUNITY_REGISTRATION_SQL = """
WITH seen AS (
  SELECT substr(community_id, 4) AS community_id,
         arg_min(community, (ts, activity_id, retrieved_at)) AS name
  FROM activity GROUP BY 1
)
SELECT community_id, name, name AS url, NULL::BIGINT AS county_id, 0::BIGINT AS visits
FROM seen WHERE community_id NOT IN (SELECT community_id FROM community)
ORDER BY 1
"""


def _with_dedup(sql: str) -> str:
    from countypulse.plans.collection import DEDUP_SQL

    return sql.replace("{dedup}", DEDUP_SQL)


YEARLY_LINK_MERGE_SQL = _with_dedup(YEARLY_LINK_MERGE_SQL)
RESIDENT_ID_APPEND_SQL = _with_dedup(RESIDENT_ID_APPEND_SQL)
