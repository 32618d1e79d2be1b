"""Bring the stored weekly panel up to date with the archive.

Residents, links and communities that the archive shows but the panel lacks are
added; stored rows never change, repeated ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.operators.ordering import dense_index
from countypulse.plans.collection import WEEKLY_PANEL_COLLECTION_SQL, weekly_panel
from countypulse.plans.maintenance import new_communities
from countypulse.session import cut_lineage
from countypulse.sources.tables import Tables, table_path

KEY = ["year", "week", "home_id", "author_id"]


def missing_rows(found: DataFrame, residents: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New residents and missing links of a weekly panel ``found`` in the archive.

    A found resident that is stored more than once gets its links under the
    lowest id, and a link under any of its ids counts as stored. New residents
    are numbered from 1 above the greatest id in either table.
    """
    found = cut_lineage(found.select(*KEY, "author", "community_id"))
    stored = residents.where("grain = 'week'").select("year", F.col("period").alias("week"), "home_id", "author_id", "resident_id")
    known = stored.groupBy(*KEY).agg(F.min("resident_id").alias("resident_id"))
    top = residents.select("resident_id").union(links.select("resident_id")).agg(F.coalesce(F.max("resident_id"), F.lit(0))).first()[0]

    people = found.groupBy(*KEY).agg(F.min("author").alias("author"))
    new = dense_index(people.join(known, KEY, "left_anti"), KEY, name="place")
    new = cut_lineage(new.select(*KEY, "author", (F.col("place") + top + 1).alias("resident_id")))

    linked = stored.join(links.select("resident_id", "community_id"), "resident_id").select(*KEY, "community_id")
    missing = found.where("community_id IS NOT NULL").select(*KEY, "community_id").distinct().join(linked, [*KEY, "community_id"], "left_anti")
    ids = known.withColumn("new_resident", F.lit(False)).unionByName(new.select(*KEY, "resident_id", F.lit(True).alias("new_resident")))
    return new, missing.join(ids, KEY).select("resident_id", "community_id", "year", "week", "new_resident")


def panel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that the archive shows and the stored weekly panel lacks."""
    t = Tables(spark, data_dir)
    return missing_rows(weekly_panel(t.activity, t.community), t.residents, t.links)[1]


def _append(rows: DataFrame, table: DataFrame, path: str) -> None:
    rows.select(*[F.col(f.name).cast(f.dataType) for f in table.schema]).write.mode("append").parquet(path)


def append_backfill(spark: SparkSession, archive_dir: str, panel_dir: str) -> None:
    """Append what the panel tables in ``panel_dir`` lack of the archive's activity; a second run adds nothing.

    Everything is computed before the first write. Residents come before
    their links, so a run that breaks off between them is completed by the next.
    """
    t = Tables(spark, panel_dir)
    activity = Tables(spark, archive_dir).activity
    new, links = missing_rows(weekly_panel(activity, t.community), t.residents, t.links)
    links, communities = cut_lineage(links), cut_lineage(new_communities(t.community, activity))
    week = [F.lit("week").alias("grain"), "year", F.col("week").alias("period")]
    residents = new.select("resident_id", "author_id", "author", "home_id", *week, F.lit(0).alias("visits"))
    _append(residents, t.residents, table_path(panel_dir, "residents"))
    _append(links.select("resident_id", "community_id", *week), t.links, table_path(panel_dir, "links"))
    _append(communities, t.community, table_path(panel_dir, "community"))


PANEL_BACKFILL_SQL = f"""
WITH found AS ({WEEKLY_PANEL_COLLECTION_SQL}),
stored AS (
  SELECT year, period AS week, home_id, author_id, resident_id FROM residents WHERE grain = 'week'
),
known AS (SELECT year, week, home_id, author_id, min(resident_id) AS resident_id FROM stored GROUP BY ALL),
people AS (SELECT DISTINCT year, week, home_id, author_id FROM found),
new AS (
  SELECT *, row_number() OVER (ORDER BY year, week, home_id, author_id) + greatest(
    (SELECT max(resident_id) FROM residents), (SELECT max(resident_id) FROM links)) AS resident_id
  FROM people ANTI JOIN known USING (year, week, home_id, author_id)
),
ids AS (SELECT *, false AS new_resident FROM known UNION ALL BY NAME SELECT *, true AS new_resident FROM new),
linked AS (SELECT s.*, l.community_id FROM stored s JOIN links l USING (resident_id)),
missing AS (
  SELECT DISTINCT year, week, home_id, author_id, community_id FROM found
  ANTI JOIN linked USING (year, week, home_id, author_id, community_id)
  WHERE community_id IS NOT NULL
)
SELECT resident_id, community_id, year, week, new_resident FROM missing JOIN ids USING (year, week, home_id, author_id)
"""
