"""Structured Streaming versions of resident and link collection.

Activity arrives as files of fetched records, in fetch order. Two jobs keep
the weekly panel current:

* :func:`run_resident_stream` appends each newly seen weekly resident once,
  keyed by its natural key (author, home, year, week). A record whose event
  time is more than the lateness allowance behind the newest record of
  earlier batches is dropped.
* :func:`run_link_stream` keeps the weekly link table complete, including
  late comments and comments made before their author's post: every batch is
  stored under its id, and the weeks it touches are recomputed from the store.
  All of them are published in one step, so readers never see a half-written
  week; read the table with :func:`current_links`. Nothing is dropped for
  lateness.

Both sinks are ``foreachBatch`` functions that are idempotent per batch id, so
a restart from the checkpoint neither loses nor repeats rows. Both keep only
the first fetched copy of a record: the earliest-retrieved copy within a
batch, and none whose id an earlier batch already brought. Earlier ids are
looked up in an id index partitioned by id range; the join prunes it to the
ranges that the batch's own ids fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countypulse.functions.columns import strip_prefix
from countypulse.functions.periods import utc_date, week_of, week_year
from countypulse.plans.collection import local_communities
from countypulse.session import cut_lineage
from countypulse.sources.activity import earliest_copies
from countypulse.sources.tables import SCHEMAS
from countypulse.sources.versions import publish_version, read_current, table_or_none, write_version

RESIDENT_KEY = ["author_id", "home_id", "year", "week"]
LINK_KEY = ["author_id", "home_id", "year", "week", "community_id"]
WEEK = ["year", "week"]
ID_BUCKET = 1_000_000  # ids rise with creation time; copies share an id, hence a bucket


def activity_stream(spark: SparkSession, source_path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Fetched records as a stream over a folder of Parquet files, read oldest file first.

    Without ``files_per_batch``, all files that a run finds are one batch.
    """
    stream = spark.readStream.schema(SCHEMAS["activity"])
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source_path)


def _with_week(df: DataFrame) -> DataFrame:
    d = utc_date("ts")
    return df.withColumn("year", week_year(d).cast("int")).withColumn("week", week_of(d))


def first_copies(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The batch's records that are the first fetched copy of their id, with year and week.

    Records the batch's ids in the id index under its batch id; rerunning the
    batch rewrites the same index partitions and returns the same rows.
    """
    spark = batch.sparkSession
    recs = _with_week(batch).withColumn("bucket", F.floor(F.col("activity_id") / ID_BUCKET).cast("long"))
    recs = earliest_copies(recs)
    seen = table_or_none(spark, seen_path)
    if seen is not None:
        earlier = seen.filter(F.col("batch_id") < batch_id).select("bucket", "activity_id")
        recs = recs.join(earlier, ["bucket", "activity_id"], "left_anti")
    recs = cut_lineage(recs.withColumn("batch_id", F.lit(batch_id).cast("long")))
    recs.select("activity_id", "bucket", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket", "batch_id"
    ).parquet(seen_path)
    return recs.drop("bucket")


def append_new_residents(
    batch: DataFrame, batch_id: int, community: DataFrame, state_path: str, table_path: str,
    lateness_seconds: int,
) -> None:
    """Append the residents of one batch that the table lacks (idempotent for a rerun batch).

    Records more than ``lateness_seconds`` behind the newest event time of
    earlier batches are dropped; the newest event time per batch is kept in a
    small progress table.
    """
    spark = batch.sparkSession
    recs = first_copies(batch, batch_id, f"{state_path}/seen")
    progress = table_or_none(spark, f"{state_path}/progress")
    if progress is not None:
        newest = progress.filter(F.col("batch_id") < batch_id).agg(F.max(F.unix_seconds("max_ts"))).first()[0]
        if newest is not None:
            recs = recs.filter(F.unix_seconds("ts") >= F.lit(newest - lateness_seconds))
    batch.agg(F.max("ts").alias("max_ts")).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{state_path}/progress")
    local = local_communities(community).select(F.col("community_id").alias("home_id"))
    keys = (
        recs.filter((F.col("kind") == "post") & F.col("author_id").isNotNull())
        .select(strip_prefix("author_id").alias("author_id"), strip_prefix("community_id").alias("home_id"),
                "year", "week")
        .join(local, "home_id").select(*RESIDENT_KEY).distinct()
    )
    stored = table_or_none(spark, table_path)
    if stored is not None:
        keys = keys.join(stored.select(*RESIDENT_KEY), RESIDENT_KEY, "left_anti")
    keys.write.mode("append").partitionBy("year", "week").parquet(table_path)


def run_resident_stream(
    spark: SparkSession,
    source_path: str,
    community: DataFrame,
    table_path: str,
    checkpoint_path: str,
    state_path: str,
    lateness_days: int = 60,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Process every available file and stop; rerunning resumes from the checkpoint."""
    stream = activity_stream(spark, source_path, files_per_batch)
    q = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: append_new_residents(
                df, batch_id, community, state_path, table_path, lateness_days * 86400
            )
        )
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def weekly_links_from(recs: DataFrame, community: DataFrame) -> DataFrame:
    """Distinct (author, home, year, week, community) links among first copies of records."""
    local = local_communities(community).select(F.col("community_id").alias("home_id"))
    ident = recs.filter(F.col("author_id").isNotNull()).select(
        strip_prefix("author_id").alias("author_id"), strip_prefix("community_id").alias("cid"),
        "kind", "year", "week",
    )
    residents = (
        ident.filter(F.col("kind") == "post").select("author_id", F.col("cid").alias("home_id"), "year", "week")
        .join(local, "home_id").distinct()
    )
    comments = ident.filter(F.col("kind") == "comment").select(
        "author_id", "year", "week", F.col("cid").alias("community_id")
    ).distinct()
    return residents.join(comments, ["author_id", "year", "week"]).select(*LINK_KEY)


def store_link_batch(
    batch: DataFrame, batch_id: int, community: DataFrame, store_path: str, seen_path: str, table_path: str
) -> None:
    """Store one batch under its id, then recompute the weeks it touches and publish them together.

    The store is partitioned by (year, week, batch_id), so the recompute reads
    only the touched weeks. Rerunning a batch rewrites the same partitions.
    """
    spark = batch.sparkSession
    recs = first_copies(batch, batch_id, seen_path)
    if recs.isEmpty():
        return
    recs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "week", "batch_id").parquet(store_path)
    touched = recs.select("year", "week").distinct()
    stored = spark.read.parquet(store_path).where(F.col("batch_id") <= batch_id).join(F.broadcast(touched), WEEK, "left_semi")
    write_version(weekly_links_from(stored, community), table_path, batch_id, WEEK)
    publish_version(touched, table_path, batch_id, WEEK)


def current_links(spark: SparkSession, table_path: str) -> DataFrame:
    """The published weekly links; none before the first batch."""
    links = read_current(spark, table_path, WEEK)
    if links is None:
        return spark.createDataFrame([], "author_id string, home_id string, year int, week int, community_id string")
    return links.select(*LINK_KEY)


def run_link_stream(
    spark: SparkSession,
    source_path: str,
    community: DataFrame,
    store_path: str,
    seen_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Process every available file and stop; rerunning resumes from the checkpoint."""
    stream = activity_stream(spark, source_path, files_per_batch)
    q = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: store_link_batch(df, batch_id, community, store_path, seen_path, table_path)
        )
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
