"""Writers that run again over other data keep ids and leave no stale rows."""

import datetime as dt

from pyspark.sql import functions as F

from countypulse.plans.exposure import county_exposure_index
from countypulse.plans.graph import edge_endpoints, temporal
from countypulse.plans.maintenance import ingest_increment
from countypulse.plans.pipelines import _surrogate_residents, write_daily_panel, write_weekly_panel, write_yearly_panel
from countypulse.session import cut_lineage
from countypulse.sources.tables import Tables
from tests.conftest import data_dir


def test_late_earlier_copy_moves_a_record_to_its_own_date(spark, scratch):
    activity = Tables(spark, data_dir("sf0.001")).activity
    row = activity.filter("author_id IS NOT NULL").limit(1).collect()[0].asDict()
    early = row | {"ts": row["ts"] - dt.timedelta(days=3), "retrieved_at": row["retrieved_at"] - dt.timedelta(days=1)}
    table = f"{scratch}/moved"
    for k, r in enumerate((row, early, row)):
        ingest_increment(spark, spark.createDataFrame([r], activity.schema), table, f"{scratch}/bad", str(k))
        kept = spark.read.parquet(table).collect()
        assert len(kept) == 1 and kept[0].ts == (row if k == 0 else early)["ts"]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_new_residents_continue_after_stored_ids(spark):
    key = ["week", "author_id"]
    first = _surrogate_residents(spark.createDataFrame([(1, "b"), (1, "a")], "week int, author_id string"), key, None)
    again = _surrogate_residents(spark.createDataFrame([(1, "b"), (0, "z"), (2, "a")], "week int, author_id string"), key, first)
    assert {(r.week, r.author_id): r.resident_id for r in again.collect()} == {(1, "b"): 2, (0, "z"): 3, (2, "a"): 4}


def _half(spark, scratch, odd: int) -> str:
    """A data folder with half of the activity records and all other tables."""
    t, folder = Tables(spark, data_dir("sf0.001")), f"{scratch}/half-{odd}"
    for name in ("community", "place_directory"):
        getattr(t, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    t.activity.where(F.col("activity_id") % 2 == odd).write.mode("overwrite").parquet(f"{folder}/activity.parquet")
    return folder


def test_later_activity_leaves_stored_rows(spark, scratch):
    halves = [_half(spark, scratch, odd) for odd in (0, 1)]
    for write, name, table, key in (
        (write_yearly_panel, "yearly", "links", ["author_id", "community_id", "year"]),
        (write_yearly_panel, "yearly-homes", "residents", ["author_id", "home_id"]),
    ):
        stored = []
        for folder in halves:
            write(spark, folder, f"{scratch}/{name}")
            stored.append({tuple(r) for r in spark.read.parquet(f"{scratch}/{name}/{table}").select(*key).collect()})
        assert stored[0] < stored[1]


def test_reruns_keep_visits(spark, scratch):
    for write, out in ((write_weekly_panel, f"{scratch}/weekly"), (write_daily_panel, f"{scratch}/daily")):
        write(spark, data_dir("sf0.001"), out)
        part = "week" if out.endswith("weekly") else "day"
        visited = spark.read.parquet(f"{out}/residents").withColumn("visits", F.col("resident_id") % 7)
        cut_lineage(visited).write.mode("overwrite").partitionBy("year", part).parquet(f"{out}/residents")
        write(spark, data_dir("sf0.001"), out)
        rows = spark.read.parquet(f"{out}/residents")
        assert rows.where("visits != resident_id % 7").count() == 0 < rows.count()


def test_week_53_has_exposure(spark):
    assert county_exposure_index(spark, data_dir("sf0.01")).filter("week = 53").count() > 0


def test_codes_without_partner_and_short_ranges(spark):
    rows = spark.createDataFrame([("1001", None), (None, "1003"), ("1001", "1005")], "fipscounty string, fipsneighbor string")
    assert sorted(r.fips for r in edge_endpoints(rows).collect()) == ["01001", "01003", "01005"]
    codes = spark.createDataFrame([("01001", 0), ("01003", 1)], "fips string, row long")
    assert temporal(codes, "2020-03-01", "2020-03-05", 5, False, False).count() == 0
