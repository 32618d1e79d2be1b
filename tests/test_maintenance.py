"""Loading and maintenance jobs: reference SQL, increments and idempotence."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from countypulse.plans import maintenance as mt
from countypulse.sources.tables import Tables
from tests.conftest import assert_same, data_dir, rows_of

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (mt.activity_ingest, mt.ACTIVITY_INGEST_SQL),
    (mt.snapshot_load, mt.SNAPSHOT_LOAD_SQL),
    (mt.yearly_link_merge, mt.YEARLY_LINK_MERGE_SQL),
    (mt.resident_id_append, mt.RESIDENT_ID_APPEND_SQL),
    (mt.new_community_registration, mt.NEW_COMMUNITY_REGISTRATION_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), folder, sql)


def test_ingest_in_increments_equals_one_load(spark):
    t = Tables(spark, data_dir("odd"))
    raw = t.activity
    # Two overlapping increments split by fetch time, then the first one again.
    cut = raw.agg(F.percentile_approx(F.unix_seconds("retrieved_at"), 0.5)).first()[0]
    first = raw.filter(F.unix_seconds("retrieved_at") <= cut + 3600)
    second = raw.filter(F.unix_seconds("retrieved_at") > cut - 3600)
    out = tempfile.mkdtemp(prefix="ingest-")
    mt.ingest_increment(spark, first, f"{out}/table", f"{out}/quarantine", "b1")
    mt.ingest_increment(spark, second, f"{out}/table", f"{out}/quarantine", "b2")
    mt.ingest_increment(spark, first, f"{out}/table", f"{out}/quarantine", "b1")
    stored = spark.read.parquet(f"{out}/table").select(*mt.INGEST_COLUMNS)
    expected = mt.activity_ingest(spark, data_dir("odd"))
    assert stored.count() == stored.select("activity_id").distinct().count()
    assert rows_of(stored.toPandas()) == rows_of(expected.select(*stored.columns).toPandas())


def test_yearly_merge_is_idempotent(spark):
    t = Tables(spark, data_dir("sf0.001"))
    once = mt.merge_yearly_links(t.links, t.residents, t.activity)
    twice = mt.merge_yearly_links(once, t.residents, t.activity)
    assert rows_of(once.toPandas()) == rows_of(twice.toPandas())


def test_registration_twice_adds_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    once = mt.register_communities(t.community, t.activity)
    assert mt.new_communities(once, t.activity).count() == 0
    assert once.count() == t.community.count() + mt.new_communities(t.community, t.activity).count()


def test_appended_ids_continue_without_gaps(spark):
    d = data_dir("sf0.001")
    out = mt.resident_id_append(spark, d).select("resident_id").collect()
    top = Tables(spark, d).residents.agg(F.max("resident_id")).first()[0]
    assert sorted(r.resident_id for r in out) == list(range(top + 1, top + 1 + len(out)))


def test_snapshot_writes_tables_and_quarantine(spark):
    out = tempfile.mkdtemp(prefix="snapshot-")
    mt.write_snapshot(spark, data_dir("odd"), out)
    q = spark.read.parquet(f"{out}/quarantine")
    counts = {r.table_name: r for r in mt.snapshot_load(spark, data_dir("odd")).collect()}
    assert q.count() == sum(r.rows_quarantined for r in counts.values())
    assert spark.read.parquet(f"{out}/links").count() == counts["links"].rows_loaded
