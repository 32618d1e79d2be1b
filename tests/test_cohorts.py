"""Cohort queries against their reference SQL, plus partition and packing properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countypulse.plans import cohorts as ch
from tests.conftest import assert_same, data_dir

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (ch.cohort_post_residents, ch.COHORT_POST_RESIDENTS_SQL),
    (ch.cohort_comment_links, ch.COHORT_COMMENT_LINKS_SQL),
    (ch.collection_stats, ch.COLLECTION_STATS_SQL),
    (ch.weekly_throughput_estimate, ch.WEEKLY_THROUGHPUT_ESTIMATE_SQL),
    (ch.cohort_packing, ch.COHORT_PACKING_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), folder, sql)


def test_packing_hand_case(spark):
    items = spark.createDataFrame(
        [("a", 200.0), ("b", 400.0), ("c", 200.0), ("d", 100.0), ("e", 50.0)], "community_id string, size double"
    )
    got = {r.community_id: r.cohort_id for r in ch.pack_next_fit(items).collect()}
    assert got == {"b": 0, "a": 1, "c": 1, "d": 2, "e": 2}


def test_packing_member_limit_and_long_chain(spark):
    # 95 equal small items: cohorts of 30, 30, 30 and 5, closed in order.
    items = spark.createDataFrame([(f"x{i:03d}", 1.0) for i in range(95)], "community_id string, size double")
    got = sorted((r.community_id, r.cohort_id) for r in ch.pack_next_fit(items).collect())
    assert [c for _, c in got] == [i // 30 for i in range(95)]


@pytest.mark.parametrize("job,key", [(ch.random_community_cohorts, "community_id"),
                                     (ch.random_resident_cohorts, "resident_id")])
def test_random_cohorts_partition_their_input(spark, job, key):
    d = data_dir("sf0.01")
    a = job(spark, d)
    rows = a.collect()
    ids = [getattr(r, key) for r in rows]
    assert len(ids) == len(set(ids)) > 0
    sizes = {}
    for r in rows:
        sizes[r.cohort_id] = sizes.get(r.cohort_id, 0) + 1
    n = len(sizes)
    assert sorted(sizes) == list(range(n))
    assert all(sizes[c] == 10 for c in range(n - 1)) and 1 <= sizes[n - 1] <= 10
    again = {(getattr(r, key), r.cohort_id) for r in job(spark, d).collect()}
    assert again == {(getattr(r, key), r.cohort_id) for r in rows}
    other = {(getattr(r, key), r.cohort_id) for r in job(spark, d, seed=7).collect()}
    assert other != again


def test_random_cohorts_ignore_partitioning(spark):
    d = data_dir("sf0.01")
    base = {(r.community_id, r.cohort_id) for r in ch.random_community_cohorts(spark, d).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        moved = {(r.community_id, r.cohort_id) for r in ch.random_community_cohorts(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert moved == base
