"""Neighbour activity similarity, against its reference SQL and a brute-force cosine."""

from __future__ import annotations

import math

import pytest

from countypulse.plans import similarity as si
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    assert_same(si.neighbor_activity_similarity(spark, data_dir(folder)), folder,
                si.NEIGHBOR_ACTIVITY_SIMILARITY_SQL)


def test_similarity_is_not_trivial(spark):
    rows = si.neighbor_activity_similarity(spark, data_dir("sf0.01")).collect()
    assert rows
    assert all(r.fips < r.neighbor_fips for r in rows)
    assert all(-1e-9 <= r.similarity <= 1 + 1e-9 for r in rows)
    assert any(r.shared_communities > 0 for r in rows)


def test_similarity_brute_force(spark):
    # Made-up vectors: county 1 and 2 adjacent (listed both ways and once as a
    # self pair), 3 adjacent to 1 but silent in week 2; 4 has no neighbour.
    vec = [
        ("00001", 2020, 1, "a", 3), ("00001", 2020, 1, "b", 4), ("00002", 2020, 1, "a", 1),
        ("00002", 2020, 1, "c", 9), ("00003", 2020, 1, "x", 2), ("00001", 2020, 2, "a", 1),
        ("00002", 2020, 2, "a", 5), ("00004", 2020, 1, "a", 7),
    ]
    pairs = [("00001", "00002"), ("00002", "00001"), ("00001", "00001"), ("00003", "00001")]
    v = spark.createDataFrame(vec, "fips string, year int, week int, community_id string, links long")
    adj = spark.createDataFrame(
        [(a, b, "x", "y") for a, b in pairs], "fipscounty string, fipsneighbor string, county_name string, neighbor_name string"
    )
    got = {(r.fips, r.neighbor_fips, r.week): (r.shared_communities, round(r.similarity, 9))
           for r in si.similarity(v, si.neighbor_pairs(adj)).collect()}

    def cos(a, b):
        keys = set(a) | set(b)
        dot = sum(a.get(k, 0) * b.get(k, 0) for k in keys)
        return round(dot / (math.sqrt(sum(x * x for x in a.values())) * math.sqrt(sum(x * x for x in b.values()))), 9)

    assert got == {
        ("00001", "00002", 1): (1, cos({"a": 3, "b": 4}, {"a": 1, "c": 9})),
        ("00001", "00002", 2): (1, 1.0),
        ("00001", "00003", 1): (0, 0.0),
    }
