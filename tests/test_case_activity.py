"""Activity beside case counts and the collection plan: reference SQL and hand cases."""

from __future__ import annotations

import pytest

from countypulse.plans import case_activity as ca
from countypulse.plans import collection_plan as cp
from tests.conftest import assert_same, data_dir

CASES = [
    (ca.county_activity_case_lag, ca.COUNTY_ACTIVITY_CASE_LAG_SQL),
    (ca.outbreak_community_lift, ca.OUTBREAK_COMMUNITY_LIFT_SQL),
    (ca.case_source_reconciliation, ca.CASE_SOURCE_RECONCILIATION_SQL),
    (cp.collection_plan, cp.COLLECTION_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    assert_same(job(spark, data_dir("sf0.001")), "sf0.001", sql)


def test_known_lag_is_found(spark):
    links = [3, 1, 4, 1, 5, 9, 2, 6]
    county = spark.sql("SELECT explode(array(1L, 2L)) AS county_id")
    activity = spark.createDataFrame([(1, w + 1, n) for w, n in enumerate(links)], "county_id long, week int, links long")
    # New cases repeat the activity of two weeks before; county 2 has none.
    cases = spark.createDataFrame([(1, w + 3, 10 * n) for w, n in enumerate(links)], "county_id long, week int, new_cases long")
    got = {(r.county_id, r.lag): r for r in ca.activity_case_lag(county, activity, cases).collect()}
    assert len(got) == 10
    assert got[1, 2].weeks == 8 and got[1, 2].correlation == pytest.approx(1)
    assert all(abs(got[1, k].correlation) < 0.95 for k in (0, 1, 3, 4))
    assert all(got[2, k].weeks == 0 and got[2, k].correlation is None for k in range(5))


def test_lift_hand_case(spark):
    cases = spark.createDataFrame([(1, 2, 1), (1, 3, 5), (1, 4, 5), (1, 6, 9)], "county_id long, week int, new_cases long")
    # Week 3 is rising, week 4 calm; weeks 2 and 6 have no known week before.
    visits = spark.createDataFrame(
        [(1, 3, "a", 3), (1, 3, "b", 1), (1, 4, "a", 1), (1, 4, "c", 1), (1, 6, "d", 7)],
        "county_id long, week int, community_id string, links long",
    )
    names = spark.createDataFrame([("a", "A")], "community_id string, name string")
    got = {tuple(r) for r in ca.community_lift(visits, cases, names).collect()}
    assert got == {("a", "A", 3, 1, 1.5), ("b", None, 1, 0, None), ("c", None, 0, 1, 0.0)}
