"""County exposure to rising case counts, against its reference SQL and a hand case."""

from __future__ import annotations

import pytest

from countypulse.plans import exposure as ex
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    assert_same(ex.county_exposure_index(spark, data_dir(folder)), folder, ex.COUNTY_EXPOSURE_INDEX_SQL)


def test_exposure_is_not_trivial(spark):
    rows = ex.county_exposure_index(spark, data_dir("sf0.01")).collect()
    assert rows
    assert any(r.rising_links > 0 for r in rows)
    assert any(r.rising_links < r.away_links for r in rows)
    assert all(0.0 <= r.exposure <= 1.0 for r in rows)


def test_rising_weeks_hand_case(spark):
    # Cumulative counts per week; week 4 has no reports (0) and repeats week 3.
    cases = [1, 3, 8, 0, 9, 15, 15]
    per = spark.createDataFrame([("01001", w + 1, c) for w, c in enumerate(cases)], "fips string, week int, cases long")
    got = [r.rising for r in ex.rising_weeks(per).orderBy("week").collect()]
    # new cases: 1, 2, 5, 0, 1, 6, 0
    assert got == [False, True, True, False, True, True, False]
