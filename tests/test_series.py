"""Case-count series queries against their reference SQL, plus raw report files."""

from __future__ import annotations

import os
import tempfile

import pytest

from countypulse.plans import series as se
from countypulse.sources.reports import flatten_timelines, read_daily_reports, stack_reports
from tests.conftest import assert_same, data_dir, spark_rows

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (se.timeline_flatten, se.TIMELINE_FLATTEN_SQL),
    (se.weekly_case_rollup, se.WEEKLY_CASE_ROLLUP_SQL),
    (se.case_report_stack, se.CASE_REPORT_STACK_SQL),
    (se.county_report_rows, se.COUNTY_REPORT_ROWS_SQL),
    (se.mobility_feature_vectors, se.MOBILITY_FEATURE_VECTORS_SQL),
    (se.county_week_targets, se.COUNTY_WEEK_TARGETS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), folder, sql)


def test_weekly_rollup_hand_case(spark):
    rows = [("S", "C", "cases", d, v) for d, v in
            [("2020-01-01", 1), ("2020-01-07", 5), ("2020-01-08", 4), ("2020-01-22", 9), ("2020-12-30", 99)]]
    series = spark.createDataFrame(rows, "state string, county string, metric string, date string, value long")
    series = series.withColumn("date", series["date"].cast("date"))
    got = {r.week: r.cases for r in se.weekly_rollup(series).collect()}
    assert len(got) == 52
    assert [got[w] for w in (1, 2, 3, 4)] == [5, 4, 0, 9]
    assert sum(got[w] for w in range(5, 53)) == 0


def test_county_without_dates_has_zero_weeks(spark):
    # A payload made up for the test: one county has two empty maps.
    payload = '[{"county": "Quiet", "timeline": {"cases": {}, "deaths": {}}}]'
    timelines = spark.sql(f"SELECT 'S' AS state, DATE '2021-01-01' AS fetched_on, '{payload}' AS payload")
    got = se.weekly_rollup(flatten_timelines(timelines, keep_empty=True)).collect()
    assert sorted(r.week for r in got) == list(range(1, 53))
    assert {(r.state, r.county, r.cases, r.deaths) for r in got} == {("S", "Quiet", 0, 0)}
    assert flatten_timelines(timelines).count() == 0


LAYOUT_1 = "﻿Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n" \
           '"Kent, Place",US,1/22/2020 17:00,1,,\nOther,US,1/22/2020 17:00,2,0,0\n'
LAYOUT_2 = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude\n" \
           "Other,US,2020-03-01T10:13:19,7,1,0,40.1,-70.2\n"
LAYOUT_3 = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active," \
           "Combined_Key\n1089,Madison,Alabama,US,2020-04-12 23:18:00,34.7,-86.5,95,1,0,94,\"Madison, Alabama, US\"\n" \
           ",Unassigned,Alabama,US,2020-04-12 23:18:00,,,3,0,0,3,\"Unassigned, Alabama, US\"\n"


def test_raw_reports_with_header_drift(spark):
    # Report files made up for the test, one per header layout.
    folder = tempfile.mkdtemp(prefix="reports-")
    for name, text in (("01-22-2020.csv", LAYOUT_1), ("03-01-2020.csv", LAYOUT_2), ("04-12-2020.csv", LAYOUT_3)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    raw = read_daily_reports(spark, folder)
    got = spark_rows(stack_reports(raw).select("report_date", "fips", "province_state", "confirmed",
                                               "deaths", "county_level"))[1]
    import datetime as dt
    assert got == sorted([
        (dt.datetime(2020, 1, 22), None, "Kent, Place", 1, None, False),
        (dt.datetime(2020, 1, 22), None, "Other", 2, 0, False),
        (dt.datetime(2020, 3, 1), None, "Other", 7, 1, False),
        (dt.datetime(2020, 4, 12), "01089", "Alabama", 95, 1, True),
        (dt.datetime(2020, 4, 12), None, "Alabama", 3, 0, False),
    ], key=lambda r: tuple((x is None, str(x)) for x in r))
    assert read_daily_reports(spark, folder, start="2020-03-01", end="2020-03-31").count() == 1


def test_unknown_report_header_is_an_error(spark, tmp_path):
    (tmp_path / "03-01-2020.csv").write_text("Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\nOhio,US,x,1,0,0\n")
    assert read_daily_reports(spark, str(tmp_path)).count() == 1
    (tmp_path / "03-02-2020.csv").write_text("County,Cases\nFIPS,1\n")
    with pytest.raises(Exception, match="03-02-2020.csv"):
        read_daily_reports(spark, str(tmp_path))
