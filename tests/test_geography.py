"""Directory, gazetteer and county queries against their reference SQL."""

from __future__ import annotations

import pytest

from countypulse.operators.sets import new_rows, rows_seen_once
from countypulse.plans import geography as geo
from tests.conftest import assert_same, data_dir, spark_rows

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (geo.directory_geocode, geo.DIRECTORY_GEOCODE_SQL),
    (geo.directory_id_resolution, geo.DIRECTORY_ID_RESOLUTION_SQL),
    (geo.directory_summary, geo.DIRECTORY_SUMMARY_SQL),
    (geo.county_dimension_build, geo.COUNTY_DIMENSION_BUILD_SQL),
    (geo.county_fips_attach, geo.COUNTY_FIPS_ATTACH_SQL),
    (geo.location_assignment, geo.LOCATION_ASSIGNMENT_SQL),
    (geo.community_county_update, geo.COMMUNITY_COUNTY_UPDATE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), folder, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_directory_resume(spark, folder):
    d = data_dir(folder)
    rows = spark.read.parquet(f"{d}/place_directory.parquet").orderBy("position").collect()
    marker_row = rows[len(rows) // 3]
    marker = marker_row.url.strip("/").split("/")[-1].upper()
    sql = f"""
    SELECT position, state, url, name FROM place_directory
    WHERE position >= (SELECT min(position) FROM place_directory
                       WHERE {geo.SLUG_SQL} = lower('{marker}'))
    """
    assert_same(geo.directory_resume(spark, d, marker), folder, sql)
    assert geo.directory_resume(spark, d, "no-such-community").count() == 0


def test_fips_padding_rules(spark):
    from countypulse.functions.columns import pad_fips

    df = spark.createDataFrame(
        [("1089",), ("1089.0",), ("123456",), (None,), ("",), ("01089",), ("x",)], "f string"
    )
    got = [r[0] for r in df.select(pad_fips("f")).collect()]
    assert got == ["01089", "01089", "123456", None, None, "01089", None]


def test_set_operations_on_small_listings(spark):
    cols = ["state", "url", "name"]
    old = spark.createDataFrame([("A", "/r/a", "a"), ("B", "/r/b", None)], ",".join(f"{c} string" for c in cols))
    new = spark.createDataFrame(
        [("B", "/r/b", None), ("C", "/r/c", "c"), ("D", "/r/d", "d"), ("D", "/r/d", "d")],
        ",".join(f"{c} string" for c in cols),
    )
    assert spark_rows(rows_seen_once(old, new, cols))[1] == [("A", "/r/a", "a"), ("C", "/r/c", "c")]
    assert spark_rows(new_rows(old, new, cols))[1] == [("C", "/r/c", "c"), ("D", "/r/d", "d")]
