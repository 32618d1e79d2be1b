"""Panel builds: reference SQL, written tables and reruns."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from countypulse.plans import pipelines as pl
from countypulse.plans.collection import weekly_panel_collection
from tests.conftest import assert_same, data_dir, rows_of

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (pl.yearly_panel_collection, pl.YEARLY_PANEL_COLLECTION_SQL),
    (pl.county_week_matrix_build, pl.COUNTY_WEEK_MATRIX_BUILD_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), folder, sql)


def test_matrix_tables(spark):
    out = tempfile.mkdtemp(prefix="matrices-")
    d = data_dir("sf0.001")
    pl.write_county_week_matrices(spark, d, out)
    shape = spark.read.parquet(f"{out}/shape")
    years = shape.select("year").distinct().count()
    assert shape.count() == 52 * years
    cells = spark.read.parquet(f"{out}/cells")
    assert cells.count() == pl.county_week_matrix_build(spark, d).count()
    assert shape.agg(F.sum("cells")).first()[0] == cells.count()
    idx = spark.read.parquet(f"{out}/community_index").select("index").collect()
    assert sorted(r["index"] for r in idx) == list(range(len(idx)))


def test_weekly_panel_rerun_is_stable(spark):
    out = tempfile.mkdtemp(prefix="weekly-")
    d = data_dir("odd")
    pl.write_weekly_panel(spark, d, out)
    first = rows_of(spark.read.parquet(f"{out}/links").toPandas())
    pl.write_weekly_panel(spark, d, out)
    assert rows_of(spark.read.parquet(f"{out}/links").toPandas()) == first
    res = spark.read.parquet(f"{out}/residents")
    assert res.count() == res.select("resident_id").distinct().count()
    rows = weekly_panel_collection(spark, d)
    assert res.count() == rows.select("author_id", "home_id", "year", "week").distinct().count()
    assert spark.read.parquet(f"{out}/links").count() == rows.filter("community_id IS NOT NULL").count()


def test_yearly_panel_keeps_stored_homes(spark):
    out = tempfile.mkdtemp(prefix="yearly-")
    d = data_dir("sf0.001")
    pl.write_yearly_panel(spark, d, out)
    homes = rows_of(spark.read.parquet(f"{out}/residents").toPandas())
    pl.write_yearly_panel(spark, d, out)
    assert rows_of(spark.read.parquet(f"{out}/residents").toPandas()) == homes
