"""The forecast table against its reference SQL, and its written form."""

from __future__ import annotations

from countypulse.plans import forecast_panel as fp
from tests.conftest import assert_same, data_dir


def test_matches_reference_sql(spark):
    assert_same(fp.forecast_panel_build(spark, data_dir("sf0.001")), "sf0.001", fp.FORECAST_PANEL_BUILD_SQL)


def test_written_by_week(spark, tmp_path):
    out = str(tmp_path / "panel")
    fp.write_forecast_panel(spark, data_dir("sf0.001"), out)
    assert sorted(p.name for p in (tmp_path / "panel").glob("week=*")) == sorted(f"week={w}" for w in range(1, 54))
    rows = spark.read.parquet(out)
    assert rows.where("week = 53 AND target IS NOT NULL").isEmpty()
    assert not rows.where("new_cases > 0 AND links > 0").isEmpty()
