"""Panel backfill: reference SQL, and appending to stored tables twice."""

from __future__ import annotations

import pytest

from countypulse.plans import backfill as bf
from countypulse.sources.tables import Tables, table_path
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    assert_same(bf.panel_backfill(spark, data_dir(folder)), folder, bf.PANEL_BACKFILL_SQL)


def test_second_run_adds_nothing(spark, tmp_path):
    archive, panel = data_dir("sf0.001"), str(tmp_path)
    names = ["residents", "links", "community"]
    for name in names:
        getattr(Tables(spark, archive), name).write.parquet(table_path(panel, name))
    counts = []
    expected = bf.panel_backfill(spark, archive).count()
    for _ in range(2):
        bf.append_backfill(spark, archive, panel)
        counts.append([getattr(Tables(spark, panel), name).count() for name in names])
    before = [getattr(Tables(spark, archive), name).count() for name in names]
    assert counts[0] == counts[1]
    assert all(after > earlier for after, earlier in zip(counts[0], before))
    assert counts[0][1] == before[1] + expected
    residents = Tables(spark, panel).residents
    assert residents.select("resident_id").distinct().count() == counts[0][0]
    for name in names:
        assert getattr(Tables(spark, archive), name).exceptAll(getattr(Tables(spark, panel), name)).isEmpty()
