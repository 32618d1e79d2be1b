"""Refresh pass: budget, merge and visit properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countypulse.plans import refresh as rf
from countypulse.sources.tables import Tables
from tests.conftest import data_dir


def test_refresh_round_properties(spark):
    t = Tables(spark, data_dir("odd"))
    chosen = rf.choose_candidates(t.residents, t.links, 3)
    per_week = chosen.groupBy("year", "period").count().agg(F.max("count")).first()[0]
    assert per_week <= 3
    new, merged, bumped = rf.refresh(t.residents, t.links, t.activity, k=3)
    assert new.join(t.links.select(*rf.LINK_COLUMNS), rf.LINK_COLUMNS, "left_semi").count() == 0
    assert new.count() == new.distinct().count()
    assert merged.count() == t.links.count() + new.count()
    gained = bumped.join(t.residents.select("resident_id", F.col("visits").alias("v0")), "resident_id")
    assert gained.agg(F.sum(F.col("visits") - F.col("v0"))).first()[0] == chosen.count()
    new_ids = {r.resident_id for r in new.select("resident_id").distinct().collect()}
    assert new_ids <= {r.resident_id for r in chosen.select("resident_id").collect()}


def test_random_policy_is_seeded(spark):
    t = Tables(spark, data_dir("sf0.001"))
    a = {r.resident_id for r in rf.choose_candidates(t.residents, t.links, 2, "random", 1).collect()}
    b = {r.resident_id for r in rf.choose_candidates(t.residents, t.links, 2, "random", 1).collect()}
    assert a == b


def _state(spark, folder, log):
    residents, links = rf.refreshed_tables(spark, folder, log)
    visits = {(r.resident_id, r.visits) for r in residents.collect()}
    return visits, sorted(map(tuple, links.collect()), key=str)


@pytest.mark.parametrize("policy", ["least_visited", "random"])
def test_rounds_resume_after_a_stop(spark, scratch, monkeypatch, policy):
    folder, through, stopped = data_dir("sf0.001"), f"{scratch}/through-{policy}", f"{scratch}/stopped-{policy}"
    assert [rf.run_refresh_round(spark, folder, through, 2, policy) for _ in range(3)] == [1, 2, 3]
    rf.run_refresh_round(spark, folder, stopped, 2, policy)
    before = _state(spark, folder, stopped)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(rf, "publish_version", stop)
        rf.run_refresh_round(spark, folder, stopped, 2, policy)
    assert _state(spark, folder, stopped) == before
    assert [rf.run_refresh_round(spark, folder, stopped, 2, policy) for _ in range(2)] == [2, 3]
    assert _state(spark, folder, stopped) == _state(spark, folder, through) != before


def test_residents_without_links_are_visited_on_request(spark):
    t = Tables(spark, data_dir("sf0.001"))
    week = t.residents.where("grain = 'week'")
    lone = week.limit(1).collect()[0]
    links = t.links.where(F.col("resident_id") != lone.resident_id)
    chosen = lambda **options: {r.resident_id for r in rf.choose_candidates(week, links, 10_000, **options).collect()}
    assert lone.resident_id not in chosen()
    assert chosen(include_empty=True) == {r.resident_id for r in week.select("resident_id").collect()}
