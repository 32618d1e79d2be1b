"""Resident and link reports against their reference SQL, on two table sets."""

from __future__ import annotations

import pytest

from countypulse.plans import panel_reports as pr
from tests.conftest import assert_same, data_dir

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (pr.county_week_activity, pr.COUNTY_WEEK_ACTIVITY_SQL),
    (pr.county_activity_totals, pr.COUNTY_ACTIVITY_TOTALS_SQL),
    (pr.county_resident_counts, pr.COUNTY_RESIDENT_COUNTS_SQL),
    (pr.community_link_counts, pr.COMMUNITY_LINK_COUNTS_SQL),
    (pr.communities_above_threshold, pr.COMMUNITIES_ABOVE_THRESHOLD_SQL),
    (pr.duplicate_links, pr.DUPLICATE_LINKS_SQL),
    (pr.link_dedupe, pr.LINK_DEDUPE_SQL),
    (pr.yearly_summary, pr.YEARLY_SUMMARY_SQL),
    (pr.panel_summary, pr.PANEL_SUMMARY_SQL),
    (pr.growth_summary, pr.GROWTH_SUMMARY_SQL),
    (pr.residents_per_week, pr.RESIDENTS_PER_WEEK_SQL),
    (pr.linked_community_list, pr.LINKED_COMMUNITY_LIST_SQL),
    (pr.co_activity_weights, pr.CO_ACTIVITY_WEIGHTS_SQL),
    (pr.community_index, pr.COMMUNITY_INDEX_SQL),
    (pr.resident_chunking, pr.RESIDENT_CHUNKING_SQL),
    (pr.community_cross_county_flows, pr.COMMUNITY_CROSS_COUNTY_FLOWS_SQL),
    (pr.resident_retention, pr.RESIDENT_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), folder, sql)


def test_link_dedupe_is_idempotent(spark):
    links = pr.link_dedupe(spark, data_dir("odd"))
    assert pr.dedupe_links(links).count() == links.count()


def test_retention_crosses_the_year_end(spark):
    rows = [(1, "a", "a", "h", "week", 2020, 53, 0), (2, "a", "a", "h", "week", 2021, 1, 0),
            (3, "b", "b", "h", "week", 2020, 53, 0)]
    res = spark.createDataFrame(rows, "resident_id long, author_id string, author string, home_id string, "
                                      "grain string, year int, period int, visits long")
    got = {(r.year, r.week): (r.residents, r.returning) for r in pr.retention(res).collect()}
    assert got == {(2020, 53): (2, 1), (2021, 1): (1, 0)}
