"""Collection and ranking queries against their reference SQL, plus approximate sizing checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countypulse.plans import collection as co
from countypulse.plans import ranking as rk
from tests.conftest import assert_same, data_dir, sql_rows

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (rk.least_visited_residents, rk.LEAST_VISITED_RESIDENTS_SQL),
    (rk.least_linked_residents, rk.LEAST_LINKED_RESIDENTS_SQL),
    (rk.sparsest_daily_residents, rk.SPARSEST_DAILY_RESIDENTS_SQL),
    (rk.least_visited_communities, rk.LEAST_VISITED_COMMUNITIES_SQL),
    (rk.visit_count_bump, rk.VISIT_COUNT_BUMP_SQL),
    (co.identified_author_projection, co.IDENTIFIED_AUTHOR_PROJECTION_SQL),
    (co.author_community_counts, co.AUTHOR_COMMUNITY_COUNTS_SQL),
    (co.capped_search_results, co.CAPPED_SEARCH_RESULTS_SQL),
    (co.activity_window_scan, co.ACTIVITY_WINDOW_SCAN_SQL),
    (co.local_commenter_residents, co.LOCAL_COMMENTER_RESIDENTS_SQL),
    (co.resident_comment_links, co.RESIDENT_COMMENT_LINKS_SQL),
    (co.weekly_panel_collection, co.WEEKLY_PANEL_COLLECTION_SQL),
    (co.daily_panel_collection, co.DAILY_PANEL_COLLECTION_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), folder, sql)


EXACT_COMMENTERS_SQL = "WITH " + co.DEDUP_SQL + """
SELECT cid AS community_id, wy::INTEGER AS year, wk::INTEGER AS week, count(DISTINCT aid) AS n
FROM recw WHERE kind = 'comment' AND author_id IS NOT NULL
  AND cid IN (SELECT community_id FROM community WHERE county_id IS NOT NULL)
GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_commenters_within_five_percent(spark, folder):
    got = {
        (r.community_id, r.year, r.week): r.commenters
        for r in co.approx_weekly_commenters(spark, data_dir(folder)).collect()
    }
    _, exact = sql_rows(folder, EXACT_COMMENTERS_SQL)
    assert len(got) == len(exact)
    for cid, y, w, n in exact:
        assert abs(got[(cid, y, w)] - n) <= 0.05 * n


EXACT_QUANTILE_INPUT_SQL = """
SELECT r.year, r.period AS week, coalesce(n.n, 0) AS n
FROM residents r LEFT JOIN (SELECT resident_id, count(*) AS n FROM links GROUP BY 1) n USING (resident_id)
WHERE r.grain = 'week'
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_link_quantiles_rank_error(spark, folder):
    got = {(r.year, r.week): r for r in co.approx_link_quantiles(spark, data_dir(folder)).collect()}
    _, rows = sql_rows(folder, EXACT_QUANTILE_INPUT_SQL)
    groups: dict = {}
    for y, w, n in rows:
        groups.setdefault((y, w), []).append(n)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        m = len(values)
        assert got[key].residents == m
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            exact = values[max(0, -(-int(q * m * 1000) // 1000) - 1)]
            rank_lo = sum(1 for x in values if x < v)
            rank_hi = sum(1 for x in values if x <= v)
            exact_rank = sum(1 for x in values if x <= exact)
            assert rank_lo - 0.01 * m <= exact_rank <= rank_hi + 0.01 * m


def test_window_scan_by_authors(spark):
    folder = data_dir("sf0.001")
    authors = co.identified_author_projection(spark, folder).select("author_id").limit(5)
    ids = [r.author_id for r in authors.collect()]
    got = co.activity_window_scan(spark, folder, kind="comment", authors=ids)
    assert got.count() > 0
    assert got.filter(~F.substring("author_id", 4, 100).isin(ids)).count() == 0
