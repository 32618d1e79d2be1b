"""Writers store what their jobs return, and run twice without change."""

import pytest
from pyspark.sql import functions as F

from countypulse.plans import case_activity, cohorts, geography, graph, maintenance, panel_reports, ranking, series
from countypulse.sources.tables import Tables
from tests.conftest import data_dir

JOBS = {
    "links": (panel_reports.write_deduped_links, "", panel_reports.link_dedupe),
    "yearly": (maintenance.write_yearly_link_merge, "", maintenance.yearly_link_merge),
    "visits": (ranking.write_visit_snapshot, "", ranking.visit_count_bump),
    "cases": (series.write_weekly_case_rollup, "/weekly", series.weekly_case_rollup),
    "sources": (case_activity.write_case_source_reconciliation, "/comparison", case_activity.case_source_reconciliation),
    "adjacency": (graph.write_adjacency_matrix, "/cells", graph.adjacency_matrix),
}


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.mark.parametrize("name", JOBS)
def test_stored_rows_equal_the_result(spark, scratch, name):
    write, part, job = JOBS[name]
    folder, out = data_dir("odd"), f"{scratch}/written-{name}"
    for _ in range(2):
        write(spark, folder, out)
    want = job(spark, folder)
    assert _rows(spark.read.parquet(out + part), want.columns) == _rows(want, want.columns) != []


def test_graph_edges_refer_to_stored_nodes(spark, scratch):
    out = f"{scratch}/graph"
    graph.write_spacetime_graph(spark, data_dir("sf0.001"), out, "2020-03-01", "2020-03-10")
    nodes, edges = spark.read.parquet(f"{out}/nodes"), spark.read.parquet(f"{out}/edges")
    assert {r.kind for r in edges.select("kind").distinct().collect()} == {"spatial", "temporal"}
    for end in ("src", "dst"):
        assert edges.join(nodes.select(F.col("node_id").alias(end)), end, "left_anti").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_communities_refer_to_the_written_counties(spark, scratch, folder):
    source, out = data_dir(folder), f"{scratch}/places-{folder}"
    geography.write_location_assignment(spark, source, out)
    county, community = (spark.read.parquet(f"{out}/{t}.parquet") for t in ("county", "community"))
    assert county.count() == county.select("county_id").distinct().count() > 0
    named = community.where("county_id IS NOT NULL")
    assert named.join(county, "county_id", "left_anti").count() == 0 < named.count()
    stored = Tables(spark, source).community
    others = [c for c in stored.columns if c != "county_id"]
    assert community.columns == stored.columns and _rows(community, others) == _rows(stored, others)
    placed = geography.location_assignment(spark, source).where("county_id IS NOT NULL")
    assert _rows(placed.select("community_id", "county_id").distinct(), ["community_id", "county_id"]) == _rows(named.distinct(), ["community_id", "county_id"])


def test_volumes_reach_the_community_table(spark, scratch):
    source, out = data_dir("sf0.001"), f"{scratch}/volumes"
    cohorts.write_throughput(spark, source, out)
    columns = ["community_id", "volume_mean", "volume_var"]
    community = spark.read.parquet(f"{out}/community.parquet")
    assert _rows(community.where("county_id IS NOT NULL"), columns) == _rows(cohorts.weekly_throughput_estimate(spark, source), columns)
    stored = Tables(spark, source).community
    others = [c for c in stored.columns if c not in columns[1:]]
    assert _rows(community, others) == _rows(stored, others)
