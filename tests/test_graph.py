"""Graph datasets against their reference SQL and their counting formulas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countypulse.plans import graph as gr
from countypulse.plans.series import county_index
from tests.conftest import assert_same, data_dir

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (gr.adjacency_matrix, gr.ADJACENCY_MATRIX_SQL),
    (gr.spacetime_graph_build, gr.SPACETIME_GRAPH_BUILD_SQL),
    (gr.spatial_edges, gr.SPATIAL_EDGES_SQL),
    (gr.temporal_edges, gr.TEMPORAL_EDGES_SQL),
    (gr.neighbor_sum, gr.NEIGHBOR_SUM_SQL),
    (gr.history_window, gr.HISTORY_WINDOW_SQL),
    (gr.community_messages, gr.COMMUNITY_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), folder, sql)


def _one_county(spark, n=2):
    return spark.createDataFrame([(i, f"C{i}", "S", str(1001 + i)) for i in range(n)],
                                 "county_id long, county_name string, state string, fips string")


def test_node_ids_follow_the_formula(spark):
    nodes = gr.node_grid(county_index(_one_county(spark)), "2020-01-01", "2020-01-07").collect()
    assert sorted(r.node_id for r in nodes) == list(range(14))
    assert min(r.node_id for r in nodes if r.fips == "01002") == 7


@pytest.mark.parametrize("directed,tail,expected", [(False, False, 20), (True, False, 10), (False, True, 40)])
def test_temporal_edge_counts(spark, directed, tail, expected):
    e = gr.temporal(county_index(_one_county(spark, 1)), "2020-01-01", "2020-01-07", 5, directed, tail)
    assert e.count() == expected
    assert e.filter(F.col("src") == F.col("dst")).count() == 0


def test_spread_on_a_path(spark):
    # Path a-b-c with self-less edges both ways; states 1, 2, 3 in every position.
    edges = spark.createDataFrame([(0, 1), (1, 0), (1, 2), (2, 1)], "src long, dst long")
    states = spark.createDataFrame([(i, [float(i + 1)] * 6) for i in range(3)], "node_id long, features array<double>")
    got = {r.node_id: round(r._m0, 6) for r in gr.spread(edges, states).collect()}
    assert got == {0: 1.414214, 1: 2.828427, 2: 1.414214}


def test_model_inputs_have_one_length(spark):
    df = gr.model_inputs(spark, data_dir("sf0.001"))
    lengths = df.select(F.size("inputs").alias("n")).distinct().collect()
    assert len(lengths) == 1 and lengths[0].n == 6 + 6 + 8 + 7 * 6
    assert df.count() == gr.spacetime_graph_build(spark, data_dir("sf0.001")).count()
