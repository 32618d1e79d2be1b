"""Community vectors against a full decomposition of the visit matrix."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from countypulse.plans.embeddings import community_embedding_build, embed_communities
from countypulse.sources.tables import Tables
from tests.conftest import data_dir


def best(matrix, size=8):
    return (np.linalg.svd(matrix, compute_uv=False)[:size] ** 2).sum()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vectors_explain_what_is_possible(spark, folder):
    t = Tables(spark, data_dir(folder))
    authors = defaultdict(list)
    for r in t.residents.collect():
        authors[r.resident_id].append(r.author_id)
    weeks = {(a, r.community_id, r.year, r.period) for r in t.links.where("grain = 'week'").collect() for a in authors[r.resident_id]}
    cells = Counter((a, c) for a, c, *_ in weeks)
    rows, columns = ({v: k for k, v in enumerate(sorted({key[i] for key in cells}))} for i in (0, 1))
    matrix = np.zeros((len(rows), len(columns)))
    for (a, c), n in cells.items():
        matrix[rows[a], columns[c]] = math.log(1 + n)

    got = {r.community_id: r for r in community_embedding_build(spark, data_dir(folder)).collect()}
    assert got.keys() == columns.keys()
    vectors = np.array([got[c].vector for c in columns])
    assert 0.99 * best(matrix) <= (vectors**2).sum() <= best(matrix) * (1 + 1e-9)
    assert {c: r.visitors for c, r in got.items()} == {c: (matrix[:, k] > 0).sum() for c, k in columns.items()}
    # A projection never adds to the matrix: what it leaves has no negative part.
    assert np.linalg.eigvalsh(matrix.T @ matrix - vectors @ vectors.T).min() > -1e-6 * best(matrix)


def test_few_patterns_leave_zeros(spark):
    rows = [(f"a{i}", f"c{j}", float((i % 3 + 1) * (j + 1))) for i in range(30) for j in range(5)]
    got = {r.community_id: r.vector for r in embed_communities(spark.createDataFrame(rows, "author_id string, community_id string, weight double")).collect()}
    for j in range(5):
        assert math.isclose(abs(got[f"c{j}"][0]), (j + 1) * math.sqrt(140), rel_tol=1e-6)
        assert got[f"c{j}"][1:] == [0.0] * 7
    assert embed_communities(spark.createDataFrame([], "author_id string, community_id string, weight double")).count() == 0
