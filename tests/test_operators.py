"""Operators checked against brute-force results on small rows built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from countypulse.operators.ordering import cap_per_group, chunk, dense_index, top_k
from countypulse.operators.rows import side_by_side
from countypulse.operators.sets import new_rows, rows_seen_once


def _rows(n: int = 500, groups: int = 7, seed: int = 3):
    rnd = random.Random(seed)
    # One hot group holds about a third of the rows; keys repeat across groups.
    return [
        (i, "hot" if rnd.random() < 0.33 else f"g{rnd.randrange(groups)}", rnd.randrange(40))
        for i in range(n)
    ]


def _expected_index(rows):
    out = {}
    by_group: dict[str, list] = {}
    for r in rows:
        by_group.setdefault(r[1], []).append(r)
    for g, rs in by_group.items():
        for i, r in enumerate(sorted(rs, key=lambda r: (r[2], r[0]))):
            out[r[0]] = i
    return out


def test_dense_index_by_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.idx for r in dense_index(df, ["v", "id"], by=["g"], partitions=6).collect()}
    assert got == _expected_index(rows)


def test_dense_index_whole_table(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.idx for r in dense_index(df, ["v", "id"], partitions=5).collect()}
    want = {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == want


def test_dense_index_more_partitions_than_rows(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 5)], "id long, g string, v int")
    got = sorted((r.id, r.idx) for r in dense_index(df, ["v", "id"], by=["g"], partitions=16).collect())
    assert got == [(1, 0), (2, 1)]


def test_chunk_keeps_short_last_group(spark):
    rows = _rows(101, groups=2)
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.chunk for r in chunk(df, 10, ["v", "id"], by=["g"]).collect()}
    idx = _expected_index(rows)
    assert got == {k: i // 10 for k, i in idx.items()}


def test_rows_without_a_group_stay(spark):
    rows = [(1, None, 4), (2, "a", 3), (3, None, 2), (4, "a", 9)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.idx for r in dense_index(df, ["v", "id"], by=["g"], partitions=3).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 1}
    assert {r.id: r.chunk for r in chunk(df, 1, ["v", "id"], by=["g"]).collect()} == got


def test_large_cap_spreads_a_hot_group(spark):
    # One group holds most rows, with many ties and repeated rows.
    rows = [(i % 5000, "hot" if i % 10 else f"g{i % 7}", i % 50) for i in range(12000)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    capped = cap_per_group(df, ["g"], ["v", "id"], 1500)
    got = sorted((r.g, r.v, r.id) for r in capped.collect())
    want = []
    for g in {r[1] for r in rows}:
        want += sorted((g, v, i) for i, own, v in rows if own == g)[:1500]
    assert got == sorted(want)
    plan = capped._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(g" in plan and "_part" in plan


def test_cap_per_group_and_top_k(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "id long, g string, v int")
    capped = {(r.g, r.id) for r in cap_per_group(df, ["g"], ["v", "id"], 3).collect()}
    want = set()
    for g in {r[1] for r in rows}:
        firsts = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))[:3]
        want |= {(g, r[0]) for r in firsts}
    assert capped == want
    assert cap_per_group(df, ["g"], ["v"], None).count() == len(rows)
    top = [(r.id, r.rank) for r in top_k(df, [F.desc("v"), "id"], 5).orderBy("rank").collect()]
    best = sorted(rows, key=lambda r: (-r[2], r[0]))[:5]
    assert top == [(r[0], i + 1) for i, r in enumerate(best)]


def test_side_by_side(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([("z",)], "z string")
    row = side_by_side(a, b).collect()
    assert [tuple(r) for r in row] == [(1, 2, "z")]


def test_set_operations_treat_nulls_as_equal(spark):
    old = spark.createDataFrame([("a", None), ("b", "1"), ("b", "1"), ("c", "2")], "k string, v string")
    new = spark.createDataFrame([("a", None), ("d", None), ("c", "3")], "k string, v string")
    once = sorted(tuple(r) for r in rows_seen_once(old, new, ["k", "v"]).collect())
    assert once == [("c", "2"), ("c", "3"), ("d", None)]
    added = sorted(tuple(r) for r in new_rows(old, new, ["k", "v"]).collect())
    assert added == [("c", "3"), ("d", None)]


def test_earliest_copies_brute_force(spark):
    import datetime as dt

    from countypulse.sources.activity import earliest_copies

    rnd = random.Random(11)
    base = dt.datetime(2020, 3, 1)
    rows = []
    # Made-up records: id 7 is copied into a third of the rows; copies differ in
    # fetch time (some missing), author id (some deleted) and community.
    for i in range(600):
        rid = 7 if i % 3 == 0 else rnd.randrange(1, 60)
        fetched = None if rnd.random() < 0.05 else base + dt.timedelta(hours=rnd.randrange(5))
        author = None if rnd.random() < 0.3 else f"t2_a{rnd.randrange(4)}"
        rows.append((rid, "comment", base, fetched, author, f"t5_c{rnd.randrange(3)}"))
    df = spark.createDataFrame(
        rows, "activity_id long, kind string, ts timestamp, retrieved_at timestamp, author_id string, community_id string"
    )
    got = {r.activity_id: tuple(r) for r in earliest_copies(df).collect()}

    # Stable sorts, last key first: community ascending, author id descending
    # (missing last), fetch time ascending (missing last); the first copy wins.
    ordered = sorted(rows, key=lambda r: r[5])
    ordered = sorted(ordered, key=lambda r: (r[4] is not None, r[4] or ""), reverse=True)
    ordered = sorted(ordered, key=lambda r: (r[3] is None, r[3] or base))
    want = {}
    for r in ordered:
        want.setdefault(r[0], r)
    assert got == want
