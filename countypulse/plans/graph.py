"""Space-time graph datasets over county-day nodes.

Counties are the distinct padded FIPS codes of the crosswalk, numbered from
0 in code order (position p). With D days from ``start`` to ``end``
inclusive, the node of county p on day offset t is ``p * D + t``, so node ids
are arithmetic and no id map is ever collected. Node features are six
mobility measures; targets are reported confirmed cases and deaths. Spatial
edges tie adjacent counties on the same day; temporal edges tie a county's
day to its next days. Edge lists grow as (county pairs) x D and are produced
by a bounded ``explode(sequence(...))`` per pair, never by a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countypulse.functions.columns import pad_fips
from countypulse.functions.periods import week_of, week_year
from countypulse.operators.ordering import dense_index
from countypulse.plans.panel_reports import county_week_counts
from countypulse.plans.series import county_index, feature_vector
from countypulse.session import cut_lineage
from countypulse.sources.reports import county_rows
from countypulse.sources.tables import MEASURE_COLUMNS, Tables

START = "2020-04-12"
END = "2020-12-31"
N_FEATURES = len(MEASURE_COLUMNS)


def day_count(start: str, end: str) -> int:
    """Number of days from ``start`` to ``end``, both included."""
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def node_grid(codes: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """One node per county code and day: ``node_id, fips, p, t, date``.

    ``codes`` is the county index (``fips``, ``row``) of :func:`county_index`;
    jobs build it once and share it between nodes and edges.
    """
    d = day_count(start, end)
    idx = codes.withColumnRenamed("row", "p")
    return (
        idx.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(d - 1))))
        .withColumn("node_id", (F.col("p") * d + F.col("t")).cast("long"))
        .withColumn("date", F.date_add(F.to_date(F.lit(start)), F.col("t")))
    )


def node_features(nodes: DataFrame, mobility: DataFrame) -> DataFrame:
    """Nodes with their six-measure feature vector; repeats take each measure's greatest value."""
    m = mobility.select(pad_fips("census_fips_code").alias("fips"), "date", feature_vector().alias("f"))
    per = m.filter(F.col("fips").isNotNull()).groupBy("fips", "date").agg(
        *[F.max(F.col("f")[i]).alias(f"_f{i}") for i in range(N_FEATURES)]
    )
    zero = F.lit(0.0)
    return nodes.join(per, ["fips", "date"], "left").withColumn(
        "features", F.array(*[F.coalesce(F.col(f"_f{i}"), zero) for i in range(N_FEATURES)])
    ).drop(*[f"_f{i}" for i in range(N_FEATURES)])


def node_targets(nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Nodes with reported confirmed cases and deaths, 0 when no report row matches."""
    daily = county_rows(reports).withColumnRenamed("report_date", "date")
    return nodes.join(daily, ["fips", "date"], "left").withColumn(
        "confirmed", F.coalesce("confirmed", F.lit(0)).cast("long")
    ).withColumn("deaths", F.coalesce("deaths", F.lit(0)).cast("long"))


def graph_nodes(t: Tables, start: str = START, end: str = END) -> DataFrame:
    nodes = node_grid(county_index(t.county), start, end)
    return node_targets(node_features(nodes, t.mobility), t.case_reports).select(
        "node_id", "fips", "date", "features", "confirmed", "deaths"
    )


def spacetime_graph_build(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """County-day nodes with mobility features and case targets."""
    return graph_nodes(Tables(spark, data_dir), start, end)


def write_spacetime_graph(
    spark: SparkSession, data_dir: str, out_dir: str, start: str = START, end: str = END
) -> None:
    """Write nodes and both edge kinds, aligned by node id, as one graph dataset."""
    t = Tables(spark, data_dir)
    graph_nodes(t, start, end).write.mode("overwrite").parquet(f"{out_dir}/nodes")
    codes = county_index(t.county)
    edges = spatial(codes, t.adjacency, start, end).unionByName(temporal(codes, start, end))
    edges.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/edges")


def adjacent_pairs(adjacency: DataFrame) -> DataFrame:
    """Padded (fips, neighbor_fips) pairs of the adjacency list; rows with a missing code dropped."""
    return adjacency.select(
        pad_fips("fipscounty").alias("fips"), pad_fips("fipsneighbor").alias("neighbor_fips")
    ).filter(F.col("fips").isNotNull() & F.col("neighbor_fips").isNotNull())


def county_pairs(codes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Distinct (pa, pb) county positions that are adjacent, both directions, self-pairs kept."""
    idx = codes
    pairs = adjacent_pairs(adjacency)
    both = pairs.select(F.col("fips").alias("a"), F.col("neighbor_fips").alias("b")).unionByName(
        pairs.select(F.col("neighbor_fips").alias("a"), F.col("fips").alias("b"))
    )
    pa = idx.select(F.col("fips").alias("a"), F.col("row").alias("pa"))
    pb = idx.select(F.col("fips").alias("b"), F.col("row").alias("pb"))
    return both.join(pa, "a").join(pb, "b").select("pa", "pb").distinct()


def spatial(codes: DataFrame, adjacency: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Distinct same-day edges between adjacent county nodes, both directions."""
    d = day_count(start, end)
    return county_pairs(codes, adjacency).withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(d - 1)))).select(
        (F.col("pa") * d + F.col("t")).cast("long").alias("src"),
        (F.col("pb") * d + F.col("t")).cast("long").alias("dst"),
        F.lit("spatial").alias("kind"),
    )


def spatial_edges(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Same-day spatial edges between adjacent counties, both ways, each once."""
    t = Tables(spark, data_dir)
    return spatial(county_index(t.county), t.adjacency, start, end)


def temporal(
    codes: DataFrame,
    start: str = START,
    end: str = END,
    window: int = 5,
    directed: bool = False,
    include_tail: bool = False,
) -> DataFrame:
    """Edges from each county-day to the same county's next ``window`` days.

    Without ``include_tail`` only days with a full window ahead start edges.
    Pure id arithmetic per county: no join.
    """
    d = day_count(start, end)
    last_start = d - 1 if include_tail else d - 1 - window
    if last_start < 0:
        codes, last_start = codes.limit(0), 0
    starts = codes.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(last_start))))
    fwd = (
        starts.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(window))))
        .filter(F.col("t") + F.col("k") <= d - 1)
        .select(
            (F.col("row") * d + F.col("t")).cast("long").alias("src"),
            (F.col("row") * d + F.col("t") + F.col("k")).cast("long").alias("dst"),
        )
    )
    edges = fwd if directed else fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return edges.withColumn("kind", F.lit("temporal"))


def temporal_edges(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    window: int = 5,
    directed: bool = False,
    include_tail: bool = False,
) -> DataFrame:
    """Temporal edges within a window of days, both directions by default."""
    codes = county_index(Tables(spark, data_dir).county)
    return temporal(codes, start, end, window, directed, include_tail)


def adjacency_cells(adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, index): boolean cells over a dense index of every code in the list."""
    pairs = adjacent_pairs(adjacency)
    index = dense_index(edge_endpoints(adjacency), ["fips"])
    ri = index.select(F.col("fips"), F.col("idx").alias("row"))
    ci = index.select(F.col("fips").alias("neighbor_fips"), F.col("idx").alias("col"))
    cells = pairs.join(ri, "fips").join(ci, "neighbor_fips").select("row", "col").distinct()
    return cells.withColumn("value", F.lit(True)), index


def adjacency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean county adjacency as sparse (row, col, value) cells."""
    cells, _ = adjacency_cells(Tables(spark, data_dir).adjacency)
    return cells


def write_adjacency_matrix(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cells, the code index (idx, fips) and the matrix shape."""
    cells, index = adjacency_cells(Tables(spark, data_dir).adjacency)
    index.select("idx", "fips").write.mode("overwrite").parquet(f"{out_dir}/index")
    cells.write.mode("overwrite").parquet(f"{out_dir}/cells")
    index.agg(F.count(F.lit(1)).alias("rows")).withColumn("cols", F.col("rows")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/shape")


def spread(edges: DataFrame, states: DataFrame) -> DataFrame:
    """Per source node, the sum over its edges of ``h(dst) / sqrt(deg(src) * deg(dst))``.

    ``states`` holds ``node_id`` and a fixed-length ``features`` array;
    degrees count distinct outgoing edges. Sums are taken per vector
    position as scalar aggregates, so no array is ever collected.
    """
    e = edges.select("src", "dst").distinct()
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    h = states.select(F.col("node_id").alias("dst"), "features")
    w = (
        e.join(deg, "src")
        .join(deg.select(F.col("src").alias("dst"), F.col("deg").alias("deg_dst")), "dst")
        .join(h, "dst")
        .withColumn("w", F.lit(1.0) / F.sqrt(F.col("deg").cast("double") * F.col("deg_dst")))
    )
    return w.groupBy(F.col("src").alias("node_id")).agg(
        *[F.sum(F.col("features")[i] * F.col("w")).alias(f"_m{i}") for i in range(N_FEATURES)]
    )


def spatial_spread(pairs: DataFrame, nodes: DataFrame, d: int) -> DataFrame:
    """Degree-normalised neighbour sums on the same-day spatial graph, from county pairs.

    A node's degree is its county's number of distinct neighbours, the same
    on every day, so weights ``1 / sqrt(deg(a) * deg(b))`` are computed once
    per county pair and applied to the neighbours' daily features; node-level
    edges are never materialised. ``nodes`` holds ``p``, ``t`` and
    ``features``; the result holds ``node_id`` and ``_m0``.. sums.
    """
    deg = pairs.groupBy("pa").agg(F.count(F.lit(1)).alias("deg"))
    weights = (
        pairs.join(deg, "pa")
        .join(deg.select(F.col("pa").alias("pb"), F.col("deg").alias("deg_b")), "pb")
        .select("pa", "pb", (F.lit(1.0) / F.sqrt(F.col("deg").cast("double") * F.col("deg_b"))).alias("w"))
    )
    h = nodes.select(F.col("p").alias("pb"), "t", "features")
    return (
        weights.join(h, "pb")
        .groupBy((F.col("pa") * d + F.col("t")).cast("long").alias("node_id"))
        .agg(*[F.sum(F.col("features")[i] * F.col("w")).alias(f"_m{i}") for i in range(N_FEATURES)])
    )


def neighbor_sum(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Degree-normalised sum of same-day neighbours' features for every node (zeros if none)."""
    t = Tables(spark, data_dir)
    # Nodes are bounded by counties x days; materialise them once for both uses.
    codes = county_index(t.county)
    nodes = cut_lineage(node_features(node_grid(codes, start, end), t.mobility))
    sums = spatial_spread(county_pairs(codes, t.adjacency), nodes, day_count(start, end))
    return nodes.select("node_id").join(sums, "node_id", "left").select(
        "node_id",
        F.array(*[F.coalesce(F.col(f"_m{i}"), F.lit(0.0)) for i in range(N_FEATURES)]).alias("message"),
    )


def history(nodes: DataFrame, d: int = 7) -> DataFrame:
    """Each node's previous ``d`` feature vectors of the same county, newest first.

    A window per county ordered by day; its size is the number of days, which
    does not grow with the data.
    """
    w = Window.partitionBy("fips").orderBy("t")
    return nodes.select(
        "node_id", F.array(*[F.lag("features", k).over(w) for k in range(1, d + 1)]).alias("history")
    )


def history_window(spark: SparkSession, data_dir: str, d: int = 7, start: str = START, end: str = END) -> DataFrame:
    """Each county-day node's ``d`` previous feature states, most recent first."""
    t = Tables(spark, data_dir)
    return history(node_features(node_grid(county_index(t.county), start, end), t.mobility), d)


def messages(counts: DataFrame, community: DataFrame, weight=F.log1p) -> DataFrame:
    """Per county and week, the sum of visited communities' embeddings scaled by ``weight(count)``.

    Embeddings are exploded by position and summed per (county, week,
    position); the rebuilt vector per county-week has the embedding's length.
    """
    vec = community.filter(F.col("topic_vec").isNotNull()).select("community_id", "topic_vec")
    parts = (
        counts.join(vec, "community_id")
        .select("county_id", "year", "week", weight(F.col("links").cast("double")).alias("w"),
                F.posexplode("topic_vec").alias("pos", "v"))
        .groupBy("county_id", "year", "week", "pos")
        .agg(F.sum(F.col("w") * F.col("v")).alias("v"))
    )
    return parts.groupBy("county_id", "year", "week").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda s: s["v"]).alias("message")
    )


def community_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and week, the log(1 + links)-weighted sum of visited communities' embeddings."""
    t = Tables(spark, data_dir)
    return messages(county_week_counts(t.residents, t.links, t.community), t.community)


def model_inputs(spark: SparkSession, data_dir: str, d: int = 7, start: str = START, end: str = END) -> DataFrame:
    """One input vector per node: own features, neighbour sum, community message and history.

    The community message is that of the node's county (all crosswalk rows
    with the node's FIPS code, summed) for the collection week holding the
    node's day; missing parts are zeros, so every vector has the same length.
    """
    t = Tables(spark, data_dir)
    # Nodes are bounded by counties x days; materialise them once for the three uses.
    codes = county_index(t.county)
    nodes = cut_lineage(node_features(node_grid(codes, start, end), t.mobility))
    own = nodes.select("node_id", "fips", "date", "features")
    spatial_sum = spatial_spread(county_pairs(codes, t.adjacency), nodes, day_count(start, end))
    hist = history(nodes, d)
    msg = messages(county_week_counts(t.residents, t.links, t.community), t.community)
    dims = t.community.filter(F.col("topic_vec").isNotNull()).agg(F.max(F.size("topic_vec"))).scalar()
    codes = t.county.select("county_id", pad_fips("fips").alias("fips")).filter(F.col("fips").isNotNull())
    per_fips = (
        msg.join(codes, "county_id")
        .select("fips", "year", "week", F.posexplode("message").alias("pos", "v"))
        .groupBy("fips", "year", "week", "pos").agg(F.sum("v").alias("v"))
        .groupBy("fips", "year", "week")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda s: s["v"]).alias("message"))
    )
    zeros6 = F.array_repeat(F.lit(0.0), N_FEATURES)
    zero_msg = F.array_repeat(F.lit(0.0), F.coalesce(dims, F.lit(0)).cast("int"))
    flat_hist = F.flatten(F.transform("history", lambda h: F.coalesce(h, zeros6)))
    return (
        own.withColumn("year", week_year("date").cast("int")).withColumn("week", week_of("date"))
        .join(per_fips, ["fips", "year", "week"], "left")
        .join(spatial_sum, "node_id", "left")
        .join(hist, "node_id")
        .select(
            "node_id",
            F.concat(
                "features",
                F.array(*[F.coalesce(F.col(f"_m{i}"), F.lit(0.0)) for i in range(N_FEATURES)]),
                F.coalesce("message", zero_msg),
                flat_hist,
            ).alias("inputs"),
        )
    )


NODES_SQL = """
idx AS (
  SELECT fips, (row_number() OVER (ORDER BY fips) - 1) AS p
  FROM (SELECT DISTINCT {pad_fips} AS fips FROM county) WHERE fips IS NOT NULL
),
nodes AS (
  SELECT idx.fips, idx.p, g.t, (idx.p * 264 + g.t)::BIGINT AS node_id,
         (DATE '2020-04-12' + g.t::INTEGER) AS date
  FROM idx, (SELECT unnest(range(0, 264)) AS t) g
),
mob AS (
  SELECT {pad_mob} AS fips, date, {maxes}
  FROM mobility WHERE {pad_mob} IS NOT NULL GROUP BY 1, 2
),
feat AS (
  SELECT n.*, [{coalesced}]::DOUBLE[] AS features FROM nodes n LEFT JOIN mob USING (fips, date)
)
"""


def _nodes_sql() -> str:
    from countypulse.plans.series import PAD_SQL

    return NODES_SQL.format(
        pad_fips=PAD_SQL.format(x="fips"),
        pad_mob=PAD_SQL.format(x="census_fips_code"),
        maxes=", ".join(f"max(coalesce({c}, 0) / 100.0) AS f{i}" for i, c in enumerate(MEASURE_COLUMNS)),
        coalesced=", ".join(f"coalesce(f{i}, 0.0)" for i in range(N_FEATURES)),
    )


def _reports_sql() -> str:
    from countypulse.plans.series import PAD_SQL, REPORT_DATE_SQL

    return f"""
rep AS (
  SELECT fips, report_date AS date, max(coalesce(confirmed, 0)) AS confirmed, max(coalesce(deaths, 0)) AS deaths
  FROM (SELECT {REPORT_DATE_SQL} AS report_date, {PAD_SQL.format(x='fips')} AS fips, confirmed, deaths
        FROM case_reports) WHERE length(fips) = 5 GROUP BY 1, 2
)
"""


SPACETIME_GRAPH_BUILD_SQL = "WITH " + _nodes_sql() + "," + _reports_sql() + """
SELECT f.node_id, f.fips, f.date, f.features, coalesce(r.confirmed, 0)::BIGINT AS confirmed,
       coalesce(r.deaths, 0)::BIGINT AS deaths
FROM feat f LEFT JOIN rep r USING (fips, date)
ORDER BY 1
"""


def _spatial_sql() -> str:
    from countypulse.plans.series import PAD_SQL

    return f"""
pairs AS (
  SELECT {PAD_SQL.format(x='fipscounty')} AS a, {PAD_SQL.format(x='fipsneighbor')} AS b FROM adjacency
),
both_ways AS (SELECT a, b FROM pairs UNION SELECT b AS a, a AS b FROM pairs),
cp AS (
  SELECT DISTINCT ia.p AS pa, ib.p AS pb FROM both_ways
  JOIN idx ia ON ia.fips = both_ways.a JOIN idx ib ON ib.fips = both_ways.b
),
sp AS (
  SELECT (pa * 264 + t)::BIGINT AS src, (pb * 264 + t)::BIGINT AS dst
  FROM cp, (SELECT unnest(range(0, 264)) AS t) g
)
"""


SPATIAL_EDGES_SQL = "WITH " + _nodes_sql() + "," + _spatial_sql() + """
SELECT src, dst, 'spatial' AS kind FROM sp ORDER BY 1, 2
"""

TEMPORAL_EDGES_SQL = "WITH " + _nodes_sql() + """,
fwd AS (
  SELECT (p * 264 + t)::BIGINT AS src, (p * 264 + t + k)::BIGINT AS dst
  FROM idx, (SELECT unnest(range(0, 264 - 5)) AS t) g, (SELECT unnest(range(1, 6)) AS k) w
)
SELECT src, dst, 'temporal' AS kind FROM fwd
UNION ALL
SELECT dst AS src, src AS dst, 'temporal' AS kind FROM fwd
ORDER BY 1, 2
"""


def _adjacency_sql() -> str:
    from countypulse.plans.series import PAD_SQL

    return f"""
WITH pairs AS (
  SELECT {PAD_SQL.format(x='fipscounty')} AS a, {PAD_SQL.format(x='fipsneighbor')} AS b FROM adjacency
),
ok AS (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
codes AS (SELECT a AS fips FROM ok UNION SELECT b FROM ok),
idx AS (SELECT fips, (row_number() OVER (ORDER BY fips) - 1)::BIGINT AS i FROM codes)
SELECT DISTINCT ra.i AS row, rb.i AS col, true AS value
FROM ok JOIN idx ra ON ra.fips = ok.a JOIN idx rb ON rb.fips = ok.b
ORDER BY 1, 2
"""


ADJACENCY_MATRIX_SQL = _adjacency_sql()

NEIGHBOR_SUM_SQL = "WITH " + _nodes_sql() + "," + _spatial_sql() + """,
deg AS (SELECT src, count(*) AS deg FROM sp GROUP BY 1),
w AS (
  SELECT sp.src, f.features, 1.0 / sqrt(ds.deg::DOUBLE * dd.deg) AS w
  FROM sp JOIN deg ds ON ds.src = sp.src JOIN deg dd ON dd.src = sp.dst JOIN feat f ON f.node_id = sp.dst
),
m AS (
  SELECT src AS node_id, """ + ", ".join(f"sum(features[{i + 1}] * w) AS m{i}" for i in range(N_FEATURES)) + """
  FROM w GROUP BY 1
)
SELECT f.node_id, [""" + ", ".join(f"coalesce(m.m{i}, 0.0)" for i in range(N_FEATURES)) + """]::DOUBLE[] AS message
FROM feat f LEFT JOIN m USING (node_id)
ORDER BY 1
"""

HISTORY_WINDOW_SQL = "WITH " + _nodes_sql() + """
SELECT node_id, [""" + ", ".join(
    f"lag(features, {k}) OVER (PARTITION BY fips ORDER BY t)" for k in range(1, 8)
) + """] AS history
FROM feat ORDER BY 1
"""

COMMUNITY_MESSAGES_SQL = """
WITH counts AS (
  SELECT c.county_id, r.year, r.period AS week, l.community_id, count(*) AS links
  FROM links l
  JOIN residents r ON l.resident_id = r.resident_id AND l.year = r.year AND l.period = r.period
  JOIN community c ON c.community_id = r.home_id
  WHERE l.grain = 'week' AND r.grain = 'week' AND c.county_id IS NOT NULL AND l.community_id <> r.home_id
  GROUP BY ALL
),
parts AS (
  SELECT counts.county_id, counts.year, counts.week, ln(1 + counts.links) AS w,
         unnest(v.topic_vec) AS x, generate_subscripts(v.topic_vec, 1) AS pos
  FROM counts JOIN community v ON v.community_id = counts.community_id
  WHERE v.topic_vec IS NOT NULL
),
sums AS (SELECT county_id, year, week, pos, sum(w * x) AS s FROM parts GROUP BY ALL)
SELECT county_id::BIGINT AS county_id, year::INTEGER AS year, week::INTEGER AS week,
       list(s ORDER BY pos) AS message
FROM sums GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""


def edge_endpoints(adjacency: DataFrame) -> DataFrame:
    """Distinct padded codes appearing at either end of the adjacency list: ``fips``."""
    ends = F.explode(F.array(pad_fips("fipscounty"), pad_fips("fipsneighbor"))).alias("fips")
    return adjacency.select(ends).dropna().distinct()
