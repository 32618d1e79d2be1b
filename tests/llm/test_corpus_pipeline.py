"""The pipeline: every stage's decisions take effect and clean documents stay."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_on_made_up_rows(spark, scratch):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    item = spark.read.parquet(f"{data_dir('sf0.01')}/benchmark.parquet").orderBy("item_id").first().text
    words = np.random.default_rng(4).permutation(sorted({w for r in docs.where("lang = 'en'").limit(50).collect() for w in r.text.split()}))
    plain, other = " ".join(words[:150]), " ".join(words[150:300])
    near = plain.replace(words[70], "changed", 1)
    extra = [(-1, None), (-2, "12 ... 34"), (-3, plain), (-4, plain), (-5, near), (-6, f"{' '.join(words[300:450])} {item}"), (-7, other)]
    rows = docs.unionByName(spark.createDataFrame([(i, t, None, "new", 0) for i, t in extra], docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, data_dir("sf0.01"))
        assert name == "packing" or rows.columns == docs.columns
        rows.write.parquet(path := f"{scratch}/{name}")
        rows = spark.read.parquet(path)
        kept[name] = {r.doc_id for r in rows.select("doc_id").where("doc_id < 0").collect()}
    assert list(kept.values()) == [{-3, -4, -5, -6, -7}, {-3, -5, -6, -7}, {-5, -6, -7}, {-5, -7}, {-5, -7}]


def test_clean_documents_stay(spark):
    """Only copies, near copies, documents without words and those with benchmark passages go."""
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    kept = {name: None for name, _ in corpus_pipeline.STAGES[:-1]}
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, data_dir("sf0.001"))
        kept[name] = rows.count()
    texts = [r.text for r in docs.collect()]
    assert kept["language"] >= sum(any(c.isalpha() for c in t or "") for t in texts) * 0.99
    assert kept["exact copies"] >= len({t for t in texts if t}) * 0.99
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).select("doc_id").distinct().count() == kept["contamination"]


def test_odd_corpora(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    folder = data_dir("sf0.01")
    unlabelled = docs.limit(200).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_identified(spark, unlabelled, folder).count() == 200

    # Made-up rows: a text in three languages, and a repeated id with another text.
    parts = [docs.where(f"lang = '{k}' AND length(text) > 400").orderBy("doc_id").first().text[:400] for k in ("en", "de", "fr")]
    mixed = spark.createDataFrame([(-1, "\n".join(parts), None, "new", 0)], docs.schema)
    assert corpus_pipeline.keep_identified(spark, docs.unionByName(mixed), folder).where("doc_id = -1").count() == 1
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(1, long), (2, long.replace("w70", "x")), (2, "another text"), (3, None), (None, long.replace("w90", "y"))]
    repeated = spark.createDataFrame([(i, t, None, "new", 0) for i, t in rows], docs.schema)
    got = corpus_pipeline.keep_dissimilar(spark, repeated, folder).collect()
    assert len(got) == 3 and {(r.doc_id, r.text) for r in got} >= {(2, "another text"), (3, None)}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
