"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage
before has kept. Stages that filter return whole rows with unchanged columns;
the last returns the pieces of sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.llm.contamination import find_contamination
from countypulse.llm.exact_copies import drop_copies
from countypulse.llm.language import UNKNOWN, fit_languages, identify_languages
from countypulse.llm.near_duplicates import near_duplicate_classes
from countypulse.llm.packing import pack_documents
from countypulse.llm.shared import stored

#: Mean probability of its words' languages below which a document counts as no clear text.
MIN_CERTAINTY = 0.5


def _with_rows(docs: DataFrame) -> DataFrame:
    """Texts with the whole row beside them, which operators hand through as an id."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; learns from the labelled ones.

    A clear text in several languages stays. Null and empty texts go. Repeated
    rows are judged one by one. Without any labelled document there is no
    language to recognise, and all rows stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    judged = identify_languages(_with_rows(docs), model, id_col="row")
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= MIN_CERTAINTY)).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the largest id, of every text; all null texts are one."""
    return drop_copies(docs, keep="largest")


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate class.

    Rows are told apart by id and text, so a repeated id drops no other text.
    Rows equal in both are all kept; the stage before leaves none. Texts without
    words, null ones included, stay.
    """
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    others = near_duplicate_classes(keyed, id_col="_key").where("_key != class_id").select("_key")
    return keyed.join(others, "_key", "left_anti").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null texts hold none."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(_with_rows(docs), benchmark, id_col="row").where("n_hit = 0").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 1024 ids; a null text is its end mark alone."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language", keep_identified),
    ("exact copies", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("contamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
