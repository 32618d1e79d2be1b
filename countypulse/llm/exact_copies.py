"""Exact copies: texts equal byte for byte, found by a 128-bit content hash.

Texts are grouped by their hash together with the text itself, so unequal texts
that share a hash stay apart. Every task first merges the copies that it has
read, so a text that makes up a large part of the table is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def mark_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest (or ``largest``) id stays. Null
    counts as the empty text. Rows that repeat an id and its text are copies of
    one another and share their verdict; a null id stays only if the text has no
    other. An empty table gives no rows. Other columns are not read.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), _text(text_col).alias("text")).withColumn("hash", F.unhex(F.md5("text")))
    groups = rows.groupBy("hash", "text").agg(pick("id").alias("keep_id"), F.count("*").alias("n")).where("n > 1")
    # The SHA-256 stands for the text from here on: within a content hash it tells verified texts apart.
    groups = groups.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "n")
    marked = rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256")).join(groups, ["hash", "text_sha256"], "left")
    keep_id = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return marked.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of ``docs`` for each distinct text, with the smallest (or ``largest``) id.

    Null counts as the empty text. Where rows repeat both id and text, one of them stays.
    """
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    order = F.struct(F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull(), F.col(id_col))
    others = F.struct(*(F.col(f"`{c}`") if c != text_col else F.col(c).isNull().alias(c) for c in docs.columns))
    rows = docs.select(F.unhex(F.md5(_text(text_col))).alias("hash"), _text(text_col).alias("text"), others.alias("others"), order.alias("order"))
    one = rows.groupBy("hash", "text").agg(pick("others", "order").alias("others"))
    text = F.when(~F.col("others")[text_col], F.col("text")).alias(text_col)
    return one.select(*(text if c == text_col else F.col("others")[c].alias(c) for c in docs.columns))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all documents; the largest id of each text stays."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")


#: The same result over the documents table.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
