"""Language identification of documents from the languages of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from countypulse.llm.crf import LanguageModel, train
from countypulse.llm.shared import id_schema

UNKNOWN = "und"
#: The training sample: so many texts per language, none longer than this many characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 120, 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed quarter by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on a bounded sample of labelled documents that are not held out.

    Each language gives up to ``SAMPLE_TEXTS`` texts of at most ``SAMPLE_CHARS``
    characters, chosen by a hash of the id. Rows without an id, text or language
    teach nothing; without any labelled row the model knows no language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.dropna().where(~held_out(F.col("id")) & (F.length("text") <= SAMPLE_CHARS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "text")
    sample = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    return train(sorted((r.text, r.lang) for r in sample.select("text", "lang").collect()))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` and ``certainty``.

    The prediction is the language with the largest mean probability over all
    words of the whole text, and the score is that mean. The certainty is the
    mean probability of each word's own best language, so a clear text in
    several languages has a high one. Of equal languages the first by name wins.
    A text that is null or has no letter gets ``und`` and 0, as all texts do if
    the model knows no language. Repeated rows are judged again; an empty table
    gives no rows. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.when(letters, F.col(text_col)).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            if not known.languages:
                none = [pa.array([UNKNOWN] * batch.num_rows), *[pa.array(np.zeros(batch.num_rows))] * 2]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *none], ["id", "lang_pred", "score", "certainty"])
                continue
            for row, _, _, bounds, each in known.label_words(batch.column("text")):
                sums = np.concatenate([np.zeros((1, len(known.languages))), np.cumsum(each, axis=0, dtype=np.float64)])
                words = np.diff(bounds)
                sure = np.r_[0, np.cumsum(each.max(axis=1), dtype=np.float64)]
                certainty = np.clip((sure[bounds[1:]] - sure[bounds[:-1]]) / np.maximum(words, 1), 0, 1)
                mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(words, 1)[:, None]
                best = mean.argmax(axis=1)
                names = pa.array([known.languages[b] if n else UNKNOWN for b, n in zip(best, words, strict=True)])
                score = np.clip(mean[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(words)), names, pa.array(score), pa.array(certainty)], ["id", "lang_pred", "score", "certainty"])

    return rows.mapInArrow(judge, id_schema(docs, id_col, "lang_pred string, score double, certainty double")).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
