"""Token id files: grammar-compressed shards in document order, with random access.

A store is a folder of Parquet files. Each row is a shard of whole documents in
ascending id order and holds

* ``part``, ``shard``: its place; parts follow one another, shards do within one,
* ``doc_ids`` and ``lengths``: the documents and their numbers of ids,
* ``symbols``: the ids with frequent pairs replaced by rules, as little-endian
  unsigned 32-bit integers,
* ``rules``: each rule's two symbols, and ``expansions``: how many ids it stands
  for, so that any range of ids can be found without decoding what lies before,
* ``n_tokens``: how many ids the shard holds, and ``before``: how many the
  part's earlier shards hold.

Rule ``k`` is written as ``FIRST_RULE + k``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from countypulse.llm.grammar import compress, expand, expansion_lengths
from countypulse.llm.shared import shared_folder
from countypulse.llm.tokens import text_encoder, tokenizer_definition

FIRST_RULE = 1 << 20
SHARD = "part int, shard int, doc_ids array<bigint>, lengths array<bigint>, symbols binary, rules binary, expansions binary, n_tokens bigint, before bigint"


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = 1 << 20) -> None:
    """Encode every text with a tokenizer file and write the ids to ``path``.

    ``end_id`` closes each document. Null and empty texts hold that id alone.
    Rows with equal ids all stay, ordered by text; a null id comes first. An
    empty table gives an empty store. Other columns are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, before = text_encoder(definition.value), TaskContext.get().partitionId(), 0, 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        for batch in batches:
            ids = batch.column("id").to_pylist()
            for row, tokens, offsets in encoder.encode(batch.column("text"), end_id):
                held.append((ids[row : row + len(offsets) - 1], np.diff(offsets), tokens))
                if sum(len(x[2]) for x in held) >= shard_tokens:
                    yield _shard(part, number, before, held)
                    before += sum(len(x[2]) for x in held)
                    held, number = [], number + 1
        if held:
            yield _shard(part, number, before, held)

    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(shards, SHARD).write.parquet(path)


def _shard(part: int, number: int, before: int, held: list[tuple[list, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    tokens = np.concatenate([x[2] for x in held])
    symbols, rules = compress(tokens, FIRST_RULE)
    row = {
        "part": part, "shard": number, "doc_ids": [i for x in held for i in x[0]], "lengths": np.concatenate([x[1] for x in held]).tolist(),
        "symbols": symbols.astype("<u4").tobytes(), "rules": rules.astype("<u4").tobytes(),
        "expansions": expansion_lengths(rules, FIRST_RULE).astype("<u4").tobytes(), "n_tokens": len(tokens), "before": before,
    }
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))


def decode_shard(symbols: bytes, rules: bytes, expansions: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, counted from its first id."""
    lengths = np.frombuffer(expansions, "<u4").astype(np.int64)
    return expand(np.frombuffer(symbols, "<u4"), np.frombuffer(rules, "<u4").reshape(-1, 2), lengths, FIRST_RULE, start, stop)


def _placed_shards(spark: SparkSession, path: str) -> DataFrame:
    """All shards with ``start``, the number of ids before them in the whole store."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One row per written partition, however many documents there are.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before"))


def read_id_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Ids ``start`` to ``stop`` of a store as consecutive pieces: ``start`` and ``tokens``.

    Only shards that touch the range are decoded, and of those only the symbols that do.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                first = max(start - x["start"], 0)
                tokens = decode_shard(x["symbols"], x["rules"], x["expansions"], first, stop - x["start"])
                yield pa.RecordBatch.from_arrays([pa.array([x["start"] + first]), pa.array([tokens.astype("<u4").tobytes()])], ["start", "tokens"])

    touched = _placed_shards(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start) & F.lit(start < stop))
    return touched.select("start", "symbols", "rules", "expansions").mapInArrow(cut, "start bigint, tokens binary")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {n: batch.column(n)[row] for n in batch.schema.names}
                tokens = decode_shard(x["symbols"].as_py(), x["rules"].as_py(), x["expansions"].as_py()).astype("<u4")
                lengths = x["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                for i in range(0, len(lengths), 4096):
                    at = slice(i, i + 4096)
                    bytes_at = np.r_[ends[at][:1] - lengths[at][:1], ends[at]] * 4
                    data = tokens[bytes_at[0] // 4 : bytes_at[-1] // 4]
                    offsets = pa.py_buffer((bytes_at - bytes_at[0]).astype(np.int32).tobytes())
                    binary = pa.Array.from_buffers(pa.binary(), len(lengths[at]), [None, offsets, pa.py_buffer(data.tobytes())])
                    start = pa.array(x["start"].as_py() + ends[at] - lengths[at])
                    yield pa.RecordBatch.from_arrays([x["doc_ids"].values[at], start, pa.array(lengths[at]), binary], ["doc_id", "start", "n_tokens", "tokens"])

    return _placed_shards(spark, path).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a token store and describe each one as read back from it."""
    path = shared_folder(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=1)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
