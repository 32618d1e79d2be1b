"""Packing documents into training sequences of bounded length with little padding.

A document's full windows become sequences at once. The remainders of a few
hundred documents at a time are dealt into near-equal windows by multiway
differencing, so a window rarely has to cut a remainder and hardly any room is
left over. All of it happens where the documents lie; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.llm.differencing import fill
from countypulse.llm.tokens import text_encoder, tokenizer_definition

PIECES = "doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
GROUP = 256


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text and cut it into pieces of sequences.

    One row per piece: the document, the piece's first id within it, its length
    and ids (little-endian unsigned 32-bit), the document's number of ids with
    the closing ``end_id``, and the piece's sequence and place in it. Sequences
    hold at most ``capacity`` ids without gaps. Null and empty texts hold the
    end id alone, repeated rows are packed again, a null id stays null, and an
    empty table gives no rows. Other columns are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = text_encoder(definition.value), TaskContext.get().partitionId() << 40
        rest: list[tuple[int | None, int, np.ndarray]] = []
        for batch in batches:
            for row, ids, offsets in encoder.encode(batch.column("text"), end_id):
                doc_ids, ids = batch.column("id")[row : row + len(offsets) - 1], ids.astype("<u4")
                sizes = np.diff(offsets)
                windows = sizes // capacity
                if total := int(windows.sum()):
                    doc = np.repeat(np.arange(len(sizes)), windows)
                    start = (np.arange(total) - np.repeat(np.cumsum(windows) - windows, windows)) * capacity
                    yield _full(doc_ids.take(pa.array(doc)), start, ids, offsets[doc], sizes[doc], sequence, capacity)
                    sequence += total
                for k in np.flatnonzero(sizes % capacity).tolist():
                    rest.append((doc_ids[k].as_py(), int(sizes[k]), ids[offsets[k] + windows[k] * capacity : offsets[k + 1]].copy()))
                    if len(rest) == GROUP:
                        yield (out := _dealt(rest, sequence, capacity))
                        sequence, rest = out.column("sequence_id")[-1].as_py() + 1, []
        if rest:
            yield _dealt(rest, sequence, capacity)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(pack, PIECES)


def _batch(doc_ids: pa.Array, start, length, tokens: pa.Array, doc_tokens, sequence, offset) -> pa.RecordBatch:
    numbers = [pa.array(np.asarray(x, np.int64)) for x in (start, length, doc_tokens, sequence, offset)]
    return pa.RecordBatch.from_arrays(
        [doc_ids, *numbers[:2], tokens, *numbers[2:]], ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    )


def _full(doc_ids: pa.Array, start: np.ndarray, ids: np.ndarray, first: np.ndarray, doc_tokens: np.ndarray, sequence: int, capacity: int) -> pa.RecordBatch:
    n = len(start)
    tokens = ids[(first + start)[:, None] + np.arange(capacity)]
    bounds = pa.py_buffer((np.arange(n + 1) * capacity * 4).astype(np.int32).tobytes())
    binary = pa.Array.from_buffers(pa.binary(), n, [None, bounds, pa.py_buffer(tokens.tobytes())])
    return _batch(doc_ids, start, np.full(n, capacity), binary, doc_tokens, sequence + np.arange(n), np.zeros(n))


def _dealt(rest: list[tuple[int | None, int, np.ndarray]], sequence: int, capacity: int) -> pa.RecordBatch:
    pieces = sorted(fill(np.array([len(x[2]) for x in rest]), capacity), key=lambda p: p[3:])
    item, start, length, part, offset = (np.array(x) for x in zip(*pieces, strict=True))
    tokens = pa.array([rest[i][2][s : s + n].tobytes() for i, s, n, _, _ in pieces], pa.binary())
    sizes = np.array([x[1] for x in rest])
    before = sizes - np.array([len(x[2]) for x in rest])
    doc_ids = pa.array([rest[i][0] for i in item], pa.int64())
    return _batch(doc_ids, before[item] + start, length, tokens, sizes[item], sequence + part, offset)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 ids; one row per piece with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
