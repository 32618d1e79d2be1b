"""Near-duplicate documents: weighted five-word shingles at a similarity of 0.8 or more.

1. Each text gets a ProbMinHash signature, cut into bands, and a fingerprint of
   its shingles. Texts with equal fingerprints are one node from then on.
2. Nodes that share a band are a bucket. All members are compared with the one that
   shares bands with most others, which in a group of edited copies is close to the
   original. A large group of copies thus costs one comparison per member and band.
   These look at the signatures first; where they leave room for the similarity, all
   shingles of both texts are counted, which decides the link.
3. Members that are still apart from others of their bucket are compared with all of
   those, block by block and by all their shingles. So every pair that shares a band
   is compared or connected through others.
4. Linked nodes form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from countypulse.llm.arrays import mix, shingles
from countypulse.llm.components import connected_components
from countypulse.llm.prob_minhash import band_keys, may_be_similar, packed, signatures
from countypulse.llm.shared import id_schema, stored

SHINGLE, SIMILARITY = 5, 0.8
#: 20 bands of 6 registers find a pair of similarity 0.8 with a chance of 99.8 %.
BANDS, BAND_SIZE = 20, 6
#: All registers serve the look at the signatures, the bands use the first 120. With 256,
#: few pairs below a similarity of 0.7 go on to the count of their shingles.
REGISTERS = 256
#: Shingles in a block of texts that one task compares with another block.
BLOCK = 250_000


def _fingerprints(keys: np.ndarray, counts: np.ndarray, rows: int) -> list[bytes | None]:
    """128 bits per row that depend on its shingles and their counts alone."""
    shingle = mix((keys & np.uint64((1 << 48) - 1)) * np.uint64(3) + counts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    bounds = np.searchsorted(keys >> np.uint64(48), np.arange(rows + 1).astype(np.uint64))
    halves = []
    for h in (shingle, mix(shingle ^ np.uint64(0xA5A5A5A5))):
        sums = np.r_[np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64)]
        halves.append(sums[bounds[1:]] - sums[bounds[:-1]])
    both = np.stack(halves, axis=1)
    return [both[k].tobytes() if bounds[k] < bounds[k + 1] else None for k in range(rows)]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, n, keys, counts in shingles(batch.column("text"), SHINGLE):
            signature = signatures(keys, counts, n, REGISTERS)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel())) for x in (band_keys(signature[:, : BANDS * BAND_SIZE], BANDS), packed(signature))]
            nodes = pa.array(_fingerprints(keys, counts, n), pa.binary())
            sizes = pa.array(np.bincount((keys >> np.uint64(48)).astype(np.int64), counts, n).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, n), nodes, sizes, *lists], ["id", "node", "size", "bands", "bits"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shingle's repeats count as different members, so set sizes are sums of weights."""
    for batch in batches:
        for _, n, keys, counts in shingles(batch.column("text"), SHINGLE):
            bounds = np.searchsorted(keys >> np.uint64(48), np.arange(n + 1).astype(np.uint64))
            repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            members = np.repeat(keys & np.uint64((1 << 48) - 1), counts) + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            members = (mix(members) >> np.uint64(32)).astype("<u4")
            at = np.r_[0, np.cumsum(counts)][bounds]
            sets = [np.sort(members[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(_fingerprints(keys, counts, n), pa.binary()), pa.array(sets, pa.binary())], ["node", "members"])


def _similar(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (x, y))
                ok = min(len(x), len(y)) >= similarity * max(len(x), len(y))
                both = len(np.intersect1d(x, y, assume_unique=True)) if ok else 0
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def _joining(similarity: float):
    def compare(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        """Compare one block of a bucket with another and link the parts that similar texts lie in, each once."""
        block, (low, high) = cell.column("block").to_numpy(), (k.as_py() for k in key[1:])
        roots = cell.column("root").combine_chunks().dictionary_encode()
        names, root, part = roots.dictionary, roots.indices.to_numpy(), np.arange(len(roots.dictionary))
        sets = [np.frombuffer(v.as_buffer(), "<u4") for v in cell.column("members")]
        size, others, links = np.array([len(x) for x in sets]), np.flatnonzero(block == high), []
        if len(others):
            known, at = np.unique(np.concatenate([sets[k] for k in others]), return_inverse=True)
            starts, own = np.r_[0, np.cumsum(size[others])[:-1]], np.zeros(len(known), np.int32)
        for k in np.flatnonzero(block == low) if len(others) else ():
            now = part[root[others]]
            apart = now != part[root[k]]
            if not apart.any():
                continue
            place = np.minimum(np.searchsorted(known, sets[k]), len(known) - 1)
            place = place[known[place] == sets[k]]
            own[place] = 1
            both = np.add.reduceat(own[at], starts)
            own[place] = 0
            near = np.flatnonzero(apart & (both >= similarity * (size[k] + size[others] - both)))
            joined, first = np.unique(now[near], return_index=True)
            links += [(root[k], root[others[near[i]]]) for i in first]
            part[np.isin(part, joined)] = part[root[k]]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": names.take(pa.array(ends[:, 0])), "b": names.take(pa.array(ends[:, 1]))})

    return compare


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` (smallest id of its class) and ``class_size``.

    Similarity is the weighted Jaccard of five-word shingles without the case of
    A-Z; a shorter text is one shingle. A text without words (null, empty or
    signs only) is a class of its own. Repeated rows are members of one class. A
    row without an id joins a class only through equal shingles. An empty table
    gives no rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = stored(rows.mapInArrow(_sketches, id_schema(docs, id_col, "node binary, size bigint, bands array<bigint>, bits array<bigint>")), "sketches")
    nodes = sketched.where("node IS NOT NULL").groupBy("node").agg(F.min_by(F.struct("id", "size", "bands", "bits"), "id").alias("one"), F.count("*").alias("n"))
    nodes = stored(nodes.select("node", "n", "one.id", "one.size", "one.bands", "one.bits"), "nodes")
    roots = _roots(rows, nodes, similarity)

    rooted = nodes.select("node", "id", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size")).where("class_size > 1")
    found = rooted.join(classes, "root").select("node", "class_id", "class_size")
    return sketched.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def _roots(rows: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Map every node that is linked to a smaller one to the smallest of its class."""
    buckets = nodes.where("id IS NOT NULL").select("node", "id", "size", "bits", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("sharing")).where("sharing > 1")
    reach = F.sum("sharing").over(Window.partitionBy("node"))
    buckets = stored(buckets.join(shared, "band").withColumn("reach", reach).drop("sharing"), "buckets")
    texts = rows.join(buckets.select("id").distinct().hint("merge"), "id", "left_semi")
    sets = stored(texts.mapInArrow(_shingle_sets, "node binary, members binary").dropDuplicates(["node"]), "shingles")

    first = buckets.groupBy("band").agg(F.min_by(F.struct("node", "bits"), F.struct(-F.col("reach"), "id", "node")).alias("one"))
    first = first.select("band", F.col("one.node").alias("first"), F.col("one.bits").alias("first_bits"))
    roots = connected_components(_compare(buckets, first, sets, similarity))
    rest = buckets.join(first, "band").where("node != first").select("band", "node", "size")
    joined = connected_components(_compare_apart(rest, roots, sets, similarity))
    moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("moved")), "root", "left")
    return moved.select("node", F.coalesce("moved", "root").alias("root")).unionByName(joined)


def _compare(buckets: DataFrame, first: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all members of each bucket with its first one and return the similar pairs."""
    met = buckets.join(first, "band").where((F.col("node") != F.col("first")) & may_be_similar(F.col("bits"), F.col("first_bits"), REGISTERS, similarity))
    pairs = stored(met.select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b")).distinct(), "pairs")
    x, y = (sets.select(F.col("node").alias(c), F.col("members").alias(m)) for c, m in (("a", "x"), ("b", "y")))
    similar = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_similar(similarity), "a binary, b binary")
    return stored(similar, "links")


def _compare_apart(rest: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare members of a bucket that lie in different connected parts, and return the parts to link.

    Those in a bucket's largest part are connected already, so only the others
    are compared with all members. Both are dealt into blocks, and each pair of
    blocks is a group of its own: no task holds a whole bucket.
    """
    rest = rest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = rest.groupBy("band", "root").agg(F.sum("size").alias("size"))
    mixed = parts.groupBy("band").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts")).where("parts > 1")
    blocks = [F.ceil(size / BLOCK).cast("int").alias(name) for name, size in (("open", F.col("size") - F.col("main.size")), ("closed", F.col("main.size")))]
    dealt = rest.join(mixed.select("band", F.col("main.root").alias("main"), *blocks), "band")
    inside, place = F.col("root") == F.col("main"), F.xxhash64("node")
    dealt = dealt.withColumn("block", F.when(inside, F.col("open") + F.pmod(place, "closed")).otherwise(F.pmod(place, "open")).cast("int"))
    meets = F.explode(F.sequence(F.lit(0), F.when(inside, F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1))
    cells = dealt.select("band", "node", "root", "block", meets.alias("other")).join(sets, "node")
    cells = cells.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "root", "members")
    return stored(cells.groupBy("band", "low", "high").applyInArrow(_joining(similarity), "a binary, b binary"), "joins")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
