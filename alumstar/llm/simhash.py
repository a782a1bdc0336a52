"""Near-duplicate groups by SimHash fingerprints and exact tiled comparison.

Every text gets a 64-bit fingerprint: the bitwise majority of the hashes of its word
shingles. Distinct fingerprints are packed into tiles of equal population count, and numpy
compares tile against tile with exclusive-or and bit counts. Two fingerprints whose
population counts differ by more than the radius cannot match, so those tile pairs are never
formed. No pair within the radius is missed. Work grows with the square of the number of
distinct fingerprints, in independent tasks of bounded size.

Null or empty text has fingerprint zero and is linked like any other. Exact copies share a
fingerprint and enter the comparison once. Rows with a null id take part in no comparison of
their own; they get the component of an equal fingerprint, or null. An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.llm.text_arrays import blocks, runs
from alumstar.operators.components import connected_components
from alumstar.session import work_root

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints in a tile: 1 MB with their ids.
TILE_ROWS = 1 << 16

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotate(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def _round(total: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _rotate(total + lane * _P2, 31) * _P1


def xxh64_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many spans of one byte array at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # 8 bytes from every position
    seed, at, left = np.uint64(seed), starts.copy(), ends - starts
    with np.errstate(over="ignore"):
        hashes = np.full(len(starts), seed + _P5)
        long = np.flatnonzero(left >= 32)
        if len(long):
            lanes = [np.full(len(long), v) for v in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            active = np.arange(len(long))
            while len(active):
                rows = long[active]
                for k in range(4):
                    lanes[k][active] = _round(lanes[k][active], words[at[rows] + 8 * k])
                at[rows] += 32
                left[rows] -= 32
                active = active[left[rows] >= 32]
            total = _rotate(lanes[0], 1) + _rotate(lanes[1], 7) + _rotate(lanes[2], 12) + _rotate(lanes[3], 18)
            for lane in lanes:
                total = (total ^ _round(np.uint64(0), lane)) * _P1 + _P4
            hashes[long] = total
        hashes += (ends - starts).astype(np.uint64)
        for _ in range(3):
            rows = np.flatnonzero(left >= 8)
            hashes[rows] = _rotate(hashes[rows] ^ _round(np.uint64(0), words[at[rows]]), 27) * _P1 + _P4
            at[rows] += 8
            left[rows] -= 8
        rows = np.flatnonzero(left >= 4)
        hashes[rows] = _rotate(hashes[rows] ^ (words[at[rows]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        at[rows] += 4
        left[rows] -= 4
        for _ in range(3):
            rows = np.flatnonzero(left > 0)
            hashes[rows] = _rotate(hashes[rows] ^ padded[at[rows]].astype(np.uint64) * _P5, 11) * _P1
            at[rows] += 1
            left[rows] -= 1
        hashes = (hashes ^ (hashes >> np.uint64(33))) * _P2
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _P3
        return hashes ^ (hashes >> np.uint64(32))


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bitwise majority of hashes[first[i]:first[i + 1]]; zero where there are none."""
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    prints = np.zeros(len(sizes), np.uint64)
    if not len(full):
        return prints
    # Eight one-byte counters fit a word, so sums run over at most 255 hashes at a time.
    parts = -(-sizes[full] // 255)
    owner = np.repeat(np.arange(len(full)), parts)
    begins = np.cumsum(parts) - parts
    cuts = first[full][owner] + 255 * (np.arange(len(owner)) - begins[owner])
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), begins, axis=0, dtype=np.int64)
        set_ = (2 * counts > sizes[full, None]).astype(np.uint8)
        prints[full] |= np.ascontiguousarray(set_).view(np.uint64)[:, 0] << np.uint64(bit)
    return prints


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash fingerprint of each text."""
    found = [np.zeros(0, np.uint64)]
    for _, data, offsets in blocks(texts):
        word = ~_SPACE[data]
        starts, ends = runs(word, offsets)
        keep = word.copy()
        keep[1:] |= word[:-1]  # the first white-space byte after a word becomes its one space
        place = np.concatenate([[0], np.cumsum(keep)])
        joined = np.where(word, _LOWER[data], np.uint8(0x20))[keep]
        starts, ends, first = place[starts], place[ends], np.searchsorted(starts, offsets)
        n_words = np.diff(first)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
        begins = np.concatenate([[0], np.cumsum(n_shingles)])
        owner = np.repeat(np.arange(len(n_words)), n_shingles)
        at = first[owner] + np.arange(len(owner)) - begins[owner]
        last = np.minimum(at + shingle_words, first[owner + 1]) - 1
        found.append(_majority(xxh64_spans(joined, starts[at], ends[last]), begins))
    return np.concatenate(found)


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles within ``radius`` bits, one per node.

    Returns indexes into the concatenation of both tiles. A group of k close fingerprints
    gives k - 1 links, not k * k.
    """
    label = np.arange(len(a) + len(b))
    rows = max(1, (1 << 19) // max(1, len(b)))
    for top in range(0, len(a), rows):
        close = np.bitwise_count(a[top:top + rows, None] ^ b[None, :]) <= radius
        i, j = np.divmod(np.flatnonzero(close), len(b))
        i, j = i + top, j + len(a)
        while len(i := i[differ := label[i] != label[j]]):
            j = j[differ]
            low, high = np.minimum(label[i], label[j]), np.maximum(label[i], label[j])
            parent = np.arange(len(label))
            np.minimum.at(parent, high, low)
            while (parent[parent] != parent).any():
                parent = parent[parent]
            label = parent[label]
    moved = np.flatnonzero(label != np.arange(len(label)))
    return moved, label[moved]


def close_links(nodes: DataFrame, radius: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``radius`` bits.

    ``nodes`` holds each fingerprint once: (node bigint, print bigint).
    """
    nodes = nodes.withColumn("ones", F.bit_count("print").cast("int"))
    sizes = {r["ones"]: r["count"] for r in nodes.groupBy("ones").count().collect()}  # 65 rows at most
    splits = F.array(*[F.lit(-(-sizes.get(k, 1) // tile_rows)) for k in range(65)])
    tiles = (nodes.withColumn("part", F.pmod(F.xxhash64("print"), splits[F.col("ones")]).cast("int"))
             .groupBy("ones", "part").agg(F.collect_list("print").alias("prints"), F.collect_list("node").alias("ids")))
    left = tiles.withColumn("other", F.explode(F.sequence("ones", F.col("ones") + radius)))
    right = tiles.select(*[F.col(c).alias(f"{c}_b") for c in tiles.columns])
    pairs = left.join(right, (F.col("other") == F.col("ones_b")) & ((F.col("ones") < F.col("ones_b")) | (F.col("part") <= F.col("part_b"))))

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                prints, ids, prints_b, ids_b = (batch.column(k)[row].values.to_numpy() for k in range(4))
                i, j = tile_links(prints.view(np.uint64), prints_b.view(np.uint64), radius)
                ids = np.concatenate([ids, ids_b])
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], ["a", "b"])

    spread = pairs.select("prints", "ids", "prints_b", "ids_b").repartition(4 * nodes.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print bigint, component_id) of every row.

    ``component_id`` is the least id reachable over links of at most ``max_bits`` differing bits.
    """
    work_root(docs.sparkSession)
    simhash = F.arrow_udf(lambda texts: pa.array(fingerprints(texts, shingle_words).view(np.int64)), "bigint")
    prints = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                         simhash(F.col(text).cast("string")).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    roots = connected_components(close_links(nodes, max_bits))
    groups = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "print", "left").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group, the one with the least id.

    Rows that share an id are one document and stay together; rows with a null id stay.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    copies = groups.where("doc_id > component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col(doc_id).cast("bigint") == F.col("_copy"), "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
