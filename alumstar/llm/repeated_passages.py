"""Removal of passages that occur more than once, within one text or across all of them.

A passage is a window of consecutive words. Every window has a minimiser, the m-word sequence
in it with the least hash, so equal windows have equal minimisers. Consecutive windows that
share one travel together, as one packed string, to the minimiser's bucket; there sorting
counts each window exactly. Two things keep the traffic low: windows whose minimiser occurs
once in the whole corpus can't be repeated and stay behind (a bitmap of fixed size tells), and
equal strings of a batch of texts travel once, with the list of their places.

Null or empty text, or one shorter than a window: nothing is removed. Repeated rows repeat each
other's windows. Rows may share an id or have none. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.llm.hash_filter import contains, frequent
from alumstar.llm.text_arrays import blocks, gather, runs, span_hashes, unused, word_hashes
from alumstar.session import work_root

#: Words in a window, and in a minimiser.
WINDOW, SEED = 35, 10
#: Bytes of texts whose equal strings travel once.
BLOCK = 2 << 20
#: Packed strings that a bucket task examines at a time; a minimiser's own are never parted.
STRINGS_AT_ONCE = 20_000

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PACKED = "minimiser bigint, packed binary, ids array<struct<id:bigint,hash:bigint,at:int>>"


def _least_in_window(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` hashes, the position of the first least one."""
    best, width = np.arange(len(hashes)), 1
    while width < size:
        step = min(width, size - width)
        left, right = best[:-step], best[step:]
        best, width = np.where(hashes[right] < hashes[left], right, left), width + step
    return best


def super_windows(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW, seed: int = SEED):
    """Runs of consecutive windows with a common minimiser.

    Returns (word starts, word ends, first word of each text, row, first window, windows,
    minimiser); rows and windows count within the block, windows by their first word.
    """
    starts, ends = runs(~_SPACE[data], offsets)
    first = np.searchsorted(starts, offsets)
    none = np.zeros(0, np.int64)
    if len(starts) < window:
        return starts, ends, first, none, none, none, none.astype(np.uint64)
    words = word_hashes(data, starts, ends)
    at = np.arange(len(starts) - seed + 1)
    seeds = span_hashes(words, at, at + seed)
    chosen = _least_in_window(seeds, window - seed + 1)
    row = np.searchsorted(first, np.arange(len(chosen)), "right") - 1
    inside = np.arange(len(chosen)) + window <= first[row + 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(begins)
    count = np.add.reduceat(inside.astype(np.int64), begin) if len(begin) else none
    return starts, ends, first, row[begin], begin, count, seeds[chosen[begin]]


def _pack(filter_, window: int, seed: int):
    """Arrow function: the strings to compare, each with the places it has in the batch."""

    def pack(batches):
        for batch in batches:
            ids, hashes = batch.column(0), batch.column(1)
            for row0, data, offsets in blocks(batch.column(2), BLOCK):
                starts, ends, first, row, begin, count, least = super_windows(data, offsets, window, seed)
                keep = contains(filter_.value, least)
                row, begin, count, least = row[keep], begin[keep], count[keep], least[keep]
                if not len(row):
                    continue
                # Words one blank apart, whatever stood between them.
                plain, at = gather(np.append(data, np.uint8(0x20)), starts, ends + 1)
                plain[at[1:] - 1] = 0x20
                text, bounds = gather(plain, at[begin], at[begin + count + window - 1] - 1)
                strings = pa.Array.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)]).dictionary_encode()
                code = strings.indices.to_numpy()
                order = np.argsort(code, kind="stable")
                edges = np.concatenate([[0], np.cumsum(np.bincount(code))])
                places = pa.StructArray.from_arrays([
                    ids.take(pa.array(row0 + row[order])), hashes.take(pa.array(row0 + row[order])),
                    pa.array((begin - first[row])[order].astype(np.int32))], ["id", "hash", "at"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(least[order[edges[:-1]]].view(np.int64)), strings.dictionary,
                    pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), places)], ["minimiser", "packed", "ids"])

    return pack


def window_ids(words: np.ndarray, window: int) -> np.ndarray:
    """A number for each window of ``words``, equal only for equal windows.

    Ranks of windows twice as wide come from sorting pairs of ranks, so nothing is hashed.
    """
    ranks, width = words.astype(np.int64), 1
    while width < window:
        step = min(width, window - width)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        ranks, width = np.unique(pairs, return_inverse=True)[1], width + step
    return ranks


def _compare(window: int):
    """Arrow function over strings sorted by minimiser: the repeated spans of words."""

    def examine(table: pa.Table):
        ids = table["ids"].combine_chunks()
        _, data, offsets = next(blocks(table["packed"].cast(pa.large_string()), 1 << 62))
        starts, ends = runs(data != 0x20, offsets)
        first = np.searchsorted(starts, offsets)
        text, at = gather(data, starts, ends)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(text)]).dictionary_encode().indices.to_numpy()
        ranks = window_ids(words, window)
        string = np.searchsorted(first, np.arange(len(ranks)), "right") - 1
        inside = np.flatnonzero(np.arange(len(ranks)) + window <= first[string + 1])
        string, ranks = string[inside], ranks[inside]
        list_ends = ids.offsets.to_numpy()
        held = np.diff(list_ends)
        again = np.bincount(ranks, held[string])[ranks] > 1
        # Runs of repeated windows within a string cover one span of words.
        follows = np.zeros(len(again), bool)
        follows[1:] = again[:-1] & (string[1:] == string[:-1])
        begin = np.flatnonzero(again & ~follows)
        length = np.add.reduceat(again.astype(np.int64), begin) if len(begin) else begin
        # reduceat sums up to the next run's start, where windows between them add nothing.
        owner, shift = string[begin], inside[begin] - first[string[begin]]
        member = np.arange(held[owner].sum()) + np.repeat(
            list_ends[owner] - np.concatenate([[0], np.cumsum(held[owner])[:-1]]), held[owner]).astype(np.int64)
        places = ids.values.take(pa.array(member))
        start = places.field("at").to_numpy(zero_copy_only=False) + np.repeat(shift, held[owner])
        return pa.RecordBatch.from_arrays([
            places.field("id"), places.field("hash"), pa.array(start.astype(np.int32)),
            pa.array((start + np.repeat(length + window - 1, held[owner])).astype(np.int32))], ["id", "hash", "start", "stop"])

    def compare(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < STRINGS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            key = table["minimiser"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield examine(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield examine(pa.Table.from_batches(held))

    return compare


def repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW,
                   seed: int = SEED) -> DataFrame:
    """(id, hash, start, stop): spans of words covered by windows that start anywhere else too.

    ``hash`` is the XXH64 of the text; with the id it names the row.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = [F.col(doc_id).cast("bigint").alias("id"), F.xxhash64(words).alias("hash"), words.alias("text")]

    def minimisers(batch):
        for _, data, offsets in blocks(batch.column(0), BLOCK):
            yield super_windows(data, offsets, window, seed)[-1]

    filter_ = spark.sparkContext.broadcast(frequent(docs.select(words.alias("text")), minimisers, 2))
    packed = docs.select(*rows).mapInArrow(_pack(filter_, window, seed), _PACKED)
    return packed.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(
        _compare(window), "id bigint, hash bigint, start int, stop int")


_KEPT = "struct<n_words:bigint,n_removed:bigint,kept:string>"


def _remove(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    """Drop the words in the given spans; the others are joined by one blank."""
    out = []
    begins, ends_ = starts.to_pylist(), stops.to_pylist()
    for row0, data, offsets in blocks(texts):
        word_start, word_end = runs(~_SPACE[data], offsets)
        first = np.searchsorted(word_start, offsets)
        for k in range(len(offsets) - 1):
            own = slice(first[k], first[k + 1])
            size = int(first[k + 1] - first[k])
            change = np.zeros(size + 1, np.int64)
            if begins[row0 + k]:
                np.add.at(change, begins[row0 + k], 1)
                np.add.at(change, ends_[row0 + k], -1)
            stay = np.cumsum(change[:-1]) == 0
            kept, at = gather(np.append(data, np.uint8(0x20)), word_start[own][stay], word_end[own][stay] + 1)
            kept[at[1:] - 1] = 0x20
            out.append((size, size - int(stay.sum()), kept[:-1].tobytes().decode()))
    columns = list(zip(*out)) if out else [[], [], []]
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", into: str = "deduplicated",
                             window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Add ``into``: n_words, n_removed and ``kept``, the text without its repeated passages.

    Every word covered by a window of ``window`` words that starts anywhere else in the table is
    removed, all copies alike. A column of the input named like ``into`` is replaced.
    """
    spark = docs.sparkSession
    folder = f"{work_root(spark)}/passages/{uuid.uuid4().hex}"
    (repeated_spans(docs, text, doc_id, window, seed).groupBy("id", "hash")
     .agg(F.collect_list(F.struct("start", "stop")).alias("spans")).write.parquet(folder))
    stored = spark.read.parquet(folder)
    affected = spark.sparkContext.broadcast(
        frequent(stored.select("hash"), lambda batch: [batch.column(0).to_numpy().view(np.uint64)]))
    look = F.arrow_udf(lambda h: pa.array(contains(affected.value, h.to_numpy().view(np.uint64))), "boolean")
    words = F.coalesce(F.col(text).cast("string"), F.lit(""))
    key, of = (unused(docs.columns, name) for name in ("_key", "_of"))
    rows = docs.withColumn(key, F.struct(F.col(doc_id).cast("bigint").alias("id"), F.xxhash64(words).alias("hash")))
    spans = stored.select(F.struct("*").alias(of))
    # Only texts that lose words need meet their spans; the others stay where they are.
    same = F.col(f"{key}.id").eqNullSafe(F.col(f"{of}.id")) & (F.col(f"{key}.hash") == F.col(f"{of}.hash"))
    found = rows.where(look(f"{key}.hash")).join(spans, same, "left")
    other = rows.where(~look(f"{key}.hash")).withColumn(of, F.lit(None).cast(spans.schema[of].dataType))
    remove = F.arrow_udf(_remove, _KEPT)(words, F.col(f"{of}.spans.start"), F.col(f"{of}.spans.stop"))
    return found.unionByName(other).withColumn(into, remove).drop(key, of)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeated passages, and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    done = remove_repeated_passages(docs)
    return done.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed",
                       F.sha2(F.col("deduplicated.kept"), 256).alias("kept_sha256"))
