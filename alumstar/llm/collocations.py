"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Each prefix keys a stripe, the counter of the words that follow it. Tasks build stripes for
their own texts and send each as one row; stripes of a prefix are then merged elementwise. One
structure so gives the extensions of a prefix with their counts, its total, and its most
frequent extension. The empty prefix counts single words. Before the stripes of a level travel,
hashed counts of fixed size tell which of its sequences can't be frequent; those stay behind. A
long stripe travels in parts by the next word, so no prefix needs a task of its own.

Texts are lower-cased (A-Z) and split at punctuation and line breaks; phrases stay within such
a piece. Null text counts as empty, a null language as ``und``. Repeated rows count as often as
they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.llm.hash_filter import contains, frequent
from alumstar.llm.text_arrays import BLOCK_BYTES, blocks, gather, mix, runs, span_hashes, word_hashes
from alumstar.session import work_root

#: Longest phrase, its least count, the share of a phrase's occurrences inside one longer phrase
#: that makes it redundant, and the phrases reported per language.
LONGEST, LEAST_COUNT, INSIDE_PERCENT, TOP = 3, 10, 50, 2000
#: Parts that the stripe of the empty prefix, and of any other, travels in.
PARTS = (4096, 16)

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BLANK = np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_STRIPE = "lang string, prefix string, part int, words array<string>, counts array<bigint>"
#: Bytes of texts whose stripes are combined before they travel.
BLOCK = 4 << 20


def _coded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The words as dictionary codes, and the dictionary."""
    text, at = gather(data, starts, ends)
    coded = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(text)]).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _sequences(batch: pa.RecordBatch, level: int, shorter, block_bytes: int = BLOCK_BYTES):
    """For each block of texts: its words, and the sequences of ``level`` words in it.

    Yields (bytes, word starts, word ends, word hashes, language codes, languages, positions,
    hashes). With ``shorter``, the filter of frequent sequences one word shorter, only sequences
    whose prefix and suffix pass it.
    """
    langs = batch.column(0).dictionary_encode()
    _, names, edges = next(blocks(langs.dictionary, 1 << 62))
    salts = mix(span_hashes(names, edges[:-1], edges[1:]))
    for row0, data, offsets in blocks(batch.column(1), block_bytes):
        data = _LOWER[data]
        parts = _BREAK[data]
        starts, ends = runs(~parts & ~_BLANK[data], offsets)
        words = word_hashes(data, starts, ends)
        row = np.searchsorted(starts, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(row))
        piece = np.cumsum(parts, dtype=np.int32)[starts]
        at = np.arange(max(len(starts) - level + 1, 0))
        at = at[(row[at] == row[at + level - 1]) & (piece[at] == piece[at + level - 1])]
        lang = langs.indices.to_numpy()[row0 + row[at]].astype(np.int64)
        for shift in (0, 1) if shorter is not None else ():
            known = contains(shorter.value, salts[lang] ^ span_hashes(words, at + shift, at + shift + level - 1))
            at, lang = at[known], lang[known]
        yield data, starts, ends, words, lang, langs.dictionary, at, salts[lang] ^ span_hashes(words, at, at + level)


def _stripes(level: int, shorter, often):
    """Arrow function: the stripes of prefixes of ``level - 1`` words, combined for each block.

    Sequences that ``often``, the filter of frequent ones, doesn't hold are left out; those of
    single words are counted together under a null word, so that the total stays whole.
    """
    parts = PARTS[level > 1]

    def build(batches):
        for batch in batches:
            for data, starts, ends, hashes, lang, names, at, whole in _sequences(batch, level, shorter, BLOCK):
                passes = contains(often.value, whole)
                if level > 1:
                    at, lang = at[passes], lang[passes]
                if not len(at):
                    continue
                used = np.zeros(len(starts), bool)
                for k in range(level):
                    used[at + k] = True
                codes, words = _coded(data, starts[used], ends[used])
                codes = codes[np.cumsum(used) - 1]
                # Number the prefixes, then the (prefix, part, next word) triples.
                size, prefix = len(words) + 1, lang
                for k in range(level - 1):
                    prefix = np.unique(prefix * size + codes[at + k], return_inverse=True)[1]
                after = codes[at + level - 1]
                part = (hashes[at + level - 1] % np.uint64(parts)).astype(np.int64)
                if level == 1:
                    after, part = np.where(passes, after, size - 1), np.where(passes, part, 0)
                _, one, n = np.unique((prefix * parts + part) * size + after, return_index=True, return_counts=True)
                begin = np.flatnonzero(np.diff(prefix[one] * parts + part[one], prepend=-1))
                edges = pa.array(np.append(begin, len(one)).astype(np.int32))
                head = one[begin]
                named = [words.take(pa.array(codes[at[head] + k])) for k in range(level - 1)]
                following = words.take(pa.array(after[one], mask=after[one] == size - 1))
                yield pa.RecordBatch.from_arrays([
                    names.take(pa.array(lang[head])).cast(pa.string()),
                    pc.binary_join_element_wise(*named, " ") if named else pa.repeat("", len(head)),
                    pa.array(part[head].astype(np.int32)),
                    pa.ListArray.from_arrays(edges, following), pa.ListArray.from_arrays(edges, pa.array(n))],
                    ["lang", "prefix", "part", "words", "counts"])

    return build


def merged_stripes(docs: DataFrame, level: int, shorter, often, least: int) -> DataFrame:
    """(lang, prefix, part, total, next): merged stripes with their total, and of the next words
    those that follow at least ``least`` times, as (word, n) structs."""
    stripes = docs.mapInArrow(_stripes(level, shorter, often), _STRIPE).repartition("lang", "prefix", "part")
    merged = (stripes.select("lang", "prefix", "part", F.explode(F.arrays_zip("words", "counts")).alias("e"))
              .groupBy("lang", "prefix", "part", F.col("e.words").alias("word")).agg(F.sum("e.counts").alias("n")))
    kept = F.when(F.col("word").isNotNull() & (F.col("n") >= least), F.struct("word", "n"))
    return merged.groupBy("lang", "prefix", "part").agg(F.sum("n").alias("total"), F.collect_list(kept).alias("next"))


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                  least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, prefix, word, words, n) of every sequence of up to ``longest`` words found at least
    ``least`` times, and (lang, n) of all word occurrences."""
    spark = docs.sparkSession
    folder = f"{work_root(spark)}/stripes/{uuid.uuid4().hex}"
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    shorter, levels = None, []
    for level in range(1, longest + 1):
        hashes = lambda batch, level=level, shorter=shorter: (found[-1] for found in _sequences(batch, level, shorter))
        often = spark.sparkContext.broadcast(frequent(rows, hashes, least))
        merged_stripes(rows, level, shorter, often, least).write.parquet(f"{folder}/{level}")
        entries = spark.read.parquet(f"{folder}/{level}").select("lang", "prefix", F.explode("next").alias("e"))
        levels.append(entries.select("lang", "prefix", "e.word", F.lit(level).alias("words"), "e.n"))
        shorter = often
    totals = spark.read.parquet(f"{folder}/1").groupBy("lang").agg(F.sum("total").alias("n"))
    return reduce(DataFrame.unionAll, levels), totals


def _phrase(*words: str | Column) -> Column:
    return F.ltrim(F.concat_ws(" ", *words))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT,
                 inside_percent: int = INSIDE_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase. Of its cuts into two parts, counted ``l`` and ``r``, the one with the
    lowest score, floor(1000000 * a * a / (l * r)), decides; ties go to the shortest first part.
    A phrase is left out if a longer one holds at least ``inside_percent`` of its occurrences.
    """
    counts, totals = phrase_counts(docs, text, lang, longest, least)
    known = counts.select("lang", _phrase("prefix", "word").alias("phrase"), "words", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    piece = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = known.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", "a", "k", piece(F.lit(1), F.col("k")).alias("first"),
                       piece(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    # Counts below 10**13 keep every product within the 38 digits of a decimal.
    exact = lambda c: F.col(c).cast("decimal(13,0)")
    cuts = cuts.withColumns({"over": (exact("a") * exact("a") * F.lit(1000000).cast("decimal(7,0)")).cast("decimal(38,0)"),
                             "under": (exact("l") * exact("r")).cast("decimal(38,0)")})
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Each longer phrase answers for the shorter ones inside it.
    size = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    inner = known.where("words > 2").select("*", size).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    longer = inner.groupBy("lang", piece(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    for by in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):  # the best of 64 shares first
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang"))
