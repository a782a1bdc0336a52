"""Document quality by n-gram perplexity.

Spark counts every sequence of six bytes in every text of the table, so the counts grow with the
corpus, and smooths them by interpolated modified Kneser-Ney. Every occurrence of a sequence is
scored by the counts of all the others, so that a text does not vouch for itself. The most frequent
sequences are broadcast, which answers for nearly all of a text; the rest of each text is joined with
the stored table of all sequences.

Perplexity is taken per letter or digit, so symbols between words raise it. A document is
rejected when its perplexity leaves the band of its language: too high (noise, lists, symbol
litter, words out of order) or too low (repetition). The band narrows with the square root of the
text's length, as the sampling noise of a mean does. Only texts of fewer than 64 bytes are not judged.

Base rules come first: a text with fewer than 20 words, or with more than 30% of its words in
repeated 8-word windows, is rejected whatever its perplexity.

Null or empty text: no words, so a base rule rejects it. Texts with null ``lang`` share one
band. Repeated rows are scored one by one and count in the model as often as they occur.
An empty table gives an empty result. Columns of the input named like an added one are
replaced.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.session import work_root
from alumstar.llm.text_arrays import blocks, mix, repeated, runs, span_hashes, totals, unused

ORDER = 6  # bytes
BITS = 8
#: At most this many sequences are broadcast; texts meet the others in a join.
MOST_BROADCAST = 1 << 20
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
#: Band half-widths, in robust standard deviations of the language at the text's length.
BAND_LOW, BAND_HIGH = 4.0, 4.0
#: Texts with fewer letters place no band; those with fewer bytes are not judged by one.
MIN_LETTERS = 64

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in STATS) + ",surprise:double,n_letters:bigint,n_bytes:bigint,rest:array<bigint>>"


_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.array([chr(b).isalnum() if b < 0x80 else b >= 0xC0 for b in range(256)])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def sequence_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed codes of every six-byte sequence, and how many each text has."""
    if len(data) < ORDER:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    codes = np.zeros(len(data) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        codes <<= np.uint64(BITS)
        codes |= data[k:len(data) - ORDER + 1 + k]
    inside = np.ones(len(codes), bool)
    for k in range(1, ORDER):
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(codes))]] = False
    return codes[inside], np.maximum(np.diff(offsets) - ORDER + 1, 0)


def count_sequences(docs: DataFrame, text: str = "text") -> DataFrame:
    """(context bigint, total bigint, symbols array, counts array): what follows each five bytes.

    Each task combines its own counts, so a context has few rows per task in the one shuffle.
    """

    def partial(batches):
        held, size = [], 0  # sorted codes with their counts, merged before they take much room
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                held.append(np.unique(sequence_codes(data, offsets)[0], return_counts=True))
                size += len(held[-1][0])
                if size > 2_000_000:
                    held = [merge(held)]
                    size = len(held[0][0])
                    if size > 1_000_000:
                        yield rows(*held[0])
                        held, size = [], 0
        if size:
            yield rows(*merge(held))

    def merge(held):
        codes, counts = (np.concatenate(arrays) for arrays in zip(*held))
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        return codes[first], np.add.reduceat(counts, first)

    def rows(codes, counts):
        return pa.RecordBatch.from_arrays([pa.array((codes >> np.uint64(BITS)).astype(np.int64)),
                                           pa.array((codes & np.uint64(255)).astype(np.int16)), pa.array(counts)], ["context", "symbol", "n"])

    return _by_context(docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
                       .mapInArrow(partial, "context bigint, symbol smallint, n bigint"))


def _by_context(counts: DataFrame) -> DataFrame:
    """One row per context, with the sums of what follows it; there are at most 256 followers."""
    summed = counts.repartition("context").groupBy("context", "symbol").agg(F.sum("n").alias("n"))
    return summed.groupBy("context").agg(F.sum("n").alias("total"), F.collect_list(F.struct("symbol", "n")).alias("next"))


def _ends(size: int) -> Column:
    """The last ``size`` bytes of the sequence made of ``context`` and the follower ``e``."""
    return F.shiftleft("context", BITS).bitwiseOR(F.col("e.symbol").cast("bigint")).bitwiseAND(F.lit((1 << BITS * size) - 1))


def count_shorter(counted: DataFrame, size: int) -> DataFrame:
    """Counts of the last ``size`` bytes of sequences one byte longer: the distinct bytes before them."""
    ends = counted.select("context", F.explode("next").alias("e")).select(_ends(size).alias("code"), "e.symbol", F.lit(1).alias("n"))
    return _by_context(ends.select(F.shiftright("code", BITS).alias("context"), "symbol", "n"))


def sequence_chances(levels: list[DataFrame]) -> DataFrame:
    """(code bigint, n bigint, chance double, unseen double): how likely the last byte of each longest sequence is after the others.

    ``levels`` hold the counts of sequences of one byte, two bytes and so on. Each is discounted by how
    many of its sequences occur once, twice, three and four times, and leaves the rest to the shorter one.
    ``unseen`` is the chance by the counts without one occurrence of the sequence. What occurs once is
    then a new sequence, and the shorter one loses an occurrence too.
    """
    with_count = lambda i: F.coalesce(F.sum(F.size(F.filter("next", lambda x: x["n"] == i))), F.lit(0)).alias(f"of_{i}")
    found = reduce(DataFrame.unionAll, [level.agg(F.lit(k).alias("level"), *[with_count(i) for i in (1, 2, 3, 4)])
                                        for k, level in enumerate(levels)])
    lower = None
    for size, (level, row) in enumerate(zip(levels, sorted(found.collect()), strict=True), 1):
        of = [max(1, n) for n in row[1:]]
        y = of[0] / (of[0] + 2 * of[1])
        cuts = [min(max(i - (i + 1) * y * of[i] / of[i - 1], 0.05), most) for i, most in ((1, 0.95), (2, 1.9), (3, 2.8))]
        cut = lambda n, cuts=cuts: F.when(n == 0, 0.0).when(n == 1, cuts[0]).when(n == 2, cuts[1]).otherwise(cuts[2])
        taken = F.aggregate("next", F.lit(0.0), lambda total, x: total + cut(x["n"])).alias("taken")
        grams = level.select("total", taken, "context", F.explode("next").alias("e")).select(
            "total", "taken", _ends(size).alias("code"), _ends(size - 1).alias("end"), F.col("e.n").alias("n"))
        even = F.lit(1 / (1 << BITS))
        grams = grams.join(lower, "end") if lower is not None else grams.withColumns({"under": even, "under_unseen": even})
        n, total, fewer = F.col("n"), F.col("total"), F.col("n") - 1
        chance = (n - cut(n) + F.col("taken") * F.col("under")) / total
        left = (F.col("taken") - cut(n) + cut(fewer)) * F.when(n == 1, F.col("under_unseen")).otherwise(F.col("under"))
        unseen = F.when(total == 1, F.col("under_unseen")).otherwise((fewer - cut(fewer) + left) / F.greatest(total - 1, F.lit(1)))
        chances = grams.select("code", "n", chance.alias("chance"), unseen.alias("unseen"))
        lower = chances.select(F.col("code").alias("end"), F.col("chance").alias("under"), F.col("unseen").alias("under_unseen"))
    return chances


class HashArray:
    """Values by 64-bit key: sorted hashes, and where those with equal leading bits begin."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order].astype(np.float32)
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        places = (self.hashes >> self.shift).astype(np.int64)
        self.begin = np.searchsorted(places, np.arange((1 << (64 - int(self.shift))) + 1)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; NaN where there is none."""
        hashes, found = mix(keys), np.full(len(keys), np.nan, np.float32)
        place = (hashes >> self.shift).astype(np.int64)
        at, end, open_ = self.begin[place], self.begin[place + 1], np.arange(len(keys))
        while len(open_):
            live = at < end
            open_, at, end = open_[live], at[live], end[live]
            same = self.hashes[at] == hashes[open_]
            found[open_[same]] = self.values[at[same]]
            open_, at, end = open_[~same], at[~same] + 1, end[~same]
        return found


def store_surprises(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """(code bigint, n bigint, chance double, surprise float) of every sequence in the table, stored in ``folder``.

    ``surprise`` is the negative log-probability of one occurrence by the counts of all others.
    """
    spark = docs.sparkSession
    count_sequences(docs, text).write.parquet(f"{folder}/counts")
    levels = [spark.read.parquet(f"{folder}/counts")]
    for size in range(ORDER - 1, 0, -1):
        levels.insert(0, count_shorter(levels[0], size).persist(StorageLevel.DISK_ONLY))
    chances = sequence_chances(levels)
    chances.select("code", "n", "chance", (-F.log("unseen")).cast("float").alias("surprise")).write.parquet(f"{folder}/surprises")
    for level in levels[:-1]:
        level.unpersist()
    return spark.read.parquet(f"{folder}/surprises")


def least_broadcast(surprises: DataFrame, most: int) -> int:
    """The count from which on sequences are broadcast, so that there are at most ``most`` of them."""
    least = (1 << 63) - 1
    for row in sorted(surprises.groupBy(F.floor(8 * F.log2("n")).alias("size")).agg(
            F.count(F.lit(1)).alias("sequences"), F.min("n").alias("least")).collect(), reverse=True):
        most -= row.sequences
        if most < 0:
            break
        least = row.least
    return least


def _word_stats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five word and line statistics of each text."""
    word = ~_SPACE[data]
    starts, ends = runs(word, offsets)
    first = np.searchsorted(starts, offsets)  # index of each text's first word
    n_words = np.diff(first)
    word_chars = totals(word & ((data & 0xC0) != 0x80), offsets)

    # Repeated windows: hash each 8-word window together with its text, then look for twins.
    n_repeat = np.zeros(len(n_words), np.int64)
    if len(starts) > WINDOW_WORDS:
        owner = np.repeat(np.arange(len(n_words)), n_words)
        at = np.flatnonzero(owner[WINDOW_WORDS - 1:] == owner[:1 - WINDOW_WORDS])
        keys = span_hashes(span_hashes(data, starts, ends), at, at + WINDOW_WORDS)
        twin = at[repeated(keys ^ mix(owner[at].astype(np.uint64)))]
        if len(twin):
            cover = np.bincount(twin, minlength=len(starts) + 1) - np.bincount(twin + WINDOW_WORDS, minlength=len(starts) + 1)[:len(starts) + 1]
            n_repeat = totals(np.cumsum(cover)[:-1] > 0, first)

    lines, line_ends = runs(data != 0x0A, offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
    lines, line_ends = lines[worded], line_ends[worded]
    n_dup = np.zeros(len(n_words), np.int64)
    if len(lines):
        owner = np.searchsorted(offsets, lines, "right") - 1
        keys = span_hashes(data, lines, line_ends) ^ mix(owner.astype(np.uint64))
        twin = repeated(keys)
        if twin.any():
            _, kept = np.unique(keys[twin], return_index=True)
            per_text = lambda rows: np.bincount(rows, minlength=len(n_words))
            n_dup = per_text(owner[twin]) - per_text(owner[twin][kept])
    return [n_words, word_chars, totals(_SYMBOL[data], offsets), n_dup, n_repeat]


def _measure(spark: SparkSession, frequent: HashArray):
    """Arrow UDF: statistics of each text, the surprise of its frequent sequences, and the codes of the rest."""
    shared = spark.sparkContext.broadcast(frequent)

    def measure(texts: pa.Array) -> pa.Array:
        columns, rest, n_rest = [[] for _ in range(len(STATS) + 3)], [], [np.zeros(1, np.int64)]
        for _, data, offsets in blocks(texts):
            codes, scored = sequence_codes(data, offsets)
            bounds = np.concatenate([[0], np.cumsum(scored)])
            found = shared.value.find(codes)
            missing = np.isnan(found)
            rest.append(codes[missing].astype(np.int64))
            n_rest.append(totals(missing, bounds))
            surprise = np.diff(np.concatenate([[0], np.cumsum(np.nan_to_num(found), dtype=np.float64)])[bounds])
            values = [*_word_stats(data, offsets), surprise, totals(_LETTER[data], offsets), np.diff(offsets)]
            for into, value in zip(columns, values, strict=True):
                into.append(value)
        joined = [np.concatenate(c) if c else np.zeros(0) for c in columns]
        kinds = [pa.int64()] * len(STATS) + [pa.float64(), pa.int64(), pa.int64()]
        names = [*STATS, "surprise", "n_letters", "n_bytes", "rest"]
        ends = np.cumsum(np.concatenate(n_rest)).astype(np.int32)
        codes = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rest])))
        return pa.StructArray.from_arrays([*[pa.array(c, k) for c, k in zip(joined, kinds, strict=True)], codes], names)

    # Not deterministic as far as the optimiser knows, so a filter on its result is never
    # pushed below it and evaluated twice.
    return F.arrow_udf(measure, _TYPE).asNondeterministic()


def _digest(text: str) -> Column:
    return F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")))


def score_texts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Statistics and ``log_perplexity`` of every row, with the digest of its text and its ``lang``."""
    spark = docs.sparkSession
    folder = f"{work_root(spark)}/sequence_counts/{uuid.uuid4().hex}"
    surprises = store_surprises(docs, folder, text)
    least = least_broadcast(surprises, MOST_BROADCAST)
    frequent = surprises.where(F.col("n") >= least).select("code", "surprise").toArrow()
    frequent = HashArray(frequent["code"].to_numpy().astype(np.uint64), frequent["surprise"].to_numpy())
    (docs.select(_digest(text).alias("digest"), F.col(lang).cast("string").alias("lang"),
                 _measure(spark, frequent)(F.col(text).cast("string")).alias("q"))
     .select("digest", "lang", "q.*", F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    rest = (texts.select("row", F.explode("rest").alias("code")).join(surprises.where(F.col("n") < least), "code")
            .groupBy("row").agg(F.sum("surprise").alias("more")))
    whole = F.col("surprise") + F.coalesce("more", F.lit(0.0))
    return texts.join(rest, "row", "left").select(
        "digest", "lang", *STATS, "n_letters", "n_bytes", (whole / F.greatest("n_letters", F.lit(1))).alias("log_perplexity"))


def perplexity_bands(scored: DataFrame) -> DataFrame:
    """Per ``lang``: median log-perplexity, and its robust deviation times the root of the length.

    Languages are few, so the result is small; it comes back as a local table.
    """
    middle = (scored.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 1000).alias("centre")).toArrow())
    centres = scored.sparkSession.createDataFrame(middle)
    off = F.abs(F.col("log_perplexity") - F.col("centre")) * F.sqrt("n_letters")
    # 1.4826 turns a median absolute deviation into a standard deviation.
    spread = (scored.join(F.broadcast(centres), scored["lang"].eqNullSafe(centres["lang"])).drop(scored["lang"])
              .groupBy("lang").agg(F.first("centre").alias("centre"),
                                   (1.4826 * F.percentile_approx(off, 0.5, 1000)).alias("spread")))
    return scored.sparkSession.createDataFrame(spread.toArrow())


def apply_quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang",
                        low: float = BAND_LOW, high: float = BAND_HIGH) -> DataFrame:
    """Add the statistics, ``log_perplexity``, ``base_failed`` and ``kept`` to every row.

    The table is read three times: to count sequences, to score texts, and to join each row with
    the score of its text. Columns that are not used afterwards take no part in that join.
    """
    scored = score_texts(docs, text, lang).checkpoint()
    digest, quality, band = (unused(docs.columns, name) for name in ("_digest", "_quality", "_band"))
    bands = perplexity_bands(scored.where(F.col("n_letters") >= MIN_LETTERS)).select(F.struct("*").alias(band))
    scores = scored.dropDuplicates(["digest"]).select(
        F.col("digest").alias(digest), F.struct(*STATS, "log_perplexity", "n_letters", "n_bytes").alias(quality))
    judged = docs.withColumn(digest, _digest(text)).join(scores, digest, "left")
    judged = judged.join(F.broadcast(bands), F.col(lang).cast("string").eqNullSafe(F.col(f"{band}.lang")), "left")
    q = lambda name: F.col(f"{quality}.{name}")
    failed = (q("n_words") < MIN_WORDS) | (100 * q("n_repeat_words") > MAX_REPEATED_PERCENT * q("n_words"))
    length = F.sqrt(F.greatest(q("n_letters"), F.lit(1)))
    off = (q("log_perplexity") - F.col(f"{band}.centre")) * length / F.greatest(f"{band}.spread", F.lit(0.1))
    within = (q("n_bytes") < MIN_LETTERS) | F.coalesce(off.between(-low, high), F.lit(True))
    return judged.withColumns({
        **{name: q(name) for name in (*STATS, "log_perplexity")}, "base_failed": failed, "kept": ~failed & within,
    }).drop(digest, quality, band)


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Rows that pass all rules; columns stay as they are."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    return apply_quality_rules(rows, "_text", "_lang").where("kept").select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_quality_rules(docs.select("doc_id", "text", "lang")).select(
        "doc_id", *STATS, "base_failed", "kept", "log_perplexity")
