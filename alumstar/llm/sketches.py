"""Threshold-scaled document sketches, built from Spark expressions only.

A sketch keeps every five-word shingle hash below a fixed fraction of the hash range. Unlike
a fixed-size sketch it grows with the text, so a short document can be found inside a very
long one, and the union of two sketches is the sketch of both texts together.

A text with fewer words than a shingle counts as one shingle. If no hash of a text falls
below the threshold, its least hash is kept, so only texts without words have an empty
sketch. Null reads as empty. Two empty sketches are alike (1), an empty and a non-empty one
are not (0). Columns of the input named like an added one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 0.25
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def add_sketch(docs: DataFrame, text: str, sketch: str, fraction: float = FRACTION,
               shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``sketch``: the sorted distinct shingle hashes kept from ``text`` (array<bigint>)."""
    threshold = int(-(2**63) + fraction * 2**64)
    trimmed = F.btrim(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(_WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - shingle_words, F.lit(0)))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(shingle_words)]))
    kept = F.array_sort(F.array_distinct(F.filter("_hashes", lambda h: h < threshold)))
    return (docs.withColumn("_words", words)
            .withColumn("_hashes", F.when(F.size("_words") == 0, F.array().cast("array<bigint>")).otherwise(hashed))
            .withColumn("_kept", kept)
            .withColumn(sketch, F.when((F.size("_kept") == 0) & (F.size("_hashes") > 0), F.array(F.array_min("_hashes")))
                        .otherwise(F.col("_kept")))
            .drop("_words", "_hashes", "_kept"))


def merge_sketches(a: str | Column, b: str | Column, fraction: float = FRACTION) -> Column:
    """Sketch of both texts together."""
    threshold = int(-(2**63) + fraction * 2**64)
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda h: h < threshold)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def likeness(a: str, b: str) -> Column:
    """Estimated share of all shingles that both texts have."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def containment(a: str, b: str, fraction: float = FRACTION) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too.

    NULL where the sketches can't tell: all hashes of a short ``a`` are above the threshold, and
    ``b``, which keeps such a hash only if it is short too, lacks the least of them.
    """
    threshold = int(-(2**63) + fraction * 2**64)
    shared = F.size(F.array_intersect(a, b))
    return (F.when(F.size(a) == 0, (F.size(b) == 0).cast("double"))
            .when((F.get(a, F.lit(0)) < threshold) | (shared > 0), shared / F.size(a)))


def fingerprint(sketch: str) -> Column:
    """The sketch as text: 16 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
