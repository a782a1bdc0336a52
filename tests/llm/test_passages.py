"""Passage removal against a plain version on small rows made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from alumstar.llm import hash_filter, repeated_passages as passages

WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts(rng, n, shared, window):
    """Texts that mix words of their own with passages from ``shared``, and some odd ones."""
    texts = [None, "", " \n", "x " * (3 * window), "x " * (window - 1), " ".join(shared[0]), " ".join(shared[0])]
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(shared)[rng.randint(0, 3):] if rng.random() < .4 else [rng.choice("abcdé中") * rng.randint(1, 3) for _ in range(rng.randint(1, 20))]
        texts.append(rng.choice(["", "\n"]) + rng.choice([" ", "\t ", "\n"]).join(words))
    return texts


def plainly_kept(texts, window):
    words = [re.findall(WORD, t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for own in words:
        gone = {j for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for j in range(i, i + window)}
        yield len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)


def test_removed_passages_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(passages, "STRINGS_AT_ONCE", 7)
    rng = random.Random(3)
    for window, seed in ((9, 4), (5, 5), (6, 1)):
        shared = [[rng.choice("pqrstuvw") * 2 for _ in range(rng.randint(window, 2 * window))] for _ in range(4)]
        texts = made_up_texts(rng, 60, shared, window)
        # Ids repeat and may be missing; a column has the name of the result.
        rows = [(k // 2 if k % 7 else None, t, k) for k, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, deduplicated int").withColumnRenamed("deduplicated", "k")
        docs = docs.withColumn("deduplicated", docs.k)
        found = passages.remove_repeated_passages(docs.repartition(3), window=window, seed=seed).orderBy("k").collect()
        assert [tuple(r.deduplicated) for r in found] == list(plainly_kept(texts, window))
        assert passages.remove_repeated_passages(docs.limit(0)).isEmpty()


def test_hash_filter_holds_all_that_is_frequent(spark, monkeypatch):
    monkeypatch.setattr(hash_filter, "DEALT_AT_ONCE", 100)
    hashes = np.random.default_rng(1).integers(0, 2**64, 3000, dtype=np.uint64)
    twice, thrice = hashes[:2000], hashes[2000:]
    rows = spark.createDataFrame([(int(h),) for h in [*np.repeat(twice, 2).view(np.int64), *np.repeat(thrice, 3).view(np.int64)]], "hash bigint")
    read = lambda batch: [batch.column(0).to_numpy().view(np.uint64)]
    all_ = hash_filter.frequent(rows.repartition(5), read)
    assert hash_filter.contains(all_, hashes).all()
    often = hash_filter.frequent(rows.repartition(5), read, 3)
    assert hash_filter.contains(often, thrice).all() and not hash_filter.contains(often, twice).any()
    assert not hash_filter.frequent(rows.limit(0), read).bits.any()
