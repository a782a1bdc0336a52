"""Length-bucketed batches with as little padding as possible.

Texts are cut into sequences of at most ``max_tokens`` tokens. A dynamic programme over the
histogram of all sequence lengths chooses the bucket lengths that minimise padding, exactly.
Inside a bucket, batches are filled up to a token budget. Every token of every text lands in
exactly one sequence.

Tokens are those of the byte-level BPE plus one end mark per text, the first id after the
vocabulary; every sequence carries its own. Null or empty text is one sequence holding the
end mark. Repeated rows give repeated sequences. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from alumstar.llm.byte_bpe import BLOCK_BYTES, RANK_FILE, ByteBpe
from alumstar.llm.text_arrays import blocks
from alumstar.session import work_root

MAX_TOKENS = 8192
BUCKETS = 16
MULTIPLE = 8
BATCH_TOKENS = 1 << 18
SHARD_TOKENS = 1 << 24


def token_sequences(docs: DataFrame, tokenizer: ByteBpe, doc_id: str = "doc_id", text: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Token ids of each text and its end mark, cut into sequences: (doc_id, n_tokens, first_token, length, token_ids).

    A task hands over the sequences of one block of texts at a time, so its memory doesn't follow the number of rows.
    """
    shared, end = docs.sparkSession.sparkContext.broadcast(tokenizer), len(tokenizer.tokens)

    def cut(batches):
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                ids, bounds = shared.value.encode(data, offsets)
                ids, bounds = np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))
                n_tokens = np.diff(bounds)
                pieces = -(-n_tokens // max_tokens)
                owner = np.repeat(np.arange(len(pieces)), pieces)
                first = (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]) * max_tokens
                begins = np.append(bounds[owner] + first, bounds[-1])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + owner)), pa.array(n_tokens[owner]), pa.array(first), pa.array(np.diff(begins), pa.int32()),
                    pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))],
                    ["doc_id", "n_tokens", "first_token", "length", "token_ids"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = StructType([texts.schema["doc_id"], StructField("n_tokens", LongType()), StructField("first_token", LongType()),
                         StructField("length", IntegerType()), StructField("token_ids", ArrayType(IntegerType()))])
    return texts.mapInArrow(cut, schema)


def optimal_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS, multiple: int = MULTIPLE) -> list[int]:
    """Bucket lengths, multiples of ``multiple``, that minimise total padding.

    ``best[j]`` is the least number of padded tokens for the lengths up to grid point j.
    """
    if not len(lengths):
        return []
    slots = -(-np.asarray(lengths) // multiple)
    number = np.zeros(slots.max() + 1)
    np.add.at(number, slots, counts)
    grid = np.flatnonzero(number)
    below = np.concatenate([[0], np.cumsum(number[grid])])
    best = np.concatenate([[0], below[1:] * grid])
    cuts = []
    for _ in range(min(buckets, len(grid)) - 1):
        # Row j, column i: sequences between grid points i and j padded to the length of j.
        cost = best[None, :] + (below[1:, None] - below[None, :]) * grid[:, None]
        cost = np.where(np.arange(len(below))[None, :] <= np.arange(len(grid))[:, None], cost, np.inf)
        cuts.append(cost.argmin(1))
        best = np.concatenate([[0], cost.min(1)])
    chosen, j = [], len(grid)
    for cut in [*cuts[::-1], None]:
        if j == 0:
            break
        chosen.append(int(grid[j - 1]) * multiple)
        j = int(cut[j - 1]) if cut is not None else 0
    return chosen[::-1]


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: ByteBpe | None = None, max_tokens: int = MAX_TOKENS,
                   buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per sequence: its document, token range, bucket length, batch, place in the batch and token ids.

    Texts are encoded once, into the shared folder; lengths are read from there, and sequences
    are shuffled once, to their batches. A bucket is dealt over shards of about
    ``SHARD_TOKENS`` tokens, so the most common length needs no task of its own; each shard
    leaves at most one batch that is not full.
    """
    tokenizer = tokenizer or ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    folder = f"{work_root(docs.sparkSession)}/sequences/{uuid.uuid4().hex}"
    token_sequences(docs, tokenizer, doc_id, text, max_tokens).write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    # At most max_tokens rows, however many sequences there are.
    histogram = pieces.groupBy("length").count().toArrow()
    lengths, counts = histogram["length"].to_numpy(), histogram["count"].to_numpy()
    chosen = optimal_lengths(lengths, counts, buckets) or [max_tokens]
    sizes = np.bincount(np.searchsorted(chosen, lengths), counts, len(chosen))
    n_shards = [int(-(-size * length // SHARD_TOKENS)) or 1 for size, length in zip(sizes, chosen, strict=True)]
    bucket, shards = F.lit(chosen[-1]), F.lit(n_shards[-1])
    for k in range(len(chosen) - 2, -1, -1):
        bucket = F.when(F.col("length") <= chosen[k], chosen[k]).otherwise(bucket)
        shards = F.when(F.col("length") <= chosen[k], n_shards[k]).otherwise(shards)
    dealt = pieces.withColumns({"bucket_length": bucket.cast("int"),
                                "shard": F.pmod(F.xxhash64("doc_id", "first_token"), shards).cast("int")})
    place = F.row_number().over(Window.partitionBy("bucket_length", "shard").orderBy(F.xxhash64("doc_id", "first_token"), "doc_id", "first_token", "length")) - 1
    rows = F.greatest(F.lit(1), F.expr(f"{batch_tokens} div bucket_length")).cast("int")
    return dealt.withColumn("place", place).select(
        "doc_id", "n_tokens", "first_token", "length", "bucket_length",
        F.concat_ws("-", "bucket_length", "shard", F.floor(F.col("place") / rows)).alias("batch_id"),
        (F.col("place") % rows).cast("int").alias("row_in_batch"), "token_ids")


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded training batches of every document."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
