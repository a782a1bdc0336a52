"""From raw documents to training batches: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with their
columns; the last returns the packed sequences. ``run`` writes every stage's result to the
shared folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.llm import language_id, packing, perplexity, personal_data, simhash
from alumstar.session import work_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside their language's perplexity band."""
    return perplexity.keep_good_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are not mainly in one of the languages labelled in the table."""
    return language_id.keep_known_languages(docs, language_id.fit_languages(docs, F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact_documents(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal all token sequences to length-bucketed batches."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
