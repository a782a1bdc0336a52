"""The stages from raw documents to batches, each on rows made up for the test, and all in a row."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from alumstar.llm import byte_bpe
from tests.conftest import data_root

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def prose(start, words=60):
    return " ".join("the of and river stone bright carries letter window under quiet morning harbour".split()[(start * k * k + k) % 13]
                    + "abcdefghij"[(start + k) % 10] for k in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    twin = (4, prose(2), "en", "a", 1)
    rows = [(1, None, "en", "a", None), (2, "", None, None, 0), (3, prose(1), "en", "a", 1), twin, twin, (5, prose(2), "en", None, 1),
            (6, prose(3) + " write to ann@example.org", "en", "a", 1), (None, prose(4), "en", "a", 1), (7, "…—" * 40, "en", "a", 1),
            (8, prose(5, 20_000), "en", "a", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(rows):
    return sorted(-1 if r.doc_id is None else r.doc_id for r in rows.select("doc_id").collect())


KEPT = {
    "quality rules": lambda found: not {1, 2, 7} & set(found) and found.count(4) in (0, 2),
    "language identification": lambda found: found == [-1, 3, 4, 4, 5, 6, 8],
    "near duplicates": lambda found: found == [-1, 1, 3, 4, 4, 6, 7, 8],
    "personal data": lambda found: found == [-1, 1, 2, 3, 4, 4, 5, 6, 7, 8],
    "packing": lambda found: set(found) == {-1, *range(1, 9)} and found.count(4) == 2 and found.count(8) > 1,
}


@pytest.mark.parametrize("name", STAGES)
def test_stage_on_odd_rows(spark, docs, name):
    found = STAGES[name](spark, docs, "")
    assert KEPT[name](ids(found))
    none = STAGES[name](spark, docs.limit(0), "")
    assert none.count() == 0 and none.columns == found.columns
    if name != "packing":
        assert found.schema.simpleString() == docs.schema.simpleString()


def test_redacted_text_has_its_own_length(spark, docs):
    text, n_chars = STAGES["personal data"](spark, docs, "").where("doc_id = 6").select("text", "n_chars").first()
    assert "ann@" not in text and n_chars == len(text)


def test_batches_hold_the_redacted_text_of_kept_documents(spark):
    folder = f"{data_root()}/sf0.001"
    source = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in STAGES["personal data"](spark, source, folder).select("doc_id", "text").collect()}
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    tokens = {}
    for r in packed.orderBy("doc_id", "first_token").select("doc_id", "token_ids").collect():
        tokens.setdefault(r.doc_id, []).extend(r.token_ids)
    assert 0 < len(tokens) < len(texts)
    for doc_id, found in tokens.items():
        assert found[-1] == len(bpe.tokens) and b"".join(bpe.tokens[i] for i in found[:-1]).decode() == texts[doc_id]
    assert source.join(packed.select("doc_id").distinct(), "doc_id").groupBy("text").count().agg(F.max("count")).first()[0] == 1
