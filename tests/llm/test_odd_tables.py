"""Every operator on odd tables, and held-out accuracy of the learned ones."""

import os

import pytest
from pyspark.sql import functions as F

from alumstar.llm import byte_bpe, language_id, license_scan, main_text, packing, perplexity, personal_data, repeated_passages, simhash, sketches
from tests.conftest import data_root


def tokenize(docs):
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.add_decoded_text(byte_bpe.add_token_ids(docs, bpe), bpe).where(
        F.col("decoded").cast("string") == F.coalesce("text", F.lit("")))


OPERATORS = {
    "quality": perplexity.apply_quality_rules,
    "languages": lambda d: language_id.identify_languages(d, language_id.fit_languages(d, F.lit(True))),
    "sketch": lambda d: sketches.add_sketch(d, "text", "sketch"),
    "near duplicates": simhash.near_duplicate_groups,
    "licences": license_scan.scan_licenses,
    "tokens": tokenize,
    "batches": packing.pack_documents,
    "personal data": personal_data.add_spans,
    "repeated passages": repeated_passages.remove_repeated_passages,
    "main text": lambda d: main_text.extract_main_text(d, "text", "main"),
}
SCHEMA = "doc_id bigint, text string, lang string, kept string, spans int, lower int, n_words string"


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, name):
    # Nulls, no text, repeated rows, one long text, and columns named like added ones.
    same = (3, "one and the same words here", "en", None, None, 1, "x")
    rows = [(1, None, None, "k", 1, 1, "x"), (2, "", "en", "k", 1, 1, "x"), same, same, (None, "null id", "fr", None, 1, 1, None),
            (5, " \n\t ", "fr", "k", 1, 1, "x"), (6, "…—", "fr", "k", 1, 1, "x"), (7, "x", None, "k", 1, 1, "x")]
    rows.append((8, "<p>" + "word " * 1500, "en", "k", 1, 1, "x"))
    named = {c: F.lit(1) for c in ("centre", "spread", "_band", "_of", "rank", "id", "hash")}
    assert OPERATORS[name](spark.createDataFrame(rows, SCHEMA).withColumns(named)).count() == len(rows)
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_out_of_order_and_litter_are_rejected(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_root()}/sf0.1/labels.parquet").where("quality = 1 and toxic = 0")
    long = docs.join(labels, "doc_id").where("length(text) > 3000").orderBy("doc_id").limit(60)
    mixed = long.select(-F.col("doc_id") - 1, F.array_join(F.shuffle(F.split("text", r"\s+"), 7), " "), "lang")
    marks = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.substring(F.lit(".,;:!?-()[]{}/" * 3), 1 + (i * i) % 31, 1 + i % 6)), " ")
    litter = long.select(-F.col("doc_id") - 10**6, marks, "lang").distinct().limit(5)
    kept = perplexity.apply_quality_rules(docs.union(mixed).union(litter)).where("kept").select("doc_id").toPandas().doc_id
    assert (kept < -10**5).sum() == 0
    assert ((kept < 0) & (kept > -10**5)).sum() <= 20


def test_every_labelled_language_is_learned(spark):
    # Made-up languages, each with words of its own.
    word = lambda k, n: chr(97 + k % 26) * 2 + chr(97 + k // 26) + "xyzvw"[n % 5] * 2
    rows = [(f"l{k}", " ".join(word(k, n + i) for i in range(30))) for k in range(70) for n in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs, F.lit(True)))
    assert found.where("lang = lang_pred").count() == len(rows)


def test_copies_take_no_room_in_samples(spark, monkeypatch):
    texts = [f"<article>text number {k}</article>" for k in range(6)]
    docs = spark.createDataFrame([("en", x) for x in texts for _ in range(20)], "lang string, text string")
    monkeypatch.setattr(language_id.Crf, "fit", lambda texts, langs: texts)
    assert len(set(language_id.fit_languages(docs, F.lit(True), sample_texts=6))) == 6
    learned = []
    monkeypatch.setattr(main_text, "learn_weights", lambda pages: learned.extend(pages) or {})
    main_text.extract_main_text(docs, "text", "main", labelled_pages=6)
    assert sorted(learned) == texts


def test_held_out_languages_and_clean_documents(spark):
    folder = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = perplexity.document_quality(spark, folder).join(labels, "doc_id").where("not base_failed")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.4


def test_rare_sequences_count_when_documents_are_kept(spark, monkeypatch):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    kept = []
    for most in (1 << 20, 1000):
        monkeypatch.setattr(perplexity, "MOST_BROADCAST", most)
        kept.append(sorted(r.doc_id for r in perplexity.keep_good_documents(docs).select("doc_id").collect()))
    assert kept[0] == kept[1] and kept[0]
