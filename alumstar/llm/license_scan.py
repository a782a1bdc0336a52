"""Licence statements found by ordered signature rules, with Spark expressions only.

A text without any cue is done after a substring test. In the others, each word that can begin
a rule opens a short excerpt, and only rules whose keyword stands in the excerpt are matched
there. Overlaps are settled by priority: a detection that lies within a stronger one is
suppressed. Plain phrases count wherever they stand, suppressed or not.

Everything happens within a row, so nothing is shuffled, and cost follows the length of the
text. Null or empty text has no words and no detections. Repeated rows are treated alike; an
empty table gives an empty result. Columns of the input named like an added one are replaced.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.llm.license_rules import CUES, signature_rules

#: No rule matches more words than this.
EXCERPT_WORDS = 20
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: First words of all rules.
_OPENINGS = (
    "affero all apache artistic available berkeley boost bsd business cc cc0 common covered creative creativecommons dedicated distributed do"
    " eclipse elastic european expat free freebsd general gnu gpl gpl2 gpl3 gplv2 gplv3 ibm in isc lesser lgpl lgpl2 lgpl3 lgplv2 lgplv3 library licence licenced licensed microsoft mit modified"
    " mozilla new open openssl opensource original permission php provided published python redistributed redistribution released relicenced relicensed republished"
    " rereleased reserved reshared revised ruby see server shared sil simplified spdx the unlicence unlicense zlib").split()


def _rules() -> Column:
    """The rules as one constant array; text form keeps the query plan small."""
    rules = [{**r._asdict(), "pattern": f"^{r.pattern}(?= )"} for r in signature_rules()]
    return F.from_json(F.lit(json.dumps(rules)), (
        "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double,phrase:boolean>>"))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``licenses``.

    Both lists hold structs (start, end, label, priority, confidence) in word positions, end
    exclusive, by start. ``phrases`` has every place of a plain phrase, ``licenses`` the
    detections that no stronger one contains.
    """
    column = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lower = F.lower(column)
    cue = F.lit(False)
    for word in CUES:
        cue = F.contains(lower, F.lit(word)) | cue if " " not in word else cue | lower.rlike(word.replace(" ", _GAP))
    words = F.when(cue, F.regexp_extract_all(lower, F.lit(f"({_WORD})"), 1)).otherwise(F.array().cast("array<string>"))
    openings = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(_OPENINGS), i)), lambda i: i.isNotNull())

    def matches(excerpt: Column) -> Column:
        applying = F.filter("_rules", lambda r: F.contains(excerpt["text"], r["keyword"]) & F.rlike(excerpt["text"], r["pattern"]))
        length = lambda r: F.size(F.split(F.regexp_substr(excerpt["text"], r["pattern"]), " "))
        return F.transform(applying, lambda r: F.struct(
            excerpt["start"].alias("start"), (excerpt["start"] + length(r)).alias("end"), r["label"].alias("label"),
            r["priority"].alias("priority"), r["confidence"].alias("confidence"), r["phrase"].alias("phrase")))

    excerpts = F.transform("_openings", lambda i: F.struct(
        i.alias("start"), F.concat(F.array_join(F.slice("_words", i + 1, EXCERPT_WORDS), " "), F.lit(" ")).alias("text")))

    # Of the detections at one word, the strongest, then the longest, stands for all; so at
    # most EXCERPT_WORDS earlier ones can contain a later one.
    strongest = lambda found: F.array_min(F.transform(found, lambda d: F.struct(
        d["priority"].alias("priority"), (-d["end"]).alias("back"), d["start"].alias("start"), d["end"].alias("end"),
        d["label"].alias("label"), d["confidence"].alias("confidence"))))
    at_word = F.transform(F.filter("_found", lambda f: F.size(f) > 0), strongest)
    contained = lambda d, i: F.exists(
        F.slice("_best", F.greatest(i - EXCERPT_WORDS + 1, F.lit(1)), F.least(i, F.lit(EXCERPT_WORDS))),
        lambda o: (o["start"] < d["start"]) & (o["end"] >= d["end"]) & (o["priority"] <= d["priority"]))
    tidy = lambda d: F.struct(*[d[name].alias(name) for name in ("start", "end", "label", "priority", "confidence")])
    return (docs.withColumn("n_words", F.regexp_count(column, F.lit(_WORD)).cast("bigint"))
            .withColumn("_words", words).withColumn("_openings", openings).withColumn("_rules", _rules())
            .withColumn("_found", F.transform(excerpts, matches)).withColumn("_best", at_word)
            .withColumn("phrases", F.transform(F.filter(F.flatten("_found"), lambda d: d["phrase"]), tidy))
            .withColumn("licenses", F.transform(F.filter("_best", lambda d, i: ~contained(d, i)), tidy))
            .drop("_words", "_openings", "_rules", "_found", "_best"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document: plain phrases, labels and the confidence of the best rule."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    starts = F.transform("phrases", lambda d: d["start"].cast("bigint"))
    labels = lambda name: F.transform(name, lambda d: d["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(labels("phrases")).alias("base_labels"),
        joined(F.concat(labels("phrases"), labels("licenses"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
