"""How quality filters interact: what each removes, alone and in every order.

Five filters fail a text that
  A  has fewer than 200 words,
  B  has fewer than 50 distinct words in 100,
  C  has more than 2 capital letters (A-Z) in 100 characters,
  D  holds a symbol of #$%&*| anywhere,
  E  equals the text of a smaller document id.
E is an existential self-join: a document fails if its hash and text meet a smaller id. The ids
that fail E are united with the other failures, each document becomes one combination of bits,
and all orders are worked out from the counts of combinations, never from the documents again.

Null text is empty text, a null part the empty string. Rows that share an id are one document
and fail what any of them fails; rows without an id are one document too. Documents without
labels are neither good nor toxic. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.session import work_root

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 2


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that ``text`` fails (A is 1, B is 2, ...)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [F.size(words) < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * F.size(words),
             100 * capitals > MAX_CAPITAL_PERCENT * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))


def later_copies(docs: DataFrame, text: Column, doc_id: str) -> DataFrame:
    """Ids of documents whose text is also that of a smaller id.

    The smaller side is reduced first: one row for each text that occurs again, with its least
    id. It is stored, so that a text held by very many documents is split over tasks by adaptive
    execution when the others look for it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    folder = f"{work_root(spark)}/repeated_texts/{uuid.uuid4().hex}"
    (rows.groupBy("hash", "text").agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
     .where("least < greatest").select("hash", F.col("text").alias("same"), "least").write.parquet(folder))
    repeated = spark.read.parquet(folder).withColumnRenamed("hash", "of")
    smaller = (F.col("hash") == F.col("of")) & (F.col("text") == F.col("same")) & (F.col("least") < F.col("id"))
    return rows.join(repeated, smaller, "left_semi").select("id")


def failure_combinations(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                         part: str = "source") -> DataFrame:
    """(part, failures, documents, good, toxic): documents by part and by the set of filters they fail."""
    words = F.coalesce(F.col(text).cast("string"), F.lit(""))
    none = F.lit(None)
    row = lambda df, key, of=none, bits=none, good=none, toxic=none: df.select(
        F.col(key).alias("id"), of.cast("string").alias("part"), bits.cast("int").alias("bits"),
        good.cast("boolean").alias("good"), toxic.cast("boolean").alias("toxic"))
    copies = F.lit(1 << FILTERS.index("E"))
    rows = (row(docs, doc_id, F.coalesce(F.col(part).cast("string"), F.lit("")), text_failures(words))
            .unionAll(row(later_copies(docs, words, doc_id), "id", bits=copies))
            .unionAll(row(labels, "doc_id", good=F.col("quality") == 1, toxic=F.col("toxic") == 1)))
    found = rows.groupBy("id").agg(F.max("part").alias("part"), F.bit_or("bits").alias("failures"),
                                   F.max("good").alias("good"), F.max("toxic").alias("toxic")).where("part is not null")
    return found.groupBy("part", "failures").agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"),
                                                 F.count_if("toxic").alias("toxic"))


def audit_orders(combinations: DataFrame) -> DataFrame:
    """What every filter removes at its place in each of the 120 orders, per part.

    ``shapley`` sums a filter's removals over all orders; divided by 120 it is the filter's fair
    share of everything removed.
    """
    orders = F.explode(F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ","))
    steps = (combinations.select("*", orders.alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")))
    place = lambda letter: F.instr("filter_order", letter)
    bit = sum((F.when(place(f) == F.col("step"), 1 << k).otherwise(0) for k, f in enumerate(FILTERS)), F.lit(0))
    before = sum((F.when(place(f) < F.col("step"), 1 << k).otherwise(0) for k, f in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumns({"bit": bit, "before": before})
    fails = F.col("failures").bitwiseAND(F.col("bit")) > 0
    reached = F.col("failures").bitwiseAND(F.col("before")) == 0
    count = lambda where, of="documents": F.sum(F.when(where, F.col(of)).otherwise(0))
    counted = steps.groupBy("part", "filter_order", "step", "bit").agg(
        count(reached & ~fails).alias("kept"), count(reached & fails).alias("removed"),
        count(~reached & fails).alias("redundant"), count(F.col("failures") == F.col("bit")).alias("unique_fails"),
        count(reached & fails, "good").alias("good_lost"), count(reached & fails, "toxic").alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, per source."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return audit_orders(failure_combinations(read("documents").select("doc_id", "text", "source"), read("labels")))


DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
w AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM d),
f AS (SELECT part, l.quality IS NOT DISTINCT FROM 1 AS good, l.toxic IS NOT DISTINCT FROM 1 AS toxic, [
    len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words),
    100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * len(text), regexp_matches(text, '[#$%&*|]'),
    EXISTS (SELECT 1 FROM d s WHERE s.text = w.text AND s.doc_id < w.doc_id)] AS fails
  FROM w LEFT JOIN labels l ON w.doc_id = l.doc_id),
letters AS (SELECT unnest([1, 2, 3, 4, 5]) AS i),
orders AS (SELECT [a.i, b.i, c.i, e.i, g.i] AS o FROM letters a, letters b, letters c, letters e, letters g
  WHERE len(list_distinct([a.i, b.i, c.i, e.i, g.i])) = 5),
steps AS (SELECT o, i AS step, f.part, f.good, f.toxic, fails[o[i]] AS own, list_bool_or([fails[k] FOR k IN o[1:i - 1]]) AS earlier,
    len([x FOR x IN fails IF x]) AS n FROM f, orders, letters),
counted AS (SELECT part, array_to_string([chr(64 + k) FOR k IN o], '') AS filter_order, CAST(step AS INTEGER) AS step, o[step] AS filter,
    count(*) FILTER (WHERE NOT own AND earlier IS NOT true) AS kept, count(*) FILTER (WHERE own AND earlier IS NOT true) AS removed,
    count(*) FILTER (WHERE own AND earlier) AS redundant, count(*) FILTER (WHERE own AND n = 1) AS unique_fails,
    count(*) FILTER (WHERE own AND earlier IS NOT true AND good) AS good_lost,
    count(*) FILTER (WHERE own AND earlier IS NOT true AND toxic) AS toxic_lost FROM steps GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley FROM counted
"""
