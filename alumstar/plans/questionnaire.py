"""Reviews of the questionnaire itself: answer options and rating scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.functions.predicates import ratio
from alumstar.operators.joins import lookup
from alumstar.plans import sql as S
from alumstar.plans.model import attach, with_programme, with_snapshot
from alumstar.sources.tables import Warehouse


def level_fit_by_programme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well jobs match the degree level: responses per programme and level-fit label, and
    each label's share of the programme's labelled responses.

    Programmes are told apart by business key, so a renamed one stays one; labels compare
    without regard to case, which the questionnaires use differently. Responses are counted by
    their keys first and labelled afterwards.
    """
    wh = Warehouse.of(spark, sf_dir)
    keyed = wh.responses.groupBy("prodi_sk", "kesesuaian_level_sk").agg(F.count(F.lit(1)).alias("n"))
    labelled = attach(wh, with_programme(wh, keyed, {"id_prodi": "id_prodi"}, current=False), "dim_kesesuaian_level",
                      {"level_label": F.lower("label")})
    counts = labelled.groupBy("id_prodi", "level_label").agg(F.sum("n").alias("count_alumni"))
    with_label = F.when(F.col("level_label").isNotNull(), F.col("count_alumni"))
    return counts.withColumn("level_share", ratio(with_label, F.sum(with_label).over(Window.partitionBy("id_prodi"))))


LEVEL_FIT_BY_PROGRAMME_SQL = f"""
SELECT p.id_prodi, lower(l.label) AS level_label, count(*) AS count_alumni,
  CASE WHEN lower(l.label) IS NOT NULL THEN CAST(count(*) AS DOUBLE) / sum(count(l.label)) OVER (PARTITION BY p.id_prodi) END AS level_share
FROM {S.RESPONSES} f LEFT JOIN dim_prodi p ON f.prodi_sk = p.prodi_sk
LEFT JOIN dim_kesesuaian_level l ON f.kesesuaian_level_sk = l.kesesuaian_level_sk
GROUP BY 1, 2
"""


def rating_scale_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How consistently graduates rate the questions of each category, per snapshot year
    (Cronbach's alpha over complete forms).

    A form is what one graduate rated in one category at one snapshot; it holds at most one
    score for each of the category's few questions. Alpha follows from exact integer sums:
    of squared scores, of each question's scores, and of the forms' totals.
    """
    wh = Warehouse.of(spark, sf_dir)
    asked = Window.partitionBy("kategori_pertanyaan")
    questions = wh.indicators.where("jenis_skala = 'range'").select(
        "id_indikator_evaluasi", "kategori_pertanyaan", F.count(F.lit(1)).over(asked).alias("items"))
    ratings = wh.by_graduate("fact_range_evaluasi", wh.table("fact_range_evaluasi"))
    rated = lookup(ratings, questions, "id_indikator_evaluasi",
                   {"kategori_pertanyaan": "kategori_pertanyaan", "items": "items"},
                   small=wh.small("dim_indikator_evaluasi"), how="inner")
    # The last of repeated ratings counts, which also drops exact copies.
    scores = rated.groupBy("id_alumni", "id_waktu", "kategori_pertanyaan", "items", "id_indikator_evaluasi").agg(
        F.max_by("skor", "id_range_evaluasi").alias("skor"))
    given = F.when(F.col("skor") != 0, F.struct("id_indikator_evaluasi", "skor"))
    forms = scores.groupBy("id_alumni", "id_waktu", "kategori_pertanyaan", "items").agg(
        F.collect_list(given).alias("scores"), F.sum(F.when(F.col("skor") != 0, F.col("skor"))).alias("total"))
    forms = with_snapshot(wh, forms, ("tahun_snapshot",)).withColumn("complete", F.size("scores") == F.col("items"))
    by = ["kategori_pertanyaan", "tahun_snapshot"]
    exact = lambda c: F.sum(c.cast("decimal(18,0)")).cast("decimal(19,0)")
    total = F.when(F.col("complete"), F.col("total"))
    per_form = forms.groupBy(*by, "items").agg(
        F.count(F.lit(1)).alias("forms"), F.count_if("complete").alias("complete_forms"),
        exact(total).alias("totals"), exact(total * total).alias("squared_totals"))
    per_item = (forms.where("complete").select(*by, F.explode("scores").alias("s"))
                .groupBy(*by, "s.id_indikator_evaluasi")
                .agg(exact(F.col("s.skor")).alias("sum"), exact(F.col("s.skor") * F.col("s.skor")).alias("squares"))
                .groupBy(*by).agg(F.sum(F.col("sum") * F.col("sum")).cast("double").alias("squared_sums"),
                                  F.sum("squares").cast("double").alias("squares")))
    n, k = F.col("complete_forms"), F.col("items")
    joined = per_form.alias("f").join(F.broadcast(per_item.alias("i")), (
        F.col("f.kategori_pertanyaan").eqNullSafe(F.col("i.kategori_pertanyaan"))
        & F.col("f.tahun_snapshot").eqNullSafe(F.col("i.tahun_snapshot"))), "left")
    of_totals = (n.cast("decimal(19,0)") * F.col("squared_totals") - F.col("totals") * F.col("totals")).cast("double")
    of_items = n * F.col("squares") - F.col("squared_sums")
    alpha = F.when((k > 1) & (n > 1) & (of_totals > 0), k / (k - 1) * (1 - of_items / of_totals))
    return joined.select("f.kategori_pertanyaan", "f.tahun_snapshot", "items", "forms", "complete_forms", alpha.alias("alpha"))


RATING_SCALE_RELIABILITY_SQL = f"""
WITH q AS (SELECT id_indikator_evaluasi, kategori_pertanyaan, count(*) OVER (PARTITION BY kategori_pertanyaan) AS items
           FROM dim_indikator_evaluasi WHERE jenis_skala = 'range'),
s AS (SELECT r.id_alumni, r.id_waktu, q.kategori_pertanyaan, q.items, r.id_indikator_evaluasi, nullif(r.skor, 0) AS skor
      FROM {S.RATINGS} r JOIN q USING (id_indikator_evaluasi)
      QUALIFY row_number() OVER (PARTITION BY r.id_alumni, r.id_waktu, r.id_indikator_evaluasi ORDER BY r.id_range_evaluasi DESC) = 1),
f AS (SELECT id_alumni, id_waktu, kategori_pertanyaan, items, count(skor) = items AS complete, sum(skor) AS total FROM s GROUP BY 1, 2, 3, 4),
v AS (SELECT kategori_pertanyaan, tahun_snapshot, sum(spread) AS spread FROM (
        SELECT f.kategori_pertanyaan, w.tahun_snapshot, var_pop(s.skor) AS spread
        FROM f JOIN s USING (id_alumni, id_waktu, kategori_pertanyaan) LEFT JOIN dim_waktu w USING (id_waktu)
        WHERE f.complete GROUP BY 1, 2, s.id_indikator_evaluasi) GROUP BY 1, 2),
t AS (SELECT f.kategori_pertanyaan, w.tahun_snapshot, f.items, count(*) AS forms, count(*) FILTER (WHERE complete) AS complete_forms,
        var_pop(total) FILTER (WHERE complete) AS spread FROM f LEFT JOIN dim_waktu w USING (id_waktu) GROUP BY 1, 2, 3)
SELECT t.kategori_pertanyaan, t.tahun_snapshot, t.items, t.forms, t.complete_forms,
  CASE WHEN t.items > 1 AND t.complete_forms > 1 AND t.spread > 0 THEN t.items / (t.items - 1) * (1 - v.spread / t.spread) END AS alpha
FROM t LEFT JOIN v ON t.kategori_pertanyaan IS NOT DISTINCT FROM v.kategori_pertanyaan AND t.tahun_snapshot IS NOT DISTINCT FROM v.tahun_snapshot
"""
