"""Reports over ticked reasons (``fact_multi_select``): options ticked and graduates ticking.

Distinct graduates do not add up across groups, so every distinct count here is computed
exactly at its own grain (or merged from stored graduate keys, see the rollups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.functions.predicates import ratio
from alumstar.operators.measures import aggregate
from alumstar.plans import sql as S
from alumstar.plans.model import choice, with_indicator, with_programme
from alumstar.sources.tables import Warehouse


def choice_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Options ticked and distinct graduates who ticked any option."""
    wh = Warehouse.of(spark, sf_dir)
    return aggregate(wh.choices, choice())


CHOICE_KPIS_SQL = f"""
SELECT count(*) AS count_pilihan, count(DISTINCT id_alumni) AS count_alumni_unik FROM {S.CHOICES}
"""


def distinct_graduates_by_option(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Options ticked and exact distinct graduates per reason indicator."""
    wh = Warehouse.of(spark, sf_dir)
    per = aggregate(wh.choices, choice(), by=["id_indikator_evaluasi"])
    out = with_indicator(wh, per, ("kode_field", "label_pertanyaan"))
    return out.select("id_indikator_evaluasi", "kode_field", "label_pertanyaan",
                      "count_pilihan", "count_alumni_unik")


DISTINCT_GRADUATES_BY_OPTION_SQL = f"""
SELECT c.id_indikator_evaluasi, i.kode_field, i.label_pertanyaan, count(*) AS count_pilihan,
       count(DISTINCT c.id_alumni) AS count_alumni_unik
FROM {S.CHOICES} c LEFT JOIN dim_indikator_evaluasi i ON c.id_indikator_evaluasi = i.id_indikator_evaluasi
GROUP BY 1, 2, 3
"""


def approx_distinct_choosers(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct graduates per reason indicator (HyperLogLog++, relative standard
    deviation ``rsd``); every row is read, none is sampled."""
    wh = Warehouse.of(spark, sf_dir)
    return (wh.choices.groupBy("id_indikator_evaluasi")
            .agg(F.approx_count_distinct("id_alumni", rsd).cast("double").alias("approx_alumni_unik")))


def reason_share_by_programme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per programme and reason: distinct graduates who ticked it, and their share of the
    distinct graduates of that programme who ticked any reason."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_programme(wh, wh.choices)
    by = ["jenjang", "jurusan", "nama_prodi"]
    ticked = df.select(*by, "id_indikator_evaluasi", "id_alumni").distinct()
    # One of a graduate's reasons stands for the graduate in the programme's total.
    first = F.row_number().over(Window.partitionBy(*by, "id_alumni").orderBy("id_indikator_evaluasi")) == 1
    counts = ticked.withColumn("__first", first).groupBy(*by, "id_indikator_evaluasi").agg(
        F.count(F.lit(1)).alias("count_alumni_unik"), F.count_if("__first").alias("__first"))
    out = counts.withColumn("share", ratio("count_alumni_unik", F.sum("__first").over(Window.partitionBy(*by))))
    return with_indicator(wh, out, ("label_pertanyaan",)).select(
        *by, "id_indikator_evaluasi", "label_pertanyaan", "count_alumni_unik", "share")


REASON_SHARE_BY_PROGRAMME_SQL = f"""
WITH c AS (SELECT p.jenjang, p.jurusan, p.nama_prodi, f.id_indikator_evaluasi, f.id_alumni
           FROM {S.CHOICES} f LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk),
r AS (SELECT jenjang, jurusan, nama_prodi, id_indikator_evaluasi, count(DISTINCT id_alumni) AS n FROM c GROUP BY ALL),
t AS (SELECT jenjang, jurusan, nama_prodi, count(DISTINCT id_alumni) AS n FROM c GROUP BY ALL)
SELECT r.jenjang, r.jurusan, r.nama_prodi, r.id_indikator_evaluasi, i.label_pertanyaan, r.n AS count_alumni_unik,
  CAST(r.n AS DOUBLE) / t.n AS share
FROM r JOIN t ON r.jenjang IS NOT DISTINCT FROM t.jenjang AND r.jurusan IS NOT DISTINCT FROM t.jurusan
  AND r.nama_prodi IS NOT DISTINCT FROM t.nama_prodi
LEFT JOIN dim_indikator_evaluasi i ON r.id_indikator_evaluasi = i.id_indikator_evaluasi
"""
