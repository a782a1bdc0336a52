"""Yearly reporting and the next survey campaign: one answer per graduate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.operators.joins import lookup
from alumstar.operators.measures import data_version
from alumstar.session import store_root
from alumstar.sources.sinks import publish
from alumstar.sources.tables import Warehouse

ABSORBED, WORKING, EMPLOYED = ("1", "3", "4", "6", "7"), ("1", "3", "6", "7"), ("1", "6")
LEARNING = ("Kompetensi_A", "MetodePembelajaran")


def _option(key: str) -> Column:
    """Third field of an option key, NULL if it has fewer."""
    return F.get(F.split(key, ":"), 2)


def _statuses(wh: Warehouse) -> DataFrame:
    return wh.statuses.select("status_alumni_sk", _option("id_status_alumni").alias("code"), F.lit(True).alias("known"))


def _last_responses(wh: Warehouse, how: str, columns: tuple[str, ...]) -> DataFrame:
    """The last response of each graduate by load time, then snapshot and response key.

    A maximum over structs combines before the shuffle, so no graduate's rows are sorted.
    """
    df = lookup(wh.responses.select("id_alumni", "id_waktu", "id_fact", *columns), wh.snapshots, "id_waktu",
                {"tanggal_refresh": "tanggal_refresh"}, small=wh.fits("dim_waktu", ["tanggal_refresh"]), how=how)
    last = F.max(F.struct("tanggal_refresh", "id_waktu", "id_fact", *columns)).alias("last")
    return df.groupBy("id_alumni").agg(last).select("id_alumni", "last.*")


def indicator_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Absorption, fast job finding, field fit and pay per programme and graduation cohort,
    each graduate counted once by the last response; published as a table."""
    wh = Warehouse.of(spark, sf_dir)
    df = _last_responses(wh, "inner", ("prodi_sk", "status_alumni_sk", "kesesuaian_bidang_sk", "masa_tunggu_bekerja", "flag_above_ump"))
    fits = wh.field_fits.select("kesesuaian_bidang_sk", _option("id_kesesuaian_bidang").alias("fit"))
    df = lookup(df, wh.programmes, "prodi_sk", {"id_prodi": "id_prodi"}, small=wh.fits("dim_prodi", ["id_prodi"]))
    df = lookup(df, _statuses(wh), "status_alumni_sk", {"code": "code"}, small=wh.small("dim_status_alumni"))
    df = lookup(df, fits, "kesesuaian_bidang_sk", {"fit": "fit"}, small=wh.small("dim_kesesuaian_bidang"))
    df = df.join(wh.graduates.select("id_alumni", "tahun_lulus"), "id_alumni", "left")
    share = lambda part, whole: F.try_divide(F.count_if(part).cast("double"), F.count_if(whole))
    everyone, employed, wait = F.lit(True), F.col("code").isin(*EMPLOYED), F.col("masa_tunggu_bekerja")
    report = df.groupBy("id_prodi", "tahun_lulus").agg(
        F.count("*").alias("graduates"),
        share(F.col("code").isin(*ABSORBED), everyone).alias("absorbed_share"),
        share(F.col("code").isin(*WORKING) & (wait > 0) & (wait <= 6), everyone).alias("fast_share"),
        share(employed & F.col("fit").isin("1", "2", "3"), employed & F.col("fit").isin("1", "2", "3", "4", "5")).alias("in_field_share"),
        share(F.col("flag_above_ump") == 1, F.col("flag_above_ump").isin(0, 1)).alias("above_wage_share"))
    return spark.read.parquet(publish(report, store_root(spark, sf_dir), "indicator_report", data_version(wh.snapshots)))


_LAST_SQL = """
SELECT f.*, w.tanggal_refresh FROM (SELECT DISTINCT * FROM fact_survei_alumni) f {how} JOIN dim_waktu w ON f.id_waktu = w.id_waktu
QUALIFY row_number() OVER (PARTITION BY f.id_alumni ORDER BY w.tanggal_refresh DESC NULLS LAST, f.id_waktu DESC, f.id_fact DESC) = 1"""

INDICATOR_REPORT_SQL = f"""
WITH r AS (SELECT p.id_prodi, a.tahun_lulus, split_part(s.id_status_alumni, ':', 3) AS code,
    split_part(k.id_kesesuaian_bidang, ':', 3) AS fit, l.masa_tunggu_bekerja AS wait, l.flag_above_ump AS flag
  FROM ({_LAST_SQL.format(how="")}) l LEFT JOIN dim_prodi p ON l.prodi_sk = p.prodi_sk
  LEFT JOIN dim_status_alumni s ON l.status_alumni_sk = s.status_alumni_sk
  LEFT JOIN dim_kesesuaian_bidang k ON l.kesesuaian_bidang_sk = k.kesesuaian_bidang_sk
  LEFT JOIN (SELECT DISTINCT id_alumni, tahun_lulus FROM dim_alumni) a ON l.id_alumni = a.id_alumni)
SELECT id_prodi, tahun_lulus, count(*) AS graduates,
  count(*) FILTER (WHERE code IN ('1','3','4','6','7')) / CAST(count(*) AS DOUBLE) AS absorbed_share,
  count(*) FILTER (WHERE code IN ('1','3','6','7') AND wait > 0 AND wait <= 6) / CAST(count(*) AS DOUBLE) AS fast_share,
  count(*) FILTER (WHERE code IN ('1','6') AND fit IN ('1','2','3'))
    / CAST(nullif(count(*) FILTER (WHERE code IN ('1','6') AND fit IN ('1','2','3','4','5')), 0) AS DOUBLE) AS in_field_share,
  count(*) FILTER (WHERE flag = 1) / CAST(nullif(count(*) FILTER (WHERE flag IN (0, 1)), 0) AS DOUBLE) AS above_wage_share
FROM r GROUP BY 1, 2
"""


def curriculum_job_link(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per programme and indicator: ratings of learning by graduates who found work within six
    months, against those who took longer."""
    wh = Warehouse.of(spark, sf_dir)
    wait, working = F.col("masa_tunggu_bekerja"), F.col("code").isin(*WORKING)
    answers = lookup(wh.responses.select("id_alumni", "id_waktu", "id_fact", "status_alumni_sk", "masa_tunggu_bekerja"),
                     _statuses(wh), "status_alumni_sk", {"code": "code"}, small=wh.small("dim_status_alumni"))
    fast = F.when(working & (wait > 0) & (wait <= 6), True).when(working & (wait > 6), False)
    answers = (answers.groupBy("id_alumni", "id_waktu").agg(F.max(F.struct("id_fact", fast.alias("fast"))).alias("last"))
               .select("id_alumni", "id_waktu", "last.fast").where("fast is not null"))
    learning = wh.indicators.where(F.col("kategori_pertanyaan").isin(*LEARNING)).select("id_indikator_evaluasi").distinct()
    learning = F.broadcast(learning) if wh.small("dim_indikator_evaluasi") else learning
    ratings = wh.clean("fact_range_evaluasi", lambda f: f.where("skor is not null").join(learning, "id_indikator_evaluasi", "left_semi"))
    df = ratings.select("id_alumni", "id_waktu", "prodi_sk", "id_indikator_evaluasi", "skor").join(answers, ["id_alumni", "id_waktu"])
    df = lookup(df, wh.programmes, "prodi_sk", {"id_prodi": "id_prodi"}, small=wh.fits("dim_prodi", ["id_prodi"]))
    skor = lambda fast: F.avg(F.when(F.col("fast") == fast, F.col("skor")))
    return df.groupBy("id_prodi", "id_indikator_evaluasi").agg(
        F.count_if("fast").alias("fast_ratings"), F.count_if(~F.col("fast")).alias("slow_ratings"),
        skor(True).alias("avg_fast"), skor(False).alias("avg_slow")).withColumn("difference", F.col("avg_fast") - F.col("avg_slow"))


CURRICULUM_JOB_LINK_SQL = """
WITH a AS (SELECT f.id_alumni, f.id_waktu, f.masa_tunggu_bekerja AS wait, split_part(s.id_status_alumni, ':', 3) AS code
  FROM (SELECT DISTINCT * FROM fact_survei_alumni) f LEFT JOIN dim_status_alumni s ON f.status_alumni_sk = s.status_alumni_sk
  QUALIFY row_number() OVER (PARTITION BY f.id_alumni, f.id_waktu ORDER BY f.id_fact DESC) = 1),
r AS (SELECT p.id_prodi, e.id_indikator_evaluasi, e.skor, a.wait <= 6 AS fast
  FROM (SELECT DISTINCT * FROM fact_range_evaluasi) e JOIN a ON e.id_alumni = a.id_alumni AND e.id_waktu = a.id_waktu
  JOIN dim_indikator_evaluasi i ON e.id_indikator_evaluasi = i.id_indikator_evaluasi
  LEFT JOIN dim_prodi p ON e.prodi_sk = p.prodi_sk
  WHERE e.skor IS NOT NULL AND i.kategori_pertanyaan IN ('Kompetensi_A', 'MetodePembelajaran')
    AND a.code IN ('1','3','6','7') AND a.wait > 0)
SELECT id_prodi, id_indikator_evaluasi, count(*) FILTER (WHERE fast) AS fast_ratings, count(*) FILTER (WHERE NOT fast) AS slow_ratings,
  avg(skor) FILTER (WHERE fast) AS avg_fast, avg(skor) FILTER (WHERE NOT fast) AS avg_slow,
  avg(skor) FILTER (WHERE fast) - avg(skor) FILTER (WHERE NOT fast) AS difference
FROM r GROUP BY 1, 2
"""


def follow_up_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Graduates to contact: those who never answered, and those whose last answer left their
    employment status open."""
    wh = Warehouse.of(spark, sf_dir)
    last = lookup(_last_responses(wh, "left", ("status_alumni_sk",)), _statuses(wh), "status_alumni_sk",
                  {"code": "code", "known": "known"}, small=wh.small("dim_status_alumni"))
    last = last.select("id_alumni", F.col("tanggal_refresh").alias("last_answer"),
                       (F.col("known").isNull() | F.coalesce(F.col("code") == "0", F.lit(False))).alias("open"))
    reason = F.when(F.col("open").isNull(), "never answered").when(F.col("open"), "status open")
    return (wh.graduates.select("id_alumni", F.trim("nim").alias("nim"), "nama", "tahun_lulus").join(last, "id_alumni", "left")
            .withColumn("reason", reason).where("reason is not null")
            .select("id_alumni", "nim", "nama", "tahun_lulus", "reason", "last_answer"))


FOLLOW_UP_LIST_SQL = f"""
SELECT a.id_alumni, trim(a.nim, ' ') AS nim, a.nama, a.tahun_lulus,
  CASE WHEN l.id_alumni IS NULL THEN 'never answered' ELSE 'status open' END AS reason, l.tanggal_refresh AS last_answer
FROM (SELECT DISTINCT * FROM dim_alumni) a LEFT JOIN ({_LAST_SQL.format(how="LEFT")}) l ON a.id_alumni = l.id_alumni
LEFT JOIN dim_status_alumni s ON l.status_alumni_sk = s.status_alumni_sk
WHERE l.id_alumni IS NULL OR s.status_alumni_sk IS NULL OR split_part(s.id_status_alumni, ':', 3) = '0'
"""
