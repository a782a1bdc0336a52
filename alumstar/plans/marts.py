"""Flat marts: each fact with every dimension attribute a dashboard needs, written as a
table partitioned by snapshot year, the slice every dashboard filters on, so a year's
query reads only its folders. Lookups keep one row per fact row; attribute names are
prefixed where dimensions share column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alumstar.operators.measures import data_version
from alumstar.plans import sql as S
from alumstar.plans.model import attach, with_fit, with_graduate, with_indicator, with_programme, with_snapshot, with_status
from alumstar.session import store_root
from alumstar.operators.rollups import fingerprint, refresh_rollup
from alumstar.sources.tables import Warehouse

OUTCOME_MART_COLUMNS = [
    "id_fact", "id_alumni", "id_waktu", "nim", "tahun_lulus", "tahun_snapshot", "minggu_snapshot",
    "tanggal_refresh", "jenjang", "jurusan", "nama_prodi", "status_label", "status_code", "fit_label",
    "fit_code", "kesesuaian_level_sk", "employer_name", "employer_type", "employer_city", "business_city",
    "business_role", "study_university", "study_major", "masa_tunggu_bekerja", "masa_tunggu_wirausaha",
    "take_home_pay", "flag_above_ump"]


def _publish(spark, sf_dir, wh, name, df, dealt=False) -> DataFrame:
    """Build the mart over the tables as they are now and publish it; return its rows."""
    location, _ = refresh_rollup(spark, lambda: df, store_root(spark, sf_dir), name, data_version(wh.snapshots),
                                 partition_by=["tahun_snapshot"], definition=fingerprint(name, *df.columns), always=True, dealt=dealt)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def build_outcome_mart(wh: Warehouse) -> DataFrame:
    """Responses with graduate, snapshot, current programme, status, field fit, current
    employer, current business and further-study attributes attached."""
    df = with_graduate(wh, wh.responses, ("nim", "tahun_lulus"))
    df = with_snapshot(wh, df, ("tahun_snapshot", "minggu_snapshot", "tanggal_refresh"))
    df = with_fit(wh, with_status(wh, with_programme(wh, df)), label="fit_label")
    df = attach(wh, df, "dim_perusahaan", {"employer_name": "company_name", "employer_type": "label_jenis_perusahaan",
                                           "employer_city": "nama_kota"}, current=True)
    df = attach(wh, df, "dim_wirausaha", {"business_city": "nama_kota", "business_role": "jabatan"}, current=True)
    df = attach(wh, df, "dim_studi_lanjut", {"study_university": "perguruan_tinggi", "study_major": "program_studi"})
    return df.select(*OUTCOME_MART_COLUMNS)


def outcome_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The outcome mart, published as a table on every call."""
    wh = Warehouse.of(spark, sf_dir)
    return _publish(spark, sf_dir, wh, "outcome_mart", build_outcome_mart(wh))


OUTCOME_MART_SQL = f"""
SELECT f.id_fact, f.id_alumni, f.id_waktu, a.nim, a.tahun_lulus, w.tahun_snapshot, w.minggu_snapshot, w.tanggal_refresh,
  p.jenjang, p.jurusan, p.nama_prodi, s.label AS status_label, s.code AS status_code, k.label AS fit_label,
  k.code AS fit_code, f.kesesuaian_level_sk, e.company_name AS employer_name, e.label_jenis_perusahaan AS employer_type,
  e.nama_kota AS employer_city, b.nama_kota AS business_city, b.jabatan AS business_role,
  t.perguruan_tinggi AS study_university, t.program_studi AS study_major, f.masa_tunggu_bekerja,
  f.masa_tunggu_wirausaha, f.take_home_pay, f.flag_above_ump
FROM {S.RESPONSES} f
LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
LEFT JOIN dim_waktu w ON f.id_waktu = w.id_waktu
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
LEFT JOIN {S.STATUS} s ON f.status_alumni_sk = s.status_alumni_sk
LEFT JOIN {S.FIT} k ON f.kesesuaian_bidang_sk = k.kesesuaian_bidang_sk
LEFT JOIN {S.CURRENT_EMPLOYERS} e ON f.perusahaan_sk = e.perusahaan_sk
LEFT JOIN {S.CURRENT_BUSINESSES} b ON f.wirausaha_sk = b.wirausaha_sk
LEFT JOIN dim_studi_lanjut t ON f.id_studi_lanjut = t.id_studi_lanjut
"""


def rating_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings with graduate, snapshot, current programme and indicator attributes attached.

    Ratings are many, and wide once they have their labels. Dropping repeats has dealt them to
    tasks of bounded size, which write them without another shuffle.
    """
    wh = Warehouse.of(spark, sf_dir)
    df = with_snapshot(wh, with_graduate(wh, wh.ratings), ("tahun_snapshot", "minggu_snapshot"))
    df = with_indicator(wh, with_programme(wh, df), ("kode_field", "kategori_pertanyaan", "jenis_skala", "grup_gap"))
    cols = ["id_range_evaluasi", "id_alumni", "id_indikator_evaluasi", "tahun_lulus", "tahun_snapshot",
            "minggu_snapshot", "jenjang", "jurusan", "nama_prodi", "kode_field", "kategori_pertanyaan",
            "jenis_skala", "grup_gap", "skor"]
    return _publish(spark, sf_dir, wh, "rating_mart", df.select(*cols), dealt=True)


RATING_MART_SQL = f"""
SELECT f.id_range_evaluasi, f.id_alumni, f.id_indikator_evaluasi, a.tahun_lulus, w.tahun_snapshot, w.minggu_snapshot,
  p.jenjang, p.jurusan, p.nama_prodi, i.kode_field, i.kategori_pertanyaan, i.jenis_skala, i.grup_gap, f.skor
FROM {S.RATINGS} f
LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
LEFT JOIN dim_waktu w ON f.id_waktu = w.id_waktu
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
LEFT JOIN dim_indikator_evaluasi i ON f.id_indikator_evaluasi = i.id_indikator_evaluasi
"""


def choice_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ticked options with graduate, snapshot, current programme and reason attributes."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_snapshot(wh, with_graduate(wh, wh.choices), ("tahun_snapshot",))
    df = with_indicator(wh, with_programme(wh, df), ("kode_field", "label_pertanyaan"))
    cols = ["id_multi_select", "id_alumni", "id_indikator_evaluasi", "tahun_lulus", "tahun_snapshot", "jenjang",
            "jurusan", "nama_prodi", "kode_field", "label_pertanyaan"]
    return _publish(spark, sf_dir, wh, "choice_mart", df.select(*cols), dealt=True)


CHOICE_MART_SQL = f"""
SELECT f.id_multi_select, f.id_alumni, f.id_indikator_evaluasi, a.tahun_lulus, w.tahun_snapshot,
  p.jenjang, p.jurusan, p.nama_prodi, i.kode_field, i.label_pertanyaan
FROM {S.CHOICES} f
LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
LEFT JOIN dim_waktu w ON f.id_waktu = w.id_waktu
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
LEFT JOIN dim_indikator_evaluasi i ON f.id_indikator_evaluasi = i.id_indikator_evaluasi
"""
