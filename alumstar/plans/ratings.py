"""Reports over indicator ratings (``fact_range_evaluasi``), the largest fact.

Scores are taken as stored (0 is a value); a mean is the exact sum over the count of
non-NULL scores. Competency pairs set the level needed at work (``Kompetensi_B``)
against the level held at graduation (``Kompetensi_A``), matched by ``grup_gap``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.operators.analysis import paired_gap
from alumstar.operators.joins import keep_matching
from alumstar.operators.measures import aggregate
from alumstar.plans import sql as S
from alumstar.plans.model import rating, with_graduate, with_indicator, with_programme
from alumstar.sources.tables import Warehouse

HELD, NEEDED = "Kompetensi_A", "Kompetensi_B"


def score_by_indicator(spark: SparkSession, sf_dir: str, scale: str = "range") -> DataFrame:
    """Mean score per question and category for indicators on ``scale``, by category."""
    wh = Warehouse.of(spark, sf_dir)
    df = wh.clean("fact_range_evaluasi", lambda f: keep_matching(
        f, wh.indicators, "id_indikator_evaluasi", F.col("jenis_skala") == scale,
        small=wh.small("dim_indikator_evaluasi")))
    df = with_indicator(wh, df, ("label_pertanyaan", "kategori_pertanyaan"))
    return aggregate(df, rating("avg_skor"), by=["label_pertanyaan", "kategori_pertanyaan"],
                     order=[F.col("kategori_pertanyaan").asc_nulls_last(),
                            F.col("label_pertanyaan").asc_nulls_last()])


SCORE_BY_INDICATOR_SQL = f"""
SELECT i.label_pertanyaan, i.kategori_pertanyaan, {S.mean('r.skor')} AS avg_skor
FROM {S.RATINGS} r JOIN dim_indikator_evaluasi i
  ON r.id_indikator_evaluasi = i.id_indikator_evaluasi AND i.jenis_skala = 'range'
GROUP BY 1, 2
ORDER BY kategori_pertanyaan ASC NULLS LAST, label_pertanyaan ASC NULLS LAST
"""


def rating_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five rating measures over every rating, in one row."""
    wh = Warehouse.of(spark, sf_dir)
    return aggregate(wh.ratings, rating())


RATING_KPIS_SQL = f"""
SELECT count(*) AS rating_count, {S.mean('skor')} AS avg_skor, min(skor) AS min_skor,
       max(skor) AS max_skor, CAST(sum(skor) AS BIGINT) AS sum_skor
FROM {S.RATINGS}
"""


def ratings_by_programme_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating count and mean score per programme and question category."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_indicator(wh, with_programme(wh, wh.ratings), ("kategori_pertanyaan",))
    return aggregate(df, rating("rating_count", "avg_skor"),
                     by=["jenjang", "jurusan", "nama_prodi", "kategori_pertanyaan"])


RATINGS_BY_PROGRAMME_CATEGORY_SQL = f"""
SELECT p.jenjang, p.jurusan, p.nama_prodi, i.kategori_pertanyaan, count(*) AS rating_count,
       {S.mean('r.skor')} AS avg_skor
FROM {S.RATINGS} r
LEFT JOIN {S.CURRENT_PRODI} p ON r.prodi_sk = p.prodi_sk
LEFT JOIN dim_indikator_evaluasi i ON r.id_indikator_evaluasi = i.id_indikator_evaluasi
GROUP BY 1, 2, 3, 4
"""


def _competency_ratings(wh: Warehouse) -> DataFrame:
    """Ratings on either side of a competency pair, with their pair and side attached.

    The pair filter runs on the 34-row indicator table and reaches the ratings as a
    broadcast semi join before de-duplication.
    """
    pairs = (F.col("kategori_pertanyaan").isin(HELD, NEEDED) & F.col("grup_gap").isNotNull())
    df = wh.clean("fact_range_evaluasi", lambda f: keep_matching(
        f, wh.indicators, "id_indikator_evaluasi", pairs, small=wh.small("dim_indikator_evaluasi")))
    return with_indicator(wh, df, ("kategori_pertanyaan", "grup_gap"))


def competency_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per competency pair: mean score needed at work minus mean score held at graduation."""
    wh = Warehouse.of(spark, sf_dir)
    return paired_gap(_competency_ratings(wh), ["grup_gap"], "kategori_pertanyaan", "skor", HELD, NEEDED)


def _gap_sql(extra_cols: str, extra_join: str) -> str:
    return f"""
SELECT {extra_cols} i.grup_gap,
  CAST(sum(r.skor) FILTER (WHERE i.kategori_pertanyaan = 'Kompetensi_A') AS DOUBLE)
    / nullif(count(r.skor) FILTER (WHERE i.kategori_pertanyaan = 'Kompetensi_A'), 0) AS avg_a,
  CAST(sum(r.skor) FILTER (WHERE i.kategori_pertanyaan = 'Kompetensi_B') AS DOUBLE)
    / nullif(count(r.skor) FILTER (WHERE i.kategori_pertanyaan = 'Kompetensi_B'), 0) AS avg_b,
  avg_b - avg_a AS gap
FROM {S.RATINGS} r JOIN dim_indikator_evaluasi i ON r.id_indikator_evaluasi = i.id_indikator_evaluasi
{extra_join}
WHERE i.kategori_pertanyaan IN ('Kompetensi_A', 'Kompetensi_B') AND i.grup_gap IS NOT NULL
GROUP BY ALL
"""


COMPETENCY_GAP_SQL = _gap_sql("", "")


def competency_gap_by_programme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per programme and competency pair: mean score needed minus mean score held."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_programme(wh, _competency_ratings(wh))
    return paired_gap(df, ["jenjang", "jurusan", "nama_prodi", "grup_gap"], "kategori_pertanyaan",
                      "skor", HELD, NEEDED)


COMPETENCY_GAP_BY_PROGRAMME_SQL = _gap_sql(
    "p.jenjang, p.jurusan, p.nama_prodi,", f"LEFT JOIN {S.CURRENT_PRODI} p ON r.prodi_sk = p.prodi_sk")


def competency_gap_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per graduation cohort and competency pair: mean score needed at work minus mean
    score held at graduation, to follow how the gap moves across cohorts."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_graduate(wh, _competency_ratings(wh))
    return paired_gap(df, ["tahun_lulus", "grup_gap"], "kategori_pertanyaan", "skor", HELD, NEEDED)


COMPETENCY_GAP_BY_COHORT_SQL = _gap_sql(
    "a.tahun_lulus,", f"LEFT JOIN {S.GRADUATES} a ON r.id_alumni = a.id_alumni")
