"""Where graduates work and study: top employers, pay by employer type, provinces, and
further-study destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.functions.predicates import code_in, normalized_text
from alumstar.operators.analysis import share_within, top_k_per_group
from alumstar.operators.components import connected_components
from alumstar.operators.measures import aggregate, count_rows, maximum, mean, minimum
from alumstar.plans import sql as S
from alumstar.plans.model import EMPLOYED, attach, with_graduate, with_programme, with_status
from alumstar.sources.tables import Warehouse


def top_employers_by_level(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` employers (by business key, across versions) with most employed responses
    per degree level; ties by business key."""
    wh = Warehouse.of(spark, sf_dir)
    df = wh.clean("fact_survei_alumni", lambda f: f.where(F.col("perusahaan_sk").isNotNull()))
    df = with_status(wh, df, label=None).where(code_in(F.col("status_code"), EMPLOYED))
    df = attach(wh, df, "dim_perusahaan", {"id_perusahaan": "id_perusahaan"}, how="inner")
    df = with_programme(wh, df, {"jenjang": "jenjang"})
    counts = df.groupBy("jenjang", "id_perusahaan").agg(F.count(F.lit(1)).alias("responses"))
    top = top_k_per_group(counts, ["jenjang"], "id_perusahaan", "responses", k, rank="employer_rank")
    return top.select("jenjang", F.col("employer_rank").cast("int"), "id_perusahaan", "responses")


TOP_EMPLOYERS_BY_LEVEL_SQL = f"""
WITH c AS (
  SELECT p.jenjang, e.id_perusahaan, count(*) AS responses
  FROM {S.RESPONSES} f JOIN dim_perusahaan e ON f.perusahaan_sk = e.perusahaan_sk
  LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
  WHERE {S.EMPLOYED}
  GROUP BY 1, 2)
SELECT jenjang, CAST(employer_rank AS INTEGER) AS employer_rank, id_perusahaan, responses FROM (
  SELECT *, row_number() OVER (PARTITION BY jenjang ORDER BY responses DESC, id_perusahaan) AS employer_rank FROM c)
WHERE employer_rank <= 10
"""


def pay_by_employer_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pay of responses with a current employer version, by its ownership type and cohort."""
    wh = Warehouse.of(spark, sf_dir)
    pay = F.col("take_home_pay")
    df = wh.clean("fact_survei_alumni", lambda f: f.where(pay.isNotNull() & F.col("perusahaan_sk").isNotNull()))
    df = attach(wh, df, "dim_perusahaan", {"label_jenis_perusahaan": "label_jenis_perusahaan"},
                current=True, how="inner")
    df = with_graduate(wh, df)
    return aggregate(df, [count_rows("responses"), mean("avg_take_home_pay", pay),
                          minimum("min_take_home_pay", pay), maximum("max_take_home_pay", pay)],
                     by=["label_jenis_perusahaan", "tahun_lulus"])


PAY_BY_EMPLOYER_TYPE_SQL = f"""
SELECT e.label_jenis_perusahaan, a.tahun_lulus, count(*) AS responses, {S.mean('f.take_home_pay')} AS avg_take_home_pay,
  min(f.take_home_pay) AS min_take_home_pay, max(f.take_home_pay) AS max_take_home_pay
FROM {S.RESPONSES} f JOIN {S.CURRENT_EMPLOYERS} e ON f.perusahaan_sk = e.perusahaan_sk
LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
WHERE f.take_home_pay IS NOT NULL
GROUP BY 1, 2
"""


def employer_province_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses and share per province of the current employer version."""
    wh = Warehouse.of(spark, sf_dir)
    df = wh.clean("fact_survei_alumni", lambda f: f.where(F.col("perusahaan_sk").isNotNull()))
    df = attach(wh, df, "dim_perusahaan", {"nama_provinsi": "nama_provinsi"}, current=True, how="inner")
    counts = aggregate(df, [count_rows("count_alumni")], by=["nama_provinsi"])
    return share_within(counts, "count_alumni", [])


EMPLOYER_PROVINCE_SHARE_SQL = f"""
SELECT e.nama_provinsi, count(*) AS count_alumni, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM {S.RESPONSES} f JOIN {S.CURRENT_EMPLOYERS} e ON f.perusahaan_sk = e.perusahaan_sk
GROUP BY 1
"""


def study_destinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Universities graduates go on to, spellings differing only in case or blanks merged:
    responses and distinct graduates per university."""
    wh = Warehouse.of(spark, sf_dir)
    df = wh.clean("fact_survei_alumni", lambda f: f.where(F.col("id_studi_lanjut").isNotNull()))
    df = attach(wh, df, "dim_studi_lanjut", {"university": normalized_text("perguruan_tinggi")}, how="inner")
    return df.groupBy("university").agg(F.count(F.lit(1)).alias("count_alumni"),
                                         F.count_distinct("id_alumni").alias("graduates"))


STUDY_DESTINATIONS_SQL = f"""
SELECT regexp_replace(trim(lower(t.perguruan_tinggi), E' \\t\\n\\r\\f\\v'), '\\s+', ' ', 'g') AS university,
  count(*) AS count_alumni, count(DISTINCT f.id_alumni) AS graduates
FROM {S.RESPONSES} f JOIN dim_studi_lanjut t ON f.id_studi_lanjut = t.id_studi_lanjut
GROUP BY 1
"""


def study_funding_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per graduation cohort: responses in further study by funding source, and each
    source's share of the cohort's further-study responses."""
    wh = Warehouse.of(spark, sf_dir)
    df = wh.clean("fact_survei_alumni", lambda f: f.where(F.col("id_studi_lanjut").isNotNull()))
    df = attach(wh, df, "dim_studi_lanjut", {"sumber_biaya": "sumber_biaya"}, how="inner")
    df = with_graduate(wh, df)
    counts = aggregate(df, [count_rows("count_alumni")], by=["tahun_lulus", "sumber_biaya"])
    return share_within(counts, "count_alumni", ["tahun_lulus"])


STUDY_FUNDING_BY_COHORT_SQL = f"""
SELECT a.tahun_lulus, t.sumber_biaya, count(*) AS count_alumni,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY a.tahun_lulus) AS share
FROM {S.RESPONSES} f JOIN dim_studi_lanjut t ON f.id_studi_lanjut = t.id_studi_lanjut
LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
GROUP BY 1, 2
"""


def merge_duplicate_employers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employers recorded under several business keys, with one common id.

    Keys that ever had the same name in the same province are one employer, and so are keys
    joined by a chain of such links. Names compare without regard to case, kinds of dash and
    blanks. Each key is linked to the least key of its name and province only, so a name that
    very many keys share gives one link per key, never a pair of keys.
    """
    wh = Warehouse.of(spark, sf_dir)
    name = normalized_text(F.regexp_replace("company_name", r"\p{Pd}", "-"))
    named = wh.employers.select("id_perusahaan", name.alias("name"), "nama_provinsi")
    named = named.where("name <> '' and nama_provinsi is not null").distinct()
    least = named.groupBy("name", "nama_provinsi").agg(F.min("id_perusahaan").alias("least"))
    links = named.join(least, ["name", "nama_provinsi"]).select("id_perusahaan", "least")
    roots = connected_components(links)
    keys = wh.employers.select("id_perusahaan").distinct()
    merged = keys.join(roots, F.col("id_perusahaan") == F.col("node"), "left").select(
        "id_perusahaan", F.coalesce("root", "id_perusahaan").alias("merged_id"))
    sizes = merged.groupBy("merged_id").agg(F.count(F.lit(1)).alias("merged_keys"))
    return merged.join(sizes, "merged_id").select("id_perusahaan", "merged_id", "merged_keys")


MERGE_DUPLICATE_EMPLOYERS_SQL = r"""
WITH RECURSIVE named AS (SELECT DISTINCT id_perusahaan AS k, nama_provinsi AS province,
    trim(regexp_replace(regexp_replace(lower(company_name), '\p{Pd}', '-', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS name FROM dim_perusahaan),
links AS (SELECT DISTINCT a.k, b.k AS other FROM named a JOIN named b USING (name, province) WHERE name <> ''),
reach AS (SELECT DISTINCT k, k AS other FROM named UNION SELECT r.k, l.other FROM reach r JOIN links l ON r.other = l.k)
SELECT k AS id_perusahaan, min(other) AS merged_id, count(*) AS merged_keys FROM reach GROUP BY k
"""
