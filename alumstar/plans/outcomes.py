"""Reports over survey responses (``fact_survei_alumni``).

Every report counts exact repeated responses once, labels a response with the current
version of its programme (NULL when the version it names has expired, is unknown or is
missing), and treats NULL as a group of its own. Dimensions are attached by lookups that
keep the response count; only the dimensions a report uses are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.functions.predicates import code_in, contains, in_range, ratio
from alumstar.operators.analysis import drill, share_within, with_previous
from alumstar.operators.joins import keep_matching
from alumstar.operators.measures import aggregate, count_rows, derived, mean, nulls_last
from alumstar.plans import sql as S
from alumstar.plans.model import (
    ABSORBED, EMPLOYED, IN_FIELD, STATUS, at_snapshot, outcome, outcome_measures, with_fit, with_graduate,
    with_programme, with_snapshot, with_status,
)
from alumstar.sources.tables import Warehouse

HIERARCHY = ["jenjang", "jurusan", "nama_prodi"]

def absorption_rate():
    """Absorbed responses over all responses; NULL for an empty group."""
    return derived("absorption_rate", outcome("count_terserap", "count_alumni"), ratio)


# -- The model's documented queries ---------------------------------------------------

def responses_by_programme_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses per programme and snapshot year, largest count first."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_snapshot(wh, with_programme(wh, wh.responses, {"nama_prodi": "nama_prodi"}),
                       ("tahun_snapshot",))
    return aggregate(df, outcome("count_alumni"), by=["nama_prodi", "tahun_snapshot"],
                     order=[F.col("count_alumni").desc(), nulls_last("nama_prodi"),
                            nulls_last("tahun_snapshot")])


RESPONSES_BY_PROGRAMME_YEAR_SQL = f"""
SELECT p.nama_prodi, w.tahun_snapshot, count(*) AS count_alumni
FROM {S.RESPONSES} f
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
LEFT JOIN dim_waktu w ON f.id_waktu = w.id_waktu
GROUP BY 1, 2
ORDER BY count_alumni DESC, nama_prodi ASC NULLS LAST, tahun_snapshot ASC NULLS LAST
"""


def wait_by_programme(spark: SparkSession, sf_dir: str, word: str = "bekerja") -> DataFrame:
    """Mean months to first job per programme, for statuses whose label contains ``word``
    in any case."""
    wh = Warehouse.of(spark, sf_dir)
    statuses = wh.statuses
    df = wh.clean("fact_survei_alumni", lambda f: keep_matching(
        f, statuses, "status_alumni_sk", contains("label", [word]), small=wh.small("dim_status_alumni")))
    df = with_programme(wh, df, {"nama_prodi": "nama_prodi"})
    return aggregate(df, outcome("avg_masa_tunggu_bekerja"), by=["nama_prodi"])


WAIT_BY_PROGRAMME_SQL = f"""
SELECT p.nama_prodi, {S.mean('f.masa_tunggu_bekerja')} AS avg_masa_tunggu_bekerja
FROM {S.RESPONSES} f
JOIN dim_status_alumni s ON f.status_alumni_sk = s.status_alumni_sk
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
WHERE lower(s.label) LIKE '%bekerja%'
GROUP BY 1
"""


def absorption_by_programme(spark: SparkSession, sf_dir: str, year: str = "2024") -> DataFrame:
    """Responses, absorbed responses and their ratio per programme for one snapshot year."""
    wh = Warehouse.of(spark, sf_dir)
    df = at_snapshot(wh, "fact_survei_alumni", year=year)
    df = with_status(wh, with_programme(wh, df, {"nama_prodi": "nama_prodi"}), label=None)
    return aggregate(df, outcome("count_alumni", "count_terserap") + [absorption_rate()],
                     by=["nama_prodi"])


ABSORPTION_BY_PROGRAMME_SQL = f"""
SELECT p.nama_prodi, count(*) AS count_alumni, {S.count_filter(S.ABSORBED)} AS count_terserap,
       CAST({S.count_filter(S.ABSORBED)} AS DOUBLE) / count(*) AS absorption_rate
FROM {S.RESPONSES} f
JOIN dim_waktu w ON f.id_waktu = w.id_waktu AND w.tahun_snapshot = '2024'
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
GROUP BY 1
"""


# -- Whole-table indicators -----------------------------------------------------------

def outcome_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All 23 outcome measures over every response, in one row."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_fit(wh, with_status(wh, wh.responses, label=None))
    return aggregate(df, outcome())


OUTCOME_KPIS_SQL = f"""
SELECT count(*) AS count_alumni,
  {S.mean('masa_tunggu_bekerja')} AS avg_masa_tunggu_bekerja,
  min(masa_tunggu_bekerja) AS min_masa_tunggu_bekerja, max(masa_tunggu_bekerja) AS max_masa_tunggu_bekerja,
  {S.mean('masa_tunggu_wirausaha')} AS avg_masa_tunggu_wirausaha,
  min(masa_tunggu_wirausaha) AS min_masa_tunggu_wirausaha, max(masa_tunggu_wirausaha) AS max_masa_tunggu_wirausaha,
  {S.mean('bulan_sebelum_lulus')} AS avg_bulan_sebelum_lulus,
  {S.mean('bulan_sesudah_lulus')} AS avg_bulan_sesudah_lulus,
  {S.mean('take_home_pay')} AS avg_take_home_pay,
  min(take_home_pay) AS min_take_home_pay, max(take_home_pay) AS max_take_home_pay,
  {S.count_filter('flag_above_ump = 1')} AS count_above_ump,
  {S.count_filter('flag_above_ump = 0')} AS count_below_ump,
  count(flag_above_ump) AS count_dengan_data_ump,
  {S.count_filter(S.ABSORBED)} AS count_terserap,
  {S.count_filter("f.status_alumni_sk IN (SELECT status_alumni_sk FROM dim_status_alumni WHERE split_part(id_status_alumni, ':', 3) NOT IN ('0','1','3','4','6','7'))")} AS count_tidak_terserap,
  {S.count_filter(S.FAST)} AS count_masa_tunggu_cepat,
  {S.count_filter('f.masa_tunggu_bekerja >= 0 AND f.masa_tunggu_bekerja < 3 AND ' + S.WORKING)} AS count_tunggu_0_3_bulan,
  {S.count_filter('f.masa_tunggu_bekerja >= 3 AND f.masa_tunggu_bekerja <= 6 AND ' + S.WORKING)} AS count_tunggu_3_6_bulan,
  {S.count_filter('f.masa_tunggu_bekerja > 6 AND ' + S.WORKING)} AS count_tunggu_lebih_6_bulan,
  {S.count_filter(S.IN_FIELD)} AS count_sesuai_bidang,
  {S.count_filter(S.OUT_OF_FIELD)} AS count_tidak_sesuai_bidang
FROM {S.RESPONSES} f
"""


# -- Absorption ----------------------------------------------------------------------

def absorption_rate_by_programme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Absorbed responses over all responses per programme (level, department, name)."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, with_programme(wh, wh.responses), label=None)
    return aggregate(df, outcome("count_alumni", "count_terserap") + [absorption_rate()],
                     by=HIERARCHY)


ABSORPTION_RATE_BY_PROGRAMME_SQL = f"""
SELECT p.jenjang, p.jurusan, p.nama_prodi, count(*) AS count_alumni,
       {S.count_filter(S.ABSORBED)} AS count_terserap,
       CAST({S.count_filter(S.ABSORBED)} AS DOUBLE) / count(*) AS absorption_rate
FROM {S.RESPONSES} f LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
GROUP BY 1, 2, 3
"""


def absorption_drill_down(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Absorption overall and at each level of level -> department -> programme."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, with_programme(wh, wh.responses), label=None)
    return drill(df, HIERARCHY, outcome("count_alumni", "count_terserap") + [absorption_rate()])


ABSORPTION_DRILL_DOWN_SQL = f"""
WITH r AS (
  SELECT p.jenjang, p.jurusan, p.nama_prodi, ({S.ABSORBED}) AS absorbed
  FROM {S.RESPONSES} f LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk)
SELECT CAST(3 - (grouping(jenjang) + grouping(jurusan) + grouping(nama_prodi)) AS INTEGER) AS depth,
       jenjang, jurusan, nama_prodi, count(*) AS count_alumni,
       count(*) FILTER (WHERE absorbed) AS count_terserap,
       CAST(count(*) FILTER (WHERE absorbed) AS DOUBLE) / count(*) AS absorption_rate
FROM r GROUP BY ROLLUP (jenjang, jurusan, nama_prodi)
"""


def absorption_historical_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses and absorbed responses by the programme version each response names,
    expired versions included, so a renamed programme shows under both names."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, with_programme(wh, wh.responses, current=False), label=None)
    return aggregate(df, outcome("count_alumni", "count_terserap"), by=HIERARCHY)


ABSORPTION_HISTORICAL_LABELS_SQL = f"""
SELECT p.jenjang, p.jurusan, p.nama_prodi, count(*) AS count_alumni,
       {S.count_filter(S.ABSORBED)} AS count_terserap
FROM {S.RESPONSES} f LEFT JOIN dim_prodi p ON f.prodi_sk = p.prodi_sk
GROUP BY 1, 2, 3
"""


def campaign_week_outcomes(spark: SparkSession, sf_dir: str, year: str = "2024",
                           week: str = "10") -> DataFrame:
    """Outcome counts per degree level for one snapshot week of one year (week labels
    repeat every year, so both must match)."""
    wh = Warehouse.of(spark, sf_dir)
    df = at_snapshot(wh, "fact_survei_alumni", week=week, year=year)
    df = with_status(wh, with_programme(wh, df, {"jenjang": "jenjang"}), label=None)
    return aggregate(df, outcome("count_alumni", "count_terserap", "count_masa_tunggu_cepat"),
                     by=["jenjang"])


CAMPAIGN_WEEK_OUTCOMES_SQL = f"""
SELECT p.jenjang, count(*) AS count_alumni, {S.count_filter(S.ABSORBED)} AS count_terserap,
       {S.count_filter(S.FAST)} AS count_masa_tunggu_cepat
FROM {S.RESPONSES} f
JOIN dim_waktu w ON f.id_waktu = w.id_waktu AND w.tahun_snapshot = '2024' AND w.minggu_snapshot = '10'
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
GROUP BY 1
"""


# -- Shares and trends ----------------------------------------------------------------

def status_share_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each status option within each graduation cohort, and its change from
    the previous cohort (a status missing there counts as share 0)."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, with_graduate(wh, wh.responses), label=None)
    counts = aggregate(df, outcome("count_alumni"), by=["tahun_lulus", "status_code"])
    shares = share_within(counts, "count_alumni", ["tahun_lulus"])
    out = with_previous(shares, "share", "tahun_lulus", ["status_code"], missing=0.0)
    return out.select("tahun_lulus", "status_code", "count_alumni", "share",
                      (F.col("share") - F.col("previous")).alias("share_change"))


STATUS_SHARE_BY_COHORT_SQL = f"""
WITH c AS (
  SELECT a.tahun_lulus, s.code AS status_code, count(*) AS count_alumni
  FROM {S.RESPONSES} f LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
  LEFT JOIN {S.STATUS} s ON f.status_alumni_sk = s.status_alumni_sk
  GROUP BY 1, 2),
sh AS (SELECT *, CAST(count_alumni AS DOUBLE) / sum(count_alumni) OVER (PARTITION BY tahun_lulus) AS share FROM c),
co AS (SELECT DISTINCT tahun_lulus FROM c WHERE tahun_lulus IS NOT NULL),
pr AS (SELECT tahun_lulus, lag(tahun_lulus) OVER (ORDER BY CAST(tahun_lulus AS DOUBLE)) AS prev FROM co)
SELECT sh.tahun_lulus, sh.status_code, sh.count_alumni, sh.share,
       CASE WHEN pr.prev IS NOT NULL THEN sh.share - coalesce(b.share, 0) END AS share_change
FROM sh LEFT JOIN pr ON sh.tahun_lulus = pr.tahun_lulus
LEFT JOIN sh b ON b.tahun_lulus = pr.prev AND b.status_code IS NOT DISTINCT FROM sh.status_code
"""


def cohort_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per graduation cohort: responses, absorption rate, fast job-finding rate, mean pay,
    and the change in absorption rate from the previous cohort."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, with_graduate(wh, wh.responses), label=None)
    fast_rate = derived("fast_rate", outcome("count_masa_tunggu_cepat", "count_alumni"), ratio)
    per = aggregate(df, outcome("count_alumni") + [absorption_rate(), fast_rate]
                    + outcome("avg_take_home_pay"), by=["tahun_lulus"])
    return with_previous(per, "absorption_rate", "tahun_lulus").select(
        "tahun_lulus", "count_alumni", "absorption_rate", "fast_rate", "avg_take_home_pay",
        (F.col("absorption_rate") - F.col("previous")).alias("absorption_change"))


COHORT_TREND_SQL = f"""
WITH c AS (
  SELECT a.tahun_lulus, count(*) AS count_alumni,
         CAST({S.count_filter(S.ABSORBED)} AS DOUBLE) / count(*) AS absorption_rate,
         CAST({S.count_filter(S.FAST)} AS DOUBLE) / count(*) AS fast_rate,
         {S.mean('f.take_home_pay')} AS avg_take_home_pay
  FROM {S.RESPONSES} f LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
  GROUP BY 1),
pr AS (SELECT tahun_lulus, lag(tahun_lulus) OVER (ORDER BY CAST(tahun_lulus AS DOUBLE)) AS prev
       FROM c WHERE tahun_lulus IS NOT NULL)
SELECT c.*, c.absorption_rate - b.absorption_rate AS absorption_change
FROM c LEFT JOIN pr ON c.tahun_lulus = pr.tahun_lulus LEFT JOIN c b ON b.tahun_lulus = pr.prev
"""


def wage_share_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per programme: share of comparable responses paid at least the wage threshold, and
    the share of responses that are comparable."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_programme(wh, wh.responses)
    base = outcome("count_alumni", "count_above_ump", "count_dengan_data_ump")
    above = derived("above_share", outcome("count_above_ump", "count_dengan_data_ump"), ratio)
    coverage = derived("coverage", outcome("count_dengan_data_ump", "count_alumni"), ratio)
    return aggregate(df, base + [above, coverage], by=HIERARCHY)


WAGE_SHARE_COVERAGE_SQL = f"""
SELECT p.jenjang, p.jurusan, p.nama_prodi, count(*) AS count_alumni,
       {S.count_filter('flag_above_ump = 1')} AS count_above_ump,
       count(flag_above_ump) AS count_dengan_data_ump,
       CAST({S.count_filter('flag_above_ump = 1')} AS DOUBLE) / nullif(count(flag_above_ump), 0) AS above_share,
       CAST(count(flag_above_ump) AS DOUBLE) / count(*) AS coverage
FROM {S.RESPONSES} f LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
GROUP BY 1, 2, 3
"""


def field_fit_share_by_programme(spark: SparkSession, sf_dir: str, in_field: Sequence[str] = IN_FIELD) -> DataFrame:
    """Per programme: employed responses in and outside their field, and the in-field share.

    ``in_field`` holds the field-fit codes that count as in the field; add "3" to count
    "fairly close" answers too.
    """
    wh = Warehouse.of(spark, sf_dir)
    df = with_fit(wh, with_status(wh, with_programme(wh, wh.responses), label=None))
    measures = outcome_measures(in_field=in_field)
    inside, outside = measures["count_sesuai_bidang"], measures["count_tidak_sesuai_bidang"]
    share = derived("fit_share", [inside, outside], lambda a, b: ratio(a, a + b))
    return aggregate(df, [inside, outside, share], by=HIERARCHY)


FIELD_FIT_SHARE_BY_PROGRAMME_SQL = f"""
SELECT p.jenjang, p.jurusan, p.nama_prodi,
       {S.count_filter(S.IN_FIELD)} AS count_sesuai_bidang,
       {S.count_filter(S.OUT_OF_FIELD)} AS count_tidak_sesuai_bidang,
       CAST({S.count_filter(S.IN_FIELD)} AS DOUBLE)
         / nullif({S.count_filter(S.IN_FIELD)} + {S.count_filter(S.OUT_OF_FIELD)}, 0) AS fit_share
FROM {S.RESPONSES} f LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
GROUP BY 1, 2, 3
"""


def employed_pay_band_counts(spark: SparkSession, sf_dir: str, low: str = "3000000.00",
                             high: str = "10000000.00") -> DataFrame:
    """Employed responses paid within [low, high], with their mean pay, by degree level and
    snapshot year."""
    wh = Warehouse.of(spark, sf_dir)
    pay = F.col("take_home_pay")
    df = wh.clean("fact_survei_alumni", lambda f: f.where(
        in_range(pay, F.lit(low).cast("decimal(15,2)"), F.lit(high).cast("decimal(15,2)"))))
    df = with_status(wh, df, label=None).where(code_in(F.col(STATUS), EMPLOYED))
    df = with_snapshot(wh, with_programme(wh, df, {"jenjang": "jenjang"}), ("tahun_snapshot",))
    return aggregate(df, [count_rows("responses"), mean("avg_take_home_pay", pay)],
                     by=["jenjang", "tahun_snapshot"])


EMPLOYED_PAY_BAND_COUNTS_SQL = f"""
SELECT p.jenjang, w.tahun_snapshot, count(*) AS responses, {S.mean('f.take_home_pay')} AS avg_take_home_pay
FROM {S.RESPONSES} f
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
LEFT JOIN dim_waktu w ON f.id_waktu = w.id_waktu
WHERE {S.EMPLOYED} AND f.take_home_pay BETWEEN 3000000.00 AND 10000000.00
GROUP BY 1, 2
"""


# -- Row-level selections -------------------------------------------------------------

def employed_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses whose status option code marks employment."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, wh.responses.select("id_fact", "id_alumni", "id_waktu", "status_alumni_sk"),
                     label=None)
    return df.where(code_in(F.col(STATUS), EMPLOYED)).select("id_fact", "id_alumni", "id_waktu", "status_code")


EMPLOYED_RESPONSES_SQL = f"""
SELECT f.id_fact, f.id_alumni, f.id_waktu, s.code AS status_code
FROM {S.RESPONSES} f JOIN {S.STATUS} s ON f.status_alumni_sk = s.status_alumni_sk
WHERE s.code IN ('1', '6')
"""


def not_absorbed_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses whose status row exists with a code outside the absorbed set and not 0;
    not the complement of absorbed responses."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, wh.responses.select("id_fact", "status_alumni_sk"), label=None)
    excluded = tuple(ABSORBED) + ("0",)
    return (df.where(F.col(STATUS).isNotNull() & code_in(F.col(STATUS), excluded, negate=True))
            .select("id_fact", "status_code"))


NOT_ABSORBED_RESPONSES_SQL = f"""
SELECT f.id_fact, s.code AS status_code
FROM {S.RESPONSES} f JOIN {S.STATUS} s ON f.status_alumni_sk = s.status_alumni_sk
WHERE s.code NOT IN ('0', '1', '3', '4', '6', '7')
"""


def latest_snapshot_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses, absorption and fast job finding per programme at the latest-loaded
    snapshot: the dashboard's default slice."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, with_programme(wh, at_snapshot(wh, "fact_survei_alumni", latest=True)), label=None)
    return aggregate(df, outcome("count_alumni", "count_terserap", "count_masa_tunggu_cepat") + [absorption_rate()],
                     by=HIERARCHY)


LATEST_SNAPSHOT_OUTCOMES_SQL = f"""
SELECT p.jenjang, p.jurusan, p.nama_prodi, count(*) AS count_alumni, {S.count_filter(S.ABSORBED)} AS count_terserap,
  {S.count_filter(S.FAST)} AS count_masa_tunggu_cepat,
  CAST({S.count_filter(S.ABSORBED)} AS DOUBLE) / count(*) AS absorption_rate
FROM {S.RESPONSES} f LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
WHERE f.id_waktu = (SELECT id_waktu FROM dim_waktu ORDER BY tanggal_refresh DESC, id_waktu DESC LIMIT 1)
GROUP BY 1, 2, 3
"""


def wait_bucket_share_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per graduation cohort: working responses in each job-wait bucket ([0,3), [3,6], over
    6 months) and each bucket's share of the three."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, with_graduate(wh, wh.responses), label=None)
    buckets = outcome("count_tunggu_0_3_bulan", "count_tunggu_3_6_bulan", "count_tunggu_lebih_6_bulan")

    def share(name, measure):
        return derived(name, buckets, lambda a, b, c: ratio(measure(a, b, c), a + b + c))

    shares = [share("share_0_3_bulan", lambda a, b, c: a), share("share_3_6_bulan", lambda a, b, c: b),
              share("share_lebih_6_bulan", lambda a, b, c: c)]
    return aggregate(df, buckets + shares, by=["tahun_lulus"])


_BUCKETS_SQL = {
    "a": "f.masa_tunggu_bekerja >= 0 AND f.masa_tunggu_bekerja < 3 AND " + S.WORKING,
    "b": "f.masa_tunggu_bekerja >= 3 AND f.masa_tunggu_bekerja <= 6 AND " + S.WORKING,
    "c": "f.masa_tunggu_bekerja > 6 AND " + S.WORKING,
}

WAIT_BUCKET_SHARE_BY_COHORT_SQL = f"""
WITH c AS (
  SELECT a.tahun_lulus, {S.count_filter(_BUCKETS_SQL['a'])} AS count_tunggu_0_3_bulan,
    {S.count_filter(_BUCKETS_SQL['b'])} AS count_tunggu_3_6_bulan,
    {S.count_filter(_BUCKETS_SQL['c'])} AS count_tunggu_lebih_6_bulan
  FROM {S.RESPONSES} f LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
  GROUP BY 1)
SELECT *, CAST(count_tunggu_0_3_bulan AS DOUBLE) / nullif(count_tunggu_0_3_bulan + count_tunggu_3_6_bulan + count_tunggu_lebih_6_bulan, 0) AS share_0_3_bulan,
  CAST(count_tunggu_3_6_bulan AS DOUBLE) / nullif(count_tunggu_0_3_bulan + count_tunggu_3_6_bulan + count_tunggu_lebih_6_bulan, 0) AS share_3_6_bulan,
  CAST(count_tunggu_lebih_6_bulan AS DOUBLE) / nullif(count_tunggu_0_3_bulan + count_tunggu_3_6_bulan + count_tunggu_lebih_6_bulan, 0) AS share_lebih_6_bulan
FROM c
"""
