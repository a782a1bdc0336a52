"""Versioned-dimension queries: current versions, the version in force at a time, and
re-keying facts to current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.operators.joins import lookup, version_at
from alumstar.operators.measures import data_version
from alumstar.plans import sql as S
from alumstar.plans.model import with_snapshot
from alumstar.session import store_root
from alumstar.operators.rollups import fingerprint, refresh_rollup
from alumstar.sources.sinks import publish
from alumstar.sources.tables import Warehouse


def current_employers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employer rows flagged current, unchanged; an employer whose old version was never
    closed keeps both rows."""
    return Warehouse.of(spark, sf_dir).employers.where(F.col("flag_perusahaan"))


CURRENT_EMPLOYERS_SQL = f"SELECT * FROM {S.CURRENT_EMPLOYERS}"


def employer_version_at_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each response naming an employer row: the version of that employer in force at
    the response's snapshot load time."""
    wh = Warehouse.of(spark, sf_dir)
    small = wh.fits("dim_perusahaan", ["id_perusahaan", "valid_from", "valid_to"])
    df = wh.clean("fact_survei_alumni", lambda f: f.where(F.col("perusahaan_sk").isNotNull()))
    df = lookup(df.select("id_fact", "id_waktu", "perusahaan_sk"), wh.employers, "perusahaan_sk",
                {"id_perusahaan": "id_perusahaan"}, small=small, how="inner")
    df = with_snapshot(wh, df, ("tanggal_refresh",))
    out = version_at(df.drop("id_waktu"), wh.employers, "id_perusahaan", "tanggal_refresh",
                     "perusahaan_sk", small=small)
    return out.select("id_fact", "perusahaan_sk", "id_perusahaan", "sk_in_force")


EMPLOYER_VERSION_AT_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT f.id_fact, f.perusahaan_sk, e.id_perusahaan, w.tanggal_refresh AS t
  FROM {S.RESPONSES} f JOIN dim_perusahaan e ON f.perusahaan_sk = e.perusahaan_sk
  LEFT JOIN dim_waktu w ON f.id_waktu = w.id_waktu)
SELECT r.id_fact, r.perusahaan_sk, r.id_perusahaan,
  (SELECT v.perusahaan_sk FROM dim_perusahaan v
   WHERE v.id_perusahaan = r.id_perusahaan AND v.valid_from <= r.t AND (v.valid_to IS NULL OR r.t < v.valid_to)
   ORDER BY v.valid_from DESC, v.perusahaan_sk DESC LIMIT 1) AS sk_in_force
FROM r
"""


def current_version_map(dim: DataFrame, sk: str, business_key: str, flag: str,
                        valid_from: str = "valid_from") -> DataFrame:
    """Every surrogate key with its business key and the key of that business key's
    current version (latest ``valid_from``, then largest key), NULL if none is current."""
    current = (dim.where(F.col(flag)).groupBy(business_key)
               .agg(F.max(F.struct(F.col(valid_from), F.col(sk))).alias("__cur"))
               .select(business_key, F.col(f"__cur.{sk}").alias(f"{sk}_current")))
    return dim.select(sk, business_key).join(current, business_key, "left")


def facts_rekeyed_to_current(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """Re-key each response to the current version of the programme its stored key names;
    publishes the re-keyed response table and returns the key
    mapping per response."""
    wh = Warehouse.of(spark, sf_dir)
    mapping = current_version_map(wh.programmes, "prodi_sk", "id_prodi", "flag_prodi")
    rekeyed = lookup(wh.responses, mapping, "prodi_sk",
                     {"id_prodi": "id_prodi", "prodi_sk_current": "prodi_sk_current"},
                     small=wh.fits("dim_prodi", ["id_prodi", "prodi_sk"]), how="inner")
    root = out_root or store_root(spark, sf_dir)
    location, _ = refresh_rollup(spark, lambda: rekeyed, root, "responses_rekeyed", data_version(wh.snapshots),
                                 partition_by=["id_waktu"],
                                 definition=fingerprint("responses_rekeyed", *rekeyed.columns), always=True)
    return spark.read.schema(rekeyed.schema).parquet(location).select(
        "id_fact", "prodi_sk", "id_prodi", "prodi_sk_current")


FACTS_REKEYED_TO_CURRENT_SQL = f"""
SELECT f.id_fact, f.prodi_sk, p.id_prodi,
  (SELECT c.prodi_sk FROM dim_prodi c WHERE c.flag_prodi AND c.id_prodi = p.id_prodi
   ORDER BY c.valid_from DESC, c.prodi_sk DESC LIMIT 1) AS prodi_sk_current
FROM {S.RESPONSES} f JOIN dim_prodi p ON f.prodi_sk = p.prodi_sk
"""


VERSIONED = {"dim_prodi": ("prodi_sk", "id_prodi", "flag_prodi"),
             "dim_perusahaan": ("perusahaan_sk", "id_perusahaan", "flag_perusahaan"),
             "dim_wirausaha": ("wirausaha_sk", "id_wirausaha", "flag_wirausaha")}


def repair_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Give every business key one unbroken history with one current version, the last.

    Each version ends where the next one starts. Keys, start times and attributes stay, so
    every fact keeps its version. The repaired dimensions are published with all their
    columns; the result lists every version and whether it changed.
    """
    wh = Warehouse.of(spark, sf_dir)
    report = None
    for table, (sk, key, flag) in VERSIONED.items():
        dim = wh.table(table)
        following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from", sk))
        marked = dim.withColumn("__next", following)
        repaired = marked.withColumns({"valid_to": F.col("__next"), flag: F.col("__next").isNull()}).select(*dim.columns)
        publish(repaired, f"{store_root(spark, sf_dir)}/repaired", table, data_version(wh.snapshots))
        rows = marked.select(
            F.lit(table).alias("table_name"), F.col(sk).alias("sk"), F.col(key).cast("string").alias("business_key"),
            "valid_from", F.col("__next").alias("valid_to"), F.col("__next").isNull().alias("is_current"),
            (~(F.col("__next").eqNullSafe(F.col("valid_to")) & F.col(flag).eqNullSafe(F.col("__next").isNull()))).alias("repaired"))
        report = rows if report is None else report.unionByName(rows)
    return report


REPAIR_VERSION_HISTORY_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, {sk} AS sk, CAST({key} AS VARCHAR) AS business_key, valid_from, n AS valid_to, n IS NULL AS is_current,
  (n IS DISTINCT FROM valid_to OR {flag} IS DISTINCT FROM (n IS NULL)) AS repaired
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from, {sk}) AS n FROM {table})"""
                                                for table, (sk, key, flag) in VERSIONED.items())
