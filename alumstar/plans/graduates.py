"""Graduate-level views: latest status, status transitions, the weekly response series,
survey coverage and activity across the three facts.

Responses are ordered by their snapshot's load time, ties by snapshot then response key;
snapshots reloaded late therefore sort by their reload time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.operators.analysis import consecutive_pairs
from alumstar.operators.joins import lookup
from alumstar.plans import sql as S
from alumstar.plans.model import with_status
from alumstar.sources.tables import Warehouse

_ORDER_SQL = "w.tanggal_refresh, f.id_waktu, f.id_fact"


def _timed_responses(wh: Warehouse) -> DataFrame:
    """Responses whose snapshot exists, with its load time."""
    return lookup(wh.responses, wh.snapshots, "id_waktu", {"tanggal_refresh": "tanggal_refresh"},
                  small=wh.small("dim_waktu"), how="inner")


def latest_status_per_graduate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each graduate's status at their most recent response.

    One aggregate per graduate keeps the maximum (load time, snapshot, response) struct,
    combined map-side, instead of sorting each graduate's responses.
    """
    wh = Warehouse.of(spark, sf_dir)
    df = _timed_responses(wh)
    last = df.groupBy("id_alumni").agg(F.max(F.struct("tanggal_refresh", "id_waktu", "id_fact",
                                                      "status_alumni_sk")).alias("__last"))
    last = last.select("id_alumni", "__last.id_fact", "__last.id_waktu", "__last.status_alumni_sk")
    return with_status(wh, last).select("id_alumni", "id_fact", "id_waktu", "status_code", "status_label")


LATEST_STATUS_PER_GRADUATE_SQL = f"""
SELECT f.id_alumni, f.id_fact, f.id_waktu, s.code AS status_code, s.label AS status_label
FROM {S.RESPONSES} f JOIN dim_waktu w ON f.id_waktu = w.id_waktu
LEFT JOIN {S.STATUS} s ON f.status_alumni_sk = s.status_alumni_sk
QUALIFY row_number() OVER (PARTITION BY f.id_alumni ORDER BY {_ORDER_SQL.replace(', ', ' DESC, ')} DESC) = 1
"""


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moves between status codes from one response of a graduate to their next: pairs and
    distinct graduates per (from, to), NULL being a code of its own. Consecutive responses
    are found by a range-partitioned sweep, so no graduate's responses need one task."""
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, _timed_responses(wh), label=None)
    pairs = consecutive_pairs(df, "id_alumni", ["tanggal_refresh", "id_waktu", "id_fact"], "status_code")
    return (pairs.groupBy(F.col("from_value").alias("from_code"), F.col("to_value").alias("to_code"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("id_alumni").alias("graduates")))


STATUS_TRANSITIONS_SQL = f"""
WITH o AS (
  SELECT f.id_alumni, s.code, lead(s.code) OVER w AS next_code, lead(f.id_fact) OVER w AS next_fact
  FROM {S.RESPONSES} f JOIN dim_waktu w ON f.id_waktu = w.id_waktu
  LEFT JOIN {S.STATUS} s ON f.status_alumni_sk = s.status_alumni_sk
  WINDOW w AS (PARTITION BY f.id_alumni ORDER BY {_ORDER_SQL}))
SELECT code AS from_code, next_code AS to_code, count(*) AS transitions, count(DISTINCT id_alumni) AS graduates
FROM o WHERE next_fact IS NOT NULL GROUP BY 1, 2
"""


def snapshot_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per snapshot in load order: responses, graduates answering for the first time, and
    the running count of distinct graduates reached.

    Snapshots are ranked on the bounded snapshot table; a window per graduate marks the first
    response; only the per-snapshot counts meet a global window.
    """
    wh = Warehouse.of(spark, sf_dir)
    ranked = wh.snapshots.select(
        "id_waktu", "tanggal_refresh",
        F.row_number().over(Window.orderBy("tanggal_refresh", "id_waktu")).alias("__rank"))
    df = lookup(wh.responses.select("id_alumni", "id_waktu"), ranked, "id_waktu",
                {"__rank": "__rank"}, small=wh.small("dim_waktu"), how="inner")
    first = F.row_number().over(Window.partitionBy("id_alumni").orderBy("__rank")) == 1
    counts = df.withColumn("__first", first).groupBy("__rank").agg(
        F.count(F.lit(1)).alias("count_alumni"), F.count_if("__first").alias("new_graduates"))
    series = counts.join(F.broadcast(ranked), "__rank")
    running = Window.orderBy("__rank").rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        "id_waktu", "tanggal_refresh", "count_alumni", "new_graduates",
        F.sum("new_graduates").over(running).cast("bigint").alias("cumulative_graduates"))


SNAPSHOT_SERIES_SQL = f"""
WITH r AS (SELECT f.id_alumni, f.id_waktu, w.tanggal_refresh,
             rank() OVER (ORDER BY w.tanggal_refresh, w.id_waktu) AS rk
           FROM {S.RESPONSES} f JOIN dim_waktu w ON f.id_waktu = w.id_waktu),
firsts AS (SELECT id_alumni, min(rk) AS rk FROM r GROUP BY 1),
s AS (SELECT id_waktu, tanggal_refresh, rk, count(*) AS count_alumni FROM r GROUP BY 1, 2, 3),
n AS (SELECT rk, count(*) AS new_graduates FROM firsts GROUP BY 1)
SELECT s.id_waktu, s.tanggal_refresh, s.count_alumni, coalesce(n.new_graduates, 0) AS new_graduates,
  CAST(sum(coalesce(n.new_graduates, 0)) OVER (ORDER BY s.rk) AS BIGINT) AS cumulative_graduates
FROM s LEFT JOIN n ON s.rk = n.rk
"""


def respondent_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per graduation cohort: graduates on record, those who answered at least once, and
    the response rate."""
    wh = Warehouse.of(spark, sf_dir)
    answered = wh.table("fact_survei_alumni").select("id_alumni").distinct().withColumn("__answered", F.lit(True))
    # Copies of a graduate agree in every column, so the projected distinct is one row each.
    grads = wh.table("dim_alumni").select("id_alumni", "tahun_lulus").distinct().join(answered, "id_alumni", "left")
    return grads.groupBy("tahun_lulus").agg(
        F.count(F.lit(1)).alias("graduates"),
        F.count_if(F.col("__answered").isNotNull()).alias("respondents"),
    ).withColumn("response_rate", F.col("respondents").cast("double") / F.col("graduates"))


RESPONDENT_COVERAGE_SQL = f"""
SELECT a.tahun_lulus, count(*) AS graduates,
  count(*) FILTER (WHERE a.id_alumni IN (SELECT id_alumni FROM fact_survei_alumni)) AS respondents,
  CAST(count(*) FILTER (WHERE a.id_alumni IN (SELECT id_alumni FROM fact_survei_alumni)) AS DOUBLE) / count(*) AS response_rate
FROM {S.GRADUATES} a GROUP BY 1
"""


def graduate_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per graduate found in any fact: responses, ratings and ticked options.

    One union of the three de-duplicated facts and one aggregate, combined map-side, in
    place of outer joins between them.
    """
    wh = Warehouse.of(spark, sf_dir)
    one, zero = F.lit(1), F.lit(0)
    parts = [wh.responses.select("id_alumni", one.alias("r"), zero.alias("ra"), zero.alias("c")),
             wh.ratings.select("id_alumni", zero.alias("r"), one.alias("ra"), zero.alias("c")),
             wh.choices.select("id_alumni", zero.alias("r"), zero.alias("ra"), one.alias("c"))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("id_alumni").agg(
        F.sum("r").cast("bigint").alias("responses"), F.sum("ra").cast("bigint").alias("ratings"),
        F.sum("c").cast("bigint").alias("choices"))


GRADUATE_ACTIVITY_SQL = f"""
SELECT id_alumni, CAST(sum(r) AS BIGINT) AS responses, CAST(sum(ra) AS BIGINT) AS ratings,
  CAST(sum(c) AS BIGINT) AS choices
FROM (SELECT id_alumni, 1 AS r, 0 AS ra, 0 AS c FROM {S.RESPONSES}
      UNION ALL SELECT id_alumni, 0, 1, 0 FROM {S.RATINGS}
      UNION ALL SELECT id_alumni, 0, 0, 1 FROM {S.CHOICES})
GROUP BY 1
"""
