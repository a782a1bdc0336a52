"""What was known when: reports that follow each graduate's latest answer through the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.functions.predicates import code_in, option_code, ratio
from alumstar.operators.joins import lookup
from alumstar.plans import sql as S
from alumstar.plans.etl import latest_answers, with_graduate_keys
from alumstar.plans.model import ABSORBED, with_graduate, with_programme, with_status
from alumstar.sources.tables import Warehouse


def absorption_as_of_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cohort's graduates and absorbed graduates as they stood after every weekly load,
    each graduate counted by the latest answer known by then.

    A graduate's answer changes the totals only at the load that brings it, so responses are
    reduced to such changes per load and cohort; running sums over that small table, carried on
    to loads that changed nothing, give the totals. Repeated rows change no latest answer, so
    nothing is de-duplicated first.
    """
    wh = Warehouse.of(spark, sf_dir)
    order = Window.orderBy("tanggal_refresh", "id_waktu")
    loads = wh.snapshots.select("id_waktu", F.row_number().over(order).alias("load"))
    rows = lookup(wh.table("fact_survei_alumni").select("id_alumni", "id_waktu", "id_fact", "status_alumni_sk"), loads,
                  "id_waktu", {"load": "load"}, small=wh.small("dim_waktu"), how="inner")
    known = rows.groupBy("id_alumni", "load").agg(F.max_by("status_alumni_sk", "id_fact").alias("status_alumni_sk"))
    absorbed = F.coalesce(code_in(F.col("status_code"), ABSORBED), F.lit(False)).cast("int")
    known = with_status(wh, known, label=None).withColumn("absorbed", absorbed)
    before = F.lag("absorbed").over(Window.partitionBy("id_alumni").orderBy("load"))
    moves = known.select("id_alumni", "load", F.when(before.isNull(), 1).otherwise(0).alias("graduates"),
                         (F.col("absorbed") - F.coalesce(before, F.lit(0))).alias("absorbed"))
    by_load = (with_graduate(wh, moves).groupBy("tahun_lulus", "load")
               .agg(F.sum("graduates").alias("graduates"), F.sum("absorbed").alias("absorbed")))
    cohort = Window.partitionBy("tahun_lulus").orderBy("load")
    running = cohort.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("load").over(cohort) - 1, F.lit(wh.rows("dim_waktu")).cast("int"))
    standing = by_load.select("tahun_lulus", "load", F.sum("graduates").over(running).alias("graduates"),
                              F.sum("absorbed").over(running).alias("absorbed"), until.alias("until"))
    standing = standing.withColumn("load", F.explode(F.sequence("load", "until")))
    return standing.join(F.broadcast(loads), "load").select(
        "id_waktu", "tahun_lulus", "graduates", "absorbed", ratio("absorbed", "graduates").alias("absorption_rate"))


ABSORPTION_AS_OF_LOAD_SQL = f"""
WITH loads AS (SELECT id_waktu, row_number() OVER (ORDER BY tanggal_refresh, id_waktu) AS load FROM dim_waktu),
answers AS (SELECT f.id_alumni, f.id_fact, l.load, s.code IN ('1','3','4','6','7') AS absorbed, a.tahun_lulus
  FROM {S.RESPONSES} f JOIN loads l USING (id_waktu) LEFT JOIN {S.STATUS} s USING (status_alumni_sk)
  LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni),
known AS (SELECT l.id_waktu, a.* FROM loads l JOIN answers a ON a.load <= l.load
  QUALIFY row_number() OVER (PARTITION BY l.id_waktu, a.id_alumni ORDER BY a.load DESC, a.id_fact DESC) = 1)
SELECT id_waktu, tahun_lulus, count(*) AS graduates, count(*) FILTER (WHERE absorbed) AS absorbed,
  CAST(count(*) FILTER (WHERE absorbed) AS DOUBLE) / count(*) AS absorption_rate
FROM known GROUP BY 1, 2
"""


def weekly_load_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Graduates counted and absorbed per programme before and after this week's answers.

    Each graduate counts by the last response, afterwards by the week's answer if there is one;
    both are found by one aggregate per graduate over responses and answers together.
    """
    wh = Warehouse.of(spark, sf_dir)
    answers = with_graduate_keys(wh, latest_answers(wh.table("src_respon"))).select(
        # Graduates not on record are told apart by their number alone.
        F.when(~F.col("is_new"), F.col("id_alumni")).alias("id_alumni"), F.when(F.col("is_new"), F.trim("nim")).alias("new_nim"),
        F.lit(None).cast("struct<at:timestamp_ntz,id_waktu:bigint,id_fact:bigint,prodi_sk:bigint,status_alumni_sk:bigint>").alias("old"),
        F.struct("id_prodi", code_in(option_code("id_status_alumni"), ABSORBED).alias("absorbed")).alias("new"))
    responses = lookup(wh.table("fact_survei_alumni"), wh.snapshots, "id_waktu", {"at": "tanggal_refresh"},
                       small=wh.small("dim_waktu"), how="inner").select(
        "id_alumni", F.lit(None).cast("string").alias("new_nim"),
        F.struct("at", "id_waktu", "id_fact", "prodi_sk", "status_alumni_sk").alias("old"),
        F.lit(None).cast(answers.schema["new"].dataType).alias("new"))
    # A graduate has at most one answer of the week, so any non-NULL one is it.
    last = responses.unionByName(answers).groupBy("id_alumni", "new_nim").agg(
        F.max("old").alias("old"), F.max("new").alias("new")).select("old.prodi_sk", "old.status_alumni_sk", "old", "new")
    last = with_programme(wh, with_status(wh, last, label=None), {"old_prodi": "id_prodi"}, current=False)
    before = F.struct(F.col("old_prodi").alias("id_prodi"), code_in(F.col("status_code"), ABSORBED).alias("absorbed"))
    side = lambda who, then: F.struct(who.getField("id_prodi").alias("id_prodi"), who.getField("absorbed").alias("absorbed"),
                                      F.lit(then).alias("after"))
    sides = F.array_compact(F.array(F.when(F.col("old").isNotNull(), side(before, False)), side(F.coalesce("new", before), True)))
    counted = last.select(F.explode(sides).alias("s")).select("s.*")
    after, absorbed = F.col("after"), F.coalesce("absorbed", F.lit(False))
    return counted.groupBy("id_prodi").agg(
        F.count_if(~after).alias("graduates_before"), F.count_if(~after & absorbed).alias("absorbed_before"),
        F.count_if(after).alias("graduates_after"), F.count_if(after & absorbed).alias("absorbed_after"))


WEEKLY_LOAD_IMPACT_SQL = f"""
WITH old AS (SELECT f.id_alumni, p.id_prodi, coalesce(s.code IN ('1','3','4','6','7'), false) AS absorbed
  FROM {S.RESPONSES} f JOIN dim_waktu w ON f.id_waktu = w.id_waktu LEFT JOIN dim_prodi p ON f.prodi_sk = p.prodi_sk
  LEFT JOIN {S.STATUS} s ON f.status_alumni_sk = s.status_alumni_sk
  QUALIFY row_number() OVER (PARTITION BY f.id_alumni ORDER BY w.tanggal_refresh DESC, f.id_waktu DESC, f.id_fact DESC) = 1),
numbers AS (SELECT trim(nim, ' ') AS nim, min(id_alumni) AS id_alumni FROM dim_alumni GROUP BY 1),
new AS (SELECT n.id_alumni, r.id_prodi, coalesce(split_part(r.id_status_alumni, ':', 3) IN ('1','3','4','6','7'), false) AS absorbed
  FROM (SELECT *, trim(nim, ' ') AS number FROM src_respon) r LEFT JOIN numbers n ON r.number = n.nim
  WHERE r.number <> '' QUALIFY row_number() OVER (PARTITION BY r.number ORDER BY r.waktu_isi DESC, r.id_respon DESC) = 1),
sides AS (SELECT id_prodi, absorbed, false AS after FROM old
  UNION ALL SELECT id_prodi, absorbed, true FROM old WHERE id_alumni NOT IN (SELECT id_alumni FROM new WHERE id_alumni IS NOT NULL)
  UNION ALL SELECT id_prodi, absorbed, true FROM new)
SELECT id_prodi, count(*) FILTER (WHERE NOT after) AS graduates_before, count(*) FILTER (WHERE NOT after AND absorbed) AS absorbed_before,
  count(*) FILTER (WHERE after) AS graduates_after, count(*) FILTER (WHERE after AND absorbed) AS absorbed_after
FROM sides GROUP BY 1
"""
