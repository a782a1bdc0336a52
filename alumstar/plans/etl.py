"""The weekly load: a week of the survey database becomes part of the warehouse.

The survey database knows graduates, programmes, employers and businesses by business keys and
as they stand now. A load brings the versioned dimensions up to date, adds new graduates and
further-study pairs, and writes one response per graduate with all of its surrogate keys.

A load never rewrites the warehouse. It fills a folder of its own, which
``Warehouse(..., loads=[...])`` reads together with the tables it extends. The snapshot table
moves the data version and is written last, so a load that fails halfway changes no report.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.operators.dimensions import check_unique_keys, hashed_key, scd1_upsert, scd2_changed_rows
from alumstar.operators.joins import lookup
from alumstar.operators.measures import data_version
from alumstar.plans.model import CURRENT_FLAG, dimension
from alumstar.plans.wages import wage_flag
from alumstar.session import store_root
from alumstar.sources.schemas import DIM_ALUMNI, FACT_SURVEI_ALUMNI, KEYS
from alumstar.sources.sinks import write_table
from alumstar.sources.tables import Warehouse, drop_repeats

VERSION_COLUMNS = ("valid_from", "valid_to")
STUDY_PAIR = ("perguruan_tinggi", "program_studi")
# Dimension whose key each response gets, and the columns of a response that name its row.
NAMED_BY = {
    "dim_prodi": ("id_prodi",),
    "dim_perusahaan": ("id_perusahaan",),
    "dim_wirausaha": ("id_wirausaha",),
    "dim_studi_lanjut": STUDY_PAIR,
    "dim_status_alumni": ("id_status_alumni",),
    "dim_kesesuaian_bidang": ("id_kesesuaian_bidang",),
    "dim_kesesuaian_level": ("id_kesesuaian_level",),
    "dim_ump": ("tahun_lulus", "nama_provinsi"),
}


def new_snapshot(snapshots: DataFrame, load_time) -> DataFrame:
    """The snapshot row of a load at ``load_time``: the next snapshot key, and the week,
    month and year of the load as strings."""
    next_id = snapshots.agg(F.coalesce(F.max("id_waktu"), F.lit(0)) + 1).first()[0]
    t = F.lit(load_time).cast("timestamp_ntz")
    return snapshots.sparkSession.range(1).select(
        F.lit(next_id).cast("bigint").alias("id_waktu"), F.weekofyear(t).cast("string").alias("minggu_snapshot"),
        F.month(t).cast("string").alias("bulan_snapshot"), F.year(t).cast("string").alias("tahun_snapshot"),
        t.alias("tanggal_refresh"))


def latest_answers(responses: DataFrame) -> DataFrame:
    """Each graduate's last questionnaire of the week, by student number without blanks around it.

    Questionnaires without a student number belong to no graduate and are not among them.
    """
    numbered = responses.withColumn("nim", F.trim("nim")).where(F.col("nim") != "")
    last = F.max_by(F.struct(*responses.columns), F.struct("waktu_isi", "id_respon"))
    return numbered.groupBy(F.col("nim").alias("__nim")).agg(last.alias("__last")).select("__last.*")


def with_graduate_keys(wh: Warehouse, answers: DataFrame) -> DataFrame:
    """Add ``id_alumni`` and ``is_new``: graduates not on record get a key hashed from their number."""
    numbers = answers.select(F.col("nim").alias("__nim"))
    known = (wh.table("dim_alumni").select(F.trim("nim").alias("__nim"), "id_alumni").join(numbers, "__nim")
             .groupBy("__nim").agg(F.min("id_alumni").alias("__id")))
    return answers.join(known, F.col("nim") == F.col("__nim"), "left").withColumns({
        "id_alumni": F.coalesce("__id", hashed_key("nim")), "is_new": F.col("__id").isNull()}).drop("__nim", "__id")


def changed_versions(wh: Warehouse, masters: DataFrame, table: str, at) -> DataFrame:
    """The versions of a dimension that the week's master data closes or opens."""
    (key,), dim, flag = NAMED_BY[table], wh.table(table), CURRENT_FLAG[table]
    tracked = [c for c in dim.columns if c not in (key, KEYS[table], flag, *VERSION_COLUMNS)]
    changes = (masters.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.max_by(F.struct(*tracked), "id_master").alias("__now")).select(key, "__now.*"))
    return scd2_changed_rows(dim, changes, key, KEYS[table], at, flag)


def changed_studies(wh: Warehouse, answers: DataFrame) -> DataFrame:
    """Further-study pairs with the funding named last, and the pairs named for the first time."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in STUDY_PAIR])
    changes = answers.where(complete).groupBy(*STUDY_PAIR).agg(
        F.max_by("sumber_biaya", F.struct("waktu_isi", "id_respon")).alias("sumber_biaya"))
    return scd1_upsert(wh.studies, changes, STUDY_PAIR, "id_studi_lanjut")


def with_key(wh: Warehouse, rows: DataFrame, table: str) -> DataFrame:
    """Add the key of the ``table`` row that each row names: of several versions the current one
    that began last, of several equal names the least key, NULL if none is known."""
    names, key = NAMED_BY[table], KEYS[table]
    dim = dimension(wh, table, current=True)
    if table == "dim_ump":
        dim = dim.withColumnRenamed("tahun", "tahun_lulus")
    best = F.max_by(key, F.struct("valid_from", key)) if table in CURRENT_FLAG else F.min(key)
    whole = F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names]), F.struct(*names))
    keys = dim.groupBy(*names).agg(best.alias(key)).select(whole.alias("__names"), key)
    small = wh.fits(table, [*names, key])
    return lookup(rows.withColumn("__named", whole), keys, "__named", {key: key}, small=small, dim_on="__names").drop("__named")


def load_week(wh: Warehouse, responses: DataFrame, masters: DataFrame, load_time, folder: str) -> Warehouse:
    """Load a week's questionnaires and master data into ``folder``; returns the warehouse with them."""
    new = wh.with_load(folder)
    answers = with_graduate_keys(wh, latest_answers(drop_repeats(responses, "id_respon")))
    for table in CURRENT_FLAG:
        write_table(changed_versions(wh, masters, table, load_time), f"{folder}/{table}.parquet")
        check_unique_keys(new.table(table), KEYS[table])
    write_table(changed_studies(wh, answers), new.path("dim_studi_lanjut"))
    check_unique_keys(new.table("dim_studi_lanjut"), "id_studi_lanjut")

    graduates = f"{folder}/dim_alumni.parquet"
    write_table(answers.where("is_new").select(*DIM_ALUMNI.fieldNames()), graduates)
    added = wh.spark.read.parquet(graduates).select("id_alumni")
    if not wh.table("dim_alumni").join(added, "id_alumni", "left_semi").isEmpty() or added.distinct().count() < added.count():
        raise ValueError("a new graduate's key is already in use")

    snapshot = new_snapshot(wh.snapshots, load_time)
    used = wh.table("fact_survei_alumni").agg(F.coalesce(F.max("id_fact"), F.lit(0))).first()[0]
    facts = reduce(lambda rows, table: with_key(new, rows, table), NAMED_BY, answers)
    facts = wage_flag(facts, wh.table("dim_ump"), small=wh.fits("dim_ump", ["nilai_ump"])).withColumns({
        "id_fact": F.col("id_respon") + used, "id_waktu": F.lit(snapshot.first()["id_waktu"])})
    write_table(facts.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SURVEI_ALUMNI]), f"{folder}/fact_survei_alumni.parquet")
    write_table(wh.snapshots.unionByName(snapshot), new.path("dim_waktu"))
    return new


def load_survey_week(spark: SparkSession, source: str | Warehouse, load_time=None, folder: str | None = None) -> DataFrame:
    """Load the week in the survey database's tables and return its new responses.

    ``load_time`` is the midnight after the last answer unless given; ``folder`` is a new one in
    the shared folder unless given.
    """
    wh = Warehouse.of(spark, source)
    responses = wh.table("src_respon")
    if load_time is None:
        last = responses.agg(F.max("waktu_isi")).first()[0] or data_version(wh.snapshots)
        load_time = dt.datetime.combine(last.date() + dt.timedelta(days=1), dt.time())
    folder = folder or f"{store_root(spark, wh)}/loads/{uuid.uuid4().hex}"
    load_week(wh, responses, wh.table("src_master"), load_time, folder)
    return spark.read.schema(FACT_SURVEI_ALUMNI).parquet(f"{folder}/fact_survei_alumni.parquet")
