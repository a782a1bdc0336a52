"""Campaign reports against their SQL, and results that must follow the tables as they change."""

import datetime as dt
import os
import shutil

import duckdb
import pytest

from alumstar.operators.dimensions import check_unique_keys, scd2_apply
from alumstar.plans import campaign as C
from alumstar.plans import history as H
from alumstar.plans import marts as M
from alumstar.plans import rollups as R
from alumstar.plans import wages as W
from alumstar.session import store_root
from alumstar.sources.schemas import FACT_SURVEI_ALUMNI
from alumstar.sources.tables import SchemaMismatch, Warehouse, read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    (C.indicator_report, C.INDICATOR_REPORT_SQL),
    (C.curriculum_job_link, C.CURRICULUM_JOB_LINK_SQL),
    (C.follow_up_list, C.FOLLOW_UP_LIST_SQL),
    (H.repair_version_history, H.REPAIR_VERSION_HISTORY_SQL),
    (W.responses_with_wage_flag, W.WAGE_FLAG_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_sql(spark, request, which, fn, sql):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(fn(spark, sf_dir).toPandas(), duck(sf_dir, sql))


def test_results_follow_changed_tables(spark, sf_small, tmp_path):
    copy = tmp_path / "warehouse"
    copy.mkdir()
    for file in os.scandir(sf_small):  # contents only: the folder itself may be read-only
        shutil.copyfile(file.path, copy / file.name)
    build = lambda: (M.outcome_mart(spark, str(copy)).count(),
                     R.rollup_main(spark, str(copy)).agg({"count_alumni": "sum"}).first()[0],
                     H.facts_rekeyed_to_current(spark, str(copy)).count())
    refreshed = lambda: R.rollup_refresh(spark, str(copy)).agg({"count_alumni": "sum"}).first()[0]
    before = build()
    stored = refreshed()
    facts = copy / "fact_survei_alumni.parquet"
    duckdb.sql(f"copy (select * from '{sf_small}/fact_survei_alumni.parquet' where id_fact % 2 = 0) to '{facts}' (format parquet)")
    assert refreshed() == stored, "the refresh skips while the latest load time stays"
    after = build()
    assert all(0 < a < b for a, b in zip(after, before, strict=True))


def test_replaced_file_is_checked_again(spark, tmp_path):
    path = str(tmp_path / "dim.parquet")
    schema = spark.createDataFrame([], "a bigint, b string").schema
    spark.createDataFrame([(1, "x")], schema).write.parquet(path)
    assert read_table(spark, path, schema, "dim").count() == 1
    spark.createDataFrame([(1,)], "a bigint").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="dim"):
        read_table(spark, path, schema, "dim")


def test_fact_partitioned_by_snapshot_reads_back(spark, sf_small, tmp_path):
    facts = Warehouse(spark, sf_small).responses
    path = str(tmp_path / "facts.parquet")
    facts.write.partitionBy("id_waktu").parquet(path)
    assert_same_rows(read_table(spark, path, FACT_SURVEI_ALUMNI, "facts").toPandas(), facts.toPandas())


def test_two_changes_at_one_time_leave_one_version(spark):
    schema = "sk bigint, k string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz, flag boolean"
    dim = spark.createDataFrame([(1, "a", "x", dt.datetime(2020, 1, 1), None, True)], schema)
    at = dt.datetime(2021, 1, 1)
    for city in ("y", "z"):
        dim = scd2_apply(dim, spark.createDataFrame([("a", city)], "k string, city string"), "k", "sk", at, "flag")
    check_unique_keys(dim, "sk")
    assert sorted((r.city, r.flag) for r in dim.collect()) == [("x", False), ("z", True)]
    with pytest.raises(ValueError, match="more than one row"):
        check_unique_keys(dim.union(dim), "sk")


def test_store_of_a_remote_warehouse_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    here = store_root(spark, "s3a://bucket/warehouse")
    monkeypatch.chdir(tmp_path)
    assert store_root(spark, "s3a://bucket/warehouse") == here
