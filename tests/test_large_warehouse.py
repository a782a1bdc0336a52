"""What keeps jobs cheap on large tables: one join per dimension, shared states, bucketed
copies, stored statistics, changed rows only, and publications that survive rivals."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from alumstar.operators.dimensions import scd2_apply, scd2_changed_rows
from alumstar.plans import rollups
from alumstar.sources.sinks import latest_publication, publish
from alumstar.sources.tables import Warehouse, apply_changed_rows
from tests.conftest import assert_same_rows, duck


def plan(df):
    """The physical plan before its joins are adapted to measured sizes."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark):
    """Treat every dimension as too large to broadcast."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for key in keys:
        spark.conf.set(key, "-1")
    yield {"broadcast_rows": 0}
    for key in keys:
        spark.conf.unset(key)


def test_shared_states_answer_like_the_facts(spark, sf_odd):
    wh = Warehouse(spark, sf_odd)
    shared = rollups.share_response_states(wh, rollups.RESPONSE_ROLLUPS)
    assert not any(a.keys < b.keys for a in shared for b in shared)
    for name in rollups.RESPONSE_ROLLUPS:
        built = rollups.ROLLUPS[name].build(wh, shared)
        assert "fact_survei_alumni" not in " ".join(built.inputFiles())
        assert_same_rows(built.toPandas(), duck(sf_odd, getattr(rollups, f"{name.upper()}_SQL")))


def test_sketches_estimate_distinct_graduates_at_any_grain(spark, sf_small):
    exact = duck(sf_small, rollups.DISTINCT_CHOOSERS_BY_LEVEL_SQL).set_index("jenjang").count_alumni_unik
    found = rollups.approx_choosers_from_rollup(spark, sf_small, ["jenjang"]).toPandas().set_index("jenjang").approx_alumni_unik
    assert len(found) == len(exact) and all(abs(found[k] / exact[k] - 1) < 0.03 for k in exact.index if k)


def jobs(spark, group, run):
    spark.sparkContext.setJobGroup(group, group)
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_tables_are_measured_once_until_their_files_change(spark, tmp_path, sf_small):
    path = str(tmp_path / "dim_perusahaan.parquet")
    rows = spark.read.parquet(f"{sf_small}/dim_perusahaan.parquet")
    rows.write.parquet(path)
    count = lambda: Warehouse(spark, str(tmp_path)).rows("dim_perusahaan")
    assert count() == rows.count()
    reads_files = lambda: Warehouse(spark, str(tmp_path)).table("dim_perusahaan")  # footers only
    assert jobs(spark, "again", count) == jobs(spark, "read", reads_files)
    rows.limit(5).write.mode("append").parquet(path)
    assert count() == rows.count() + 5


def test_changed_rows_give_the_same_dimension(spark):
    schema = "sk bigint, k string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz, flag boolean"
    start, at = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    dim = spark.createDataFrame([(1, "a", "x", start, at, False), (2, "a", "y", at, None, True), (3, "b", "x", start, None, True),
                                 (4, "c", "x", start, None, True), (5, "c", "z", start, None, True)], schema)
    changes = spark.createDataFrame([("a", "v"), ("b", "x"), ("c", "x"), ("d", None)], "k string, city string")
    for when in (at, dt.datetime(2022, 1, 1)):
        rows = scd2_changed_rows(dim, changes, "k", "sk", when, "flag")
        assert rows.where("k = 'b'").isEmpty()
        assert_same_rows(apply_changed_rows(dim, rows, "sk").toPandas(), scd2_apply(dim, changes, "k", "sk", when, "flag").toPandas())


def test_an_older_build_gives_way_to_a_newer_one(spark, tmp_path):
    root, old, new = str(tmp_path), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)
    rows = lambda n: spark.range(n)
    publish(rows(1), root, "t", old)
    seen = latest_publication(spark, root, "t")  # both refreshes begin here
    publish(rows(3), root, "t", new, seen=seen)
    late = publish(rows(2), root, "t", old, seen=seen)
    assert spark.read.parquet(late).count() == 2, "the build itself stays readable"
    assert latest_publication(spark, root, "t")["data_version"] == new
    publish(rows(2), root, "t", old)  # a warehouse put back to older data, with no rival
    assert latest_publication(spark, root, "t")["data_version"] == old
    assert len(os.listdir(f"{root}/t/builds")) == 4
