"""Ratings and choices are shuffled by graduate once, whatever is done with them; tasks get a bounded number of rows."""

import re

import pytest
from pyspark.sql import functions as F

from alumstar.plans import graduates, marts, questionnaire, rollups
from alumstar.plans.model import with_graduate
from alumstar.sources import tables
from alumstar.sources.schemas import KEYS, LOAD_SCHEMAS, SCHEMAS
from alumstar.sources.tables import BROADCAST_ROWS_CONF, Warehouse


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Fifty graduates with twelve ratings each, some of them loaded twice, and no rows in other dimensions."""
    folder = tmp_path_factory.mktemp("ratings")
    ratings = [(k, 1, k % 50, 1, k // 50, 3) for k in [*range(600), *range(20)]]
    for name, schema in {**SCHEMAS, **LOAD_SCHEMAS}.items():
        alumni = [{"id_alumni": k} for k in range(50)] if name == "dim_alumni" else []
        rows = ratings if name == "fact_range_evaluasi" else alumni
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def warehouse(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    settings = {BROADCAST_ROWS_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield Warehouse(spark, folder)
    for key in settings:
        spark.conf.unset(key)


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_a_graduates_ratings_share_a_task(spark, warehouse, capsys):
    placed = warehouse.ratings.groupBy("id_alumni", F.spark_partition_id().alias("task")).count().collect()
    assert len(placed) == 50 and {r["count"] for r in placed} == {12}
    assert len({r.task for r in placed}) > 1
    found = graduates.graduate_activity(spark, warehouse)
    assert {tuple(r)[1:] for r in found.collect()} == {(0, 12, 0)}
    assert "hashpartitioning(id_range_evaluasi" not in plan(found, capsys)


def test_forms_need_no_further_shuffle(spark, warehouse, capsys):
    small = Warehouse(spark, warehouse.root, broadcast_rows=10)
    found = plan(questionnaire.rating_scale_reliability(spark, small), capsys)
    assert "hashpartitioning(id_alumni" in found
    assert not re.search(r"hashpartitioning\(id_alumni#\d+L?, id_waktu", found)


def test_graduates_join_ratings_where_repeats_were_dropped(warehouse, capsys):
    joined = with_graduate(warehouse, warehouse.ratings)
    found = plan(joined, capsys)
    # One shuffle of the ratings, and two of the graduates: to drop repeats, and to join.
    assert found.count("Exchange hashpartitioning(") == 3 and joined.count() == 600


def test_the_rating_mart_is_written_without_another_shuffle(spark, warehouse):
    # Graduates are too many to broadcast; the empty dimensions are not, so no join with them deals the ratings anew.
    table = marts.rating_mart(spark, Warehouse(spark, warehouse.root, broadcast_rows=10))
    files = (table.select("id_alumni", F.input_file_name().alias("file")).groupBy("id_alumni")
             .agg(F.count_distinct("file").alias("files"), F.count("*").alias("ratings")).collect())
    assert len(files) == 50 and {(r.files, r.ratings) for r in files} == {(1, 12)}
    assert len(table.inputFiles()) > 1


@pytest.mark.parametrize("name", ["rollup_ratings", "rollup_choices"])
def test_rollups_shuffle_no_fact_by_its_row_key(warehouse, capsys, name):
    spec = rollups.ROLLUPS[name]
    assert f"hashpartitioning({KEYS[spec.fact]}" not in plan(spec.build(warehouse), capsys)
