"""Rollups, their mergeable state, refresh gating, and answers served from stored rollups."""

import pytest

from alumstar.plans import rollups as RU
from alumstar.session import store_root
from alumstar.sources.sinks import latest_publication
from tests.conftest import assert_same_rows, duck

CASES = [
    (RU.rollup_main, RU.ROLLUP_MAIN_SQL),
    (RU.rollup_wait, RU.ROLLUP_WAIT_SQL),
    (RU.rollup_pay, RU.ROLLUP_PAY_SQL),
    (RU.rollup_fit, RU.ROLLUP_FIT_SQL),
    (RU.rollup_employer, RU.ROLLUP_EMPLOYER_SQL),
    (RU.rollup_business, RU.ROLLUP_BUSINESS_SQL),
    (RU.rollup_study, RU.ROLLUP_STUDY_SQL),
    (RU.rollup_ratings, RU.ROLLUP_RATINGS_SQL),
    (RU.rollup_choices, RU.ROLLUP_CHOICES_SQL),
    (RU.rollup_main_state, RU.ROLLUP_MAIN_STATE_SQL),
    (RU.rollup_refresh, RU.ROLLUP_REFRESH_SQL),
    (RU.reaggregate_main_by_level, RU.REAGGREGATE_MAIN_BY_LEVEL_SQL),
    (RU.wait_by_programme_from_rollup, RU.WAIT_BY_PROGRAMME_FROM_ROLLUP_SQL),
    (RU.absorption_from_rollup, RU.ABSORPTION_FROM_ROLLUP_SQL),
    (RU.distinct_choosers_by_level, RU.DISTINCT_CHOOSERS_BY_LEVEL_SQL),
    (RU.status_distribution_from_rollup, RU.STATUS_DISTRIBUTION_FROM_ROLLUP_SQL),
    (RU.refresh_all_rollups, RU.REFRESH_ALL_ROLLUPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, sf_odd, fn, sql):
    assert_same_rows(fn(spark, sf_odd).toPandas(), duck(sf_odd, sql))


def test_from_rollup_keeps_order(spark, sf_small):
    got = RU.responses_by_year_from_rollup(spark, sf_small).toPandas()
    assert_same_rows(got, duck(sf_small, RU.RESPONSES_BY_YEAR_FROM_ROLLUP_SQL), ordered=True)


def test_refresh_skips_when_version_unchanged(spark, sf_small):
    root = store_root(spark, sf_small)
    RU.rollup_refresh(spark, sf_small).count()
    first = latest_publication(spark, root, "rollup_main")
    again = RU.rollup_refresh(spark, sf_small).toPandas()
    second = latest_publication(spark, root, "rollup_main")
    assert first["location"] == second["location"]
    assert_same_rows(again, duck(sf_small, RU.ROLLUP_REFRESH_SQL))


def test_state_merges_on_any_split(spark, sf_small):
    """Building the state on two halves of the facts and adding per group equals the whole."""
    from pyspark.sql import functions as F
    from alumstar.operators.measures import build_state, reaggregate
    from alumstar.plans.model import with_fit, with_graduate, with_programme, with_snapshot, with_status
    from alumstar.plans.model import outcome
    from alumstar.sources.tables import Warehouse

    wh = Warehouse(spark, sf_small)
    src = with_snapshot(wh, with_graduate(wh, with_programme(wh, with_fit(wh, with_status(wh, wh.responses)))))
    grain = list(RU.ROLLUPS["rollup_main"].grain)
    ms = outcome(*RU.MAIN_STATE_MEASURES)
    parts = [build_state(src.where(F.col("id_fact") % 2 == i), grain, ms) for i in (0, 1)]
    merged = reaggregate(parts[0].unionByName(parts[1]), ms, by=grain)
    whole = reaggregate(build_state(src, grain, ms), ms, by=grain)
    assert_same_rows(merged.toPandas(), whole.toPandas())


def test_reaggregate_names_missing_column(spark, sf_small):
    from alumstar.operators.measures import reaggregate
    from alumstar.plans.model import outcome
    state = RU.rollup_main_state(spark, sf_small)
    with pytest.raises(KeyError, match="kode_prodi"):
        reaggregate(state, outcome("count_alumni"), by=["kode_prodi"])


def test_refresh_rebuilds_when_version_moved(spark, sf_small):
    import datetime as dt
    from alumstar.sources.sinks import publish
    root = store_root(spark, sf_small)
    stale = spark.createDataFrame([("x",)], "jenjang string")
    publish(stale, root, "rollup_main", dt.datetime(2000, 1, 1))
    got = RU.rollup_refresh(spark, sf_small).toPandas()
    assert_same_rows(got, duck(sf_small, RU.ROLLUP_REFRESH_SQL))
    record = latest_publication(spark, root, "rollup_main")
    assert record["data_version"] == got["data_version"].iloc[0]


def test_failed_rollup_keeps_previous_version(spark, sf_small, monkeypatch):
    import datetime as dt
    from alumstar.sources.sinks import publish
    root = store_root(spark, sf_small)
    RU.refresh_all_rollups(spark, sf_small).collect()
    before = latest_publication(spark, root, "rollup_wait")
    # Make every rollup stale, then let one of them fail while rebuilding.
    for name in RU.ROLLUPS:
        rec = latest_publication(spark, root, name)
        publish(spark.read.parquet(rec["location"]), root, name, dt.datetime(2000, 1, 1))
    stale_wait = latest_publication(spark, root, "rollup_wait")

    def broken(wh, shared):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setitem(RU.BUILDERS, "rollup_wait", broken)
    with pytest.raises(RuntimeError, match="rollup_wait"):
        RU.refresh_all_rollups(spark, sf_small)
    assert latest_publication(spark, root, "rollup_wait")["location"] == stale_wait["location"]
    assert before["location"] != stale_wait["location"]
    main = latest_publication(spark, root, "rollup_main")
    assert main["data_version"] != dt.datetime(2000, 1, 1)


def test_changed_definition_is_rebuilt(spark, sf_small, monkeypatch):
    root = store_root(spark, sf_small)
    RU.rollup_main(spark, sf_small).count()
    before = latest_publication(spark, root, "rollup_main")
    monkeypatch.setattr(RU, "definition", lambda name: "another definition")
    RU.rollup_main(spark, sf_small).count()
    after = latest_publication(spark, root, "rollup_main")
    assert after["location"] != before["location"] and after["definition"] == "another definition"


def test_definition_is_stable(spark):
    assert RU.definition("rollup_main") == RU.definition("rollup_main")
    assert RU.definition("rollup_main") != RU.definition("rollup_wait")
