"""The weekly load against plain pandas over the same tables, and reports over the result."""

import datetime as dt

import pandas as pd
import pytest

from alumstar.plans import etl, outcomes
from alumstar.sources.tables import Warehouse

LOAD_TIME = dt.datetime(2026, 12, 28)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    import os
    from tests.conftest import data_root

    root = os.path.join(data_root(), "sf0.01")
    wh = Warehouse(spark, root)
    folder = str(tmp_path_factory.mktemp("load"))
    facts = etl.load_survey_week(spark, wh, folder=folder).toPandas()
    return wh, wh.with_load(folder), facts


def week(wh):
    """Each graduate's last questionnaire, by trimmed student number."""
    rows = wh.table("src_respon").toPandas().drop_duplicates("id_respon")
    rows["nim"] = rows.nim.str.strip()
    rows = rows[rows.nim.notna() & (rows.nim != "")]
    return rows.sort_values(["waktu_isi", "id_respon"]).groupby("nim").tail(1)


def test_one_response_per_graduate(loaded):
    wh, new, facts = loaded
    want = week(wh)
    graduates = new.table("dim_alumni").toPandas().drop_duplicates("id_alumni")
    numbers = dict(zip(graduates.id_alumni, graduates.nim.str.strip()))
    assert sorted(facts.id_alumni.map(numbers)) == sorted(want.nim)
    known = set(wh.table("dim_alumni").toPandas().nim.str.strip())
    assert len(graduates) - wh.graduates.count() == (~want.nim.isin(known)).sum() > 0
    assert facts.id_fact.is_unique and facts.id_fact.min() > wh.table("fact_survei_alumni").toPandas().id_fact.max()


@pytest.mark.parametrize("table, name, key, flag", [
    ("dim_prodi", "id_prodi", "prodi_sk", "flag_prodi"),
    ("dim_perusahaan", "id_perusahaan", "perusahaan_sk", "flag_perusahaan"),
    ("dim_wirausaha", "id_wirausaha", "wirausaha_sk", "flag_wirausaha")])
def test_versions_follow_the_master_data(loaded, table, name, key, flag):
    wh, new, facts = loaded
    versions = new.table(table).toPandas()
    current = versions[versions[flag]].sort_values(["valid_from", key]).groupby(name).tail(1).set_index(name)
    masters = wh.table("src_master").toPandas()
    masters = masters[masters[name].notna()]
    plain = lambda row: [None if pd.isna(v) else v for v in row]
    for row in masters.to_dict("records"):
        tracked = [c for c in current.columns if c in row]
        assert plain(current.loc[row[name], tracked]) == plain(row[c] for c in tracked)
    # Responses point to the version that is current after the load.
    first = wh.table("fact_survei_alumni").toPandas().id_fact.max()
    named = week(wh).set_index("id_respon")[name]
    for fact in facts.itertuples():
        want = current[key].get(named[fact.id_fact - first]) if pd.notna(named[fact.id_fact - first]) else None
        assert (None if pd.isna(getattr(fact, key)) else getattr(fact, key)) == want


def test_wage_flag_uses_province_and_year(loaded):
    wh, _, facts = loaded
    wages = wh.table("dim_ump").toPandas().set_index("ump_sk").nilai_ump
    known = facts[facts.ump_sk.notna() & facts.take_home_pay.notna()]
    assert len(known)
    for fact in known.itertuples():
        wage = wages[fact.ump_sk]
        assert (None if pd.isna(fact.flag_above_ump) else fact.flag_above_ump) == (
            None if wage is None else int(10 * fact.take_home_pay >= 12 * wage))


def test_reports_include_the_week(spark, loaded):
    wh, new, facts = loaded
    count = lambda source: outcomes.outcome_kpis(spark, source).first()["count_alumni"]
    assert count(new) == count(wh) + len(facts)
    latest = outcomes.latest_snapshot_outcomes(spark, new).toPandas()
    assert latest.count_alumni.sum() == len(facts)
    assert new.snapshots.agg({"tanggal_refresh": "max"}).first()[0] == LOAD_TIME


def test_second_load_of_the_same_week_opens_no_versions(spark, loaded, tmp_path):
    wh, new, _ = loaded
    etl.load_survey_week(spark, new, LOAD_TIME + dt.timedelta(days=7), str(tmp_path))
    again = new.with_load(str(tmp_path))
    for table in ("dim_prodi", "dim_perusahaan", "dim_wirausaha", "dim_studi_lanjut"):
        assert again.table(table).exceptAll(new.table(table)).isEmpty()
    assert again.graduates.count() == new.graduates.count()
