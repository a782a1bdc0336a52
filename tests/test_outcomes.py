"""Outcome reports against their oracle SQL, on the small and the odd warehouse copies."""

import pytest

from alumstar.plans import outcomes as O
from tests.conftest import assert_same_rows, duck

CASES = [
    (O.responses_by_programme_year, O.RESPONSES_BY_PROGRAMME_YEAR_SQL, True),
    (O.wait_by_programme, O.WAIT_BY_PROGRAMME_SQL, False),
    (O.absorption_by_programme, O.ABSORPTION_BY_PROGRAMME_SQL, False),
    (O.outcome_kpis, O.OUTCOME_KPIS_SQL, False),
    (O.absorption_rate_by_programme, O.ABSORPTION_RATE_BY_PROGRAMME_SQL, False),
    (O.absorption_drill_down, O.ABSORPTION_DRILL_DOWN_SQL, False),
    (O.absorption_historical_labels, O.ABSORPTION_HISTORICAL_LABELS_SQL, False),
    (O.campaign_week_outcomes, O.CAMPAIGN_WEEK_OUTCOMES_SQL, False),
    (O.status_share_by_cohort, O.STATUS_SHARE_BY_COHORT_SQL, False),
    (O.cohort_trend, O.COHORT_TREND_SQL, False),
    (O.wage_share_coverage, O.WAGE_SHARE_COVERAGE_SQL, False),
    (O.field_fit_share_by_programme, O.FIELD_FIT_SHARE_BY_PROGRAMME_SQL, False),
    (O.employed_pay_band_counts, O.EMPLOYED_PAY_BAND_COUNTS_SQL, False),
    (O.employed_responses, O.EMPLOYED_RESPONSES_SQL, False),
    (O.not_absorbed_responses, O.NOT_ABSORBED_RESPONSES_SQL, False),
    (O.latest_snapshot_outcomes, O.LATEST_SNAPSHOT_OUTCOMES_SQL, False),
    (O.wait_bucket_share_by_cohort, O.WAIT_BUCKET_SHARE_BY_COHORT_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_oracle_sql(spark, request, which, fn, sql, ordered):
    sf_dir = request.getfixturevalue(which)
    actual = fn(spark, sf_dir).toPandas()
    assert_same_rows(actual, duck(sf_dir, sql), ordered=ordered)


def test_at_snapshot_latest_and_week(spark, sf_odd):
    from alumstar.plans.model import at_snapshot
    from alumstar.sources.tables import Warehouse
    wh = Warehouse(spark, sf_odd)
    n_week = at_snapshot(wh, "fact_survei_alumni", week="10", year="2024").count()
    want_week = duck(sf_odd, "SELECT count(*) AS n FROM (SELECT DISTINCT f.* FROM fact_survei_alumni f "
                             "JOIN dim_waktu w USING (id_waktu) WHERE w.minggu_snapshot = '10' "
                             "AND w.tahun_snapshot = '2024')").n[0]
    assert n_week == want_week
    n_latest = at_snapshot(wh, "fact_survei_alumni", latest=True).count()
    want_latest = duck(sf_odd, "SELECT count(*) AS n FROM (SELECT DISTINCT f.* FROM fact_survei_alumni f "
                               "WHERE id_waktu = (SELECT id_waktu FROM dim_waktu "
                               "ORDER BY tanggal_refresh DESC, id_waktu DESC LIMIT 1))").n[0]
    assert n_latest == want_latest


def test_field_fit_with_fairly_close_answers(spark, sf_odd):
    wider = O.field_fit_share_by_programme(spark, sf_odd, in_field=("1", "2", "3")).toPandas()
    want = duck(sf_odd, """SELECT count(*) AS n FROM (SELECT DISTINCT * FROM fact_survei_alumni) f
        JOIN dim_status_alumni s USING (status_alumni_sk) JOIN dim_kesesuaian_bidang k USING (kesesuaian_bidang_sk)
        WHERE split_part(s.id_status_alumni, ':', 3) IN ('1', '6') AND split_part(k.id_kesesuaian_bidang, ':', 3) IN ('1', '2', '3')""").n[0]
    assert wider.count_sesuai_bidang.sum() == want
