"""Rating and choice reports against their oracle SQL."""

import pytest

from alumstar.plans import choices as C
from alumstar.plans import ratings as R
from tests.conftest import assert_same_rows, duck

CASES = [
    (R.score_by_indicator, R.SCORE_BY_INDICATOR_SQL, True),
    (R.rating_kpis, R.RATING_KPIS_SQL, False),
    (R.ratings_by_programme_category, R.RATINGS_BY_PROGRAMME_CATEGORY_SQL, False),
    (R.competency_gap, R.COMPETENCY_GAP_SQL, False),
    (R.competency_gap_by_programme, R.COMPETENCY_GAP_BY_PROGRAMME_SQL, False),
    (C.choice_kpis, C.CHOICE_KPIS_SQL, False),
    (C.distinct_graduates_by_option, C.DISTINCT_GRADUATES_BY_OPTION_SQL, False),
    (C.reason_share_by_programme, C.REASON_SHARE_BY_PROGRAMME_SQL, False),
    (R.competency_gap_by_cohort, R.COMPETENCY_GAP_BY_COHORT_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_oracle_sql(spark, request, which, fn, sql, ordered):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(fn(spark, sf_dir).toPandas(), duck(sf_dir, sql), ordered=ordered)


def test_approx_distinct_within_five_percent(spark, sf_odd):
    approx = {r[0]: r[1] for r in C.approx_distinct_choosers(spark, sf_odd).collect()}
    exact = duck(sf_odd, "SELECT id_indikator_evaluasi, count(DISTINCT id_alumni) AS n "
                         "FROM fact_multi_select GROUP BY 1")
    assert set(approx) == set(exact["id_indikator_evaluasi"])
    for key, n in zip(exact["id_indikator_evaluasi"], exact["n"]):
        assert abs(approx[key] - n) <= 0.05 * n
