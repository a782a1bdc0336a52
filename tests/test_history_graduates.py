"""Version-history, graduate-level, employer and mart queries against their oracle SQL."""

import pytest

from alumstar.plans import employers as E
from alumstar.plans import graduates as G
from alumstar.plans import history as H
from alumstar.plans import marts as M
from tests.conftest import assert_same_rows, duck

CASES = [
    (H.current_employers, H.CURRENT_EMPLOYERS_SQL),
    (H.employer_version_at_snapshot, H.EMPLOYER_VERSION_AT_SNAPSHOT_SQL),
    (H.facts_rekeyed_to_current, H.FACTS_REKEYED_TO_CURRENT_SQL),
    (G.latest_status_per_graduate, G.LATEST_STATUS_PER_GRADUATE_SQL),
    (G.status_transitions, G.STATUS_TRANSITIONS_SQL),
    (G.snapshot_series, G.SNAPSHOT_SERIES_SQL),
    (G.respondent_coverage, G.RESPONDENT_COVERAGE_SQL),
    (G.graduate_activity, G.GRADUATE_ACTIVITY_SQL),
    (E.top_employers_by_level, E.TOP_EMPLOYERS_BY_LEVEL_SQL),
    (E.pay_by_employer_type, E.PAY_BY_EMPLOYER_TYPE_SQL),
    (E.employer_province_share, E.EMPLOYER_PROVINCE_SHARE_SQL),
    (E.study_destinations, E.STUDY_DESTINATIONS_SQL),
    (E.study_funding_by_cohort, E.STUDY_FUNDING_BY_COHORT_SQL),
    (M.outcome_mart, M.OUTCOME_MART_SQL),
    (M.rating_mart, M.RATING_MART_SQL),
    (M.choice_mart, M.CHOICE_MART_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_oracle_sql(spark, request, which, fn, sql):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(fn(spark, sf_dir).toPandas(), duck(sf_dir, sql))
