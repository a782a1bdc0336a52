"""Restatement, questionnaire and employer reviews against their SQL."""

import pytest

from alumstar.operators.components import connected_components
from alumstar.plans import employers, questionnaire, restatement
from tests.conftest import assert_same_rows, duck

CASES = [
    (restatement.absorption_as_of_load, restatement.ABSORPTION_AS_OF_LOAD_SQL),
    (restatement.weekly_load_impact, restatement.WEEKLY_LOAD_IMPACT_SQL),
    (questionnaire.level_fit_by_programme, questionnaire.LEVEL_FIT_BY_PROGRAMME_SQL),
    (questionnaire.rating_scale_reliability, questionnaire.RATING_SCALE_RELIABILITY_SQL),
    (employers.merge_duplicate_employers, employers.MERGE_DUPLICATE_EMPLOYERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_sql(spark, request, which, fn, sql):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(fn(spark, sf_dir).toPandas(), duck(sf_dir, sql))


def test_components_of_text_keys(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "c"), ("x", "y"), ("z", None), ("q", "q")], "a string, b string")
    assert sorted(map(tuple, connected_components(links).collect())) == [("b", "a"), ("c", "a"), ("d", "a"), ("y", "x")]
