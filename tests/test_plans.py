"""Physical-plan checks: no Python evaluation, no cartesian product or nested-loop join,
scans read only the columns used, and dimension slices reach the Parquet scan."""

import contextlib
import io

import pytest

from alumstar.plans import employers, graduates, outcomes, ratings, rollups

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [outcomes.responses_by_programme_year, outcomes.absorption_by_programme, outcomes.outcome_kpis,
           outcomes.status_share_by_cohort, ratings.competency_gap,
           graduates.snapshot_series, graduates.status_transitions, employers.top_employers_by_level,
           outcomes.absorption_drill_down]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_or_cartesian(spark, sf_small, fn):
    plan = plan_of(fn(spark, sf_small))
    for op in BANNED:
        assert op not in plan, op


def test_scan_is_pruned_and_filter_pushed(spark, sf_small):
    plan = plan_of(outcomes.absorption_by_programme(spark, sf_small))
    assert "ReadSchema: struct<id_fact:bigint,id_waktu:bigint,prodi_sk:bigint,status_alumni_sk:bigint>" in plan
    assert "EqualTo(tahun_snapshot,2024)" in plan


def test_rollup_answer_reads_no_fact(spark, sf_small):
    plan = plan_of(rollups.absorption_from_rollup(spark, sf_small))
    assert "fact_survei_alumni" not in plan
