"""Plan shapes that matter at scale, read from explain output."""

from __future__ import annotations

import pytest
from lakecheck.plans import audit_reports, hospital, profiling, registry, revenue
from lakecheck.sources import extracts


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        registry.registry_cross_consistency,
        registry.partner_document_consistency,
        registry.company_snapshot_diff,
        revenue.state_revenue_by_year,
        hospital.hospital_beds_by_state_month,
        audit_reports.audit_failure_streaks,
        profiling.completeness_profile,
    ],
)
def test_reports_evaluate_no_python(spark, small, capsys, job):
    plan = _plan(job(spark, small), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_date_validity_reads_each_table_once(spark, small):
    plan = registry.registry_date_validity(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_only_repeated_keys_are_compared_in_full(spark, small):
    plan = registry.establishment_key_uniqueness(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
