"""Every report and load against its DuckDB reference query, on the small tables and the odd ones."""

from __future__ import annotations

import os

import pytest

from lakecheck.plans import audit_reports, checks, directory, hospital, loads, profiling, registry, revenue, snapshots
from tests.reference import assert_same_rows, duck

# (job, reference SQL); jobs take (spark, folder).
CASES = {
    "volume_check": (checks.volume_check, checks.VOLUME_CHECK_SQL),
    "completeness_check": (checks.completeness_check, checks.COMPLETENESS_CHECK_SQL),
    "uniqueness_check": (checks.uniqueness_check, checks.UNIQUENESS_CHECK_SQL),
    "consistency_check": (checks.consistency_check, checks.CONSISTENCY_SQL),
    "latest_partition_scope": (checks.latest_partition_scope, checks.LATEST_PARTITION_SCOPE_SQL),
    "fixed_partition_scope": (checks.fixed_partition_scope, checks.FIXED_PARTITION_SCOPE_SQL),
    "audit_by_family": (checks.audit_by_family, checks.AUDIT_BY_FAMILY_SQL),
    "audit_latest_verdict": (audit_reports.audit_latest_verdict, audit_reports.LATEST_VERDICT_SQL),
    "audit_daily_pass_rate": (audit_reports.audit_daily_pass_rate, audit_reports.DAILY_PASS_RATE_SQL),
    "audit_failure_streaks": (audit_reports.audit_failure_streaks, audit_reports.FAILURE_STREAKS_SQL),
    "audit_volume_trend": (audit_reports.audit_volume_trend, audit_reports.VOLUME_TREND_SQL),
    "audit_unmatched_rows": (audit_reports.audit_unmatched_rows, audit_reports.UNMATCHED_ROWS_SQL),
    "audit_regressions": (audit_reports.audit_regressions, audit_reports.VERDICT_CHANGES_SQL),
    "suite_run_summary": (audit_reports.suite_run_summary, audit_reports.RUN_SUMMARY_SQL),
    "table_preview": (profiling.table_preview, profiling.TABLE_PREVIEW_SQL),
    "partition_volume_report": (profiling.partition_volume_report, profiling.PARTITION_VOLUME_SQL),
    "late_delivery_report": (profiling.late_delivery_report, profiling.LATE_DELIVERY_SQL),
    "lookup_consistency": (registry.lookup_consistency, registry.LOOKUP_CONSISTENCY_SQL),
    "secondary_activity_profile": (registry.secondary_activity_profile, registry.SECONDARY_ACTIVITY_SQL),
    "registry_cross_consistency": (registry.registry_cross_consistency, registry.REGISTRY_CROSS_CONSISTENCY_SQL),
    "establishment_key_uniqueness": (registry.establishment_key_uniqueness, registry.ESTABLISHMENT_KEY_UNIQUENESS_SQL),
    "partner_document_consistency": (registry.partner_document_consistency, registry.PARTNER_DOCUMENT_SQL),
    "postcode_format_check": (registry.postcode_format_check, registry.POSTCODE_FORMAT_SQL),
    "registry_date_validity": (registry.registry_date_validity, registry.REGISTRY_DATE_VALIDITY_SQL),
    "lookup_code_conflicts": (registry.lookup_code_conflicts, registry.LOOKUP_CODE_CONFLICTS_SQL),
    "company_name_text_issues": (registry.company_name_text_issues, registry.COMPANY_NAME_TEXT_ISSUES_SQL),
    "snapshot_volume_change": (registry.snapshot_volume_change, registry.SNAPSHOT_VOLUME_SQL),
    "company_snapshot_diff": (registry.company_snapshot_diff, registry.COMPANY_SNAPSHOT_DIFF_SQL),
    "capital_change_report": (registry.capital_change_report, registry.CAPITAL_CHANGE_SQL),
    "establishment_status_transitions": (registry.establishment_status_transitions, registry.STATUS_TRANSITIONS_SQL),
    "branches_per_company_top": (registry.branches_per_company_top, registry.BRANCHES_TOP_SQL),
    "establishments_by_municipality": (registry.establishments_by_municipality, registry.ESTABLISHMENTS_BY_MUNICIPALITY_SQL),
    "capital_by_size_and_nature": (registry.capital_by_size_and_nature, registry.CAPITAL_BY_CLASS_SQL),
    "partners_per_company_distribution": (registry.partners_per_company_distribution, registry.PARTNERS_DISTRIBUTION_SQL),
    "establishment_directory": (directory.establishment_directory, directory.DIRECTORY_SQL),
    "establishment_activity_mix": (snapshots.establishment_activity_mix, snapshots.ACTIVITY_MIX_SQL),
    "partner_age_profile": (snapshots.partner_age_profile, snapshots.AGE_PROFILE_SQL),
    "establishment_openings_closures": (snapshots.establishment_openings_closures, snapshots.OPENINGS_CLOSURES_SQL),
    "snapshot_drift": (snapshots.snapshot_drift, snapshots.SNAPSHOT_DRIFT_SQL),
    "company_current_state_upsert": (registry.company_current_state_upsert, registry.CURRENT_STATE_SQL),
    "company_history_versions": (registry.company_history_versions, registry.HISTORY_VERSIONS_SQL),
    "state_revenue_by_year": (revenue.state_revenue_by_year, revenue.YEARLY_TOTALS_SQL),
    "revenue_yearly_growth": (revenue.revenue_yearly_growth, revenue.YEARLY_GROWTH_SQL),
    "state_revenue_rank": (revenue.state_revenue_rank, revenue.TOP_STATES_SQL),
    "state_revenue_coverage": (revenue.state_revenue_coverage, revenue.STATE_COVERAGE_SQL),
    "ten_day_net_consistency": (revenue.ten_day_net_consistency, revenue.NET_MISMATCH_SQL),
    "ten_day_period_coverage": (revenue.ten_day_period_coverage, revenue.PERIOD_COVERAGE_SQL),
    "ten_day_monthly_totals": (revenue.ten_day_monthly_totals, revenue.MONTHLY_TOTALS_SQL),
    "money_parse_quarantine": (revenue.money_parse_quarantine, revenue.MONEY_QUARANTINE_SQL),
    "hospital_header_rows": (hospital.hospital_header_rows, hospital.HEADER_ROWS_SQL),
    "hospital_count_quarantine": (hospital.hospital_count_quarantine, hospital.COUNT_QUARANTINE_SQL),
    "hospital_bed_consistency": (hospital.hospital_bed_consistency, hospital.BED_CONSISTENCY_SQL),
    "hospital_beds_clean_load": (hospital.hospital_beds_clean_load, hospital.CLEAN_ROWS_SQL),
    "hospital_beds_by_state_month": (hospital.hospital_beds_by_state_month, hospital.BEDS_BY_STATE_SQL),
    "icu_public_share_by_region": (hospital.icu_public_share_by_region, hospital.ICU_SHARE_SQL),
    "hospital_reporting_gaps": (hospital.hospital_reporting_gaps, hospital.REPORTING_GAPS_SQL),
    "hospital_capacity_change": (hospital.hospital_capacity_change, hospital.CAPACITY_CHANGE_SQL),
    "load_dimensions": (loads.load_dimensions, loads.LOAD_DIMENSIONS_SQL),
    "load_companies": (loads.load_companies, loads.LOAD_COMPANIES_SQL),
    "load_establishments": (loads.load_establishments, loads.LOAD_ESTABLISHMENTS_SQL),
    "load_partners": (loads.load_partners, loads.LOAD_PARTNERS_SQL),
    "load_state_revenue": (loads.load_state_revenue, loads.LOAD_STATE_REVENUE_SQL),
    "load_ten_day_revenue": (loads.load_ten_day_revenue, loads.LOAD_TEN_DAY_REVENUE_SQL),
    "load_hospital_beds": (loads.load_hospital_beds, loads.LOAD_HOSPITAL_BEDS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, fresh_db, folder, name):
    job, sql = CASES[name]
    result = job(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(result.collect(), expected, name)
