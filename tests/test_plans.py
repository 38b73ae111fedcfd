"""Plan shape of every lazily evaluated job: no Cartesian product, nested-loop join or Python evaluation."""

from __future__ import annotations

import pytest

from meterbook import jobs

# Jobs that publish return the rows they wrote, read back; their compute plans are checked
# through the operators they call (ledgers, scorecard) in the lazy jobs below.
LAZY_JOBS = [
    "licensed_tenants", "entitled_customers", "multi_licence_tenants", "suite_tenants_and_seats", "suite_active_users",
    "endpoint_tenants_and_seats", "endpoint_active_users", "endpoint_device_owners", "endpoint_storage",
    "tenant_endpoint_usage", "approx_endpoint_users", "cloud_app_usage", "tenant_cloud_app_usage", "resource_usage",
    "teams_usage", "teams_usage_per_team", "group_count", "group_storage", "enabled_device_totals", "resource_totals",
    "unjoined_totals", "platform_device_summary", "tenant_workload_footprint", "top_tenants_by_storage", "rewrite_scorecard",
    "standard_storage_usage", "archive_storage_usage", "archive_storage_last_group", "public_cost", "gov_cost",
    "account_cost", "monthly_service_cost", "monthly_tag_cost", "billing_restatement_audit", "billing_late_cost",
    "usage_report_ingest", "report_summary", "usage_totals_public", "usage_totals_gov", "usage_report_validation",
    "period_usage_files", "report_history_current", "carry_forward", "latest_period", "scorecard_trend",
    "align_period_metrics", "mail_report_candidates", "nearest_report", "mail_attachments", "tenant_storage_cost_share",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_pairwise_join_or_python(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_ledger_and_scorecard_plans_have_no_pairwise_join(spark, sf0001):
    from meterbook.plans import ledgers, scorecard
    from meterbook.sources.tables import Tables

    t = Tables(spark, sf0001)
    frames = [
        ledgers.public_ledger(t.usage_report_row, t.billing_line_item, t.report_history),
        ledgers.gov_ledger(t.usage_report_row, t.billing_line_item, t.report_history),
        ledgers.gov_cost_matrix(t.usage_report_row, t.billing_line_item, t.report_history),
        ledgers.account_cost_matrix(t.billing_line_item, t.report_history),
        scorecard.monthly_workload_scorecard(t.tenant, t.tenant_license, t.app_user, t.app_consumption, t.device, t.cloud_resource, t.resource_stat),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [op for op in FORBIDDEN if op in plan]
