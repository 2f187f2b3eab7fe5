"""Every job with reference SQL returns the same rows as that SQL (DuckDB), on two table sets."""

from __future__ import annotations

import pytest

from admetrics.plans import extract, files, jobs, marketing, metadata, runs
from admetrics.plans.reference import reference_sql
from tests.compare import assert_same_rows, duck

JOBS = {
    "flatten_insights": extract.flatten_insights,
    "flatten_insights_legacy": extract.flatten_insights_legacy,
    "split_load_errors": extract.split_load_errors,
    "load_error_summary": extract.load_error_summary,
    "track_load": extract.track_load,
    "dedupe_insight_records": extract.dedupe_insight_records,
    "campaign_daily_spend_clicks": marketing.campaign_daily_spend_clicks,
    "account_monthly_performance": marketing.account_monthly_performance,
    "breakdown_mix_by_campaign": marketing.breakdown_mix_by_campaign,
    "top_ads_by_spend": marketing.top_ads_by_spend,
    "video_funnel_by_ad": marketing.video_funnel_by_ad,
    "activity_log": runs.activity_log,
    "run_report": runs.run_report,
    "run_report_legacy": runs.run_report_legacy,
    "latest_runs": runs.latest_runs,
    "top_runs": runs.top_runs,
    "current_run_report": runs.current_run_report,
    "current_run_report_legacy": runs.current_run_report_legacy,
    "area_summary": runs.area_summary,
    "run_stats": runs.run_stats,
    "run_stats_legacy": runs.run_stats_legacy,
    "batch_summary": runs.batch_summary,
    "daily_volumes": runs.daily_volumes,
    "rolling_volume_stats": runs.rolling_volume_stats,
    "volume_alerts": runs.volume_alerts,
    "classify_activity": runs.classify_activity,
    "control_totals": files.control_totals,
    "recent_file_transfers": files.recent_file_transfers,
    "file_scorecard": files.file_scorecard,
    "control_total_mismatches": files.control_total_mismatches,
    "relationship_stats": files.relationship_stats,
    "pivot_actions": extract.pivot_actions,
    "select_report": extract.select_report,
    "restated_insights": extract.restated_insights,
    "insights_rollup_from_events": marketing.insights_rollup_from_events,
    "event_arrival_lateness": marketing.event_arrival_lateness,
    "spend_hierarchy_rollup": marketing.spend_hierarchy_rollup,
    "action_type_totals": marketing.action_type_totals,
    "check_quality": marketing.check_quality,
    "campaign_audience_overlap": marketing.campaign_audience_overlap,
    "insert_missing_processes": metadata.insert_missing_processes,
    "upsert_processes": metadata.upsert_processes,
    "replace_process_params": metadata.replace_process_params,
    "number_process_rows": metadata.number_process_rows,
    "process_manifest": metadata.process_manifest,
    "process_name_parts": metadata.process_name_parts,
    "refresh_process_watermarks": jobs.refresh_process_watermarks,
    "load_tracker_report": files.load_tracker_report,
    "feed_delivery_gaps": files.feed_delivery_gaps,
    "audit_control_tables": files.audit_control_tables,
    "process_outages": runs.process_outages,
    "response_by_exposure": marketing.response_by_exposure,
    "campaign_reach_growth": marketing.campaign_reach_growth,
    "insights_events_reconciliation": marketing.insights_events_reconciliation,
    "reconcile_stored_days": jobs.reconcile_stored_days,
    "report_values": extract.report_values,
}


def test_every_reference_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(JOBS[name](spark, data_dir), duck(data_dir), reference_sql()[name])
