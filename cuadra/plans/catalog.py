"""Every runnable job by name: ``JOBS[name](spark, tables_folder) -> DataFrame``."""

from cuadra.plans import changes as chg
from cuadra.plans import casework, history, loads
from cuadra.plans import reconciliation as rec
from cuadra.plans import registers as regs
from cuadra.plans import streams
from cuadra.plans import validation as val

JOBS = {
    "manifest_scan": rec.run_manifest_scan, "manifest_parse": rec.run_manifest_parse,
    "manifest_rejects": rec.run_manifest_rejects, "period_table_scan": rec.run_period_table_scan,
    "table_row_counts": rec.run_table_row_counts, "reconcile_counts": rec.run_reconcile_counts,
    "control_status": rec.run_control_status, "control_constraints": rec.run_control_constraints,
    "control_upsert": rec.run_control_upsert, "prepare_period_control": rec.run_prepare_period_control,
    "control_summary": rec.run_control_summary, "discrepancy_ranking": rec.run_discrepancy_ranking,
    "report_lines": rec.run_report_lines, "discrepancy_alerts": rec.run_discrepancy_alerts,
    "discrepancy_report": rec.discrepancy_report, "control_drift": rec.run_control_drift,
    "period_labels": rec.run_period_labels, "unlisted_tables": rec.run_unlisted_tables,
    "monthly_reconciliation": rec.monthly_reconciliation,
    "reconciliation_backfill": rec.reconciliation_backfill,
    "stale_pending_controls": rec.run_stale_pending_controls,
    "control_table_write": rec.control_table_write, "control_history": rec.run_control_history,
    "suggest_corrections": val.suggest_corrections,
    "export_rules": regs.run_export_rules, "export_users": regs.run_export_users,
    "rule_failure_rates": val.run_rule_failure_rates,
    "duplicate_load_detection": rec.run_duplicate_load_detection,
    "late_arrivals": rec.run_late_arrivals,
    "period_over_period_volume": rec.run_period_over_period_volume,
    "approx_distinct_policies": rec.run_approx_distinct_policies,
    "premium_quantiles": rec.run_premium_quantiles, "top_policies": rec.run_top_policies,
    "load_incident_register": regs.run_load_incident_register,
    "load_request_register": regs.run_load_request_register,
    "load_rule_register": regs.run_load_rule_register,
    "load_user_register": regs.run_load_user_register, "register_scan": regs.run_register_scan,
    "conform_records": regs.run_conform_records, "validate_users": regs.run_validate_users,
    "incident_search": regs.run_incident_search,
    "incident_search_fields": regs.run_incident_search_fields,
    "request_search": regs.run_request_search, "request_search_fields": regs.run_request_search_fields,
    "rule_search": regs.run_rule_search, "rule_search_record": regs.run_rule_search_record,
    "user_search": regs.run_user_search, "root_requests": regs.run_root_requests,
    "severity_order": regs.run_severity_order, "match_counts": regs.run_match_counts,
    "comment_thread": regs.run_comment_thread, "comment_append": regs.run_comment_append,
    "tag_normalize": regs.run_tag_normalize, "responsibility_summary": regs.run_responsibility_summary,
    "dangling_references": regs.run_dangling_references, "next_folio": regs.run_next_folio,
    "assign_folios": regs.run_assign_folios, "time_stamped_ids": regs.run_time_stamped_ids,
    "incident_age": regs.run_incident_age, "export_incidents": regs.run_export_incidents,
    "export_requests": regs.run_export_requests, "ancestor_closure": regs.run_ancestor_closure,
    "tree_flatten": regs.run_tree_flatten, "request_tree_integrity": regs.run_request_tree_integrity,
    "manager_chain": regs.run_manager_chain, "period_containment": regs.run_period_containment,
    "inherit_from_parent": regs.run_inherit_from_parent,
    "schedule_projection": regs.run_schedule_projection, "deadline_status": regs.run_deadline_status,
    "dashboard_kpis": regs.run_dashboard_kpis, "attention_time_trend": regs.run_attention_time_trend,
    "remediation_rate": regs.run_remediation_rate, "incidents_by_branch": regs.run_incidents_by_branch,
    "requests_by_status": regs.run_requests_by_status,
    "incidents_by_phase": regs.run_incidents_by_phase, "owner_workload": regs.run_owner_workload,
    "dashboard_rollup": regs.run_dashboard_rollup, "insert_if_absent": chg.run_insert_if_absent,
    "update_by_key": chg.run_update_by_key, "soft_delete": chg.run_soft_delete,
    "replace_upsert": chg.run_replace_upsert, "edit_responsibilities": chg.run_edit_responsibilities,
    "status_change_stamp": chg.run_status_change_stamp,
    "apply_incident_changes": chg.run_apply_incident_changes,
    "apply_request_changes": chg.run_apply_request_changes,
    "apply_rule_changes": chg.run_apply_rule_changes,
    "apply_user_changes": chg.run_apply_user_changes, "apply_rules": val.run_apply_rules,
    "rule_failures_to_incidents": val.run_rule_failures_to_incidents,
    "purge_repeated_loads": loads.purge_repeated_loads, "value_reconciliation": loads.reconcile_values,
    "policy_master": loads.build_policy_master, "landed_column_profile": loads.run_landed_column_profile,
    "premium_at_risk": loads.run_premium_at_risk,
    "dashboard_daily_update": history.extend_daily_series, "owner_backlog_trend": history.run_owner_backlog_trend,
    "assign_incidents": casework.assign_incidents, "escalation_notices": casework.escalation_notices,
    "open_remediation_requests": casework.open_remediation_requests,
    "landing_count_stream": streams.run_landing_count_stream,
    "incident_intake_stream": streams.run_incident_intake_stream,
    "change_feed_stream": streams.run_change_feed_stream,
}
