"""Every report with a stated result, compared with an independent DuckDB statement.

Runs on the smallest stored fleet and on the fleet with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from fleetlens.plans import duckdb_sql as sql
from fleetlens.plans import reports
from tests.conftest import data_root
from tests.frames import compare, duckdb_over

CASES = {
    "deadline_compliance": (reports.deadline_compliance, sql.DEADLINE_COMPLIANCE_SQL),
    "finished_deployments": (reports.finished_deployments, sql.FINISHED_DEPLOYMENTS_SQL),
    "install_window_gaps": (reports.install_window_gaps, sql.INSTALL_WINDOW_GAPS_SQL),
    "update_status_history": (reports.update_status_history, sql.UPDATE_STATUS_HISTORY_SQL),
    "install_failure_hotspots": (reports.install_failure_hotspots, sql.INSTALL_FAILURE_HOTSPOTS_SQL),
    "watch_install_failures": (reports.watch_install_failures, sql.WATCH_INSTALL_FAILURES_SQL),
    "overdue_updates": (reports.overdue_updates, sql.OVERDUE_UPDATES_SQL),
    "rollup_adoption": (reports.rollup_adoption, sql.ROLLUP_ADOPTION_SQL),
    "rollup_evidence_audit": (reports.rollup_evidence_audit, sql.ROLLUP_EVIDENCE_SQL),
    "load_and_validate_inventory": (reports.load_and_validate_inventory, sql.INVENTORY_VALIDATION_SQL),
    "current_update_status": (reports.current_update_status, sql.CURRENT_UPDATE_STATUS_SQL),
    "current_device_health": (reports.current_device_health, sql.CURRENT_DEVICE_HEALTH_SQL),
    "load_error_catalog": (reports.load_error_catalog, sql.ERROR_CATALOG_CHECK_SQL),
    "normalize_hotfix_dates": (reports.normalize_hotfix_dates, sql.HOTFIX_DATES_SQL),
    "top_update_install_errors": (reports.top_update_install_errors, sql.TOP_INSTALL_ERRORS_SQL),
    "collection_compliance_board": (reports.collection_compliance_board, sql.COLLECTION_BOARD_SQL),
    "scope_devices": (reports.scope_devices, sql.SCOPE_DEVICES_SQL),
    "resolve_devices": (reports.resolve_devices, sql.RESOLVE_ALL_NAMES_SQL),
    "search_collections": (reports.search_collections, sql.SEARCH_COLLECTIONS_SQL),
    "search_devices": (reports.search_devices, sql.SEARCH_DEVICES_SQL),
    "exclusion_reasons": (reports.exclusion_reasons, sql.EXCLUSION_REASONS_SQL),
    "product_exclusions": (reports.product_exclusions, sql.PRODUCT_EXCLUSIONS_SQL),
    "excluded_deployments": (reports.excluded_deployments, sql.EXCLUDED_DEPLOYMENTS_SQL),
    "product_choices": (reports.product_choices, sql.PRODUCT_CHOICES_SQL),
    "default_excluded_products": (reports.default_excluded_products, sql.DEFAULT_EXCLUDED_PRODUCTS_SQL),
    "rollup_updates": (reports.rollup_updates, sql.ROLLUP_UPDATES_SQL),
    "approved_updates": (reports.approved_updates, sql.APPROVED_UPDATES_SQL),
    "update_counts": (reports.update_counts, sql.UPDATE_COUNTS_SQL),
    "deployment_counts": (reports.deployment_counts, sql.DEPLOYMENT_COUNTS_SQL),
    "last_install": (reports.last_install, sql.LAST_INSTALL_SQL),
    "latest_rollup_status": (reports.latest_rollup_status, sql.LATEST_ROLLUP_STATUS_SQL),
    "rollup_flags": (reports.rollup_flags, sql.ROLLUP_FLAGS_SQL),
    "device_recency": (reports.device_recency, sql.DEVICE_RECENCY_SQL),
    "update_collection_list": (reports.update_collection_list, sql.UPDATE_COLLECTION_LIST_SQL),
    "device_update_collections": (reports.device_update_collections, sql.DEVICE_UPDATE_COLLECTIONS_SQL),
    "device_health_view": (reports.device_health_view, sql.DEVICE_HEALTH_VIEW_SQL),
    "kpi_last_rollup": (reports.kpi_last_rollup, sql.KPI_LAST_ROLLUP_SQL),
    "kpi_current_rollup": (reports.kpi_current_rollup, sql.KPI_CURRENT_ROLLUP_SQL),
    "kpi_pending_reboot": (reports.kpi_pending_reboot, sql.KPI_PENDING_REBOOT_SQL),
    "kpi_scan_errors": (reports.kpi_scan_errors, sql.KPI_SCAN_ERRORS_SQL),
    "kpi_undeployed": (reports.kpi_undeployed, sql.KPI_UNDEPLOYED_SQL),
    "device_count_in_scope": (reports.device_count_in_scope, sql.DEVICE_COUNT_SQL),
    "devices_by_boot_bucket": (reports.devices_by_boot_bucket, sql.DEVICES_BY_BOOT_BUCKET_SQL),
    "devices_by_logon_bucket": (reports.devices_by_logon_bucket, sql.DEVICES_BY_LOGON_BUCKET_SQL),
    "devices_by_online_bucket": (reports.devices_by_online_bucket, sql.DEVICES_BY_ONLINE_BUCKET_SQL),
    "devices_pending_reboot": (reports.devices_pending_reboot, sql.DEVICES_PENDING_REBOOT_SQL),
    "devices_by_last_rollup": (reports.devices_by_last_rollup, sql.DEVICES_BY_LAST_ROLLUP_SQL),
    "devices_by_current_rollup": (reports.devices_by_current_rollup, sql.DEVICES_BY_CURRENT_ROLLUP_SQL),
    "device_update_detail": (reports.device_update_detail, sql.DEVICE_UPDATE_DETAIL_SQL),
    "missing_deployed": (reports.missing_deployed, sql.MISSING_DEPLOYED_SQL),
    "missing_not_deployed": (reports.missing_not_deployed, sql.MISSING_NOT_DEPLOYED_SQL),
    "missing_with_errors": (reports.missing_with_errors, sql.MISSING_WITH_ERRORS_SQL),
    "missing_updates": (reports.missing_updates, sql.MISSING_UPDATES_SQL),
    "missing_security": (reports.missing_security, sql.MISSING_SECURITY_SQL),
    "earliest_deadlines": (reports.earliest_deadlines, sql.EARLIEST_DEADLINES_SQL),
    "device_deployment_state": (reports.device_deployment_state, sql.DEVICE_DEPLOYMENT_STATE_SQL),
    "maintenance_windows": (reports.maintenance_windows, sql.MAINTENANCE_WINDOWS_SQL),
    "update_details": (reports.update_details, sql.FAILING_UPDATE_DETAILS_SQL),
    "explain_errors": (reports.explain_errors, sql.EXPLAIN_ERRORS_SQL),
    "install_errors": (reports.install_errors, sql.INSTALL_ERRORS_SQL),
    "install_errors_for_update": (reports.install_errors_for_update, sql.INSTALL_ERRORS_FOR_WORST_UPDATE_SQL),
    "install_errors_for_code": (reports.install_errors_for_code, sql.INSTALL_ERRORS_FOR_CODE_SQL),
    "scan_errors": (reports.scan_errors, sql.SCAN_ERRORS_SQL),
    "scan_errors_for_code": (reports.scan_errors_for_code, sql.SCAN_ERRORS_FOR_CODE_SQL),
    "error_hex_labels": (reports.error_hex_labels, sql.ERROR_HEX_LABELS_SQL),
    "undeployed_gaps": (reports.undeployed_gaps, sql.UNDEPLOYED_GAPS_SQL),
    "gap_impact": (reports.gap_impact, sql.GAP_IMPACT_SQL),
    "gaps_by_title": (reports.gaps_by_title, sql.GAPS_BY_TITLE_SQL),
    "comparison_devices": (reports.comparison_devices, sql.COMPARISON_DEVICES_SQL),
    "compare_devices": (reports.compare_devices, sql.COMPARE_DEVICES_SQL),
    "comparison_totals": (reports.comparison_totals, sql.COMPARISON_TOTALS_SQL),
    "update_deployment_coverage": (reports.update_deployment_coverage, sql.UPDATE_COVERAGE_SQL),
    "deployment_compliance_rollup": (reports.deployment_compliance_rollup, sql.DEPLOYMENT_ROLLUP_SQL),
}

FLEETS = ("sf0.001", "odd")
_connections: dict[str, object] = {}


def _con(root: str):
    if root not in _connections:
        _connections[root] = duckdb_over(root)
    return _connections[root]


@pytest.mark.parametrize("fleet", FLEETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb(spark, name, fleet):
    root = f"{data_root()}/{fleet}"
    report, statement = CASES[name]
    ok, message = compare(report(spark, root), _con(root), statement)
    assert ok, f"{name} on {fleet}: {message}"
