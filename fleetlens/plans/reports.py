"""The report catalogue: every report over a stored fleet, at its default settings.

Each function takes a session and the folder holding the inventory tables and
returns a lazy DataFrame. Defaults follow the overview: all systems in
scope, deployments without a deadline or disabled left out, the two
antimalware products left out, the current patch cycle, judged at
``REPORT_AS_OF``. Pass another :class:`~fleetlens.policy.Policy` to change any
of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import (
    alarms,
    collections,
    compare,
    counts,
    coverage,
    dashboard,
    deadlines,
    delivery,
    deployments,
    detail,
    devices,
    errors,
    exclusions,
    facts,
    followup,
    gaps,
    history,
    hotfix,
    lists,
    pilot,
    rollups,
    scope,
    summary,
    watch,
)
from fleetlens.operators import sizing
from fleetlens.operators.context import FleetView
from fleetlens.policy import STATUS_MISSING, Policy
from fleetlens.session import run_dir
from fleetlens.sources import catalog, snapshot, validation
from fleetlens.sources.inventory import load_fleet, read_table, stream_table

# Instant the bundled reports judge the fleet at: the end of the inventory
# export's last day.
REPORT_AS_OF = datetime(2026, 12, 31)

DEFAULT_POLICY = Policy(as_of=REPORT_AS_OF)


def view(spark: SparkSession, root: str, policy: Policy | None = None, names: Sequence[str] | None = None) -> FleetView:
    """The fleet under ``root``; with ``names``, only the devices that carry one of them."""
    fleet = load_fleet(spark, root)
    if names is not None:
        ids = scope.resolve_devices(fleet.devices, names).select("device_id").distinct()
        fleet = fleet.of_devices(F.broadcast(ids) if sizing.fits(ids) else ids)
    return FleetView(fleet, policy or DEFAULT_POLICY)


def report(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Build a report with the catalog measured at most once for all its lookups."""

    @wraps(fn)
    def build(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        def measure() -> bool:
            catalog = {name: read_table(spark, root, name) for name in sizing.CATALOG_TABLES}
            return sizing.measure_catalog(catalog)

        with sizing.catalog_sized(measure):
            return fn(spark, root, *args, **kwargs)

    return build


# Sources.


@report
def load_and_validate_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate every table, write clean and quarantined rows under ``out``, report counts."""
    return validation.validate_inventory(spark, root, out or run_dir(spark, "validated"))


@report
def load_error_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.load_error_catalog(view(spark, root).fleet.error_catalog)


@report
def current_update_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the current update states to the new folder ``out`` and return the stored table.

    Pass that table to :class:`~fleetlens.operators.context.FleetView`, and
    its reports no longer read and collapse the raw feed. By default the
    folder lies in the shared checkpoint folder.
    """
    out = out or run_dir(spark, "current_update_status")
    states = view(spark, root).current_status
    states.write.parquet(out)
    return spark.read.schema(states.schema).parquet(out)


@report
def current_device_health(spark: SparkSession, root: str) -> DataFrame:
    return view(spark, root).health


@report
def normalize_hotfix_dates(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return hotfix.normalize_hotfix_dates(v.fleet.hotfixes, v.fleet.updates, v.policy.as_of, v.policy.month_index)


# The device summary and its snapshot.


@report
def device_compliance_summary(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return summary.device_summary(view(spark, root, policy))


@report
def snapshot_device_summary(spark: SparkSession, root: str, policy: Policy | None = None, out: str | None = None) -> DataFrame:
    """Compute the summary once, store it with its computation instant in the new folder ``out``, read it back.

    The reports that take ``stored`` accept that table, and then compute no summary of their own.
    """
    s = summary.device_summary(view(spark, root, policy))
    return snapshot.snapshot_summary(s, out or run_dir(spark, "device_summary"), datetime.now())


def _summary(spark: SparkSession, root: str, policy: Policy | None, stored: DataFrame | None) -> DataFrame:
    """The summary that a report is based on: the ``stored`` one, which has its own policy, or a new one."""
    if stored is None:
        return summary.device_summary(view(spark, root, policy))
    if policy is not None:
        raise ValueError("a stored summary already has its policy; give one or the other")
    return stored


@report
def collection_report_delivery(spark: SparkSession, root: str, policy: Policy | None = None, out: str | None = None) -> DataFrame:
    """Write a device list for every collection to the new folder ``out``, and return one row for each list.

    The policy's collections are not used: the summary covers the members of all of them.
    """
    v = view(spark, root, (policy or DEFAULT_POLICY).with_(collection_ids=None))
    once = snapshot.snapshot_summary(summary.device_summary(v), run_dir(spark, "device_summary"), datetime.now())
    return delivery.deliver_collection_lists(once, v.fleet.memberships, v.fleet.collections, out or run_dir(spark, "collection_lists"))


# Indicators.


@report
def fleet_dashboard(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return dashboard.fleet_dashboard(summary.summary_rows(view(spark, root, policy)))


@report
def kpi_overall(spark: SparkSession, root: str, policy: Policy | None = None, stored: DataFrame | None = None) -> DataFrame:
    return dashboard.kpi_rows(_summary(spark, root, policy, stored), {"overall": dashboard.overall_ok()})


@report
def kpi_install_errors(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    # The scoped facts hold one row per scoped device, so they are the rows.
    rows = facts.device_update_facts(v).select(
        "device_id", F.when(F.col("n_counted") > 0, F.col("missing_approved_errors")).alias("missing_approved_errors")
    )
    return dashboard.kpi_rows(rows, {"install_errors": dashboard.no_install_errors()})


def _rollup_kpi(spark, root, policy, name) -> DataFrame:
    v = view(spark, root, policy)
    flags = rollups.rollup_flags(v.rollup_picks)
    return dashboard.kpi_rows(flags, {name: dashboard.summary_indicators()[name]})


@report
def kpi_last_rollup(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return _rollup_kpi(spark, root, policy, "last_rollup")


@report
def kpi_current_rollup(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return _rollup_kpi(spark, root, policy, "current_rollup")


def _health_kpi(spark, root, policy, name, field) -> DataFrame:
    v = view(spark, root, policy)
    rows = v.scope.join(v.health_of(field), "device_id", "left")
    return dashboard.kpi_rows(rows, {name: dashboard.summary_indicators()[name]})


@report
def kpi_pending_reboot(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return _health_kpi(spark, root, policy, "pending_reboot", "pending_reboot")


@report
def kpi_scan_errors(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return _health_kpi(spark, root, policy, "scan_errors", "scan_error")


@report
def kpi_undeployed(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return gaps.kpi_undeployed(view(spark, root, policy))


@report
def recency_distribution(
    spark: SparkSession, root: str, policy: Policy | None = None, stored: DataFrame | None = None
) -> DataFrame:
    return dashboard.recency_distribution(_summary(spark, root, policy, stored))


@report
def stalest_devices(
    spark: SparkSession, root: str, policy: Policy | None = None, stored: DataFrame | None = None
) -> DataFrame:
    return dashboard.stalest_devices(_summary(spark, root, policy, stored))


@report
def device_count_in_scope(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return scope.device_count_in_scope(v.fleet.memberships, v.policy.collection_ids)


@report
def top_update_install_errors(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return errors.top_update_install_errors(view(spark, root, policy))


@report
def collection_compliance_board(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return coverage.collection_compliance_board(view(spark, root, policy))


# Scope and pickers.


@report
def scope_devices(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return view(spark, root, policy).scope


@report
def resolve_devices(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """The devices that carry the given names; by default every stored name is resolved."""
    d = view(spark, root).fleet.devices
    if names is not None:
        return scope.resolve_devices(d, names)
    names = d.where(F.col("device_name").isNotNull()).select(F.col("device_name").alias("name"))
    return scope.resolve_devices(d, names)


@report
def search_collections(spark: SparkSession, root: str, pattern: str = "All%") -> DataFrame:
    return scope.search_collections(view(spark, root).fleet.collections, pattern)


@report
def search_devices(spark: SparkSession, root: str, pattern: str = "%") -> DataFrame:
    return scope.search_devices(view(spark, root).fleet.devices, pattern)


# Exclusions.


@report
def exclusion_reasons(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return exclusions.exclusion_reasons(v.fleet.deployments, v.policy.as_of)


@report
def product_exclusions(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return exclusions.product_exclusions(
        v.fleet.deployment_updates, v.fleet.update_categories, v.policy.exclude_products
    )


@report
def excluded_deployments(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    f = v.fleet
    return exclusions.excluded_deployments(f.deployments, f.deployment_updates, f.update_categories, v.policy)


@report
def product_choices(spark: SparkSession, root: str) -> DataFrame:
    return exclusions.product_choices(view(spark, root).fleet.update_categories)


@report
def default_excluded_products(spark: SparkSession, root: str) -> DataFrame:
    return exclusions.default_excluded_products(view(spark, root).fleet.update_categories)


# Building blocks of the summary.


@report
def rollup_updates(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return view(spark, root, policy).rollups


@report
def approved_updates(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    f = v.fleet
    return counts.approved_updates(
        v.scoped_status, v.scope, v.device_collections, f.deployments, f.deployment_updates, v.excluded_ids
    )


@report
def update_counts(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return (
        facts.device_update_facts(view(spark, root, policy))
        .where(F.col("n_counted") > 0)
        .select("device_id", "approved_all", "missing_approved", "missing_all", "missing_approved_errors")
    )


@report
def deployment_counts(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return counts.deployment_counts(v.fleet.deployment_status, v.fleet.deployments, v.scope, v.excluded_ids)


@report
def last_install(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return hotfix.last_install(v.fleet.hotfixes, v.fleet.updates, v.policy.as_of, v.policy.month_index)


@report
def latest_rollup_status(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return rollups.latest_rollup_status(v.states_of(v.rollups), v.scope, v.rollups)


@report
def rollup_flags(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return rollups.rollup_flags(view(spark, root, policy).rollup_picks)


@report
def device_recency(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return devices.device_recency(v.scope, v.fleet.devices, v.health, v.policy.as_of)


@report
def update_collection_list(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return collections.update_collection_list(view(spark, root, policy).memberships)


@report
def device_update_collections(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    f = view(spark, root, names=names).fleet
    return collections.device_update_collections(f.devices, f.memberships, f.collections, f.deployments)


@report
def device_health_view(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    v = view(spark, root, policy)
    return devices.device_health_view(v.scope, v.fleet.devices, v.health)


# Drill-down lists.


@report
def devices_by_compliance(
    spark: SparkSession, root: str, state: int = 0, policy: Policy | None = None, stored: DataFrame | None = None
) -> DataFrame:
    return lists.devices_by_compliance(_summary(spark, root, policy, stored), state)


@report
def devices_by_install_bucket(
    spark: SparkSession, root: str, bucket: str = "C", policy: Policy | None = None, stored: DataFrame | None = None
) -> DataFrame:
    return lists.devices_by_install_bucket(_summary(spark, root, policy, stored), bucket)


@report
def devices_by_boot_bucket(spark: SparkSession, root: str, bucket: str = "C", policy: Policy | None = None) -> DataFrame:
    return lists.devices_by_boot_bucket(view(spark, root, policy), bucket)


@report
def devices_by_logon_bucket(spark: SparkSession, root: str, bucket: str = "C", policy: Policy | None = None) -> DataFrame:
    return lists.devices_by_logon_bucket(view(spark, root, policy), bucket)


@report
def devices_by_online_bucket(spark: SparkSession, root: str, bucket: str = "C", policy: Policy | None = None) -> DataFrame:
    return lists.devices_by_online_bucket(view(spark, root, policy), bucket)


@report
def devices_pending_reboot(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return lists.devices_pending_reboot(view(spark, root, policy))


@report
def devices_by_last_rollup(spark: SparkSession, root: str, status: int = STATUS_MISSING, policy: Policy | None = None) -> DataFrame:
    return lists.devices_by_last_rollup(view(spark, root, policy), status)


@report
def devices_by_current_rollup(spark: SparkSession, root: str, status: int = STATUS_MISSING, policy: Policy | None = None) -> DataFrame:
    return lists.devices_by_current_rollup(view(spark, root, policy), status)


@report
def device_list_view(
    spark: SparkSession, root: str, policy: Policy | None = None, stored: DataFrame | None = None
) -> DataFrame:
    return lists.device_list_view(_summary(spark, root, policy, stored))


# Per-device detail: of every device, or of those that carry one of the given ``names``.
# Lists of updates are in order of their titles if names are given; the whole fleet's aren't sorted.


def _by_title(updates: DataFrame, names: Sequence[str] | None) -> DataFrame:
    return updates if names is None else updates.orderBy("title", "update_id", "device_id")


@report
def device_update_detail(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    return _by_title(detail.device_update_detail(view(spark, root, names=names)), names)


@report
def missing_deployed(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    return _by_title(detail.missing_deployed(view(spark, root, names=names)), names)


@report
def missing_not_deployed(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    return _by_title(detail.missing_not_deployed(view(spark, root, names=names)), names)


@report
def missing_with_errors(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    return _by_title(detail.missing_with_errors(view(spark, root, names=names)), names)


@report
def missing_updates(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    return _by_title(detail.missing_updates(view(spark, root, names=names)), names)


@report
def missing_security(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    return _by_title(detail.missing_security(view(spark, root, names=names)), names)


@report
def earliest_deadlines(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    return detail.earliest_deadlines(view(spark, root, names=names))


@report
def device_deployment_state(
    spark: SparkSession, root: str, policy: Policy | None = None, names: Sequence[str] | None = None
) -> DataFrame:
    """Deployment list per device; by default only product exclusions apply."""
    policy = policy or DEFAULT_POLICY.with_(exclude_reasons=frozenset())
    return deployments.device_deployment_state(view(spark, root, policy, names))


@report
def maintenance_windows(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    f = view(spark, root, names=names).fleet
    return collections.maintenance_windows(f.devices, f.memberships, f.collections)


@report
def deployment_compliance_rollup(spark: SparkSession, root: str) -> DataFrame:
    f = view(spark, root).fleet
    return coverage.deployment_compliance_rollup(f.deployments, f.deployment_status)


@report
def update_deployment_coverage(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return coverage.update_deployment_coverage(view(spark, root, policy))


# Error triage.


@report
def explain_errors(spark: SparkSession, root: str) -> DataFrame:
    return errors.explain_errors(view(spark, root))


@report
def install_errors(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return errors.install_errors(view(spark, root, policy))


@report
def install_errors_for_update(spark: SparkSession, root: str, update_id: int | None = None, policy: Policy | None = None) -> DataFrame:
    """Install errors for one update; by default the update failing on most devices."""
    v = view(spark, root, policy)
    if update_id is None:
        worst = errors.top_update_install_errors(v, n=1).orderBy(F.desc("devices"), "update_id")
        first = worst.select("update_id").first()
        update_id = first[0] if first else -1
    return errors.install_errors(v, update_ids=[update_id])


@report
def install_errors_for_code(spark: SparkSession, root: str, code: int = -2145124329, policy: Policy | None = None) -> DataFrame:
    return errors.install_errors(view(spark, root, policy), code=code)


@report
def scan_errors(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return errors.scan_errors(view(spark, root, policy))


@report
def scan_errors_for_code(spark: SparkSession, root: str, code: int = 0, policy: Policy | None = None) -> DataFrame:
    return errors.scan_errors(view(spark, root, policy), code=code)


@report
def error_hex_labels(spark: SparkSession, root: str) -> DataFrame:
    f = view(spark, root).fleet
    return errors.error_hex_labels(f.update_status, f.error_catalog)


@report
def update_details(spark: SparkSession, root: str, update_ids: Sequence[int] | None = None) -> DataFrame:
    """Headings of the given updates; by default of every one that fails to install somewhere."""
    v = view(spark, root)
    if update_ids is not None:
        return errors.update_details(v.fleet.updates, v.fleet.updates.where(F.col("update_id").isin(*update_ids)).select("update_id"))
    failing = v.current_status.where(counts.failing(F.col("error_code"))).select("update_id")
    return errors.update_details(v.fleet.updates, failing)


# Security gaps.


@report
def undeployed_gaps(spark: SparkSession, root: str, include_superseded: bool = True, policy: Policy | None = None) -> DataFrame:
    return gaps.undeployed_gaps(view(spark, root, policy), include_superseded)


@report
def gap_impact(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return gaps.gap_impact(view(spark, root, policy))


@report
def gaps_by_title(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return gaps.gaps_by_title(view(spark, root, policy))


# Follow-up.


@report
def overdue_updates(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return followup.overdue_updates(view(spark, root, policy))


@report
def rollup_adoption(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return followup.rollup_adoption(view(spark, root, policy))


@report
def install_failure_hotspots(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return followup.install_failure_hotspots(view(spark, root, policy))


def watch_install_failures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count all update states that have arrived since the last run with the same ``out``, and return the daily counts."""
    out = out or run_dir(spark, "install_failures")
    watch.watch_failures(stream_table(spark, root, "update_status"), out, availableNow=True).awaitTermination()
    return watch.watched_failures(spark, out)


@report
def rollup_evidence_audit(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return followup.rollup_evidence_audit(view(spark, root, policy))


# Device comparison; by default the lowest device ids of the fleet.


@report
def comparison_devices(spark: SparkSession, root: str, limit: int = 6, device_ids: Sequence[int] | None = None) -> DataFrame:
    return compare.comparison_devices(view(spark, root).fleet.devices, device_ids, limit)


@report
def compare_devices(
    spark: SparkSession, root: str, limit: int = 6, only_required: bool = False, device_ids: Sequence[int] | None = None
) -> DataFrame:
    return compare.compare_devices(view(spark, root), device_ids, limit, only_required)


@report
def comparison_matrix(spark: SparkSession, root: str, limit: int = 6, device_ids: Sequence[int] | None = None) -> DataFrame:
    """The comparison by update title. A first job looks up its devices (``limit`` at most), which name the columns."""
    ids = [row.device_id for row in comparison_devices(spark, root, limit, device_ids).collect()]
    return compare.comparison_matrix(compare_devices(spark, root, limit, device_ids=ids), ids)


@report
def comparison_totals(spark: SparkSession, root: str, limit: int = 6, device_ids: Sequence[int] | None = None) -> DataFrame:
    return compare.comparison_totals(compare_devices(spark, root, limit, device_ids=device_ids))


@report
def deadline_compliance(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return deadlines.deadline_compliance(view(spark, root).fleet, as_of)


@report
def finished_deployments(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return deadlines.finished_deployments(view(spark, root).fleet, as_of)


@report
def install_window_gaps(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, needed_minutes: int = 60) -> DataFrame:
    return deadlines.install_window_gaps(view(spark, root).fleet, as_of, needed_minutes)


@report
def failure_alarms(spark: SparkSession, root: str) -> DataFrame:
    fleet = view(spark, root).fleet
    return alarms.failure_alarms(watch.daily_failures(fleet.update_status), fleet.updates)


@report
def updates_failing_together(spark: SparkSession, root: str, policy: Policy | None = None, min_devices: int = 2) -> DataFrame:
    return alarms.updates_failing_together(view(spark, root, policy), min_devices)


@report
def failing_device_estimates(spark: SparkSession, root: str, collection_ids: Sequence[str] | None = None, days: int = 7, out: str | None = None) -> DataFrame:
    """Store a summary for every collection and day in the new folder ``out``, and answer from it.

    For other collections and days, give that folder's table to :func:`fleetlens.operators.alarms.failing_device_estimates`.
    """
    fleet, out = view(spark, root).fleet, out or run_dir(spark, "failing-devices")
    summaries = alarms.summarise_failing_devices(fleet.update_status, fleet.memberships)
    summaries.write.parquet(out)
    return alarms.failing_device_estimates(spark.read.schema(summaries.schema).parquet(out), collection_ids, days)


@report
def pilot_group(spark: SparkSession, root: str, policy: Policy | None = None) -> DataFrame:
    return pilot.pilot_group(view(spark, root, policy))


@report
def update_status_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in all update states that have arrived since the last run with the same ``out``, and return the history."""
    out = out or run_dir(spark, "status-history")
    history.keep_history(stream_table(spark, root, "update_status"), out, availableNow=True).awaitTermination()
    return history.status_history(spark, out)
