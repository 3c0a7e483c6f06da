"""Drill-down device lists behind each indicator.

The overview links every chart to a list of the devices behind it. Lists that
need only one or two inputs are computed from those inputs; the others filter
the device summary and show the common list projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.codes import yes_no
from fleetlens.functions.recency import bucket, month_age
from fleetlens.operators import rollups
from fleetlens.operators.context import FleetView
from fleetlens.policy import STATUS_INSTALLED


def flag(cond: Column) -> Column:
    """A warning flag: the condition, with NULL read as not flagged."""
    return F.coalesce(cond, F.lit(False))


def _installed_missing(status: Column) -> Column:
    return F.when(status == STATUS_INSTALLED, "Installed").when(status.isNull(), "Unknown").otherwise("Missing")


def device_list_view(summary: DataFrame, *keys: str) -> DataFrame:
    """The twenty-column device list, after each device's id, with warning flags.

    Flags mark the cells a reader should look at; NULL never flags. ``as_of``
    tells which instant the list describes. Further columns ``keys`` of the
    rows are kept after the id.
    """
    c = F.col
    return summary.select(
        "device_id",
        *keys,
        "device_name",
        "os_name",
        "domain",
        "client_version",
        "os_build",
        "scan_error",
        "signature_age",
        yes_no(c("pending_reboot") >= 1).alias("reboot_pending"),
        "days_since_online",
        "days_since_logon",
        "days_since_boot",
        "months_since_install",
        "missing_all",
        "missing_approved",
        "missing_approved_errors",
        "deployments_noncompliant",
        yes_no(c("overall_compliant") == 1).alias("compliant"),
        _installed_missing(c("last_rollup_status")).alias("last_rollup"),
        _installed_missing(c("current_rollup_status")).alias("current_rollup"),
        "update_collections",
        "as_of",
        flag(c("scan_error") != 0).alias("flag_scan_error"),
        flag(c("signature_age") != 0).alias("flag_signature_age"),
        flag(c("missing_approved_errors") != 0).alias("flag_install_errors"),
        flag(c("deployments_noncompliant") != 0).alias("flag_noncompliant_deployments"),
        flag(c("pending_reboot") >= 1).alias("flag_reboot_pending"),
        flag(c("months_since_install") > 1).alias("flag_install_stale"),
        flag(c("missing_approved") > 0).alias("flag_missing_approved"),
        flag(c("overall_compliant") != 1).alias("flag_not_compliant"),
        flag(c("last_rollup_status") != STATUS_INSTALLED).alias("flag_last_rollup"),
        flag(c("current_rollup_status") != STATUS_INSTALLED).alias("flag_current_rollup"),
    )


def _by_install_age(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("months_since_install"), "device_id")


def devices_by_compliance(summary: DataFrame, state: int = 0) -> DataFrame:
    """Listed devices whose overall compliance state equals ``state``."""
    return _by_install_age(device_list_view(summary.where(F.col("overall_compliant") == state)))


def devices_by_install_bucket(summary: DataFrame, bucket_name: str = "C") -> DataFrame:
    """Listed devices in the chosen bucket for last update install."""
    return _by_install_age(device_list_view(summary.where(F.col("install_bucket") == bucket_name)))


def _by_event_bucket(
    view: FleetView, rows: DataFrame, event: str, label: str, bucket_name: str
) -> DataFrame:
    t = F.lit(view.policy.as_of).cast("timestamp_ntz")
    months = month_age(F.col(event), t)
    return rows.where(bucket(months) == bucket_name).select(
        "device_id", "device_name", months.alias(label)
    )


def devices_by_boot_bucket(view: FleetView, bucket_name: str = "C") -> DataFrame:
    """Scoped devices whose last boot falls in the bucket."""
    rows = view.fleet.devices.join(view.scope, "device_id", "left_semi")
    return _by_event_bucket(view, rows, "last_boot", "months_since_boot", bucket_name)


def devices_by_logon_bucket(view: FleetView, bucket_name: str = "C") -> DataFrame:
    """Scoped devices whose last directory logon falls in the bucket."""
    rows = view.fleet.devices.join(view.scope, "device_id", "left_semi")
    return _by_event_bucket(view, rows, "last_logon", "months_since_logon", bucket_name)


def devices_by_online_bucket(view: FleetView, bucket_name: str = "C") -> DataFrame:
    """Scoped devices whose last policy request falls in the bucket."""
    rows = (
        view.fleet.devices.join(view.scope, "device_id", "left_semi")
        .select("device_id", "device_name")
        .join(view.health_of("last_online").select("device_id", "last_online"), "device_id", "left")
    )
    return _by_event_bucket(view, rows, "last_online", "months_since_online", bucket_name)


def devices_pending_reboot(view: FleetView) -> DataFrame:
    """Scoped devices waiting for a reboot (state 1 or more)."""
    return (
        view.fleet.devices.join(view.scope, "device_id", "left_semi")
        .select("device_id", "device_name")
        .join(view.health_of("pending_reboot").select("device_id", "pending_reboot"), "device_id")
        .where(F.col("pending_reboot") >= 1)
    )


def _rollup_list(view: FleetView, status: int, column: str) -> DataFrame:
    picks = view.rollup_picks
    cur, last = rollups.flag_columns(F.col("current_pick"), F.col("last_pick"))
    value = cur if column == "current_rollup_status" else last
    return (
        view.fleet.devices.join(view.scope, "device_id", "left_semi")
        .select("device_id", "device_name")
        .join(picks, "device_id", "left")
        .select("device_id", "device_name", value.alias(column))
        .where(F.col(column) == status)
    )


def devices_by_last_rollup(view: FleetView, status: int = 2) -> DataFrame:
    """Scoped devices whose last-cycle rollup state equals ``status`` (3 or 2)."""
    return _rollup_list(view, status, "last_rollup_status")


def devices_by_current_rollup(view: FleetView, status: int = 2) -> DataFrame:
    """Scoped devices whose current-cycle rollup state equals ``status`` (3 or 2)."""
    return _rollup_list(view, status, "current_rollup_status")
