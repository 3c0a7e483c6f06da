"""The per-device compliance summary.

One row per scoped device present in the device table: inventory, recency
ages and buckets, deployment and update counts, rollup states, the update
collections and the overall compliance state. Each input is first reduced to
device grain (aggregated, or collapsed to its newest record) and the pieces
are then left-joined on ``device_id``, so no device's rows fan out and every
join shares one partitioning key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.recency import bucket, day_age, month_age
from fleetlens.operators import collections, counts, hotfix, rollups
from fleetlens.operators.facts import device_update_facts
from fleetlens.operators.context import FleetView
from fleetlens.operators.sizing import per_device
from fleetlens.policy import STATUS_INSTALLED

SUMMARY_COLUMNS = (
    "device_name",
    "device_id",
    "counter",
    "as_of",
    "domain",
    "pending_reboot",
    "os_name",
    "os_build",
    "client_version",
    "agent_version",
    "signature_version",
    "signature_age",
    "scan_error",
    "days_since_online",
    "days_since_logon",
    "days_since_boot",
    "days_since_install",
    "months_since_online",
    "months_since_logon",
    "months_since_boot",
    "months_since_install",
    "months_since_scan",
    "online_bucket",
    "logon_bucket",
    "boot_bucket",
    "install_bucket",
    "overall_compliant",
    "deployments_compliant",
    "deployments_total",
    "deployments_noncompliant",
    "missing_all",
    "missing_approved",
    "approved_all",
    "missing_approved_errors",
    "last_rollup_status",
    "current_rollup_status",
    "update_collections",
)


def overall_compliance(compliant, total, last_rollup_status) -> F.Column:
    """1 when every kept deployment is compliant and a rollup is installed.

    A device without kept deployment rows compares NULL with NULL and is not
    compliant. ``last_rollup_status`` is installed when either cycle's rollup
    is.
    """
    ok = (compliant == total) & (last_rollup_status == STATUS_INSTALLED)
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def summary_rows(view: FleetView) -> DataFrame:
    """The summary columns plus ``has_gap`` (an undeployed security gap)."""
    f, p = view.fleet, view.policy
    t = F.lit(p.as_of).cast("timestamp_ntz")

    base = f.devices.join(per_device(view.scope), "device_id", "left_semi")
    # Of all devices: their hotfixes shrink to one date each before they are shuffled, and the join below drops the rest.
    installs = hotfix.last_install(f.hotfixes, f.updates, p.as_of, p.month_index)
    facts = device_update_facts(view)
    dep = counts.deployment_counts(f.deployment_status, f.deployments, view.scope, view.excluded_ids)

    rows = (
        base.join(per_device(view.health), "device_id", "left")
        .join(per_device(installs), "device_id", "left")
        .join(per_device(facts), "device_id", "left")
        .join(per_device(dep), "device_id", "left")
    )
    cur, last = rollups.flag_columns(F.col("current_pick"), F.col("last_pick"))
    has_counted = F.col("n_counted") > 0

    def counted(name: str) -> Column:
        return F.when(has_counted, F.col(name)).alias(name)

    online, logon, boot, install = (
        F.col("last_online"),
        F.col("last_logon"),
        F.col("last_boot"),
        F.col("last_install"),
    )
    return rows.select(
        "device_name",
        "device_id",
        F.lit(1).alias("counter"),
        t.alias("as_of"),
        "domain",
        "pending_reboot",
        "os_name",
        "os_build",
        "client_version",
        "agent_version",
        "signature_version",
        "signature_age",
        F.coalesce(F.col("scan_error"), F.lit(0)).alias("scan_error"),
        day_age(online, t).alias("days_since_online"),
        day_age(logon, t).alias("days_since_logon"),
        day_age(boot, t).alias("days_since_boot"),
        day_age(install, t).alias("days_since_install"),
        month_age(online, t).alias("months_since_online"),
        month_age(logon, t).alias("months_since_logon"),
        month_age(boot, t).alias("months_since_boot"),
        month_age(install, t).alias("months_since_install"),
        month_age(F.col("last_scan"), t).alias("months_since_scan"),
        bucket(month_age(online, t)).alias("online_bucket"),
        bucket(month_age(logon, t)).alias("logon_bucket"),
        bucket(month_age(boot, t)).alias("boot_bucket"),
        bucket(month_age(install, t)).alias("install_bucket"),
        overall_compliance(F.col("compliant"), F.col("total"), last).alias("overall_compliant"),
        F.col("compliant").alias("deployments_compliant"),
        F.col("total").alias("deployments_total"),
        F.col("noncompliant").alias("deployments_noncompliant"),
        counted("missing_all"),
        counted("missing_approved"),
        counted("approved_all"),
        F.coalesce(F.when(has_counted, F.col("missing_approved_errors")), F.lit(0)).alias(
            "missing_approved_errors"
        ),
        last.alias("last_rollup_status"),
        cur.alias("current_rollup_status"),
        collections.name_list(F.col("update_collection_names")).alias("update_collections"),
        F.coalesce(F.col("has_gap"), F.lit(False)).alias("has_gap"),
    )


def device_summary(view: FleetView) -> DataFrame:
    """The 37-column compliance summary of every scoped device."""
    return summary_rows(view).select(*SUMMARY_COLUMNS)
