"""Patch follow-up: overdue updates, rollout speed, what failing devices share, and doubtful rollup reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import norm
from fleetlens.operators.context import FleetView
from fleetlens.operators.counts import failing
from fleetlens.operators.reach import DEADLINE
from fleetlens.operators.rollups import rollup_flags
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import ROLLUP_STEMS, STATUS_INSTALLED, STATUS_MISSING


def overdue_updates(view: FleetView) -> DataFrame:
    """Per scoped device, its missing updates past the earliest deadline of enabled update deployments.

    Columns: ``device_id, device_name, overdue, failing, oldest_deadline,
    days_overdue``. Devices without an overdue update are not listed.
    """
    as_of = F.lit(view.policy.as_of).cast("timestamp_ntz")
    missing = view.scoped_status.where(F.col("status") == STATUS_MISSING).join(view.scope, "device_id", "left_semi")
    late = view.with_reach(missing.select("device_id", "update_id", "error_code"), DEADLINE).where(F.col("deadline") < as_of)
    per_device = late.groupBy("device_id").agg(
        F.count("*").alias("overdue"),
        F.count_if(failing(F.col("error_code"))).alias("failing"),
        F.min("deadline").alias("oldest_deadline"),
    )
    names = view.fleet.devices.select("device_id", "device_name")
    return per_device.join(names, "device_id").select(
        "device_id", "device_name", "overdue", "failing", "oldest_deadline", F.date_diff(as_of, "oldest_deadline").alias("days_overdue")
    )


def rollup_adoption(view: FleetView) -> DataFrame:
    """Per monthly rollup and day after its release, how many scoped devices installed it, and how many had by then.

    Installs without a known day come last. ``adopted_pct`` is the share of
    the devices that report on the rollup.
    """
    title = r"^[0-9]{4}-(0[1-9]|1[0-2]) (" + "|".join(ROLLUP_STEMS) + ")"
    rollups = view.fleet.updates.where(norm(F.col("title")).rlike(title)).select("update_id", "title", "date_posted")
    rows = view.states_of(rollups).join(view.scope, "device_id", "left_semi").join(broadcast_if_small(rollups), "update_id")
    days = F.date_diff("enforcement_time", "date_posted").alias("days_after_release")
    counted = rows.groupBy("update_id", "title", days).agg(F.count_if(F.col("status") == STATUS_INSTALLED).alias("installed"), F.count("*").alias("rows"))
    update = Window.partitionBy("update_id")
    so_far = update.orderBy(F.asc_nulls_last("days_after_release")).rowsBetween(Window.unboundedPreceding, 0)
    totals = counted.select("*", F.sum("rows").over(update).alias("reporting"), F.sum("installed").over(so_far).alias("installed_so_far"))
    return totals.where("installed > 0").select(
        "update_id", "title", "days_after_release", "installed", "installed_so_far", "reporting", (100 * F.col("installed_so_far") / F.col("reporting")).alias("adopted_pct")
    )


def install_failure_hotspots(view: FleetView) -> DataFrame:
    """What the devices that fail an update have in common.

    One row per update, trait (operating system, build, client or agent
    version) and value that a failing device has, NULL included: ``devices``
    that report the update as missing or installed, those ``failing``, their
    share in percent, and the share among the update's other devices (NULL
    when there are none).
    """
    traits = {"os_name": "devices", "client_version": "devices", "os_build": "health", "agent_version": "health"}
    devices = view.fleet.devices.select("device_id", *(t for t in traits if traits[t] == "devices"))
    health = view.health_of(*(t for t in traits if traits[t] == "health")).drop("reported_at")
    known = devices.join(view.scope, "device_id", "left_semi").join(health, "device_id", "left")
    states = view.scoped_status.where(F.col("status").isin(STATUS_MISSING, STATUS_INSTALLED))
    failed = (F.col("status") == STATUS_MISSING) & failing(F.col("error_code"))
    # Devices alike in all traits are counted together before their traits are told apart.
    alike = states.join(known, "device_id").groupBy("update_id", *traits).agg(F.count("*").alias("devices"), F.count_if(failed).alias("failing"))
    each = F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in traits))).alias("t")
    counts = alike.select("update_id", each, "devices", "failing").groupBy("update_id", "t.trait", "t.value").agg(F.sum("devices").alias("devices"), F.sum("failing").alias("failing"))
    whole = Window.partitionBy("update_id", "trait")
    others = {name: F.sum(name).over(whole) - F.col(name) for name in ("devices", "failing")}
    share = counts.select("*", F.try_divide(100 * others["failing"], others["devices"]).alias("others_pct"))
    return share.where("failing > 0").select("update_id", "trait", "value", "devices", "failing", (100 * F.col("failing") / F.col("devices")).alias("failing_pct"), "others_pct")


def rollup_evidence_audit(view: FleetView) -> DataFrame:
    """Scoped devices whose reported rollup state and installed-hotfix inventory disagree.

    ``finding`` is 'reported only' if compliance rests on the report alone,
    and 'inventory only' if an installed rollup is not counted. Devices
    without any inventoried hotfix have nothing to compare.
    """
    rollups = view.rollups.select(norm(F.col("kb")).alias("kb"), F.lit(True).alias("is_rollup")).distinct()
    hotfixes = view.fleet.hotfixes.select("device_id", norm(F.col("hotfix_id")).alias("kb"))
    found = hotfixes.join(broadcast_if_small(rollups), "kb", "left").groupBy("device_id").agg(F.coalesce(F.bool_or("is_rollup"), F.lit(False)).alias("in_inventory"))
    flags = rollup_flags(view.rollup_picks).select("device_id", "last_rollup_status")
    reported = F.coalesce(F.col("last_rollup_status") == STATUS_INSTALLED, F.lit(False))
    names = view.fleet.devices.select("device_id", "device_name")
    rows = flags.join(found, "device_id").where(reported != F.col("in_inventory")).join(names, "device_id")
    return rows.select("device_id", "device_name", "last_rollup_status", F.when(reported, "reported only").otherwise("inventory only").alias("finding"))
