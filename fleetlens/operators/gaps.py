"""Security updates that are needed but never deployed.

A gap is a missing security or critical update on a scoped device that no
deployment of any type or state reaches through the device's collections.
Exclusions do not apply: an excluded deployment still shows the update was
deployed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.context import FleetView
from fleetlens.operators.dashboard import kpi_rows
from fleetlens.operators.detail import security_classes
from fleetlens.operators.facts import device_update_facts
from fleetlens.operators.reach import DEPLOYED
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import STATUS_MISSING

GAP_COLUMNS = (
    "device_id",
    "update_id",
    "netbios_name",
    "title",
    "classification",
    "is_superseded",
    "date_posted",
)


def _undeployed_missing(view: FleetView, lookup: DataFrame) -> DataFrame:
    """Missing states of scoped devices for updates in ``lookup`` that no deployment reaches."""
    missing = view.scoped_status.select("device_id", "update_id", "status").where(
        F.col("status") == STATUS_MISSING
    )
    return view.with_update_lookup(missing, lookup, DEPLOYED, scoped=True).where(~F.col(DEPLOYED))


def undeployed_gaps(view: FleetView, include_superseded: bool = True) -> DataFrame:
    """Gap rows, one per matching classification of the update."""
    f = view.fleet
    updates = f.updates.select("update_id", "title", "is_superseded", "date_posted")
    if not include_superseded:
        updates = updates.where(~F.coalesce(F.col("is_superseded"), F.lit(False)))
    security = security_classes(f.update_categories).join(updates, "update_id")
    devices = f.devices.select("device_id", "netbios_name")
    return _undeployed_missing(view, security).join(devices, "device_id").select(*GAP_COLUMNS)


def gap_impact(view: FleetView) -> DataFrame:
    """Each gap row with ``affected``, the gap rows sharing its update.

    The per-update count is an aggregate (at most one row per update, so it
    is broadcast back) rather than a window over the update: the newest
    update is missing nearly everywhere, and a window would put all of its
    rows into one task.
    """
    gaps = undeployed_gaps(view, include_superseded=True)
    per_update = gaps.groupBy("update_id").agg(F.count("*").alias("affected"))
    # Gaps are joined with the catalog, so there is one count for each of its updates at most.
    counts = broadcast_if_small(per_update, no_larger_than=view.fleet.updates)
    return gaps.join(counts, "update_id").select(
        "device_id", "update_id", "classification", "title", "affected"
    )


def gaps_by_title(view: FleetView) -> DataFrame:
    """Gaps grouped by update title: largest per-update count and distinct devices."""
    return (
        gap_impact(view)
        .groupBy("title")
        .agg(F.max("affected").alias("affected"), F.countDistinct("device_id").alias("devices"))
    )


def kpi_undeployed(view: FleetView) -> DataFrame:
    """Scoped devices with and without a non-superseded undeployed security gap."""
    # The scoped facts hold one row per scoped device, so they are the rows.
    flags = device_update_facts(view).select("device_id", "has_gap")
    return kpi_rows(flags, {"undeployed": ~F.col("has_gap")})
