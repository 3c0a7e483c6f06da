"""Coverage views across the fleet: per update, per collection, per deployment.

These aggregate by update, collection or deployment. Such keys are skewed (the
all-systems collection holds every device; a new rollup is reported by nearly
every device), so each is a plain ``groupBy`` whose partial aggregation
collapses a hot key inside every map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.codes import deployment_state
from fleetlens.operators import rollups
from fleetlens.operators.context import FleetView
from fleetlens.operators.reach import TARGETED
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import STATUS_INSTALLED, STATUS_MISSING


def update_deployment_coverage(view: FleetView) -> DataFrame:
    """Per update: scoped devices reporting, installed, missing, and missing but targeted."""
    f = view.fleet
    titles = f.updates.select("update_id", "title")
    # Update ids are unique in the catalog, so this inner join keeps only
    # catalogued updates without repeating a row; the scope is applied by
    # the join with the devices' collection sets.
    rows = view.with_update_lookup(view.scoped_status, titles.select("update_id"), TARGETED, scoped=True)
    missing = F.col("status") == STATUS_MISSING
    per_update = rows.groupBy("update_id").agg(
        F.count("*").alias("reporting"),
        F.count_if(F.col("status") == STATUS_INSTALLED).alias("installed"),
        F.count_if(missing).alias("missing"),
        F.count_if(missing & F.col(TARGETED)).alias("missing_targeted"),
    )
    return per_update.join(broadcast_if_small(titles), "update_id").select(
        "update_id", "title", "reporting", "installed", "missing", "missing_targeted"
    )


def collection_compliance_board(view: FleetView) -> DataFrame:
    """Per collection with members: devices, current rollup ok, last rollup ok."""
    f = view.fleet
    picks = rollups.rollup_picks(view.states_of(view.rollups), None, view.rollups)
    cur, last = rollups.flag_columns(F.col("current_pick"), F.col("last_pick"))
    # Distinct (collection, device) pairs: a repeated membership row must not
    # count a device twice. The pair is never a hot key, and the counts per
    # collection are then combined map-side, so the all-systems collection
    # does not land in one task.
    members = f.memberships.select("collection_id", "device_id").distinct()
    per_collection = (
        members.join(picks, "device_id", "left")
        .groupBy("collection_id")
        .agg(
            F.count("*").alias("devices"),
            F.count_if(cur == STATUS_INSTALLED).alias("current_ok"),
            F.count_if(last == STATUS_INSTALLED).alias("last_ok"),
        )
    )
    names = f.collections.select("collection_id", "collection_name")
    return per_collection.join(broadcast_if_small(names), "collection_id", "left").select(
        "collection_id", "collection_name", "devices", "current_ok", "last_ok"
    )


def deployment_compliance_rollup(deployments: DataFrame, deployment_status: DataFrame) -> DataFrame:
    """Per deployment: reporting devices by state; all zeros without reports."""
    state = deployment_state(F.col("is_compliant"), F.col("message_id"))
    counts = deployment_status.groupBy("deployment_id").agg(
        F.count("*").alias("reporting"),
        F.count_if(state == "Compliant").alias("compliant"),
        F.count_if(state == "Failed").alias("failed"),
        F.count_if(state == "Pending").alias("pending"),
        F.count_if(state == "Unknown").alias("unknown"),
        F.count_if(state.isNull()).alias("unclassified"),
    )
    zero = F.lit(0).cast("bigint")
    return deployments.select("deployment_id", "deployment_name", "collection_name").join(
        counts, "deployment_id", "left"
    ).select(
        "deployment_id",
        "deployment_name",
        "collection_name",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("reporting", "compliant", "failed", "pending", "unknown", "unclassified")
        ],
    )
