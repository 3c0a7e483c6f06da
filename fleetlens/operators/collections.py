"""Collections as seen from a device: update collections and maintenance windows.

Knowing which of a device's collections carry update deployments shows
coverage gaps; the maintenance windows it inherits show when those
deployments may install.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.exclusions import update_deployments
from fleetlens.operators.sizing import broadcast_if_small

WINDOW_TYPE_LABELS = {1: "All Deployments", 4: "Software Updates", 5: "Task sequences"}


def update_collection_pairs(memberships: DataFrame, deployments: DataFrame) -> DataFrame:
    """Distinct (device, collection) where the collection carries an update deployment."""
    carrying = update_deployments(deployments).select("collection_id").distinct()
    return (
        memberships.join(broadcast_if_small(carrying), "collection_id", "left_semi")
        .select("device_id", "collection_id")
        .distinct()
    )


def name_list(names: Column) -> Column:
    """An array of collection names as one string: sorted by code point and
    joined with '; '; NULL when the array is empty or NULL."""
    return F.when(F.size(names) > 0, F.array_join(F.sort_array(names), "; "))


def update_collection_list(device_memberships: DataFrame) -> DataFrame:
    """Per scoped device: its update collections' names as one sorted string.

    Takes the per-device aggregate of
    :func:`fleetlens.operators.scope.device_memberships`, whose names are
    trimmed and de-duplicated.
    """
    names = name_list(F.col("update_collection_names"))
    return device_memberships.where(F.col("in_scope")).select("device_id", names.alias("collections"))


def device_update_collections(
    devices: DataFrame, memberships: DataFrame, collections: DataFrame, deployments: DataFrame
) -> DataFrame:
    """For every device, each update collection with the device's count of them.

    A device with none gets one row with NULL collection and count 0.
    Columns: ``device_id, collection_id, collection_name, n_collections``.
    """
    per_device = (
        update_collection_pairs(memberships, deployments)
        .groupBy("device_id")
        .agg(F.collect_set("collection_id").alias("ids"))
    )
    names = collections.select("collection_id", "collection_name")
    return (
        devices.select("device_id")
        .join(per_device, "device_id", "left")
        .select(
            "device_id",
            F.size(F.coalesce("ids", F.array())).cast("bigint").alias("n_collections"),
            F.explode_outer("ids").alias("collection_id"),
        )
        .join(broadcast_if_small(names), "collection_id", "left")
        .select("device_id", "collection_id", "collection_name", "n_collections")
    )


def window_type_label(window_type) -> F.Column:
    label = F.lit("Unknown")
    for code, text in sorted(WINDOW_TYPE_LABELS.items(), reverse=True):
        label = F.when(window_type == code, F.lit(text)).otherwise(label)
    return label


def maintenance_windows(devices: DataFrame, memberships: DataFrame, collections: DataFrame) -> DataFrame:
    """Per device, every maintenance window of every collection it is in.

    Not de-duplicated: two collections with the same window give two rows.
    Columns: ``device_id, collection_id, description, start_time,
    duration_hours`` (whole hours, toward zero), ``window_type_label``.
    """
    windows = collections.select(
        "collection_id", F.explode("service_windows").alias("w")
    ).select(
        "collection_id",
        F.col("w.description").alias("description"),
        F.col("w.start_time").alias("start_time"),
        (F.col("w.duration_minutes") / 60).cast("int").alias("duration_hours"),
        window_type_label(F.col("w.window_type")).alias("window_type_label"),
    )
    members = memberships.join(devices.select("device_id"), "device_id", "left_semi")
    return members.join(broadcast_if_small(windows), "collection_id").select(
        "device_id", "collection_id", "description", "start_time", "duration_hours", "window_type_label"
    )
