"""Device scope and the pickers that feed it.

A report runs over the devices of one or more collections. The scope is the
distinct set of their members; it is applied to large inputs with a
``left_semi`` join, so a device in two selected collections is counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import matches_pattern, norm
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import UPDATE_DEPLOYMENT_TYPES


def selected(collection_ids: Sequence[str] | None) -> Column:
    """Whether a membership row is of a selected collection; None selects every collection."""
    if collection_ids is None:
        return F.lit(True)
    return F.col("collection_id").isin(*collection_ids) if collection_ids else F.lit(False)


def scope_devices(memberships: DataFrame, collection_ids: Sequence[str] | None) -> DataFrame:
    """Distinct ``device_id`` of members of any selected collection."""
    return memberships.where(selected(collection_ids)).select("device_id").distinct()


def collection_roles(deployments: DataFrame, collections: DataFrame) -> DataFrame:
    """Per collection that carries a deployment: whether an update deployment
    targets it, and its trimmed name. As small as the deployment list."""
    carried = deployments.groupBy("collection_id").agg(
        F.bool_or(F.col("deployment_type").isin(*UPDATE_DEPLOYMENT_TYPES)).alias("_updates")
    )
    names = collections.select("collection_id", F.trim("collection_name").alias("_name"))
    return carried.join(names, "collection_id", "left")


def device_memberships(
    memberships: DataFrame,
    deployments: DataFrame,
    collections: DataFrame,
    collection_ids: Sequence[str] | None,
) -> DataFrame:
    """Everything the reports need from collection membership, per device.

    One aggregation over the membership table gives, per device:
    ``in_scope`` (member of a selected collection), ``_dev_collections``
    (its collections that carry any deployment) and ``update_collection_names``
    (trimmed names of its collections that carry an update deployment). The
    groups are bounded by the number of collections, and the result is
    hash-partitioned on ``device_id`` like every other device-grain input.
    """
    roles = broadcast_if_small(collection_roles(deployments, collections))
    return (
        memberships.join(roles, "collection_id", "left")
        .groupBy("device_id")
        .agg(
            F.bool_or(selected(collection_ids)).alias("in_scope"),
            F.collect_set(F.when(F.col("_updates").isNotNull(), F.col("collection_id"))).alias(
                "_dev_collections"
            ),
            F.collect_set(F.when(F.col("_updates"), F.col("_name"))).alias("update_collection_names"),
        )
    )


def device_count_in_scope(memberships: DataFrame, collection_ids: Sequence[str] | None) -> DataFrame:
    """One row, ``devices``: the size of the scope (0 for an empty selection)."""
    return scope_devices(memberships, collection_ids).agg(F.count("*").alias("devices"))


def resolve_devices(devices: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Device ids for device names, ignoring case and outer blanks.

    ``names`` is a list of names or a DataFrame with a ``name`` column. A name
    carried by two devices gives both; an unknown name gives nothing.
    Columns: ``name`` (as given), ``device_id``, ``device_name`` (as stored).
    """
    if isinstance(names, DataFrame):
        wanted = names.select("name").distinct()
    else:
        spark = devices.sparkSession
        # A parameter list: its size is the caller's, so it is broadcast.
        wanted = F.broadcast(
            spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
        )
    keyed = wanted.withColumn("_key", norm(F.col("name")))
    stored = devices.select("device_id", "device_name", norm(F.col("device_name")).alias("_key"))
    return keyed.join(stored, "_key").select("name", "device_id", "device_name")


def search_collections(collections: DataFrame, pattern: str = "All%") -> DataFrame:
    """Collections whose name matches a ``%``/``_`` pattern, case-insensitively."""
    return collections.where(matches_pattern(F.col("collection_name"), pattern)).select(
        "collection_id", "collection_name"
    )


def active_devices(devices: DataFrame) -> DataFrame:
    """Managed clients that are neither decommissioned nor obsolete.

    A NULL in any of the three flags leaves the device out: each flag is
    compared with a literal, which is NULL for a NULL flag, and ``where``
    drops rows whose condition is NULL. Plain comparisons reach the Parquet
    scan as pushed filters.
    """
    return devices.where(
        (F.col("is_client") == F.lit(True))
        & (F.col("is_decommissioned") == F.lit(False))
        & (F.col("is_obsolete") == F.lit(False))
    )


def search_devices(devices: DataFrame, pattern: str = "%") -> DataFrame:
    """Active managed devices whose name matches a ``%``/``_`` pattern."""
    return (
        active_devices(devices)
        .where(matches_pattern(F.col("device_name"), pattern))
        .select("device_id", "device_name")
    )
