"""Which deployments reach which device for which update.

A deployment reaches the members of its collection. Whether some deployment
containing update U reaches device D is asked for every (device, update)
state row. Expanding every deployment to its devices and updates would build
far more pairs than there are state rows, so the question is answered per row
instead:

* per update, the set of collections its deployments target (catalog sized,
  broadcast after a size check), in several variants: any deployment, update
  deployments, non-excluded update deployments, and (collection, deadline)
  pairs of enabled update deployments with a deadline;
* per device, the set of its collections that carry any deployment (device
  grain, joined on ``device_id``, which the state rows are partitioned on);
* per row, ``arrays_overlap`` of the two sets.

No step enumerates devices x updates and no group holds more than the
collections of one device or one update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import UPDATE_DEPLOYMENT_TYPES

TARGETED = "targeted"  # some update deployment reaches the device
DEPLOYED = "deployed"  # some deployment of any type and state reaches it
APPROVED = "approved"  # some non-excluded update deployment reaches it
DEADLINE = "deadline"  # earliest deadline of enabled update deployments


def device_collections(memberships: DataFrame, deployments: DataFrame) -> DataFrame:
    """Per device, the array of its collections that carry a deployment."""
    deployed = deployments.select("collection_id").distinct()
    return (
        memberships.join(broadcast_if_small(deployed), "collection_id", "left_semi")
        .groupBy("device_id")
        .agg(F.collect_set("collection_id").alias("_dev_collections"))
    )


def update_reach(
    deployments: DataFrame,
    deployment_updates: DataFrame,
    excluded_ids: DataFrame | None = None,
    kinds: tuple[str, ...] = (TARGETED,),
) -> DataFrame:
    """Per update, the collections its deployments target, one array per kind."""
    d = deployments.select(
        "deployment_id", "deployment_type", "collection_id", "deadline", "is_enabled"
    )
    if APPROVED in kinds:
        if excluded_ids is None:
            raise ValueError("approved reach needs the excluded deployment ids")
        d = d.join(
            excluded_ids.select("deployment_id").withColumn("_excluded", F.lit(True)),
            "deployment_id",
            "left",
        )
    rows = deployment_updates.select("deployment_id", "update_id").join(d, "deployment_id")
    is_update = F.col("deployment_type").isin(*UPDATE_DEPLOYMENT_TYPES)
    aggs: list[Column] = []
    if TARGETED in kinds:
        aggs.append(F.collect_set(F.when(is_update, F.col("collection_id"))).alias("_r_" + TARGETED))
    if DEPLOYED in kinds:
        aggs.append(F.collect_set("collection_id").alias("_r_" + DEPLOYED))
    if APPROVED in kinds:
        approved = is_update & F.col("_excluded").isNull()
        aggs.append(F.collect_set(F.when(approved, F.col("collection_id"))).alias("_r_" + APPROVED))
    if DEADLINE in kinds:
        timed = is_update & F.coalesce(F.col("is_enabled"), F.lit(False)) & F.col("deadline").isNotNull()
        pair = F.struct(F.col("collection_id").alias("c"), F.col("deadline").alias("d"))
        aggs.append(F.collect_set(F.when(timed, pair)).alias("_r_" + DEADLINE))
    return rows.groupBy("update_id").agg(*aggs)


def with_reach(
    rows: DataFrame,
    reach: DataFrame,
    dev_collections: DataFrame,
    kinds: tuple[str, ...] = (TARGETED,),
) -> DataFrame:
    """Add one column per kind to (device, update) rows.

    ``targeted``, ``deployed`` and ``approved`` are non-NULL booleans;
    ``deadline`` is the earliest deadline among enabled update deployments
    that reach the device, NULL when there is none.
    """
    joined = rows.join(broadcast_if_small(reach), "update_id", "left").join(
        dev_collections, "device_id", "left"
    )
    return reach_flags(joined, kinds)


def reach_flags(joined: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Turn joined reach arrays into the per-kind columns of :func:`with_reach`.

    ``joined`` carries the update's ``_r_<kind>`` arrays and the device's
    ``_dev_collections``; both are dropped from the result.
    """
    mine = F.col("_dev_collections")
    out = joined
    for kind in kinds:
        arr = F.col("_r_" + kind)
        if kind == DEADLINE:
            reaching = F.filter(arr, lambda x: F.array_contains(mine, x["c"]))
            value = F.array_min(F.transform(reaching, lambda x: x["d"]))
        else:
            value = F.coalesce(F.arrays_overlap(arr, mine), F.lit(False))
        out = out.withColumn(kind, value)
    return out.drop("_dev_collections", *[c for c in joined.columns if c.startswith("_r_")])
