"""Per-device update and deployment counts.

Counts are aggregated to device grain before they meet any other table, so a
device's many state rows never fan out a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.reach import APPROVED, update_reach, with_reach
from fleetlens.operators.sizing import broadcast_if_small


def failing(error_code) -> F.Column:
    """An error code that is set and not 0."""
    return error_code.isNotNull() & (error_code != 0)


def approved_rows(
    current_status: DataFrame,
    scope: DataFrame,
    dev_collections: DataFrame,
    deployments: DataFrame,
    deployment_updates: DataFrame,
    excluded_ids: DataFrame,
) -> DataFrame:
    """Current state rows of scoped devices with an ``approved`` flag.

    Approved: a non-excluded update deployment contains the update and its
    collection has the device as member. ``dev_collections`` holds each
    device's collections (see :func:`fleetlens.operators.reach.device_collections`).
    """
    rows = current_status.join(scope, "device_id", "left_semi")
    reach = update_reach(deployments, deployment_updates, excluded_ids, kinds=(APPROVED,))
    return with_reach(rows, reach, dev_collections, kinds=(APPROVED,))


def approved_updates(
    current_status: DataFrame,
    scope: DataFrame,
    dev_collections: DataFrame,
    deployments: DataFrame,
    deployment_updates: DataFrame,
    excluded_ids: DataFrame,
) -> DataFrame:
    """Distinct (device, update) in scope that a non-excluded update deployment delivers."""
    return (
        approved_rows(current_status, scope, dev_collections, deployments, deployment_updates, excluded_ids)
        .where(F.col(APPROVED))
        .select("device_id", "update_id")
    )


def deployment_counts(
    deployment_status: DataFrame,
    deployments: DataFrame,
    scope: DataFrame,
    excluded_ids: DataFrame,
) -> DataFrame:
    """Per scoped device with status rows of kept deployments: compliance counts.

    Kept deployments exist in the deployment list and are not excluded; any
    type counts. Unknown compliance counts as non-compliant. Columns:
    ``device_id, compliant, total, noncompliant``.
    """
    kept = deployments.select("deployment_id").join(excluded_ids, "deployment_id", "left_anti")
    rows = deployment_status.join(broadcast_if_small(kept), "deployment_id", "left_semi").join(
        scope, "device_id", "left_semi"
    )
    return (
        rows.groupBy("device_id")
        .agg(
            F.count_if(F.col("is_compliant")).alias("compliant"),
            F.count("*").alias("total"),
        )
        .select("device_id", "compliant", "total", (F.col("total") - F.col("compliant")).alias("noncompliant"))
    )
