"""Each device's deployments and their state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.codes import deployment_state, yes_no
from fleetlens.operators.context import FleetView
from fleetlens.operators.sizing import broadcast_if_small


def device_deployment_state(view: FleetView) -> DataFrame:
    """Per deployment status row of a kept deployment: state, age, schedule, flags.

    Kept deployments exist and are not excluded under the view's policy
    (often with no time or state reasons selected, so that only product
    exclusions apply). ``message_age_days`` counts calendar days to the
    evaluation instant; NULL stays NULL.
    """
    f, t = view.fleet, F.lit(view.policy.as_of).cast("timestamp_ntz")
    kept = f.deployments.join(view.excluded_ids, "deployment_id", "left_anti").select(
        "deployment_id",
        "deployment_name",
        "is_enabled",
        "collection_name",
        "start_time",
        "deadline",
        "override_windows",
        "reboot_outside_windows",
    )
    rows = f.deployment_status.join(broadcast_if_small(kept), "deployment_id")
    return rows.select(
        "device_id",
        "deployment_id",
        "deployment_name",
        yes_no(F.col("is_enabled")).alias("enabled"),
        "collection_name",
        deployment_state(F.col("is_compliant"), F.col("message_id")).alias("state"),
        "message_time",
        F.datediff(F.to_date(t), F.to_date("message_time")).alias("message_age_days"),
        "start_time",
        "deadline",
        yes_no(F.col("override_windows")).alias("override_windows"),
        yes_no(F.col("reboot_outside_windows")).alias("reboot_outside_windows"),
    )
