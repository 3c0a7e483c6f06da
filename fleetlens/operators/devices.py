"""Device-grain views: recency, health and inventory.

Every input here is at most one row per device (the health feed after
collapsing to its newest report), so these are left joins on ``device_id``
that keep devices lacking inventory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.recency import bucket, day_age, month_age


def device_recency(
    scope: DataFrame, devices: DataFrame, health: DataFrame, as_of: datetime
) -> DataFrame:
    """Per scoped device: day and month ages of last online, logon, boot and scan.

    Missing events give 999. Buckets: month age 0 'A', 1 'B', else 'C'.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    rows = scope.join(devices.select("device_id", "last_logon", "last_boot"), "device_id", "left").join(
        health.select("device_id", "last_online", "last_scan"), "device_id", "left"
    )
    online, logon, boot = F.col("last_online"), F.col("last_logon"), F.col("last_boot")
    return rows.select(
        "device_id",
        day_age(online, t).alias("days_since_online"),
        day_age(logon, t).alias("days_since_logon"),
        day_age(boot, t).alias("days_since_boot"),
        month_age(online, t).alias("months_since_online"),
        month_age(logon, t).alias("months_since_logon"),
        month_age(boot, t).alias("months_since_boot"),
        month_age(F.col("last_scan"), t).alias("months_since_scan"),
        bucket(month_age(online, t)).alias("online_bucket"),
        bucket(month_age(logon, t)).alias("logon_bucket"),
        bucket(month_age(boot, t)).alias("boot_bucket"),
    )


def device_health_view(scope: DataFrame, devices: DataFrame, health: DataFrame) -> DataFrame:
    """Scoped devices with OS, agent, antimalware and live state.

    A device without a health report keeps its row with NULL health values
    and scan error 0.
    """
    return (
        devices.join(scope, "device_id", "left_semi")
        .join(health, "device_id", "left")
        .select(
            "device_id",
            "device_name",
            "domain",
            "client_version",
            "os_name",
            "os_build",
            "pending_reboot",
            "agent_version",
            "signature_version",
            "signature_age",
            F.coalesce(F.col("scan_error"), F.lit(0)).alias("scan_error"),
        )
    )
