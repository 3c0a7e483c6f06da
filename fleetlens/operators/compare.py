"""Side-by-side comparison of a few devices.

A comparison is capped to a handful of devices (the lowest ids among those
asked for). Spark knows the cap when it plans the joins, and copies so small a
device set to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.context import FleetView
from fleetlens.operators.detail import update_labels
from fleetlens.operators.reach import TARGETED
from fleetlens.policy import STATUS_INSTALLED, STATUS_MISSING

COMPARE_COLUMNS = (
    "device_id",
    "device_name",
    "os_label",
    "update_id",
    "title",
    "installed",
    "targeted",
    "required",
)


def _chosen(devices: DataFrame, device_ids: Sequence[int] | None, limit: int) -> DataFrame:
    if device_ids is not None:
        devices = devices.where(F.col("device_id").isin(*device_ids))
    return devices.orderBy("device_id").limit(limit)


def comparison_devices(devices: DataFrame, device_ids: Sequence[int] | None = None, limit: int = 6) -> DataFrame:
    """The ``limit`` lowest of the given ids that the device table has; None stands for all of its ids."""
    return _chosen(devices.select("device_id", "device_name"), device_ids, limit)


def os_label(os_name, service_pack) -> F.Column:
    """OS name, a space and service pack, NULL parts read as empty."""
    return F.concat(F.coalesce(os_name, F.lit("")), F.lit(" "), F.coalesce(service_pack, F.lit("")))


def compare_devices(
    view: FleetView,
    device_ids: Sequence[int] | None = None,
    limit: int = 6,
    only_required: bool = False,
) -> DataFrame:
    """Per compared device and update: OS label, title and three flags.

    Rows repeat per vendor and classification of the update, as in the
    per-device view; updates lacking either do not appear.
    """
    f = view.fleet
    label = os_label(F.col("os_name"), F.col("service_pack")).alias("os_label")
    chosen = _chosen(f.devices.select("device_id", "device_name", label), device_ids, limit)
    rows = view.current_status.join(chosen.select("device_id"), "device_id", "left_semi")
    if only_required:
        rows = rows.where(F.col("status") == STATUS_MISSING)
    titles = f.updates.select("update_id", "title")
    lookup = titles.join(update_labels(f.update_categories).select("update_id"), "update_id")
    rows = view.with_update_lookup(rows, lookup, TARGETED)
    return rows.join(chosen, "device_id").select(
        "device_id",
        "device_name",
        "os_label",
        "update_id",
        "title",
        F.coalesce(F.col("status") == STATUS_INSTALLED, F.lit(False)).alias("installed"),
        "targeted",
        F.coalesce(F.col("status") == STATUS_MISSING, F.lit(False)).alias("required"),
    )


def comparison_matrix(cmp: DataFrame, device_ids: Sequence[int]) -> DataFrame:
    """One row per update title, three flag columns for each of ``device_ids``.

    Columns are named ``<device_id>_installed``, ``<device_id>_targeted`` and
    ``<device_id>_required``; ids rather than names, since two devices can
    share a name. Flags are NULL where a device doesn't report on the update.
    """
    return (
        cmp.groupBy("title")
        .pivot("device_id", list(device_ids))
        .agg(
            F.bool_or("installed").alias("installed"),
            F.bool_or("targeted").alias("targeted"),
            F.bool_or("required").alias("required"),
        )
    )


def comparison_totals(cmp: DataFrame) -> DataFrame:
    """Per compared device: OS label and counts of installed, targeted, required rows."""
    return cmp.groupBy("device_id", "os_label").agg(
        F.count_if("installed").alias("installed"),
        F.count_if("targeted").alias("targeted"),
        F.count_if("required").alias("required"),
    )
