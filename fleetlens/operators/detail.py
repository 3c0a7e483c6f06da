"""Per-device update state, fleet-wide.

The per-device report shows, for each update a device reports on, who makes
it, how it is classified, whether a deployment targets it at the device,
whether it is installed or required, the last error and the earliest
deadline. Here it runs for every device at once, keyed by ``device_id``;
filtering one device reproduces the single-device view. The missing-update
lists are filters of the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import in_names
from fleetlens.operators.context import FleetView
from fleetlens.operators.counts import failing
from fleetlens.operators.reach import DEADLINE, TARGETED
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import SECURITY_CLASSIFICATIONS, STATUS_INSTALLED, STATUS_MISSING


def category_names(update_categories: DataFrame, category_type: str, alias: str) -> DataFrame:
    """Distinct (update, category name) of one category type."""
    return (
        update_categories.where(F.col("category_type") == category_type)
        .select("update_id", F.col("category_name").alias(alias))
        .distinct()
    )


def update_labels(update_categories: DataFrame) -> DataFrame:
    """(update, vendor, classification) for every vendor and classification pair.

    An update lacking either has no row; one with two vendors has two.
    """
    vendors = category_names(update_categories, "Company", "vendor")
    classes = category_names(update_categories, "UpdateClassification", "classification")
    return vendors.join(classes, "update_id")


def is_security_class() -> Column:
    """Whether a category row classifies its update as security or critical."""
    return (F.col("category_type") == "UpdateClassification") & in_names(F.col("category_name"), SECURITY_CLASSIFICATIONS)


def security_classes(update_categories: DataFrame) -> DataFrame:
    """(update, classification) for security and critical classifications."""
    return (
        update_categories.where(is_security_class())
        .select("update_id", F.col("category_name").alias("classification"))
        .distinct()
    )


def error_text(error_catalog: DataFrame, *columns: str) -> DataFrame:
    """Catalog text keyed by an integer ``error_code``.

    Catalog codes outside the 32-bit range can never equal a reported code
    and are dropped before the join.
    """
    return error_catalog.where(F.col("error_code").between(-(2**31), 2**31 - 1)).select(
        F.col("error_code").cast("int").alias("error_code"), *columns
    )


DETAIL_COLUMNS = (
    "device_id",
    "update_id",
    "vendor",
    "classification",
    "title",
    "bulletin_id",
    "article_id",
    "targeted",
    "installed",
    "required",
    "date_posted",
    "info_url",
    "enforcement_time",
    "error_code",
    "error_description",
    "deadline",
)


def device_update_detail(view: FleetView) -> DataFrame:
    """Every current update state with vendor, classification, targeting and text.

    Rows repeat per vendor and classification of the update. Exclusions do
    not apply.
    """
    f = view.fleet
    updates = f.updates.select("update_id", "title", "bulletin_id", "article_id", "date_posted", "info_url")
    lookup = updates.join(update_labels(f.update_categories), "update_id")
    rows = view.with_update_lookup(view.current_status, lookup, TARGETED, DEADLINE)
    text = error_text(f.error_catalog, "error_description")
    rows = rows.join(broadcast_if_small(text), "error_code", "left")
    return rows.select(
        *[
            F.coalesce(F.col("status") == STATUS_INSTALLED, F.lit(False)).alias("installed")
            if c == "installed"
            else F.coalesce(F.col("status") == STATUS_MISSING, F.lit(False)).alias("required")
            if c == "required"
            else F.col(c)
            for c in DETAIL_COLUMNS
        ]
    )


def _missing(view: FleetView, *update_columns: str, kinds: tuple[str, ...] = ()) -> DataFrame:
    """Missing current states of catalogued updates, with update columns and reach."""
    missing = view.current_status.where(F.col("status") == STATUS_MISSING)
    lookup = view.fleet.updates.select("update_id", *update_columns)
    return view.with_update_lookup(missing, lookup, *kinds)


def missing_updates(view: FleetView) -> DataFrame:
    """Every missing update of every device, superseded and hidden included."""
    return _missing(view, "title", "date_posted").select("device_id", "update_id", "title", "date_posted")


def missing_deployed(view: FleetView) -> DataFrame:
    """Missing updates that some update deployment targets at the device."""
    rows = _missing(view, "title", kinds=(TARGETED,))
    return rows.where(F.col(TARGETED)).select("device_id", "update_id", "title")


def missing_not_deployed(view: FleetView) -> DataFrame:
    """Missing updates that no update deployment targets at the device.

    The deadline column is always NULL: nothing schedules these updates.
    """
    rows = _missing(view, "title", kinds=(TARGETED,))
    return rows.where(~F.col(TARGETED)).select(
        "device_id", "update_id", "title", F.lit(None).cast("timestamp_ntz").alias("deadline")
    )


def missing_with_errors(view: FleetView) -> DataFrame:
    """Missing updates whose last attempt reported an error, deployed or not."""
    text = error_text(view.fleet.error_catalog, "error_description")
    return (
        _missing(view, "title")
        .where(failing(F.col("error_code")))
        .join(broadcast_if_small(text), "error_code", "left")
        .select("device_id", "update_id", "title", "error_code", "error_description")
    )


def missing_security(view: FleetView) -> DataFrame:
    """Missing updates classified as security or critical, one row per pair."""
    f = view.fleet
    security = security_classes(f.update_categories).select("update_id").distinct()
    lookup = f.updates.select("update_id", "title").join(security, "update_id", "left_semi")
    missing = view.current_status.where(F.col("status") == STATUS_MISSING)
    return view.with_update_lookup(missing, lookup).select("device_id", "update_id", "title")


def earliest_deadlines(view: FleetView) -> DataFrame:
    """Per (device, update) with state: the earliest deadline reaching the device.

    Only enabled update deployments with a deadline count; pairs without one
    have no row.
    """
    pairs = view.current_status.select("device_id", "update_id")
    return (
        view.with_reach(pairs, DEADLINE)
        .where(F.col(DEADLINE).isNotNull())
        .select("device_id", "update_id", "deadline")
    )
