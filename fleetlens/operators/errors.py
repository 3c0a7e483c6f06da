"""Scan and install error triage.

Error lists answer "which devices fail, and with what": distinct device
names and codes with the catalog's description, action and help link. Codes
unknown to the catalog keep their rows with NULL text. Two devices sharing a
name merge into one row, as they do on screen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.codes import error_hex, has_text
from fleetlens.operators.context import FleetView
from fleetlens.operators.counts import failing
from fleetlens.operators.detail import error_text
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import STATUS_MISSING

ERROR_COLUMNS = ("device_name", "error_code", "error_description", "error_action", "error_url")
CATALOG_TEXT = ("error_description", "error_action", "error_url")


def explain_errors(view: FleetView) -> DataFrame:
    """Every failing current update state with the catalog's text."""
    text = error_text(view.fleet.error_catalog, *CATALOG_TEXT)
    return (
        view.current_status.where(failing(F.col("error_code")))
        .join(broadcast_if_small(text), "error_code", "left")
        .select("device_id", "update_id", "error_code", *CATALOG_TEXT)
    )


def _named_error_rows(view: FleetView, rows: DataFrame) -> DataFrame:
    """Distinct (device name, code) of scoped devices in the device table, with the code's text."""
    names = view.fleet.devices.select("device_id", "device_name")
    text = error_text(view.fleet.error_catalog, *CATALOG_TEXT)
    return (
        rows.join(view.scope, "device_id", "left_semi")
        .join(names, "device_id")
        .select("device_name", "error_code")
        .distinct()
        .join(broadcast_if_small(text), "error_code", "left")
        .select(*ERROR_COLUMNS)
    )


def install_errors(
    view: FleetView, update_ids: Sequence[int] | None = None, code: int | None = None
) -> DataFrame:
    """Install errors over missing updates of scoped devices, deployed or not.

    ``update_ids`` restricts to some updates and ``code`` to one error code
    (code 0 gives nothing), both before the rows are de-duplicated.
    """
    rows = view.scoped_status.where(
        (F.col("status") == STATUS_MISSING) & failing(F.col("error_code"))
    )
    if update_ids is not None:
        rows = rows.where(F.col("update_id").isin(*list(update_ids)))
    if code is not None:
        rows = rows.where(F.col("error_code") == code)
    return _named_error_rows(view, rows.select("device_id", "error_code"))


def scan_errors(view: FleetView, code: int | None = None) -> DataFrame:
    """Devices whose last scan failed, or ended with ``code`` (0 included)."""
    rows = view.health_of("scan_error").select("device_id", F.col("scan_error").alias("error_code"))
    if code is None:
        rows = rows.where(failing(F.col("error_code")))
    else:
        rows = rows.where(F.col("error_code") == code)
    return _named_error_rows(view, rows)


def error_hex_labels(update_status: DataFrame, error_catalog: DataFrame) -> DataFrame:
    """Display form of every failing code seen in the state feed.

    Columns: ``error_code, error_hex`` (unsigned 32-bit, upper case, no
    padding), ``in_catalog, has_help_url``.
    """
    codes = update_status.where(failing(F.col("error_code"))).select("error_code").distinct()
    catalog = error_text(error_catalog, "error_url").withColumn("_known", F.lit(True))
    return codes.join(broadcast_if_small(catalog), "error_code", "left").select(
        "error_code",
        error_hex(F.col("error_code")).alias("error_hex"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_catalog"),
        has_text(F.col("error_url")).alias("has_help_url"),
    )


def top_update_install_errors(view: FleetView, n: int = 10) -> DataFrame:
    """The update and error pairs failing on the most scoped devices.

    Current state rows are unique per (device, update), so the number of
    distinct devices of a pair is its row count, aggregated map-side even
    for the hottest update. Pairs tied with the n-th largest count are kept;
    the cut is a scalar subquery.
    """
    f = view.fleet
    pairs = (
        view.scoped_status.where((F.col("status") == STATUS_MISSING) & failing(F.col("error_code")))
        .join(view.scope, "device_id", "left_semi")
        .groupBy("update_id", "error_code")
        .agg(F.count("*").alias("devices"))
    )
    cut = pairs.select("devices").orderBy(F.desc("devices")).limit(n).agg(F.min("devices")).scalar()
    top = pairs.where(F.col("devices") >= cut)
    titles = f.updates.select("update_id", "title")
    text = error_text(f.error_catalog, "error_description")
    return (
        top.join(broadcast_if_small(titles), "update_id", "left")
        .join(broadcast_if_small(text), "error_code", "left")
        .select("update_id", "title", "error_code", "error_description", "devices")
    )


def update_details(updates: DataFrame, update_ids: Sequence[int] | DataFrame) -> DataFrame:
    """Title and help link of the given updates, for report headings."""
    if isinstance(update_ids, DataFrame):
        rows = updates.join(update_ids.select("update_id").distinct(), "update_id", "left_semi")
    else:
        rows = updates.where(F.col("update_id").isin(*list(update_ids)))
    return rows.select("update_id", "title", "info_url")
