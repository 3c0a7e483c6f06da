"""Declared schemas of the inventory tables.

Every table is read with an explicit schema so that a source that drifts
(a renamed column, a widened type) fails loudly instead of silently
producing NULL columns. ``KEYS`` lists, per table, the columns that identify
a row and must never be NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERVICE_WINDOW = _struct(
    ("description", _S),
    ("start_time", _TS),
    ("duration_minutes", _I),
    ("window_type", _I),
    ("is_enabled", _B),
)

SCHEMAS: dict[str, T.StructType] = {
    "updates": _struct(
        ("update_id", _L),
        ("title", _S),
        ("article_id", _S),
        ("bulletin_id", _S),
        ("date_posted", _TS),
        ("info_url", _S),
        ("is_superseded", _B),
        ("is_hidden", _B),
        ("item_type", _I),
    ),
    "update_categories": _struct(
        ("update_id", _L),
        ("category_type", _S),
        ("category_name", _S),
    ),
    "collections": _struct(
        ("collection_id", _S),
        ("collection_name", _S),
        ("service_windows", T.ArrayType(SERVICE_WINDOW, True)),
    ),
    "deployments": _struct(
        ("deployment_id", _L),
        ("deployment_name", _S),
        ("deployment_type", _I),
        ("collection_id", _S),
        ("collection_name", _S),
        ("start_time", _TS),
        ("deadline", _TS),
        ("is_enabled", _B),
        ("override_windows", _B),
        ("reboot_outside_windows", _B),
    ),
    "deployment_updates": _struct(
        ("deployment_id", _L),
        ("update_id", _L),
    ),
    "error_catalog": _struct(
        ("error_code", _L),
        ("error_hex", _S),
        ("error_name", _S),
        ("error_description", _S),
        ("error_action", _S),
        ("error_url", _S),
    ),
    "devices": _struct(
        ("device_id", _L),
        ("device_name", _S),
        ("netbios_name", _S),
        ("domain", _S),
        ("client_version", _S),
        ("last_logon", _TS),
        ("is_client", _B),
        ("is_decommissioned", _B),
        ("is_obsolete", _B),
        ("os_name", _S),
        ("service_pack", _S),
        ("last_boot", _TS),
    ),
    "device_health": _struct(
        ("device_id", _L),
        ("reported_at", _TS),
        ("agent_version", _S),
        ("scan_error", _I),
        ("last_scan", _TS),
        ("signature_version", _S),
        ("signature_age", _I),
        ("pending_reboot", _I),
        ("os_build", _S),
        ("last_online", _TS),
    ),
    "memberships": _struct(
        ("collection_id", _S),
        ("device_id", _L),
    ),
    "deployment_status": _struct(
        ("deployment_id", _L),
        ("device_id", _L),
        ("is_compliant", _B),
        ("message_id", _I),
        ("message_time", _TS),
    ),
    "update_status": _struct(
        ("device_id", _L),
        ("update_id", _L),
        ("status", _I),
        ("error_code", _I),
        ("enforcement_time", _TS),
        ("status_time", _TS),
    ),
    "hotfixes": _struct(
        ("device_id", _L),
        ("hotfix_id", _S),
        ("description", _S),
        ("installed_on", _S),
    ),
}

# Columns that identify a row; a NULL in any of them makes the row unusable.
KEYS: dict[str, tuple[str, ...]] = {
    "updates": ("update_id",),
    "update_categories": ("update_id", "category_type", "category_name"),
    "collections": ("collection_id",),
    "deployments": ("deployment_id", "collection_id", "deployment_type", "start_time"),
    "deployment_updates": ("deployment_id", "update_id"),
    "error_catalog": ("error_code",),
    "devices": ("device_id",),
    "device_health": ("device_id", "reported_at"),
    "memberships": ("collection_id", "device_id"),
    "deployment_status": ("deployment_id", "device_id"),
    "update_status": ("device_id", "update_id", "status_time"),
    "hotfixes": ("device_id",),
}

# Foreign keys: (column, referenced table, referenced column).
REFERENCES: dict[str, tuple[tuple[str, str, str], ...]] = {
    "update_categories": (("update_id", "updates", "update_id"),),
    "deployments": (("collection_id", "collections", "collection_id"),),
    "deployment_updates": (
        ("deployment_id", "deployments", "deployment_id"),
        ("update_id", "updates", "update_id"),
    ),
    "device_health": (("device_id", "devices", "device_id"),),
    "memberships": (
        ("collection_id", "collections", "collection_id"),
        ("device_id", "devices", "device_id"),
    ),
    "deployment_status": (
        ("deployment_id", "deployments", "deployment_id"),
        ("device_id", "devices", "device_id"),
    ),
    "update_status": (
        ("device_id", "devices", "device_id"),
        ("update_id", "updates", "update_id"),
    ),
    "hotfixes": (("device_id", "devices", "device_id"),),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
