"""Current state from the raw state feeds.

The update state feed carries repeated rows and superseded older states; the
client health feed can hold an older second report. Both are collapsed to the
newest record per key: ``max`` of the record time, and for every other
column ``max_by`` of it over the record time. Rows equal in key and time
are copies of one record, so every column is taken from the same record.

With fixed-width columns (all of the update state, the numeric health
fields) each buffer is fixed-width and Spark runs the collapse as a hash
aggregate: no sort of the feed on either side of the shuffle, and a sort
only as the spill fallback. A ``max`` over a struct of the columns would
force a sort-based aggregate, which sorts every map task's share of the feed
before the partial aggregation and again after the shuffle.

The collapse is a plain aggregate on (device, update), so Spark combines
copies inside each map task before anything is shuffled: a group of copies
that holds a large share of the feed leaves every task as one row. The
shuffle then moves at most one row per key and task. ``update_id`` alone is
never a grouping key of the raw feed, since the current month's main rollup
holds a large share of all rows; later device-grain steps shuffle the
collapsed state on ``device_id``, whose rows per key are bounded by the
update catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEALTH_FIELDS = (
    "agent_version",
    "scan_error",
    "last_scan",
    "signature_version",
    "signature_age",
    "pending_reboot",
    "os_build",
    "last_online",
)


def newest(time: str, columns: tuple[str, ...]) -> list[Column]:
    """Aggregates giving the newest record's ``time`` and ``columns``.

    A NULL value of the newest record is kept; NULL times never win.
    """
    return [F.max(time).alias(time)] + [F.max_by(c, time).alias(c) for c in columns]


def current_update_status(update_status: DataFrame) -> DataFrame:
    """One row per (device, update): its newest state.

    The newest ``status_time`` wins. Rows equal in device, update and time
    are copies of one record. Status values other than missing and installed
    are kept as they are.
    """
    return (
        update_status.groupBy("device_id", "update_id")
        .agg(*newest("status_time", ("status", "error_code", "enforcement_time")))
        .select("device_id", "update_id", "status", "error_code", "enforcement_time", "status_time")
    )


def current_device_health(device_health: DataFrame, fields: tuple[str, ...] = HEALTH_FIELDS) -> DataFrame:
    """The newest health report of each device that has one.

    ``fields`` names the report columns to carry; a report that reads two of
    them passes just those, so the scan reads only them. Rows equal in
    device and report time are copies of one report.
    """
    return (
        device_health.groupBy("device_id")
        .agg(*newest("reported_at", fields))
        .select("device_id", "reported_at", *fields)
    )
