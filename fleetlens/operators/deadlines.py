"""Deployments seen from their deadlines: what was installed in time, what is finished, and which devices can't make it.

Whether a deployment concerns a device's update is answered on the state row: the deployments that
contain the update, a short list from the catalog, are narrowed to those of the device's collections.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import micros
from fleetlens.operators.reach import device_collections
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.operators.status import current_update_status
from fleetlens.policy import STATUS_INSTALLED, STATUS_MISSING, UPDATE_DEPLOYMENT_TYPES
from fleetlens.sources.inventory import Fleet

WEEK = 7 * 24 * 3600 * 1_000_000
WINDOW_TYPES = (1, 4)


def _update_deployments(fleet: Fleet) -> DataFrame:
    return fleet.deployments.where(F.col("deployment_type").isin(*UPDATE_DEPLOYMENT_TYPES))


def _contained(fleet: Fleet, deployments: DataFrame) -> DataFrame:
    """Per update, the ``deployments`` that contain it."""
    pairs = fleet.deployment_updates.distinct().join(deployments.select("deployment_id", "collection_id", "deadline"), "deployment_id")
    return pairs.groupBy("update_id").agg(F.collect_list(F.struct("deployment_id", "collection_id", "deadline")).alias("_deployments"))


def _states_of(fleet: Fleet, contained: DataFrame) -> DataFrame:
    """The raw feed's rows of contained updates; others are dropped before anything is shuffled."""
    return fleet.update_status.join(broadcast_if_small(contained.select("update_id")), "update_id", "left_semi")


def _per_deployment(fleet: Fleet, states: DataFrame, deployments: DataFrame, contained: DataFrame) -> DataFrame:
    """Each row of ``states`` once for every deployment that brings the update to the device, with its ``deployment_id`` and ``deadline``."""
    devices = device_collections(fleet.memberships, deployments)
    rows = states.join(broadcast_if_small(contained), "update_id").join(devices, "device_id")
    reached = F.filter("_deployments", lambda d: F.array_contains("_dev_collections", d["collection_id"]))
    return rows.select(*states.columns, F.explode(reached).alias("_d")).select(*states.columns, "_d.deployment_id", "_d.deadline")


def deadline_compliance(fleet: Fleet, as_of: datetime) -> DataFrame:
    """Per enabled update deployment past its deadline, how many device and update pairs were installed by then.

    Columns: ``deployment_id, deployment_name, deadline, due, in_time, late, open, in_time_pct``. A
    state holds from its status time on, an install from its enforcement time if that is earlier.
    """
    past = _update_deployments(fleet).where(F.col("is_enabled") & (F.col("deadline") < F.lit(as_of).cast("timestamp_ntz")))
    contained = _contained(fleet, past)
    installed = F.col("status") == STATUS_INSTALLED
    since = F.when(installed, F.least("enforcement_time", "status_time")).otherwise(F.col("status_time"))
    # A pair's few distinct states, combined before the shuffle, so copies leave each task as one.
    history = _states_of(fleet, contained).groupBy("device_id", "update_id").agg(F.collect_set(F.struct(since.alias("since"), "status_time", "status")).alias("states"))
    current = F.array_max(F.transform("states", lambda s: F.struct(s["status_time"], s["status"].alias("status"))))["status"]
    rows = _per_deployment(fleet, history.select("device_id", "update_id", "states", current.alias("current")), past, contained)
    at_deadline = F.array_max(F.filter("states", lambda s: s["since"] <= F.col("deadline")))["status"]
    in_time = F.coalesce(at_deadline == STATUS_INSTALLED, F.lit(False))
    late = ~in_time & F.coalesce(F.col("current") == STATUS_INSTALLED, F.lit(False))
    counts = rows.groupBy("deployment_id").agg(F.count("*").alias("due"), F.count_if(in_time).alias("in_time"), F.count_if(late).alias("late"))
    return counts.join(past.select("deployment_id", "deployment_name", "deadline"), "deployment_id").select(
        "deployment_id", "deployment_name", "deadline", "due", "in_time", "late", F.expr("due - in_time - late").alias("open"), (100 * F.col("in_time") / F.col("due")).alias("in_time_pct")
    )


def finished_deployments(fleet: Fleet, as_of: datetime) -> DataFrame:
    """Update deployments past their deadline that no member device misses an update of, enabled or not.

    Columns: ``deployment_id, deployment_name, collection_id, deadline, updates, superseded, devices, installed``.
    """
    past = _update_deployments(fleet).where(F.col("deadline") < F.lit(as_of).cast("timestamp_ntz"))
    contained = _contained(fleet, past)
    states = current_update_status(_states_of(fleet, contained)).select("device_id", "update_id", "status").where(F.col("status").isin(STATUS_MISSING, STATUS_INSTALLED))
    counts = _per_deployment(fleet, states, past, contained).groupBy("deployment_id").agg(
        F.count_if(F.col("status") == STATUS_MISSING).alias("missing"), F.count_if(F.col("status") == STATUS_INSTALLED).alias("installed")
    )
    superseded = fleet.updates.select("update_id", F.coalesce("is_superseded", F.lit(False)).alias("superseded"))
    updates = fleet.deployment_updates.distinct().join(superseded, "update_id", "left").groupBy("deployment_id").agg(F.count("*").alias("updates"), F.count_if("superseded").alias("superseded"))
    members = fleet.memberships.distinct().groupBy("collection_id").agg(F.count("*").alias("devices"))
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    rows = past.join(counts, "deployment_id", "left").join(updates, "deployment_id", "left").join(members, "collection_id", "left")
    return rows.where(F.coalesce("missing", F.lit(0)) == 0).select("deployment_id", "deployment_name", "collection_id", "deadline", *map(number, ("updates", "superseded", "devices", "installed")))


def open_time(windows: Column, since: Column, until: Column) -> Column:
    """Microseconds between ``since`` and ``until`` in which any of the weekly ``windows`` (start and length, all in microseconds) is open."""

    def openings(window: Column) -> Column:
        first = F.greatest(F.lit(0), F.floor((since - window["start"] - window["length"]) / WEEK)).cast("long")
        last = F.floor((until - window["start"]) / WEEK).cast("long")
        opened = lambda k: F.struct(F.greatest(since, window["start"] + k * WEEK).alias("start"), F.least(until, window["start"] + k * WEEK + window["length"]).alias("end"))
        return F.when(last >= first, F.transform(F.sequence(first, F.greatest(first, last)), opened)).otherwise(F.array().cast("array<struct<start: bigint, end: bigint>>"))

    def add(state: Column, opening: Column) -> Column:
        fresh = F.greatest(F.lit(0).cast("long"), opening["end"] - F.greatest(opening["start"], state["until"]))
        return F.struct((state["total"] + fresh).alias("total"), F.greatest(state["until"], opening["end"]).alias("until"))

    start = F.struct(F.lit(0).cast("long").alias("total"), since.alias("until"))
    return F.aggregate(F.array_sort(F.flatten(F.transform(windows, openings))), start, add, lambda state: state["total"])


def install_window_gaps(fleet: Fleet, as_of: datetime, needed_minutes: int = 60) -> DataFrame:
    """Devices whose maintenance windows are open for less than ``needed_minutes`` before the deadline of updates that they miss.

    Columns: ``deployment_id, device_id, deadline, missing, open_minutes``. Windows recur weekly.
    Deployments that ignore windows, and devices without any, are left out.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    ahead = _update_deployments(fleet).where(F.col("is_enabled") & (F.col("deadline") > now) & ~F.coalesce("override_windows", F.lit(False)))
    contained = _contained(fleet, ahead)
    states = current_update_status(_states_of(fleet, contained)).where(F.col("status") == STATUS_MISSING).select("device_id", "update_id")
    missing = _per_deployment(fleet, states, ahead, contained).groupBy("deployment_id", "device_id").agg(F.count("*").alias("missing"))

    usable = lambda w: w["is_enabled"] & w["window_type"].isin(*WINDOW_TYPES) & w["start_time"].isNotNull() & (w["duration_minutes"] > 0)
    timed = F.transform(F.filter("service_windows", usable), lambda w: F.struct(micros(w["start_time"]).alias("start"), (w["duration_minutes"].cast("long") * 60_000_000).alias("length")))
    collections = fleet.collections.select("collection_id", timed.alias("windows")).where(F.size("windows") > 0)
    windows = fleet.memberships.join(broadcast_if_small(collections), "collection_id").groupBy("device_id").agg(F.array_distinct(F.flatten(F.collect_set("windows"))).alias("windows"))

    times = ahead.select("deployment_id", "deadline", micros(F.greatest(now, "start_time")).alias("since"), micros(F.col("deadline")).alias("until"))
    rows = missing.join(windows, "device_id").join(broadcast_if_small(times), "deployment_id")
    minutes = F.floor(open_time(F.col("windows"), F.col("since"), F.col("until")) / 60_000_000).cast("long")
    return rows.select("deployment_id", "device_id", "deadline", "missing", minutes.alias("open_minutes")).where(F.col("open_minutes") < needed_minutes)
