"""Per-device facts from the current update state, in one pass.

The summary needs three things from a device's update states: the update
counts, the newest-titled rollup of each cycle and whether a security update
is missing without any deployment reaching the device. Each is a conditional
aggregate over the same rows, so they are computed together. The current
state meets two tables: one broadcast lookup per update (its attributes and
the collections its deployments reach) and the per-device membership
aggregate (the device's collections and update-collection names). For the
scoped facts the state rows are left-joined onto the scoped devices'
membership rows, so the scope costs no join of its own, every scoped device
gets a row, and the membership aggregate is read once for the collections,
the names and the scope of the facts. The rows are then aggregated per
device on the partitioning of that join, with no further shuffle. The fact
table is read once for all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import in_names
from fleetlens.operators.context import FleetView
from fleetlens.operators.counts import failing
from fleetlens.operators.detail import is_security_class
from fleetlens.operators.reach import APPROVED, DEPLOYED, reach_flags
from fleetlens.operators.rollups import rollup_cycle
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import COUNTED_ITEM_TYPES, STATUS_MISSING

FACT_COLUMNS = (
    "device_id",
    "n_counted",
    "approved_all",
    "missing_approved",
    "missing_all",
    "missing_approved_errors",
    "current_pick",
    "last_pick",
    "has_gap",
    "update_collection_names",
)


def update_attributes(view: FleetView) -> DataFrame:
    """Per update: counted, rollup cycle and title, and gap candidacy.

    ``counted``: a visible update or bundle that is not itself an excluded
    product update of some deployment. ``is_current``: NULL unless the update
    is a rollup of the current (true) or last (false) cycle.
    ``gap_candidate``: a non-superseded security or critical update (an update
    absent from the catalog but classified counts as not superseded).
    """
    f, policy = view.fleet, view.policy
    false = F.lit(False)
    cycle = rollup_cycle(F.col("title"), policy.as_of, policy.month_index)
    updates = f.updates.select(
        "update_id",
        (F.col("item_type").isin(*COUNTED_ITEM_TYPES) & ~F.coalesce("is_hidden", false)).alias("_countable"),
        F.coalesce("is_superseded", false).alias("_superseded"),
        cycle.alias("is_current"),
        F.when(cycle.isNotNull(), F.lower("title")).alias("_title"),
    )
    classes = f.update_categories.groupBy("update_id").agg(
        F.bool_or(is_security_class()).alias("_security"),
        F.bool_or(in_names(F.col("category_name"), policy.exclude_products)).alias("_product"),
    )
    deployed = f.deployment_updates.select("update_id", F.lit(True).alias("_in_deployment")).distinct()
    attrs = updates.join(classes, "update_id", "full").join(deployed, "update_id", "left")
    excluded = F.coalesce("_product", false) & F.coalesce("_in_deployment", false)
    return attrs.select(
        "update_id",
        (F.coalesce("_countable", false) & ~excluded).alias("counted"),
        "is_current",
        "_title",
        (F.coalesce("_security", false) & ~F.coalesce("_superseded", false)).alias("gap_candidate"),
    )


def _newest_rollup(cond: Column) -> Column:
    return F.max(F.when(cond, F.struct(F.col("_title"), F.col("update_id"), F.col("status"))))


def device_update_facts(view: FleetView, scoped: bool = True) -> DataFrame:
    """Per-device facts from current update state.

    Scoped (the default): one row per device in scope, devices without
    update states included (zero counts, NULL picks, no gap). Unscoped: one
    row per device with update states.

    Columns: ``device_id``; ``n_counted`` and the four update counts over
    counted rows (``approved_all, missing_approved, missing_all,
    missing_approved_errors``); ``current_pick`` and ``last_pick``, the
    status of each cycle's newest-titled rollup (NULL when none);
    ``has_gap``; and ``update_collection_names``, the trimmed names of the
    device's collections that carry an update deployment.
    """
    kinds = (APPROVED, DEPLOYED)
    lookup = update_attributes(view).join(view.update_reach(*kinds), "update_id", "left")
    states = (view.scoped_status if scoped else view.current_status).select("device_id", "update_id", "status", "error_code").join(
        broadcast_if_small(lookup), "update_id"
    )
    members = view.memberships.select("device_id", "in_scope", "_dev_collections", "update_collection_names")
    if scoped:
        rows = members.where(F.col("in_scope")).drop("in_scope").join(states, "device_id", "left")
    else:
        rows = states.join(members.drop("in_scope"), "device_id", "left")
    rows = reach_flags(rows, kinds)
    counted, approved = F.col("counted"), F.col(APPROVED)
    missing = F.coalesce(F.col("status") == STATUS_MISSING, F.lit(False))
    return (
        rows.groupBy("device_id")
        .agg(
            F.count_if(counted).alias("n_counted"),
            F.count_if(counted & approved).alias("approved_all"),
            F.count_if(counted & approved & missing).alias("missing_approved"),
            F.count_if(counted & missing).alias("missing_all"),
            F.count_if(counted & approved & missing & failing(F.col("error_code"))).alias(
                "missing_approved_errors"
            ),
            _newest_rollup(F.col("is_current")).alias("c"),
            _newest_rollup(~F.col("is_current")).alias("l"),
            F.bool_or(missing & F.col("gap_candidate") & ~F.col(DEPLOYED)).alias("has_gap"),
            F.any_value("update_collection_names").alias("update_collection_names"),
        )
        .select(
            "device_id",
            "n_counted",
            "approved_all",
            "missing_approved",
            "missing_all",
            "missing_approved_errors",
            F.col("c.status").alias("current_pick"),
            F.col("l.status").alias("last_pick"),
            F.coalesce(F.col("has_gap"), F.lit(False)).alias("has_gap"),
            "update_collection_names",
        )
    )
