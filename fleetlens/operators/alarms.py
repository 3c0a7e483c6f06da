"""Install failures that need attention: updates that began to fail, updates that fail together, and devices hit over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.context import FleetView
from fleetlens.operators.counts import failing
from fleetlens.operators.scope import selected
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import STATUS_MISSING


def _failed() -> Column:
    return F.coalesce((F.col("status") == STATUS_MISSING) & failing(F.col("error_code")), F.lit(False))


def failure_alarms(daily: DataFrame, updates: DataFrame, tolerated_pct: int = 5, alarm: int = 40) -> DataFrame:
    """Updates whose failures rose above the tolerated share for long enough, from their daily counts.

    ``daily`` is that of :func:`fleetlens.operators.watch.daily_failures`. Each update's score rises by
    ``100 / tolerated_pct`` for a failing device, falls by one for a reporting one, and never below 0.
    The first day above ``alarm`` is reported with the day from which the score has been rising.
    Columns: ``update_id, title, rising_since, alarm_day, score, reporting, failing``.
    """
    days = F.array_sort(F.collect_list(F.struct("day", "reporting", "failing")))  # as long as the calendar at most
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("score"), F.lit(None).cast("date").alias("since"), F.lit(None).cast("date").alias("day"), zero.alias("reporting"), zero.alias("failing"))

    def step(state: Column, day: Column) -> Column:
        calm = state["score"] == 0
        score = F.greatest(zero, state["score"] + 100 // tolerated_pct * day["failing"] - day["reporting"])
        total = lambda name: (F.when(calm, zero).otherwise(state[name]) + day[name]).alias(name)
        moved = F.struct(score.alias("score"), F.when(calm, day["day"]).otherwise(state["since"]).alias("since"), day["day"].alias("day"), total("reporting"), total("failing"))
        return F.when(state["score"] > alarm, state).otherwise(moved)

    found = daily.groupBy("update_id").agg(days.alias("days")).select("update_id", F.aggregate("days", start, step).alias("s")).where(F.col("s.score") > alarm)
    return found.join(updates.select("update_id", "title"), "update_id", "left").select(
        "update_id", "title", F.col("s.since").alias("rising_since"), F.col("s.day").alias("alarm_day"), "s.score", "s.reporting", "s.failing"
    )


def updates_failing_together(view: FleetView, min_devices: int = 2) -> DataFrame:
    """Sets of updates that fail on the same devices, with the number of devices to expect by chance.

    Columns: ``updates`` (ids in order), ``size, devices, expected``. A set is left out if a larger one
    fails on exactly the same devices. The work grows with the subsets of what devices fail together,
    which is short as long as a device fails few updates at a time.
    """
    states = view.scoped_status.join(view.scope, "device_id", "left_semi")
    devices = states.select("device_id").distinct().count()
    failures = states.where(_failed()).groupBy("device_id").agg(F.collect_set("update_id").alias("items"))
    baskets = failures.count()
    if not baskets:
        return view.spark.createDataFrame([], "updates array<long>, size int, devices long, expected double")
    found = FPGrowth(minSupport=(min_devices - 0.5) / baskets).fit(failures).freqItemsets.select(F.array_sort("items").alias("updates"), F.col("freq").alias("devices"))
    smaller = F.explode(F.transform("updates", lambda update: F.array_remove("updates", update))).alias("updates")
    covered = found.select(smaller, F.col("devices").alias("by_larger")).groupBy("updates").agg(F.max("by_larger").alias("by_larger"))
    closed = found.where(F.size("updates") > 1).join(covered, "updates", "left").where(F.col("by_larger").isNull() | (F.col("by_larger") < F.col("devices")))
    single = found.where(F.size("updates") == 1).select(F.col("updates")[0].alias("update_id"), (F.col("devices") / devices).alias("share"))
    chance = closed.select("updates", "devices", F.explode("updates").alias("update_id")).join(broadcast_if_small(single), "update_id")
    return chance.groupBy("updates", "devices").agg((devices * F.product("share")).alias("expected")).select("updates", F.size("updates").alias("size"), "devices", "expected")


def summarise_failing_devices(update_status: DataFrame, memberships: DataFrame, precision: int = 14) -> DataFrame:
    """Per collection and day, a small sketch of the member devices that failed an install: ``collection_id, day, sketch``.

    Sketches can be merged in any combination. With the default ``precision`` a merged count is within 2 percent nearly always.
    """
    failed = update_status.where(_failed()).select("device_id", F.to_date("status_time").alias("day")).distinct()
    return failed.join(memberships, "device_id").groupBy("collection_id", "day").agg(F.hll_sketch_agg("device_id", precision).alias("sketch"))


def failing_device_estimates(summaries: DataFrame, collection_ids: Sequence[str] | None = None, days: int = 7) -> DataFrame:
    """Devices that failed an install on a day or the ``days`` - 1 before it, from stored ``summaries`` alone.

    Columns: ``collection_id, day, devices``; a NULL collection stands for all chosen ones together. Days without a failure have no row.
    """
    chosen = summaries.where(selected(collection_ids))
    merged = chosen.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")).select(F.lit(None).cast("string").alias("collection_id"), "day", "sketch")
    each = chosen.select("collection_id", "day", "sketch").union(merged)
    reached = each.select("collection_id", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "sketch", (F.col("day")).alias("own_day"))
    sums = reached.groupBy("collection_id", "day").agg(F.hll_union_agg("sketch").alias("sketch"), F.bool_or(F.col("day") == F.col("own_day")).alias("fails"))
    return sums.where("fails").select("collection_id", "day", F.hll_sketch_estimate("sketch").cast("double").alias("devices"))
