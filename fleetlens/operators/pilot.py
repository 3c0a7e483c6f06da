"""A small group of devices that represents what the fleet is missing and running, by distributed greedy set cover.

In each round the most useful devices, a fixed number, are brought together and chosen from one by
one. A device that stayed behind can't be more useful than the last one brought, so the choice goes on
as long as the best device at hand adds at least half as much as that one did. What has been covered then
leaves the table, and the next round begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.context import FleetView
from fleetlens.policy import STATUS_MISSING
from fleetlens.session import run_dir


def device_items(view: FleetView) -> DataFrame:
    """``device_id`` and ``item`` for every missing update, operating system and client version of each scoped device."""
    devices = view.fleet.devices.join(view.scope, "device_id", "left_semi").select("device_id", "os_name", "client_version")
    missing = view.scoped_status.where(F.col("status") == STATUS_MISSING).join(devices, "device_id", "left_semi")
    named = lambda kind, column: F.concat(F.lit(kind), F.col(column).cast("string")).alias("item")
    traits = devices.select("device_id", F.explode(F.array(named("os ", "os_name"), named("client ", "client_version"))).alias("item"))
    return traits.where("item IS NOT NULL").union(missing.select("device_id", named("update ", "update_id"))).distinct()


def choose(devices: list[tuple[int, list[str]]], least: float) -> tuple[list[tuple[int, int]], set[str]]:
    """Devices and how many new items each adds, the best first, while it adds ``least`` or more; and all items that they have."""
    left, picks, covered = {device: set(items) for device, items in devices}, [], set()
    while left:
        best = max(left, key=lambda device: (len(left[device]), -device))
        if len(left[best]) < max(1, least):
            break
        new = left.pop(best)
        picks.append((best, len(new)))
        covered |= new
        left = {device: rest for device, items in left.items() if (rest := items - new)}
    return picks, covered


def pilot_group(view: FleetView, at_hand: int = 2000) -> DataFrame:
    """Devices that together have every item of :func:`device_items`: ``pick, device_id, new_items``.

    Each pick adds at least half as many new items as any other device would have. At most ``at_hand``
    devices are brought to the caller at a time.
    """
    spark, base = view.spark, run_dir(view.spark, "pilot-group")
    items, picks, number = device_items(view), [], 0
    while True:
        items.write.parquet(f"{base}/{number}")
        items = spark.read.schema(items.schema).parquet(f"{base}/{number}")
        sets = items.groupBy("device_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
        alike = sets.groupBy("items").agg(F.min("device_id").alias("device_id"))  # devices with the same items stand for each other
        best = alike.orderBy(F.desc(F.size("items")), "device_id").limit(at_hand).collect()
        if not best:
            return spark.createDataFrame([(n, *pick) for n, pick in enumerate(picks, 1)], "pick long, device_id long, new_items long")
        others = len(best[-1]["items"]) if len(best) == at_hand else 0
        chosen, covered = choose([(row["device_id"], row["items"]) for row in best], others / 2)
        picks += chosen
        done = spark.createDataFrame([(item,) for item in covered], "item string")  # bounded by what so few devices have
        items, number = items.join(F.broadcast(done), "item", "left_anti").select("device_id", "item"), number + 1
