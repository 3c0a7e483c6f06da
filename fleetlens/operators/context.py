"""A fleet seen under one policy.

Most reports need the same derived inputs: the device scope, the current
update state, the newest health report, the excluded deployments and the
rollups of the two cycles. :class:`FleetView` builds each of them once per
report, lazily, so a report that needs three of them plans three.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import exclusions, reach, rollups, scope, status
from fleetlens.operators.sizing import broadcast_if_small, fits
from fleetlens.policy import ALL_SYSTEMS, Policy
from fleetlens.sources.inventory import Fleet


class FleetView:
    def __init__(self, fleet: Fleet, policy: Policy, current_status: DataFrame | None = None):
        """``current_status`` is a stored table of current update states; without it they are taken from the raw feed."""
        self.fleet = fleet
        self.policy = policy
        self._current_status = current_status

    @property
    def spark(self):
        return self.fleet.spark

    @cached_property
    def memberships(self) -> DataFrame:
        """Per-device scope flag and collection sets, from one aggregation."""
        f = self.fleet
        return scope.device_memberships(
            f.memberships, f.deployments, f.collections, self.policy.collection_ids
        )

    @cached_property
    def scope(self) -> DataFrame:
        """Distinct devices that are members of a selected collection.

        Filtered on ``collection_id`` at the scan and de-duplicated, so only
        the selected collections' membership rows are shuffled. Every report
        part that narrows to the scope plans this same subtree, and Spark
        reuses its exchange rather than computing it once per part.
        """
        return scope.scope_devices(self.fleet.memberships, self.policy.collection_ids)

    @cached_property
    def current_status(self) -> DataFrame:
        if self._current_status is not None:
            return self._current_status
        return status.current_update_status(self.fleet.update_status)

    @cached_property
    def scoped_status(self) -> DataFrame:
        """Current update states of the devices in scope, and perhaps of others.

        For chosen collections with few members the raw feed is narrowed to
        them before it is collapsed. A large scope would have to be shuffled
        together with the raw feed, copies included, so it is left to the
        report, which applies it to the collapsed rows either way.
        """
        chosen = self.policy.collection_ids
        if self._current_status is not None or chosen is None or ALL_SYSTEMS in chosen or not fits(self.scope):
            return self.current_status
        feed = self.fleet.update_status.join(F.broadcast(self.scope), "device_id", "left_semi")
        return status.current_update_status(feed)

    def states_of(self, updates: DataFrame) -> DataFrame:
        """Current update states of only the given ``updates``, a catalog-sized list.

        The raw feed is narrowed to them before it is collapsed, so states of other updates are never shuffled.
        """
        chosen = broadcast_if_small(updates.select("update_id").distinct())
        if self._current_status is not None:
            return self._current_status.join(chosen, "update_id", "left_semi")
        return status.current_update_status(self.fleet.update_status.join(chosen, "update_id", "left_semi"))

    @cached_property
    def health(self) -> DataFrame:
        return status.current_device_health(self.fleet.device_health)

    def health_of(self, *fields: str) -> DataFrame:
        """The newest health report per device, carrying only ``fields``."""
        return status.current_device_health(self.fleet.device_health, fields)

    @cached_property
    def excluded_ids(self) -> DataFrame:
        f = self.fleet
        return exclusions.excluded_deployment_ids(
            f.deployments, f.deployment_updates, f.update_categories, self.policy
        )

    @cached_property
    def rollups(self) -> DataFrame:
        return rollups.rollup_updates(self.fleet.updates, self.policy.as_of, self.policy.month_index)

    @cached_property
    def rollup_picks(self) -> DataFrame:
        """Per device in scope, the state of each cycle's newest rollup."""
        return rollups.rollup_picks(self.states_of(self.rollups), self.scope, self.rollups)

    @cached_property
    def device_collections(self) -> DataFrame:
        return self.memberships.select("device_id", "_dev_collections")

    @cached_property
    def scoped_collections(self) -> DataFrame:
        """The collection sets of scoped devices only; every scoped device has one."""
        return self.memberships.where(F.col("in_scope")).select("device_id", "_dev_collections")

    def update_reach(self, *kinds: str) -> DataFrame:
        excluded = self.excluded_ids if reach.APPROVED in kinds else None
        return reach.update_reach(
            self.fleet.deployments, self.fleet.deployment_updates, excluded, kinds=kinds
        )

    def with_reach(self, rows: DataFrame, *kinds: str) -> DataFrame:
        return reach.with_reach(rows, self.update_reach(*kinds), self.device_collections, kinds=kinds)

    def with_update_lookup(
        self, rows: DataFrame, lookup: DataFrame, *kinds: str, scoped: bool = False
    ) -> DataFrame:
        """Inner-join catalog-grain ``lookup`` and add the reach columns of ``kinds``.

        The lookup (keyed by ``update_id``, derived from the catalog tables)
        is joined with the update's reach arrays at catalog grain, so each
        state row probes one broadcast table instead of one per lookup; then
        the device's collections are joined on ``device_id``. With
        ``scoped``, rows of devices outside the scope are dropped by that
        same join: it is an inner join with the in-scope rows of the
        membership aggregate, so the scope costs no join or scan of its own.
        """
        if not kinds:
            joined = rows.join(broadcast_if_small(lookup), "update_id")
            return joined.join(self.scope, "device_id", "left_semi") if scoped else joined
        combined = lookup.join(self.update_reach(*kinds), "update_id", "left")
        devices = self.scoped_collections if scoped else self.device_collections
        joined = rows.join(broadcast_if_small(combined), "update_id").join(
            devices, "device_id", "inner" if scoped else "left"
        )
        return reach.reach_flags(joined, kinds)
