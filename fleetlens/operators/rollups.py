"""Monthly cumulative rollups and each device's rollup state.

A rollup title starts with its cycle (``yyyy-MM``), a space and one of the
rollup stems. A device reports on several rollups of one cycle when it has
several OS lines; the newest-titled one decides, even when a lesser one is
installed, because newer rollup detection can report older OS versions'
rollups as installed. Equal titles are broken by the higher update id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.cycle import current_cycle, last_cycle
from fleetlens.functions.text import norm
from fleetlens.operators.sizing import broadcast_if_small
from fleetlens.policy import ROLLUP_STEMS, STATUS_INSTALLED, STATUS_MISSING


def _is_rollup_of(title: Column, cycle: Column) -> Column:
    t = norm(title)
    return F.coalesce(
        F.exists(
            F.array(*[F.lit(s) for s in ROLLUP_STEMS]),
            lambda stem: t.startswith(F.concat(cycle, F.lit(" "), stem)),
        ),
        F.lit(False),
    )


def rollup_cycle(title: Column, as_of: datetime, month_index: int = 0) -> Column:
    """True for a rollup of the current cycle, false for one of the last, NULL for any other update."""
    t = F.lit(as_of).cast("timestamp_ntz")
    last = F.when(_is_rollup_of(title, last_cycle(t, month_index)), False)
    return F.when(_is_rollup_of(title, current_cycle(t, month_index)), True).otherwise(last)


def rollup_catalog(updates: DataFrame, as_of: datetime, month_index: int = 0) -> DataFrame:
    """Updates that are rollups of the current or last cycle, with ``is_current``."""
    cycle = rollup_cycle(F.col("title"), as_of, month_index)
    return updates.select("update_id", "article_id", "title", cycle.alias("is_current")).where("is_current IS NOT NULL")


def rollup_updates(updates: DataFrame, as_of: datetime, month_index: int = 0) -> DataFrame:
    """Rollups of the current and the last cycle.

    Columns: ``update_id, kb`` ('KB' and the article), ``is_current``,
    ``title`` (as stored).
    """
    return rollup_catalog(updates, as_of, month_index).select(
        "update_id",
        F.concat(F.lit("KB"), F.col("article_id")).alias("kb"),
        "is_current",
        "title",
    )


def _rollup_rows(current_status: DataFrame, scope: DataFrame | None, rollups: DataFrame) -> DataFrame:
    rows = current_status.select("device_id", "update_id", "status")
    if scope is not None:
        rows = rows.join(scope, "device_id", "left_semi")
    return rows.join(
        broadcast_if_small(rollups.select("update_id", "is_current", "title")), "update_id"
    )


def _newest(cond: Column | None = None) -> Column:
    pick = F.struct(F.lower(F.col("title")), F.col("update_id"), F.col("status"))
    return F.max(pick if cond is None else F.when(cond, pick))


def latest_rollup_status(
    current_status: DataFrame, scope: DataFrame | None, rollups: DataFrame
) -> DataFrame:
    """Per device and cycle with rollup rows: the newest-titled rollup's status.

    Columns: ``device_id, is_current, update_id, status``.
    """
    return (
        _rollup_rows(current_status, scope, rollups)
        .groupBy("device_id", "is_current")
        .agg(_newest().alias("p"))
        .select("device_id", "is_current", F.col("p.update_id"), F.col("p.status"))
    )


def rollup_picks(rollup_states: DataFrame, scope: DataFrame | None, rollups: DataFrame) -> DataFrame:
    """Per device, the status of each cycle's newest-titled rollup: ``device_id, current_pick, last_pick``.

    Every device of ``scope`` has a row, without rollup states one with NULLs. Without a scope, devices with rollup states have one.
    """
    current = F.col("is_current")
    rows = _rollup_rows(rollup_states, scope, rollups).groupBy("device_id").agg(_newest(current).alias("c"), _newest(~current).alias("l"))
    picks = rows.select("device_id", F.col("c.status").alias("current_pick"), F.col("l.status").alias("last_pick"))
    return picks if scope is None else scope.join(picks, "device_id", "left")


def flag_columns(current_pick: Column, last_pick: Column) -> tuple[Column, Column]:
    """(current_rollup_status, last_rollup_status) from the two picks.

    Current is installed (3) when its pick is installed, else missing (2).
    Last counts as installed when either pick is, so current installed
    implies last installed.
    """
    cur_ok = F.coalesce(current_pick == STATUS_INSTALLED, F.lit(False))
    last_ok = cur_ok | F.coalesce(last_pick == STATUS_INSTALLED, F.lit(False))
    installed, missing = F.lit(STATUS_INSTALLED), F.lit(STATUS_MISSING)
    return (
        F.when(cur_ok, installed).otherwise(missing),
        F.when(last_ok, installed).otherwise(missing),
    )


def rollup_flags(picks: DataFrame) -> DataFrame:
    """Per device: ``current_rollup_status`` and ``last_rollup_status``.

    ``picks`` has the ``current_pick`` and ``last_pick`` of each device, as
    :func:`rollup_picks` and the summary's per-device facts do.
    """
    cur, last = flag_columns(F.col("current_pick"), F.col("last_pick"))
    return picks.select("device_id", cur.alias("current_rollup_status"), last.alias("last_rollup_status"))
