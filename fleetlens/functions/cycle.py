"""Monthly patch cycles.

Rollups are released on the second Tuesday of a month. Until 00:00 of that
Tuesday the previous month's rollup is still the newest one, so the current
cycle is the previous month. ``month_index`` moves the cycle further back (1
is the cycle before the current one). A cycle is named by its ``yyyy-MM``
prefix, which is how rollup titles begin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def second_tuesday(ts: Column) -> Column:
    """Date of the second Tuesday of ``ts``'s month."""
    return F.next_day(F.date_add(F.trunc(F.to_date(ts), "MM"), 6), "TUE")


def current_cycle_start(ts: Column, month_index: int = 0) -> Column:
    """First day of the current patch cycle's month, as a date."""
    month_start = F.trunc(F.to_date(ts), "MM")
    before_release = F.to_date(ts) < second_tuesday(ts)
    shift = F.when(before_release, F.lit(-1 - month_index)).otherwise(F.lit(-month_index))
    return F.add_months(month_start, shift)


def current_cycle(ts: Column, month_index: int = 0) -> Column:
    """``yyyy-MM`` prefix of the current patch cycle."""
    return F.date_format(current_cycle_start(ts, month_index), "yyyy-MM")


def last_cycle(ts: Column, month_index: int = 0) -> Column:
    """``yyyy-MM`` prefix of the cycle before the current one."""
    return F.date_format(F.add_months(current_cycle_start(ts, month_index), -1), "yyyy-MM")


def imputed_rollup_install(ts: Column, month_index: int = 0) -> Column:
    """00:00 on the 5th of the current cycle month.

    Stands in for the install date of a rollup whose inventory row carries
    none; no rollup is released that early, so the value is recognisable.
    """
    return F.date_add(current_cycle_start(ts, month_index), 4).cast("timestamp_ntz")
