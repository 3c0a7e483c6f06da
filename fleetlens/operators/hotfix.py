"""Installed-hotfix dates and each device's last install.

Hotfix inventory reports dates as free text. A rollup of the current or last
cycle that arrives without a date is given the 5th of the current cycle
month, a day no rollup is released on, so such devices still count as
recently patched and the value stays recognisable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.cycle import imputed_rollup_install
from fleetlens.functions.dates import parse_install_date, parse_rollup_install_date
from fleetlens.functions.text import norm
from fleetlens.operators.rollups import rollup_catalog
from fleetlens.operators.sizing import broadcast_if_small


def normalize_hotfix_dates(
    hotfixes: DataFrame, updates: DataFrame, as_of: datetime, month_index: int = 0
) -> DataFrame:
    """One row per hotfix row with ``installed_at`` parsed from ``installed_on``.

    Columns: ``device_id, hotfix_id, installed_on, installed_at``.
    """
    rollup_kbs = (
        rollup_catalog(updates, as_of, month_index)
        .select(F.concat(F.lit("kb"), F.col("article_id")).alias("_kb"))
        .distinct()
        .withColumn("_rollup", F.lit(True))
    )
    imputed = imputed_rollup_install(F.lit(as_of).cast("timestamp_ntz"), month_index)
    tagged = hotfixes.withColumn("_kb", norm(F.col("hotfix_id"))).join(
        broadcast_if_small(rollup_kbs), "_kb", "left"
    )
    installed_at = F.when(
        F.col("_rollup"), parse_rollup_install_date(F.col("installed_on"), imputed)
    ).otherwise(parse_install_date(F.col("installed_on")))
    return tagged.select("device_id", "hotfix_id", "installed_on", installed_at.alias("installed_at"))


def last_install(
    hotfixes: DataFrame, updates: DataFrame, as_of: datetime, month_index: int = 0
) -> DataFrame:
    """Per device in the hotfix inventory: the latest parsed install date."""
    return (
        normalize_hotfix_dates(hotfixes, updates, as_of, month_index)
        .groupBy("device_id")
        .agg(F.max("installed_at").alias("last_install"))
    )
