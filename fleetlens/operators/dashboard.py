"""Fleet health indicators.

Each indicator splits the scoped devices into ok and bad and reports both
counts, the total and both shares in percent (two decimals, NULL on an empty
scope). All indicators of the overview come from one aggregation pass over
the device summary, then are unpivoted into rows with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.recency import MISSING_AGE
from fleetlens.policy import STATUS_INSTALLED

KPI_COLUMNS = ("kpi", "ok_count", "bad_count", "total", "ok_pct", "bad_pct")
RECENCY_METRICS = ("install", "boot", "logon", "online")
BUCKETS = ("A", "B", "C")


def pct(count: Column, total: Column) -> Column:
    """100 * count / total rounded to two decimals; NULL when total is 0."""
    return F.round(F.try_divide(count * F.lit(100.0), F.when(total > 0, total)), 2)


def kpi_rows(df: DataFrame, indicators: dict[str, Column]) -> DataFrame:
    """One KPI row per indicator; each maps a name to a per-device ok condition.

    A NULL condition counts as bad. One aggregation computes every count.
    """
    aggs = [F.count("*").alias("_total")]
    names = list(indicators)
    for i, name in enumerate(names):
        aggs.append(F.count_if(F.coalesce(indicators[name], F.lit(False))).alias(f"_ok{i}"))
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', _ok{i}" for i, name in enumerate(names))
    long = one.select("_total", F.expr(f"stack({len(names)}, {pairs}) as (kpi, ok_count)"))
    total = F.col("_total")
    bad = total - F.col("ok_count")
    return long.select(
        "kpi",
        "ok_count",
        bad.alias("bad_count"),
        total.alias("total"),
        pct(F.col("ok_count"), total).alias("ok_pct"),
        pct(bad, total).alias("bad_pct"),
    )


# Per-device ok conditions over the device summary.
def overall_ok() -> Column:
    return F.col("overall_compliant") == 1


def last_rollup_ok() -> Column:
    return F.col("last_rollup_status") == STATUS_INSTALLED


def current_rollup_ok() -> Column:
    return F.col("current_rollup_status") == STATUS_INSTALLED


def no_reboot_pending() -> Column:
    """NULL and 0 are not pending; the device counts in the total either way."""
    return ~F.coalesce(F.col("pending_reboot") >= 1, F.lit(False))


def scan_ok() -> Column:
    return F.coalesce(F.col("scan_error"), F.lit(0)) == 0


def no_install_errors() -> Column:
    return F.coalesce(F.col("missing_approved_errors"), F.lit(0)) == 0


def summary_indicators() -> dict[str, Column]:
    return {
        "overall": overall_ok(),
        "last_rollup": last_rollup_ok(),
        "current_rollup": current_rollup_ok(),
        "pending_reboot": no_reboot_pending(),
        "scan_errors": scan_ok(),
        "install_errors": no_install_errors(),
    }


def recency_distribution(summary: DataFrame) -> DataFrame:
    """Devices per bucket for install, boot, logon and online: 12 rows, zeros kept.

    Columns: ``metric, bucket, devices``.
    """
    aggs, pairs = [], []
    for metric in RECENCY_METRICS:
        for b in BUCKETS:
            name = f"_{metric}_{b}"
            aggs.append(F.count_if(F.col(f"{metric}_bucket") == b).alias(name))
            pairs.append(f"'{metric}', '{b}', {name}")
    one = summary.agg(*aggs)
    return one.select(F.expr(f"stack({len(pairs)}, {', '.join(pairs)}) as (metric, bucket, devices)"))


def fleet_dashboard(summary_with_gaps: DataFrame) -> DataFrame:
    """Every overview indicator in one pass over the summary.

    Expects the summary with a boolean ``has_gap`` column (an undeployed,
    non-superseded security gap). Besides the seven indicators it reports
    the twelve recency counts as ``recency_<metric>_<bucket>`` rows whose
    ok count is the number of devices in that bucket.
    """
    indicators = summary_indicators()
    indicators["undeployed"] = ~F.col("has_gap")
    for metric in RECENCY_METRICS:
        for b in BUCKETS:
            indicators[f"recency_{metric}_{b}"] = F.col(f"{metric}_bucket") == b
    return kpi_rows(summary_with_gaps, indicators)


STALEST_COLUMNS = (
    "device_name",
    "device_id",
    "os_name",
    "pending_reboot",
    "signature_age",
    "days_since_online",
    "days_since_install",
    "months_since_install",
    "missing_approved",
    "last_rollup_status",
    "current_rollup_status",
)


def stalest_devices(summary: DataFrame, n: int = 10) -> DataFrame:
    """The devices longest without an installed update.

    Ordered by days since install, the stalest first; of equally stale
    devices the lower id comes first, also at the cut. Devices without any
    known install are not listed.
    """
    # An unknown install has this many months and days; a known one can have as many days, but not months.
    aged = summary.where(F.col("months_since_install") != MISSING_AGE).select(*STALEST_COLUMNS)
    return aged.orderBy(F.desc("days_since_install"), "device_id").limit(n)
