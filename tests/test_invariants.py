"""Properties every stored fleet must satisfy, whatever its contents.

They hold by construction of the reports, so they catch mistakes that a
second statement of the same query could share: a fan-out join, a bucket
that loses devices, counts out of order, lists that overlap, or a result
that changes with the number of partitions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import reports
from tests.conftest import data_root
from tests.frames import rows_of

FLEETS = ("sf0.001", "odd")


@pytest.fixture(params=FLEETS)
def root(request) -> str:
    return f"{data_root()}/{request.param}"


def test_one_summary_row_per_scoped_device(spark, root):
    s = reports.device_compliance_summary(spark, root)
    scoped = (
        reports.scope_devices(spark, root)
        .join(spark.read.parquet(f"{root}/devices.parquet").select("device_id"), "device_id", "left_semi")
        .count()
    )
    assert s.count() == s.select("device_id").distinct().count() == scoped


def test_buckets_a_b_c_add_up_to_the_summary(spark, root):
    total = reports.device_compliance_summary(spark, root).count()
    per_metric = reports.recency_distribution(spark, root).groupBy("metric").agg(F.sum("devices").alias("n"))
    sums = {r["metric"]: r["n"] for r in per_metric.collect()}
    assert len(sums) == 4 and set(sums.values()) == {total}


def test_update_counts_are_ordered(spark, root):
    c = reports.update_counts(spark, root)
    broken = c.where(
        (F.col("missing_approved_errors") > F.col("missing_approved"))
        | (F.col("missing_approved") > F.col("missing_all"))
        | (F.col("missing_approved") > F.col("approved_all"))
    )
    assert broken.count() == 0


def test_current_rollup_installed_implies_last_installed(spark, root):
    s = reports.device_compliance_summary(spark, root)
    assert s.where((F.col("current_rollup_status") == 3) & (F.col("last_rollup_status") != 3)).count() == 0


def test_deployed_and_undeployed_partition_the_missing_updates(spark, root):
    keys = ("device_id", "update_id")
    deployed = reports.missing_deployed(spark, root).select(*keys)
    undeployed = reports.missing_not_deployed(spark, root).select(*keys)
    missing = reports.missing_updates(spark, root).select(*keys)
    assert deployed.intersect(undeployed).count() == 0
    assert rows_of(deployed.unionByName(undeployed).toPandas()) == rows_of(missing.toPandas())


@pytest.mark.parametrize("name", ["device_compliance_summary", "fleet_dashboard", "undeployed_gaps"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = f"{data_root()}/odd"
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            results.append(rows_of(getattr(reports, name)(spark, root).toPandas()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]


KPIS = (
    "kpi_overall",
    "kpi_last_rollup",
    "kpi_current_rollup",
    "kpi_pending_reboot",
    "kpi_scan_errors",
    "kpi_install_errors",
    "kpi_undeployed",
)


@pytest.mark.parametrize("name", KPIS)
def test_indicator_counts_split_the_scoped_devices(spark, root, name):
    scoped = reports.device_count_in_scope(spark, root).first()["devices"]
    for row in getattr(reports, name)(spark, root).collect():
        assert row["ok_count"] + row["bad_count"] == row["total"] <= scoped
