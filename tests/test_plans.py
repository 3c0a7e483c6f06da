"""Physical-plan properties that keep the reports fast on large fleets.

These look at the plans Spark chooses, not at results: the update-state
collapse combines copies before its shuffle, the largest table is scanned
once per report, no report pairs rows without an equi-join key or runs
Python per row, and scans read only the columns and rows a report needs.
"""

from __future__ import annotations

import re

import pytest

from fleetlens.operators import status
from fleetlens.operators.delivery import collection_lists
from fleetlens.operators.summary import SUMMARY_COLUMNS
from fleetlens.plans import reports
from fleetlens.schemas import TABLES
from fleetlens.sources import validation
from fleetlens.sources.inventory import Fleet, read_table

HEADLINE = (
    "device_compliance_summary",
    "fleet_dashboard",
    "device_update_detail",
    "undeployed_gaps",
    "install_errors",
    "update_deployment_coverage",
    "collection_compliance_board",
    "top_update_install_errors",
)

# Physical operators that pair rows without a join key or evaluate Python.
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def full_scan_text(spark):
    """Print scan metadata (filters, schema) without cutting it short."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, before)


def test_state_collapse_combines_before_its_shuffle(spark, root_small):
    df = status.current_update_status(read_table(spark, root_small, "update_status"))
    lines = plan_text(df).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(device_id" in line)
    below = next(line for line in lines[exchange + 1 :] if "Aggregate" in line)
    assert "partial_max" in below, "the collapse must aggregate map-side before shuffling"
    above = [line for line in lines[:exchange] if "Aggregate" in line]
    assert "HashAggregate" in below and "HashAggregate" in above[-1], "the collapse must not sort the feed"


def test_numeric_health_fields_collapse_without_sorting(spark, root_small):
    df = status.current_device_health(read_table(spark, root_small, "device_health"), ("pending_reboot",))
    plan = plan_text(df)
    assert "SortAggregate" not in plan and "HashAggregate" in plan


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_plan_has_no_keyless_join_or_python(spark, root_small, name):
    plan = plan_text(getattr(reports, name)(spark, root_small))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plans {found}"


def test_summary_scans_the_state_feed_once(spark, root_small):
    plan = plan_text(reports.device_compliance_summary(spark, root_small))
    scans = re.findall(r"FileScan parquet [^\n]*update_status\.parquet", plan)
    assert len(scans) == 1


def test_device_search_pushes_its_flags_to_the_scan(spark, root_small, full_scan_text):
    plan = plan_text(reports.search_devices(spark, root_small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "devices.parquet" in line)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scan).group(1)
    assert "is_client" in pushed and "is_decommissioned" in pushed


def test_error_report_prunes_unused_columns(spark, root_small, full_scan_text):
    plan = plan_text(reports.scan_errors(spark, root_small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "device_health.parquet" in line)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "signature_version" not in schema and "os_build" not in schema


@pytest.fixture
def static_reuse(spark):
    """Plan without adaptive execution, so shared exchanges show up as reused."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_summary_reads_memberships_for_scope_and_sets_only(spark, root_small, full_scan_text, static_reuse):
    plan = plan_text(reports.device_compliance_summary(spark, root_small))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan parquet" in line and "memberships.parquet" in line
    ]
    assert len(scans) == 2, "one scope scan, reused by every part, and one membership aggregate"
    pushed = [re.search(r"PushedFilters: \[([^\]]*)\]", line).group(1) for line in scans]
    assert any("EqualTo(collection_id" in p or "In(collection_id" in p for p in pushed)
    assert "ReusedExchange" in plan


def test_a_report_binds_only_the_tables_it_reads(spark, root_small, full_scan_text):
    plan = plan_text(reports.scope_devices(spark, root_small))
    tables = set(re.findall(r"/(\w+)\.parquet", plan))
    assert tables == {"memberships"}


def test_no_task_holds_a_table_of_all_devices(spark, root_small):
    plan = plan_text(reports.recency_distribution(spark, root_small))
    copied = [line for line in plan.splitlines() if "BroadcastHashJoin [device_id" in line]
    assert not copied and "SortMergeJoin [device_id" in plan


def test_collection_lists_are_moved_without_labels_and_flags(spark):
    summary = spark.createDataFrame([], ", ".join(f"{name} int" for name in SUMMARY_COLUMNS))
    members = spark.createDataFrame([], "collection_id string, device_id int")
    names = spark.createDataFrame([], "collection_id string, collection_name string")
    above, below = plan_text(collection_lists(summary, members, names)).split("REBALANCE_PARTITIONS_BY_COL")
    assert "flag_" in above and "CASE WHEN" in above
    assert "flag_" not in below and "CASE WHEN" not in below


def test_validation_reads_the_ids_that_tables_refer_to_once(spark, root_small):
    referred = validation.referred_keys({name: read_table(spark, root_small, name) for name in TABLES})
    devices = referred["devices", "device_id"]
    assert devices.storageLevel.useDisk and not devices.storageLevel.useMemory
    for name in ("hotfixes", "device_health"):
        plan = plan_text(validation._rejection_reason(read_table(spark, root_small, name), name, referred))
        assert plan.count("InMemoryTableScan") == 1
    for keys in referred.values():
        keys.unpersist()


def test_fleet_rejects_unknown_and_missing_tables(spark):
    with pytest.raises(ValueError):
        Fleet(spark, nonsense=spark.range(1))
    fleet = Fleet(spark, devices=spark.range(1).withColumnRenamed("id", "device_id"))
    assert fleet.devices.columns == ["device_id"]
    with pytest.raises(AttributeError):
        _ = fleet.memberships
