"""Stored summaries, the lists written from them, and the watch on install failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import delivery, watch
from fleetlens.operators.context import FleetView
from fleetlens.operators.errors import install_errors
from fleetlens.operators.followup import install_failure_hotspots
from fleetlens.operators.lists import device_list_view
from fleetlens.plans import reports
from fleetlens.schemas import SCHEMAS
from fleetlens.sources.inventory import load_fleet
from tests.builders import make_fleet, ts
from tests.test_semantics import POLICY, _status


@pytest.fixture(scope="module")
def stored(spark, root_small, tmp_path_factory):
    return reports.snapshot_device_summary(spark, root_small, out=f"{tmp_path_factory.mktemp('summary')}/all")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_reports_share_one_stored_summary(spark, root_small, stored):
    for report in (reports.kpi_overall, reports.recency_distribution, reports.stalest_devices):
        from_stored = report(spark, root_small, stored=stored)
        assert not any("devices.parquet" in f for f in from_stored.inputFiles())
        assert _rows(from_stored) == _rows(report(spark, root_small))
    with pytest.raises(ValueError):
        reports.kpi_overall(spark, root_small, policy=POLICY, stored=stored)


def test_a_stored_summary_is_never_overwritten(spark, root_small, stored):
    folder = stored.inputFiles()[0].rsplit("/", 1)[0]
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        reports.snapshot_device_summary(spark, root_small, out=folder)


def test_device_list_labels_and_flags(spark, stored):
    columns = {
        "device_id": 1, "pending_reboot": 1, "scan_error": 0, "signature_age": None, "months_since_install": 2, "missing_all": 5, "missing_approved": 0,
        "missing_approved_errors": 0, "deployments_noncompliant": None, "overall_compliant": 1, "last_rollup_status": 3, "current_rollup_status": 2,
    }
    row = tuple(columns.get(f.name) for f in stored.schema.fields)
    unknown = tuple(None if f.name != "device_id" else 2 for f in stored.schema.fields)
    fine, blank = device_list_view(spark.createDataFrame([row, unknown], stored.schema)).orderBy("device_id").collect()
    assert (fine["reboot_pending"], fine["compliant"], fine["last_rollup"], fine["current_rollup"], fine["missing_all"]) == ("Yes", "Yes", "Installed", "Missing", 5)
    flags = {name for name in fine.asDict() if name.startswith("flag_") and fine[name]}
    assert flags == {"flag_reboot_pending", "flag_install_stale", "flag_current_rollup"}
    assert (blank["reboot_pending"], blank["compliant"], blank["last_rollup"]) == ("No", "No", "Unknown")
    assert not any(blank[name] for name in blank.asDict() if name.startswith("flag_"))


def test_drill_downs_list_the_devices_that_the_indicators_count(spark, root_small, stored):
    overall = reports.kpi_overall(spark, root_small, stored=stored).first()
    listed = [reports.devices_by_compliance(spark, root_small, state, stored=stored).collect() for state in (1, 0)]
    assert [len(rows) for rows in listed] == [overall["ok_count"], overall["bad_count"]]
    assert [{r["compliant"] for r in rows} for rows in listed] == [{"Yes"}, {"No"}]
    counted = {r["bucket"]: r["devices"] for r in reports.recency_distribution(spark, root_small, stored=stored).where("metric = 'install'").collect()}
    for bucket in "ABC":
        assert reports.devices_by_install_bucket(spark, root_small, bucket, stored=stored).count() == counted[bucket]


def test_every_collection_gets_a_list_of_its_members(spark, root_small, tmp_path):
    manifest = {r["collection_id"]: r for r in reports.collection_report_delivery(spark, root_small, out=f"{tmp_path}/lists").collect()}
    fleet = load_fleet(spark, root_small)
    members = fleet.memberships.join(fleet.collections, "collection_id", "left_semi").join(fleet.devices, "device_id", "left_semi")
    assert {c: r["devices"] for c, r in manifest.items()} == {r[0]: r[1] for r in members.groupBy("collection_id").count().collect()}
    overall = reports.kpi_overall(spark, root_small).first()
    assert (manifest["SMS00001"]["compliant"], manifest["SMS00001"]["noncompliant"]) == (overall["ok_count"], overall["bad_count"])
    one = spark.read.parquet(f"{tmp_path}/lists/list=SMS00001")
    assert one.count() == manifest["SMS00001"]["devices"] and one.first()["as_of"] == reports.REPORT_AS_OF


def test_collection_lists_hold_the_list_view_of_each_member(spark, stored):
    """Null, repeated and unknown ids included."""
    ids = [r["device_id"] for r in stored.orderBy("device_id").limit(3).collect()]
    summary = stored.where(F.col("device_id").isin(ids)).union(stored.where(F.col("device_id") == ids[0])).union(stored.limit(1).select(*(F.lit(None).cast(f.dataType) for f in stored.schema)))
    members = spark.createDataFrame([("a", ids[0]), ("a", ids[1]), ("b", ids[1]), ("b", ids[1]), ("b", None), (None, ids[2]), ("c", -1), ("unknown", ids[2])], "collection_id string, device_id long")
    names = spark.createDataFrame([("a", "same"), ("b", "same"), ("c", None), (None, "none")], "collection_id string, collection_name string")
    got = delivery.collection_lists(summary, members, names)
    expected = members.join(names, "collection_id").join(device_list_view(summary), "device_id").withColumn("list", F.col("collection_id"))
    assert got.columns == expected.columns and got.count() == 5
    assert _rows(got) == _rows(expected)


def test_failure_counts_resume_and_take_late_and_repeated_rows(spark, tmp_path):
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"

    def arrive(*rows):
        table = make_fleet(spark, update_status=list(rows)).update_status
        table.coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(SCHEMAS["update_status"]).parquet(feed)
        watch.watch_failures(stream, out, availableNow=True).awaitTermination()
        return {(r["update_id"], r["day"].day): (r["reporting"], r["failing"], r["failing_pct"]) for r in watch.watched_failures(spark, out).collect()}

    first = arrive(_status(1, 7, 2), _status(1, 7, 2), _status(2, 7, 2, error=5))
    assert first == {(7, 15): (2, 1, 50.0)}
    # Device 1 fails later on the same day; a row of an earlier day arrives last.
    second = arrive(_status(1, 7, 2, error=5, when="2024-03-15 09:00:00"), _status(2, 7, 2, error=5), _status(1, 7, 3, error=5, when="2024-03-02 00:00:00"))
    assert second == {(7, 15): (2, 2, 100.0), (7, 2): (1, 0, 0.0)}


def test_hotspots_compare_a_value_with_the_other_devices(spark):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "os_name": "A"}, {"device_id": 2, "os_name": "A"}, {"device_id": 3, "os_name": "B"}],
        memberships=[{"collection_id": "ALL", "device_id": d} for d in (1, 2, 3)],
        device_health=[{"device_id": 1, "reported_at": ts("2024-03-01"), "os_build": "1"}],
        update_status=[_status(1, 7, 2, error=5), _status(2, 7, 3), _status(3, 7, 2)],
    )
    got = {(r["trait"], r["value"]): (r["devices"], r["failing"], r["failing_pct"], r["others_pct"]) for r in install_failure_hotspots(FleetView(fleet, POLICY)).collect()}
    assert got[("os_name", "A")] == (2, 1, 50.0, 0.0) and ("os_name", "B") not in got
    assert got[("os_build", "1")] == (1, 1, 100.0, 0.0)
    assert got[("client_version", None)] == (3, 1, 100 / 3, None)


def test_a_small_scope_narrows_the_feed_before_its_states_are_collapsed(spark, root_small):
    fleet = load_fleet(spark, root_small)
    errors = install_errors(FleetView(fleet, reports.DEFAULT_POLICY))
    some = fleet.memberships.where("collection_id <> 'SMS00001'").groupBy("collection_id").count().orderBy("count").first()[0]
    view = FleetView(fleet, reports.DEFAULT_POLICY.with_(collection_ids=(some,)))
    plan = view.scoped_status._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Aggregate") < plan.index("BroadcastHashJoin")
    stored = FleetView(fleet, view.policy, view.current_status)
    assert _rows(install_errors(view)) == _rows(install_errors(stored))
    assert set(_rows(install_errors(view))) <= set(_rows(errors))
