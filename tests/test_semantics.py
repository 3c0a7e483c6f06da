"""Report semantics on small fleets built in the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from fleetlens.functions.dates import parse_hex_ticks
from fleetlens.operators import compare, dashboard, exclusions, scope, summary
from fleetlens.operators.collections import update_collection_list
from fleetlens.operators.context import FleetView
from fleetlens.operators.gaps import kpi_undeployed, undeployed_gaps
from fleetlens.plans import reports
from fleetlens.policy import Policy
from fleetlens.schemas import TABLES
from fleetlens.sources.inventory import load_fleet, read_table
from fleetlens.sources.validation import validate_inventory
from tests.builders import make_fleet, ts

AS_OF = datetime(2024, 3, 20, 12)
POLICY = Policy(as_of=AS_OF, collection_ids=("ALL",), exclude_products=("Microsoft Defender Antivirus",))

CUR_ROLLUP = {"update_id": 100, "title": "2024-03 Cumulative Update for Windows 11 23H2", "article_id": "100", "item_type": 8}
CUR_ROLLUP_24 = {"update_id": 101, "title": "2024-03 Cumulative Update for Windows 11 24H2", "article_id": "101", "item_type": 8}
LAST_ROLLUP = {"update_id": 90, "title": "2024-02 Cumulative Update for Windows 11 23H2", "article_id": "90", "item_type": 8}


def _status(device, update, status, error=0, when="2024-03-15 00:00:00"):
    return {"device_id": device, "update_id": update, "status": status, "error_code": error, "status_time": ts(when)}


def _deployment(did, collection="ALL", **extra):
    row = {
        "deployment_id": did,
        "deployment_name": f"d{did}",
        "deployment_type": 1,
        "collection_id": collection,
        "start_time": ts("2024-03-01 00:00:00"),
        "deadline": ts("2024-03-10 00:00:00"),
        "is_enabled": True,
    }
    row.update(extra)
    return row


def _summary_row(spark, fleet, device_id=1):
    rows = summary.device_summary(FleetView(fleet, POLICY)).where(f"device_id = {device_id}").collect()
    assert len(rows) == 1
    return rows[0]


def test_product_exclusion_removes_the_whole_deployment(spark):
    # One deployment holds an excluded-product update and an ordinary one, both missing.
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one"}],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[{"update_id": 7, "item_type": 1}, {"update_id": 8, "item_type": 1}],
        update_categories=[
            {"update_id": 7, "category_type": "Product", "category_name": " microsoft defender antivirus"},
            {"update_id": 8, "category_type": "Product", "category_name": "Windows 11"},
        ],
        deployments=[_deployment(50)],
        deployment_updates=[{"deployment_id": 50, "update_id": 7}, {"deployment_id": 50, "update_id": 8}],
        update_status=[_status(1, 7, 2), _status(1, 8, 2)],
    )
    row = _summary_row(spark, fleet)
    assert row["missing_all"] == 1
    assert row["missing_approved"] == 0


def test_excluded_product_update_in_no_deployment_still_counts(spark):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one"}],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[{"update_id": 7, "item_type": 1}],
        update_categories=[{"update_id": 7, "category_type": "Product", "category_name": "Microsoft Defender Antivirus"}],
        update_status=[_status(1, 7, 2)],
    )
    assert _summary_row(spark, fleet)["missing_all"] == 1


def test_device_without_kept_deployments_is_not_compliant(spark):
    # Rollup installed, but its only deployment has no deadline (excluded).
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one"}],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[CUR_ROLLUP],
        deployments=[_deployment(50, deadline=None)],
        deployment_updates=[{"deployment_id": 50, "update_id": 100}],
        deployment_status=[{"deployment_id": 50, "device_id": 1, "is_compliant": True}],
        update_status=[_status(1, 100, 3)],
    )
    row = _summary_row(spark, fleet)
    assert row["overall_compliant"] == 0
    assert row["deployments_total"] is None
    assert row["current_rollup_status"] == 3


def test_compliant_device_with_no_hotfixes_has_install_age_999(spark):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one"}],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[LAST_ROLLUP],
        deployments=[_deployment(50)],
        deployment_updates=[{"deployment_id": 50, "update_id": 90}],
        deployment_status=[{"deployment_id": 50, "device_id": 1, "is_compliant": True}],
        update_status=[_status(1, 90, 3)],
    )
    row = _summary_row(spark, fleet)
    assert row["overall_compliant"] == 1
    assert row["days_since_install"] == 999
    assert row["last_rollup_status"] == 3 and row["current_rollup_status"] == 2


def test_newest_title_decides_even_if_a_lesser_one_is_installed(spark):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one"}],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[CUR_ROLLUP, CUR_ROLLUP_24, LAST_ROLLUP],
        update_status=[_status(1, 100, 3), _status(1, 101, 2), _status(1, 90, 2)],
    )
    row = _summary_row(spark, fleet)
    assert row["current_rollup_status"] == 2
    assert row["last_rollup_status"] == 2


def test_current_installed_implies_last_installed(spark):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one"}],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[CUR_ROLLUP, LAST_ROLLUP],
        update_status=[_status(1, 100, 3), _status(1, 90, 2)],
    )
    row = _summary_row(spark, fleet)
    assert (row["current_rollup_status"], row["last_rollup_status"]) == (3, 3)


def test_newest_state_wins_over_older_and_repeated_rows(spark):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one"}],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[CUR_ROLLUP],
        update_status=[
            _status(1, 100, 2, when="2024-03-10 00:00:00"),
            _status(1, 100, 3, when="2024-03-15 00:00:00"),
            _status(1, 100, 3, when="2024-03-15 00:00:00"),
        ],
    )
    assert _summary_row(spark, fleet)["current_rollup_status"] == 3


def test_device_in_two_collections_deploying_one_update_counts_once(spark):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one"}],
        memberships=[
            {"collection_id": "ALL", "device_id": 1},
            {"collection_id": "A", "device_id": 1},
            {"collection_id": "B", "device_id": 1},
        ],
        collections=[{"collection_id": "A", "collection_name": "R&D"}, {"collection_id": "B", "collection_name": "Ops"}],
        updates=[{"update_id": 8, "item_type": 1}],
        deployments=[_deployment(50, "A"), _deployment(51, "B")],
        deployment_updates=[{"deployment_id": 50, "update_id": 8}, {"deployment_id": 51, "update_id": 8}],
        update_status=[_status(1, 8, 2)],
    )
    view = FleetView(fleet, POLICY.with_(collection_ids=("A", "B")))
    rows = summary.device_summary(view).collect()
    assert len(rows) == 1
    assert rows[0]["approved_all"] == 1
    assert rows[0]["update_collections"] == "Ops; R&D"
    names = update_collection_list(view.memberships).collect()
    assert [r["collections"] for r in names] == ["Ops; R&D"]


def test_resolve_devices_returns_every_device_of_a_name(spark):
    fleet = make_fleet(
        spark,
        devices=[
            {"device_id": 1, "device_name": "Server1"},
            {"device_id": 2, "device_name": "server1 "},
            {"device_id": 3, "device_name": "other"},
        ],
    )
    got = scope.resolve_devices(fleet.devices, [" SERVER1", "missing"]).collect()
    assert sorted(r["device_id"] for r in got) == [1, 2]


def test_superseded_gap_is_listed_but_not_counted(spark):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1, "device_name": "one", "netbios_name": "ONE"}],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[{"update_id": 9, "title": "fix", "is_superseded": True}],
        update_categories=[{"update_id": 9, "category_type": "UpdateClassification", "category_name": "Security Updates"}],
        update_status=[_status(1, 9, 2)],
    )
    view = FleetView(fleet, POLICY)
    assert undeployed_gaps(view).count() == 1
    kpi = kpi_undeployed(view).first()
    assert (kpi["ok_count"], kpi["bad_count"], kpi["total"]) == (1, 0, 1)


def test_stalest_device_comes_first_and_ties_at_the_cut_go_by_id(spark):
    # Device 1 is 500 days stale; devices 2 to 12 are 100 days stale. Device 0 has no known install, which counts as age 999.
    ages = [(0, 999), (1, 500)] + [(d, 100) for d in range(2, 13)]
    rows = [
        {c: (d if c == "device_id" else age if c in ("days_since_install", "months_since_install") else None)
         for c in dashboard.STALEST_COLUMNS}
        for d, age in ages
    ]
    schema = ", ".join(
        f"{c} {'string' if c in ('device_name', 'os_name') else 'bigint'}" for c in dashboard.STALEST_COLUMNS
    )
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    got = [r["device_id"] for r in dashboard.stalest_devices(df, 10).collect()]
    assert got == list(range(1, 11))


def test_kpi_counts_null_reboot_as_fine_and_empty_scope_has_null_shares(spark):
    df = spark.createDataFrame([(0,), (4,), (None,)], "pending_reboot int")
    row = dashboard.kpi_rows(df, {"pending_reboot": dashboard.no_reboot_pending()}).first()
    assert (row["ok_count"], row["bad_count"], row["total"]) == (2, 1, 3)
    assert row["ok_pct"] == 66.67
    empty = dashboard.kpi_rows(df.where("false"), {"pending_reboot": dashboard.no_reboot_pending()}).first()
    assert (empty["ok_count"], empty["total"], empty["ok_pct"], empty["bad_pct"]) == (0, 0, None, None)


def test_comparison_takes_the_lowest_ids(spark):
    fleet = make_fleet(spark, devices=[{"device_id": i, "device_name": f"d{i}"} for i in range(1, 9)])
    got = [r["device_id"] for r in compare.comparison_devices(fleet.devices, list(range(1, 9))).collect()]
    assert got == [1, 2, 3, 4, 5, 6]


def test_default_products_fall_back_to_sentinel(spark):
    fleet = make_fleet(spark, update_categories=[{"update_id": 1, "category_type": "Product", "category_name": "Windows 11"}])
    assert [r[0] for r in exclusions.default_excluded_products(fleet.update_categories).collect()] == ["..nothing excluded"]


def test_hex_dates_are_whole_seconds_and_end_with_the_year_9999(spark):
    df = spark.createDataFrame([("01dc104a3fe6ffff",), ("7fffffffffffffff",)], "t string")
    got = [r[0] for r in df.select(parse_hex_ticks(F.col("t"))).collect()]
    assert got[0].second == 19 and got[1] is None


def test_validation_reports_tables_without_rows(spark, root_small, tmp_path):
    for name in TABLES:
        rows = read_table(spark, root_small, name)
        (rows.limit(0) if name == "error_catalog" else rows).write.parquet(f"{tmp_path}/in/{name}.parquet")
    got = {r["table_name"]: r for r in validate_inventory(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert set(got) == set(TABLES)
    assert got["error_catalog"]["rows_read"] == got["error_catalog"]["rows_kept"] == 0


def test_reports_on_stored_states_do_not_read_the_feed(spark, root_small, tmp_path):
    stored = reports.current_update_status(spark, root_small, f"{tmp_path}/states")
    fleet = load_fleet(spark, root_small)
    from_feed, from_table = (FleetView(fleet, reports.DEFAULT_POLICY, states) for states in (None, stored))
    assert sorted(map(tuple, undeployed_gaps(from_feed).collect())) == sorted(map(tuple, undeployed_gaps(from_table).collect()))
    assert not any("update_status.parquet" in f for f in undeployed_gaps(from_table).inputFiles())


def test_reports_take_the_callers_names_ids_and_scope(spark, root_small):
    name, device = load_fleet(spark, root_small).devices.where("device_name is not null").select("device_name", "device_id").first()
    assert {r["name"] for r in reports.resolve_devices(spark, root_small, [name]).collect()} == {name}
    assert [r["device_id"] for r in reports.comparison_devices(spark, root_small, device_ids=[device]).collect()] == [device]
    assert [r["update_id"] for r in reports.update_details(spark, root_small, [-1]).collect()] == []
    nobody = Policy(as_of=reports.REPORT_AS_OF, collection_ids=())
    assert reports.scan_errors(spark, root_small).count() > 0
    assert reports.scan_errors(spark, root_small, policy=nobody).count() == 0


def test_per_device_reports_of_some_names(spark, root_small):
    devices = load_fleet(spark, root_small).devices
    names = [r[0] for r in devices.where("device_name is not null").orderBy("device_id").select("device_name").limit(40).collect()]
    ids = [r["device_id"] for r in reports.resolve_devices(spark, root_small, names).collect()]
    for report in (reports.device_update_detail, reports.missing_updates, reports.device_deployment_state, reports.device_update_collections, reports.maintenance_windows):
        expected = report(spark, root_small).where(F.col("device_id").isin(ids)).collect()
        assert expected and sorted(map(repr, report(spark, root_small, names=names).collect())) == sorted(map(repr, expected))
        assert report(spark, root_small, names=[]).count() == 0


def test_updates_of_some_names_are_in_order_of_their_titles(spark, root_small):
    devices = load_fleet(spark, root_small).devices
    names = [r[0] for r in devices.where("device_name is not null").orderBy("device_id").select("device_name").limit(40).collect()]
    for report in (reports.device_update_detail, reports.missing_updates, reports.missing_security):
        titles = [row["title"] or "" for row in report(spark, root_small, names=names).collect()]
        assert len(set(titles)) > 1 and titles == sorted(titles)


def test_comparison_matrix_has_three_flags_for_each_device(spark):
    labels = [("Company", "Contoso"), ("UpdateClassification", "Security Updates")]
    fleet = make_fleet(
        spark,
        devices=[{"device_id": i, "device_name": "same name"} for i in (1, 2, 3)],
        memberships=[{"collection_id": "ALL", "device_id": 1}],
        updates=[{"update_id": 7, "title": "seven"}, {"update_id": 8, "title": "eight"}],
        update_categories=[{"update_id": u, "category_type": kind, "category_name": name} for u in (7, 8) for kind, name in labels],
        deployments=[_deployment(50)],
        deployment_updates=[{"deployment_id": 50, "update_id": 7}],
        update_status=[_status(1, 7, 3), _status(2, 7, 2), _status(1, 8, 2)],
    )
    ids = [1, 2, 3]
    rows = {r["title"]: r for r in compare.comparison_matrix(compare.compare_devices(FleetView(fleet, POLICY), ids), ids).collect()}
    flags = lambda title, device: tuple(rows[title][f"{device}_{flag}"] for flag in ("installed", "targeted", "required"))
    assert flags("seven", 1) == (True, True, False) and flags("seven", 2) == (False, False, True)
    assert flags("eight", 1) == (False, False, True) and flags("eight", 2) == flags("seven", 3) == (None, None, None)


def test_rejected_rows_are_stored_once_with_their_copies(spark, tmp_path):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1}],
        updates=[{"update_id": 7}],
        update_status=[_status(1, 7, 2), _status(1, 7, 2), _status(5, 7, 2), _status(5, 7, 2), _status(1, 9, 3)],
    )
    for name in TABLES:
        getattr(fleet, name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    counts = {r["table_name"]: tuple(r)[1:] for r in validate_inventory(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert counts["update_status"] == (5, 1, 1, 3) and counts["hotfixes"] == (0, 0, 0, 0)
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine").where("table_name = 'update_status'").collect()
    assert {(r["reason"], r["copies"]) for r in rejected} == {("unknown device_id", 2), ("unknown update_id", 1)}
    assert read_table(spark, f"{tmp_path}/out", "update_status").count() == 1


def test_validation_with_repeated_and_null_parent_ids(spark, tmp_path):
    fleet = make_fleet(
        spark,
        devices=[{"device_id": 1}, {"device_id": 1}, {"device_id": 1, "domain": "other"}, {"device_id": None}],
        hotfixes=[{"device_id": i} for i in (1, 1, 2, None)],
        memberships=[{"collection_id": "A", "device_id": 1}, {"collection_id": None, "device_id": 1}],
        collections=[{"collection_id": "A"}, {"collection_id": None}],
    )
    for name in TABLES:
        getattr(fleet, name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    counts = {r["table_name"]: tuple(r)[1:] for r in validate_inventory(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert counts["devices"] == (4, 2, 1, 1) and counts["hotfixes"] == (4, 1, 1, 2) and counts["memberships"] == (2, 1, 0, 1)
