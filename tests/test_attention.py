"""Reports that point to what needs attention, against brute force and worked-out rows. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from fleetlens import Policy
from fleetlens.functions.codes import search_url
from fleetlens.operators import alarms, history, pilot
from fleetlens.operators.context import FleetView
from fleetlens.operators.deadlines import deadline_compliance
from fleetlens.plans import reports
from fleetlens.sources.catalog import load_error_catalog
from tests.builders import make_fleet, ts
from tests.conftest import data_root

AS_OF = datetime(2026, 12, 31)


def test_hex_texts_match_in_any_letter_case(spark):
    rows = [(-2147024883, " 0x8007000d "), (-2147024883, "0X8007000D"), (2359297, "0x240001"), (0, "0x0"), (5, "5"), (5, None), (2**32 + 5, "0x5")]
    table = spark.createDataFrame(rows, "error_code long, error_hex string").withColumn("error_url", F.lit(None).cast("string"))
    assert [(r.code_hex, r.hex_matches) for r in load_error_catalog(table).collect()] == [
        ("0x8007000D", True), ("0x8007000D", True), ("0x240001", True), ("0x0", True), ("0x5", False), ("0x5", False), ("0x5", True),
    ]
    assert table.limit(1).select(search_url(F.col("error_code"))).first()[0].endswith("q=windows+update+error+0x8007000D")


def test_an_install_counts_from_its_enforcement(spark):
    state = lambda device, status, at, enforced=None: {"device_id": device, "update_id": 7, "status": status, "status_time": ts(at), "enforcement_time": enforced and ts(enforced)}
    states = [
        state(1, 2, "2026-01-01"), state(1, 3, "2026-01-20", "2026-01-09"),  # installed in time, reported late
        state(2, 3, "2026-01-05"), state(2, 2, "2026-01-08"), state(2, 3, "2026-01-12"),  # removed before the deadline, back after it
        state(3, 2, "2026-01-05"), state(3, 2, "2026-01-05"), state(4, None, "2026-01-05"),
        state(5, 3, "2026-01-05"),  # not a member
    ]
    deployments = [{"deployment_id": n, "deployment_name": "d", "deployment_type": 1, "collection_id": "C", "is_enabled": n == 1, "deadline": ts("2026-01-10")} for n in (1, 2)]
    fleet = make_fleet(
        spark, update_status=states, deployments=deployments, memberships=[{"collection_id": "C", "device_id": d} for d in (1, 2, 3, 4)],
        deployment_updates=[{"deployment_id": n, "update_id": 7} for n in (1, 2)],
    )
    assert [tuple(r)[3:] for r in deadline_compliance(fleet, AS_OF).collect()] == [(4, 1, 1, 2, 25.0)]


def test_alarms_are_those_of_going_through_the_days(spark):
    rng, rows, expected = random.Random(1), [], {}
    for update in range(60):
        score, since, total, alarm = 0, None, [0, 0], None
        for n in sorted(rng.sample(range(60), rng.randint(1, 30))):
            day, reporting = date(2026, 1, 1) + timedelta(n), rng.randint(1, 30)
            failing = rng.choice([0, 0, 1, 2]) if reporting > 2 else 0
            rows.append((update, day, reporting, failing))
            if alarm:
                continue
            if score == 0:
                since, total = day, [0, 0]
            total = [total[0] + reporting, total[1] + failing]
            score = max(0, score + 20 * failing - reporting)
            if score > 40:
                alarm = expected[update] = (since, day, score, *total)
    rng.shuffle(rows)
    daily = spark.createDataFrame(rows, "update_id long, day date, reporting long, failing long")
    titles = spark.createDataFrame([(1, "one")], "update_id long, title string")
    found = alarms.failure_alarms(daily, titles).collect()
    assert {r.update_id: tuple(r)[2:] for r in found} == expected and 5 < len(expected) < 60


def view_of(spark, failures, **more):
    states = [{"device_id": d, "update_id": u, "status": 2, "error_code": 5, "status_time": ts("2026-01-01")} for d, own in failures.items() for u in own or [99]]
    for state in states:
        if state["update_id"] == 99:
            state["error_code"] = 0
    members = [{"collection_id": "SMS00001", "device_id": d} for d in failures]
    return FleetView(make_fleet(spark, update_status=states, memberships=members, **more), Policy(as_of=AS_OF))


def test_sets_of_updates_that_fail_together(spark):
    rng = random.Random(2)
    failures = {d: rng.sample(range(8), rng.choice([0, 1, 2, 3, 5])) for d in range(30)} | {100: [20, 21, 22], 101: [20, 21, 22]}
    sets = {c: {d for d, own in failures.items() if set(c) <= set(own)} for n in range(1, 8) for c in combinations([*range(8), 20, 21, 22], n)}
    expected = {}
    for updates, devices in sets.items():
        larger = any(set(updates) < set(other) and devices == own for other, own in sets.items())
        if len(updates) > 1 and len(devices) >= 2 and not larger:
            expected[updates] = (len(updates), len(devices), pytest.approx(32 * prod(len(sets[(u,)]) / 32 for u in updates)))
    found = alarms.updates_failing_together(view_of(spark, failures)).collect()
    assert {tuple(r.updates): (r.size, r.devices, r.expected) for r in found} == expected
    assert alarms.updates_failing_together(view_of(spark, {1: []})).count() == 0


def test_estimates_are_close_to_the_exact_numbers(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(40_000), datetime(2026, 1, 1 + rng.randrange(10)), 2, rng.choice([5, 5, 0, None])) for _ in range(60_000)]
    states = spark.createDataFrame(rows, "device_id long, status_time timestamp_ntz, status int, error_code int")
    members = spark.createDataFrame([(c, d) for d in range(40_000) for c in ("A", "B", "C") if c == "A" or d % 50 == ord(c) % 50], "collection_id string, device_id long")
    failed = defaultdict(set)
    for device, time, _, code in rows:
        for collection in ("A", *(c for c in "BC" if code and device % 50 == ord(c) % 50)):
            if code:
                failed[collection, time.date()].add(device)
    summaries = alarms.summarise_failing_devices(states, members)
    for chosen, days in ((("A", "B"), 7), (("B", "C"), 2)):
        found = {(r.collection_id, r.day): r.devices for r in alarms.failing_device_estimates(summaries, chosen, days).collect()}
        recent = lambda c, day: set().union(*(failed.get((c, day - timedelta(n)), ()) for n in range(days)))
        days_of = {day for c, day in failed if c in chosen}
        expected = {(c, day): len(recent(c, day)) for c, day in failed if c in chosen} | {(None, day): len(set().union(*(recent(c, day) for c in chosen))) for day in days_of}
        assert found.keys() == expected.keys()
        assert all(abs(found[key] - n) <= 0.05 * n for key, n in expected.items())


@pytest.mark.parametrize("at_hand", [3, 2000])
def test_the_pilot_group_covers_everything_and_every_pick_is_good(spark, at_hand):
    rng = random.Random(4)
    missing = {d: rng.sample(range(1, 30), rng.randint(0, 6)) for d in range(60)}
    devices = [{"device_id": d, "os_name": rng.choice(["x", "y", None]), "client_version": rng.choice(["x", "2"])} for d in missing if d != 7]
    view = view_of(spark, missing, devices=devices)
    items = defaultdict(set)
    for row in pilot.device_items(view).collect():
        items[row.device_id].add(row.item)
    assert items.keys() == missing.keys() - {7} and {"os x", "client x"} <= set().union(*items.values())
    covered = set()
    for row in sorted(pilot.pilot_group(view, at_hand).collect()):
        gains = {d: len(own - covered) for d, own in items.items()}
        assert row.new_items == gains[row.device_id] >= max(1, max(gains.values()) / 2)
        covered |= items[row.device_id]
    assert covered == set().union(*items.values())


def test_history_takes_in_late_rows_and_leaves_other_parts_alone(spark, tmp_path):
    schema, feed, out = "device_id long, update_id long, status int, status_time timestamp_ntz", f"{tmp_path}/feed", f"{tmp_path}/out"

    def arrive(*rows):
        spark.createDataFrame([(d, 7, s, ts(f"2026-01-{day:02}")) for d, s, day in rows], schema).coalesce(1).write.mode("append").parquet(feed)
        history.keep_history(spark.readStream.schema(schema).parquet(feed), out, buckets=4, availableNow=True).awaitTermination()
        found = history.status_history(spark, out).where("device_id = 1").orderBy("valid_from").collect()
        return [(r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found]

    assert arrive((1, 2, 1), (1, 3, 5), (1, 3, 5), (2, None, 1), (3, 2, 1), (4, 2, 1), (5, 2, 1)) == [(2, 1, 5), (3, 5, None)]
    before = {r.bucket: r.version for r in history._versions(spark, out).collect()}
    assert arrive((1, 3, 4)) == [(2, 1, 4), (3, 4, None)]
    after = {r.bucket: r.version for r in history._versions(spark, out).collect()}
    assert len(before) > 1 and sum(before[b] != after[b] for b in before) == 1
    assert arrive((1, None, 2), (1, None, 3), (1, 2, 9)) == [(2, 1, 2), (None, 2, 4), (3, 4, 9), (2, 9, None)]
    assert history.status_history(spark, out).where("device_id = 2").first().status is None


def test_only_rollup_states_are_shuffled(spark):
    root = f"{data_root()}/sf0.001"
    for name in ("kpi_last_rollup", "kpi_current_rollup", "rollup_flags", "latest_rollup_status", "devices_by_last_rollup", "devices_by_current_rollup", "collection_compliance_board", "rollup_evidence_audit", "rollup_adoption"):
        lines = getattr(reports, name)(spark, root)._jdf.queryExecution().executedPlan().toString().splitlines()
        scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "update_status.parquet" in line)
        above = next(line for line in reversed(lines[:scan]) if "Join" in line or "Exchange" in line)
        assert "BroadcastHashJoin [update_id" in above and "LeftSemi" in above, name
