"""Column expressions, checked against hand-computed values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from fleetlens.functions import codes, cycle, dates, recency
from fleetlens.functions.text import matches_pattern
from fleetlens.operators.collections import window_type_label


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def _ts_col():
    return F.col("v").cast("timestamp_ntz")


def test_cycle_turns_at_second_tuesday_midnight(spark):
    assert _one(spark, cycle.current_cycle(_ts_col()), "2024-03-11 23:59:59") == "2024-02"
    assert _one(spark, cycle.current_cycle(_ts_col()), "2024-03-12 00:00:00") == "2024-03"
    assert _one(spark, cycle.last_cycle(_ts_col()), "2024-03-12 00:00:00") == "2024-02"


def test_month_index_moves_only_the_cycle(spark):
    assert _one(spark, cycle.current_cycle(_ts_col(), 1), "2024-01-08 00:00:00") == "2023-11"
    assert _one(spark, cycle.last_cycle(_ts_col(), 1), "2024-01-08 00:00:00") == "2023-10"


def test_second_tuesday_when_month_starts_on_tuesday(spark):
    assert str(_one(spark, cycle.second_tuesday(_ts_col()), "2026-12-31 00:00:00")) == "2026-12-08"
    assert _one(spark, cycle.imputed_rollup_install(_ts_col()), "2026-12-31 00:00:00") == datetime(2026, 12, 5)


def test_calendar_ages_count_boundaries(spark):
    as_of = F.lit(datetime(2024, 2, 1, 0, 1)).cast("timestamp_ntz")
    boot = _ts_col()
    assert _one(spark, recency.day_age(boot, as_of), "2024-01-31 23:59:00") == 1
    assert _one(spark, recency.month_age(boot, as_of), "2024-01-31 23:59:00") == 1
    assert _one(spark, recency.bucket(recency.month_age(boot, as_of)), "2024-01-31 23:59:00") == "B"


def test_missing_and_future_events_land_in_c(spark):
    as_of = F.lit(datetime(2024, 3, 20, 12)).cast("timestamp_ntz")
    ev = _ts_col()
    assert _one(spark, recency.month_age(ev, as_of), None) == 999
    assert _one(spark, recency.bucket(recency.month_age(ev, as_of)), None) == "C"
    assert _one(spark, recency.month_age(ev, as_of), "2024-04-01 00:00:00") == -1
    assert _one(spark, recency.bucket(recency.month_age(ev, as_of)), "2024-04-01 00:00:00") == "C"


def test_calendar_dates_parse_with_optional_padding(spark):
    for text in ("3/5/2024", "03/05/2024", "20240305", " 3/5/2024 "):
        assert _one(spark, dates.parse_install_date(F.col("v")), text) == datetime(2024, 3, 5)


def test_hex_ticks_decode_to_the_second(spark):
    assert _one(spark, dates.parse_install_date(F.col("v")), "01cc31160e1c4bac") == datetime(2011, 6, 22, 19, 53, 28)


def test_unparseable_dates_are_null_without_error(spark):
    # Invalid values made up for the test: impossible day, bad hex digit,
    # too many digits, other shapes.
    for text in ("2/30/2024", "01cc31zz0e1c4bac", "11111111111111111111", "n/a", "", None, "30.12.2026", "3/5/24"):
        assert _one(spark, dates.parse_install_date(F.col("v")), text) is None


def test_rollup_dates_impute_empty_and_skip_hex(spark):
    imputed = F.lit(datetime(2024, 3, 5)).cast("timestamp_ntz")
    assert _one(spark, dates.parse_rollup_install_date(F.col("v"), imputed), "") == datetime(2024, 3, 5)
    assert _one(spark, dates.parse_rollup_install_date(F.col("v"), imputed), None) == datetime(2024, 3, 5)
    assert _one(spark, dates.parse_rollup_install_date(F.col("v"), imputed), "01cc31160e1c4bac") is None


def test_error_hex_uses_low_32_bits(spark):
    assert _one(spark, codes.error_hex(F.col("v")), -2147024883, "v bigint") == "0x8007000D"
    assert _one(spark, codes.error_hex(F.col("v")), 2359297, "v bigint") == "0x240001"
    assert _one(spark, codes.error_hex(F.col("v")), 0, "v bigint") == "0x0"


def test_deployment_state_rules(spark):
    rows = [(True, 0), (None, 6), (False, 6), (False, 9), (False, 4), (False, 0), (False, None)]
    df = spark.createDataFrame(rows, "c boolean, m int")
    got = [r[0] for r in df.select(codes.deployment_state(F.col("c"), F.col("m"))).collect()]
    assert got == ["Compliant", "Unknown", "Failed", "Failed", "Pending", None, None]


def test_window_hours_and_labels(spark):
    df = spark.createDataFrame([(45, 1), (90, 4), (None, 5), (60, 6), (30, None)], "d int, t int")
    got = df.select((F.col("d") / 60).cast("int"), window_type_label(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [
        (0, "All Deployments"),
        (1, "Software Updates"),
        (None, "Task sequences"),
        (1, "Unknown"),
        (0, "Unknown"),
    ]


def test_wildcard_pattern_is_whole_and_case_insensitive(spark):
    df = spark.createDataFrame([("All Devices",), ("all systems",), ("Not All",), (None,), ("A\\b",)], "v string")
    assert [r[0] for r in df.where(matches_pattern(F.col("v"), "all%")).collect()] == ["All Devices", "all systems"]
    assert [r[0] for r in df.where(matches_pattern(F.col("v"), "A\\_")).collect()] == ["A\\b"]
