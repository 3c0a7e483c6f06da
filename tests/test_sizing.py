"""Broadcast decisions: a lookup is hinted only within both the row and byte bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import sizing


def hinted(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_row_bytes_counts_strings_arrays_and_fixed_values(spark):
    df = spark.createDataFrame(
        [(1, "abc", ["x", "yz"]), (2, None, None)], "id long, name string, tags array<string>"
    )
    sizes = [r["b"] for r in df.select(sizing.row_bytes(df).alias("b")).orderBy("id").collect()]
    # id: 8; name: 3 bytes; tags: two elements of 8 plus 3 bytes of text.
    assert sizes == [8 + 3 + 16 + 3, 8]


def test_multibyte_text_counts_bytes_not_characters(spark):
    df = spark.createDataFrame([("é",)], "t string")
    assert df.select(sizing.row_bytes(df).alias("b")).first()["b"] == 2


def test_small_lookup_is_broadcast(spark):
    lookup = spark.range(10).withColumn("title", F.lit("short"))
    assert hinted(sizing.broadcast_if_small(lookup))


def test_lookup_over_the_row_bound_is_not_broadcast(spark):
    lookup = spark.range(10)
    assert not hinted(sizing.broadcast_if_small(lookup, max_rows=5))


def test_few_wide_rows_over_the_byte_bound_are_not_broadcast(spark):
    lookup = spark.range(3).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert not hinted(sizing.broadcast_if_small(lookup, max_bytes=2000))
    assert hinted(sizing.broadcast_if_small(lookup, max_bytes=4000))


def test_catalog_verdict_applies_inside_the_block(spark):
    lookup = spark.range(10)
    with sizing.catalog_sized(False):
        assert not hinted(sizing.broadcast_if_small(lookup))
    with sizing.catalog_sized(True):
        assert hinted(sizing.broadcast_if_small(lookup, max_rows=1))


def test_catalog_measure_applies_both_bounds(spark):
    small = spark.range(4).withColumn("text", F.lit("abcd"))
    tables = {name: small for name in sizing.CATALOG_TABLES}
    assert sizing.measure_catalog(tables)
    assert not sizing.measure_catalog(tables, max_rows=3)
    assert not sizing.measure_catalog(tables, max_bytes=40)


def test_lazy_catalog_measure_runs_once_and_only_when_needed(spark):
    calls = []

    def measure() -> bool:
        calls.append(1)
        return True

    with sizing.catalog_sized(measure):
        pass
    assert calls == []
    with sizing.catalog_sized(measure):
        assert hinted(sizing.broadcast_if_small(spark.range(3)))
        assert hinted(sizing.broadcast_if_small(spark.range(4)))
    assert calls == [1]
