"""Small fleets built row by row inside a test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from fleetlens.schemas import SCHEMAS, TABLES
from fleetlens.sources.inventory import Fleet


def make_fleet(spark: SparkSession, **tables: list[dict]) -> Fleet:
    """A Fleet whose tables hold the given rows; unnamed tables are empty.

    Each row is a dict of column values; absent columns are NULL.
    """
    frames = {}
    for name in TABLES:
        schema = SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    unknown = set(tables) - set(TABLES)
    if unknown:
        raise ValueError(f"unknown tables {unknown}")
    return Fleet(spark=spark, **frames)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)
