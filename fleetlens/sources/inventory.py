"""Typed reads of the inventory tables.

A fleet is twelve tables, each stored as ``<root>/<table>.parquet`` (a file
or a directory of part files). Reads are lazy: nothing is scanned until an
operator's result is computed, and Catalyst prunes the columns and pushes the
filters each operator needs down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import SCHEMAS, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one inventory table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An inventory table as a stream of its files; new files are picked up as they arrive."""
    # Written as a pattern, the path may name a single file as well as a folder.
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_path(root, f"{{{name}}}"))


def check_columns(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the stored table lacks a declared column.

    Reading with an explicit schema fills absent columns with NULL, which
    would hide a broken export; this compares the stored footer's columns
    with the declared ones first.
    """
    stored = set(spark.read.parquet(table_path(root, name)).columns)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in stored]
    if missing:
        raise ValueError(f"table {name} at {root} lacks required columns {missing}")


class Fleet:
    """The inventory of one fleet, one lazy DataFrame per table.

    Tables are given as DataFrames, or bound on first use through
    ``loader`` (a function of the table name), so a report declares scans
    of only the tables it reads. Attributes are the table names of
    :data:`fleetlens.schemas.TABLES`.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame] | None = None,
        **tables: DataFrame,
    ):
        unknown = set(tables) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown inventory tables {sorted(unknown)}")
        self.spark = spark
        self._loader = loader
        self._tables = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._tables:
            if self._loader is None:
                raise AttributeError(f"this fleet has no table {name}")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def of_devices(self, ids: DataFrame) -> Fleet:
        """The same fleet with the rows of some devices only, those whose ``device_id`` is in ``ids``."""

        def narrowed(name: str) -> DataFrame:
            table = getattr(self, name)
            return table.join(ids, "device_id", "left_semi") if "device_id" in table.columns else table

        return Fleet(self.spark, loader=narrowed)


def load_fleet(spark: SparkSession, root: str) -> Fleet:
    """Bind the inventory tables under ``root`` with their declared schemas."""
    return Fleet(spark, loader=lambda name: read_table(spark, root, name))
