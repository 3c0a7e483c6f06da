"""Stored device summaries.

Nine reports read the same per-device summary. Computing it once, storing it
with its computation instant and letting every report read the stored copy
keeps them consistent with each other and lets each show how old its data is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_summary(summary: DataFrame, path: str, computed_at: datetime) -> DataFrame:
    """Write ``summary`` with a ``computed_at`` column to the new folder ``path`` and return the stored copy.

    Reading back the written table cuts the lineage, so later reports scan
    the snapshot instead of recomputing the summary.
    """
    stamped = summary.withColumn("computed_at", F.lit(computed_at).cast("timestamp_ntz"))
    stamped.write.parquet(path)
    return summary.sparkSession.read.parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A stored summary, as written by :func:`snapshot_summary`."""
    return spark.read.parquet(path)


def snapshot_age(snapshot: DataFrame) -> DataFrame:
    """One row: when the snapshot was computed."""
    return snapshot.agg(F.max("computed_at").alias("computed_at"))
