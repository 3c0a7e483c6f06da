"""Compliance lists for the owners of each collection, all taken from one stored summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.lists import device_list_view
from fleetlens.operators.sizing import broadcast_if_small


def collection_lists(summary: DataFrame, memberships: DataFrame, collections: DataFrame) -> DataFrame:
    """The device lists of all collections, each told by the column ``list`` and its rows brought together.

    Rows are moved and sorted with the summary's own columns. Labels and flags follow from those, so they are added afterwards.
    """
    names = collections.select("collection_id", "collection_name")
    members = memberships.join(broadcast_if_small(names), "collection_id")
    # Small collections come together in few files; adaptive execution splits the large ones over tasks.
    rows = members.join(summary, "device_id").hint("rebalance", "collection_id").sortWithinPartitions("collection_id")
    return device_list_view(rows, "collection_id", "collection_name").withColumn("list", F.col("collection_id"))


def deliver_collection_lists(summary: DataFrame, memberships: DataFrame, collections: DataFrame, out: str) -> DataFrame:
    """Write each collection's device list to a folder of its own below ``out``, and report what was written.

    ``summary`` should be a stored summary of all members, so that a device
    in several collections shows the same values in each of their lists. The
    list of collection X lies in ``out/list=X``. Columns returned, one row per
    list: ``collection_id, collection_name, devices, compliant,
    noncompliant, as_of``. Collections without a listed device get no list.
    """
    lists = collection_lists(summary, memberships, collections)
    lists.write.partitionBy("list").parquet(out)
    written = summary.sparkSession.read.schema(lists.drop("list").schema).parquet(out)
    return written.groupBy("collection_id", "collection_name", "as_of").agg(
        F.count("*").alias("devices"), F.count_if(F.col("compliant") == "Yes").alias("compliant")
    ).select("collection_id", "collection_name", "devices", "compliant", (F.col("devices") - F.col("compliant")).alias("noncompliant"), "as_of")
