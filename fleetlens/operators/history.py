"""A stored history of every device's update states, kept up to date while the feed arrives.

The history lies in buckets by device. A batch of new rows rewrites only the buckets of its devices,
each as a new version beside the old one; a small table of versions tells readers which one counts. A
version is listed only once it is complete, and a batch that is repeated after a failure adds the same
states again, which changes nothing. So nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STATES = "device_id long, update_id long, status_time timestamp_ntz, status int"
VERSIONS = "bucket int, batch long, version string"


def _versions(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete version of each bucket."""
    listed = spark.read.schema(VERSIONS).parquet(f"{out}/versions")
    return listed.groupBy("bucket").agg(F.max(F.struct("batch", "version")).alias("v")).select("bucket", "v.version")


def _stored_states(spark: SparkSession, out: str, buckets: list[int] | None = None) -> DataFrame:
    """The states of some buckets, or of all; only their current versions' folders are read."""
    versions = _versions(spark, out)
    rows = (versions if buckets is None else versions.where(F.col("bucket").isin(buckets))).collect()  # one for each bucket
    paths = [f"{out}/states/version={row.version}/bucket={row.bucket}" for row in rows]
    reader = spark.read.schema(f"{STATES}, version string, bucket int").option("basePath", f"{out}/states")
    return (reader.parquet(*paths) if paths else spark.createDataFrame([], f"{STATES}, version string, bucket int")).drop("version")


def keep_history(states: DataFrame, out: str, buckets: int = 64, **trigger) -> StreamingQuery:
    """Start keeping the history of the stream ``states`` below ``out``; started again with the same ``out``, it resumes.

    ``buckets`` must stay as it was first chosen. ``trigger`` is passed to Spark, as ``availableNow=True``.
    """
    spark = states.sparkSession
    spark.createDataFrame([], VERSIONS).write.mode("append").parquet(f"{out}/versions")

    def merge(batch: DataFrame, number: int) -> None:
        bucket = F.pmod(F.hash("device_id"), F.lit(buckets)).cast("int")
        fresh = batch.select("device_id", "update_id", "status_time", "status", bucket.alias("bucket")).distinct().persist()
        touched = [row.bucket for row in fresh.select("bucket").distinct().collect()]
        if touched:
            merged = _stored_states(spark, out, touched).unionByName(fresh).distinct()
            version = uuid.uuid4().hex
            merged.repartition("bucket", F.pmod(F.xxhash64("device_id"), F.lit(8))).write.partitionBy("bucket").parquet(f"{out}/states/version={version}")
            spark.createDataFrame([(b, number, version) for b in touched], VERSIONS).coalesce(1).write.mode("append").parquet(f"{out}/versions")
        fresh.unpersist()

    return states.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/progress").trigger(**trigger).start()


def status_periods(states: DataFrame) -> DataFrame:
    """Periods of equal status of each device and update: ``device_id, update_id, status, valid_from, valid_to``.

    NULL is a status like any other. The last period of each has no end.
    """
    pair = Window.partitionBy("device_id", "update_id").orderBy("status_time")
    number = F.row_number().over(pair)
    changed = (number == 1) | ~F.lag("status").over(pair).eqNullSafe(F.col("status"))
    firsts = states.select("device_id", "update_id", "status", "status_time", changed.alias("changed")).where("changed")
    return firsts.select("device_id", "update_id", "status", F.col("status_time").alias("valid_from"), F.lead("status_time").over(pair).alias("valid_to"))


def status_history(spark: SparkSession, out: str) -> DataFrame:
    """:func:`status_periods` of the history stored below ``out``."""
    return status_periods(_stored_states(spark, out))
